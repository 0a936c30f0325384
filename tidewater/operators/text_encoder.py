"""A text encoder learned from a corpus: words used alike get similar vectors.

Two words may never share a text and still mean much the same, if they occur with the same other
words. The encoder therefore describes a word by the words around it: for every pair of words, how
often they share a text, with common words counting less. That table would be far too large to
build, so it is only ever multiplied with a block of random signs, one row for each word, made from
the word's hash. The result is factorized: its leading ``DIMENSION`` directions hold a word's
context. A direction of the word's own is mixed in, so that texts with the very same word come first,
and a word that always stands alone has a vector too.

A text's vector is the sum of its words' vectors, at length 1. Words' vectors are whole numbers, so
sums don't depend on the order of work: texts with equal words get equal vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.vectors import DIMENSION
from tidewater.session import shared_folder

SKETCH = 512  # random signs for each word; a multiple of 64
OWN_SHARE = 0.5  # length of a word's own direction, beside a context of length 1
UNIT = 1 << 16
WORDS_AT_ONCE = 20_000


def words_of(text: Column) -> Column:
    """Runs of letters, combining marks and digits, without regard to case."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.transform(found, lambda w: F.lower(F.upper(w)))


def _word_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    return texts.select(key, F.explode(words_of(F.col(text))).alias("word")).groupBy(key, "word").agg(F.count("*").alias("n"))


def _signs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A row of ``width`` values 1 or -1 for each hash, always the same for the same hash."""
    x = hashes.astype(np.uint64)[:, None] + np.arange(1, width // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    bits = np.unpackbits((x ^ (x >> np.uint64(31))).view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def sum_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector): the sum of all vectors of a key, element by element; no key or vector is null.

    Each batch is summed before rows are shuffled, so a key that many rows share stays small. Sorted
    rows are then summed as they stream by; a task never holds all rows of a key.
    """
    pairs = rows.select(key, vector)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            coded = batch.column(0).dictionary_encode()
            code = coded.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(code[order]) != 0))
            keys, sums = coded.dictionary, np.add.reduceat(_rows(batch.column(1))[order], first)  # in order of appearance
            if held:
                if held[0][0] == keys[0]:
                    sums[0] += held[1][0]
                else:
                    yield pa.RecordBatch.from_arrays([held[0], _lists(held[1])], [key, vector])
            if len(keys) > 1:
                yield pa.RecordBatch.from_arrays([keys[:-1], _lists(sums[:-1])], [key, vector])
            held = keys[-1:], sums[-1:]
        if held:
            yield pa.RecordBatch.from_arrays([held[0], _lists(held[1])], [key, vector])

    return pairs.mapInArrow(add, pairs.schema).repartition(key).sortWithinPartitions(key).mapInArrow(add, pairs.schema)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of some texts, the summed signs of the words around it, and last how much they weigh."""
    for batch in batches:
        ends = np.cumsum(batch.column(0).value_lengths().to_numpy())
        first = 0
        while first < len(batch):
            begun = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begun + WORDS_AT_ONCE, "right")))
            part = batch.column(0).slice(first, last - first)
            hashes, weight = (part.flatten().field(i).to_numpy() for i in (0, 1))
            text = np.repeat(np.arange(last - first), part.value_lengths().to_numpy())
            starts = np.append(0, ends[first:last - 1] - begun)
            own = _signs(hashes, SKETCH) * weight[:, None].astype(np.float32)
            own = np.hstack((own, weight[:, None].astype(np.float32)))
            total = np.add.reduceat(own, starts)
            around = (total[text] - own) * (weight / total[text, -1])[:, None]
            yield pa.RecordBatch.from_arrays([pa.array(hashes), _lists(around.astype(np.float64))], ["hash", "context"])
            first = last


def _leading_directions(contexts: DataFrame, mean: np.ndarray) -> np.ndarray:
    """SKETCH x DIMENSION: the directions in which words' contexts differ most from the mean."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SKETCH, SKETCH))
        for batch in batches:
            away, weight = _centred(_rows(batch.column(0)), mean)
            total += (away * weight).T @ away
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH), pa.int32()), _lists(total)], ["at", "row"])

    rows = sum_vectors(contexts.select("context").mapInArrow(products, "at int, row array<double>"), "at", "row").collect()  # SKETCH rows
    return np.linalg.eigh(np.array([r.row for r in sorted(rows)]))[1][:, ::-1][:, :DIMENSION]


def _centred(contexts: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts as means less the overall one, and their weights; 0 where a word has no other around it."""
    weight = contexts[:, -1:]
    alone = weight <= 1e-9
    return np.where(alone, 0, contexts[:, :-1] / np.where(alone, 1, weight) - mean), weight


def learn_encoder(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(word, vector) for every word of the texts; ``key`` is unique and not null.

    ``vector`` holds whole numbers and weighs rare words more. Texts without words teach nothing; without
    any words the encoder is empty.
    """
    counts = _word_counts(texts, key, text)
    n_texts = texts.count()
    shared_folder(texts.sparkSession)
    vocabulary = counts.groupBy("word").agg(F.log1p(n_texts / F.count("*")).alias("rarity"))
    weighed = counts.join(vocabulary, "word").groupBy(key).agg(
        F.collect_list(F.struct(F.xxhash64("word").alias("hash"), (F.col("n") * F.col("rarity")).alias("weight"))).alias("words"))
    contexts = sum_vectors(weighed.select("words").mapInArrow(_contexts, "hash long, context array<double>"), "hash", "context").checkpoint()
    total = sum_vectors(contexts.select(F.lit(0).alias("all"), "context"), "all", "context").first()
    total = np.array(total.context) if total else np.zeros(SKETCH + 1)
    mean = total[:-1] / max(total[-1], 1e-9)
    directions = _leading_directions(contexts, mean) if total.any() else np.zeros((SKETCH, DIMENSION))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            around = _centred(_rows(batch.column(3)), mean)[0] @ directions
            length = np.linalg.norm(around, axis=1, keepdims=True)
            around /= np.where(length > 1e-9, length, np.inf)
            own = _signs(batch.column(2).to_numpy(), DIMENSION) * (OWN_SHARE / DIMENSION**0.5)
            whole = np.rint((around + own) * batch.column(1).to_numpy()[:, None] * UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(whole)], ["word", "vector"])

    known = vocabulary.withColumn("hash", F.xxhash64("word")).join(contexts, "hash").select("word", "rarity", "hash", "context")
    return known.mapInArrow(finish, "word string, vector array<long>")


def encode(texts: DataFrame, key: str, text: str, encoder: DataFrame, name: str = "values") -> DataFrame:
    """(key, values): a vector of length 1 for every text with a word that the encoder knows; others have no row.

    Unknown words don't count. ``key`` is unique and not null.
    """
    found = _word_counts(texts, key, text).join(encoder, "word").select(
        key, F.transform("vector", lambda v: v * F.col("n")).alias(name))
    unit = sum_vectors(found, key, name)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sums = _rows(batch.column(1)).astype(np.float64)
                sums /= np.sqrt((sums * sums).sum(1, keepdims=True))
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sums.astype(np.float32))], [key, name])

    return unit.mapInArrow(scale, unit.select(key, F.col(name).cast("array<float>").alias(name)).schema)
