"""Near-duplicate documents: MinHash bands propose pairs, odd sketches and full sets decide.

A document is its set of distinct word shingles. Documents with equal sets form a class and
only the class, named by its smallest id, goes on. Of each class:

1. MinHash samples are cut into bands; classes that share a band are candidates.
2. The same samples are folded into an odd sketch, a bitmap in which every sample flips one
   bit. The bits that differ between two sketches estimate how many samples differ, which is
   most precise for high similarities, so a candidate far below the threshold is dropped for
   the price of four XORs.
3. What is left is confirmed by intersecting the full sets.

In the first pass a class is compared with a few promising neighbours among the smallest and
largest ids of its bands, which joins most of a large group at a cost linear in its size.
The second pass compares members of a band that still belong to different components with
each other, in blocks inside the tasks; only links that join two components leave a task. So
no link is lost, and the pairs of a group are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.components import connected_components
from tidewater.session import shared_folder

SAMPLES = 128
BAND_ROWS = 4
SKETCH_BITS = 256
MISS = 1e-5  # chance that a pair right at the threshold shares no band
NEIGHBOURS = 4  # neighbours that a class is compared with in the first pass
BLOCK_ROWS = 256  # classes of one band that are compared with each other in one task

_seeds = np.random.default_rng(77).integers(1, 1 << 32, (2, SAMPLES), dtype=np.uint64).astype(np.uint32)


def band_count(threshold: float) -> int:
    """Bands needed so that a pair at the threshold shares one, except with chance MISS."""
    needed = math.ceil(math.log(MISS) / math.log(1 - threshold**BAND_ROWS))
    if needed * BAND_ROWS > SAMPLES:
        raise ValueError(f"similarities under 0.77 need more than {SAMPLES} samples")
    return needed


def sketch_limit(threshold: float) -> int:
    """Differing sketch bits beyond which a pair is below the threshold, with five standard deviations to spare."""
    differ = 1 - threshold
    most = 2 * (SAMPLES * differ + 5 * math.sqrt(SAMPLES * threshold * differ))
    expected = SKETCH_BITS / 2 * (1 - math.exp(-2 * most / SKETCH_BITS))
    return math.ceil(expected)


def _minhashes(sets: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """One row with the first n minima for each set that is not empty."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((n, len(starts)), np.uint32)
    for i in range(n if len(starts) else 0):
        np.minimum.reduceat(short * (_seeds[0, i] | np.uint32(1)) + _seeds[1, i], starts, out=out[i])
    return out.T


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row's samples into a bitmap of SKETCH_BITS parities, as 64-bit integers."""
    place = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    bit = (W.mix(samples.astype(np.uint64) | place) % np.uint64(SKETCH_BITS)).astype(np.int64)
    bit += np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(bit.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.int64)


def _bands(samples: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit key for each band; keys of different bands differ."""
    rows = samples.astype(np.uint64).reshape(len(samples), n, BAND_ROWS)
    key = np.arange(n, dtype=np.uint64)[None, :] + np.uint64(1)
    for j in range(BAND_ROWS):
        key = W.mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, j])
    return key.view(np.int64)


def _lists(values: np.ndarray, present: np.ndarray) -> pa.Array:
    """A list column: a row of values where present, else an empty list."""
    ends = np.concatenate(([0], np.cumsum(present))) * values.shape[1]
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values.ravel()))


def _signer(k: int, n_bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.blocks(batch.column(1)):
                sets, at = W.distinct(*W.shingles(*W.word_hashes(data, bounds), k))
                size = np.diff(at)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.array(size, pa.int64()),
                    pa.array(W.sums(sets, at).view(np.int64)),
                    pa.array(W.sums(W.mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), at).view(np.int64)),
                    _lists(_bands(_minhashes(sets, at, n_bands * BAND_ROWS), n_bands), size > 0),
                ], ["id", "n_shingles", "sum1", "sum2", "bands"])
    return sign


def _set_maker(k: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.blocks(batch.column(1)):
                sets, at = W.distinct(*W.shingles(*W.word_hashes(data, bounds), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.array([sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                    _lists(_odd_sketches(_minhashes(sets, at, SAMPLES)), np.diff(at) > 0),
                ], ["id", "shingles", "sketch"])
    return make


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """100 * |a and b| >= percent * |a or b|, for sorted sets."""
    total = len(a) + len(b)
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (total - shared)


def _confirmer(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            good = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))
    return confirm


def _block_joiner(percent: int, limit: int):
    def join(table: pa.Table) -> pa.Table:
        """The links that join two components among the rows of one block pair."""
        ids = table.column("id").to_pylist()
        component = table.column("component").to_numpy().copy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sketch = np.array(table.column("sketch").to_pylist(), np.int64).view(np.uint64)
        low = np.concatenate(sets).astype(np.uint16)
        starts = np.concatenate(([0], np.cumsum([len(x) for x in sets])[:-1]))
        size = np.array([len(x) for x in sets])
        links = []
        for i in range(len(ids) - 1):
            others = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
            others = others[np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1) <= limit]
            if len(others) > 8:  # one look at all sets bounds from above what each shares with this one
                here = np.zeros(1 << 16, bool)
                here[sets[i].astype(np.uint16)] = True
                most = np.minimum(np.add.reduceat(here[low], starts, dtype=np.int64)[others], np.minimum(size[i], size[others]))
                others = others[100 * most >= percent * (size[i] + size[others] - most)]
            for j in others.tolist():
                if component[i] != component[j] and _similar(sets[i], sets[j], percent):
                    component[component == component[j]] = component[i]
                    links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return join


def _promising(members: DataFrame, sketches: DataFrame, limit: int) -> DataFrame:
    """(a, b): each class with those neighbours, among the ends of its bands, whose sketches are closest."""
    ends = members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    pairs = (
        members.join(ends, "band")
        .select(F.col("id").alias("b"), F.explode(F.array("low", "high")).alias("a")).where("a <> b").distinct()
    )
    apart = F.expr(" + ".join(f"bit_count(x[{i}] ^ y[{i}])" for i in range(SKETCH_BITS // 64)))
    return (
        pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
        .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
        .select("a", "b", apart.alias("apart")).where(F.col("apart") <= limit)
        .groupBy("b").agg(F.sort_array(F.collect_set(F.struct("apart", "a"))).alias("near"))  # two for each band at most
        .select(F.explode(F.slice("near", 1, NEIGHBOURS)).alias("near"), "b").select("near.a", "b")
    )


def _unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """(id, component, task): who has to be compared with whom, for bands that hold several components.

    A band's largest component is its main part. Members of the rest meet each other and the
    main part, block by block; the main part never meets itself.
    """
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
    open_bands = (
        parts.groupBy("band")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"), F.bit_xor("who").alias("who"))
        .where("parts > 1")
        # bands with the same members would repeat the same comparisons
        .groupBy("who", "n", "parts").agg(F.min(F.struct("band", "main")).alias("x"))
        .select("x.band", F.col("x.main.component").alias("main"), "parts",
                F.ceil(F.col("x.main.n") / BLOCK_ROWS).cast("int").alias("main_blocks"),
                F.ceil((F.col("n") - F.col("x.main.n")) / BLOCK_ROWS).cast("int").alias("rest_blocks"))
    )
    is_main = F.col("component") == F.col("main")
    own = F.pmod(F.xxhash64("id"), F.when(is_main, F.col("main_blocks")).otherwise(F.col("rest_blocks"))).cast("int")
    meets = F.expr("""
        CASE WHEN component = main THEN transform(sequence(0, rest_blocks - 1), j -> struct(true AS m, own AS i, j AS j))
        ELSE concat(
            transform(sequence(0, main_blocks - 1), i -> struct(true AS m, i AS i, own AS j)),
            CASE WHEN parts > 2
                THEN transform(sequence(0, rest_blocks - 1), j -> struct(false AS m, least(own, j) AS i, greatest(own, j) AS j))
                ELSE array() END)
        END""")
    return (
        placed.join(open_bands, "band").withColumn("own", own)
        .select("id", "component", "band", F.explode(meets).alias("meet")).select("id", "component", "band", "meet.*")
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``id, n_shingles, component_id``, one row per input row: the size of its set and the
    smallest id reachable over links, itself included. ASCII capitals count as small letters. A
    text with fewer words than a shingle is one shingle; a text without words, or null, has an
    empty set and stays alone. Rows that repeat an id are one document with several texts, linked
    where any of them is. A row without an id stays alone, with a null component. Other columns
    of ``docs`` are not read.
    """
    shared_folder(docs.sparkSession)
    limit = sketch_limit(percent / 100)
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(
        _signer(shingle_words, band_count(percent / 100)),
        "id long, n_shingles long, sum1 long, sum2 long, bands array<long>",
    ).checkpoint()
    full = signed.where("n_shingles > 0 AND id IS NOT NULL")
    same = ["n_shingles", "sum1", "sum2"]
    classes = full.groupBy(*same).agg(F.min("id").alias("class"))
    heads = full.join(classes.withColumnRenamed("class", "id"), ["id", *same], "left_semi")
    banded = heads.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = banded.join(shared.select("band"), "band").distinct().checkpoint()
    ids = members.select("id").distinct()
    known = (
        texts.join(ids, "id", "left_semi")
        .mapInArrow(_set_maker(shingle_words), "id long, shingles binary, sketch array<long>")
        .where("size(sketch) > 0").checkpoint()
    )

    pairs = _promising(members, known.select("id", "sketch"), limit)
    first = (
        pairs.join(known.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .join(known.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .select("a", "b", "x", "y").mapInArrow(_confirmer(percent), "a long, b long").checkpoint()
    )
    second = (
        _unsettled(members, connected_components(first)).join(known, "id")
        .groupBy("band", "m", "i", "j").applyInArrow(_block_joiner(percent, limit), "a long, b long")
    )
    # equal sets, and the sets of an id that has several texts
    copies = full.join(classes, same).where("id <> class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    found = connected_components(first.union(second).union(copies))
    return (
        signed.join(found.withColumnRenamed("node", "id"), "id", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def without_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, that with the smallest id, with all columns; rows without an id all stay.

    Rows that repeat an id are one document, of which one row stays.
    """
    found = near_duplicates(docs, id, text, shingle_words, percent)
    kept = found.where("id = component_id").select(F.col("id").alias(id)).distinct()
    named = docs.where(F.col(id).isNotNull()).join(kept, id, "left_semi").dropDuplicates([id])
    return named.unionByName(docs.where(F.col(id).isNull())).select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = near_duplicates(docs, shingle_words=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
