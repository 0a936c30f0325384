"""Language identification with one byte-wise context model per language (PPM).

A model is a tree of contexts of up to three bytes with the counts of the bytes that followed.
Where a context has not seen a byte, an escape, as likely as the number of different bytes seen,
leads to the next shorter context. With frozen counts every byte of a text costs an exact number
of bits; the language whose model needs the fewest bits for the whole text is the prediction.

What a byte costs in every language depends on it and the three bytes before it, so the costs of
all combinations seen in training are laid out in one table, and a text is scored by lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.texts import measure_texts

ORDER = 3
TRAINING_TEXTS = 400  # for each language, about
RARE = 1  # byte sequences found so often or less in training are left out, but for languages with few texts


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it, as a number; a text starts after zero bytes."""
    n = np.diff(bounds)
    padded = np.zeros(len(data) + ORDER * len(n), np.uint32)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, len(n) + 1) * ORDER, n)] = data
    grams = padded.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= padded[:-back] << np.uint32(8 * back)
    inside = np.ones(len(padded), bool)
    inside[(bounds[:-1] + np.arange(len(n)) * ORDER)[:, None] + np.arange(ORDER)] = False
    return grams[inside], bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for first, last, data, bounds in W.blocks(batch.column(1)):
            grams, at = _grams(data, bounds)
            lang = np.repeat(langs[first:last], np.diff(at))
            for name in set(langs[first:last]):
                found, n = np.unique(grams[lang == name], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["lang", "gram", "n"])


class ContextModels:
    """Bits that each seen byte costs after each seen context, for all languages at once."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.langs = sorted({lang for lang, _, _ in counts})
        lang = np.array([self.langs.index(x) for x, _, _ in counts], np.int64)
        gram = np.array([g for _, g, _ in counts], np.int64)
        n = np.array([c for _, _, c in counts], np.float64)
        self.levels = []  # for contexts of 0, 1, .. ORDER bytes: keys, bits, context keys, escape bits
        for order in range(ORDER + 1):
            keys, slot = np.unique(gram & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(self.langs)))
            np.add.at(seen, (slot, lang), n)
            contexts, own = np.unique(keys >> 8, return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(self.langs))) for _ in range(2))
            np.add.at(total, own, seen)
            np.add.at(kinds, own, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                bits = -np.log2(seen / (total + kinds)[own])
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            shorter = self._bits(keys & ((1 << 8 * order) - 1), order - 1)
            bits = np.where(seen > 0, bits, escape[own] + shorter)
            self.levels.append((keys, bits, contexts, escape))
        keys, bits, *_ = self.levels[-1]
        self.top = bits.astype(np.float32)
        self.slots = _HashedSlots(keys)

    def _bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Bits of each gram with a context of the given order, by language."""
        if order < 0:
            return np.full((len(grams), len(self.langs)), 8.0)
        keys, bits, contexts, escape = self.levels[order]
        slot = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        known = keys[slot] == grams
        out = bits[slot]
        new = np.flatnonzero(~known)
        if len(new):
            context = grams[new] >> 8
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            left = np.where((contexts[at] == context)[:, None], escape[at], 0.0)
            out[new] = left + self._bits(grams[new] & ((1 << 8 * order) - 1), order - 1)
        return out

    def lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Code length of each text in each language, in bits."""
        grams, at = _grams(data, bounds)
        slot = self.slots.find(grams)
        bits = self.top[slot]
        new = np.flatnonzero(slot < 0)
        if len(new):
            bits[new] = self._bits(grams[new].astype(np.int64), ORDER)
        out = np.zeros((len(at) - 1, len(self.langs)))
        filled = np.diff(at) > 0
        if filled.any():
            out[filled] = np.add.reduceat(bits, at[:-1][filled], axis=0, dtype=np.float64)
        return out


class _HashedSlots:
    """Places of known 32-bit keys in a sorted array; -1 for others. A direct table over hashes finds most at once."""

    def __init__(self, keys: np.ndarray, bits: int = 20):
        self.keys, self.shift = keys.astype(np.uint32), np.uint32(32 - bits)
        self.table = np.full(1 << bits, -1, np.int32)
        self.table[self._hash(self.keys)] = np.arange(len(keys))
        self.shared = np.zeros(1 << bits, bool)
        self.shared[np.flatnonzero(np.bincount(self._hash(self.keys), minlength=1 << bits) > 1)] = True

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435769)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self._hash(keys)
        slot = self.table[at]
        wrong = self.keys[slot] != keys
        slot[wrong] = -1
        again = np.flatnonzero(wrong & self.shared[at])
        if len(again):
            near = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
            slot[again] = np.where(self.keys[near] == keys[again], near, -1)
        return slot


def train_models(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> ContextModels | None:
    """Count byte contexts of about ``texts_per_language`` texts of each value of ``lang``, chosen by a hash of ``id``.

    The counts are summed on the cluster; only distinct byte sequences come to the driver. Languages whose
    texts are all empty are left out. None if no text is left to learn from.
    """
    rows = {r.lang: r["count"] for r in labelled.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang").count().collect()}
    if not rows:
        return None
    part = F.element_at(F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, texts_per_language / n))), F.col("lang"))
    chosen = labelled.where("lang IS NOT NULL AND text IS NOT NULL").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part * 1_000_000)
    counts = chosen.select("lang", F.lower("text").alias("text")).mapInArrow(_count, "lang string, gram long, n long")
    few = [lang for lang, n in rows.items() if n < texts_per_language]
    kept = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where((F.col("n") > RARE) | F.col("lang").isin(few)).collect()
    return ContextModels([tuple(r) for r in kept]) if kept else None


def predict_languages(docs: DataFrame, models: ContextModels | None, columns: list[str], text: str = "text") -> DataFrame:
    """``row`` (the given columns), ``lang_pred`` and ``score``, the model's share of belief in it, from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there is no model.
    """
    def score(data: np.ndarray, bounds: np.ndarray) -> dict:
        if models is None:
            return {"best": ["und"] * (len(bounds) - 1), "belief": [0.0] * (len(bounds) - 1)}
        bits = models.lengths(data, bounds)
        ahead = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
        return {"best": [models.langs[i] for i in bits.argmin(axis=1)], "belief": 1 / np.exp2(-ahead).sum(axis=1)}

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("own"), readable.alias("readable")).alias("x"), F.lower(text).alias("text"))
    found = measure_texts(rows, "text", ["x"], score, "best string, belief double")
    return found.select(
        F.col("row.x.own").alias("row"),
        F.when(F.col("row.x.readable"), F.col("best")).otherwise("und").alias("lang_pred"),
        F.when(F.col("row.x.readable"), F.col("belief")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = train_models(docs.where(~held_out).withColumnRenamed("doc_id", "id"))
    return predict_languages(docs.withColumn("held_out", held_out), models, ["doc_id", "held_out"]).select("row.*", "lang_pred", "score")
