"""Mix sources to target weights with the cube method.

Every source gets a target number of words. A document is taken target / size-of-source times:
the whole part for sure, and once more with the fractional part as its probability. The cube
method draws these last copies so that the numbers of documents and of words both come out right:
three documents at a time, the fractions move along the one direction that changes neither total,
until one of the three reaches 0 or 1. Each source is cut into blocks that do this on their own
and leave at most two open fractions each. Those are gathered into fewer blocks, again and again,
until one block is left for each source. What is open there, with a few long documents kept back for it, is
the landing: all choices are compared and the one closest to the totals is taken.

Blocks and draws follow from hashes of ids and sizes, so a rerun takes the same documents.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import shared_folder

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 20_000  # documents whose fractions move together
LANDING = 12  # the longest documents of a source's last block wait for the end, to even out what is left over
WORD = r"[^\x20\x09-\x0D]+"


def word_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row per source with its size in words.

    Sources in code point order, null last, weigh ``weights`` over and over and share the total size.
    A target stops at ``most`` times its source; what is over is shared again by weight. That ends at
    one level: target = min(cap, weight * level). Sorted by cap / weight, the capped sources come
    first, so the level follows from running sums.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))).cast("int") + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    )
    levels = weighed.withColumn("level", level).withColumn("turn", F.row_number().over(by_cap))
    # the level that holds is the one at the first source that stays under its cap
    first = F.min(F.when(F.col("weight") * F.col("level") <= F.col("cap"), F.struct("turn", "level"))).over(everything)
    return levels.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * first["level"]).alias("target"))


def _move(a: list, b: list, c: list, draw: random.Random) -> None:
    """Move three fractions [p, size, ...] along (1, 1, 1) x (sizes) until one is 0 or 1, without bias."""
    u = (c[1] - b[1], a[1] - c[1], b[1] - a[1])
    if not any(u):
        u = (1, -1, 0)
    units = [(x, d) for x, d in zip((a, b, c), u) if d]
    up = min(((1 - x[0]) / d if d > 0 else x[0] / -d) for x, d in units)
    down = min((x[0] / d if d > 0 else (1 - x[0]) / -d) for x, d in units)
    step = up if draw.random() * (up + down) < down else -down
    ends = [((1 - x[0]) / d if d > 0 else x[0] / -d) if step > 0 else (x[0] / d if d > 0 else (1 - x[0]) / -d) for x, d in units]
    for (x, d), end in zip(units, ends):
        x[0] += step * d
        if end == abs(step) or not 1e-9 < x[0] < 1 - 1e-9:
            x[0] = float(round(x[0]))


def _land(units: list[list]) -> None:
    """Settle the last fractions together: the choice with the fewest words off, at most one document off."""
    p, size = np.array(units, float).reshape(-1, 2).T
    choices = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    words = np.abs(choices @ size - p @ size)
    words[np.abs(choices.sum(axis=1) - p.sum()) >= 1] = math.inf
    for unit, taken in zip(units, choices[words.argmin()].tolist()):
        unit[0] = float(taken)


def _flight(seed: int):
    def fly(table: pa.Table) -> pa.Table:
        order = table.sort_by([("place", "ascending"), ("unit_size", "ascending")])
        units = [[p, size] for p, size in zip(order.column("p").to_pylist(), order.column("unit_size").to_pylist())]
        draw = random.Random(f"{seed} {order.column('place')[0]} {len(units)}")
        last = LANDING if order.column("blocks")[0].as_py() == 1 else 0
        flying = sorted(units, key=lambda x: x[1]) if last else units
        still: list[list] = []
        for unit in flying[: max(0, len(flying) - last)]:
            still.append(unit)
            if len(still) == 3:
                _move(*still, draw)
                still = [x for x in still if 0 < x[0] < 1]
        if last:
            _land(still + flying[-last:])
        return order.set_column(order.schema.get_field_index("p"), "p", pa.array([x[0] for x in units], pa.float64()))
    return fly


def balanced_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Settle ``p`` of each row (source, place, unit_size, p, ...) to 0 or 1, balanced within its source."""
    most = units.where("p > 0 AND p < 1").groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled = []
    fly, turn = units.where("p > 0 AND p < 1"), 0
    settled.append(units.where("NOT (p > 0 AND p < 1)"))
    while most:
        blocks = math.ceil(most / BLOCK)
        dealt = fly.withColumn("blocks", F.lit(blocks)).withColumn("block", F.pmod(F.xxhash64("place", F.lit(seed + turn)), F.lit(blocks)))
        flown = dealt.groupBy("source", "block").applyInArrow(_flight(seed + turn), dealt.schema).drop("blocks", "block").checkpoint()
        settled.append(flown.where("p = 0 OR p = 1"))
        fly, turn = flown.where("p > 0 AND p < 1"), turn + 1
        most = 0 if blocks == 1 else 2 * blocks
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document is taken: ``id, source, size, source_size, target, copies``.

    ``sizes`` has the columns id, source and size (words). Rows that repeat source, id and size are
    one unit: all of them are taken equally often. A null source is a source of its own. Documents
    without words are drawn like the others but add nothing; in a source without any words, and in an
    empty table, nothing is taken.
    """
    shared_folder(sizes.sparkSession)
    targets = word_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    times = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    units = (
        sizes.groupBy("source", "id", "size").agg(F.count("*").alias("rows"))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("times", times)
        .select("*", F.xxhash64("id", "size").alias("place"), (F.col("size") * F.col("rows")).alias("unit_size"),
                (F.col("times") - F.floor("times")).alias("p"))
    )
    drawn = balanced_copies(units.checkpoint(), seed)
    return drawn.select("id", "source", "size", "source_size", "target", (F.floor("times") + F.col("p")).cast("long").alias("copies"), "rows")


def document_sizes(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``id, source, size``: the words of each document; null has none."""
    return docs.select(F.col(id).alias("id"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def take_mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix: each row as often as it is taken, all columns unchanged."""
    copies = mix_sources(document_sizes(docs, id, source, text)).where("copies > 0")
    copies = copies.select(F.struct("id", "source", "size").alias("key"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    sized = docs.select(F.struct("*").alias("row"))
    size = F.coalesce(F.regexp_count(f"row.{text}", F.lit(WORD)), F.lit(0)).cast("long")
    same = (F.col("key.id").eqNullSafe(F.col(f"row.{id}")) & F.col("key.source").eqNullSafe(F.col(f"row.{source}")) & (F.col("key.size") == size))
    return sized.join(copies, same).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = mix_sources(document_sizes(docs))
    each = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), each.alias("row")).drop("row")
