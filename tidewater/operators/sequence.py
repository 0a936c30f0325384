"""Gap-free sequential ids in a given order, at any table size.

``monotonically_increasing_id`` has gaps between partitions and a global window
without a partition key pulls every row into one task. Instead:

1. approximate quantiles of the order column give split points, read once as plain
   values, so the bucket of a row depends on its key alone;
2. ``row_number`` counts the rows inside each bucket;
3. the number of rows in all buckets before it (one row per bucket, broadcast) is added.

The order column must be numeric, and unique for the ids to be deterministic. Rows
with a NULL key come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(key: Column, splits: list, first: int = 0) -> Column:
    """Number of splits that are at most ``key``, found by halving."""
    if not splits:
        return F.lit(first)
    half = len(splits) // 2
    return F.when(key < splits[half], _bucket(key, splits[:half], first)).otherwise(_bucket(key, splits[half + 1:], first + half + 1))


def sequential_ids(df: DataFrame, order: str, name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order`` (a long, no gaps, no repeats)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)]
    found = df.agg(F.percentile_approx(order, shares)).first()[0] if shares else None
    key = F.col(order)
    bucket = F.when(key.isNull(), 0).otherwise(_bucket(key, sorted(set(found or []))))
    counts = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(order)) - 1
    numbered = df.withColumn("_bucket", bucket).join(F.broadcast(offsets), "_bucket").withColumn("_place", place)
    return numbered.withColumn(name, (F.col("_offset") + F.col("_place")).cast("long")).drop("_bucket", "_offset", "_place")
