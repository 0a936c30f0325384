"""Resolve an append-only table to its current state.

Daily loads append rows; a later load of the same key supersedes earlier ones.
The current row of a key is the row written by the latest load. Exact repeats of
that row count once. If the latest load wrote two different rows for the key,
the key is ambiguous and has no current row.

The whole resolution is a single hash-partitioned aggregation: for every key we
keep the largest and the smallest ``(version, values...)`` tuple, where the
smallest uses the negated version so that both land on the latest load. The two
tuples agree exactly when the latest load holds one distinct row. Partial
aggregation runs before the shuffle, so even a key that holds a large share of
all rows reaches the reducer as one tuple per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class CurrentState:
    """Current rows and the keys left out because their latest load disagrees."""

    rows: DataFrame
    ambiguous: DataFrame


def _version_rank(col: Column, dtype: str) -> Column:
    """A numeric rank of the version column whose negation sorts versions backwards."""
    if dtype == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
    if dtype == "timestamp":
        return F.unix_micros(col)
    if dtype == "date":
        return F.unix_date(col).cast("long")
    return col.cast("long")


def resolve_current(df: DataFrame, keys: list[str], version: str,
                    values: list[str] | None = None) -> CurrentState:
    """Latest version per key; ambiguous keys are reported rather than guessed.

    ``values`` are the columns carried to the output (default: all but keys and
    version). NULL values compare equal to NULL, so a repeated row with NULLs is
    still a repeat.
    """
    if values is None:
        values = [c for c in df.columns if c not in keys and c != version]
    dtype = dict(df.dtypes)[version]
    rank = _version_rank(F.col(version), dtype)
    newest = F.struct(rank.alias("_v"), *[F.col(c) for c in values])
    oldest_of_newest = F.struct((-rank).alias("_v"), *[F.col(c) for c in values])
    agg = df.groupBy(*keys).agg(
        F.max(newest).alias("_hi"),
        F.min(oldest_of_newest).alias("_lo"),
        F.max(F.col(version)).alias(version),
    )
    same = F.struct(*[F.col(f"_hi.{c}") for c in values]).eqNullSafe(
        F.struct(*[F.col(f"_lo.{c}") for c in values]))
    agg = agg.withColumn("_ok", same)
    rows = agg.where(F.col("_ok")).select(*keys, *[F.col(f"_hi.{c}").alias(c) for c in values], version)
    ambiguous = agg.where(~F.col("_ok")).select(*keys, version)
    return CurrentState(rows=rows, ambiguous=ambiguous)


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` tuple.

    Used where the order columns break every tie (for example ``fetched_at`` and
    ``payload_id``), so no ambiguity can arise. One partial/final aggregation.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])
