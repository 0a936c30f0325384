"""Type-2 history (slowly changing dimension) built from a sequence of load runs.

Applying runs one after another to a history table would take one job per run.
Both snapshot strategies, however, have a closed form over the ordered runs of a
key, so the whole history is computed in one pass with window functions:

* check strategy: a run opens a new version exactly when its checked columns
  differ (NULL-safe) from those of the previous non-skipped run of the key.
  Rows that were not accepted always carry the open version's checked values,
  so comparing with the previous row is the same as comparing with the open
  version.
* timestamp strategy: the open version's ``valid_from`` is the largest
  timestamp seen so far, so a run opens a new version exactly when its
  timestamp is strictly greater than every earlier one of the key.

``valid_to`` of a version is the ``valid_from`` of the next version of its key;
NULL marks the open version. The windows partition by the business key: after
the per-run deduplication a key holds at most one row per run, so a window
partition is bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class RunSources:
    """Per-run source rows, one per key and run, and the (key, run) pairs skipped."""

    rows: DataFrame
    skipped: DataFrame


def run_sources(df: DataFrame, keys: list[str], run: str, values: list[str]) -> RunSources:
    """Deduplicate each run's rows per key; a key with two different rows in a run is skipped.

    Exact repeats count once (NULL equals NULL). One aggregation with map-side
    partial aggregation.
    """
    tup = F.struct(*[F.col(c) for c in values])
    agg = df.groupBy(*keys, run).agg(F.max(tup).alias("_hi"), F.min(tup).alias("_lo"))
    agg = agg.withColumn("_ok", F.col("_hi").eqNullSafe(F.col("_lo")))
    rows = agg.where("_ok").select(*keys, run, *[F.col(f"_hi.{c}").alias(c) for c in values])
    skipped = agg.where(~F.col("_ok")).select(*keys, run, F.lit("conflicting_rows").alias("reason"))
    return RunSources(rows, skipped)


def _changed(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def check_versions(sources: DataFrame, keys: list[str], run: str, check_cols: list[str]) -> DataFrame:
    """Versions under the check strategy: all source columns plus valid_from, valid_to."""
    w = Window.partitionBy(*keys).orderBy(run)
    checked = F.struct(*[F.col(c) for c in check_cols])
    marked = sources.withColumn("_prev_run", F.lag(run).over(w)).withColumn("_prev", F.lag(checked).over(w))
    accepted = marked.where(F.col("_prev_run").isNull() | _changed(checked, F.col("_prev")))
    versions = accepted.withColumn("valid_to", F.lead(run).over(w)).withColumn("valid_from", F.col(run))
    return versions.drop("_prev_run", "_prev")


def timestamp_versions(sources: DataFrame, keys: list[str], run: str, ts: str) -> DataFrame:
    """Versions under the timestamp strategy: valid_from = ts, closed by a later ts."""
    w = Window.partitionBy(*keys).orderBy(run)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    marked = sources.withColumn("_seen", F.max(ts).over(earlier))
    accepted = marked.where(F.col("_seen").isNull() | (F.col(ts) > F.col("_seen")))
    versions = accepted.withColumn("valid_from", F.col(ts)).withColumn("valid_to", F.lead(ts).over(w))
    return versions.drop("_seen")


def as_of(versions: DataFrame, moment) -> DataFrame:
    """Versions that were open at ``moment``: valid_from <= t < valid_to (or still open)."""
    t = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def last_run(df: DataFrame, run: str) -> Column:
    """The latest run as a scalar subquery (one value, evaluated once)."""
    return df.agg(F.max(run)).scalar()


def check_changes(sources: DataFrame, keys: list[str], run: str, check_cols: list[str],
                  last: Column | None = None) -> DataFrame:
    """Label each key of the last run 'new', 'changed' or 'unchanged' against its open version.

    The open version's checked values equal those of the key's latest earlier
    non-skipped run, so two aggregations and a join replace replaying history.
    ``last`` is the last run of the raw table (default: the last run of ``sources``).
    """
    last = last_run(sources, run) if last is None else last
    current = sources.where(F.col(run) == last)
    before = sources.where(F.col(run) < last)
    prev = before.groupBy(*keys).agg(
        F.max(F.struct(F.col(run), *[F.col(c) for c in check_cols])).alias("_prev"))
    joined = current.join(prev, keys, "left")
    now = F.struct(*[F.col(c) for c in check_cols])
    then = F.struct(*[F.col(f"_prev.{c}") for c in check_cols])
    change = (F.when(F.col("_prev").isNull(), F.lit("new"))
              .when(_changed(now, then), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return joined.select(*keys, change.alias("change"))


def timestamp_changes(sources: DataFrame, keys: list[str], run: str, ts: str,
                      last: Column | None = None) -> DataFrame:
    """Label each key of the last run 'new', 'changed' (later ts) or 'ignored'."""
    last = last_run(sources, run) if last is None else last
    current = sources.where(F.col(run) == last)
    prev = sources.where(F.col(run) < last).groupBy(*keys).agg(F.max(ts).alias("_open_ts"))
    joined = current.join(prev, keys, "left")
    change = (F.when(F.col("_open_ts").isNull(), F.lit("new"))
              .when(F.col(ts) > F.col("_open_ts"), F.lit("changed"))
              .otherwise(F.lit("ignored")))
    return joined.select(*keys, change.alias("change"))


def merge_check_run(history: DataFrame | None, source: DataFrame, keys: list[str], check_cols: list[str],
                    run_ts) -> DataFrame:
    """Apply one run to a stored check-strategy history and return the new history.

    New keys open a version at ``run_ts``; a change of a checked column closes
    the open version at ``run_ts`` and opens another; anything else keeps the
    stored row as it was. Keys missing from the run stay open.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz") if not isinstance(run_ts, Column) else run_ts

    def changed(new: Column, old: Column) -> Column:
        return _changed(F.struct(*[new[c] for c in check_cols]), F.struct(*[old[c] for c in check_cols]))

    return _merge_run(history, source.withColumn("valid_from", ts), keys, changed)


def merge_timestamp_run(history: DataFrame | None, source: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Apply one run to a stored timestamp-strategy history and return the new history.

    New keys open a version at their ``ts``; a later ``ts`` closes the open version at that moment
    and opens another; an equal, older or NULL ``ts`` changes nothing.
    """
    dated = source.where(F.col(ts).isNotNull()).withColumn("valid_from", F.col(ts))
    return _merge_run(history, dated, keys, lambda new, old: new["valid_from"] > old["valid_from"])


def _merge_run(history: DataFrame | None, source: DataFrame, keys: list[str],
               changed: Callable[[Column, Column], Column]) -> DataFrame:
    """Merge rows with their ``valid_from``, one per key, into the open versions of a history."""
    source = source.withColumn("valid_to", F.lit(None).cast(source.schema["valid_from"].dataType))
    if history is None:
        return source
    new, old = F.col("_new"), F.col("_old")
    pairs = source.select(F.struct(*history.columns).alias("_new")).join(
        history.where(F.col("valid_to").isNull()).select(F.struct(*history.columns).alias("_old")),
        reduce(and_, [new[k].eqNullSafe(old[k]) for k in keys]), "full_outer")
    opens = new.isNotNull() & (old.isNull() | F.coalesce(changed(new, old), F.lit(False)))
    stored = F.when(opens & old.isNotNull(), old.withField("valid_to", new["valid_from"])).otherwise(old)
    versions = pairs.select(F.explode(F.array(stored, F.when(opens, new))).alias("_v")).where(F.col("_v").isNotNull())
    return history.where(F.col("valid_to").isNotNull()).unionByName(versions.select("_v.*"))
