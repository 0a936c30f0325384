"""Watch the session loads: how many sessions are known, and how late their data comes.

Each load leaves one row of sketches, which can be merged: a HyperLogLog sketch of its session ids and
a KLL sketch of its delays. Counts over all loads so far come from these rows alone, so adding a load
never reads the rows of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.tables import SESSION_TIMESTAMP, read_table

SUMMARY_TABLE = "session_load_summaries"
ID_SKETCH_BITS = 15  # 2^15 cells: counts are off by 0.6 % (one standard error)
DELAY_SKETCH_SIZE = 800  # ranks are off by less than 0.5 %


def summarize_loads(times: DataFrame) -> DataFrame:
    """One row per ``loaded_at``: its rows, a sketch of its session ids and one of its delays in hours."""
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("loaded_at")) / 3.6e9
    return times.groupBy("loaded_at").agg(
        F.count("*").alias("n_rows"), F.count("ts").alias("n_times"), F.hll_sketch_agg("sessionId", ID_SKETCH_BITS).alias("ids"),
        F.kll_sketch_agg_double(delay, DELAY_SKETCH_SIZE).alias("delays"))


def add_loads(wh: Warehouse, times: DataFrame) -> None:
    """Store the summaries of whole loads. One that is stored already is left as it is."""
    found = summarize_loads(times)
    if wh.ensure(SUMMARY_TABLE, found.schema):
        wh.append(SUMMARY_TABLE, found)
        return
    known = wh.read(SUMMARY_TABLE).select("loaded_at")
    wh.append(SUMMARY_TABLE, summarize_loads(times.join(F.broadcast(known), "loaded_at", "left_anti")))  # one row for each load


def load_report(wh: Warehouse) -> DataFrame:
    """Sessions of each load and up to it, and the median and 95th percentile of its delays, from stored summaries."""
    so_far = F.hll_union_agg("ids").over(Window.orderBy("loaded_at"))  # over as many rows as there were loads
    late = [F.when(F.col("n_times") > 0, F.kll_sketch_get_quantile_double("delays", F.lit(p))).alias(name) for name, p in (("delay_p50", 0.5), ("delay_p95", 0.95))]
    return wh.read(SUMMARY_TABLE).select(
        "loaded_at", "n_rows", F.hll_sketch_estimate("ids").alias("n_sessions"), F.hll_sketch_estimate(so_far).alias("sessions_so_far"), *late)


def session_load_monitor(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Summarize all session loads that are not yet stored, and report on every load."""
    wh = warehouse or Warehouse.fresh(spark, "session_load_monitor")
    add_loads(wh, read_table(spark, data_dir, SESSION_TIMESTAMP))
    return load_report(wh)
