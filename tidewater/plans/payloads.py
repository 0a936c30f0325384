"""Jobs over landed weather API payloads and the configured location set.

Payloads land as one row per API response (re-landed copies repeat the whole
row). These jobs validate and flatten them, keep the freshest value per location
and day, rebuild the daily table from each location's newest payload, and plan
the next run's API requests from the location set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import history as H
from tidewater.operators import quality as Q
from tidewater.operators.windows import day_gaps, weather_metrics_of
from tidewater.plans.weather import (
    CURRENT_HISTORY_SQL,
    KEY,
    SNAPSHOT_CHECK_COLUMNS,
    current_weather_history,
    metrics_tests,
)
from tidewater.sinks.warehouse import LoadResult, Warehouse
from tidewater.sources import payloads as P
from tidewater.sources.locations import expand, malformed, request_plan
from tidewater.sources.tables import (
    DAILY_COLUMNS,
    DAILY_SCHEMA,
    LOCATIONS,
    SINGLE_LOCATION_SCHEMA,
    WEATHER_HISTORY,
    WEATHER_PAYLOADS,
    read_table,
)
from tidewater.functions.text import composite_key

DAILY_TABLE = "weather_historical"
STORED_HISTORY = "weather_history"
MEASURES = ["temp_max", "temp_min", "temp_mean", "precipitation", "weather_code"]


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_PAYLOADS)


# ----------------------------------------------------------------------------- flatten and validate
def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid payload and day; invalid payloads give no rows."""
    return P.flatten_valid(_payloads(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that cannot be flattened, with the reason."""
    return P.invalid_payloads(_payloads(spark, data_dir))


PAYLOAD_CHECK_SQL = """
SELECT *, CASE
    WHEN daily IS NULL THEN 'null_daily'
    WHEN daily.time IS NULL OR daily.temperature_2m_max IS NULL OR daily.temperature_2m_min IS NULL
         OR daily.precipitation_sum IS NULL OR daily.weather_code IS NULL THEN 'null_array'
    WHEN len(daily.temperature_2m_max) <> len(daily.time) OR len(daily.temperature_2m_min) <> len(daily.time)
         OR len(daily.precipitation_sum) <> len(daily.time) OR len(daily.weather_code) <> len(daily.time)
         OR coalesce(len(daily.temperature_2m_mean) <> len(daily.time), false) THEN 'ragged'
  END AS reason
FROM (SELECT DISTINCT ON (payload_id) * FROM weather_payloads)
"""

FLATTEN_PAYLOADS_SQL = f"""
WITH v AS ({PAYLOAD_CHECK_SQL}),
idx AS (SELECT v.*, generate_subscripts(v.daily.time, 1) AS i FROM v WHERE reason IS NULL)
SELECT payload_id, fetched_at, location_name, latitude, longitude,
       CAST(daily.time[i] AS DATE) AS date, daily.temperature_2m_max[i] AS temp_max,
       daily.temperature_2m_min[i] AS temp_min, daily.temperature_2m_mean[i] AS temp_mean,
       daily.precipitation_sum[i] AS precipitation, daily.weather_code[i] AS weather_code
FROM idx
"""

VALIDATE_PAYLOADS_SQL = f"""
SELECT payload_id, location_name, reason FROM ({PAYLOAD_CHECK_SQL}) WHERE reason IS NOT NULL
"""


# ----------------------------------------------------------------------------- freshest values
def latest_payload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day, the values of the most recent fetch covering it."""
    return P.latest_payload_days(_payloads(spark, data_dir))


LATEST_PAYLOAD_DAYS_SQL = f"""
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precipitation,
       weather_code, fetched_at, payload_id
FROM ({FLATTEN_PAYLOADS_SQL})
QUALIFY row_number() OVER (PARTITION BY location_name, date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""


def fill_history_gaps(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fill days that a location's stored history lacks from the newest payload that covers them.

    The rows join the stored table as one new batch, so all of them appear or none, and rows that were
    there stay as they are. Their ``loaded_at`` is the time of the fetch. Days that no payload covers
    are listed in ``open_history_gaps``. A second run finds nothing left to fill.
    """
    wh = warehouse or Warehouse.fresh(spark, "fill_history_gaps")
    if not wh.exists(STORED_HISTORY):
        wh.keep_batch(STORED_HISTORY, read_table(spark, data_dir, WEATHER_HISTORY), 0)
    stored = wh.read(STORED_HISTORY)
    gaps = day_gaps(stored, "location_name", "date", "date")
    covered = P.flatten(P.valid_payloads(_payloads(spark, data_dir))).join(gaps, KEY, "left_semi")
    fills = wh.read_staged(wh.stage("history_fills", P.latest_days(covered).select(*DAILY_COLUMNS, "payload_id", "fetched_at")))
    wh.replace("open_history_gaps", gaps.join(fills, KEY, "left_anti"), skip_empty=False)
    last_batch = stored.agg(F.max("batch_id")).first()[0] or 0
    wh.keep_batch(STORED_HISTORY, fills.select(*DAILY_COLUMNS, F.col("fetched_at").alias("loaded_at")), last_batch + 1)
    return fills.drop("fetched_at")


FILL_HISTORY_GAPS_SQL = f"""
SELECT p.location_name, p.latitude, p.longitude, p.date, p.temp_max, p.temp_min, p.temp_mean, p.precipitation,
       p.weather_code, p.payload_id
FROM ({LATEST_PAYLOAD_DAYS_SQL}) p
JOIN (SELECT location_name, min(date) AS lo, max(date) AS hi FROM weather_history GROUP BY 1) s
  ON p.location_name = s.location_name AND p.date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM weather_history h WHERE h.location_name = p.location_name AND h.date = p.date)
"""


def payload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days whose values were revised between successive fetches."""
    return P.payload_corrections(_payloads(spark, data_dir))


PAYLOAD_CORRECTIONS_SQL = f"""
WITH f AS ({FLATTEN_PAYLOADS_SQL})
SELECT location_name, date, count(DISTINCT payload_id) AS n_fetches,
       count(DISTINCT struct_pack(a := temp_max, b := temp_min, c := temp_mean, d := precipitation,
                                  e := weather_code)) AS n_versions,
       arg_min(struct_pack(v := temp_max), struct_pack(f := fetched_at, p := payload_id)).v AS first_temp_max,
       arg_max(struct_pack(v := temp_max), struct_pack(f := fetched_at, p := payload_id)).v AS last_temp_max
FROM f GROUP BY ALL
HAVING count(DISTINCT payload_id) >= 2 AND n_versions >= 2
"""


def reconcile_history_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: keys on both sides, mismatching keys, and keys on one side only."""
    hist = current_weather_history(spark, data_dir).select(*KEY, *[F.col(c).alias(f"h_{c}") for c in MEASURES]) \
        .withColumn("_h", F.lit(True))
    pay = P.latest_payload_days(_payloads(spark, data_dir)) \
        .select(*KEY, *[F.col(c).alias(f"p_{c}") for c in MEASURES]).withColumn("_p", F.lit(True))
    both = hist.join(pay, KEY, "full_outer")
    common = F.col("_h").isNotNull() & F.col("_p").isNotNull()
    same = F.struct(*[F.col(f"h_{c}") for c in MEASURES]).eqNullSafe(F.struct(*[F.col(f"p_{c}") for c in MEASURES]))
    return both.groupBy("location_name").agg(
        F.count_if(common).alias("n_common"),
        F.count_if(common & ~same).alias("n_mismatch"),
        F.count_if(F.col("_p").isNull()).alias("n_history_only"),
        F.count_if(F.col("_h").isNull()).alias("n_payload_only"),
    )


RECONCILE_HISTORY_PAYLOADS_SQL = f"""
WITH h AS ({CURRENT_HISTORY_SQL}), p AS ({LATEST_PAYLOAD_DAYS_SQL}),
j AS (
  SELECT coalesce(h.location_name, p.location_name) AS location_name,
         h.location_name IS NOT NULL AS in_h, p.location_name IS NOT NULL AS in_p,
         (h.temp_max IS DISTINCT FROM p.temp_max OR h.temp_min IS DISTINCT FROM p.temp_min
          OR h.temp_mean IS DISTINCT FROM p.temp_mean OR h.precipitation IS DISTINCT FROM p.precipitation
          OR h.weather_code IS DISTINCT FROM p.weather_code) AS differs
  FROM h FULL OUTER JOIN p ON h.location_name = p.location_name AND h.date = p.date
)
SELECT location_name, count(*) FILTER (in_h AND in_p) AS n_common,
       count(*) FILTER (in_h AND in_p AND differs) AS n_mismatch,
       count(*) FILTER (in_h AND NOT in_p) AS n_history_only,
       count(*) FILTER (in_p AND NOT in_h) AS n_payload_only
FROM j GROUP BY ALL
"""


# ----------------------------------------------------------------------------- refreshes
def daily_key_checks():
    """Audit run on a staged daily table before it is published: its key is complete and unique."""
    return [
        lambda df: Q.not_null_tests(df, KEY),
        lambda df: Q.unique_combination_test(df, KEY),
    ]


def refresh_daily_table(wh: Warehouse, payloads: DataFrame, table: str = DAILY_TABLE) -> LoadResult:
    """Full refresh of the daily table from each location's newest valid payload.

    Invalid payloads are quarantined into ``payload_quarantine``. The batch is
    checked against the table's schema before any write, written to a new
    version, audited on its key and published; an empty batch changes nothing.
    """
    batch = P.refreshed_daily(payloads)
    wh.check_schema(table, batch)
    wh.replace("payload_quarantine", P.invalid_payloads(payloads), skip_empty=False)
    return wh.replace(table, batch, checks=daily_key_checks())


def refresh_all_locations(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the daily table from every location's newest valid payload, replacing it whole."""
    wh = warehouse or Warehouse.fresh(spark, "refresh_all_locations")
    wh.ensure(DAILY_TABLE, DAILY_SCHEMA)
    refresh_daily_table(wh, _payloads(spark, data_dir))
    return wh.read(DAILY_TABLE)


REFRESHED_DAILY_SQL = f"""
WITH f AS ({FLATTEN_PAYLOADS_SQL}),
win AS (
  SELECT payload_id FROM ({PAYLOAD_CHECK_SQL}) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precipitation, weather_code
FROM f WHERE payload_id IN (SELECT payload_id FROM win)
"""


def refresh_single_location(spark: SparkSession, data_dir: str, location: str = "Varrow Bay",
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the one-location daily table from that location's newest valid payload.

    The table is created if absent; an empty batch (no valid payload, or empty
    arrays) leaves it unchanged; otherwise all rows are replaced in one publish.
    """
    wh = warehouse or Warehouse.fresh(spark, "refresh_single_location")
    table = "weather_single_location"
    wh.ensure(table, SINGLE_LOCATION_SCHEMA)
    payloads = _payloads(spark, data_dir).where(F.col("location_name") == F.lit(location))
    batch = P.refreshed_daily(payloads).select(
        *[F.col(f.name).cast(f.dataType) for f in SINGLE_LOCATION_SCHEMA.fields])
    wh.replace(table, batch, checks=[lambda df: Q.unique_test(df, "date")])
    return wh.read(table)


REFRESH_SINGLE_LOCATION_SQL = f"""
SELECT latitude, longitude, date, temp_max, temp_min, precipitation, weather_code
FROM ({FLATTEN_PAYLOADS_SQL})
WHERE payload_id IN (
  SELECT payload_id FROM ({PAYLOAD_CHECK_SQL}) WHERE reason IS NULL AND location_name = 'Varrow Bay'
  QUALIFY row_number() OVER (ORDER BY fetched_at DESC, payload_id DESC) = 1)
"""


def metrics_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving average and running rainfall on the daily table rebuilt from payloads."""
    return weather_metrics_of(P.refreshed_daily(_payloads(spark, data_dir)))


METRICS_FROM_PAYLOADS_SQL = f"""
SELECT location_name, date, temp_mean,
       avg(temp_mean) OVER (PARTITION BY location_name ORDER BY date
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
       sum(precipitation) OVER (PARTITION BY location_name ORDER BY date
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rainfall
FROM ({REFRESHED_DAILY_SQL})
"""


def snapshot_daily(wh: Warehouse, daily: DataFrame, run_ts: dt.datetime) -> None:
    """Merge a run's daily table into its stored type-2 history on temp_mean and weather_code."""
    snapshot = "weather_status_snapshot"
    source = daily.select(*DAILY_COLUMNS).withColumn("snapshot_key", composite_key(F.col("location_name"), F.col("date")))
    stored = wh.read(snapshot) if wh.exists(snapshot) else None
    wh.replace(snapshot, H.merge_check_run(stored, source, KEY, SNAPSHOT_CHECK_COLUMNS, run_ts), skip_empty=False)


def nightly_weather_run(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """The nightly job: refresh the daily table, then build, test and snapshot metrics.

    One run time is fixed at the start and used for the whole run. Metrics start
    from the published daily table, so they only see a committed load. The five
    metrics tests are stored as ``metrics_tests``; when they pass, the refreshed
    daily table is merged into its type-2 snapshot on temp_mean and weather_code.
    Returns the published metrics table.
    """
    wh = warehouse or Warehouse.fresh(spark, "nightly_weather_run")
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    wh.ensure(DAILY_TABLE, DAILY_SCHEMA)
    refresh_daily_table(wh, _payloads(spark, data_dir))
    daily = wh.read(DAILY_TABLE)
    wh.replace("avg_weather_metrics", weather_metrics_of(daily), skip_empty=False)
    metrics = wh.read("avg_weather_metrics")
    wh.replace("metrics_tests", metrics_tests(metrics), skip_empty=False)
    if all(r["passed"] for r in wh.read("metrics_tests").collect()):
        snapshot_daily(wh, daily, run_ts)
    return metrics


# ----------------------------------------------------------------------------- locations
def expand_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per well-formed configured location: name, latitude, longitude."""
    return expand(read_table(spark, data_dir, LOCATIONS))


def malformed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured locations whose coordinates are not exactly two numbers."""
    return malformed(read_table(spark, data_dir, LOCATIONS))


EXPAND_LOCATIONS_SQL = """
SELECT location_name, coords[1] AS latitude, coords[2] AS longitude FROM locations
WHERE len(coords) = 2 AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL
"""


def plan_location_requests(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """One trailing-60-day API request per well-formed location for the run day ``as_of``."""
    return request_plan(expand(read_table(spark, data_dir, LOCATIONS)), as_of)


PLAN_LOCATION_REQUESTS_SQL = f"""
SELECT location_name, latitude, longitude, CAST(DATE '2025-12-31' - INTERVAL 60 DAY AS DATE) AS start_date,
       CAST(DATE '2025-12-31' - INTERVAL 1 DAY AS DATE) AS end_date,
       ['temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'precipitation_sum',
        'weather_code'] AS measures,
       'America/Los_Angeles' AS timezone
FROM ({EXPAND_LOCATIONS_SQL})
"""
