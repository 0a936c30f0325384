"""Jobs over the appended daily weather table (``weather_history``).

Daily load runs append rows stamped with ``loaded_at``; a later run may reload a
day with revised values. Most jobs first resolve the table to its current state
(one row per location and day, from the latest run; ambiguous keys are left out)
and then compute metrics, data tests, gaps or type-2 history on it.

Each job is a function of ``(spark, data_dir, **parameters)`` returning a
DataFrame; jobs that write tables publish them into a fresh warehouse under the
session's shared folder and return the published table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import composite_key, date_offset
from tidewater.operators import history as H
from tidewater.operators import quality as Q
from tidewater.operators.current import CurrentState, resolve_current
from tidewater.operators.season import anomalies
from tidewater.operators.windows import day_gaps, weather_metrics_of
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.tables import DAILY_COLUMNS, SESSION_TIMESTAMP, WEATHER_HISTORY, read_table

HISTORY_COLUMNS = DAILY_COLUMNS + ["loaded_at"]
KEY = ["location_name", "date"]
VALUE_COLUMNS = [c for c in DAILY_COLUMNS if c not in KEY]
SNAPSHOT_CHECK_COLUMNS = ["temp_mean", "weather_code"]
METRICS_NOT_NULL = ["location_name", "date", "moving_avg_7d", "cumulative_rainfall"]


# ----------------------------------------------------------------------------- current state
def current_state(history: DataFrame) -> CurrentState:
    """Latest run per (location_name, date); ambiguous keys reported separately."""
    return resolve_current(history.select(*HISTORY_COLUMNS), KEY, "loaded_at", VALUE_COLUMNS)


def current_history(history: DataFrame) -> DataFrame:
    return current_state(history).rows.select(*HISTORY_COLUMNS)


def current_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per location and day of the appended weather table."""
    return current_history(read_table(spark, data_dir, WEATHER_HISTORY))


def ambiguous_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest run wrote two different rows; they have no current row."""
    return current_state(read_table(spark, data_dir, WEATHER_HISTORY)).ambiguous


CURRENT_HISTORY_SQL = """
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean,
       precipitation, weather_code, loaded_at
FROM (
  SELECT DISTINCT * FROM weather_history
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY location_name, date)
)
QUALIFY count(*) OVER (PARTITION BY location_name, date) = 1
"""


# ----------------------------------------------------------------------------- metrics
def weather_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row moving average of temp_mean and running rainfall per location and day."""
    return weather_metrics_of(current_weather_history(spark, data_dir))


WEATHER_METRICS_SQL = f"""
WITH cur AS ({CURRENT_HISTORY_SQL})
SELECT location_name, date, temp_mean,
       avg(temp_mean) OVER (PARTITION BY location_name ORDER BY date
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
       sum(precipitation) OVER (PARTITION BY location_name ORDER BY date
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rainfall
FROM cur
"""


def seasonal_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's mean temperature lies from its location's own yearly curve and trend."""
    points = current_weather_history(spark, data_dir).where(F.col("temp_mean").isNotNull())
    return anomalies(points, "location_name", "date", "temp_mean")


def metrics_tests(metrics: DataFrame) -> DataFrame:
    """The metrics table's five data tests as one report."""
    return Q.stack([
        Q.not_null_tests(metrics, METRICS_NOT_NULL),
        Q.unique_combination_test(metrics, KEY),
    ])


def metrics_quality_gate(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Report of the five metrics tests: four not-null tests and the key's uniqueness.

    With a warehouse, the report is stored there as ``metrics_tests``, and a failed test then
    raises ``QualityGateFailed``. Without one, the report is only returned.
    """
    report = metrics_tests(weather_metrics(spark, data_dir))
    return warehouse.gate("metrics_tests", report) if warehouse else report


METRICS_QUALITY_GATE_SQL = f"""
WITH m AS ({WEATHER_METRICS_SQL}),
nn AS (
  SELECT 'not_null' AS test_name, c.column_list,
         CASE c.column_list
           WHEN 'location_name' THEN (SELECT count(*) FROM m WHERE location_name IS NULL)
           WHEN 'date' THEN (SELECT count(*) FROM m WHERE date IS NULL)
           WHEN 'moving_avg_7d' THEN (SELECT count(*) FROM m WHERE moving_avg_7d IS NULL)
           ELSE (SELECT count(*) FROM m WHERE cumulative_rainfall IS NULL) END AS failures
  FROM (VALUES ('location_name'), ('date'), ('moving_avg_7d'), ('cumulative_rainfall')) c(column_list)
),
uq AS (
  SELECT 'unique_combination' AS test_name, 'location_name,date' AS column_list, count(*) AS failures
  FROM (SELECT location_name, date FROM m GROUP BY ALL HAVING count(*) > 1)
)
SELECT test_name, column_list, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (SELECT * FROM nn UNION ALL SELECT * FROM uq)
"""


def build_weather_metrics(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                          run_ts: str | None = None) -> DataFrame:
    """Build the metrics table, test it, and snapshot the raw table when the tests pass.

    The metrics table is replaced first (write, then publish). Its five data tests
    are stored as the ``metrics_tests`` report. A failing test blocks the type-2
    snapshot of ``weather_history`` but keeps the new metrics table. Returns the
    published metrics table.
    """
    wh = warehouse or Warehouse.fresh(spark, "build_weather_metrics")
    history = read_table(spark, data_dir, WEATHER_HISTORY)
    wh.replace("avg_weather_metrics", weather_metrics_of(current_history(history)), skip_empty=False)
    metrics = wh.read("avg_weather_metrics")
    wh.replace("metrics_tests", metrics_tests(metrics), skip_empty=False)
    report = [tuple(r) for r in wh.read("metrics_tests").collect()]
    if all(r[-1] for r in report):
        wh.replace("weather_status_snapshot", weather_history_versions(history), skip_empty=False)
    return metrics


# ----------------------------------------------------------------------------- gaps and ranges
def history_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days in each location's current history, between its first and last day."""
    cur = current_weather_history(spark, data_dir)
    return day_gaps(cur, "location_name", "date")


HISTORY_DAY_GAPS_SQL = f"""
WITH cur AS ({CURRENT_HISTORY_SQL}),
span AS (SELECT location_name, min(date) AS lo, max(date) AS hi FROM cur GROUP BY 1),
days AS (SELECT location_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT location_name, d AS missing_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.location_name = days.location_name AND cur.date = days.d)
"""


def trailing_sixty_days(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Forecast input: current daily maxima with date >= as_of - 60 (no upper bound)."""
    cur = current_weather_history(spark, data_dir)
    return trailing_window(cur, as_of).select("location_name", "date", "temp_max")


def trailing_window(daily: DataFrame, as_of: str, days: int = 60) -> DataFrame:
    return daily.where(F.col("date") >= date_offset(as_of, -days))


TRAILING_SIXTY_DAYS_SQL = f"""
WITH cur AS ({CURRENT_HISTORY_SQL})
SELECT location_name, date, temp_max FROM cur WHERE date >= DATE '2025-12-31' - INTERVAL 60 DAY
"""


def history_date_range(spark: SparkSession, data_dir: str, start: str = "2025-11-01",
                       end: str = "2025-11-08") -> DataFrame:
    """Every stored row with start <= date < end (half-open; the end day is excluded)."""
    h = read_table(spark, data_dir, WEATHER_HISTORY).select(*HISTORY_COLUMNS)
    return h.where(in_range(start, end))


def in_range(start: str, end: str, col: str = "date"):
    return (F.col(col) >= F.lit(start).cast("date")) & (F.col(col) < F.lit(end).cast("date"))


HISTORY_DATE_RANGE_SQL = """
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precipitation,
       weather_code, loaded_at
FROM weather_history WHERE date >= DATE '2025-11-01' AND date < DATE '2025-11-08'
"""


def delete_history_days(spark: SparkSession, data_dir: str, start: str = "2025-11-01",
                        end: str = "2025-11-08", warehouse: Warehouse | None = None) -> DataFrame:
    """Load the weather table, then delete a half-open range of days from it.

    The table is stored by month. Only months that lose rows are written again, to a new folder, and are
    published after that, so a failure keeps the old rows. Rows with a NULL date are kept. Returns the
    stored table after the delete.
    """
    wh = warehouse or Warehouse.fresh(spark, "delete_history_days")
    raw = read_table(spark, data_dir, WEATHER_HISTORY).select(*HISTORY_COLUMNS)
    by_month = raw.withColumn("month", F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none")))
    if wh.ensure(WEATHER_HISTORY, by_month.schema, partition_by=["month"]):
        wh.replace_partitions(WEATHER_HISTORY, by_month, "month")
    stored = wh.read(WEATHER_HISTORY)
    lost = F.coalesce(in_range(start, end), F.lit(False))
    touched = stored.where(lost).select("month").distinct()
    wh.replace_partitions(WEATHER_HISTORY, stored.join(touched, "month", "left_semi").where(~lost), "month", scope=touched)
    return wh.read(WEATHER_HISTORY).select(*HISTORY_COLUMNS)


DELETE_HISTORY_DAYS_SQL = """
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precipitation,
       weather_code, loaded_at
FROM weather_history WHERE NOT coalesce(date >= DATE '2025-11-01' AND date < DATE '2025-11-08', false)
"""


# ----------------------------------------------------------------------------- key audits
def audit_history_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared (location_name, date) key: NULL parts and duplicated pairs."""
    h = read_table(spark, data_dir, WEATHER_HISTORY)
    nulls = h.agg(F.count_if(F.col("location_name").isNull() | F.col("date").isNull()).alias("failures")) \
        .select(F.lit("not_null_key").alias("test_name"), "failures")
    dups = Q.duplicate_groups(h, KEY).agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("unique_key").alias("test_name"), "failures")
    both = nulls.unionByName(dups)
    return both.select("test_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))


AUDIT_HISTORY_KEY_SQL = """
SELECT 'not_null_key' AS test_name, count(*)::BIGINT AS failures, count(*) = 0 AS passed
FROM weather_history WHERE location_name IS NULL OR date IS NULL
UNION ALL
SELECT 'unique_key', count(*)::BIGINT, count(*) = 0
FROM (SELECT location_name, date FROM weather_history GROUP BY ALL HAVING count(*) > 1)
"""


def check_location_day_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-day pairs stored more than once, with their row count."""
    h = read_table(spark, data_dir, WEATHER_HISTORY)
    return Q.duplicate_groups(h, KEY).select("location_name", "date", F.col("n_rows").cast("long"))


CHECK_LOCATION_DAY_UNIQUE_SQL = """
SELECT location_name, date, count(*) AS n_rows FROM weather_history GROUP BY ALL HAVING count(*) > 1
"""


def profile_history_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per column of the stored weather table, in one pass."""
    h = read_table(spark, data_dir, WEATHER_HISTORY).select(*HISTORY_COLUMNS)
    return Q.null_profile(h)


PROFILE_HISTORY_NULLS_SQL = """
SELECT column_name, null_count, row_count FROM (
  SELECT count(*) AS row_count,
         count(*) - count(location_name) AS location_name, count(*) - count(latitude) AS latitude,
         count(*) - count(longitude) AS longitude, count(*) - count(date) AS date,
         count(*) - count(temp_max) AS temp_max, count(*) - count(temp_min) AS temp_min,
         count(*) - count(temp_mean) AS temp_mean, count(*) - count(precipitation) AS precipitation,
         count(*) - count(weather_code) AS weather_code, count(*) - count(loaded_at) AS loaded_at
  FROM weather_history
) UNPIVOT (null_count FOR column_name IN (location_name, latitude, longitude, date, temp_max,
                                          temp_min, temp_mean, precipitation, weather_code, loaded_at))
"""


def count_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written by every load run of the appended weather and session tables."""
    parts = []
    for name in (WEATHER_HISTORY, SESSION_TIMESTAMP):
        t = read_table(spark, data_dir, name)
        parts.append(t.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "loaded_at", "n_rows"))
    return parts[0].unionByName(parts[1])


COUNT_LOADED_ROWS_SQL = """
SELECT 'weather_history' AS table_name, loaded_at, count(*) AS n_rows FROM weather_history GROUP BY ALL
UNION ALL
SELECT 'session_timestamp', loaded_at, count(*) FROM session_timestamp GROUP BY ALL
"""


# ----------------------------------------------------------------------------- type-2 history
def history_run_sources(history: DataFrame) -> H.RunSources:
    h = history.select(*HISTORY_COLUMNS)
    return H.run_sources(h, KEY, "loaded_at", VALUE_COLUMNS)


def weather_history_versions(history: DataFrame) -> DataFrame:
    """Type-2 history of every location-day, versioned on temp_mean and weather_code."""
    src = history_run_sources(history).rows
    versions = H.check_versions(src, KEY, "loaded_at", SNAPSHOT_CHECK_COLUMNS)
    return versions.select(
        *DAILY_COLUMNS,
        composite_key(F.col("location_name"), F.col("date")).alias("snapshot_key"),
        "valid_from", "valid_to",
    )


def weather_snapshot(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type-2 history of each location-day over all load runs of weather_history.

    The history is published only after all of it was written; a run that fails keeps the old one.
    """
    wh = warehouse or Warehouse.fresh(spark, "weather_snapshot")
    wh.replace("weather_status_snapshot", weather_history_versions(read_table(spark, data_dir, WEATHER_HISTORY)), skip_empty=False)
    return wh.read("weather_status_snapshot")


WEATHER_RUN_SOURCES_SQL = """
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precipitation,
       weather_code, loaded_at
FROM (SELECT DISTINCT * FROM weather_history)
QUALIFY count(*) OVER (PARTITION BY location_name, date, loaded_at) = 1
"""

WEATHER_SNAPSHOT_SQL = f"""
WITH src AS ({WEATHER_RUN_SOURCES_SQL}),
marked AS (
  SELECT *, lag(loaded_at) OVER w AS prev_run,
         lag(temp_mean) OVER w AS prev_mean, lag(weather_code) OVER w AS prev_code
  FROM src WINDOW w AS (PARTITION BY location_name, date ORDER BY loaded_at)
),
acc AS (
  SELECT * FROM marked
  WHERE prev_run IS NULL OR temp_mean IS DISTINCT FROM prev_mean OR weather_code IS DISTINCT FROM prev_code
)
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precipitation,
       weather_code, location_name || '-' || strftime(date, '%Y-%m-%d') AS snapshot_key,
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY location_name, date ORDER BY loaded_at) AS valid_to
FROM acc
"""


def weather_as_of(spark: SparkSession, data_dir: str, t: str = "2025-11-15 00:00:00") -> DataFrame:
    """The weather type-2 history as it stood at moment ``t``."""
    versions = weather_history_versions(read_table(spark, data_dir, WEATHER_HISTORY))
    return H.as_of(versions, t).select(*DAILY_COLUMNS, "valid_from")


WEATHER_AS_OF_SQL = f"""
SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precipitation,
       weather_code, valid_from
FROM ({WEATHER_SNAPSHOT_SQL})
WHERE valid_from <= TIMESTAMP '2025-11-15 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-11-15 00:00:00')
"""


def detect_weather_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each location-day of the newest load new, changed or unchanged."""
    history = read_table(spark, data_dir, WEATHER_HISTORY)
    src = history_run_sources(history).rows
    last = H.last_run(history, "loaded_at")
    return H.check_changes(src, KEY, "loaded_at", SNAPSHOT_CHECK_COLUMNS, last=last)


DETECT_WEATHER_CHANGES_SQL = f"""
WITH src AS ({WEATHER_RUN_SOURCES_SQL}),
l AS (SELECT max(loaded_at) AS last_run FROM weather_history),
cur AS (SELECT src.* FROM src, l WHERE loaded_at = l.last_run),
prev AS (
  SELECT location_name, date, arg_max(struct_pack(m := temp_mean, c := weather_code), loaded_at) AS p
  FROM src, l WHERE loaded_at < l.last_run GROUP BY ALL
)
SELECT c.location_name, c.date,
       CASE WHEN p.location_name IS NULL THEN 'new'
            WHEN c.temp_mean IS DISTINCT FROM p.p.m OR c.weather_code IS DISTINCT FROM p.p.c
              THEN 'changed' ELSE 'unchanged' END AS change
FROM cur c
LEFT JOIN prev p USING (location_name, date)
"""
