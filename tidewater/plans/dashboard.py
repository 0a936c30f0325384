"""The daily run behind the weather dashboard: from API answers to metrics and forecasts in one table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import forecast as M
from tidewater.operators.windows import weather_metrics_of
from tidewater.plans.api_runs import answered
from tidewater.plans.forecasting import HORIZON, LEVEL, MODEL_TABLE
from tidewater.plans.payloads import DAILY_TABLE, EXPAND_LOCATIONS_SQL, daily_key_checks, snapshot_daily
from tidewater.plans.weather import metrics_tests
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.locations import expand, request_plan
from tidewater.sources.payloads import MEASURE_NAMES
from tidewater.sources.tables import API_ANSWERS, DAILY_SCHEMA, LOCATIONS, read_table

DASHBOARD_TABLE = "weather_dashboard"


def answered_days(runs: DataFrame) -> DataFrame:
    """The daily table's rows of all runs without a problem."""
    days = F.arrays_zip(*(F.col(f"daily.{name}").alias(name) for name in ("time", *MEASURE_NAMES)))
    each = runs.where("problem IS NULL").select("location_name", "latitude", "longitude", F.explode(days).alias("day"))
    # weather codes may be sent as 61.0
    measures = (F.col(f"day.{sent}").try_cast("double").cast(DAILY_SCHEMA[name].dataType).alias(name) for sent, name in MEASURE_NAMES.items())
    return each.select("location_name", "latitude", "longitude", F.to_date("day.time").alias("date"), *measures)


def dashboard_rows(daily: DataFrame, model: DataFrame) -> DataFrame:
    """Metrics of every day, tagged ACTUAL, over each location's forecasts, tagged FORECAST."""
    actual = weather_metrics_of(daily).join(daily.select("location_name", "date", "temp_max"), ["location_name", "date"])
    ahead = M.predict(model, "location_name", HORIZON, LEVEL).withColumn("data_type", F.lit("FORECAST"))
    return actual.withColumn("data_type", F.lit("ACTUAL")).unionByName(ahead, allowMissingColumns=True).select(
        "location_name", "date", "data_type", "temp_max", "temp_mean", "moving_avg_7d", "cumulative_rainfall", "forecast", "lower_bound", "upper_bound")


def refresh_weather_dashboard(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31", warehouse: Warehouse | None = None) -> DataFrame:
    """Request every location's 60 days before ``as_of``, refresh the daily table, and publish metrics and forecasts together.

    Raw answers are landed first. Runs without a usable answer are listed in ``failed_runs`` and give no
    rows. The metrics' tests are reported in ``metrics_tests``; once they pass, the daily table is merged into
    its history. The forecast model and the dashboard are published last and together, so a run that fails
    anywhere leaves the old dashboard.
    """
    wh = warehouse or Warehouse.fresh(spark, "refresh_weather_dashboard")
    requests = request_plan(expand(read_table(spark, data_dir, LOCATIONS)), as_of)
    runs = answered(requests, read_table(spark, data_dir, API_ANSWERS), ["time", *MEASURE_NAMES])
    dates = F.transform("daily.time", lambda d: F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(d)))
    distinct = ~F.exists(dates, lambda d: d.isNull()) & (F.size(F.array_distinct(dates)) == F.size(dates))
    runs = runs.withColumn("problem", F.when(F.col("problem").isNull() & ~distinct, "bad_dates").otherwise(F.col("problem")))
    landed = wh.read_staged(wh.stage("landed_answers", runs))
    wh.replace("failed_runs", landed.where("problem IS NOT NULL").select("location_name", "status", "problem"), skip_empty=False)

    wh.ensure(DAILY_TABLE, DAILY_SCHEMA)
    wh.replace(DAILY_TABLE, answered_days(landed), checks=daily_key_checks())
    daily = wh.read(DAILY_TABLE)
    wh.replace("metrics_tests", metrics_tests(weather_metrics_of(daily)), skip_empty=False)
    if all(r.passed for r in wh.read("metrics_tests").collect()):
        snapshot_daily(wh, daily, dt.datetime.fromisoformat(as_of))

    model = wh.stage(MODEL_TABLE, M.fit(daily, "location_name", "date", "temp_max"))
    wh.publish_all([model, wh.stage(DASHBOARD_TABLE, dashboard_rows(daily, wh.read_staged(model)))])
    return wh.read(DASHBOARD_TABLE)


# Rows and values of the dashboard; forecasts and their bounds are left out.
DASHBOARD_ACTUALS_SQL = f"""
WITH answers AS (
  SELECT location_name, CAST(body AS JSON) AS j FROM ({EXPAND_LOCATIONS_SQL}) JOIN api_answers a USING (location_name)
  WHERE a.start_date = DATE '2025-12-31' - INTERVAL 60 DAY AND a.end_date = DATE '2025-12-30' AND a.status < 400 AND json_valid(body)),
arrays AS (
  SELECT location_name, CAST(j->'$.daily.time' AS DATE[]) AS t, CAST(j->'$.daily.temperature_2m_max' AS DOUBLE[]) AS hi,
         CAST(j->'$.daily.temperature_2m_min' AS DOUBLE[]) AS lo, CAST(j->'$.daily.temperature_2m_mean' AS DOUBLE[]) AS mid,
         CAST(j->'$.daily.precipitation_sum' AS DOUBLE[]) AS rain, CAST(j->'$.daily.weather_code' AS DOUBLE[]) AS code FROM answers),
days AS (
  SELECT location_name, unnest(t) AS date, unnest(hi) AS temp_max, unnest(mid) AS temp_mean, unnest(rain) AS rain FROM arrays
  WHERE len(hi) = len(t) AND len(lo) = len(t) AND len(mid) = len(t) AND len(rain) = len(t) AND len(code) = len(t)),
last AS (SELECT location_name, max(date) AS d FROM days WHERE temp_max IS NOT NULL GROUP BY 1)
SELECT location_name, date, 'ACTUAL' AS data_type, temp_max, temp_mean,
       avg(temp_mean) OVER (PARTITION BY location_name ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
       sum(rain) OVER (PARTITION BY location_name ORDER BY date) AS cumulative_rainfall FROM days
UNION ALL
SELECT location_name, CAST(d + INTERVAL (k) DAY AS DATE), 'FORECAST', NULL, NULL, NULL, NULL FROM last, range(1, 8) r(k)
"""
