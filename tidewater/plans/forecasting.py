"""Seven-day temperature forecasts per location, their report and their backtest.

Training input is each location's current daily maximum temperature over the
trailing 60 days (``as_of`` minus 60 days onwards). One model table covers every
location; forecasts continue each location's trend from its last point, with 95%
prediction intervals. The report stacks the recent actuals over the forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import forecast as M
from tidewater.operators.replay import replay, score, with_bounds
from tidewater.plans.payloads import DAILY_TABLE, REFRESHED_DAILY_SQL, refresh_daily_table
from tidewater.plans.weather import CURRENT_HISTORY_SQL, current_weather_history, trailing_window
from tidewater.session import shared_folder
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.locations import TRAILING_DAYS
from tidewater.sources.tables import DAILY_SCHEMA, WEATHER_PAYLOADS, read_table

HORIZON = 7
LEVEL = 0.95
MODEL_TABLE = "weather_forecast_model"
FORECAST_TABLE = "weather_forecast"
REPORT_TABLE = "weather_final_report"


def training_points(daily: DataFrame, as_of: str) -> DataFrame:
    """Non-NULL daily maxima dated on or after as_of minus 60 days."""
    return trailing_window(daily, as_of).where(F.col("temp_max").isNotNull()) \
        .select("location_name", "date", "temp_max")


def train(daily: DataFrame, as_of: str) -> DataFrame:
    return M.fit(training_points(daily, as_of), "location_name", "date", "temp_max")


def forecasts(model: DataFrame) -> DataFrame:
    return M.predict(model, "location_name", HORIZON, LEVEL)


def forecast_rows(model: DataFrame) -> DataFrame:
    """Forecast table rows: the forecast as temp_max, its bounds, tagged FORECAST."""
    return forecasts(model).select("location_name", "date", F.col("forecast").alias("temp_max"),
                                   "lower_bound", "upper_bound", F.lit("FORECAST").alias("data_type"))


def report_rows(daily: DataFrame, model: DataFrame, as_of: str) -> DataFrame:
    """Actual rows of the window (NULL maxima included) stacked over the forecasts."""
    actual = trailing_window(daily, as_of).select("location_name", "date", "temp_max",
                                                  F.lit("ACTUAL").alias("data_type"))
    predicted = forecast_rows(model).select("location_name", "date", "temp_max", "data_type")
    return actual.unionByName(predicted)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_weather_history(spark, data_dir)


# ----------------------------------------------------------------------------- jobs
def fit_forecast_models(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Train the model of every location and save it, replacing the previous model."""
    wh = warehouse or Warehouse.fresh(spark, "fit_forecast_models")
    wh.replace(MODEL_TABLE, train(_history(spark, data_dir), as_of), skip_empty=False)
    return wh.read(MODEL_TABLE).select("location_name", "n_obs", "first_date", "last_date", "last_value")


def predict_forecast(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Seven days of forecasts per location with 95% prediction intervals."""
    return forecasts(train(_history(spark, data_dir), as_of))


def forecast_table(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31",
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the forecast table with this run's forecasts and bounds, tagged FORECAST."""
    wh = warehouse or Warehouse.fresh(spark, "forecast_table")
    wh.replace(FORECAST_TABLE, forecast_rows(train(_history(spark, data_dir), as_of)), skip_empty=False)
    return wh.read(FORECAST_TABLE)


def publish_forecast_run(wh: Warehouse, daily: DataFrame, as_of: str) -> DataFrame:
    """Train, forecast and report from ``daily``; all three tables publish together.

    The model, forecast and report versions are all written before any of them
    is published, so a failure anywhere keeps every old table.
    """
    staged_model = wh.stage(MODEL_TABLE, train(daily, as_of))
    model = wh.read_staged(staged_model)
    staged_forecast = wh.stage(FORECAST_TABLE, forecast_rows(model))
    staged_report = wh.stage(REPORT_TABLE, report_rows(daily, model, as_of))
    wh.publish_all([staged_model, staged_forecast, staged_report])
    return wh.read(REPORT_TABLE)


def build_forecast_report(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31",
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Train, forecast 7 days and publish the report of recent actuals over forecasts."""
    wh = warehouse or Warehouse.fresh(spark, "build_forecast_report")
    return publish_forecast_run(wh, _history(spark, data_dir), as_of)


def forecast_after_load(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the daily table from payloads, then forecast from exactly that table.

    The forecast reads the table the refresh just published, never an older one.
    """
    wh = warehouse or Warehouse.fresh(spark, "forecast_after_load")
    wh.ensure(DAILY_TABLE, DAILY_SCHEMA)
    refresh_daily_table(wh, read_table(spark, data_dir, WEATHER_PAYLOADS))
    return publish_forecast_run(wh, wh.read(DAILY_TABLE), as_of)


def forecast_backtest(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Holdout of each location's last 7 points: model error, last-value error, coverage."""
    pts = training_points(_history(spark, data_dir), as_of)
    return M.backtest(pts, "location_name", "date", "temp_max", 7, LEVEL)


def offer_forecasts_in_sql(wh: Warehouse, level: float = LEVEL) -> None:
    """Let SQL users of this session forecast: ``SELECT * FROM forecast(7)`` gives what ``forecasts`` gives for the stored model.

    The function reads the model when it is called, so a new model needs no new function.
    """
    model = wh.name(MODEL_TABLE)
    quantiles = M.t_quantile(1 - (1 - level) / 2, F.col("dof"))
    # one value for each number of points that a trailing window can have
    table = wh.spark.range(1, TRAILING_DAYS + 2).select(F.col("id").alias("dof")).select("dof", quantiles.alias("quantile"))
    wh.replace("forecast_quantiles", table)
    wh.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION forecast(days INT)
        RETURNS TABLE(location_name STRING, date DATE, forecast DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE)
        RETURN
          WITH lines AS (
            SELECT m.*, quantile, IF(sxx > 0, sxy / sxx, 0D) AS slope FROM {model} m LEFT JOIN {wh.name('forecast_quantiles')} ON dof = n_obs - 2),
          spread AS (
            SELECT *, IF(syy - slope * sxy <= {M.EXACT_FIT_TOLERANCE}D * syy, 0D, sqrt((syy - slope * sxy) / (n_obs - 2))) AS sd FROM lines),
          ahead AS (SELECT *, explode(sequence(1, forecast.days)) AS h FROM spread),
          points AS (
            SELECT location_name, date_add(last_date, h) AS date, IF(n_obs < 3, last_value, mean_y + slope * (last_x + h - mean_x)) AS value,
                   IF(n_obs < 3, NULL, quantile * sd * sqrt(1 + 1 / n_obs + IF(sxx > 0, pow(last_x + h - mean_x, 2) / sxx, 0D))) AS half FROM ahead)
          SELECT location_name, date, value, value - half, value + half FROM points""")


def replay_past_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and coverage of the forecasts that every past day would have made, by location and horizon."""
    points = _history(spark, data_dir).where(F.col("temp_max").isNotNull())
    shared_folder(spark)
    made = replay(points, "location_name", "date", "temp_max", HORIZON).checkpoint()
    return score(with_bounds(made, LEVEL), "location_name")


# ----------------------------------------------------------------------------- DuckDB statements of the expected results
def _points_sql(daily_sql: str) -> str:
    return f"""
SELECT location_name, date, temp_max AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x
FROM ({daily_sql}) WHERE date >= DATE '2025-12-31' - INTERVAL 60 DAY AND temp_max IS NOT NULL
"""


def _model_sql(daily_sql: str) -> str:
    return f"""
SELECT location_name, count(*) AS n_obs, min(date) AS first_date, max(date) AS last_date,
       arg_max(y, date) AS last_value, max(x) AS last_x, regr_avgx(y, x) AS mean_x,
       regr_avgy(y, x) AS mean_y, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy
FROM ({_points_sql(daily_sql)}) GROUP BY 1
"""


def _forecast_sql(daily_sql: str) -> str:
    return f"""
SELECT location_name, CAST(last_date + INTERVAL (k) DAY AS DATE) AS date,
       CASE WHEN n_obs < 3 THEN last_value
            ELSE mean_y + (CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0 END) * (last_x + k - mean_x) END AS forecast
FROM (SELECT *, unnest(range(1, 8)) AS k FROM ({_model_sql(daily_sql)}))
"""


FIT_FORECAST_MODELS_SQL = f"""
SELECT location_name, n_obs, first_date, last_date, last_value FROM ({_model_sql(CURRENT_HISTORY_SQL)})
"""

BUILD_FORECAST_REPORT_SQL = f"""
SELECT location_name, date, temp_max, 'ACTUAL' AS data_type FROM ({CURRENT_HISTORY_SQL})
WHERE date >= DATE '2025-12-31' - INTERVAL 60 DAY
UNION ALL
SELECT location_name, date, forecast, 'FORECAST' FROM ({_forecast_sql(CURRENT_HISTORY_SQL)})
"""

FORECAST_AFTER_LOAD_SQL = f"""
SELECT location_name, date, temp_max, 'ACTUAL' AS data_type FROM ({REFRESHED_DAILY_SQL})
WHERE date >= DATE '2025-12-31' - INTERVAL 60 DAY
UNION ALL
SELECT location_name, date, forecast, 'FORECAST' FROM ({_forecast_sql(REFRESHED_DAILY_SQL)})
"""
