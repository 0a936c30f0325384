"""Jobs over answers of the daily weather API: landing them, and backfilling daily extracts.

``api_answers`` holds what the API answered to each request (location and range of days). A
deployment that calls the API itself fills that table with ``tidewater.sources.fetch``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import extract_file_name
from tidewater.plans.extracts import INCREMENTAL_TABLE, load_extract_batch
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.extracts import EXTRACT_COLUMNS, ROW_COLUMNS
from tidewater.sources.locations import expand, request_plan
from tidewater.sources.payloads import REQUIRED_ARRAYS
from tidewater.sources.tables import API_ANSWERS, LOCATIONS, read_table



def answered(requests: DataFrame, answers: DataFrame, arrays: Sequence[str] = REQUIRED_ARRAYS) -> DataFrame:
    """Requests with what the answers table holds for them; see ``checked_answers``."""
    key = ["location_name", "start_date", "end_date"]
    return checked_answers(requests.join(answers.select(*key, "status", "body"), key, "left"), arrays)


def checked_answers(answers: DataFrame, arrays: Sequence[str] = REQUIRED_ARRAYS) -> DataFrame:
    """Add to answers (``status``, ``body``) the parsed ``daily`` arrays and ``problem``, NULL if usable.

    problem: 'no_answer'; 'http_error' from status 400 on; 'bad_json'; 'bad_arrays' unless all daily
    ``arrays`` are there and equally long. Numbers stay text, so that extracts hold them as they were sent.
    """
    schema = f"daily struct<{', '.join(f'{name}: array<string>' for name in arrays)}>, malformed string"
    parsed = answers.withColumn("_parsed", F.from_json("body", schema, {"columnNameOfCorruptRecord": "malformed"}))
    daily = F.col("_parsed.daily")
    even = reduce(and_, (daily[name].isNotNull() & (F.size(daily[name]) == F.size(daily["time"])) for name in arrays))
    problem = (F.when(F.col("status").isNull(), "no_answer").when(F.col("status") >= 400, "http_error")
               .when(F.col("_parsed").isNull() | F.col("_parsed.malformed").isNotNull(), "bad_json")
               .when(~F.coalesce(even, F.lit(False)), "bad_arrays"))
    return parsed.select(*answers.columns, daily.alias("daily"), problem.alias("problem"))


def fetch_weather_api(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31",
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Land the API's raw answer to each location's request for the 60 days before ``as_of``.

    Returns the landed answers, each with the ``problem`` that keeps it from being used, if any.
    """
    wh = warehouse or Warehouse.fresh(spark, "fetch_weather_api")
    requests = request_plan(expand(read_table(spark, data_dir, LOCATIONS)), as_of)
    landed = answered(requests, read_table(spark, data_dir, API_ANSWERS)).drop("daily")
    return wh.read_staged(wh.stage("landed_answers", landed))


def extract_text(city: Column, daily: Column) -> Column:
    """The CSV text of an extract: a header, then a line for each answered day."""
    _, *measures = REQUIRED_ARRAYS
    quoted = F.concat(F.lit('"'), F.replace(city, F.lit('"'), F.lit('""')), F.lit('"'))

    def line(day: Column, i: Column) -> Column:
        values = [F.coalesce(F.get(daily[name], i), F.lit("")) for name in measures]
        values[-1] = F.regexp_replace(values[-1], r"\.0+$", "")  # weather codes are whole numbers
        return F.concat_ws(",", F.coalesce(day, F.lit("")), *values, quoted)

    return F.concat(F.lit(",".join(EXTRACT_COLUMNS) + "\n"), F.array_join(F.transform(daily["time"], line), "\n"), F.lit("\n"))


def api_extracts(runs: DataFrame) -> DataFrame:
    """One extract for each checked answer to the request of a location and day; ``content`` is NULL if it has a problem."""
    name = extract_file_name(F.col("location_name"), F.col("start_date"))
    return runs.select(
        F.col("location_name").alias("city"), F.col("start_date").alias("run_date"), F.localtimestamp().alias("landed_at"), "status", "problem",
        F.concat_ws("/", F.lit("backfill"), "location_name", name).alias("file_path"),
        F.when(F.col("problem").isNull(), extract_text(F.col("location_name"), F.col("daily"))).alias("content"))


def backfill_daily_extracts(spark: SparkSession, data_dir: str, start: str = "2025-12-24", end: str = "2025-12-31",
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Request, land and load the extract of every location for each day from ``start`` to before ``end``.

    Each day is one run of a location, which asks for the day and the next one. A run replaces only its
    own city and day. One without a usable answer is listed in ``failed_runs`` and changes nothing.
    """
    wh = warehouse or Warehouse.fresh(spark, "backfill_daily_extracts")
    days = F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))
    runs = expand(read_table(spark, data_dir, LOCATIONS)).select("location_name", F.explode(days).alias("start_date"))
    runs = answered(runs.withColumn("end_date", F.date_add("start_date", 1)), read_table(spark, data_dir, API_ANSWERS))
    landed = wh.read_staged(wh.stage("landed_runs", api_extracts(runs)))
    wh.replace("failed_runs", landed.where("problem IS NOT NULL").select("city", "run_date", "status", "problem"), skip_empty=False)
    load_extract_batch(wh, landed.where("problem IS NULL").drop("status", "problem"))
    return wh.read(INCREMENTAL_TABLE).select(*ROW_COLUMNS)


BACKFILL_DAILY_EXTRACTS_SQL = """
WITH runs AS (
  SELECT location_name, CAST(unnest(generate_series(DATE '2025-12-24', DATE '2025-12-30', INTERVAL 1 DAY)) AS DATE) AS d
  FROM locations WHERE len(coords) = 2 AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL),
answers AS (
  SELECT location_name, d, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM runs JOIN api_answers a USING (location_name) WHERE a.start_date = d AND a.end_date = d + 1 AND a.status < 400),
arrays AS (
  SELECT location_name, d, CAST(j->'$.daily.time' AS VARCHAR[]) AS t, CAST(j->'$.daily.temperature_2m_max' AS DOUBLE[]) AS hi,
         CAST(j->'$.daily.temperature_2m_min' AS DOUBLE[]) AS lo, CAST(j->'$.daily.precipitation_sum' AS DOUBLE[]) AS rain,
         CAST(j->'$.daily.weather_code' AS BIGINT[]) AS code FROM answers),
days AS (
  SELECT *, list_position(t, strftime(d, '%Y-%m-%d')) AS i FROM arrays
  WHERE len(hi) = len(t) AND len(lo) = len(t) AND len(rain) = len(t) AND len(code) = len(t))
SELECT d AS date, hi[i] AS temp_max, lo[i] AS temp_min, rain[i] AS precipitation, CAST(code[i] AS VARCHAR) AS weather_code,
       location_name AS city
FROM days WHERE i > 0
"""
