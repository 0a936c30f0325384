"""Raw warehouse tables: names, schemas and readers.

Every raw table is one Parquet dataset named ``<table>.parquet`` inside a data folder.
Readers only declare the scan; projections and filters applied later reach the
Parquet reader (column pruning and pushed filters), so no reader selects columns
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_HISTORY = "weather_history"
WEATHER_PAYLOADS = "weather_payloads"
LOCATIONS = "locations"
EXTRACT_FILES = "extract_files"
USER_SESSION_CHANNEL = "user_session_channel"
SESSION_TIMESTAMP = "session_timestamp"
ARTICLES = "articles"
ARTICLE_VECTORS = "article_vectors"
SEARCH_QUERIES = "search_queries"
API_ANSWERS = "api_answers"
REMOTE_FILES = "remote_files"

# Columns of the loaded daily weather table, in table order.
DAILY_COLUMNS = [
    "location_name", "latitude", "longitude", "date",
    "temp_max", "temp_min", "temp_mean", "precipitation", "weather_code",
]
MEASURE_COLUMNS = ["temp_max", "temp_min", "temp_mean", "precipitation", "weather_code"]

DAILY_SCHEMA = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
])

# The single-location table has no name and no mean temperature.
SINGLE_LOCATION_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
])

# The incremental table fed by daily CSV extracts; weather_code stays text there.
INCREMENTAL_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("weather_code", T.StringType()),
    T.StructField("city", T.StringType()),
])

METADATA_TYPE = T.StructType([T.StructField("title", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
