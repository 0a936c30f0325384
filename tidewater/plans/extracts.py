"""Jobs over landed daily CSV extracts and the incremental weather table they feed.

One extract is landed per city and logical day (``run_date``); a corrected
re-delivery lands later under another name. The newest file of a (city, day)
decides that day: only its rows dated ``run_date`` are loaded, and loading it
replaces whatever the table held for that city and day. Bad lines are never
loaded; they are listed with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import extract_file_name, file_basename
from tidewater.operators.current import latest_by
from tidewater.operators.windows import day_gaps
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources import extracts as X
from tidewater.sources.tables import EXTRACT_FILES, INCREMENTAL_SCHEMA, read_table

INCREMENTAL_TABLE = "weather_data_incremental"
QUARANTINE = "extract_quarantine"
ROW_COLUMNS = X.ROW_COLUMNS
# The stored table also knows which city's file brought a row, as that decides what a new file replaces.
TABLE_SCHEMA = T.StructType([*INCREMENTAL_SCHEMA.fields, T.StructField("file_city", T.StringType())])


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXTRACT_FILES)


# ----------------------------------------------------------------------------- parsing
def parse_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good lines of every landed extract, bound to columns by position."""
    rows = X.good_rows(_files(spark, data_dir))
    return rows.select("file_path", "row_number", *ROW_COLUMNS)


def quarantine_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that cannot be loaded, with the raw line and the reason."""
    return X.bad_lines(_files(spark, data_dir))


def count_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of every landed file, header included."""
    files = _files(spark, data_dir)
    return files.select("file_path", X.physical_line_count(F.col("content")).alias("n_lines"))


COUNT_EXTRACT_LINES_SQL = r"""
SELECT file_path,
       CAST(length(content) - length(replace(content, chr(10), ''))
            + CASE WHEN length(content) > 0 AND NOT ends_with(content, chr(10)) THEN 1 ELSE 0 END AS BIGINT)
         AS n_lines
FROM extract_files
"""


# ----------------------------------------------------------------------------- names and gaps
def name_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing name per (city, day), the number of files landed and the newest file."""
    files = _files(spark, data_dir)
    agg = files.groupBy("city", "run_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max(F.struct("landed_at", "file_path")).alias("_latest"),
    )
    return agg.select("city", "run_date", extract_file_name(F.col("city"), F.col("run_date")).alias("file_name"),
                      "n_files", file_basename(F.col("_latest.file_path")).alias("latest_file"))


NAME_EXTRACT_FILES_SQL = """
SELECT city, run_date, replace(city, ' ', '_') || '_' || strftime(run_date, '%Y-%m-%d') || '.csv' AS file_name,
       count(*) AS n_files,
       regexp_extract(arg_max(file_path, struct_pack(l := landed_at, f := file_path)), '[^/]*$') AS latest_file
FROM extract_files GROUP BY ALL
"""


def extract_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a city's first and last logical day with no landed file."""
    files = _files(spark, data_dir).select("city", "run_date")
    return day_gaps(files, "city", "run_date")


EXTRACT_DAY_GAPS_SQL = """
WITH span AS (SELECT city, min(run_date) AS lo, max(run_date) AS hi FROM extract_files GROUP BY 1),
days AS (SELECT city, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT city, d AS missing_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.city = days.city AND f.run_date = days.d)
"""


# ----------------------------------------------------------------------------- newest file per day
def newest_files(files: DataFrame) -> DataFrame:
    """Per (city, run_date), the file with the latest landed_at (ties: greater file_path), without its content."""
    return latest_by(files.select("city", "run_date", "landed_at", "file_path"), ["city", "run_date"],
                     ["landed_at", "file_path"], ["landed_at", "file_path"])


def day_rows(lines: DataFrame, newest: DataFrame) -> DataFrame:
    """Rows that the given files contribute: their good lines dated run_date, with the file's city."""
    rows = X.good(lines.join(newest.select("file_path"), "file_path", "left_semi"))
    return rows.where(F.col("date") == F.col("run_date")).select(*TABLE_SCHEMA.names)


def day_scopes(newest: DataFrame) -> DataFrame:
    """The (date, file city) pairs that a set of files replaces, also if a file has no rows."""
    return newest.select(F.col("run_date").alias("date"), F.col("city").alias("file_city")).distinct()


# ----------------------------------------------------------------------------- loads
def land_lines(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Parse every extract once and land its lines, good and bad; returns them as landed.

    Each line carries the landing name of its extract, ``<city_with_underscores>_<day>.csv``, in
    ``file_name``. A file for each city and day would cost far more than its few rows.
    """
    lines = X.parsed_lines(files).withColumn("file_name", extract_file_name(F.col("city"), F.col("run_date")))
    return wh.read_staged(wh.stage("landed_extracts", lines))


def _table_rows(wh: Warehouse) -> DataFrame:
    return wh.read(INCREMENTAL_TABLE).select(*ROW_COLUMNS)


def load_extract_batch(wh: Warehouse, files: DataFrame, newest: DataFrame | None = None, batch_id: int = 0) -> None:
    """Land a batch of files and load the newest of each city and day, or those in ``newest``.

    A file replaces what files of its city loaded for its day; other days and cities stay, and a
    file without usable rows clears its day. Bad lines of all files go to ``extract_quarantine``
    under the batch's number, so a batch that runs again leaves them once.
    """
    newest = newest_files(files) if newest is None else newest
    wh.ensure(INCREMENTAL_TABLE, TABLE_SCHEMA, partition_by=["date"])
    lines = land_lines(wh, files)
    wh.keep_batch(QUARANTINE, X.bad(lines), batch_id)
    wh.replace_partitions(INCREMENTAL_TABLE, day_rows(lines, newest), "date", scope=day_scopes(newest), scope_cols=["file_city"])


def load_daily_extracts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land every extract, then load them so each file replaces its own city and day."""
    wh = warehouse or Warehouse.fresh(spark, "load_daily_extracts")
    load_extract_batch(wh, _files(spark, data_dir))
    return _table_rows(wh)


def _append_all(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Land every extract and append all of its good lines; returns the landed lines."""
    wh.ensure(INCREMENTAL_TABLE, TABLE_SCHEMA, partition_by=["date"])
    lines = land_lines(wh, files)
    wh.keep_batch(QUARANTINE, X.bad(lines), 0)
    wh.append(INCREMENTAL_TABLE, X.good(lines).select(*TABLE_SCHEMA.names))
    return lines


def bulk_load_extracts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append every good line of every extract, all dates, without replacement."""
    wh = warehouse or Warehouse.fresh(spark, "bulk_load_extracts")
    _append_all(wh, _files(spark, data_dir))
    return _table_rows(wh)


def replace_logical_day(spark: SparkSession, data_dir: str, d: str = "2025-11-15",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Bulk-load every extract, then replace day ``d`` per city with its newest file.

    Cities with a file of run_date ``d`` lose their rows dated ``d`` and get the
    good rows dated ``d`` of their newest such file (an empty file clears the
    day). Every other row, including next-day rows of any file, stays.
    """
    wh = warehouse or Warehouse.fresh(spark, "replace_logical_day")
    files = _files(spark, data_dir)
    lines = _append_all(wh, files)
    newest = newest_files(files.where(F.col("run_date") == F.lit(d).cast("date")))
    wh.replace_partitions(INCREMENTAL_TABLE, day_rows(lines, newest), "date", scope=day_scopes(newest), scope_cols=["file_city"])
    return _table_rows(wh)


def write_extract_csv(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the incremental table as CSV with a header and read it back with its schema."""
    wh = warehouse or Warehouse.fresh(spark, "write_extract_csv")
    files = _files(spark, data_dir)
    table = day_rows(X.parsed_lines(files), newest_files(files)).select(*INCREMENTAL_SCHEMA.names)
    path = f"{wh.root}/incremental_csv"
    write_csv(table, path)
    return read_csv(spark, path, INCREMENTAL_SCHEMA)


# NULL is written as \N so that it stays distinct from the empty string, which is written as "".
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column; text survives commas, quotes, newlines and spaces."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` back into ``schema``, failing on malformed rows."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
