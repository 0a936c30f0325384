"""Structured Streaming versions of the incremental loads.

Each job reads landed rows as a file stream, applies every micro-batch with
``foreachBatch`` to a warehouse table, and keeps its progress in a checkpoint,
so a restart neither reloads nor skips input. Every batch function is an
idempotent upsert ("newest wins" by an explicit order), which makes the final
table independent of how the input was split into micro-batches and of the
order in which they arrived, and makes a replayed batch harmless.

The session summary has no upsert key (repeats multiply), so it uses the
exactly-once Parquet file sink instead of an upsert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.current import latest_by
from tidewater.plans import extracts as XP
from tidewater.plans.api_runs import api_extracts, checked_answers
from tidewater.plans.articles import DEFAULT_ENCODER, prepare, rejected_vectors, usable_vectors
from tidewater.plans.sessions import clean_channels, clean_times
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources import payloads as P
from tidewater.sources.tables import (
    ARTICLE_VECTORS, ARTICLES, EXTRACT_FILES, SESSION_TIMESTAMP, USER_SESSION_CHANNEL, WEATHER_PAYLOADS,
    read_table, table_path,
)


KEY_BUCKETS = 64


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one landed table of a data folder (new files become new rows)."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("basePath", data_dir.rstrip("/"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a one-character class turns the file name into a pattern, so the source can watch it
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")


def _bucket(*keys: str):
    """Spreads a table without a natural partition column, so that its parts are rewritten side by side."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int").alias("_part")


def run_until_caught_up(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, recording progress in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_latest(wh: Warehouse, table: str, rows: DataFrame, keys: list[str], order: list[str],
                  partition_col: str) -> None:
    """Merge ``rows`` into ``table`` keeping, per key, the row with the greatest ``order``.

    Only the partitions touched by the batch are rewritten and republished.
    """
    values = [c for c in rows.columns if c not in keys]
    if not wh.exists(table):
        wh.ensure(table, rows.select(*[c for c in rows.columns if c != partition_col], partition_col).schema,
                  partition_by=[partition_col])
    current = wh.read(table)
    days = rows.select(partition_col).distinct()
    old = current.join(days, partition_col, "left_semi").select(*rows.columns)
    merged = latest_by(old.unionByName(rows), keys, order, values).select(*current.columns)
    wh.replace_partitions(table, merged, partition_col, scope=days)


# ----------------------------------------------------------------------------- payloads
PAYLOAD_DAYS = "latest_payload_days"


def apply_payload_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Quarantine invalid payloads, then upsert each location-day's freshest values."""
    wh.keep_batch("payload_stream_quarantine", P.invalid_payloads(batch), batch_id)
    fresh = P.latest_payload_days(batch)
    upsert_latest(wh, PAYLOAD_DAYS, fresh, ["location_name", "date"], ["fetched_at", "payload_id"], "date")


def stream_weather_payloads(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Consume landed payloads as a stream and keep the latest value per location and day."""
    wh = warehouse or Warehouse.fresh(spark, "stream_weather_payloads")
    stream = table_stream(spark, data_dir, WEATHER_PAYLOADS)
    run_until_caught_up(stream, lambda df, n: apply_payload_batch(wh, df, n), f"{wh.root}/_checkpoints/payloads")
    return wh.read(PAYLOAD_DAYS).select("location_name", "latitude", "longitude", "date", "temp_max", "temp_min",
                                        "temp_mean", "precipitation", "weather_code", "fetched_at", "payload_id")


# ----------------------------------------------------------------------------- extracts
APPLIED_FILES = "applied_extract_files"


def apply_extract_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Load the newest file per city and day of a batch, unless a newer one was applied.

    The applied file per (city, run_date) is remembered, so a late, older file
    never overrides a newer one, whatever the arrival order.
    """
    newest = XP.newest_files(batch)
    if wh.exists(APPLIED_FILES):
        applied = wh.read(APPLIED_FILES).select("city", "run_date", F.struct("landed_at", "file_path").alias("_a"))
        newest = newest.join(applied, ["city", "run_date"], "left").where(
            F.col("_a").isNull() | (F.struct("landed_at", "file_path") >= F.col("_a"))).drop("_a")
    XP.load_extract_batch(wh, batch, newest, batch_id)
    record = newest.select("*", _bucket("city", "run_date"))
    upsert_latest(wh, APPLIED_FILES, record, ["city", "run_date"], ["landed_at", "file_path"], "_part")


def stream_daily_extracts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load landed extracts continuously; each newest file replaces its own city and day."""
    wh = warehouse or Warehouse.fresh(spark, "stream_daily_extracts")
    stream = table_stream(spark, data_dir, EXTRACT_FILES)
    run_until_caught_up(stream, lambda df, n: apply_extract_batch(wh, df, n), f"{wh.root}/_checkpoints/extracts")
    return wh.read(XP.INCREMENTAL_TABLE).select(*XP.ROW_COLUMNS)


def apply_api_days(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Load the answers for some days as those days' extracts; runs without a usable answer go to ``failed_runs``."""
    landed = wh.read_staged(wh.stage("landed_runs", api_extracts(checked_answers(batch))))
    wh.keep_batch("failed_runs", landed.where("problem IS NOT NULL").select("city", "run_date", "status", "problem"), batch_id)
    XP.load_extract_batch(wh, landed.where("problem IS NULL").drop("status", "problem"), batch_id=batch_id)


def load_api_days(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Load a stream of days from the weather API (``sources.weather_api``) into the incremental table.

    The stream's progress is kept with the warehouse: after a stop, it goes on with the first unfinished day.
    """
    run_until_caught_up(days, lambda df, n: apply_api_days(wh, df, n), f"{wh.root}/_checkpoints/api_days")
    return wh.read(XP.INCREMENTAL_TABLE).select(*XP.ROW_COLUMNS)


# ----------------------------------------------------------------------------- sessions
def stream_session_mart(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Maintain the session summary from session times arriving as a stream.

    Each micro-batch of times is joined to the channel table and appended by the
    exactly-once Parquet file sink, so a restart neither loses nor repeats rows.
    """
    wh = warehouse or Warehouse.fresh(spark, "stream_session_mart")
    channels = clean_channels(read_table(spark, data_dir, USER_SESSION_CHANNEL))
    times = clean_times(table_stream(spark, data_dir, SESSION_TIMESTAMP))
    summary = times.join(channels, "sessionId").select("userId", "sessionId", "channel", "ts")
    out = f"{wh.root}/session_summary_stream"
    query = (summary.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{wh.root}/_checkpoints/sessions")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


# ----------------------------------------------------------------------------- vectors
INDEX_STATE = "article_index_state"


def apply_vector_batch(wh: Warehouse, batch: DataFrame, batch_id: int, prepared: DataFrame, articles: DataFrame,
                       encoder: str) -> None:
    """Quarantine unusable vectors, then upsert each article's newest usable vector by id."""
    wh.keep_batch("vector_stream_rejects", rejected_vectors(batch, articles, encoder), batch_id)
    fresh = usable_vectors(batch, articles, encoder)
    rows = prepared.join(fresh, "line_no").select(
        "id", F.col("embedding").alias("values"), "metadata", "embedded_at", _bucket("id"))
    upsert_latest(wh, INDEX_STATE, rows, ["id"], ["embedded_at"], "_part")


def stream_vector_upserts(spark: SparkSession, data_dir: str, encoder: str = DEFAULT_ENCODER,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert title vectors into the index as they arrive; the newest vector per article wins."""
    wh = warehouse or Warehouse.fresh(spark, "stream_vector_upserts")
    articles = read_table(spark, data_dir, ARTICLES)
    wh.replace("prepared_articles", prepare(articles), skip_empty=False)
    prepared = wh.read("prepared_articles")
    stream = table_stream(spark, data_dir, ARTICLE_VECTORS)
    run_until_caught_up(stream, lambda df, n: apply_vector_batch(wh, df, n, prepared, articles, encoder),
                        f"{wh.root}/_checkpoints/vectors")
    return wh.read(INDEX_STATE).select("id", "values", "metadata")
