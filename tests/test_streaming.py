"""Streaming loads give the batch result whatever the micro-batch split and arrival order,
and a restart neither reloads nor skips input."""

import datetime as dt
import os
import random
import tempfile

from oracle import diff
from tidewater.plans import extracts, payloads
from tidewater.sinks.warehouse import Warehouse
from tidewater.streaming import loads


def _split_copy(spark, src_dir, name, parts, seed):
    """Copy one table into ``parts`` files of a new folder, shuffled across files."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    chunk = max(1, len(rows) // parts + 1)
    os.makedirs(os.path.join(folder, "parts"))
    for i in range(parts):
        piece = rows[i * chunk:(i + 1) * chunk]
        if piece:
            spark.createDataFrame(piece, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, "parts", f"p{i:03d}"))
    return folder, df.schema


def _stream_parts(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(folder, "parts", "*"))


def test_payload_stream_equals_batch_after_restart(spark, sf001):
    folder, schema = _split_copy(spark, sf001, "weather_payloads", 4, 1)
    wh = Warehouse.fresh(spark, "tests")
    ck = os.path.join(wh.root, "ck")
    for _ in range(2):
        loads.run_until_caught_up(_stream_parts(spark, folder, schema),
                                  lambda df, n: loads.apply_payload_batch(wh, df, n), ck)
    got = [tuple(r) for r in wh.read(loads.PAYLOAD_DAYS).select(
        "location_name", "latitude", "longitude", "date", "temp_max", "temp_min", "temp_mean", "precipitation",
        "weather_code", "fetched_at", "payload_id").collect()]
    want = [tuple(r) for r in payloads.latest_payload_days(spark, sf001).collect()]
    assert diff(got, want) is None


def test_extract_stream_equals_batch_in_any_order(spark, sf001):
    folder, schema = _split_copy(spark, sf001, "extract_files", 5, 2)
    wh = Warehouse.fresh(spark, "tests")
    ck = os.path.join(wh.root, "ck")
    for _ in range(2):
        loads.run_until_caught_up(_stream_parts(spark, folder, schema),
                                  lambda df, n: loads.apply_extract_batch(wh, df, n), ck)
    got = [tuple(r) for r in wh.read(extracts.INCREMENTAL_TABLE).select(*extracts.ROW_COLUMNS).collect()]
    want = [tuple(r) for r in extracts.load_daily_extracts(spark, sf001).collect()]
    assert diff(got, want) is None
    kept = [tuple(r) for r in wh.read(extracts.QUARANTINE).select("file_path", "row_number", "line", "reason").collect()]
    assert diff(kept, [tuple(r) for r in extracts.quarantine_extract_rows(spark, sf001).collect()]) is None


def test_replayed_payload_batch_is_quarantined_once(spark, odd):
    wh = Warehouse.fresh(spark, "tests")
    batch = spark.read.parquet(os.path.join(odd, "weather_payloads.parquet"))
    for batch_id in (0, 1, 1):
        loads.apply_payload_batch(wh, batch, batch_id)
    counts = [r["count"] for r in wh.read("payload_stream_quarantine").groupBy("batch_id").count().collect()]
    assert len(counts) == 2 and len(set(counts)) == 1


def test_new_file_replaces_the_day_of_its_own_city(spark):
    # made-up extracts: the rows name another city than the file
    def delivery(hour, value):
        content = f"date,temp_max,temp_min,precipitation,weather_code,city\n2025-01-01,{value},1,0,3,a\n"
        return spark.createDataFrame(
            [("A", dt.date(2025, 1, 1), dt.datetime(2025, 1, 2, hour), f"{hour}.csv", content)],
            "city string, run_date date, landed_at timestamp_ntz, file_path string, content string")

    wh = Warehouse.fresh(spark, "tests")
    for batch_id, (hour, value) in enumerate([(5, 10), (7, 12), (6, 11)]):
        loads.apply_extract_batch(wh, delivery(hour, value), batch_id)
    assert [r["temp_max"] for r in wh.read(extracts.INCREMENTAL_TABLE).collect()] == [12.0]
