"""Write-audit-publish behaviour of the table writers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import quality as Q
from tidewater.plans import articles, forecasting, payloads, sessions, weather
from tidewater.sinks.warehouse import AuditFailed, SchemaDrift, Warehouse

SCHEMA = "k string, v double"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_publishes_and_empty_batch_changes_nothing(spark, warehouse):
    empty = spark.createDataFrame([], SCHEMA)
    res = warehouse.replace("t", empty)
    assert not res.published and not warehouse.exists("t")
    warehouse.replace("t", spark.createDataFrame([("a", 1.0)], SCHEMA))
    res = warehouse.replace("t", empty)
    assert not res.published
    assert _rows(warehouse.read("t")) == [("a", 1.0)]


def test_failed_audit_keeps_old_rows(spark, warehouse):
    warehouse.replace("t", spark.createDataFrame([("a", 1.0)], SCHEMA))
    dup = spark.createDataFrame([("a", 1.0), ("a", 2.0)], SCHEMA)
    with pytest.raises(AuditFailed):
        warehouse.replace("t", dup, checks=[lambda df: Q.unique_test(df, "k")])
    assert _rows(warehouse.read("t")) == [("a", 1.0)]


def test_schema_drift_fails_before_writing(spark, warehouse):
    warehouse.replace("t", spark.createDataFrame([("a", 1.0)], SCHEMA))
    wider = spark.createDataFrame([("a", 1.0, 2.0)], "k string, v double, extra double")
    with pytest.raises(SchemaDrift, match="extra"):
        warehouse.replace("t", wider)
    assert _rows(warehouse.read("t")) == [("a", 1.0)]


def test_failing_job_keeps_old_rows(spark, warehouse):
    warehouse.replace("t", spark.createDataFrame([("a", 1.0)], SCHEMA))
    boom = spark.createDataFrame([("b", 2.0)], SCHEMA).withColumn(
        "v", F.when(F.col("k") == "b", F.raise_error(F.lit("injected failure"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        warehouse.replace("t", boom.select("k", F.col("v").cast("double")))
    assert _rows(warehouse.read("t")) == [("a", 1.0)]


def test_replace_partitions_scopes_by_city_and_clears_empty_scope(spark, warehouse):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    schema = "city string, v double, date date"
    warehouse.ensure("inc", spark.createDataFrame([], schema).schema, partition_by=["date"])
    warehouse.append("inc", spark.createDataFrame(
        [("A", 1.0, d1), ("B", 2.0, d1), ("A", 3.0, d2), ("C", 9.0, d2)], schema))
    batch = spark.createDataFrame([("A", 10.0, d1)], schema)
    scope = spark.createDataFrame([(d1, "A"), (d2, "A"), (d2, "C")], "date date, city string")
    warehouse.replace_partitions("inc", batch, "date", scope=scope, scope_cols=["city"])
    got = sorted((r["city"], r["v"], r["date"]) for r in warehouse.read("inc").collect())
    assert got == [("A", 10.0, d1), ("B", 2.0, d1)]


def test_delete_where_keeps_null_dates(spark, warehouse):
    rows = [("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 5)), ("c", None)]
    warehouse.replace("h", spark.createDataFrame(rows, "k string, date date"))
    warehouse.delete_where("h", (F.col("date") >= F.lit("2025-01-01").cast("date"))
                           & (F.col("date") < F.lit("2025-01-05").cast("date")))
    assert sorted(r["k"] for r in warehouse.read("h").collect()) == ["b", "c"]


@pytest.mark.parametrize("failing", range(3))
def test_forecast_tables_are_published_together(spark, warehouse, sf001, monkeypatch, failing):
    tables = [forecasting.MODEL_TABLE, forecasting.FORECAST_TABLE, forecasting.REPORT_TABLE]
    forecasting.build_forecast_report(spark, sf001, "2025-12-31", warehouse)
    before = [_rows(warehouse.read(t)) for t in tables]
    publish = Warehouse.publish

    def fail_at(self, staged):
        if staged.table == tables[failing]:
            raise RuntimeError("injected failure")
        return publish(self, staged)

    monkeypatch.setattr(Warehouse, "publish", fail_at)
    with pytest.raises(RuntimeError, match="injected"):
        forecasting.build_forecast_report(spark, sf001, "2025-12-01", warehouse)
    assert [_rows(warehouse.read(t)) for t in tables] == before


def test_new_columns_replace_a_table_and_can_be_undone(spark, warehouse):
    warehouse.replace("t", spark.createDataFrame([("a", 1.0)], SCHEMA))
    other = spark.createDataFrame([(1,)], "n long")
    restore = warehouse.publish(warehouse.stage("t", other))
    assert _rows(warehouse.read("t")) == [(1,)]
    restore()
    assert _rows(warehouse.read("t")) == [("a", 1.0)]
    warehouse.replace("t", other, new_columns=True)
    assert _rows(warehouse.read("t")) == [(1,)]


def test_view_follows_its_table(spark, warehouse):
    warehouse.replace("t", spark.createDataFrame([("a", 1.0)], SCHEMA))
    warehouse.publish_view("v", f"SELECT k FROM {warehouse.name('t')} WHERE v > 1")
    assert _rows(warehouse.read("v")) == []
    warehouse.replace("t", spark.createDataFrame([("b", 2.0)], SCHEMA))
    assert _rows(warehouse.read("v")) == [("b",)]


def test_gate_stores_its_report_and_raises_only_on_failure(spark, warehouse):
    good = spark.createDataFrame([("a", 1.0)], SCHEMA)
    assert len(_rows(warehouse.gate("report", Q.unique_test(good, "k")))) == 1
    with pytest.raises(Q.QualityGateFailed):
        warehouse.gate("report", Q.unique_test(good.union(good), "k"))
    assert _rows(warehouse.read("report")) == [("unique", "k", 1, False)]


def test_failed_index_rebuild_keeps_the_old_index(spark, warehouse, sf001, monkeypatch):
    articles.build_article_index(spark, sf001, warehouse=warehouse)
    before = warehouse.read(articles.INDEX_TABLE).count()

    def broken(dimension):
        return lambda df: Q.not_null_tests(df.withColumn("id", F.lit(None)), ["id"])

    monkeypatch.setattr(articles, "dimension_check", broken)
    with pytest.raises(AuditFailed):
        articles.build_article_index(spark, sf001, warehouse=warehouse)
    assert warehouse.read(articles.INDEX_TABLE).count() == before > 0


def test_payloads_of_other_types_fail_before_any_write(spark, warehouse, sf001):
    table = spark.read.parquet(f"{sf001}/weather_payloads.parquet")
    warehouse.ensure(payloads.DAILY_TABLE, payloads.DAILY_SCHEMA)
    drifted = table.withColumn("daily", F.col("daily").withField("weather_code", F.col("daily.weather_code").cast("array<double>")))
    with pytest.raises(SchemaDrift, match="weather_code"):
        payloads.refresh_daily_table(warehouse, drifted)
    assert not warehouse.exists("payload_quarantine")


def test_session_mart_keeps_history_when_its_tests_pass(spark, warehouse, tmp_path):
    # made-up sessions: one moves on, one loses its time, one stays
    channels = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "userId long, sessionId string, channel string")
    for run, times in enumerate([(1, 1, 1), (2, None, 1)]):
        folder = str(tmp_path / str(run))
        channels.write.parquet(f"{folder}/user_session_channel.parquet")
        rows = [(s, d and dt.datetime(2025, 1, d)) for s, d in zip("abc", times)]
        spark.createDataFrame(rows, "sessionId string, ts timestamp_ntz").write.parquet(f"{folder}/session_timestamp.parquet")
        sessions.build_session_mart(spark, folder, warehouse)
    history = warehouse.read("snapshot_session_summary").select("sessionId", F.day("valid_from"), F.day("valid_to"))
    assert sorted(_rows(history), key=str) == sorted([("a", 1, 2), ("a", 2, None), ("b", 1, None), ("c", 1, None)], key=str)


def test_deleting_days_leaves_other_months_files_alone(spark, odd, warehouse):
    def files():
        stored = weather.delete_history_days(spark, odd, warehouse=warehouse, start=start, end=end)
        table = warehouse.read("weather_history").select("month", F.input_file_name().alias("file")).distinct()
        return stored.count(), {(r.month, r.file) for r in table.collect()}

    start = end = "2025-11-03"
    all_rows, before = files()
    end = "2025-11-05"
    left, after = files()
    assert left < all_rows and {m for m, _ in before ^ after} == {"2025-11"}


@pytest.mark.parametrize("gate,table", [(sessions.session_quality_gate, "session_summary_tests"), (weather.metrics_quality_gate, "metrics_tests")])
def test_gates_report_alone_and_raise_with_a_warehouse(spark, odd, warehouse, gate, table):
    report = _rows(gate(spark, odd))
    if all(r[-1] for r in report):
        assert _rows(gate(spark, odd, warehouse)) == report
    else:
        with pytest.raises(Q.QualityGateFailed):
            gate(spark, odd, warehouse)
    assert _rows(warehouse.read(table)) == report
