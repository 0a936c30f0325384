"""Operators on small hand-built inputs, checked against exact expectations or brute force."""

import csv
import datetime as dt
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import forecast as M
from tidewater.operators import history as H
from tidewater.operators.current import resolve_current
from tidewater.operators.search import approx_top_k, codes, exact_top_k
from tidewater.operators.sequence import sequential_ids
from tidewater.operators.windows import cumulative_sum, day_gaps, moving_average
from tidewater.sources import payloads as P

D = dt.date


def test_moving_average_skips_nulls_and_counts_rows(spark):
    df = spark.createDataFrame([("a", D(2025, 1, 1), 1.0), ("a", D(2025, 1, 2), None), ("a", D(2025, 1, 9), 3.0)],
                               "location_name string, date date, t double")
    got = [r["m"] for r in moving_average(df, "t", name="m").orderBy("date").collect()]
    assert got == [1.0, 1.0, 2.0]


def test_cumulative_sum_gives_ties_one_total(spark):
    df = spark.createDataFrame([("a", D(2025, 1, 1), 1.0), ("a", D(2025, 1, 2), 2.0), ("a", D(2025, 1, 2), 3.0),
                                ("b", D(2025, 1, 1), None)], "location_name string, date date, p double")
    got = sorted((r["location_name"], r["date"], r["c"]) for r in cumulative_sum(df, "p", name="c").collect())
    assert [g[2] for g in got] == [1.0, 6.0, 6.0, None]


def test_day_gaps_lists_only_missing_days(spark):
    df = spark.createDataFrame([("a", D(2025, 1, 1)), ("a", D(2025, 1, 4)), ("a", D(2025, 1, 4)), ("b", D(2025, 1, 1))],
                               "s string, d date")
    got = sorted((r["s"], r["missing_date"]) for r in day_gaps(df, "s", "d").collect())
    assert got == [("a", D(2025, 1, 2)), ("a", D(2025, 1, 3))]


def test_resolve_current_latest_run_repeats_and_ambiguity(spark):
    t1, t2 = dt.datetime(2025, 1, 1, 3, 30), dt.datetime(2025, 1, 2, 3, 30)
    rows = [
        ("a", D(2025, 1, 1), 1.0, None, t1), ("a", D(2025, 1, 1), 2.0, None, t2), ("a", D(2025, 1, 1), 2.0, None, t2),
        ("b", D(2025, 1, 1), 1.0, 5.0, t2), ("b", D(2025, 1, 1), 1.5, 5.0, t2),
        ("c", D(2025, 1, 1), 7.0, 1.0, t1),
    ]
    df = spark.createDataFrame(rows, "k string, d date, v double, w double, loaded_at timestamp_ntz")
    state = resolve_current(df, ["k", "d"], "loaded_at")
    got = sorted((r["k"], r["v"], r["w"]) for r in state.rows.collect())
    assert got == [("a", 2.0, None), ("c", 7.0, 1.0)]
    assert [r["k"] for r in state.ambiguous.collect()] == ["b"]


PAYLOAD_SCHEMA = ("payload_id bigint, location_name string, fetched_at timestamp_ntz, latitude double, "
                  "longitude double, daily struct<time:array<string>, temperature_2m_max:array<double>, "
                  "temperature_2m_min:array<double>, temperature_2m_mean:array<double>, "
                  "precipitation_sum:array<double>, weather_code:array<int>>")


def test_payload_validation_and_flatten(spark):
    t = dt.datetime(2025, 1, 1)
    good = (["2025-01-01", "2025-01-02"], [1.0, None], [0.0, 0.5], None, [0.1, 0.2], [3, 61])
    ragged = (["2025-01-01", "2025-01-02"], [1.0], [0.0, 0.5], None, [0.1, 0.2], [3, 61])
    empty = ([], [], [], [], [], [])
    no_min = (["2025-01-01"], [1.0], None, None, [0.1], [3])
    rows = [(1, "x", t, 1.0, 2.0, good), (1, "x", t, 1.0, 2.0, good), (2, "x", t, 1.0, 2.0, ragged),
            (3, "y", t, 1.0, 2.0, empty), (4, "y", t, 1.0, 2.0, no_min), (5, "z", t, 1.0, 2.0, None)]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    reasons = sorted((r["payload_id"], r["reason"]) for r in P.invalid_payloads(df).collect())
    assert reasons == [(2, "ragged"), (4, "null_array"), (5, "null_daily")]
    flat = sorted(P.flatten_valid(df).collect(), key=lambda r: r["date"])
    assert [(r["payload_id"], r["temp_max"], r["temp_mean"], r["weather_code"]) for r in flat] == \
        [(1, 1.0, None, 3), (1, None, None, 61)]


CSV_FIXTURES = [
    # made-up extract files for the test, covering quoting, CRLF and bad lines
    "date,temp_max,temp_min,precipitation,weather_code,city\n2025-01-01,1.5,-2,,61,Los Altos\n",
    "date,temp_max,temp_min,precipitation,weather_code,city\r\n2025-01-01,1,2,3,61.0,\"Wyn, AZ\"\r\n",
    "date,temp_max,temp_min,precipitation,weather_code,city\n2025-01-01,1,2,3,4,\"say \"\"hi\"\"\nthere\"\n",
    "date,temp_max,temp_min,precipitation,weather_code,city\n2025/01/01,1,2,3,4,X\n2025-01-02,NA,2,3,4,X\n",
    "date,temp_max,temp_min,precipitation,weather_code,city\n2025-01-01,1,2,3,4\n2025-02-30,1,2,3,4,X\n",
    "date,temp_max,temp_min,precipitation,weather_code,city\n",
    "date,temp_max,temp_min,precipitation,weather_code,city\n2025-01-03, ,.5,-1.,,\"\"",
    "date,temp_max,temp_min,precipitation,weather_code,city\n2025-01-01,1,2,3,4,5\" Bend\n2025-01-02,1,2,3,4,\"X\"y\n,1,2,3,4,X\n",
]


def _brute_force(content):
    """Reference parse with Python's csv module and the documented line rules."""
    recs = list(csv.reader(io.StringIO(content, newline="")))[1:]
    good, bad = [], []
    num = __import__("re").compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
    for i, f in enumerate(recs, start=1):
        vals = [v if v != "" else None for v in f]
        if len(f) != 6:
            bad.append((i, "field_count"))
            continue
        try:
            ok_date = bool(__import__("re").fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[0])) and \
                dt.date.fromisoformat(f[0]) is not None
        except ValueError:
            ok_date = False
        if not ok_date:
            bad.append((i, "bad_date"))
            continue
        if any(v is not None and not num.match(v) for v in vals[1:4]):
            bad.append((i, "bad_number"))
            continue
        good.append((i, dt.date.fromisoformat(f[0]), *[float(v) if v is not None else None for v in vals[1:4]],
                     vals[4], vals[5]))
    return good, bad


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_sequential_ids_are_gap_free(spark, parts):
    keys = random.Random(parts).sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "line_no long").repartition(5)
    got = {r["line_no"]: r["seq"] for r in sequential_ids(df, "line_no", "seq", partitions=parts).collect()}
    assert [got[k] for k in sorted(keys)] == list(range(500))


def _replay_check(runs):
    """Sequential application of runs to a check-strategy history (the definition)."""
    open_v, versions = {}, []
    for run, key, value in sorted(runs):
        if key not in open_v:
            open_v[key] = [key, run, value, None]
            versions.append(open_v[key])
        elif open_v[key][2] != value:
            open_v[key][3] = run
            open_v[key] = [key, run, value, None]
            versions.append(open_v[key])
    return sorted((tuple(v) for v in versions), key=repr)


def test_check_strategy_matches_sequential_replay(spark):
    rnd = random.Random(3)
    rows = []
    for run in range(12):
        for key in range(6):
            if rnd.random() < 0.7:
                rows.append((run, key, rnd.choice([None, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "run long, key long, v double")
    versions = H.check_versions(df, ["key"], "run", ["v"])
    got = sorted(((r["key"], r["valid_from"], r["v"], r["valid_to"]) for r in versions.collect()), key=repr)
    assert got == _replay_check(rows)


def test_timestamp_strategy_matches_sequential_replay(spark):
    rnd = random.Random(5)
    rows = [(run, key, rnd.randint(0, 20)) for run in range(10) for key in range(5) if rnd.random() < 0.8]
    df = spark.createDataFrame(rows, "run long, key long, ts long")
    got = sorted((r["key"], r["valid_from"], r["valid_to"]) for r in
                 H.timestamp_versions(df, ["key"], "run", "ts").collect())
    open_v, versions = {}, []
    for run, key, ts in sorted(rows):
        if key not in open_v or ts > open_v[key][1]:
            if key in open_v:
                open_v[key][2] = ts
            open_v[key] = [key, ts, None]
            versions.append(open_v[key])
    assert got == sorted(tuple(v) for v in versions)


@pytest.mark.parametrize("strategy", ["check", "timestamp"])
def test_merging_runs_one_by_one_matches_replay(spark, tmp_path, strategy):
    moment = [None, *(dt.datetime(2025, 1, day) for day in range(1, 5))]
    rnd = random.Random(9)
    history, open_v, versions = None, {}, []
    for run in range(4):
        rows = [(key, rnd.choice(moment)) for key in ["a", "b", "c", "d", None] if rnd.random() < 0.9]
        source, now = spark.createDataFrame(rows, "key string, ts timestamp_ntz"), dt.datetime(2025, 2, run + 1)
        merged = (H.merge_check_run(history, source, ["key"], ["ts"], now) if strategy == "check"
                  else H.merge_timestamp_run(history, source, ["key"], "ts"))
        merged.write.parquet(str(tmp_path / str(run)))
        history = spark.read.parquet(str(tmp_path / str(run)))
        for key, ts in rows:
            start, old = (now if strategy == "check" else ts), open_v.get(key)
            if start is None or old and (ts == old[1] if strategy == "check" else ts <= old[1]):
                continue
            if old:
                old[3] = start
            open_v[key] = [key, ts, start, None]
            versions.append(open_v[key])
    got = [tuple(r) for r in history.select("key", "ts", "valid_from", "valid_to").collect()]
    assert sorted(got, key=str) == sorted((tuple(v) for v in versions), key=str)


def test_forecast_exact_line_single_point_and_least_squares(spark):
    base = D(2025, 1, 1)
    rows = [("line", base + dt.timedelta(days=i), 10.0 + 2 * i) for i in range(10)]
    rows += [("one", base, 5.0)]
    rnd = np.random.default_rng(1)
    noisy = [("noisy", base + dt.timedelta(days=i), float(20 + 0.3 * i + rnd.normal())) for i in range(30)]
    df = spark.createDataFrame(rows + noisy, "s string, d date, y double")
    model = M.fit(df, "s", "d", "y")
    out = {(r["s"], r["date"]): r for r in M.predict(model, "s", 7).collect()}
    r = out[("line", base + dt.timedelta(days=10))]
    assert r["forecast"] == pytest.approx(30.0) and r["lower_bound"] == r["forecast"] == r["upper_bound"]
    r = out[("one", base + dt.timedelta(days=1))]
    assert r["forecast"] == 5.0 and r["lower_bound"] is None and r["upper_bound"] is None
    x = np.arange(30)
    slope, icept = np.polyfit(x, [v for _, _, v in noisy], 1)
    r = out[("noisy", base + dt.timedelta(days=31))]
    assert r["forecast"] == pytest.approx(icept + slope * 31, rel=1e-9)
    assert r["lower_bound"] < r["forecast"] < r["upper_bound"]


def _index(spark, vectors):
    rows = [(i, str(i), [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id_num long, id string, values array<float>")


def test_exact_top_k_matches_brute_force_with_ties(spark):
    rnd = np.random.default_rng(7)
    vecs = rnd.normal(size=(300, 16)).astype(np.float32)
    vecs[10] = vecs[200]          # tied scores: the lower id must win
    queries = rnd.normal(size=(6, 16)).astype(np.float32)
    ks = [1, 3, 5, 5, 10, 400]     # the last asks for more rows than the index holds
    qdf = spark.createDataFrame([(i, [float(x) for x in q], k) for i, (q, k) in enumerate(zip(queries, ks))],
                                "query_id long, query_vector array<float>, top_k int")
    got = {}
    for r in exact_top_k(_index(spark, vecs), qdf, queries_per_block=4).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], int(r["id"])))
    for i, (q, k) in enumerate(zip(queries, ks)):
        scores = vecs.astype(np.float64) @ q.astype(np.float64)
        order = sorted(range(len(vecs)), key=lambda j: (-round(scores[j], 9), j))[:k]
        assert [j for _, j in sorted(got[i])] == order


def test_approx_top_k_recall(spark):
    rnd = np.random.default_rng(11)
    vecs = rnd.normal(size=(500, 32))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    queries = rnd.normal(size=(20, 32))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    qdf = spark.createDataFrame([(i, [float(x) for x in q], 5) for i, q in enumerate(queries)],
                                "query_id long, query_vector array<float>, top_k int")
    got = {}
    for r in approx_top_k(_index(spark, vecs.astype(np.float32)).withColumn("codes", codes(F.col("values"))), qdf).collect():
        got.setdefault(r["query_id"], set()).add(int(r["id"]))
    v32 = vecs.astype(np.float32).astype(np.float64)
    recall = np.mean([len(got[i] & set(np.argsort(-(v32 @ q.astype(np.float32)))[:5])) / 5
                      for i, q in enumerate(queries)])
    assert recall >= 0.9


def test_exact_top_k_serves_ten_thousand_queries(spark):
    rnd = np.random.default_rng(13)
    vecs, queries = rnd.normal(size=(400, 8)).astype(np.float32), rnd.normal(size=(10_000, 8)).astype(np.float32)
    qdf = spark.createDataFrame([(i, [float(x) for x in q], 3) for i, q in enumerate(queries)],
                                "query_id long, query_vector array<float>, top_k int")
    got = exact_top_k(_index(spark, vecs), qdf).orderBy("query_id", "rank").toPandas()
    best = np.argsort(-(queries.astype(np.float64) @ vecs.T.astype(np.float64)), axis=1)[:, :3]
    assert got["id_num"].to_numpy().reshape(-1, 3).tolist() == best.tolist()


@pytest.mark.parametrize("parts", [4, 8, 200])
def test_sequential_ids_hold_for_a_large_wide_table(spark, tmp_path, parts):
    n = 50_000
    (spark.range(n).select((F.col("id") * 3 + F.col("id") % 2).alias("line_no"), F.repeat(F.lit("x"), 40).alias("title"), F.rand(1).alias("r"))
     .orderBy("r").coalesce(1).write.parquet(str(tmp_path / "articles")))
    ids = sequential_ids(spark.read.parquet(str(tmp_path / "articles")), "line_no", "seq", partitions=parts)
    expected = F.expr("line_no div 3")
    wrong, distinct, rows = ids.agg(F.count_if(F.col("seq") != expected), F.count_distinct("seq"), F.count("title")).first()
    assert (wrong, distinct, rows) == (0, n, n)
