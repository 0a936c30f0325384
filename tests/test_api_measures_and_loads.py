"""Measures that nobody declared, and summaries of session loads."""

import collections
import datetime as dt
import json
import re

import pytest

from oracle import diff, duck_rows
from tidewater.plans import measures, session_loads
from tidewater.sources.tables import SESSION_TIMESTAMP, read_table

REASONS = {"{": "bad_json", '{"daily": {"time": []}} {}': "bad_json", '{"daily": {"time": []}}, {}': "bad_json", "[1]": "no_daily_arrays", "{}": "no_daily_arrays",
           '{"daily": {"x": [1]}}': "no_daily_arrays", '{"daily": {"time": ["2025-01-01"], "x": 1}}': "no_daily_arrays",
           '{"daily": {"time": ["2025-01-01"], "x": [1, 2]}}': "uneven_arrays", '{"daily": {"time": ["2025-02-30"]}}': "bad_dates",
           '{"daily": {"time": ["2025-01-01\\n"]}}': "bad_dates", '{"daily": {"time": [20250101]}}': "bad_dates",
           '{"daily": {"time": ["2025-01-01", "2025-01-01"]}}': "bad_dates", '{"daily": {"time": []}}': None, '{"daily": {"time": ["2025-01-01"]}, "daily_units": 3}': None}
ANSWER = "location_name string, start_date date, end_date date, status int, body string"


def test_answers_that_do_not_count_have_a_reason(spark):
    rows = [(body, dt.date(2025, 1, 1), dt.date(2025, 1, 2), 200, body) for body in REASONS]
    found = measures.parse_answers(spark.createDataFrame(rows + [("late", None, None, 503, "{}")], ANSWER)).collect()
    assert {r.location_name: r.problem for r in found} == REASONS | {"late": "http_error"}


def test_elements_keep_their_kind_and_the_latest_answer_decides(spark):
    day = lambda n: dt.date(2025, 1, n)
    old = {"daily": {"time": ["2025-01-01", "2025-01-02"], "New one": [1, "2"], "odd": [True, {"a": 1}]}, "daily_units": {"New one": "mm", "odd": 5}}
    new = {"daily": {"time": ["2025-01-02"], "New one": [None]}}
    rows = [("a", day(1), day(2), 200, json.dumps(old)), ("a", day(2), day(3), 200, json.dumps(new)), ("a", day(1), day(3), 200, json.dumps(old).replace("2025-01-01", "2025-01-05"))]
    found = measures.measure_rows(measures.parse_answers(spark.createDataFrame(rows, ANSWER))).collect()
    assert {(r.date.day, r.measure): tuple(r[3:]) for r in found} == {
        (1, "New one"): (1.0, None, "mm"), (2, "New one"): (None, None, None), (5, "New one"): (1.0, None, "mm"),
        (1, "odd"): (None, None, None), (2, "odd"): (None, None, None), (5, "odd"): (None, None, None)}


def every_measure(data_dir):
    """The same rows by Python's own JSON parser."""
    _, answers = duck_rows(data_dir, "SELECT location_name, start_date, end_date, status, body FROM api_answers ORDER BY end_date, start_date")
    found = {}
    for name, _, _, status, body in answers:
        try:
            daily = json.loads(body)["daily"]
            units, days = json.loads(body).get("daily_units", {}), daily["time"]
            good = status < 400 and all(isinstance(a, list) and len(a) == len(days) for a in daily.values()) and len(set(days)) == len(days) and all(
                re.fullmatch(r"\d{4}-\d\d-\d\d", d) for d in days)
        except (ValueError, KeyError, TypeError):
            continue
        for measure, values in daily.items() if good else ():
            for d, v in zip(days, values) if measure != "time" else ():
                number = isinstance(v, (int, float)) and not isinstance(v, bool)
                found[name, d, measure] = (float(v) if number else None, v if isinstance(v, str) else None, units.get(measure))
    return [(*k[:1], dt.date.fromisoformat(k[1]), k[2], *v) for k, v in found.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_measures_equal_a_plain_parser(spark, data_root, warehouse, folder):
    found = measures.load_every_measure(spark, f"{data_root}/{folder}", warehouse).collect()
    assert diff(found, every_measure(f"{data_root}/{folder}")) is None
    listed = warehouse.read("undeclared_measures").collect()
    assert {r.measure for r in listed} == {r.measure for r in found} - set(measures.MEASURE_NAMES)


def test_load_summaries_are_close_to_exact_counts(spark, odd):
    found = {r.loaded_at: r for r in session_loads.session_load_monitor(spark, odd).collect()}
    _, rows = duck_rows(odd, "SELECT loaded_at, sessionId, date_diff('microsecond', ts, loaded_at) / 3.6e9 FROM session_timestamp")
    loads, seen = collections.defaultdict(list), set()
    for at, session, delay in rows:
        loads[at].append((session, delay))
    assert set(found) == set(loads)
    for at in sorted(loads):
        ids = {s for s, _ in loads[at] if s is not None}
        seen |= ids
        ours = found[at]
        assert ours.n_rows == len(loads[at])
        assert abs(ours.n_sessions - len(ids)) <= max(1, 0.03 * len(ids)) and abs(ours.sessions_so_far - len(seen)) <= max(1, 0.03 * len(seen))
        delays = [d for _, d in loads[at] if d is not None]
        for p, v in ((0.5, ours.delay_p50), (0.95, ours.delay_p95)):
            assert v is None if not delays else (sum(d < v for d in delays) <= (p + 0.01) * len(delays) and sum(d <= v for d in delays) >= (p - 0.01) * len(delays))


def test_a_load_is_added_once_and_earlier_ones_are_not_read(spark, odd, warehouse):
    times = read_table(spark, odd, SESSION_TIMESTAMP)
    days = [r[0] for r in times.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for day in [days[3], days[1], days[3], days[2]]:
        session_loads.add_loads(warehouse, times.where(times.loaded_at == day))
    found = session_loads.load_report(warehouse).orderBy("loaded_at").collect()
    assert [r.loaded_at for r in found] == days[1:4] and found[0].n_sessions == found[0].sessions_so_far
