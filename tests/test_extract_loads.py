"""Loads of CSV extracts against rows that Python's csv module gives."""

import datetime as dt

import pytest
from oracle import diff
from test_operators import _brute_force
from tidewater.plans import articles, extracts


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    """(city, run_date, landed_at, file_path) and the good rows of every file."""
    files = spark.read.parquet(f"{sf001}/extract_files.parquet").collect()
    return [((f.city, f.run_date, f.landed_at, f.file_path), [g[1:] for g in _brute_force(f.content)[0]]) for f in files]


def _newest(parsed):
    newest = {}
    for head, rows in sorted(parsed, key=lambda p: p[0][2:]):
        newest[head[:2]] = [r for r in rows if r[0] == head[1]]
    return newest


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_bulk_load_keeps_every_good_row(spark, sf001, parsed):
    assert diff(_rows(extracts.bulk_load_extracts(spark, sf001)), [r for _, rows in parsed for r in rows]) is None


def test_newest_file_decides_its_day(spark, sf001, parsed):
    expected = [r for rows in _newest(parsed).values() for r in rows]
    assert diff(_rows(extracts.load_daily_extracts(spark, sf001)), expected) is None
    assert diff(_rows(extracts.write_extract_csv(spark, sf001)), expected) is None


def test_one_day_is_replaced_per_city(spark, sf001, parsed):
    day = dt.date(2025, 11, 15)
    newest = {city: rows for (city, run_date), rows in _newest(parsed).items() if run_date == day}
    expected = [r for _, rows in parsed for r in rows if not (r[0] == day and r[5] in newest)]
    expected += [r for rows in newest.values() for r in rows]
    assert diff(_rows(extracts.replace_logical_day(spark, sf001)), expected) is None


def test_approximate_search_finds_nine_in_ten(spark, sf001):
    exact = {(r.query_id, r.id) for r in articles.vector_top_k(spark, sf001).collect()}
    approx = {(r.query_id, r.id) for r in articles.approx_vector_top_k(spark, sf001).collect()}
    assert len(approx) == len(exact) and len(exact & approx) >= 0.9 * len(exact)
