"""Yearly curves and replayed forecasts against plain NumPy, on made-up series and on the tables."""

import datetime as dt
import random

import numpy as np
import pytest

from oracle import diff, duck_rows
from tidewater.operators import replay
from tidewater.operators.season import anomalies
from tidewater.plans import forecasting, weather

START = dt.date(2023, 1, 5)


def series(name, days, value):
    return [(name, START + dt.timedelta(d), float(value(d))) for d in days]


def test_anomalies_equal_least_squares(spark):
    draw = random.Random(1)
    days = sorted(draw.sample(range(700), 300))
    rows = series("noisy", days, lambda d: 0.01 * d + 8 * np.sin(d / 58) + draw.gauss(0, 2))
    rows += series("shifted", days, lambda d: 1000 + dict((r[1], r[2]) for r in rows if r[0] == "noisy")[START + dt.timedelta(d)])
    rows += series("short", range(365), lambda d: d) + series("few", [0, 400, 800], lambda d: d) + series("same angles", [0, 1461, 2922, 4383], lambda d: d)
    rows += series("four", [0, 1, 2, 365], lambda d: d * d)
    found = anomalies(spark.createDataFrame(rows, "name string, date date, y double"), "name", "date", "y").collect()
    assert {r.name for r in found} == {"noisy", "shifted", "four"}
    for name in ("noisy", "shifted"):
        ours = sorted((r for r in found if r.name == name), key=lambda r: r.date)
        t = np.array([(r.date - dt.date(1970, 1, 1)).days for r in ours])
        terms = np.column_stack((np.ones(len(t)), t - t[0], np.sin(2 * np.pi * t / 365.25), np.cos(2 * np.pi * t / 365.25)))
        y = np.array([r.y for r in ours])
        expected = terms @ np.linalg.lstsq(terms, y, rcond=None)[0]
        assert np.allclose([r.expected for r in ours], expected, atol=1e-8)
        assert np.allclose([r.anomaly for r in ours], y - expected, atol=1e-8)
        assert np.allclose([r.typical_anomaly for r in ours], np.sqrt(np.mean((y - expected) ** 2)))


def test_every_point_of_long_histories_has_an_anomaly(spark, odd):
    found = weather.seasonal_temperature_anomalies(spark, odd).select("location_name", "date", "temp_mean").collect()
    _, expected = duck_rows(odd, f"""
        SELECT location_name, date, temp_mean FROM ({weather.CURRENT_HISTORY_SQL}) WHERE temp_mean IS NOT NULL
        QUALIFY max(date) OVER (PARTITION BY location_name) - min(date) OVER (PARTITION BY location_name) >= 365""")
    assert diff(found, expected) is None


def test_replayed_errors_of_the_last_value_equal_sql(spark, odd):
    found = forecasting.replay_past_forecasts(spark, odd).collect()
    _, expected = duck_rows(odd, f"""
        WITH p AS (SELECT location_name, date, temp_max FROM ({weather.CURRENT_HISTORY_SQL}) WHERE temp_max IS NOT NULL)
        SELECT a.location_name, CAST(b.date - a.date AS INTEGER), count(*), avg(abs(b.temp_max - a.temp_max))
        FROM p a JOIN p b ON a.location_name = b.location_name AND b.date - a.date BETWEEN 1 AND 7 GROUP BY 1, 2""")
    assert diff([r[:4] for r in found], expected, places=9) is None
    bounded = sum(r.n_bounded for r in found)
    assert 0.93 < sum(r.coverage * r.n_bounded for r in found if r.n_bounded) / bounded < 0.97
    total = sum(r.n_forecasts for r in found)
    assert sum(r.mae_model * r.n_forecasts for r in found) < 0.9 * sum(r.mae_last_value * r.n_forecasts for r in found)
    assert total - bounded < 7 * 250


@pytest.fixture(scope="module")
def lopsided():
    """Made-up series whose errors are skewed."""
    draw = random.Random(3)
    return [r for i in range(20) for r in series(f"s{i}", sorted(draw.sample(range(400), 330)), lambda d: draw.expovariate(0.3))]


def test_forecasts_and_bounds_use_the_past_only(spark, lopsided):
    def made(rows):
        frame = replay.replay(spark.createDataFrame(rows, "name string, date date, y double"), "name", "date", "y")
        return {(r.name, r.day, r.horizon): r for r in replay.with_bounds(frame).collect()}

    all_, cut = made(lopsided), START + dt.timedelta(100)
    early = made([r for r in lopsided if r[1] <= cut])
    last = (cut - dt.date(1970, 1, 1)).days
    assert len(early) > 8000 and all(all_[k] == r for k, r in early.items())
    bounded = [r for r in all_.values() if r.lower_bound is not None]
    assert 0.93 < np.mean([r.lower_bound <= r.actual <= r.upper_bound for r in bounded]) < 0.97
    late = [r for r in bounded if r.day > last]
    assert np.mean([r.upper_bound - r.forecast for r in late]) > 1.5 * np.mean([r.forecast - r.lower_bound for r in late])
    known = {h: sorted(r.day + h for r in all_.values() if r.horizon == h) for h in range(1, 8)}
    for r in all_.values():
        assert (r.lower_bound is None) == (np.searchsorted(known[r.horizon], r.day, "right") < 100)


def test_an_exact_line_is_continued(spark):
    frame = replay.replay(spark.createDataFrame(series("line", range(150), lambda d: 3 + 0.5 * d), "name string, date date, y double"), "name", "date", "y")
    assert all(abs(r.forecast - r.actual) < 1e-6 for r in frame.collect() if r.day > 2 + (START - dt.date(1970, 1, 1)).days)


def test_sql_users_get_the_stored_forecasts(spark, odd, warehouse):
    forecasting.fit_forecast_models(spark, odd, warehouse=warehouse)
    forecasting.offer_forecasts_in_sql(warehouse)
    assert diff(spark.sql("SELECT * FROM forecast(7)").collect(), forecasting.predict_forecast(spark, odd).collect()) is None
    assert spark.sql("SELECT * FROM forecast(2) WHERE upper_bound > forecast").count() > 0
