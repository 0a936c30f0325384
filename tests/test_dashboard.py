"""The dashboard run: values against SQL, and what stays when a run fails."""

import pytest

from oracle import diff, duck_rows
from tidewater.plans import dashboard


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_equals_sql(spark, data_root, warehouse, folder):
    found = dashboard.refresh_weather_dashboard(spark, f"{data_root}/{folder}", warehouse=warehouse).collect()
    _, expected = duck_rows(f"{data_root}/{folder}", dashboard.DASHBOARD_ACTUALS_SQL)
    assert diff([r[:7] for r in found], expected, places=9) is None
    assert all((r.forecast is None) == (r.data_type == "ACTUAL") for r in found)
    assert all(r.lower_bound <= r.forecast <= r.upper_bound for r in found if r.lower_bound is not None)
    tables = {t: warehouse.read(t) for t in ("failed_runs", "metrics_tests", "landed_answers", "weather_status_snapshot", dashboard.MODEL_TABLE) if warehouse.exists(t)}
    assert tables["failed_runs"].where("problem IS NULL").count() == 0 < tables["failed_runs"].count()
    assert tables["metrics_tests"].count() == 5 and dashboard.MODEL_TABLE in tables


def test_a_failed_run_keeps_the_old_dashboard(spark, odd, warehouse, monkeypatch):
    before = dashboard.refresh_weather_dashboard(spark, odd, warehouse=warehouse).count()

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(dashboard, "dashboard_rows", fail)
    with pytest.raises(RuntimeError):
        dashboard.refresh_weather_dashboard(spark, odd, as_of="2025-12-30", warehouse=warehouse)
    assert warehouse.read(dashboard.DASHBOARD_TABLE).count() == before > 0
