"""Every job with a DuckDB statement of its result is compared with it, on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

import os

import pytest

from oracle import diff, duck_rows
from tidewater.plans import api_runs, articles, extracts, forecasting, payloads, sessions, weather

CASES = [
    (weather.current_weather_history, weather.CURRENT_HISTORY_SQL),
    (weather.weather_metrics, weather.WEATHER_METRICS_SQL),
    (weather.metrics_quality_gate, weather.METRICS_QUALITY_GATE_SQL),
    (weather.history_day_gaps, weather.HISTORY_DAY_GAPS_SQL),
    (weather.trailing_sixty_days, weather.TRAILING_SIXTY_DAYS_SQL),
    (weather.history_date_range, weather.HISTORY_DATE_RANGE_SQL),
    (weather.delete_history_days, weather.DELETE_HISTORY_DAYS_SQL),
    (weather.audit_history_key, weather.AUDIT_HISTORY_KEY_SQL),
    (weather.check_location_day_unique, weather.CHECK_LOCATION_DAY_UNIQUE_SQL),
    (weather.profile_history_nulls, weather.PROFILE_HISTORY_NULLS_SQL),
    (weather.count_loaded_rows, weather.COUNT_LOADED_ROWS_SQL),
    (weather.weather_snapshot, weather.WEATHER_SNAPSHOT_SQL),
    (weather.weather_as_of, weather.WEATHER_AS_OF_SQL),
    (weather.detect_weather_changes, weather.DETECT_WEATHER_CHANGES_SQL),
    (payloads.flatten_payloads, payloads.FLATTEN_PAYLOADS_SQL),
    (payloads.validate_payloads, payloads.VALIDATE_PAYLOADS_SQL),
    (payloads.latest_payload_days, payloads.LATEST_PAYLOAD_DAYS_SQL),
    (payloads.fill_history_gaps, payloads.FILL_HISTORY_GAPS_SQL),
    (payloads.payload_corrections, payloads.PAYLOAD_CORRECTIONS_SQL),
    (payloads.reconcile_history_payloads, payloads.RECONCILE_HISTORY_PAYLOADS_SQL),
    (payloads.refresh_all_locations, payloads.REFRESHED_DAILY_SQL),
    (payloads.refresh_single_location, payloads.REFRESH_SINGLE_LOCATION_SQL),
    (payloads.metrics_from_payloads, payloads.METRICS_FROM_PAYLOADS_SQL),
    (payloads.nightly_weather_run, payloads.METRICS_FROM_PAYLOADS_SQL),
    (payloads.expand_locations, payloads.EXPAND_LOCATIONS_SQL),
    (payloads.plan_location_requests, payloads.PLAN_LOCATION_REQUESTS_SQL),
    (api_runs.backfill_daily_extracts, api_runs.BACKFILL_DAILY_EXTRACTS_SQL),
    (extracts.count_extract_lines, extracts.COUNT_EXTRACT_LINES_SQL),
    (extracts.name_extract_files, extracts.NAME_EXTRACT_FILES_SQL),
    (extracts.extract_day_gaps, extracts.EXTRACT_DAY_GAPS_SQL),
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (sessions.clean_session_channels, sessions.CLEAN_SESSION_CHANNELS_SQL),
    (sessions.clean_session_times, sessions.CLEAN_SESSION_TIMES_SQL),
    (sessions.check_session_unique, sessions.CHECK_SESSION_UNIQUE_SQL),
    (sessions.session_quality_gate, sessions.SESSION_QUALITY_GATE_SQL),
    (sessions.check_channel_conflicts, sessions.CHECK_CHANNEL_CONFLICTS_SQL),
    (sessions.weekly_channel_report, sessions.WEEKLY_CHANNEL_REPORT_SQL),
    (sessions.channel_retention, sessions.CHANNEL_RETENTION_SQL),
    (sessions.session_snapshot, sessions.SESSION_SNAPSHOT_SQL),
    (sessions.sessions_as_of, sessions.SESSIONS_AS_OF_SQL),
    (sessions.detect_session_changes, sessions.DETECT_SESSION_CHANGES_SQL),
    (sessions.build_session_mart, sessions.SESSION_SUMMARY_SQL),
    (forecasting.fit_forecast_models, forecasting.FIT_FORECAST_MODELS_SQL),
    (forecasting.build_forecast_report, forecasting.BUILD_FORECAST_REPORT_SQL),
    (forecasting.forecast_after_load, forecasting.FORECAST_AFTER_LOAD_SQL),
    (articles.prepare_articles, articles.PREPARE_ARTICLES_SQL),
    (articles.article_sequence_ids, articles.ARTICLE_SEQUENCE_IDS_SQL),
    (articles.article_batches, articles.ARTICLE_BATCHES_SQL),
    (articles.round_trip_prepared_articles, articles.PREPARE_ARTICLES_SQL),
    (articles.build_article_index, articles.BUILD_ARTICLE_INDEX_SQL),
    (articles.vector_top_k, articles.VECTOR_TOP_K_SQL),
    (articles.search_articles, articles.SEARCH_ARTICLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    rows = [tuple(r) for r in job(spark, data_dir).collect()]
    _, expected = duck_rows(data_dir, sql)
    problem = diff(rows, expected)
    assert problem is None, problem
