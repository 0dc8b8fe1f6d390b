"""Each job must return exactly the rows of its independently written
DuckDB statement, on the regular tables and on the tables with nulls,
repeated rows and repeated keys."""

import pytest

from smogline.plans import duckdb_sql as sql
from smogline.plans import jobs
from tests.conftest import assert_same_rows, duck

CASES = {
    "load_waqi": sql.RAW_WAQI_SQL,
    "load_openaq": sql.RAW_OPENAQ_SQL,
    "upsert_forecasts": sql.RAW_FORECASTS_SQL,
    "pm25_to_aqi": sql.PM25_TO_AQI_SQL,
    "infer_dominant_pollutant": sql.INFER_DOMINANT_POLLUTANT_SQL,
    "stage_waqi": sql.STAGE_WAQI_SQL,
    "stage_openaq": sql.STAGE_OPENAQ_SQL,
    "union_readings": sql.UNION_READINGS_SQL,
    "city_daily_stats": sql.CITY_DAILY_STATS_SQL,
    "city_station_count": sql.CITY_STATION_COUNT_SQL,
    "city_dominant_pollutant": sql.CITY_DOMINANT_POLLUTANT_SQL,
    "rolling_averages": sql.ROLLING_AVERAGES_SQL,
    "city_daily": sql.CITY_DAILY_SQL,
    "health_risk": sql.HEALTH_RISK_SQL,
    "trailing_baseline": sql.TRAILING_BASELINE_SQL,
    "z_scores": sql.Z_SCORES_SQL,
    "anomaly_events": sql.ANOMALY_EVENTS_SQL,
    "hazardous_without_anomaly": sql.HAZARDOUS_WITHOUT_ANOMALY_SQL,
    "latest_city_snapshot": sql.LATEST_CITY_SNAPSHOT_SQL,
    "city_history": sql.CITY_HISTORY_SQL,
    "city_forecast": sql.CITY_FORECAST_SQL,
    "recent_anomalies": sql.RECENT_ANOMALIES_SQL,
    "latest_city_anomaly": sql.LATEST_CITY_ANOMALY_SQL,
    "leaderboard": sql.LEADERBOARD_SQL,
    "latest_per_key": sql.LATEST_PER_KEY_SQL,
    "row_counts": sql.ROW_COUNTS_SQL,
    "recent_weather": sql.RECENT_WEATHER_SQL,
    "city_stations": sql.CITY_STATIONS_SQL,
    "validate_waqi": sql.VALIDATE_WAQI_SQL,
    "filter_required_keys": sql.FILTER_REQUIRED_KEYS_SQL,
    "conform_rejects": sql.CONFORM_REJECTS_SQL,
    "aqi_category": sql.AQI_CATEGORY_SQL,
    "risk_score": sql.RISK_SCORE_SQL,
    "day_over_day": sql.DAY_OVER_DAY_SQL,
    "above_baseline": sql.ABOVE_BASELINE_SQL,
    "anomaly_severity": sql.ANOMALY_SEVERITY_SQL,
    "pm25_category": sql.PM25_CATEGORY_SQL,
    "validate_openaq": sql.VALIDATE_OPENAQ_SQL,
    "scan_raw": sql.SCAN_RAW_SQL,
    "check_not_null": sql.CHECK_NOT_NULL_SQL,
    "check_unique": sql.CHECK_UNIQUE_SQL,
    "check_accepted_values": sql.CHECK_ACCEPTED_VALUES_SQL,
    "filter_ok_payloads": sql.FILTER_OK_PAYLOADS_SQL,
    "payload_failures": sql.PAYLOAD_FAILURES_SQL,
    "flatten_stations": sql.FLATTEN_STATIONS_SQL,
    "filter_active_stations": sql.FILTER_ACTIVE_STATIONS_SQL,
    "stations_in_bounds": sql.STATIONS_IN_BOUNDS_SQL,
    "flatten_locations": sql.FLATTEN_LOCATIONS_SQL,
    "flatten_measurements": sql.FLATTEN_MEASUREMENTS_SQL,
    "pivot_measurements": sql.PIVOT_MEASUREMENTS_SQL,
    "filter_useful_locations": sql.FILTER_USEFUL_LOCATIONS_SQL,
    "flatten_forecast": sql.FLATTEN_FORECAST_SQL,
    "flatten_feed": sql.FLATTEN_FEED_SQL,
    "station_feed_join": sql.STATION_FEED_JOIN_SQL,
    "city_feed_fallback": sql.CITY_FEED_FALLBACK_SQL,
    "openaq_snapshot": sql.OPENAQ_SNAPSHOT_SQL,
    "ingest_waqi_payloads": sql.INGEST_WAQI_PAYLOADS_SQL,
    "ingest_openaq_payloads": sql.INGEST_OPENAQ_PAYLOADS_SQL,
    "conform_raw": sql.CONFORM_RAW_SQL,
    "materialize_layers": sql.MATERIALIZE_LAYERS_SQL,
    "end_to_end_refresh": sql.END_TO_END_REFRESH_SQL,
    "scheduled_refresh": sql.SCHEDULED_REFRESH_SQL,
    "load_audit": sql.LOAD_AUDIT_SQL,
    "pollution_episodes": sql.POLLUTION_EPISODES_SQL,
    "monthly_city_report": sql.MONTHLY_CITY_REPORT_SQL,
    "forecast_skill_by_lead": sql.FORECAST_SKILL_BY_LEAD_SQL,
    "station_health": sql.STATION_HEALTH_SQL,
    "provider_calibration": sql.PROVIDER_CALIBRATION_SQL,
    "forecast_accuracy": sql.FORECAST_ACCURACY_SQL,
    "predict_city_aqi": sql.PREDICT_CITY_AQI_SQL,
    "city_pollutant_trend": sql.CITY_POLLUTANT_TREND_SQL,
    "unify_city_names": sql.UNIFY_CITY_NAMES_SQL,
    "air_map": sql.AIR_MAP_SQL,
}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), CASES[name])
