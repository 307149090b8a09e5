import pytest

from chronolake import jobs
from chronolake.plans import analytics, sequences
from tests.duck_compare import assert_same, duck

CASES = [
    ("rows_per_chunk", jobs.rows_per_chunk, analytics.ROWS_PER_CHUNK_SQL),
    ("daily_vehicle_summary", jobs.daily_vehicle_summary, analytics.DAILY_VEHICLE_SUMMARY_SQL),
    ("fleet_minute_activity", jobs.fleet_minute_activity, analytics.FLEET_MINUTE_ACTIVITY_SQL),
    ("hottest_reading_per_minute", jobs.hottest_reading_per_minute,
     analytics.HOTTEST_READING_PER_MINUTE_SQL),
    ("position_grid_density", jobs.position_grid_density, analytics.POSITION_GRID_DENSITY_SQL),
    ("quality_by_chunk", jobs.quality_by_chunk, analytics.QUALITY_BY_CHUNK_SQL),
    ("duplicate_readings_report", jobs.duplicate_readings_report,
     analytics.DUPLICATE_READINGS_REPORT_SQL),
    ("arrival_lag_stats", jobs.arrival_lag_stats, analytics.ARRIVAL_LAG_STATS_SQL),
    ("latest_reading", jobs.latest_reading, analytics.LATEST_READING_SQL),
    ("latest_position", jobs.latest_position, analytics.LATEST_POSITION_SQL),
    ("late_rows_missed", jobs.late_rows_missed, analytics.LATE_ROWS_MISSED_SQL),
    ("rollup_freshness", jobs.rollup_freshness, analytics.ROLLUP_FRESHNESS_SQL),
    ("engine_temp_anomaly", jobs.engine_temp_anomaly, analytics.ENGINE_TEMP_ANOMALY_SQL),
    ("vehicle_utilization", jobs.vehicle_utilization, analytics.VEHICLE_UTILIZATION_SQL),
    ("reporting_gaps", jobs.reporting_gaps, sequences.REPORTING_GAPS_SQL),
    ("trip_sessions", jobs.trip_sessions, sequences.TRIP_SESSIONS_SQL),
    ("speed_moving_average", jobs.speed_moving_average, sequences.SPEED_MOVING_AVERAGE_SQL),
    ("gapfill_speed_series", jobs.gapfill_speed_series, sequences.GAPFILL_SPEED_SERIES_SQL),
    ("distance_per_vehicle_day", jobs.distance_per_vehicle_day,
     sequences.DISTANCE_PER_VEHICLE_DAY_SQL),
    ("refuel_events", jobs.refuel_events, sequences.REFUEL_EVENTS_SQL),
    ("fuel_empty_forecast", jobs.fuel_empty_forecast, sequences.FUEL_EMPTY_FORECAST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))
