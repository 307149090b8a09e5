import pytest

from chronolake import jobs
from chronolake.plans import dashboard
from tests.duck_compare import assert_same, duck

CASES = [
    ("avg_speed_raw", jobs.avg_speed_raw, dashboard.AVG_SPEED_RAW_SQL, "-bucket"),
    ("avg_speed_rollup", jobs.avg_speed_rollup, dashboard.AVG_SPEED_ROLLUP_SQL, "-bucket"),
    ("rollup_1min", jobs.rollup_1min, dashboard.ROLLUP_1MIN_SQL, None),
    ("hourly_rollup", jobs.hourly_rollup, dashboard.HOURLY_ROLLUP_SQL, None),
    ("speed_series", jobs.speed_series, dashboard.SPEED_SERIES_SQL, "time"),
    ("max_temp_series", jobs.max_temp_series, dashboard.MAX_TEMP_SERIES_SQL, "time"),
    ("recent_count", jobs.recent_count, dashboard.RECENT_COUNT_SQL, None),
    ("low_fuel_alert", jobs.low_fuel_alert, dashboard.LOW_FUEL_ALERT_SQL, "vehicle_id"),
]


@pytest.mark.parametrize("name,job,sql,order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql, order):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql), ordered_by=order)
