import datetime as dt

from chronolake import jobs
from chronolake import schema as S
from chronolake.plans.places import stop_location_clusters


def made_up_fleet(spark):
    """Two invented depots (one spanning two adjacent grid cells) and moving traffic."""
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for v in range(1, 5):
        for h in range(4):
            for k in range(10):
                t = t0 + dt.timedelta(hours=h, seconds=10 * k + v)
                rows.append((t, v, 0.0, 50.0, 80.0, 46.20051 + 0.0001 * (k % 3), 7.40051, t))
                rows.append((t, v, 1.0, 50.0, 80.0, 46.20149 + 0.00002 * k, 7.40055, t))
                rows.append((t, v, 0.5, 50.0, 80.0, 46.30555, 7.50555, t))
                rows.append((t, v, 60.0, 50.0, 80.0, 46.1 + 0.01 * k, 7.3, t))
    return spark.createDataFrame(rows, S.READINGS_SCHEMA)


def test_depots_found_and_adjacent_cells_merged(spark):
    got = stop_location_clusters(spark, made_up_fleet(spark), cell_deg=0.001, min_readings=20,
                                 min_visits=3).orderBy("center_latitude").collect()
    assert len(got) == 2
    first, second = got
    assert first.cells == 2 and first.stationary_readings == 320 and first.vehicles == 4
    assert abs(first.center_latitude - 46.201) < 0.001
    assert second.cells == 1 and second.stationary_readings == 160
    assert abs(second.center_longitude - 7.50555) < 1e-9


def test_runs_on_table(spark, sf001):
    df = jobs.stop_location_clusters(spark, sf001)
    rows = df.collect()
    assert rows and all(r.stationary_readings >= 10 and r.visits >= 2 for r in rows)
