"""Ten hand-made readings (invented for the test) that sit on every boundary
the queries care about, with expected values worked out by hand."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import to_micros
from chronolake.operators.rollup import rollup
from chronolake.plans import dashboard, maintenance as M
from chronolake.session import new_table_dir
from chronolake.sources.chunked import chunk_sizes

AS_OF = "2024-01-01T10:00:30+00:00"


def ts(hms):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc)


ROWS = [  # time, vehicle, speed, fuel, temp
    ("07:59:59", 1, 10.0, 20.0, 80.0),
    ("08:00:00", 1, 20.0, 14.0, 82.0),
    ("09:00:30", 1, 30.0, 90.0, 84.0),
    ("09:00:45", 1, 50.0, 89.0, 86.0),
    ("09:50:45", 3, 60.0, 15.0, 90.0),
    ("09:55:30", 2, 40.0, 14.5, 80.0),
    ("09:55:40", 2, None, 14.0, 100.0),
    ("09:55:50", 10, 70.0, None, 95.0),
    ("09:59:10", 10, None, None, None),
    ("10:00:40", 2, 0.0, 13.0, 91.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    data = [(ts(t), v, sp, f, te, None, None, ts(t)) for t, v, sp, f, te in ROWS]
    return spark.createDataFrame(data, S.READINGS_SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_rollup(golden):
    got = by_key(rollup(golden), "bucket", "vehicle_id")
    assert len(got) == 8
    r = got[(ts("09:00:00").replace(tzinfo=None), 1)]
    assert (r.avg_speed, r.max_speed, r.avg_engine_temp, r.min_fuel_pct, r.reading_count) == \
        (40.0, 50.0, 85.0, 89.0, 2)
    r = got[(ts("09:55:00").replace(tzinfo=None), 2)]
    assert (r.avg_speed, r.max_speed, r.avg_engine_temp, r.min_fuel_pct, r.reading_count) == \
        (40.0, 40.0, 90.0, 14.0, 2)
    r = got[(ts("09:59:00").replace(tzinfo=None), 10)]
    assert (r.avg_speed, r.max_speed, r.avg_engine_temp, r.min_fuel_pct, r.reading_count) == \
        (None, None, None, None, 1)


def test_raw_and_rollup_averages_differ_at_the_edge(golden):
    raw = by_key(dashboard.avg_speed_raw(golden, AS_OF), "bucket", "vehicle_id")
    assert len(raw) == 6
    assert raw[(ts("09:00:00").replace(tzinfo=None), 1)].avg_speed == 50.0
    stored = dashboard.avg_speed_rollup(rollup(golden), AS_OF)
    assert stored.count() == 5
    assert stored.where(F.col("bucket") == ts("09:00:00")).count() == 0


def test_temperature_trend_is_max_of_averages(golden):
    trend = by_key(dashboard.max_temp_series(rollup(golden), to_micros(AS_OF) - 3_600_000_000, AS_OF),
                   "time")
    assert trend[(ts("09:55:00").replace(tzinfo=None),)].max_engine_temp == 95.0


def test_recent_count_and_low_fuel(golden):
    assert dashboard.recent_count(golden, AS_OF).collect()[0]["count"] == 4
    alerts = [tuple(r) for r in dashboard.low_fuel_alert(golden).collect()]
    assert alerts == [(1, ts("08:00:00").replace(tzinfo=None), 14.0),
                      (2, ts("10:00:40").replace(tzinfo=None), 13.0)]


def test_refresh_from_empty_takes_only_complete_window_buckets(spark, golden):
    lo, hi = M.refresh_window(AS_OF)
    assert (lo, hi) == (to_micros(ts("09:51:00")), to_micros(ts("09:59:00")))
    path = new_table_dir(spark, "golden_rollup")
    M.refresh(spark, golden, path, lo, hi)
    got = M.read_stored_rollup(spark, path)
    assert sorted((r.bucket, r.vehicle_id) for r in got.collect()) == [
        (ts("09:55:00").replace(tzinfo=None), 2), (ts("09:55:00").replace(tzinfo=None), 10)]


def test_chunks_compaction_and_retention_by_whole_chunk(spark, golden):
    table = new_table_dir(spark, "golden_raw")
    M.land(golden, table, settings=replace(M.RAW_DEFAULTS, drop_after_s=2 * 3600))
    counts = {r.chunk_start: r.n for r in M.landed(spark, table)
              .groupBy("chunk_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert [counts[ts(f"{h:02d}:00:00").replace(tzinfo=None)] for h in (7, 8, 9, 10)] == [1, 1, 7, 1]
    log = new_table_dir(spark, "golden_log")
    chosen = M.compaction_plan(spark, table, log, AS_OF)
    assert chosen == [to_micros(ts("07:00:00")) // 1_000_000, to_micros(ts("08:00:00")) // 1_000_000]
    dropping = M.expire_plan(spark, table, AS_OF)
    assert dropping == [to_micros(ts("07:00:00")) // 1_000_000]
    M.expire(spark, table, dropping)
    kept = M.landed(spark, table)
    assert kept.count() == 9
    assert kept.where(F.col("time") == ts("08:00:00")).count() == 1
    assert len(chunk_sizes(spark, table).collect()) == 3


def test_duplicate_rows_count_twice(golden):
    doubled = golden.unionByName(golden.where(F.col("time") == ts("09:55:30")))
    r = by_key(rollup(doubled), "bucket", "vehicle_id")[(ts("09:55:00").replace(tzinfo=None), 2)]
    assert r.reading_count == 3


def test_null_key_fails_conform(spark, golden):
    bad = golden.unionByName(golden.limit(1).withColumn("vehicle_id", F.lit(None).cast("long")))
    with pytest.raises(SparkRuntimeException, match="reading without vehicle_id"):
        S.conform(bad).collect()
