"""Streaming jobs over arrival files that each test writes from a table.

Restarts are exercised by draining part of the arrivals, adding the rest
and resuming from the same checkpoint; a replayed batch is forced by
dropping the last commit marker from the checkpoint the test created.
"""

import os

import pytest
from pyspark.sql import functions as F

from chronolake import jobs
from chronolake.plans import analytics, dashboard, maintenance
from chronolake.session import new_table_dir
from chronolake.sources.tables import read_readings
from chronolake.streaming import ingest, rollup, state
from chronolake.streaming.panels import live_panels, read_panels
from tests.duck_compare import assert_same, duck


def write_arrivals(spark, data_dir, root, first, last, slot_s=86400):
    """Write arrival files for slots first..last-1 of ``received_at`` days."""
    readings = jobs.read_readings(spark, data_dir)
    slot = F.floor(F.unix_seconds("received_at") / slot_s)
    slots = sorted(r[0] for r in readings.select(slot.alias("s")).distinct().collect())
    for i in range(first, min(last, len(slots))):
        readings.where(slot == slots[i]).coalesce(1).write.parquet(f"{root}/slot={i:05d}")
    return len(slots)


def local(path):
    return path.replace("file://", "").replace("file:", "")


def drop_last_commit(checkpoint):
    commits = os.path.join(local(checkpoint), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.fixture()
def arrivals(spark):
    return new_table_dir(spark, "arrivals")


def test_ingest_restart_and_replay_lands_each_row_once(spark, odd, arrivals):
    n = write_arrivals(spark, odd, arrivals, 0, 4)
    table, quarantine = new_table_dir(spark, "t"), new_table_dir(spark, "q")
    cp, progress = new_table_dir(spark, "cp"), new_table_dir(spark, "p")
    source = f"{arrivals}/*/*.parquet"
    ingest.ingest_stream(spark, source, table, quarantine, cp, progress)
    drop_last_commit(cp)
    write_arrivals(spark, odd, arrivals, 4, n)
    ingest.ingest_stream(spark, source, table, quarantine, cp, progress)
    assert_same(ingest.read_stream_table(spark, table), duck(odd, maintenance.LANDED_READINGS_SQL))
    held = spark.read.schema(ingest.QUARANTINE_SCHEMA).parquet(quarantine).count()
    assert held == duck(odd, "SELECT count(*) FROM vehicle_readings WHERE time IS NULL "
                             "OR vehicle_id IS NULL").iloc[0, 0]
    prog = ingest.ingest_progress(spark, progress).toPandas()
    assert list(prog["batch_id"]) == list(range(n))
    assert prog["cumulative_rows"].iloc[-1] == prog["landed_rows"].sum()


def test_keyed_state_streams_survive_restart(spark, odd, arrivals):
    n = write_arrivals(spark, odd, arrivals, 0, 5)
    source = f"{arrivals}/*/*.parquet"
    alerts, latest, counts = (new_table_dir(spark, x) for x in ("a", "l", "c"))
    cps = [new_table_dir(spark, "cp") for _ in range(3)]

    def run():
        state.low_fuel_alert_stream(spark, source, alerts, cps[0])
        state.latest_reading_stream(spark, source, latest, cps[1])
        state.readings_per_minute_stream(spark, source, counts, cps[2])

    run()
    for cp in cps:
        drop_last_commit(cp)
    write_arrivals(spark, odd, arrivals, 5, n)
    run()
    assert_same(state.read_alerts(spark, alerts), duck(odd, dashboard.LOW_FUEL_ALERT_SQL))
    assert_same(state.read_latest(spark, latest), duck(odd, analytics.LATEST_READING_SQL))
    assert_same(state.read_minute_counts(spark, counts), duck(odd, """
        SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, count(*) AS readings
        FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1"""))


def test_continuous_rollup_restart_matches_refresh_rule(spark, sf001, arrivals):
    n = write_arrivals(spark, sf001, arrivals, 0, 6)
    source = f"{arrivals}/*/*.parquet"
    raw, path, clock, cp = (new_table_dir(spark, x) for x in ("raw", "r", "clock", "cp"))
    rollup.continuous_rollup(spark, source, raw, path, clock, cp, as_of=jobs.DEFAULT_AS_OF)
    drop_last_commit(cp)
    write_arrivals(spark, sf001, arrivals, 6, n)
    rollup.continuous_rollup(spark, source, raw, path, clock, cp, as_of=jobs.DEFAULT_AS_OF)
    assert_same(rollup.read_rollup_table(spark, path), duck(sf001, rollup.CONTINUOUS_ROLLUP_SQL))


def test_watermark_rollup_upserts_whole_buckets(spark, sf0001, arrivals):
    write_arrivals(spark, sf0001, arrivals, 0, 100)
    path = new_table_dir(spark, "r")
    rollup.rollup_stream_watermark(spark, f"{arrivals}/*/*.parquet", path, new_table_dir(spark, "cp"))
    got = rollup.read_rollup_table(spark, path)
    assert got.count() == got.select("bucket", "vehicle_id").distinct().count() > 0
    exact = duck(sf0001, """SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id,
        count(*) AS n FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
        AND time <= received_at GROUP BY 1, 2""")
    exact["bucket"] = exact["bucket"].dt.tz_convert("UTC").dt.tz_localize(None)
    merged = got.toPandas().merge(exact, on=["bucket", "vehicle_id"], how="left")
    assert (merged["reading_count"] <= merged["n"]).all()


def test_panels_cover_the_hour_of_a_long_batch(spark, sf0001):
    """One made-up reading a minute for two hours, all in one batch."""
    one = read_readings(spark, sf0001).where(
        "vehicle_id is not null and speed_kph between 1 and 90 and engine_temp is not null and fuel_pct is not null").limit(1)
    time = F.expr("timestamp '2026-03-05 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(id as int), 0)")
    source, raw, rollup, clock, out, checkpoint = (new_table_dir(spark, f"panels_{i}") for i in range(6))
    (one.crossJoin(spark.range(120)).withColumn("time", time)
     .withColumn("received_at", time + F.expr("interval 1 second")).drop("id").coalesce(1).write.parquet(source))
    live_panels(spark, source, raw, rollup, clock, out, checkpoint, processing_time=None)
    # The last two minutes are not complete yet.
    assert spark.read.parquet(f"{out}/speed_series").count() == 58
    panels = {r["panel"]: r for r in read_panels(spark, out).collect()}
    assert panels["speed_series"]["rows"] == 58 and panels["recent_count"]["rows"] == 1
    assert len(panels) == 4 and all(r["evaluated_at"] is not None for r in panels.values())    # also of empty ones
