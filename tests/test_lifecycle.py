"""Table settings, the nightly cycle, change-driven refresh, erasure and chunk width.

Readings here are made up: few rows, with late, repeated, future and unusable ones.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chronolake import jobs
from chronolake import schema as S
from chronolake.plans import analytics, changes, cycle, dashboard, erasure, history
from chronolake.plans import maintenance as M
from chronolake.session import new_table_dir
from chronolake.sources.chunked import chunk_folders, list_files, read_chunked, scan, write_chunked
from chronolake.sources.settings import (TableSettings, ensure_settings, locate, open_table, stored_settings,
                                         table_list, write_settings)
from tests.duck_compare import assert_same, duck, rows

UTC = dt.timezone.utc
HOUR_US = 3_600_000_000


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def reading(time, vehicle, received, speed=50.0):
    return (at(time) if time else None, vehicle, speed, 40.0, 90.0, 1.0, 2.0, at(received))


ARRIVED = [
    reading("2026-03-01T10:00:05", 1, "2026-03-01T10:00:10"), reading("2026-03-01T10:00:05", 1, "2026-03-01T10:00:10"),
    reading("2026-03-01T10:00:45", 1, "2026-03-01T10:01:00", None), reading("2026-03-01T23:59:30", 2, "2026-03-01T23:59:31"),
    reading("2026-03-03T05:00:00", 3, "2026-03-01T12:00:00"),           # a clock two days ahead
    reading(None, 1, "2026-03-01T11:00:00"), reading("1970-01-01T00:00:00", 1, "2026-03-01T11:00:00"),
    reading("2026-03-01T10:00:59", 1, "2026-03-02T08:00:00", 80.0),     # a day late: restates a minute
    reading("2026-03-02T09:30:00", None, "2026-03-02T09:30:00"), reading("2026-03-02T09:30:00", 2, "2026-03-02T09:30:00"),
    reading("2026-03-03T05:00:30", 3, "2026-03-03T05:00:31"),
    reading("2026-03-08T12:00:00", 1, "2026-03-08T12:00:00"), reading("2026-03-01T10:30:00", 1, "2026-03-08T12:00:00"),
    reading("2026-03-02T09:10:00", 2, "2026-03-08T13:00:00"),
    reading("2026-03-10T12:00:00", 1, "2026-03-10T12:00:00"),
]


@pytest.fixture(scope="module")
def arrived(spark, odd, tmp_path_factory):
    """A data folder with the readings above and the usual table settings."""
    folder = str(tmp_path_factory.mktemp("arrived"))
    spark.createDataFrame(ARRIVED, S.READINGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/readings")
    part = next(f for f in os.listdir(f"{folder}/readings") if f.endswith(".parquet"))
    os.link(f"{folder}/readings/{part}", f"{folder}/vehicle_readings.parquet")
    os.symlink(f"{odd}/managed_tables.parquet", f"{folder}/managed_tables.parquet")
    return folder


def stored_files(spark, *tables):
    return {r["path"] for table in tables for r in list_files(spark, locate(spark, table)[0]).collect()}


def test_tables_know_their_chunk_width(spark, arrived):
    table, rows_ = new_table_dir(spark, "days"), S.valid_readings(jobs.read_readings(spark, arrived))
    write_chunked(rows_.select(*S.READING_COLUMNS), table, 86400)
    hour = scan(spark, table, at("2026-03-01T10:00:00"), at("2026-03-01T11:00:00"))
    assert hour.count() == 5
    with pytest.raises(ValueError, match="chunks of 86400 s"):
        write_chunked(rows_.select(*S.READING_COLUMNS), table, 3600)
    assert stored_settings(spark, table) == TableSettings(chunk_width_s=86400)
    listed = table_list(spark, [table]).first()
    assert listed["chunk_width_s"] == 86400 and listed["root_path"].endswith(table.rsplit("/", 1)[1])


def test_scan_without_settings_leaves_out_later_chunks_only(spark, arrived):
    table, days = new_table_dir(spark, "foreign"), 86400
    rows_ = S.valid_readings(jobs.read_readings(spark, arrived)).select(*S.READING_COLUMNS)
    (rows_.withColumn(S.CHUNK_COL, F.floor(F.unix_seconds("time") / days) * days)
     .write.partitionBy(S.CHUNK_COL).parquet(table))
    assert scan(spark, table, at("2026-03-01T10:00:00"), at("2026-03-01T11:00:00")).count() == 5
    with pytest.raises(FileNotFoundError):
        open_table(spark, table)


def test_newest_settings_hold(spark):
    table = new_table_dir(spark, "settings")
    first, second = TableSettings("a"), TableSettings("a", chunk_width_s=60, order_by="time DESC, speed_kph")
    assert ensure_settings(spark, table, first) == (table, first)
    write_settings(spark, table, second)
    assert ensure_settings(spark, table, first) == (table, second)
    assert len(M.stored_order(second)) == 2 and M.stored_order(first) == []


def test_rechunk_keeps_rows_and_name(spark, arrived):
    table = new_table_dir(spark, "table")
    M.land(jobs.read_readings(spark, arrived), table, settings=TableSettings("t", chunk_width_s=86400, compress_after_s=0))
    span = at("1960-01-01T00:00:00"), at("2030-01-01T00:00:00")
    before, files = rows(scan(spark, table, *span).drop(S.CHUNK_COL).toPandas()), stored_files(spark, table)
    new = M.rechunk(spark, table, 3600)
    assert sorted(rows(scan(spark, table, *span).drop(S.CHUNK_COL).toPandas()), key=str) == sorted(before, key=str)
    assert open_table(spark, table)[0] == new and files <= {r["path"] for r in list_files(spark, table).collect()}
    M.land(jobs.read_readings(spark, arrived), table)       # later rows join the new chunks
    assert read_chunked(spark, table).count() == 2 * len(before)
    assert_same(jobs.rechunk_table(spark, arrived), duck(arrived, M.RECHUNK_TABLE_SQL))


def test_nightly_cycle(spark, arrived):
    assert_same(jobs.nightly_cycle(spark, arrived), duck(arrived, cycle.NIGHTLY_CYCLE_SQL))


def test_cycle_reads_each_day_alone(spark, arrived, capsys):
    readings = jobs.read_readings(spark, arrived)
    days = list(jobs._arrival_days(spark, arrived))
    for end, arrivals in days:
        received = readings.where((F.unix_micros("received_at") >= end - jobs.DAY_US) & (F.unix_micros("received_at") < end))
        assert arrivals.columns == received.columns
        assert arrivals.exceptAll(received).isEmpty() and received.exceptAll(arrivals).isEmpty()
        arrivals.explain()
        assert "(day#" in (plan := capsys.readouterr().out) and f"= {end // jobs.DAY_US - 1})" in plan.split("PartitionFilters: ")[1]


def test_cycle_keeps_summaries_and_can_be_repeated(spark, arrived):
    names = cycle.CycleTables.__dataclass_fields__
    tables = cycle.CycleTables(**{name: new_table_dir(spark, name) for name in names})
    days = list(jobs._arrival_days(spark, arrived))
    for end, arrivals in days:
        cycle.run_cycle(spark, arrivals, tables, end, M.RAW_DEFAULTS)
    before = stored_files(spark, *[getattr(tables, name) for name in names])
    cycle.run_cycle(spark, days[-1][1], tables, days[-1][0], M.RAW_DEFAULTS)
    assert stored_files(spark, *[getattr(tables, name) for name in names]) == before
    # Rows of the first of March are gone by the tenth, their minutes aren't.
    assert read_chunked(spark, tables.raw).agg(F.min("time")).first()[0] > at("2026-03-03T00:00:00").replace(tzinfo=None)
    minute = M.read_stored_rollup(spark, tables.rollup).where("vehicle_id = 1").orderBy("bucket").first()
    assert minute["reading_count"] == 4 and minute["avg_speed"] == 60.0
    assert spark.read.parquet(tables.quarantine).count() == 4
    # An attempt that broke off after landing: its rows are there, its report isn't.
    again = cycle.CycleTables(**{name: new_table_dir(spark, name) for name in names})
    counts = {r[0]: r[1] for r in M.with_chunk(S.valid_readings(days[2][1])).groupBy(S.CHUNK_COL).count().collect()}
    for _ in range(2):
        cycle._land_once(spark, S.valid_readings(days[2][1]), again, days[2][0], counts, {})
    assert read_chunked(spark, again.raw).count() == sum(counts.values())


def test_restatements(spark, arrived, odd):
    assert_same(jobs.rollup_restatements(spark, arrived), duck(arrived, changes.ROLLUP_RESTATEMENTS_SQL))


def test_refresh_without_new_rows_writes_nothing(spark, arrived):
    raw, rollup, log, restated = (new_table_dir(spark, n) for n in ("raw", "rollup", "changes", "log"))
    valid, end = S.valid_readings(jobs.read_readings(spark, arrived)), 1_773_446_400_000_000
    M.land(valid, raw)
    changes.record_changes(valid, log, end)
    changes.restate(spark, raw, rollup, log, restated, end, end, None)
    assert_same(M.read_stored_rollup(spark, rollup), duck(arrived, dashboard.ROLLUP_1MIN_SQL))
    files = stored_files(spark, raw, rollup)
    changes.record_changes(valid.limit(0), log, end + HOUR_US)
    changes.restate(spark, raw, rollup, log, restated, end + HOUR_US, end + HOUR_US, end)
    assert stored_files(spark, raw, rollup) == files


def test_erased_vehicles_leave_no_row_behind(spark, arrived):
    table, log = new_table_dir(spark, "table"), new_table_dir(spark, "log")
    M.land(jobs.read_readings(spark, arrived), table)
    M.compact(spark, table, log, M.compaction_plan(spark, table, log, at("2026-03-09T00:00:00")))
    before, files = rows(read_chunked(spark, table).where("vehicle_id != 2").toPandas()), stored_files(spark, table)
    report = erasure.erase(spark, table, log, [2]).collect()
    assert {(r["rows_before"], r["rows_erased"]) for r in report} == {(1, 1), (2, 2)}
    assert sorted(rows(read_chunked(spark, table).toPandas()), key=str) == sorted(before, key=str)
    after = stored_files(spark, table)
    assert after < files                                    # other chunks are the same files, emptied ones are gone
    report = erasure.erase(spark, table, log, [3]).count(), erasure.erase(spark, table, log, [3]).count()
    assert report == (1, 0)
    late = M.compaction_plan(spark, table, log, at("2026-03-09T00:00:00"))
    assert late == []                                       # what was compacted still is


def test_erase_query(spark, odd):
    assert_same(jobs.erase_vehicles(spark, odd), duck(odd, erasure.ERASE_VEHICLES_SQL))


def test_fleet_history_from_stored_minutes(spark, odd):
    got = jobs.fleet_history(spark, odd)
    assert_same(got.drop("p50_speed", "p95_speed"), duck(odd, history.FLEET_TOTALS_SQL))
    ranked = (S.valid_readings(jobs.read_readings(spark, odd)).where("speed_kph is not null")
              .select(F.date_trunc("day", "time").alias("bucket"), "speed_kph"))
    for name, q in (("p50_speed", 0.5), ("p95_speed", 0.95)):
        near = (ranked.join(got.where("tier = 'day'").select("bucket", F.col(name).alias("found")), "bucket").groupBy("bucket")
                .agg(F.count("*").alias("n"), F.count_if(F.col("speed_kph") < F.col("found")).alias("below"),
                     F.count_if(F.col("speed_kph") <= F.col("found")).alias("upto")).collect())
        assert near and all(r["below"] + 1 <= q * r["n"] + 0.02 * r["n"] + 1 and r["upto"] >= q * r["n"] - 0.02 * r["n"] - 1
                            and r["upto"] > r["below"] for r in near)


def test_latest_readings_from_the_newest_chunks(spark, arrived, odd):
    assert_same(jobs.last_known_readings(spark, odd), duck(odd, analytics.LAST_KNOWN_READINGS_SQL))
    table = new_table_dir(spark, "arrived")
    write_chunked(S.valid_readings(jobs.read_readings(spark, arrived)), table)
    want = {r["vehicle_id"]: r for r in jobs.latest_reading(spark, arrived).collect()}
    for vehicles, chunks in (([1], 1), ([1, 3], 3), ([3, 4], len(chunk_folders(spark, table)))):
        found, read = analytics.latest_stored(spark, table, spark.createDataFrame([(v,) for v in vehicles], "vehicle_id long"))
        assert {r["vehicle_id"]: r for r in found.collect()} == {v: want[v] for v in vehicles if v in want}
        assert len(read) == chunks


def test_windows_end_now_by_default(spark):
    ago = lambda minutes: dt.datetime.now(UTC) - dt.timedelta(minutes=minutes)
    rows_ = [(ago(m), 1, 50.0, 1.0, 90.0, 1.0, 1.0, ago(m)) for m in (1, 4, 7, 50, 70)]
    readings = spark.createDataFrame(rows_, S.READINGS_SCHEMA)
    assert dashboard.recent_count(readings).first()[0] == 2
    assert dashboard.avg_speed_raw(readings).count() == 4
