import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from chronolake import jobs
from chronolake import schema as S
from chronolake.plans import maintenance as M
from chronolake.session import new_table_dir
from chronolake.sources.chunked import read_chunked, write_chunked
from chronolake.streaming.ingest import land_batch, read_stream_table
from tests.duck_compare import assert_same, duck, rows

AS_OF = "2026-03-10T00:00:30+00:00"

LANDED_SQL = M.LANDED_READINGS_SQL


def assert_prunes_chunks(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan_line = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(chunk_start" in scan_line
    assert "(chunk_start#" in scan_line.split("PartitionFilters:")[1].split("]")[0]


def test_land_keeps_every_valid_row(spark, odd):
    assert_same(jobs.land_readings(spark, odd), duck(odd, LANDED_SQL))


def test_land_quarantines_the_rest(spark, odd):
    readings = jobs.read_readings(spark, odd)
    table, quarantine = new_table_dir(spark, "t"), new_table_dir(spark, "q")
    M.land(readings, table, quarantine)
    landed = read_chunked(spark, table).count()
    quarantined = spark.read.parquet(quarantine)
    assert landed + quarantined.count() == readings.count()
    assert quarantined.where(F.col("time").isNotNull() & F.col("vehicle_id").isNotNull()).count() == 0
    assert "received_at" in quarantined.columns


def test_pruned_scan_matches_and_prunes(spark, sf001):
    got = jobs.pruned_scan(spark, sf001)
    assert_same(got, duck(sf001, M.PRUNED_SCAN_SQL))
    assert_prunes_chunks(got)


def test_rollup_scan(spark, sf001):
    got = jobs.rollup_scan(spark, sf001)
    assert_same(got, duck(sf001, M.ROLLUP_SCAN_SQL))
    assert_prunes_chunks(got)


def test_refresh_rollup_replaces_window_only(spark, odd):
    assert_same(jobs.refresh_rollup(spark, odd), duck(odd, M.REFRESH_ROLLUP_SQL))


def test_refresh_is_idempotent(spark, sf001):
    path, width = jobs._store_fresh_rollup(spark, sf001)
    lo, hi = M.refresh_window(AS_OF)
    raw = jobs.read_readings(spark, sf001)
    M.refresh(spark, raw, path, lo, hi, width)
    first = rows(M.read_stored_rollup(spark, path).toPandas())
    M.refresh(spark, raw, path, lo, hi, width)
    second = rows(M.read_stored_rollup(spark, path).toPandas())
    assert sorted(first, key=str) == sorted(second, key=str)


def test_refresh_rejects_short_window():
    with pytest.raises(ValueError):
        M.refresh_window(AS_OF, dt.timedelta(minutes=2), dt.timedelta(seconds=10))


def test_rebuild_rollup(spark, sf001):
    assert_same(jobs.rebuild_rollup(spark, sf001), duck(sf001, M.REBUILD_ROLLUP_SQL))


def test_backfill_counts_half_open_range(spark, odd):
    assert_same(jobs.backfill_history(spark, odd), duck(odd, M.BACKFILL_HISTORY_SQL))


def test_conform_fails_whole_batch_and_writes_nothing(spark, sf0001):
    readings = jobs.read_readings(spark, sf0001)
    table = new_table_dir(spark, "conform")
    with pytest.raises(SparkRuntimeException, match="batch rejected"):
        M.append_conformed(readings, table)
    with pytest.raises(SparkRuntimeException, match="batch rejected"):
        S.conform(readings).count()
    import os
    local = table.replace("file:", "")
    written = [f for root, _, fs in os.walk(local) for f in fs if f.endswith(".parquet")]
    assert written == []


def test_conform_passes_clean_batch(spark, sf0001):
    clean = S.valid_readings(jobs.read_readings(spark, sf0001))
    table = new_table_dir(spark, "conform")
    M.append_conformed(clean, table)
    got = M.landed(spark, table).select(*S.READING_COLUMNS)
    assert got.columns == S.READING_COLUMNS
    assert got.count() == clean.count()
    assert got.exceptAll(clean.select(*S.READING_COLUMNS)).count() == 0


def test_compact_keeps_rows_and_second_run_is_empty(spark, sf001):
    table, _ = jobs._land_fresh(spark, sf001)
    log = new_table_dir(spark, "log")
    before = read_chunked(spark, table).toPandas()
    chosen = M.compaction_plan(spark, table, log, AS_OF)
    report = M.compact(spark, table, log, chosen).toPandas()
    assert len(report) == len(chosen) > 0
    after = read_chunked(spark, table).toPandas()
    key = sorted(S.LANDED_FILE_SCHEMA.fieldNames())
    assert sorted(rows(before[key]), key=str) == sorted(rows(after[key]), key=str)
    assert M.compaction_plan(spark, table, log, AS_OF) == []
    counts = duck(sf001, """SELECT time_bucket(INTERVAL '1 hour', time) AS chunk_start, count(*) AS n
        FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
        AND time_bucket(INTERVAL '1 hour', time) + INTERVAL '1 hour'
            <= TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '1 hour' GROUP BY 1""")
    assert_same(jobs.compact_chunks(spark, sf001).select("chunk_start", F.col("row_count").alias("n")),
                counts)


def test_compacted_chunk_is_clustered(spark, sf0001):
    table, _ = jobs._land_fresh(spark, sf0001)
    log = new_table_dir(spark, "log")
    chunk = M.all_chunks(spark, table)[-1]
    M.compact(spark, table, log, [chunk])
    pdf = spark.read.parquet(f"{table}/chunk_start={chunk}").toPandas()
    keys = list(zip(pdf["vehicle_id"], -pdf["time"].astype("int64")))
    assert keys == sorted(keys)


def test_expire_drops_whole_chunks(spark, odd):
    assert_same(jobs.expire_chunks(spark, odd), duck(odd, M.EXPIRE_CHUNKS_SQL))


def test_maintain_tables(spark, sf001):
    assert_same(jobs.maintain_tables(spark, sf001), duck(sf001, M.MAINTAIN_TABLES_SQL))


def test_maintenance_changes_what_it_reports(spark, odd):
    """Dropped chunks are gone, the others hold the same rows, and only the refresh window of the rollup changed."""
    (table, _), (rollup, _) = jobs._land_fresh(spark, odd), jobs._store_fresh_rollup(spark, odd)
    log, landed = new_table_dir(spark, "log"), rows(read_chunked(spark, table).toPandas())
    action = {r["chunk_start"].replace(tzinfo=dt.timezone.utc).timestamp(): r["action"]
              for r in M.maintain(spark, table, log, rollup, AS_OF).collect()}
    kept = [r for r in landed if action[r[-1]] != "drop"]
    assert len(kept) < len(landed)
    assert sorted(rows(read_chunked(spark, table).toPandas()), key=str) == sorted(kept, key=str)
    compacted = {r[0].replace(tzinfo=dt.timezone.utc).timestamp() for r in M.read_log(spark, log).select("chunk_start").collect()}
    assert compacted == {c for c, a in action.items() if a == "compact"}
    assert_same(M.read_stored_rollup(spark, rollup), duck(odd, M.REFRESH_ROLLUP_SQL))


def test_reconcile_rollup(spark, odd):
    assert_same(jobs.reconcile_rollup(spark, odd), duck(odd, M.RECONCILE_ROLLUP_SQL))


def test_clamp_readings(spark, odd):
    assert_same(jobs.clamp_readings(spark, odd), duck(odd, M.CLAMP_READINGS_SQL))


def test_compaction_keeps_all_columns(spark, sf0001):
    table, log = new_table_dir(spark, "with-arrival"), new_table_dir(spark, "log")
    readings = S.valid_readings(jobs.read_readings(spark, sf0001))
    write_chunked(readings, table)
    before = spark.read.parquet(table)
    columns, content = before.columns, rows(before.toPandas())
    assert "received_at" in columns
    M.compact(spark, table, log, M.all_chunks(spark, table))
    after = spark.read.parquet(table)
    assert sorted(rows(after.select(*columns).toPandas()), key=str) == sorted(content, key=str)


def test_compaction_of_a_stream_table_keeps_its_batches(spark, sf0001):
    table, log = new_table_dir(spark, "stream"), new_table_dir(spark, "log")
    readings = jobs.read_readings(spark, sf0001).where("vehicle_id is not null and time is not null")
    early, late = readings.where("vehicle_id % 2 = 0"), readings.where("vehicle_id % 2 = 1")
    land_batch(early, 0, table, None)
    land_batch(late, 1, table, None)
    want = sorted(rows(read_stream_table(spark, table).toPandas()), key=str)
    M.compact(spark, table, log, M.all_chunks(spark, table))
    assert sorted(rows(read_stream_table(spark, table).toPandas()), key=str) == want
    land_batch(late, 1, table, None)    # a replayed batch replaces itself
    assert sorted(rows(read_stream_table(spark, table).toPandas()), key=str) == want


def test_maintain_refuses_foreign_tables_before_writing(spark, sf0001, tmp_path):
    table = str(tmp_path / "table")
    write_chunked(S.valid_readings(jobs.read_readings(spark, sf0001)), table, settings=M.RAW_DEFAULTS)
    before = sorted(r.path for r in M.list_files(spark, table).collect())
    with pytest.raises(PermissionError):
        M.maintain(spark, table, str(tmp_path / "log"), str(tmp_path / "rollup"), AS_OF)
    assert sorted(r.path for r in M.list_files(spark, table).collect()) == before
    assert not (tmp_path / "rollup").exists()


def test_compact_all_chunks_counts_every_row(spark, sf0001):
    report = jobs.compact_all_chunks(spark, sf0001)
    want = S.valid_readings(jobs.read_readings(spark, sf0001)).count()
    assert report.agg(F.sum("row_count")).first()[0] == want
