"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the telemetry tables as ``<table>.parquet``. Jobs that
write tables (landing, compaction, refresh) put them in a fresh folder under
the session's shared work root (see ``chronolake.session.work_root``) and
return what they wrote, read back from storage.

Parameters default to the instant the bundled sample data is built around.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.functions.measures import clamp, quantize
from chronolake.functions.time import floor_micros, to_micros
from chronolake.plans import (analytics, changes, cleaning, cycle, dashboard, erasure, health, history,
                              maintenance, overheating, places, sequences, usage)
from chronolake.session import new_table_dir
from chronolake.sources.chunked import pushdown_timestamps, scan, write_chunked
from chronolake.sources.settings import TableSettings
from chronolake.sources.tables import (read_chunk_files, read_compaction_log, read_managed_tables,
                                       read_readings, read_rollup, read_table)

DEFAULT_AS_OF = "2026-03-10T00:00:30+00:00"
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _shift(as_of, seconds: float) -> int:
    return to_micros(as_of) + int(seconds * 1_000_000)


def avg_speed_raw(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.avg_speed_raw(read_readings(spark, data_dir), as_of)


def avg_speed_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.avg_speed_rollup(read_rollup(spark, data_dir), as_of)


def rollup_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.rollup_1min(read_readings(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.hourly_rollup(read_readings(spark, data_dir))


def speed_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.speed_series(read_rollup(spark, data_dir), _shift(as_of, -3600), as_of)


def max_temp_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.max_temp_series(read_rollup(spark, data_dir), _shift(as_of, -3600), as_of)


def recent_count(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.recent_count(read_readings(spark, data_dir), as_of)


def low_fuel_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.low_fuel_alert(read_readings(spark, data_dir))


# --- layout, summaries, quality -------------------------------------------



def rows_per_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rows_per_chunk(read_readings(spark, data_dir))


def daily_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_vehicle_summary(read_readings(spark, data_dir))


def fleet_minute_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fleet_minute_activity(read_readings(spark, data_dir))


def hottest_reading_per_minute(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.hottest_reading_per_minute(read_readings(spark, data_dir),
                                                _shift(as_of, -3600), as_of)


def position_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.position_grid_density(read_readings(spark, data_dir))


def quality_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.quality_by_chunk(read_readings(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_readings_report(read_readings(spark, data_dir))


def arrival_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.arrival_lag_stats(read_readings(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_speed_quantiles(read_readings(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_vehicles(read_readings(spark, data_dir))


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_reading(read_readings(spark, data_dir))


def last_known_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading of each registered vehicle, searched from the newest chunk of a stored table back."""
    table = new_table_dir(spark, "arrived")
    write_chunked(S.valid_readings(read_readings(spark, data_dir)), table, settings=maintenance.RAW_DEFAULTS)
    return analytics.latest_stored(spark, table, read_table(spark, data_dir, "vehicle_registry"))[0]


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_position(read_readings(spark, data_dir))


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_rows_missed(read_readings(spark, data_dir))


def rollup_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.rollup_freshness(read_readings(spark, data_dir), read_rollup(spark, data_dir),
                                      as_of)


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vehicle_utilization(read_readings(spark, data_dir))


def engine_temp_anomaly(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.engine_temp_anomaly(read_readings(spark, data_dir), as_of)


# --- per-vehicle sequences -------------------------------------------------

def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.reporting_gaps(read_readings(spark, data_dir))


def trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.trip_sessions(read_readings(spark, data_dir))


def speed_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.speed_moving_average(read_readings(spark, data_dir))


def gapfill_speed_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sequences.gapfill_speed_series(read_readings(spark, data_dir), as_of)


def distance_per_vehicle_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.distance_per_vehicle_day(read_readings(spark, data_dir))


def refuel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.refuel_events(read_readings(spark, data_dir))


def fuel_empty_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sequences.fuel_empty_forecast(read_readings(spark, data_dir), as_of)


# --- storage catalog -------------------------------------------------------

def _catalog(spark: SparkSession, data_dir: str):
    return (read_chunk_files(spark, data_dir), read_compaction_log(spark, data_dir),
            read_managed_tables(spark, data_dir))


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.partition_inventory(*_catalog(spark, data_dir))


def chunk_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.chunk_detail(*_catalog(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _, managed = _catalog(spark, data_dir)
    return health.table_inventory(files, managed)


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _, managed = _catalog(spark, data_dir)
    return health.table_health(files, managed)


def compaction_candidates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return health.compaction_candidates(*_catalog(spark, data_dir), as_of)


def retention_candidates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    files, _, managed = _catalog(spark, data_dir)
    return health.retention_candidates(files, managed, as_of)


def compression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    files, log, _ = _catalog(spark, data_dir)
    return health.compression_report(log, files)


# --- landing, refresh, compaction, retention ---------------------------------

def _settings(spark: SparkSession, data_dir: str, table_name: str) -> TableSettings:
    """One table's settings (the settings table is small and fixed)."""
    rows = read_managed_tables(spark, data_dir).where(F.col("table_name") == table_name).collect()
    if not rows:
        raise KeyError(f"no settings for table {table_name}")
    return TableSettings.from_row(rows[0])


def _land_fresh(spark: SparkSession, data_dir: str, with_quarantine: bool = False):
    table = new_table_dir(spark, maintenance.RAW_TABLE)
    quarantine = new_table_dir(spark, "quarantine") if with_quarantine else None
    maintenance.land(read_readings(spark, data_dir), table, quarantine,
                     _settings(spark, data_dir, maintenance.RAW_TABLE))
    return table, quarantine


def _store_fresh_rollup(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Folder of a fresh copy of the stored rollup, and its chunk width."""
    settings = _settings(spark, data_dir, maintenance.ROLLUP_TABLE)
    path = new_table_dir(spark, maintenance.ROLLUP_TABLE)
    maintenance.store_rollup(read_rollup(spark, data_dir), path, settings)
    return path, settings.chunk_width_s


LANDED_COLUMNS = [*S.READING_COLUMNS, S.CHUNK_COL]


def land_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = _land_fresh(spark, data_dir, with_quarantine=True)
    return maintenance.landed(spark, table).select(*LANDED_COLUMNS)


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = new_table_dir(spark, maintenance.RAW_TABLE)
    maintenance.append_conformed(read_readings(spark, data_dir), table)
    return maintenance.landed(spark, table).select(*S.READING_COLUMNS)


def backfill_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     hours: float = 4) -> DataFrame:
    table = new_table_dir(spark, maintenance.RAW_TABLE)
    n = maintenance.backfill(read_readings(spark, data_dir), table, as_of, hours)
    return spark.createDataFrame([(n,)], "rows_loaded bigint")


def pruned_scan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    table, _ = _land_fresh(spark, data_dir)
    return scan(spark, table, _shift(as_of, -1800), as_of).select(*LANDED_COLUMNS)


def rollup_scan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    path, _ = _store_fresh_rollup(spark, data_dir)
    return maintenance.scan_rollup(spark, path, _shift(as_of, -3600), as_of)


def refresh_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    path, width = _store_fresh_rollup(spark, data_dir)
    lo, hi = maintenance.refresh_window(as_of, dt.timedelta(minutes=10), dt.timedelta(minutes=1))
    maintenance.refresh(spark, read_readings(spark, data_dir), path, lo, hi, width)
    return maintenance.read_stored_rollup(spark, path)


def rebuild_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    path, width = _store_fresh_rollup(spark, data_dir)
    lo, hi = maintenance.rebuild_window(as_of, dt.timedelta(minutes=1), dt.timedelta(days=7))
    maintenance.refresh(spark, read_readings(spark, data_dir), path, lo, hi, width)
    return maintenance.read_stored_rollup(spark, path)


def compact_chunks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    table, _ = _land_fresh(spark, data_dir)
    log = new_table_dir(spark, "compaction_log")
    listing = maintenance.listing_now(spark, table)
    chosen = maintenance.compaction_plan(spark, table, log, as_of, listing)
    return maintenance.compact(spark, table, log, chosen, listing)


def compact_all_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = _land_fresh(spark, data_dir)
    log = new_table_dir(spark, "compaction_log")
    listing = maintenance.listing_now(spark, table)
    chosen = maintenance.all_chunks(spark, table, listing)
    return maintenance.compact(spark, table, log, chosen, listing)


def expire_chunks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    table, _ = _land_fresh(spark, data_dir)
    maintenance.expire(spark, table, maintenance.expire_plan(spark, table, as_of))
    return maintenance.landed(spark, table).select(*LANDED_COLUMNS)


def maintain_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh, then compact, then expire, with each table's own settings;
    returns the action taken on every chunk that existed beforehand."""
    table, _ = _land_fresh(spark, data_dir)
    rollup_path, _ = _store_fresh_rollup(spark, data_dir)
    return maintenance.maintain(spark, table, new_table_dir(spark, "compaction_log"), rollup_path, as_of)


def _arrival_days(spark: SparkSession, data_dir: str):
    """For each UTC day on which readings arrived: its end in microseconds, and those readings.

    The readings are first laid out by day, so that a day's run reads that day and not the whole table.
    """
    folder = new_table_dir(spark, "arrivals")
    pushdown_timestamps(spark)
    day = F.floor(F.unix_micros("received_at") / F.lit(DAY_US)).alias("day")
    read_readings(spark, data_dir).select("*", day).write.partitionBy("day").parquet(folder)
    readings = spark.read.schema(T.StructType([*S.READINGS_SCHEMA, T.StructField("day", T.LongType())])).parquet(folder)
    for number in sorted(r[0] for r in readings.select("day").distinct().collect()):
        yield (number + 1) * DAY_US, readings.where(F.col("day") == number).drop("day")


def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One maintenance run per day of arrivals, each on the tables that the one before left."""
    tables = cycle.CycleTables(**{f.name: new_table_dir(spark, f.name) for f in fields(cycle.CycleTables)})
    settings = _settings(spark, data_dir, maintenance.RAW_TABLE)
    rolled = _settings(spark, data_dir, maintenance.ROLLUP_TABLE)
    for end, arrivals in _arrival_days(spark, data_dir):
        cycle.run_cycle(spark, arrivals, tables, end, settings, rolled)
    return cycle.cycle_report(spark, tables)


def rollup_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rollup rows that late readings changed, over one refresh per day of arrivals."""
    raw, rollup, touched, log = (new_table_dir(spark, name) for name in ("raw", "rollup", "changes", "restatements"))
    before = None
    for end, arrivals in _arrival_days(spark, data_dir):
        valid = S.valid_readings(arrivals)
        maintenance.land(valid, raw)
        changes.record_changes(valid, touched, end)
        until = end - cycle.REFRESH_LAG
        changes.restate(spark, raw, rollup, touched, log, end, until, before)
        before = until
    return changes.restatements(spark, log)


def rechunk_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rewrites a table of one-day chunks with one-hour chunks and says what each new chunk was part of."""
    table = new_table_dir(spark, maintenance.RAW_TABLE)
    day = replace(maintenance.RAW_DEFAULTS, chunk_width_s=86400)
    maintenance.land(read_readings(spark, data_dir), table, settings=day)
    maintenance.rechunk(spark, table, 3600)
    return maintenance.chunk_origins(spark, table, day, as_of)


def fleet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores minute summaries and makes hours and days from them."""
    minutes, speeds = new_table_dir(spark, "fleet_minutes"), new_table_dir(spark, "fleet_speeds")
    history.store_minutes(read_readings(spark, data_dir), minutes, speeds)
    return history.fleet_history(spark, minutes, speeds)


def erase_vehicles(spark: SparkSession, data_dir: str, vehicle_ids=(17,), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Erases vehicles from a landed table, partly compacted, and from the stored rollup."""
    table, rollup = new_table_dir(spark, maintenance.RAW_TABLE), new_table_dir(spark, maintenance.ROLLUP_TABLE)
    logs = [new_table_dir(spark, "compaction_log") for _ in range(2)]
    maintenance.land(read_readings(spark, data_dir), table)
    maintenance.compact(spark, table, logs[0], maintenance.compaction_plan(spark, table, logs[0], as_of))
    maintenance.store_rollup(read_rollup(spark, data_dir), rollup)
    return erasure.erase_vehicles(spark, {table: logs[0], rollup: logs[1]}, list(vehicle_ids))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes unusable deliveries to a quarantine table, with their reason."""
    readings = read_readings(spark, data_dir)
    cleaning.unusable(readings).write.parquet(new_table_dir(spark, "unusable_readings"))
    return cleaning.clean(readings)


def overheat_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overheating.overheat_risk(read_readings(spark, data_dir), as_of)


def reconcile_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = to_micros(as_of)
    lo = floor_micros(a, 3600) - HOUR_US
    hi = floor_micros(a - 60_000_000, 60)
    return maintenance.reconcile(read_readings(spark, data_dir), read_rollup(spark, data_dir), lo, hi)


def quantize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantize(S.valid_readings(read_readings(spark, data_dir)).select(*S.READING_COLUMNS))


def clamp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clamp(S.valid_readings(read_readings(spark, data_dir)).select(*S.READING_COLUMNS))


def out_of_range_readings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Writes the rule breakers to a quarantine table and returns it."""
    path = new_table_dir(spark, "quarantine_out_of_range")
    analytics.out_of_range_readings(read_readings(spark, data_dir), as_of) \
        .write.mode("append").parquet(path)
    return spark.read.schema(analytics.OUT_OF_RANGE_SCHEMA).parquet(path)


def stop_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.stop_location_clusters(spark, read_readings(spark, data_dir))


# --- vehicle use, devices, storage history ----------------------------------


def attribute_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the readings of unknown devices to a table of their own."""
    out = usage.attribute_devices(read_readings(spark, data_dir), read_table(spark, data_dir, "vehicle_registry"))
    out.where(F.col("device_id").isNull()).write.parquet(new_table_dir(spark, "readings_without_device"))
    return out


def depot_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.depot_visits(read_readings(spark, data_dir), read_table(spark, data_dir, "depots"))


def fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.fuel_economy(read_readings(spark, data_dir))


def idle_engine_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.idle_engine_time(read_readings(spark, data_dir))


def speed_percentiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.speed_percentiles_by_day(read_readings(spark, data_dir))


def compaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.compaction_history(read_compaction_log(spark, data_dir),
                                     read_table(spark, data_dir, "compaction_inputs"))
