"""Landing, rollup refresh, compaction and retention of chunked tables.

Storage is plain partitioned Parquet with one writer per table. Jobs change
whole chunks only: appends add files, refresh and compaction replace chunk
directories through dynamic partition overwrite, retention removes chunk
directories. Only lists of chunk ids ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import (MICROS, ceil_micros, floor_micros, to_micros, ts_lit,
                                       width_micros)
from chronolake.operators.rollup import MINUTE, rollup
from chronolake.plans import health
from chronolake.session import new_table_dir, remove_table_dir
from chronolake.sources.chunked import (chunk_sizes, list_files, partition_columns, path_exists,
                                        pushdown_timestamps, read_chunked, remove_chunk,
                                        replace_chunks, require_removable, scan, with_chunk,
                                        write_chunked)
from chronolake.sources.settings import (HOUR, TableSettings, ensure_settings, open_table, table_list,
                                         write_settings)

RAW_TABLE = "vehicle_telemetry"
ROLLUP_TABLE = "telemetry_1min"


# --- landing ---------------------------------------------------------------

RAW_DEFAULTS = TableSettings(RAW_TABLE, S.TIME, HOUR, compress_after_s=3600, drop_after_s=7 * 86400,
                             segment_by=S.KEY, order_by="time DESC")
ROLLUP_DEFAULTS = TableSettings(ROLLUP_TABLE, "bucket", HOUR, refresh_start_offset_s=600,
                                refresh_end_offset_s=60, refresh_schedule_s=60)


def land(readings: DataFrame, table_path: str, quarantine_path: str | None = None,
         settings: TableSettings = RAW_DEFAULTS) -> None:
    """Append valid readings to their chunks, repeats kept; append readings
    without time or vehicle_id, with all their columns, to the quarantine.
    ``settings`` are stored with a new table."""
    write_chunked(S.valid_readings(readings).select(*S.READING_COLUMNS), table_path, settings=settings)
    if quarantine_path is not None:
        S.quarantined_readings(readings).write.mode("append").parquet(quarantine_path)


def landed(spark: SparkSession, table_path: str) -> DataFrame:
    """A landed table's rows with ``chunk_start`` as a timestamp."""
    return (read_chunked(spark, table_path)
            .withColumn(S.CHUNK_COL, F.timestamp_seconds(S.CHUNK_COL)))


def append_conformed(batch: DataFrame, table_path: str) -> None:
    """Conform one batch and append it; any row without time or vehicle_id
    fails the write job, which then commits no file."""
    write_chunked(S.conform(batch), table_path, settings=RAW_DEFAULTS)


def backfill(readings: DataFrame, table_path: str, as_of, hours: float = 4) -> int:
    """Append the valid readings of ``[as_of - hours, as_of)`` and return how
    many were loaded, counted by the write job itself."""
    end = to_micros(as_of)
    start = end - int(hours * 3600 * MICROS)
    rows = S.valid_readings(readings).where(
        (F.col(S.TIME) >= ts_lit(start)) & (F.col(S.TIME) < ts_lit(end)))
    seen = Observation("backfill")
    write_chunked(rows.select(*S.READING_COLUMNS), table_path, observation=seen, settings=RAW_DEFAULTS)
    return int(seen.get["rows"])


# --- stored rollup ---------------------------------------------------------

def store_rollup(rolled: DataFrame, path: str, settings: TableSettings = ROLLUP_DEFAULTS) -> None:
    """Append rollup rows to the chunks of their bucket time."""
    write_chunked(rolled.select(*S.ROLLUP_COLUMNS), path, settings=settings)


def read_stored_rollup(spark: SparkSession, path: str) -> DataFrame:
    return read_chunked(spark, path, S.ROLLUP_FILE_SCHEMA).select(*S.ROLLUP_COLUMNS)


def scan_rollup(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Stored buckets with ``start < bucket <= end``, reading overlapping chunks only."""
    return scan(spark, path, start, end, S.ROLLUP_FILE_SCHEMA).select(*S.ROLLUP_COLUMNS)


def refresh_window(as_of, start_offset=dt.timedelta(minutes=10),
                   end_offset=dt.timedelta(minutes=1), bucket_s: int = MINUTE) -> tuple[int, int]:
    """Complete buckets of ``[as_of - start_offset, as_of - end_offset)`` as
    epoch-microsecond bounds ``[lo, hi)``.

    A window shorter than two buckets is rejected, as a refresh policy would
    be, before any job starts.
    """
    span = width_micros(start_offset) - width_micros(end_offset)
    if span < 2 * width_micros(bucket_s):
        raise ValueError("refresh window must cover at least two buckets: "
                         f"start_offset - end_offset is {span / MICROS:g} s, bucket {bucket_s} s")
    a = to_micros(as_of)
    lo = ceil_micros(a - width_micros(start_offset), bucket_s)
    hi = floor_micros(a - width_micros(end_offset), bucket_s)
    return lo, hi


def rebuild_window(as_of, end_offset=dt.timedelta(minutes=1), retention=dt.timedelta(days=7),
                   chunk_s: int = HOUR, bucket_s: int = MINUTE) -> tuple[int, int]:
    """Window from the start of the oldest retained raw chunk (never before
    the retained range) up to ``as_of - end_offset``."""
    a = to_micros(as_of)
    lo = floor_micros(a - width_micros(retention), chunk_s)
    hi = floor_micros(a - width_micros(end_offset), bucket_s)
    return lo, hi


def refresh(spark: SparkSession, raw: DataFrame, rollup_path: str, lo: int, hi: int,
            rollup_chunk_s: int = HOUR, bucket_s: int = MINUTE) -> None:
    """Recompute the buckets in ``[lo, hi)`` from raw and replace them in the
    stored rollup; buckets outside keep their stored rows. Rerunning with
    the same inputs gives the same table. A new rollup gets chunks of
    ``rollup_chunk_s``; a stored one keeps its own."""
    if hi <= lo:
        return
    rollup_path, settings = ensure_settings(spark, rollup_path,
                                            replace(ROLLUP_DEFAULTS, chunk_width_s=rollup_chunk_s))
    rollup_chunk_s = settings.chunk_width_s
    fresh = rollup(raw.where((F.col(S.TIME) >= ts_lit(lo)) & (F.col(S.TIME) < ts_lit(hi))),
                   bucket_s)
    first_chunk = floor_micros(lo, rollup_chunk_s) // MICROS
    last_chunk = floor_micros(hi - 1, rollup_chunk_s) // MICROS
    content = with_chunk(fresh, rollup_chunk_s, "bucket")
    touched: list[int] = []
    if path_exists(spark, rollup_path):
        stored = (read_chunked(spark, rollup_path, S.ROLLUP_FILE_SCHEMA)
                  .where(F.col(S.CHUNK_COL).between(first_chunk, last_chunk)))
        touched = [int(r[0]) for r in stored.select(S.CHUNK_COL).distinct().collect()]
        kept = stored.where((F.col("bucket") < ts_lit(lo)) | (F.col("bucket") >= ts_lit(hi)))
        content = kept.select(*S.ROLLUP_COLUMNS, S.CHUNK_COL).unionByName(content)
    replace_chunks(spark, content, rollup_path, touched)


# --- compaction and retention ----------------------------------------------

def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    if path_exists(spark, log_path):
        return spark.read.schema(S.COMPACTION_LOG_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], S.COMPACTION_LOG_SCHEMA)


def _chunk_ids(df: DataFrame) -> list[int]:
    return sorted(int(r[0]) for r in df.select("chunk_s").distinct().collect())


def stored_order(settings: TableSettings) -> list[Column]:
    """Order of rows in compacted files: ``segment_by``, then ``order_by`` as in ``time DESC, speed_kph``."""
    terms = [term.split() for term in (settings.order_by or "").split(",") if term.strip()]
    columns = [F.col(settings.segment_by)] if settings.segment_by else []
    return columns + [F.col(name).desc() if way and way[0].upper() == "DESC" else F.col(name)
                      for name, *way in terms]


def compact(spark: SparkSession, table_path: str, log_path: str, chunk_ids: list[int],
            listing: DataFrame | None = None) -> DataFrame:
    """Rewrite the given chunks as zstd Parquet in the order that the table's settings name, with all
    their columns and within the table's own partitions (a stream-fed table keeps one per batch); append
    one log entry per chunk with bytes before and after and the files written.

    The rows are first copied to a folder of their own, so the write never reads what
    it replaces and a job that fails on the way loses nothing; the copy goes when all is written.
    Returns ``chunk_start, row_count, bytes_before, bytes_after`` per compacted chunk."""
    report_schema = "chunk_start timestamp, row_count bigint, bytes_before bigint, bytes_after bigint"
    if not chunk_ids:
        return spark.createDataFrame([], report_schema)
    table_path, settings = open_table(spark, table_path)
    listing = listing if listing is not None else listing_now(spark, table_path, chunk_ids)
    layout = partition_columns(listing)
    pushdown_timestamps(spark)
    stored = (spark.read.option("basePath", table_path).option("mergeSchema", True)
              .parquet(*(f"{table_path.rstrip('/')}/{S.CHUNK_COL}={c}" for c in chunk_ids)))
    copy = new_table_dir(spark, "compaction")
    stored.write.parquet(copy)
    rows = spark.read.schema(stored.schema).parquet(copy)
    before = (rows.groupBy(F.col(S.CHUNK_COL).alias("chunk_s")).agg(F.count(F.lit(1)).alias("row_count"))
              .join(chunk_sizes(spark, table_path, listing)
                    .select("chunk_s", F.col("bytes").alias("bytes_before")),
                    "chunk_s")
              .checkpoint(eager=True))
    order = [*map(F.col, layout), *stored_order(settings)]
    clustered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*layout)
        .parquet(table_path))
    remove_table_dir(spark, copy)
    after = (chunk_sizes(spark, table_path, list_files(spark, table_path, chunk_ids))
             .select("chunk_s", F.col("bytes").alias("bytes_after"), "files"))
    report = before.join(after, "chunk_s").checkpoint(eager=True)
    (report.select(F.lit(settings.table_name).alias("table_name"),
                   F.timestamp_seconds("chunk_s").alias("chunk_start"),
                   F.current_timestamp().alias("compacted_at"),
                   "bytes_before", "bytes_after", "files")
           .write.mode("append").parquet(log_path))
    return report.select(F.timestamp_seconds("chunk_s").alias("chunk_start"), "row_count",
                         "bytes_before", "bytes_after")


def listing_now(spark: SparkSession, table_path: str, chunk_ids: list[int] | None = None) -> DataFrame:
    """The storage listing of a table or some of its chunks, materialised so that later changes to
    the table do not alter it."""
    return list_files(spark, open_table(spark, table_path)[0], chunk_ids).checkpoint(eager=True)


def compaction_plan(spark: SparkSession, table_path: str, log_path: str, as_of,
                    listing: DataFrame | None = None) -> list[int]:
    """Chunks whose range ended at least the table's compaction age before as_of
    and that are not compacted yet, as epoch-second ids; none where the table has no such age."""
    table_path, settings = open_table(spark, table_path)
    files = listing if listing is not None else list_files(spark, table_path)
    plan = health.compaction_candidates(files, read_log(spark, log_path), table_list(spark, [table_path]),
                                        as_of, settings.table_name)
    return _chunk_ids(plan.select(F.unix_seconds("range_start").alias("chunk_s")))


def all_chunks(spark: SparkSession, table_path: str, listing: DataFrame | None = None) -> list[int]:
    return _chunk_ids(chunk_sizes(spark, open_table(spark, table_path)[0], listing))


def expire_plan(spark: SparkSession, table_path: str, as_of, listing: DataFrame | None = None) -> list[int]:
    """Chunks whose whole range ended at least the table's retention age before as_of;
    none where the table has no such age."""
    table_path, settings = open_table(spark, table_path)
    files = listing if listing is not None else list_files(spark, table_path)
    plan = health.retention_candidates(files, table_list(spark, [table_path]), as_of, settings.table_name)
    return _chunk_ids(plan.select(F.unix_seconds("range_start").alias("chunk_s")))


def expire(spark: SparkSession, table_path: str, chunk_ids: list[int]) -> list[int]:
    """Drop whole chunks; rows are never deleted one by one, and no other
    table (the rollup in particular) is touched."""
    table_path, _ = open_table(spark, table_path)
    return [c for c in chunk_ids if remove_chunk(spark, table_path, c)]


# --- chunk width -----------------------------------------------------------

def rechunk(spark: SparkSession, table_path: str, width_s: int) -> str:
    """Give a table chunks of another width; returns the folder that now holds it.

    The rows are written anew to a folder of their own. Only when they are
    complete do the table's settings point there, so readers see the old chunks or
    the new ones and keep using the table's first name. The old files stay for
    readers that have begun; compaction logs of the old chunks don't apply to the new ones.
    """
    old, settings = open_table(spark, table_path)
    new = new_table_dir(spark, settings.table_name or "table")
    rows = spark.read.option("basePath", old).option("mergeSchema", True).parquet(old).drop(S.CHUNK_COL)
    write_chunked(rows, new, settings=replace(settings, chunk_width_s=width_s))
    write_settings(spark, old, replace(settings, root_path=new))
    return new


def chunk_origins(spark: SparkSession, table_path: str, former: TableSettings, as_of) -> DataFrame:
    """Chunks of a table that had ``former`` settings: their rows, the chunk that held them then,
    and whether either is old enough to compact."""
    _, settings = open_table(spark, table_path)
    limit = to_micros(as_of) // MICROS - settings.compress_after_s
    old = F.col(S.CHUNK_COL) - F.pmod(F.col(S.CHUNK_COL), F.lit(former.chunk_width_s))
    return (read_chunked(spark, table_path).groupBy(S.CHUNK_COL).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.timestamp_seconds(S.CHUNK_COL).alias(S.CHUNK_COL),
                    F.timestamp_seconds(F.col(S.CHUNK_COL) + settings.chunk_width_s).alias("chunk_end"), "row_count",
                    F.timestamp_seconds(old).alias("old_chunk_start"),
                    (old + former.chunk_width_s <= limit).alias("old_compactable"),
                    (F.col(S.CHUNK_COL) + settings.chunk_width_s <= limit).alias("compactable")))


RECHUNK_TABLE_SQL = """
SELECT time_bucket(INTERVAL '1 hour', time) AS chunk_start,
       time_bucket(INTERVAL '1 hour', time) + INTERVAL '1 hour' AS chunk_end, count(*) AS row_count,
       to_timestamp(floor(epoch(time_bucket(INTERVAL '1 hour', time)) / 86400) * 86400) AS old_chunk_start,
       old_chunk_start + INTERVAL '24 hours' <= TIMESTAMPTZ '2026-03-09 23:00:30+00' AS old_compactable,
       time_bucket(INTERVAL '1 hour', time) + INTERVAL '1 hour'
         <= TIMESTAMPTZ '2026-03-09 23:00:30+00' AS compactable
FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1
"""


# --- reconciliation --------------------------------------------------------

def _same(a: str, b: str, rel: float = 1e-9):
    x, y = F.col(a), F.col(b)
    close = F.abs(x - y) <= F.lit(rel) * F.greatest(F.abs(x), F.abs(y))
    return (x.isNull() & y.isNull()) | (x.isNotNull() & y.isNotNull() & close)


def reconcile(raw: DataFrame, stored: DataFrame, lo: int, hi: int) -> DataFrame:
    """Label every (bucket, vehicle) of ``[lo, hi)`` present in a fresh rollup
    of raw or in the stored rollup: match, differs, missing (only fresh) or
    extra (only stored)."""
    fresh = rollup(raw.where((F.col(S.TIME) >= ts_lit(lo)) & (F.col(S.TIME) < ts_lit(hi))))
    kept = stored.where((F.col("bucket") >= ts_lit(lo)) & (F.col("bucket") < ts_lit(hi)))
    measures = ["avg_speed", "max_speed", "avg_engine_temp", "min_fuel_pct", "reading_count"]
    f = fresh.select("bucket", S.KEY, *[F.col(m).alias(f"f_{m}") for m in measures],
                     F.lit(True).alias("_f"))
    s = kept.select("bucket", S.KEY, *[F.col(m).alias(f"s_{m}") for m in measures],
                    F.lit(True).alias("_s"))
    both = f.join(s, ["bucket", S.KEY], "full")
    same = (F.col("f_reading_count") == F.col("s_reading_count"))
    for m in measures[:4]:
        same = same & _same(f"f_{m}", f"s_{m}")
    status = (F.when(F.col("_s").isNull(), "missing")
              .when(F.col("_f").isNull(), "extra")
              .when(same, "match")
              .otherwise("differs"))
    return both.select("bucket", S.KEY, status.alias("status"))


RECONCILE_ROLLUP_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id,
         avg(speed_kph) AS avg_speed, max(speed_kph) AS max_speed,
         avg(engine_temp) AS avg_engine_temp, min(fuel_pct) AS min_fuel_pct, count(*) AS reading_count
  FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
    AND time >= TIMESTAMPTZ '2026-03-09 23:00:00+00' AND time < TIMESTAMPTZ '2026-03-09 23:59:00+00'
  GROUP BY 1, 2
), s AS (
  SELECT * FROM minute_rollup
  WHERE bucket >= TIMESTAMPTZ '2026-03-09 23:00:00+00' AND bucket < TIMESTAMPTZ '2026-03-09 23:59:00+00'
)
SELECT coalesce(f.bucket, s.bucket) AS bucket, coalesce(f.vehicle_id, s.vehicle_id) AS vehicle_id,
  CASE WHEN s.bucket IS NULL THEN 'missing' WHEN f.bucket IS NULL THEN 'extra'
       WHEN f.reading_count = s.reading_count
        AND ((f.avg_speed IS NULL AND s.avg_speed IS NULL) OR abs(f.avg_speed - s.avg_speed)
             <= 1e-9 * greatest(abs(f.avg_speed), abs(s.avg_speed)))
        AND ((f.max_speed IS NULL AND s.max_speed IS NULL) OR abs(f.max_speed - s.max_speed)
             <= 1e-9 * greatest(abs(f.max_speed), abs(s.max_speed)))
        AND ((f.avg_engine_temp IS NULL AND s.avg_engine_temp IS NULL)
             OR abs(f.avg_engine_temp - s.avg_engine_temp)
             <= 1e-9 * greatest(abs(f.avg_engine_temp), abs(s.avg_engine_temp)))
        AND ((f.min_fuel_pct IS NULL AND s.min_fuel_pct IS NULL) OR abs(f.min_fuel_pct - s.min_fuel_pct)
             <= 1e-9 * greatest(abs(f.min_fuel_pct), abs(s.min_fuel_pct)))
       THEN 'match' ELSE 'differs' END AS status
FROM f FULL OUTER JOIN s ON f.bucket = s.bucket AND f.vehicle_id = s.vehicle_id
"""


# --- scheduled maintenance ---------------------------------------------------

def maintain(spark: SparkSession, table_path: str, log_path: str, rollup_path: str, as_of) -> DataFrame:
    """One maintenance pass at ``as_of``: refresh the rollup window from the
    raw table, compact aged chunks, then drop expired chunks, with the ages and windows
    that the two tables' own settings name.

    Returns every chunk that existed beforehand with its row count and the
    action taken: drop, compact or keep. Chunks about to be dropped are not
    compacted first. With a drop age, a table whose chunks may not be removed
    is refused before anything is written.
    """
    table_path, settings = open_table(spark, table_path)
    if settings.drop_after_s is not None:
        require_removable(table_path)
    rollup_path, rolled = ensure_settings(spark, rollup_path, ROLLUP_DEFAULTS)
    before = (read_chunked(spark, table_path)
              .groupBy(F.col(S.CHUNK_COL).alias("chunk_s")).agg(F.count(F.lit(1)).alias("row_count"))
              .checkpoint(eager=True))
    if rolled.refresh_start_offset_s is not None and rolled.refresh_end_offset_s is not None:
        lo, hi = refresh_window(as_of, dt.timedelta(seconds=rolled.refresh_start_offset_s),
                                dt.timedelta(seconds=rolled.refresh_end_offset_s))
        refresh(spark, scan(spark, table_path, lo - 1, hi - 1), rollup_path, lo, hi)
    listing = listing_now(spark, table_path)
    dropping = expire_plan(spark, table_path, as_of, listing)
    compacted = sorted(set(compaction_plan(spark, table_path, log_path, as_of, listing)) - set(dropping))
    compact(spark, table_path, log_path, compacted, listing)
    dropped = expire(spark, table_path, dropping)
    action = (F.when(F.col("chunk_s").isin(dropped), "drop")
              .when(F.col("chunk_s").isin(compacted), "compact").otherwise("keep"))
    return before.select(F.timestamp_seconds("chunk_s").alias("chunk_start"), "row_count",
                         action.alias("action"))


# --- expected results over the raw tables, in DuckDB -------------------------

LANDED_READINGS_SQL = """
SELECT time, vehicle_id, speed_kph, fuel_pct, engine_temp, latitude, longitude,
       time_bucket(INTERVAL '1 hour', time) AS chunk_start
FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
"""

PRUNED_SCAN_SQL = LANDED_READINGS_SQL + """
  AND time > TIMESTAMPTZ '2026-03-09 23:30:30+00' AND time <= TIMESTAMPTZ '2026-03-10 00:00:30+00'
"""

ROLLUP_SCAN_SQL = """
SELECT * FROM minute_rollup
WHERE bucket > TIMESTAMPTZ '2026-03-09 23:00:30+00' AND bucket <= TIMESTAMPTZ '2026-03-10 00:00:30+00'
"""

_FRESH_ROLLUP_SQL = """
SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id,
       avg(speed_kph) AS avg_speed, max(speed_kph) AS max_speed,
       avg(engine_temp) AS avg_engine_temp, min(fuel_pct) AS min_fuel_pct, count(*) AS reading_count
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
  AND time >= TIMESTAMPTZ '{lo}' AND time < TIMESTAMPTZ '{hi}'
GROUP BY 1, 2
"""

_REFRESHED_SQL = """
SELECT * FROM minute_rollup WHERE bucket < TIMESTAMPTZ '{lo}' OR bucket >= TIMESTAMPTZ '{hi}'
UNION ALL
""" + _FRESH_ROLLUP_SQL

REFRESH_ROLLUP_SQL = _REFRESHED_SQL.format(lo="2026-03-09 23:51:00+00", hi="2026-03-09 23:59:00+00")

REBUILD_ROLLUP_SQL = _REFRESHED_SQL.format(lo="2026-03-03 00:00:00+00", hi="2026-03-09 23:59:00+00")

BACKFILL_HISTORY_SQL = """
SELECT count(*) AS rows_loaded FROM vehicle_readings
WHERE vehicle_id IS NOT NULL AND time >= TIMESTAMPTZ '2026-03-09 20:00:30+00'
  AND time < TIMESTAMPTZ '2026-03-10 00:00:30+00'
"""

EXPIRE_CHUNKS_SQL = LANDED_READINGS_SQL + """
  AND time_bucket(INTERVAL '1 hour', time) + INTERVAL '1 hour'
      > TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '7 days'
"""

MAINTAIN_TABLES_SQL = """
SELECT time_bucket(INTERVAL '1 hour', time) AS chunk_start, count(*) AS row_count,
  CASE WHEN time_bucket(INTERVAL '1 hour', time) + INTERVAL '1 hour'
            <= TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '7 days' THEN 'drop'
       WHEN time_bucket(INTERVAL '1 hour', time) + INTERVAL '1 hour'
            <= TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '1 hour' THEN 'compact'
       ELSE 'keep' END AS action
FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY 1
"""

CLAMP_READINGS_SQL = """
SELECT time, vehicle_id,
       CASE WHEN speed_kph IS NULL THEN NULL ELSE least(120.0, greatest(0.0, speed_kph)) END AS speed_kph,
       CASE WHEN fuel_pct IS NULL THEN NULL ELSE greatest(0.0, fuel_pct) END AS fuel_pct,
       CASE WHEN engine_temp IS NULL THEN NULL ELSE least(120.0, greatest(70.0, engine_temp)) END
         AS engine_temp,
       latitude, longitude
FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
"""
