"""The nightly cycle: land, refresh, compact and expire, each run on what the last one left.

A ledger keeps, per run and chunk, how many rows landed and whether the chunk was
compacted or dropped. It tells a run which chunks hold rows that no compaction has
seen and which are gone, without listing the storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.functions.time import MICROS, to_micros, ts_lit, utc_date
from chronolake.operators.rollup import MINUTE
from chronolake.plans.changes import RUN, publish, record_changes, recompute, uncounted, write_run
from chronolake.plans.maintenance import ROLLUP_DEFAULTS, compact, expire, read_stored_rollup
from chronolake.sources.chunked import path_exists, read_chunked, with_chunk, write_chunked
from chronolake.sources.settings import TableSettings, ensure_settings

REFRESH_LAG = 2 * MINUTE * MICROS
LEDGER_SCHEMA = T.StructType([
    T.StructField("chunk_s", T.LongType()), T.StructField("landed", T.LongType()),
    T.StructField("compacted", T.BooleanType()), T.StructField("dropped", T.BooleanType()), T.StructField(RUN, T.LongType())])
REPORT_SCHEMA = T.StructType([T.StructField("day", T.DateType())] + [
    T.StructField(name, T.LongType()) for name in ("landed", "rejected", "compacted_chunks", "dropped_chunks",
                                                   "raw_rows", "rollup_rows", "rollup_readings", RUN)])


@dataclass(frozen=True)
class CycleTables:
    """Folders of the tables that a cycle keeps."""

    raw: str
    rollup: str
    quarantine: str
    changes: str        # minutes and vehicles that each run's rows fall in
    planned: str        # rows per chunk that each run set out to land
    ledger: str
    compactions: str
    runs: str           # one row per finished run


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) \
        else spark.createDataFrame([], LEDGER_SCHEMA)


def _land_once(spark: SparkSession, rows: DataFrame, tables: CycleTables, run: int, arriving: dict[int, int],
               held: dict[int, int]) -> None:
    """Append the rows, unless an attempt at the same run that broke off had already done so.

    ``arriving`` and ``held`` are rows per chunk: those to land, and those that finished runs left there.
    """
    if path_exists(spark, f"{tables.planned}/{RUN}={run}") and path_exists(spark, tables.raw):
        stored = dict(read_chunked(spark, tables.raw).where(F.col(S.CHUNK_COL).isin(list(arriving)))
                      .groupBy(S.CHUNK_COL).count().collect())
        extra = {c: stored.get(c, 0) - held.get(c, 0) for c in arriving}
        if extra == arriving:
            return
        if any(extra.values()):
            raise RuntimeError(f"an earlier attempt at run {run} left part of its rows in {tables.raw}")
    write_run(spark.createDataFrame(list(arriving.items()), "chunk_s long, landed long"), tables.planned, run)
    write_chunked(rows.select(*S.READING_COLUMNS), tables.raw)


def run_cycle(spark: SparkSession, arrivals: DataFrame, tables: CycleTables, day_end, settings: TableSettings,
              rollup_settings: TableSettings = ROLLUP_DEFAULTS) -> None:
    """One run over the rows that arrived on the day that ends at ``day_end``.

    Lands them, refreshes the rollup minutes they touch, compacts aged chunks with new
    rows and drops expired ones; rollup rows stay. Rows without time or vehicle_id,
    or of an expired chunk, go to the quarantine. ``settings`` are stored with a new
    table and name all ages. Runs must come in order of time. A finished run does nothing when
    repeated, and one that broke off can be started again.
    """
    run = to_micros(day_end)
    if path_exists(spark, f"{tables.runs}/{RUN}={run}"):
        return
    _, settings = ensure_settings(spark, tables.raw, settings)
    ensure_settings(spark, tables.rollup, rollup_settings)
    width = settings.chunk_width_s
    ended_by = lambda age_s: run // MICROS - width - age_s       # newest chunk that ended at least this long ago
    expired_to = ended_by(settings.drop_after_s) if settings.drop_after_s is not None else None

    usable = S.has_keys()
    if expired_to is not None:
        usable = usable & (F.col(S.CHUNK_COL) > expired_to)
    rows = with_chunk(arrivals, width).withColumn("usable", F.coalesce(usable, F.lit(False)))
    counts = rows.groupBy("usable", S.CHUNK_COL).count().collect()
    rejected = sum(r["count"] for r in counts if not r["usable"])
    arriving = {r[S.CHUNK_COL]: r["count"] for r in counts if r["usable"]}
    write_run(rows.where("not usable").select(*arrivals.columns), tables.quarantine, run)
    rows = rows.where("usable")

    # Per chunk of the tables, not per row: state left by the finished runs.
    seen = _ledger(spark, tables.ledger).where(F.col(RUN) < run)
    compacted_in = F.max(F.when(F.col("compacted"), F.col(RUN))).over(Window.partitionBy("chunk_s"))
    state = (seen.where("chunk_s is not null").withColumn("fresh", F.col(RUN) > F.coalesce(compacted_in, F.lit(-1 << 62)))
             .groupBy("chunk_s").agg(F.sum("landed").alias("rows"), F.sum(F.when(F.col("fresh"), F.col("landed"))).alias("new"),
                                     F.bool_or("dropped").alias("dropped"))
             .where("not dropped").collect())
    held = {r["chunk_s"]: r["rows"] for r in state}
    fresh = {r["chunk_s"] for r in state if r["new"]} | set(arriving)
    if arriving:
        _land_once(spark, rows, tables, run, arriving, held)
    record_changes(rows, tables.changes, run)

    last = seen.agg(F.max(RUN)).first()[0]
    pairs = uncounted(spark, tables.changes, run, run - REFRESH_LAG, None if last is None else last - REFRESH_LAG)
    recomputed = recompute(spark, tables.raw, tables.rollup, pairs)
    if recomputed is not None:
        publish(spark, tables.rollup, recomputed)

    chunks = sorted(set(held) | set(arriving))
    dropping = [c for c in chunks if expired_to is not None and c <= expired_to]
    compacting = [c for c in chunks if c in fresh and c not in dropping and settings.compress_after_s is not None
                  and c <= ended_by(settings.compress_after_s)]
    compact(spark, tables.raw, tables.compactions, compacting)
    expire(spark, tables.raw, dropping)

    # A run without news still gets a row, as the next one has to know when it was.
    entries = [(c, arriving.get(c, 0), c in compacting, c in dropping) for c in chunks
               if c in arriving or c in compacting or c in dropping] or [(None, 0, False, False)]
    write_run(spark.createDataFrame(entries, T.StructType(LEDGER_SCHEMA.fields[:-1])), tables.ledger, run)
    rolled, readings = read_stored_rollup(spark, tables.rollup).agg(F.count("*"), F.sum("reading_count")).first()
    numbers = {"landed": sum(arriving.values()), "rejected": rejected, "compacted_chunks": len(compacting),
               "dropped_chunks": len(dropping), "raw_rows": read_chunked(spark, tables.raw).count(),
               "rollup_rows": rolled, "rollup_readings": readings or 0}
    write_run(spark.range(1).select(utc_date(ts_lit(run - 1)).alias("day"),
                                    *[F.lit(n).cast("long").alias(name) for name, n in numbers.items()]), tables.runs, run)


def cycle_report(spark: SparkSession, tables: CycleTables) -> DataFrame:
    """One row per finished run."""
    return spark.read.schema(REPORT_SCHEMA).parquet(tables.runs).drop(RUN)


NIGHTLY_CYCLE_SQL = """
WITH r AS (
  SELECT time_bucket(INTERVAL '1 day', received_at) + INTERVAL '1 day' AS a, vehicle_id, time,
         time_bucket(INTERVAL '1 minute', time) AS bucket,
         time_bucket(INTERVAL '1 hour', time) + INTERVAL '1 hour' AS chunk_end
  FROM vehicle_readings
), runs AS (SELECT DISTINCT a AS run FROM r),
ok AS (
  SELECT * FROM r WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND chunk_end > a - INTERVAL '7 days'
), per_run AS (
  SELECT a AS run, chunk_end, count(*) AS n FROM ok GROUP BY ALL
), treated AS (
  -- a chunk's rows are compacted in the first run that finds it an hour old, if it isn't expired then
  SELECT DISTINCT chunk_end, (SELECT min(run) FROM runs WHERE run >= p.run AND chunk_end <= run - INTERVAL '1 hour') AS run
  FROM per_run p
), gone AS (
  SELECT chunk_end, (SELECT min(run) FROM runs WHERE chunk_end <= run - INTERVAL '7 days' AND run >= first_run) AS run
  FROM (SELECT chunk_end, min(run) AS first_run FROM per_run GROUP BY 1)
), counted AS (
  SELECT bucket, vehicle_id,
         (SELECT min(run) FROM runs WHERE run >= a AND bucket <= run - INTERVAL '2 minutes') AS run FROM ok
), firsts AS (SELECT bucket, vehicle_id, min(run) AS run FROM counted WHERE run IS NOT NULL GROUP BY ALL)
SELECT CAST(run - INTERVAL '1 day' AS DATE) AS day,
  (SELECT count(*) FROM ok WHERE a = run) AS landed,
  (SELECT count(*) FROM r WHERE a = run) - (SELECT count(*) FROM ok WHERE a = run) AS rejected,
  (SELECT count(*) FROM treated t WHERE t.run = runs.run AND chunk_end > runs.run - INTERVAL '7 days') AS compacted_chunks,
  (SELECT count(*) FROM gone g WHERE g.run = runs.run) AS dropped_chunks,
  (SELECT count(*) FROM ok WHERE a <= run AND chunk_end > run - INTERVAL '7 days') AS raw_rows,
  (SELECT count(*) FROM firsts f WHERE f.run <= runs.run) AS rollup_rows,
  (SELECT count(*) FROM counted c WHERE c.run <= runs.run) AS rollup_readings
FROM runs
"""
