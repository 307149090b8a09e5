"""Rollup refresh driven by what has landed, however late it came.

Every landing writes down which (minute, vehicle) pairs its rows fall in. A refresh
recomputes just the pairs whose rows the stored rollup doesn't count yet and
replaces their rows; without new rows it writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.functions.time import floor_time, ts_lit
from chronolake.operators.rollup import MINUTE, rollup
from chronolake.plans.maintenance import ROLLUP_DEFAULTS
from chronolake.sources.chunked import (chunk_start_seconds, path_exists, pushdown_timestamps,
                                        read_chunked)
from chronolake.sources.settings import ensure_settings, open_table
from chronolake.streaming.upsert import upsert

RUN = "run"     # epoch microseconds of the instant up to which a run took arrivals
PAIR = ["bucket", S.KEY]
CHANGE_SCHEMA = T.StructType([T.StructField("bucket", T.TimestampType()), T.StructField(S.KEY, T.LongType()),
                              T.StructField(RUN, T.LongType())])


def write_run(rows: DataFrame, path: str, run: int) -> None:
    """Store what one run has to say; saying it again replaces it."""
    pushdown_timestamps(rows.sparkSession)
    (rows.withColumn(RUN, F.lit(run).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(path))


def record_changes(landed: DataFrame, path: str, run: int) -> None:
    """Note the minutes and vehicles of the rows that a run lands."""
    write_run(landed.select(floor_time(S.TIME, MINUTE).alias("bucket"), S.KEY).distinct(), path, run)


def uncounted(spark: SparkSession, path: str, run: int, until: int, counted_until: int | None) -> DataFrame:
    """Pairs up to minute ``until`` with landed rows that no earlier refresh counted.

    These are the pairs of this run, and those of earlier runs that were still too new
    when the last refresh stopped at ``counted_until``.
    """
    log = spark.read.schema(CHANGE_SCHEMA).parquet(path).where(F.col("bucket") <= ts_lit(until))
    waited = F.lit(False) if counted_until is None else (F.col(RUN) < run) & (F.col("bucket") > ts_lit(counted_until))
    return log.where((F.col(RUN) == run) | waited).select(*PAIR).distinct()


def recompute(spark: SparkSession, raw_path: str, rollup_path: str, pairs: DataFrame) -> DataFrame | None:
    """Fresh rollup rows of ``pairs`` from the raw table, each with its ``stored`` row (null if new).

    Reads only chunks that hold one of the pairs. None if there are no pairs.
    """
    raw_path, raw = open_table(spark, raw_path)
    rollup_path, rolled = ensure_settings(spark, rollup_path, ROLLUP_DEFAULTS)
    pairs = pairs.checkpoint(eager=True)

    def chunks(width_s: int) -> list[int]:      # ids of table chunks, not rows
        return [r[0] for r in pairs.select(chunk_start_seconds("bucket", width_s)).distinct().collect()]

    touched = chunks(raw.chunk_width_s)
    if not touched:
        return None
    rows = (read_chunked(spark, raw_path).where(F.col(S.CHUNK_COL).isin(touched))
            .withColumn("bucket", floor_time(S.TIME, MINUTE)).join(pairs, PAIR, "left_semi"))
    stored = (read_chunked(spark, rollup_path, S.ROLLUP_FILE_SCHEMA)
              .where(F.col(S.CHUNK_COL).isin(chunks(rolled.chunk_width_s)))
              .select(*PAIR, F.struct(*S.ROLLUP_COLUMNS).alias("stored")))
    return rollup(rows).join(stored, PAIR, "left").checkpoint(eager=True)


def publish(spark: SparkSession, rollup_path: str, fresh: DataFrame) -> None:
    """Replace the stored rows of the pairs in ``fresh``."""
    rollup_path, settings = open_table(spark, rollup_path)
    upsert(spark, fresh, rollup_path, PAIR, S.ROLLUP_SCHEMA,
           chunk_start_seconds("bucket", settings.chunk_width_s), S.CHUNK_COL)


RESTATEMENT_SCHEMA = T.StructType([
    T.StructField("published_at", T.TimestampType()), T.StructField("bucket", T.TimestampType()),
    T.StructField(S.KEY, T.LongType()), T.StructField("readings_before", T.LongType()),
    T.StructField("readings_after", T.LongType()), T.StructField("avg_speed_before", T.DoubleType()),
    T.StructField("avg_speed_after", T.DoubleType())])


def restate(spark: SparkSession, raw_path: str, rollup_path: str, changes_path: str, log_path: str,
            run: int, until: int, counted_until: int | None) -> None:
    """Bring the stored rollup up to date and log each published row that this changes.

    The log entry is written before the rollup, and a repeated run keeps it, so it
    tells what readers saw before also after a run that broke off in between.
    """
    fresh = recompute(spark, raw_path, rollup_path, uncounted(spark, changes_path, run, until, counted_until))
    if fresh is None:
        return
    if not path_exists(spark, f"{log_path}/{RUN}={run}"):
        write_run(fresh.where(F.col("stored").isNotNull()).select(
            ts_lit(run).alias("published_at"), *PAIR, F.col("stored.reading_count").alias("readings_before"),
            F.col("reading_count").alias("readings_after"), F.col("stored.avg_speed").alias("avg_speed_before"),
            F.col("avg_speed").alias("avg_speed_after")), log_path, run)
    publish(spark, rollup_path, fresh)


def restatements(spark: SparkSession, log_path: str) -> DataFrame:
    """Published rollup rows that later runs changed, with their values before and after."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], RESTATEMENT_SCHEMA)
    return spark.read.schema(RESTATEMENT_SCHEMA).parquet(log_path).select(*RESTATEMENT_SCHEMA.fieldNames())


ROLLUP_RESTATEMENTS_SQL = """
WITH r AS (
  SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id, speed_kph,
         time_bucket(INTERVAL '1 day', received_at) + INTERVAL '1 day' AS landed_by
  FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
), runs AS (
  SELECT DISTINCT time_bucket(INTERVAL '1 day', received_at) + INTERVAL '1 day' AS run FROM vehicle_readings
), counted AS (
  SELECT r.*, (SELECT min(run) FROM runs WHERE run >= landed_by AND bucket <= run - INTERVAL '2 minutes') AS run FROM r
), per_run AS (
  SELECT run, bucket, vehicle_id, count(*) AS n, count(speed_kph) AS speeds, sum(speed_kph) AS speed
  FROM counted WHERE run IS NOT NULL GROUP BY ALL
), summed AS (
  SELECT run, bucket, vehicle_id, sum(n) OVER w AS n, sum(speeds) OVER w AS speeds, sum(speed) OVER w AS speed
  FROM per_run WINDOW w AS (PARTITION BY bucket, vehicle_id ORDER BY run)
), pairs AS (
  SELECT *, lag(n) OVER w AS n0, lag(speeds) OVER w AS speeds0, lag(speed) OVER w AS speed0
  FROM summed WINDOW w AS (PARTITION BY bucket, vehicle_id ORDER BY run)
)
SELECT run AS published_at, bucket, vehicle_id, n0::BIGINT AS readings_before, n::BIGINT AS readings_after,
       CASE WHEN speeds0 > 0 THEN speed0 / speeds0 END AS avg_speed_before,
       CASE WHEN speeds > 0 THEN speed / speeds END AS avg_speed_after
FROM pairs WHERE n0 IS NOT NULL
"""
