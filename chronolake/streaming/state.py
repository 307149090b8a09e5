"""Keyed state kept current from the readings stream: the low-fuel alert,
each vehicle's latest reading and reading counts per minute.

Each is a streaming aggregation in update mode with no watermark, so late
readings are never dropped; state is one row per key and survives restarts
in the checkpoint. Changed keys are upserted into a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.functions.time import floor_time
from chronolake.streaming.ingest import read_arrivals
from chronolake.streaming.upsert import key_bucket, read_upserted, upsert

ALERT_SCHEMA = T.StructType([T.StructField("vehicle_id", T.LongType()),
                             T.StructField("time", T.TimestampType()),
                             T.StructField("fuel_pct", T.DoubleType())])
LATEST_SCHEMA = S.LANDED_SCHEMA
MINUTE_COUNT_SCHEMA = T.StructType([T.StructField("bucket", T.TimestampType()),
                                    T.StructField("readings", T.LongType())])


def _run(agg: DataFrame, each_batch, checkpoint: str, processing_time: str | None):
    writer = (agg.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def low_fuel_state(readings: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Per vehicle, its newest reading below the threshold (ties: lowest fuel)."""
    low = S.valid_readings(readings).where(F.col("fuel_pct") < threshold)
    best = F.max(F.struct(F.col("time"), (-F.col("fuel_pct")).alias("neg_fuel"))).alias("best")
    return low.groupBy(S.KEY).agg(best).select(
        S.KEY, F.col("best.time").alias("time"), (-F.col("best.neg_fuel")).alias("fuel_pct"))


def low_fuel_alert_stream(spark: SparkSession, source: str, alert_path: str, checkpoint: str,
                          buckets: int = 16, processing_time: str | None = None,
                          max_files_per_trigger: int = 1):
    """Keep the low-fuel alert table current: a newer low reading replaces a
    vehicle's alert, an older late one never does."""
    agg = low_fuel_state(read_arrivals(spark, source, max_files_per_trigger))

    def each_batch(changes: DataFrame, batch_id: int) -> None:
        upsert(spark, changes, alert_path, [S.KEY], ALERT_SCHEMA, key_bucket([S.KEY], buckets))

    return _run(agg, each_batch, checkpoint, processing_time)


def latest_state(readings: DataFrame) -> DataFrame:
    """Per vehicle, the reading with the greatest time, ignoring readings
    stamped after their arrival; ties go to the latest arrival, then the
    lowest measures with NULLs last."""
    rows = S.valid_readings(readings).where(F.col(S.TIME) <= F.col("received_at"))
    ranked = [F.col(S.TIME), F.col("received_at")]
    for m in S.MEASURES:
        ranked += [F.col(m).isNotNull().alias(f"has_{m}"), (-F.col(m)).alias(f"neg_{m}")]
    best = F.max(F.struct(*ranked, *[F.col(m).alias(m) for m in S.MEASURES])).alias("best")
    return rows.groupBy(S.KEY).agg(best).select(
        S.KEY, F.col("best.time").alias(S.TIME), *[F.col(f"best.{m}").alias(m) for m in S.MEASURES])


def latest_reading_stream(spark: SparkSession, source: str, latest_path: str, checkpoint: str,
                          buckets: int = 16, processing_time: str | None = None,
                          max_files_per_trigger: int = 1):
    agg = latest_state(read_arrivals(spark, source, max_files_per_trigger))

    def each_batch(changes: DataFrame, batch_id: int) -> None:
        upsert(spark, changes, latest_path, [S.KEY], LATEST_SCHEMA, key_bucket([S.KEY], buckets))

    return _run(agg, each_batch, checkpoint, processing_time)


def minute_count_state(readings: DataFrame) -> DataFrame:
    return (S.valid_readings(readings)
            .groupBy(floor_time(S.TIME, 60).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("readings")))


def readings_per_minute_stream(spark: SparkSession, source: str, counts_path: str, checkpoint: str,
                               processing_time: str | None = None, max_files_per_trigger: int = 1,
                               chunk_s: int = 86400):
    """Count readings per event-time minute; late readings update their
    minute's count however late they are. Counts are upserted per day."""
    agg = minute_count_state(read_arrivals(spark, source, max_files_per_trigger))

    def each_batch(changes: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_seconds("bucket") / chunk_s) * chunk_s
        upsert(spark, changes, counts_path, ["bucket"], MINUTE_COUNT_SCHEMA, day)

    return _run(agg, each_batch, checkpoint, processing_time)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_upserted(spark, path, ALERT_SCHEMA).orderBy(S.KEY)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return read_upserted(spark, path, LATEST_SCHEMA).select(S.KEY, S.TIME, *S.MEASURES)


def read_minute_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_upserted(spark, path, MINUTE_COUNT_SCHEMA)
