"""The one-minute rollup kept fresh from the readings stream.

``continuous_rollup`` reproduces a refresh policy exactly: at every whole
minute t of arrival time it recomputes the complete buckets from
``t - start_offset`` to ``t - end_offset`` from the rows received by t. One
micro-batch advances the arrival clock over many minutes at once; the last
refresh that touches a bucket b in that stretch happens at
``min(b + start_offset, t_last)``, so the batch recomputes each touched
bucket once, from the rows received by that minute. Rows arriving after
their bucket left the window are never absorbed.

``rollup_stream_watermark`` is the low-latency alternative: a streaming
aggregation with an event-time watermark, emitting changed buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.functions.time import MICROS, floor_micros, to_micros, ts_lit
from chronolake.operators.rollup import MINUTE, rollup_aggs
from chronolake.plans.maintenance import read_stored_rollup, refresh
from chronolake.sources.chunked import path_exists
from chronolake.sources.settings import HOUR, open_table
from chronolake.streaming.ingest import (ARRIVED_TABLE_SCHEMA, BATCH_COL, land_batch,
                                         read_arrivals, write_batch)
from chronolake.streaming.upsert import upsert

CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampType()),
                             T.StructField(BATCH_COL, T.LongType())])


def clock_before(spark: SparkSession, clock_path: str, batch_id: int):
    if not path_exists(spark, clock_path):
        return None
    row = (spark.read.schema(CLOCK_SCHEMA).parquet(clock_path)
           .where(F.col(BATCH_COL) < batch_id).agg(F.max("clock")).collect()[0][0])
    return row


def refresh_through(spark: SparkSession, raw_path: str, rollup_path: str, prev_clock_us: int | None,
                    clock_us: int, start_offset_s: int = 600, end_offset_s: int = 60,
                    rollup_chunk_s: int = HOUR) -> None:
    """Apply every per-minute refresh with t in (prev_clock, clock]."""
    m = MINUTE * MICROS
    t_last = floor_micros(clock_us, MINUTE)
    t_first = None if prev_clock_us is None else floor_micros(prev_clock_us, MINUTE) + m
    if t_first is not None and t_last < t_first:
        return
    raw = (spark.read.schema(ARRIVED_TABLE_SCHEMA).option("basePath", raw_path).parquet(raw_path))
    hi = t_last - end_offset_s * MICROS
    if t_first is None:
        first = raw.agg(F.min(S.TIME)).collect()[0][0]
        if first is None:
            return
        lo = floor_micros(first, MINUTE)
    else:
        lo = t_first - start_offset_s * MICROS
    if hi <= lo:
        return
    chunk_lo = floor_micros(lo, open_table(spark, raw_path)[1].chunk_width_s) // MICROS
    bucket_us = F.unix_micros(F.col(S.TIME)) - F.pmod(F.unix_micros(F.col(S.TIME)), F.lit(m))
    seen_by = F.least(bucket_us + F.lit(start_offset_s * MICROS), F.lit(t_last))
    absorbed = (raw.where(F.col(S.CHUNK_COL) >= chunk_lo)
                   .where((F.col(S.TIME) >= ts_lit(lo)) & (F.col(S.TIME) < ts_lit(hi)))
                   .where(F.unix_micros("received_at") <= seen_by))
    refresh(spark, absorbed, rollup_path, lo, hi, rollup_chunk_s)


def continuous_rollup(spark: SparkSession, source: str, raw_path: str, rollup_path: str,
                      clock_path: str, checkpoint: str, as_of=None, start_offset_s: int = 600,
                      end_offset_s: int = 60, rollup_chunk_s: int = HOUR,
                      max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Land the stream (arrival time kept) and refresh the rollup window at
    every whole minute of arrival time up to ``as_of`` (no limit if None).

    The arrival clock is the latest ``received_at`` seen, stored per batch
    so that a restart resumes from the same minute. After an
    ``availableNow`` drain the clock is advanced to ``as_of``.
    """
    if start_offset_s - end_offset_s < 2 * MINUTE:
        raise ValueError("refresh window must cover at least two buckets")
    cap = None if as_of is None else to_micros(as_of)

    def advance(batch_id: int, newest) -> None:
        prev = clock_before(spark, clock_path, batch_id)
        prev_us = None if prev is None else to_micros(prev)
        clock = to_micros(newest) if newest is not None else prev_us
        if clock is None:
            return
        if prev_us is not None:
            clock = max(clock, prev_us)
        if cap is not None:
            clock = min(clock, cap)
        row = spark.createDataFrame([(dt.datetime.fromtimestamp(clock / MICROS, dt.timezone.utc),)],
                                    "clock timestamp")
        if prev_us is None or clock > prev_us:
            refresh_through(spark, raw_path, rollup_path, prev_us, clock, start_offset_s,
                            end_offset_s, rollup_chunk_s)
        write_batch(row, clock_path, batch_id, [])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        land_batch(batch, batch_id, raw_path, None, keep_arrival=True)
        newest = batch.agg(F.max("received_at")).collect()[0][0]
        advance(batch_id, newest)
        batch.unpersist()

    writer = (read_arrivals(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
        if cap is not None and path_exists(spark, raw_path):
            last = spark.read.schema(CLOCK_SCHEMA).parquet(clock_path).agg(F.max(BATCH_COL)).collect()[0][0]
            advance(int(last) + 1, dt.datetime.fromtimestamp(cap / MICROS, dt.timezone.utc))
    return query


CONTINUOUS_ROLLUP_SQL = """
WITH r AS (
  SELECT *, time_bucket(INTERVAL '1 minute', time) AS b FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
    AND time_bucket(INTERVAL '1 minute', time) + INTERVAL '2 minutes' <= TIMESTAMPTZ '2026-03-10 00:00:00+00'
    AND received_at <= least(time_bucket(INTERVAL '1 minute', time) + INTERVAL '10 minutes',
                             TIMESTAMPTZ '2026-03-10 00:00:00+00')
)
SELECT b AS bucket, vehicle_id, avg(speed_kph) AS avg_speed, max(speed_kph) AS max_speed,
       avg(engine_temp) AS avg_engine_temp, min(fuel_pct) AS min_fuel_pct, count(*) AS reading_count
FROM r GROUP BY 1, 2
"""


def stamped_ahead(clock_tolerance: str):
    """True for readings whose event time lies beyond their arrival and the tolerance."""
    latest = F.col("received_at") + F.expr(f"INTERVAL {clock_tolerance}")
    return F.coalesce(F.col(S.TIME) > latest, F.lit(False))


def watermark_rollup_state(readings: DataFrame, lateness: str = "10 minutes",
                           width: str = "1 minute", clock_tolerance: str = "1 minute") -> DataFrame:
    """Streaming per-minute rollup with an event-time lateness limit.

    Readings stamped more than ``clock_tolerance`` after their own arrival are
    left out before the watermark: a device clock running days ahead would
    otherwise move the watermark past all real data.
    """
    rows = (S.valid_readings(readings).where(~stamped_ahead(clock_tolerance))
            .withWatermark(S.TIME, lateness))
    return (rows.groupBy(F.window(S.TIME, width).alias("w"), S.KEY).agg(*rollup_aggs())
            .select(F.col("w.start").alias("bucket"), *S.ROLLUP_COLUMNS[1:]))


def rollup_stream_watermark(spark: SparkSession, source: str, rollup_path: str, checkpoint: str,
                            lateness: str = "10 minutes", rollup_chunk_s: int = HOUR,
                            max_files_per_trigger: int = 1, processing_time: str | None = None,
                            clock_tolerance: str = "1 minute", quarantine_path: str | None = None):
    """Emit changed buckets each trigger (update mode) and upsert them into
    the stored rollup, partitioned by chunk of bucket time.

    Readings stamped too far ahead of their arrival go to ``quarantine_path``,
    if given, through a stream of their own.
    """
    arrivals = read_arrivals(spark, source, max_files_per_trigger)
    if quarantine_path is not None:
        held = (S.valid_readings(arrivals).where(stamped_ahead(clock_tolerance)).writeStream
                .format("parquet").option("checkpointLocation", f"{checkpoint}-quarantine"))
        held = (held.trigger(processingTime=processing_time) if processing_time
                else held.trigger(availableNow=True)).start(quarantine_path)
        if not processing_time:
            held.awaitTermination()
    agg = watermark_rollup_state(arrivals, lateness, clock_tolerance=clock_tolerance)

    def each_batch(changes: DataFrame, batch_id: int) -> None:
        chunk = F.floor(F.unix_seconds("bucket") / rollup_chunk_s) * rollup_chunk_s
        upsert(spark, changes, rollup_path, ["bucket", S.KEY], S.ROLLUP_SCHEMA, chunk, S.CHUNK_COL)

    writer = (agg.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def read_rollup_table(spark: SparkSession, path: str) -> DataFrame:
    return read_stored_rollup(spark, path)
