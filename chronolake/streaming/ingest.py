"""Exactly-once landing of a readings stream and its progress log."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.plans.maintenance import RAW_DEFAULTS
from chronolake.sources.chunked import pushdown_timestamps, with_chunk
from chronolake.sources.settings import HOUR, ensure_settings

BATCH_COL = "ingest_batch"

STREAM_TABLE_SCHEMA = T.StructType(
    S.LANDED_FILE_SCHEMA.fields + [T.StructField(BATCH_COL, T.LongType())])
ARRIVED_TABLE_SCHEMA = T.StructType(
    S.READINGS_SCHEMA.fields + [T.StructField(S.CHUNK_COL, T.LongType()),
                                T.StructField(BATCH_COL, T.LongType())])
QUARANTINE_SCHEMA = T.StructType(S.READINGS_SCHEMA.fields + [T.StructField(BATCH_COL, T.LongType())])
PROGRESS_SCHEMA = T.StructType([
    T.StructField("landed_rows", T.LongType()),
    T.StructField("quarantined_rows", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField(BATCH_COL, T.LongType()),
])


def read_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Readings arriving as Parquet files under ``source``, oldest file first,
    with the fixed readings schema."""
    return (spark.readStream.schema(S.READINGS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str]) -> None:
    """Write one micro-batch so that a replay of the same batch id replaces,
    rather than repeats, what an earlier attempt committed."""
    pushdown_timestamps(df.sparkSession)
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols, BATCH_COL)
       .parquet(path))


def land_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str | None,
               width_s: int = HOUR, keep_arrival: bool = False) -> tuple[int, int]:
    """Land one micro-batch: valid rows into their chunks, the rest into the
    quarantine, each exactly once per batch id. Returns both row counts.
    A new table gets chunks of ``width_s``; an existing one keeps its own."""
    cols = list(S.READINGS_SCHEMA.fieldNames()) if keep_arrival else S.READING_COLUMNS
    table_path, settings = ensure_settings(batch.sparkSession, table_path, replace(RAW_DEFAULTS, chunk_width_s=width_s))
    landed, held = Observation(f"landed-{batch_id}"), Observation(f"held-{batch_id}")
    valid = (with_chunk(S.valid_readings(batch).select(*cols), settings.chunk_width_s)
             .repartitionByRange(S.CHUNK_COL, S.KEY, S.TIME)
             .observe(landed, F.count(F.lit(1)).alias("n")))
    write_batch(valid, table_path, batch_id, [S.CHUNK_COL])
    n_held = 0
    if quarantine_path is not None:
        bad = S.quarantined_readings(batch).observe(held, F.count(F.lit(1)).alias("n"))
        write_batch(bad, quarantine_path, batch_id, [])
        n_held = int(held.get["n"])
    return int(landed.get["n"]), n_held


def record_progress(spark: SparkSession, progress_path: str, batch_id: int, landed: int,
                    held: int, started: dt.datetime) -> None:
    row = (landed, held, started, dt.datetime.now(dt.timezone.utc), batch_id)
    write_batch(spark.createDataFrame([row], PROGRESS_SCHEMA).drop(BATCH_COL),
                progress_path, batch_id, [])


def ingest_stream(spark: SparkSession, source: str, table_path: str, quarantine_path: str,
                  checkpoint: str, progress_path: str | None = None,
                  max_files_per_trigger: int = 1, processing_time: str | None = None,
                  width_s: int = HOUR):
    """Append each micro-batch of the readings stream to the chunked table
    exactly once, across stops and restarts from ``checkpoint``.

    Late readings are accepted whatever their lateness (no watermark). With
    ``processing_time`` unset the stream drains what is available and stops.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        started = dt.datetime.now(dt.timezone.utc)
        batch = batch.persist()
        landed, held = land_batch(batch, batch_id, table_path, quarantine_path, width_s)
        if progress_path is not None:
            record_progress(spark, progress_path, batch_id, landed, held, started)
        batch.unpersist()

    writer = (read_arrivals(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Landed rows of a stream-fed table, in the landed layout."""
    return (spark.read.schema(STREAM_TABLE_SCHEMA).option("basePath", table_path).parquet(table_path)
            .withColumn(S.CHUNK_COL, F.timestamp_seconds(S.CHUNK_COL))
            .select(*S.READING_COLUMNS, S.CHUNK_COL))


def ingest_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """Per micro-batch: rows landed, cumulative rows and rows per second.

    Totals are summed here, over one row per batch, so that no batch has to read the log.
    """
    so_far = Window.orderBy(BATCH_COL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
            .select(F.col(BATCH_COL).alias("batch_id"), "landed_rows", "quarantined_rows",
                    F.sum("landed_rows").over(so_far).alias("cumulative_rows"), seconds.alias("seconds"),
                    (F.col("landed_rows") / F.greatest(seconds, F.lit(1e-3))).alias("rows_per_second"))
            .orderBy("batch_id"))

