"""Live dashboard panels re-evaluated as readings stream in.

Each trigger lands the micro-batch, refreshes the stored rollup from the previous
batch's arrival clock to its own, and rewrites the four panel tables: speed series and fleet
temperature trend from the rollup, the recent reading count from the newest raw
chunks, and the low-fuel alert from its last result and the batch. No trigger reads
the whole raw table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import MICROS, floor_micros, to_micros
from chronolake.plans import dashboard
from chronolake.plans.maintenance import read_stored_rollup
from chronolake.sources.chunked import path_exists
from chronolake.sources.settings import HOUR, open_table
from chronolake.streaming.ingest import ARRIVED_TABLE_SCHEMA, land_batch, read_arrivals, write_batch
from chronolake.streaming.rollup import clock_before, refresh_through

ALERT_COLUMNS = ["vehicle_id", "time", "fuel_pct"]


EVALUATED_SCHEMA = "panel string, rows bigint, batch_id bigint, evaluated_at timestamp"


def panel_results(spark: SparkSession, raw_path: str, rollup_path: str, now_us: int,
                  low_fuel: DataFrame) -> dict[str, DataFrame]:
    """The four panels at instant ``now_us``. ``low_fuel`` holds the readings of the last alert and the new ones."""
    hour = 3600 * MICROS
    # Later chunks stay in: readings stamped ahead count as recent.
    newest = floor_micros(now_us - hour, open_table(spark, raw_path)[1].chunk_width_s) // MICROS
    raw = (spark.read.schema(ARRIVED_TABLE_SCHEMA).option("basePath", raw_path).parquet(raw_path)
           .where(F.col(S.CHUNK_COL) >= newest))
    stored = read_stored_rollup(spark, rollup_path) if path_exists(spark, rollup_path) \
        else spark.createDataFrame([], "bucket timestamp, vehicle_id bigint, avg_speed double, "
                                   "max_speed double, avg_engine_temp double, "
                                   "min_fuel_pct double, reading_count bigint")
    return {
        "speed_series": dashboard.speed_series(stored, now_us - hour, now_us),
        "max_temp_series": dashboard.max_temp_series(stored, now_us - hour, now_us),
        "recent_count": dashboard.recent_count(raw, now_us),
        "low_fuel_alert": dashboard.low_fuel_alert(low_fuel),
    }


def live_panels(spark: SparkSession, source: str, raw_path: str, rollup_path: str,
                clock_path: str, panels_path: str, checkpoint: str,
                processing_time: str | None = "10 seconds", max_files_per_trigger: int = 1, rollup_chunk_s: int = HOUR):
    """Re-evaluate the panels every ``processing_time`` (default 10 s); with
    ``processing_time=None`` drain what is available and stop. A rollup that is
    already stored is kept up to the first arrival."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        land_batch(batch, batch_id, raw_path, None, keep_arrival=True)
        oldest, newest = batch.agg(F.min("received_at"), F.max("received_at")).first()
        if newest is None:
            batch.unpersist()
            return
        before = clock_before(spark, clock_path, batch_id)
        now = to_micros(newest if before is None else max(before, newest))
        if before is None and path_exists(spark, rollup_path):
            before = oldest
        refresh_through(spark, raw_path, rollup_path, None if before is None else to_micros(before), now,
                        rollup_chunk_s=rollup_chunk_s)
        stamp = F.lit(dt.datetime.fromtimestamp(now / MICROS, dt.timezone.utc))
        write_batch(spark.range(1).select(stamp.alias("clock")), clock_path, batch_id, [])
        low_fuel = batch.select(*ALERT_COLUMNS)
        if path_exists(spark, f"{panels_path}/low_fuel_alert"):
            low_fuel = low_fuel.unionByName(spark.read.parquet(f"{panels_path}/low_fuel_alert").select(*ALERT_COLUMNS))
        evaluated = []
        for name, df in panel_results(spark, raw_path, rollup_path, now, low_fuel).items():
            # A panel may read its last result, so the new one is complete before that goes.
            df = df.checkpoint(eager=True)
            evaluated.append((name, df.count(), batch_id))
            (df.withColumn("evaluated_at", stamp).withColumn("batch_id", F.lit(batch_id))
               .write.mode("overwrite").parquet(f"{panels_path}/{name}"))
        (spark.createDataFrame(evaluated, "panel string, rows bigint, batch_id bigint").withColumn("evaluated_at", stamp)
         .write.mode("overwrite").parquet(f"{panels_path}/evaluated"))
        batch.unpersist()

    writer = (read_arrivals(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def read_panels(spark: SparkSession, panels_path: str) -> DataFrame:
    """One row per panel: rows in its latest result, batch and evaluation time."""
    if not path_exists(spark, f"{panels_path}/evaluated"):
        return spark.createDataFrame([], EVALUATED_SCHEMA)
    return spark.read.schema(EVALUATED_SCHEMA).parquet(f"{panels_path}/evaluated")
