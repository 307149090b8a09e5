"""Fixed schemas of the telemetry tables and the landing checks on them.

Schemas are always passed on read: Parquet marks every column nullable and
would infer the partition column's type, so nothing is left to inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME = "time"
KEY = "vehicle_id"
MEASURES = ["speed_kph", "fuel_pct", "engine_temp", "latitude", "longitude"]
READING_COLUMNS = [TIME, KEY, *MEASURES]
CHUNK_COL = "chunk_start"

# Readings as they arrive: the landed columns plus the arrival time.
READINGS_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("speed_kph", T.DoubleType()),
    T.StructField("fuel_pct", T.DoubleType()),
    T.StructField("engine_temp", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

# One landed reading; the chunk directory adds ``chunk_start`` (epoch seconds).
LANDED_SCHEMA = T.StructType([f for f in READINGS_SCHEMA.fields if f.name != "received_at"])
LANDED_FILE_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields + [T.StructField(CHUNK_COL, T.LongType())])

ROLLUP_COLUMNS = ["bucket", "vehicle_id", "avg_speed", "max_speed",
                  "avg_engine_temp", "min_fuel_pct", "reading_count"]
ROLLUP_SCHEMA = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("avg_engine_temp", T.DoubleType()),
    T.StructField("min_fuel_pct", T.DoubleType()),
    T.StructField("reading_count", T.LongType()),
])
ROLLUP_FILE_SCHEMA = T.StructType(
    ROLLUP_SCHEMA.fields + [T.StructField(CHUNK_COL, T.LongType())])

CHUNK_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

COMPACTION_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("chunk_start", T.TimestampType()),
    T.StructField("compacted_at", T.TimestampType()),
    T.StructField("bytes_before", T.LongType()),
    T.StructField("bytes_after", T.LongType()),
    T.StructField("files", T.ArrayType(T.StringType())),
])

MANAGED_TABLES_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("time_column", T.StringType()),
    T.StructField("chunk_width_s", T.LongType()),
    T.StructField("compress_after_s", T.LongType()),
    T.StructField("drop_after_s", T.LongType()),
    T.StructField("segment_by", T.StringType()),
    T.StructField("order_by", T.StringType()),
    T.StructField("refresh_start_offset_s", T.LongType()),
    T.StructField("refresh_end_offset_s", T.LongType()),
    T.StructField("refresh_schedule_s", T.LongType()),
    T.StructField("root_path", T.StringType()),
])

COMPACTION_INPUTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("chunk_start", T.TimestampType()),
    T.StructField("compacted_at", T.TimestampType()),
])

VEHICLE_REGISTRY_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

DEPOTS_SCHEMA = T.StructType([
    T.StructField("depot_id", T.LongType()),
    T.StructField("depot_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_m", T.DoubleType()),
])


def has_keys(time_col: str = TIME, key_col: str = KEY) -> Column:
    """True for a reading that names both its event time and its vehicle."""
    return F.col(time_col).isNotNull() & F.col(key_col).isNotNull()


def valid_readings(df: DataFrame) -> DataFrame:
    """Readings that can be landed: event time and vehicle both present."""
    return df.where(has_keys())


def quarantined_readings(df: DataFrame) -> DataFrame:
    """Readings that cannot be landed, with every column they arrived with."""
    return df.where(~has_keys())


def conform(df: DataFrame) -> DataFrame:
    """Fix column order and types of one batch; fail the batch on a missing key.

    The check is a filter, which no optimisation removes, so the first task that meets
    a NULL time or vehicle_id raises and the action fails before it commits
    anything, also one that needs no column, such as a count.
    """
    fields = {f.name: f.dataType for f in LANDED_SCHEMA.fields}
    checked = df
    for name in (TIME, KEY):
        refused = F.raise_error(F.lit(f"reading without {name}: batch rejected")).cast("boolean")
        checked = checked.where(F.when(F.col(name).isNull(), refused).otherwise(True))
    return checked.select(*[F.col(name).cast(fields[name]).alias(name) for name in READING_COLUMNS])
