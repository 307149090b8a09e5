"""Time downsampling: the five-measure rollup per bucket and vehicle.

Every aggregate here is algebraic, so Spark computes partial aggregates
before the shuffle; a vehicle holding a large share of the rows costs one
partial row per task and bucket, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import floor_time

MINUTE = 60


def rollup_aggs() -> list[Column]:
    """avg and max speed, avg engine temperature, min fuel, and a row count
    that includes readings with NULL measures."""
    return [
        F.avg("speed_kph").alias("avg_speed"),
        F.max("speed_kph").alias("max_speed"),
        F.avg("engine_temp").alias("avg_engine_temp"),
        F.min("fuel_pct").alias("min_fuel_pct"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


def bucket_agg(df: DataFrame, width_s, aggs: list[Column], keys: list[str] | None = None,
               time_col: str = S.TIME, bucket_col: str = "bucket") -> DataFrame:
    """Aggregate per fixed-width time bucket and key; empty buckets give no row."""
    keys = [S.KEY] if keys is None else keys
    return (df.groupBy(floor_time(time_col, width_s).alias(bucket_col), *keys)
              .agg(*aggs))


def rollup(df: DataFrame, width_s=MINUTE, time_col: str = S.TIME) -> DataFrame:
    """Rollup of valid readings per bucket and vehicle, in the stored layout."""
    return bucket_agg(S.valid_readings(df), width_s, rollup_aggs(), time_col=time_col) \
        .select(*S.ROLLUP_COLUMNS)
