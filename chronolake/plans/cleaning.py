"""Raw deliveries as one trustworthy row per reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake import schema as S

OLDEST = "INTERVAL 30 DAYS"
SENSOR_RANGES = {"speed_kph": (0, 120), "fuel_pct": (0, 100), "engine_temp": (70, 120)}


def fault() -> Column:
    """Why a delivery can't be used: 'vehicle', 'time' or null."""
    time = F.col(S.TIME)
    wrong_time = time.isNull() | (time > F.col("received_at")) | (time < F.col("received_at") - F.expr(OLDEST))
    return F.when(F.col(S.KEY).isNull(), "vehicle").when(F.coalesce(wrong_time, F.lit(True)), "time")


def unusable(readings: DataFrame) -> DataFrame:
    """Deliveries without a vehicle or a believable time, as received, with their ``reason``."""
    return readings.withColumn("reason", fault()).where("reason is not null")


def clean(readings: DataFrame) -> DataFrame:
    """One row per reading: repeats merged, then impossible values blanked.

    Deliveries are the same reading if time, vehicle and all measures are equal as
    received. ``received_at`` is the first arrival, ``copies`` how many were merged.
    """
    merged = (readings.where(fault().isNull()).groupBy(*S.READING_COLUMNS)
              .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")))
    in_range = {c: F.when(F.col(c).between(*ends), F.col(c)).alias(c) for c, ends in SENSOR_RANGES.items()}
    latitude, longitude = F.col("latitude"), F.col("longitude")
    placed = latitude.between(-90, 90) & longitude.between(-180, 180) & ((latitude != 0) | (longitude != 0))
    return merged.select(S.TIME, S.KEY, *in_range.values(), F.when(placed, latitude).alias("latitude"),
                         F.when(placed, longitude).alias("longitude"), "received_at", "copies")


CLEAN_READINGS_SQL = """
WITH ok AS (
  SELECT time, vehicle_id, speed_kph, fuel_pct, engine_temp, latitude, longitude,
         min(received_at) AS received_at, count(*) AS copies
  FROM vehicle_readings
  WHERE vehicle_id IS NOT NULL AND time <= received_at AND time >= received_at - INTERVAL '720 hours'
  GROUP BY ALL
)
SELECT time, vehicle_id, CASE WHEN speed_kph BETWEEN 0 AND 120 THEN speed_kph END AS speed_kph,
       CASE WHEN fuel_pct BETWEEN 0 AND 100 THEN fuel_pct END AS fuel_pct,
       CASE WHEN engine_temp BETWEEN 70 AND 120 THEN engine_temp END AS engine_temp,
       CASE WHEN placed THEN latitude END AS latitude, CASE WHEN placed THEN longitude END AS longitude,
       received_at, copies
FROM (SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                AND NOT (latitude = 0 AND longitude = 0) AS placed FROM ok)
"""
