"""Dashboard and trend queries over raw readings and the stored rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import time_range, trailing
from chronolake.operators.latest import latest_per_key
from chronolake.operators.rollup import MINUTE, bucket_agg, rollup

HOUR = 3600


def avg_speed_raw(readings: DataFrame, as_of=None, window=dt.timedelta(hours=1)) -> DataFrame:
    """Average speed per minute and vehicle over the trailing window, from raw.

    The lower bound is on readings, so the oldest bucket is partial; there is
    no upper bound, so future-dated readings count.
    """
    rows = trailing(S.valid_readings(readings), S.TIME, window, as_of)
    return (bucket_agg(rows, MINUTE, [F.avg("speed_kph").alias("avg_speed")])
            .orderBy(F.col("bucket").desc()))


AVG_SPEED_RAW_SQL = """
SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id, avg(speed_kph) AS avg_speed
FROM vehicle_readings
WHERE vehicle_id IS NOT NULL AND time IS NOT NULL
  AND time > TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '1 hour'
GROUP BY 1, 2
ORDER BY bucket DESC
"""


def avg_speed_rollup(stored: DataFrame, as_of=None, window=dt.timedelta(hours=1)) -> DataFrame:
    """The same series read from stored buckets: the filter is on bucket
    starts, so the bucket holding ``as_of - window`` is left out."""
    return (trailing(stored, "bucket", window, as_of)
            .select("bucket", "vehicle_id", "avg_speed")
            .orderBy(F.col("bucket").desc()))


AVG_SPEED_ROLLUP_SQL = """
SELECT bucket, vehicle_id, avg_speed
FROM minute_rollup
WHERE bucket > TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '1 hour'
ORDER BY bucket DESC
"""


def rollup_1min(readings: DataFrame) -> DataFrame:
    """Five-measure one-minute rollup per vehicle over all valid readings."""
    return rollup(readings, MINUTE)


ROLLUP_1MIN_SQL = """
SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id,
       avg(speed_kph) AS avg_speed, max(speed_kph) AS max_speed,
       avg(engine_temp) AS avg_engine_temp, min(fuel_pct) AS min_fuel_pct,
       count(*) AS reading_count
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY 1, 2
"""


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Five-measure one-hour rollup; averages are over readings, not minutes."""
    return rollup(readings, HOUR)


HOURLY_ROLLUP_SQL = ROLLUP_1MIN_SQL.replace("INTERVAL '1 minute'", "INTERVAL '1 hour'")


def speed_series(stored: DataFrame, start, end) -> DataFrame:
    """Average speed per vehicle from stored buckets in [start, end], labelled
    by the vehicle id as text."""
    return (time_range(stored, "bucket", start, end)
            .select(F.col("bucket").alias("time"),
                    F.col("vehicle_id").cast("string").alias("metric"),
                    "avg_speed")
            .orderBy("time"))


SPEED_SERIES_SQL = """
SELECT bucket AS time, CAST(vehicle_id AS VARCHAR) AS metric, avg_speed
FROM minute_rollup
WHERE bucket BETWEEN TIMESTAMPTZ '2026-03-09 23:00:30+00' AND TIMESTAMPTZ '2026-03-10 00:00:30+00'
ORDER BY time
"""


def max_temp_series(stored: DataFrame, start, end) -> DataFrame:
    """Per stored bucket in [start, end], the highest per-vehicle average
    engine temperature (not the hottest single reading)."""
    return (time_range(stored, "bucket", start, end)
            .groupBy(F.col("bucket").alias("time"))
            .agg(F.max("avg_engine_temp").alias("max_engine_temp"))
            .orderBy("time"))


MAX_TEMP_SERIES_SQL = """
SELECT bucket AS time, max(avg_engine_temp) AS max_engine_temp
FROM minute_rollup
WHERE bucket BETWEEN TIMESTAMPTZ '2026-03-09 23:00:30+00' AND TIMESTAMPTZ '2026-03-10 00:00:30+00'
GROUP BY 1
ORDER BY time
"""


def recent_count(readings: DataFrame, as_of=None, window=dt.timedelta(minutes=5)) -> DataFrame:
    """Number of valid readings after ``as_of - window``; one row, 0 if none."""
    rows = trailing(S.valid_readings(readings), S.TIME, window, as_of)
    return rows.agg(F.count(F.lit(1)).alias("count"))


RECENT_COUNT_SQL = """
SELECT count(*) AS count
FROM vehicle_readings
WHERE vehicle_id IS NOT NULL AND time IS NOT NULL
  AND time > TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '5 minutes'
"""


def low_fuel_alert(readings: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Each vehicle's latest reading below the fuel threshold.

    The threshold filter runs before the latest row is picked, with no time
    bound: a vehicle refuelled since stays listed with its last low reading.
    Ties on time go to the lowest fuel level.
    """
    low = S.valid_readings(readings).where(F.col("fuel_pct") < threshold) \
        .select("vehicle_id", "time", "fuel_pct")
    return (latest_per_key(low, ["vehicle_id"], [F.col("time").desc(), F.col("fuel_pct").asc()])
            .orderBy("vehicle_id"))


LOW_FUEL_ALERT_SQL = """
SELECT vehicle_id, time, fuel_pct FROM (
  SELECT vehicle_id, time, fuel_pct,
         row_number() OVER (PARTITION BY vehicle_id ORDER BY time DESC, fuel_pct ASC) AS rn
  FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND fuel_pct < 15
) WHERE rn = 1
ORDER BY vehicle_id
"""
