"""Fleet analytics over raw readings: layout checks, summaries, data quality,
latest values and approximate statistics.

Distinct counts are computed in two aggregation steps (per key and vehicle,
then per key), so partial aggregation applies at both and no distinct set of
a hot group is ever held in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.functions.time import (floor_time, seconds_between, to_micros, ts_lit, utc_date,
                                       width_micros)
from chronolake.operators.latest import latest_per_key
from chronolake.sources.chunked import chunk_folders, read_chunked
from chronolake.sources.settings import open_table

MINUTE, HOUR = 60, 3600

# Normal sensor ranges: (lowest, highest), both inclusive.
SPEED_RANGE = (0.0, 120.0)
FUEL_RANGE = (0.0, 100.0)
TEMP_RANGE = (70.0, 120.0)


def _outside(col: str, bounds: tuple[float, float]):
    return F.col(col).isNotNull() & ((F.col(col) < bounds[0]) | (F.col(col) > bounds[1]))


def _has_position():
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def rows_per_chunk(readings: DataFrame, width_s: int = HOUR) -> DataFrame:
    """Rows and distinct vehicles per chunk of event time."""
    per_vehicle = (S.valid_readings(readings)
                   .groupBy(floor_time(S.TIME, width_s).alias("chunk_start"), S.KEY)
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_vehicle.groupBy("chunk_start").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("vehicle_count"))


ROWS_PER_CHUNK_SQL = """
SELECT time_bucket(INTERVAL '1 hour', time) AS chunk_start, count(*) AS row_count,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY 1
"""


def daily_vehicle_summary(readings: DataFrame) -> DataFrame:
    """Per UTC day and vehicle: readings, first/last time, speed, hottest
    engine and lowest fuel."""
    return (S.valid_readings(readings)
            .groupBy(utc_date(S.TIME).alias("day"), S.KEY)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min(S.TIME).alias("first_time"), F.max(S.TIME).alias("last_time"),
                 F.avg("speed_kph").alias("avg_speed"), F.max("speed_kph").alias("max_speed"),
                 F.max("engine_temp").alias("max_engine_temp"),
                 F.min("fuel_pct").alias("min_fuel_pct")))


DAILY_VEHICLE_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, vehicle_id, count(*) AS readings,
       min(time) AS first_time, max(time) AS last_time,
       avg(speed_kph) AS avg_speed, max(speed_kph) AS max_speed,
       max(engine_temp) AS max_engine_temp, min(fuel_pct) AS min_fuel_pct
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY 1, 2
"""


def fleet_minute_activity(readings: DataFrame) -> DataFrame:
    """Per minute: vehicles reporting, readings, and readings with a speed."""
    per_vehicle = (S.valid_readings(readings)
                   .groupBy(floor_time(S.TIME, MINUTE).alias("bucket"), S.KEY)
                   .agg(F.count(F.lit(1)).alias("n"), F.count("speed_kph").alias("n_speed")))
    return per_vehicle.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("active_vehicles"), F.sum("n").alias("readings"),
        F.sum("n_speed").alias("readings_with_speed"))


FLEET_MINUTE_ACTIVITY_SQL = """
SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, count(DISTINCT vehicle_id) AS active_vehicles,
       count(*) AS readings, count(speed_kph) AS readings_with_speed
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY 1
"""


def hottest_reading_per_minute(readings: DataFrame, start, end) -> DataFrame:
    """Per minute in (start, end]: the hottest single engine reading."""
    rows = S.valid_readings(readings).where(
        (F.col(S.TIME) > ts_lit(start)) & (F.col(S.TIME) <= ts_lit(end)))
    return rows.groupBy(floor_time(S.TIME, MINUTE).alias("bucket")).agg(
        F.max("engine_temp").alias("max_engine_temp"), F.count(F.lit(1)).alias("readings"))


HOTTEST_READING_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, max(engine_temp) AS max_engine_temp,
       count(*) AS readings
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
  AND time > TIMESTAMPTZ '2026-03-09 23:00:30+00' AND time <= TIMESTAMPTZ '2026-03-10 00:00:30+00'
GROUP BY 1
"""


def position_grid_density(readings: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Readings and vehicles per hour and position cell of ``cell_deg`` degrees."""
    scale = round(1 / cell_deg)
    per_vehicle = (S.valid_readings(readings).where(_has_position())
                   .groupBy(floor_time(S.TIME, HOUR).alias("hour"),
                            F.floor(F.col("latitude") * scale).cast("long").alias("lat_cell"),
                            F.floor(F.col("longitude") * scale).cast("long").alias("lon_cell"),
                            S.KEY)
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_vehicle.groupBy("hour", "lat_cell", "lon_cell").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("vehicles"))


POSITION_GRID_DENSITY_SQL = """
SELECT time_bucket(INTERVAL '1 hour', time) AS hour,
       CAST(floor(latitude * 100) AS BIGINT) AS lat_cell,
       CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2, 3
"""


def quality_by_chunk(readings: DataFrame, width_s: int = HOUR) -> DataFrame:
    """Per chunk of event time: rows, missing vehicle and measures, and rows
    with any value outside its normal range."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    out_of_range = (_outside("speed_kph", SPEED_RANGE) | _outside("fuel_pct", FUEL_RANGE)
                    | _outside("engine_temp", TEMP_RANGE))
    return (readings.where(F.col(S.TIME).isNotNull())
            .groupBy(floor_time(S.TIME, width_s).alias("chunk_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 n(F.col(S.KEY).isNull()).alias("null_vehicle"),
                 n(F.col("speed_kph").isNull()).alias("null_speed"),
                 n(F.col("fuel_pct").isNull()).alias("null_fuel"),
                 n(F.col("engine_temp").isNull()).alias("null_temp"),
                 n(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("null_position"),
                 n(out_of_range).alias("out_of_range")))


QUALITY_BY_CHUNK_SQL = """
SELECT time_bucket(INTERVAL '1 hour', time) AS chunk_start, count(*) AS rows,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS null_vehicle,
       count(*) FILTER (WHERE speed_kph IS NULL) AS null_speed,
       count(*) FILTER (WHERE fuel_pct IS NULL) AS null_fuel,
       count(*) FILTER (WHERE engine_temp IS NULL) AS null_temp,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_position,
       count(*) FILTER (WHERE speed_kph < 0 OR speed_kph > 120 OR fuel_pct < 0 OR fuel_pct > 100
                        OR engine_temp < 70 OR engine_temp > 120) AS out_of_range
FROM vehicle_readings
WHERE time IS NOT NULL
GROUP BY 1
"""


def out_of_range_readings(readings: DataFrame, as_of, max_age=dt.timedelta(days=30)) -> DataFrame:
    """Readings that break a plausibility rule, with the first rule broken:
    time (too old or after arrival), speed, fuel, temp, position."""
    oldest = ts_lit(to_micros(as_of) - width_micros(max_age))
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_position = (((lat == 0) & (lon == 0))
                    | (lat.isNotNull() & ((lat < -90) | (lat > 90)))
                    | (lon.isNotNull() & ((lon < -180) | (lon > 180))))
    reason = (F.when((F.col(S.TIME) < oldest) | (F.col(S.TIME) > F.col("received_at")), "time")
              .when(_outside("speed_kph", SPEED_RANGE), "speed")
              .when(_outside("fuel_pct", FUEL_RANGE), "fuel")
              .when(_outside("engine_temp", TEMP_RANGE), "temp")
              .when(F.coalesce(bad_position, F.lit(False)), "position"))
    return (S.valid_readings(readings)
            .select(*S.READING_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


OUT_OF_RANGE_SCHEMA = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in S.LANDED_SCHEMA.fields] + ["reason string"])


OUT_OF_RANGE_READINGS_SQL = """
SELECT * FROM (
  SELECT time, vehicle_id, speed_kph, fuel_pct, engine_temp, latitude, longitude,
    CASE
      WHEN time < TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '30 days' OR time > received_at THEN 'time'
      WHEN speed_kph < 0 OR speed_kph > 120 THEN 'speed'
      WHEN fuel_pct < 0 OR fuel_pct > 100 THEN 'fuel'
      WHEN engine_temp < 70 OR engine_temp > 120 THEN 'temp'
      WHEN (latitude = 0 AND longitude = 0) OR latitude < -90 OR latitude > 90
           OR longitude < -180 OR longitude > 180 THEN 'position'
    END AS reason
  FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
) WHERE reason IS NOT NULL
"""


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Readings that occur more than once (NULL equal to NULL), with copies
    and distinct arrival times."""
    ident = [S.KEY, S.TIME, *S.MEASURES]
    per_arrival = (S.valid_readings(readings)
                   .groupBy(*ident, "received_at").agg(F.count(F.lit(1)).alias("n")))
    return (per_arrival.groupBy(*ident)
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("arrivals"))
            .where(F.col("copies") > 1))


DUPLICATE_READINGS_REPORT_SQL = """
SELECT vehicle_id, time, speed_kph, fuel_pct, engine_temp, latitude, longitude,
       count(*) AS copies, count(DISTINCT received_at) AS arrivals
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY vehicle_id, time, speed_kph, fuel_pct, engine_temp, latitude, longitude
HAVING count(*) > 1
"""


def arrival_lag_stats(readings: DataFrame, late_after_s: float = 60) -> DataFrame:
    """Per hour of arrival: rows received, rows with an event time, rows
    arriving more than ``late_after_s`` late, and the worst lag in seconds."""
    lag = seconds_between("received_at", S.TIME)
    return (readings.groupBy(floor_time("received_at", HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count(S.TIME).alias("timed"),
                 F.sum(F.when(lag > late_after_s, 1).otherwise(0)).cast("long").alias("late"),
                 F.max(lag).alias("max_lag_seconds")))


ARRIVAL_LAG_STATS_SQL = """
SELECT time_bucket(INTERVAL '1 hour', received_at) AS hour, count(*) AS received,
       count(time) AS timed,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(time) > 60000000) AS late,
       max((epoch_us(received_at) - epoch_us(time)) / 1e6) AS max_lag_seconds
FROM vehicle_readings
GROUP BY 1
"""


def approx_speed_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile speed per hour and vehicle, from
    mergeable quantile sketches (rank error about n / accuracy)."""
    rows = S.valid_readings(readings).where(F.col("speed_kph").isNotNull())
    q = F.percentile_approx("speed_kph", [0.5, 0.95], accuracy)
    return (rows.groupBy(floor_time(S.TIME, HOUR).alias("hour"), S.KEY)
            .agg(F.count(F.lit(1)).alias("speed_readings"), q.alias("_q"))
            .select("hour", S.KEY, "speed_readings",
                    F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p95_speed")))


def approx_distinct_vehicles(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact readings and a HyperLogLog estimate of distinct vehicles."""
    return (S.valid_readings(readings)
            .groupBy(floor_time(S.TIME, HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct(S.KEY, rsd).alias("approx_vehicles")))


def latest_reading(readings: DataFrame) -> DataFrame:
    """Each vehicle's latest reading, ignoring readings stamped after their
    arrival; ties go to the latest arrival, then the lowest measures."""
    rows = S.valid_readings(readings).where(F.col(S.TIME) <= F.col("received_at"))
    order = [F.col(S.TIME).desc(), F.col("received_at").desc()] + \
            [F.col(c).asc_nulls_last() for c in S.MEASURES]
    return latest_per_key(rows, [S.KEY], order).select(S.KEY, S.TIME, *S.MEASURES)


def latest_stored(spark: SparkSession, table_path: str, vehicles: DataFrame) -> tuple[DataFrame, list[int]]:
    """The latest reading of each given vehicle, and the chunks that had to be read for it.

    The table keeps arrival times. Chunks are searched from the newest back, ever
    more at a time, for vehicles not found yet, so an active fleet costs a few
    chunks however long its history is. A vehicle that never reported costs them all.
    """
    table_path, _ = open_table(spark, table_path)
    schema = T.StructType([*S.READINGS_SCHEMA.fields, T.StructField(S.CHUNK_COL, T.LongType())])
    left, read, step = chunk_folders(spark, table_path), [], 1
    missing = vehicles.select(S.KEY).where(F.col(S.KEY).isNotNull()).distinct().checkpoint(eager=True)
    found = latest_reading(spark.createDataFrame([], schema))
    while left and not missing.isEmpty():
        now, left = left[:step], left[step:]
        rows = read_chunked(spark, table_path, schema).where(F.col(S.CHUNK_COL).isin(now))
        latest = latest_reading(rows.join(missing, S.KEY, "left_semi")).checkpoint(eager=True)
        found = found.unionByName(latest)
        missing = missing.join(latest, S.KEY, "left_anti").checkpoint(eager=True)
        read, step = read + now, 2 * step
    return found, read


LATEST_READING_SQL = """
SELECT vehicle_id, time, speed_kph, fuel_pct, engine_temp, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY time DESC, received_at DESC,
      speed_kph ASC NULLS LAST, fuel_pct ASC NULLS LAST, engine_temp ASC NULLS LAST,
      latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND time <= received_at
) WHERE rn = 1
"""

LAST_KNOWN_READINGS_SQL = f"""
SELECT * FROM ({LATEST_READING_SQL}) WHERE vehicle_id IN (SELECT vehicle_id FROM vehicle_registry)
"""


def latest_position(readings: DataFrame) -> DataFrame:
    """Each vehicle's last known position, skipping readings without a fix."""
    rows = (S.valid_readings(readings)
            .where((F.col(S.TIME) <= F.col("received_at")) & _has_position()))
    order = [F.col(S.TIME).desc(), F.col("received_at").desc(),
             F.col("latitude").asc(), F.col("longitude").asc()]
    return latest_per_key(rows, [S.KEY], order).select(S.KEY, S.TIME, "latitude", "longitude")


LATEST_POSITION_SQL = """
SELECT vehicle_id, time, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id
      ORDER BY time DESC, received_at DESC, latitude ASC, longitude ASC) AS rn
  FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND time <= received_at
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
) WHERE rn = 1
"""


def late_rows_missed(readings: DataFrame, reach=dt.timedelta(minutes=10)) -> DataFrame:
    """Readings a rollup refreshed every minute over the last ``reach`` never
    absorbed: they arrived after their bucket left the refresh window."""
    bucket = floor_time(S.TIME, MINUTE)
    rows = (S.valid_readings(readings).withColumn("bucket", bucket)
            .where(F.unix_micros("received_at") > F.unix_micros("bucket") + F.lit(width_micros(reach))))
    return rows.groupBy("bucket", S.KEY).agg(
        F.count(F.lit(1)).alias("missed_rows"), F.max("received_at").alias("last_received_at"))


LATE_ROWS_MISSED_SQL = """
SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id, count(*) AS missed_rows,
       max(received_at) AS last_received_at
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
  AND received_at > time_bucket(INTERVAL '1 minute', time) + INTERVAL '10 minutes'
GROUP BY 1, 2
"""


def rollup_freshness(readings: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    """How far each vehicle's newest stored bucket trails its newest raw reading."""
    raw = (S.valid_readings(readings).where(F.col(S.TIME) <= ts_lit(as_of))
           .groupBy(S.KEY).agg(F.max(S.TIME).alias("latest_raw_time")))
    rolled = stored.groupBy(S.KEY).agg(F.max("bucket").alias("latest_bucket"))
    lag = seconds_between(floor_time("latest_raw_time", MINUTE), "latest_bucket")
    return (raw.join(rolled, S.KEY, "left")
            .select(S.KEY, "latest_raw_time", "latest_bucket", lag.alias("lag_seconds")))


ROLLUP_FRESHNESS_SQL = """
WITH raw AS (
  SELECT vehicle_id, max(time) AS latest_raw_time FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND time <= TIMESTAMPTZ '2026-03-10 00:00:30+00'
  GROUP BY 1
), r AS (SELECT vehicle_id, max(bucket) AS latest_bucket FROM minute_rollup GROUP BY 1)
SELECT raw.vehicle_id, latest_raw_time, latest_bucket,
  (epoch_us(time_bucket(INTERVAL '1 minute', latest_raw_time)) - epoch_us(latest_bucket)) / 1e6 AS lag_seconds
FROM raw LEFT JOIN r USING (vehicle_id)
"""


def engine_temp_anomaly(readings: DataFrame, as_of, z_limit: float = 4.0,
                        min_baseline: int = 30) -> DataFrame:
    """Last-hour engine temperatures more than ``z_limit`` population standard
    deviations from the vehicle's own baseline of the week before."""
    a = to_micros(as_of)
    hour, week = 3_600_000_000, 7 * 86_400_000_000
    rows = S.valid_readings(readings).where(F.col("engine_temp").isNotNull())
    base = (rows.where((F.col(S.TIME) >= ts_lit(a - week)) & (F.col(S.TIME) < ts_lit(a - hour)))
            .groupBy(S.KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("engine_temp").alias("m"),
                 F.stddev_pop("engine_temp").alias("s"))
            .where((F.col("n") >= min_baseline) & (F.col("s") > 0)))
    scored = rows.where((F.col(S.TIME) >= ts_lit(a - hour)) & (F.col(S.TIME) <= ts_lit(a)))
    z = (F.col("engine_temp") - F.col("m")) / F.col("s")
    return (scored.join(base, S.KEY, "inner")
            .select(S.KEY, S.TIME, "engine_temp", z.alias("z"))
            .where(F.abs(F.col("z")) > z_limit))


ENGINE_TEMP_ANOMALY_SQL = """
WITH rows AS (
  SELECT * FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND engine_temp IS NOT NULL
), base AS (
  SELECT vehicle_id, count(*) AS n, avg(engine_temp) AS m, stddev_pop(engine_temp) AS s
  FROM rows
  WHERE time >= TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '7 days'
    AND time < TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '1 hour'
  GROUP BY 1
)
SELECT vehicle_id, time, engine_temp, (engine_temp - m) / s AS z
FROM rows JOIN base USING (vehicle_id)
WHERE n >= 30 AND s > 0
  AND time >= TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '1 hour'
  AND time <= TIMESTAMPTZ '2026-03-10 00:00:30+00'
  AND abs((engine_temp - m) / s) > 4
"""


def vehicle_utilization(readings: DataFrame, moving_kph: float = 2.0) -> DataFrame:
    """Per UTC day and vehicle: minutes with any reading, minutes with a
    moving reading (speed above ``moving_kph``) and their ratio."""
    per_minute = (S.valid_readings(readings)
                  .groupBy(utc_date(S.TIME).alias("day"), S.KEY,
                           floor_time(S.TIME, MINUTE).alias("minute"))
                  .agg(F.max(F.when(F.col("speed_kph") > moving_kph, 1).otherwise(0)).alias("moving")))
    return (per_minute.groupBy("day", S.KEY)
            .agg(F.count(F.lit(1)).alias("active_minutes"),
                 F.sum("moving").cast("long").alias("moving_minutes"))
            .withColumn("moving_share", F.col("moving_minutes") / F.col("active_minutes")))


VEHICLE_UTILIZATION_SQL = """
WITH m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, vehicle_id,
         time_bucket(INTERVAL '1 minute', time) AS minute,
         max(CASE WHEN speed_kph > 2 THEN 1 ELSE 0 END) AS moving
  FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT day, vehicle_id, count(*) AS active_minutes, sum(moving)::BIGINT AS moving_minutes,
       sum(moving) / count(*) AS moving_share
FROM m GROUP BY 1, 2
"""
