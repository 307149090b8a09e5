"""Queries over each vehicle's readings in time order: gaps, trips, moving
averages, gap filling, distance, refuels and fuel forecasts.

All of them go through ``chronolake.operators.sequence`` so that the window
work is partitioned by (vehicle, time slice) rather than by vehicle alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.measures import haversine_km
from chronolake.functions.time import (MICROS, epoch_seconds, floor_micros, floor_time,
                                       seconds_between, to_micros, ts_lit, utc_date)
from chronolake.operators.sequence import (DEFAULT_SLICE_S, SLICE, consecutive_pairs,
                                           earliest_value, latest_value, session_partials,
                                           trailing_mean)

MINUTE = 60
GAP_S = 300.0


def reporting_gaps(readings: DataFrame, min_gap_s: float = GAP_S,
                   slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Stretches longer than ``min_gap_s`` between consecutive distinct
    reading times of a vehicle."""
    times = S.valid_readings(readings).select(S.KEY, S.TIME).distinct()
    pairs = consecutive_pairs(times, [S.KEY], [S.TIME], [], S.TIME, slice_s)
    gap = seconds_between(S.TIME, f"prev_{S.TIME}")
    return (pairs.select(S.KEY, F.col(f"prev_{S.TIME}").alias("gap_start"),
                         F.col(S.TIME).alias("gap_end"), gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") > min_gap_s))


REPORTING_GAPS_SQL = """
SELECT vehicle_id, gap_start, gap_end, gap_seconds FROM (
  SELECT vehicle_id, lag(time) OVER (PARTITION BY vehicle_id ORDER BY time) AS gap_start,
         time AS gap_end,
         (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY vehicle_id ORDER BY time))) / 1e6
           AS gap_seconds
  FROM (SELECT DISTINCT vehicle_id, time FROM vehicle_readings
        WHERE time IS NOT NULL AND vehicle_id IS NOT NULL)
) WHERE gap_seconds > 300
"""


def trip_sessions(readings: DataFrame, gap_s: float = GAP_S,
                  slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Trips: runs of a vehicle's readings with no silence over ``gap_s``.

    Rows are first summarised per (vehicle, slice, trip) next to the window
    that found the trip, then the partial summaries are merged per trip.
    """
    rows = S.valid_readings(readings).select(S.KEY, S.TIME, "speed_kph", "fuel_pct")
    t, fuel = F.col(S.TIME), F.col("fuel_pct")
    pieces = session_partials(rows, S.KEY, S.TIME, gap_s, [
        F.count(F.lit(1)).alias("n"), F.max("speed_kph").alias("vmax"),
        F.count("fuel_pct").alias("nf"),
        earliest_value(t, fuel).alias("f0"), latest_value(t, fuel).alias("f1")], slice_s,
        "trip_start")
    return (pieces.groupBy(S.KEY, "trip_start")
            .agg(F.max("_max").alias("trip_end"), F.sum("n").alias("readings"),
                 F.max("vmax").alias("max_speed"), F.sum("nf").alias("_fuel_rows"),
                 F.min("f0").alias("f0"), F.max("f1").alias("f1"))
            .select(S.KEY, "trip_start", "trip_end", "readings", "max_speed",
                    F.when(F.col("_fuel_rows") >= 2, F.col("f1.nv") - F.col("f0.nv"))
                    .alias("fuel_used")))


TRIP_SESSIONS_SQL = """
WITH r AS (
  SELECT vehicle_id, time, speed_kph, fuel_pct FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL
                   OR epoch_us(time) - epoch_us(lag(time) OVER w) > 300000000 THEN 1 ELSE 0 END AS b
  FROM r WINDOW w AS (PARTITION BY vehicle_id ORDER BY time)
), numbered AS (
  SELECT *, sum(b) OVER (PARTITION BY vehicle_id ORDER BY time
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
  FROM flagged
)
SELECT vehicle_id, min(time) AS trip_start, max(time) AS trip_end, count(*) AS readings,
       max(speed_kph) AS max_speed,
       CASE WHEN count(fuel_pct) >= 2 THEN
         arg_min(fuel_pct, (epoch_us(time), -fuel_pct)) FILTER (WHERE fuel_pct IS NOT NULL)
         - arg_max(fuel_pct, (epoch_us(time), -fuel_pct)) FILTER (WHERE fuel_pct IS NOT NULL)
       END AS fuel_used
FROM numbered
GROUP BY vehicle_id, trip
"""


def speed_moving_average(readings: DataFrame, width_s: float = GAP_S,
                         slice_s: int = 900) -> DataFrame:
    """For every reading with a speed: the mean speed of the vehicle over the
    trailing ``width_s`` seconds, the reading and its equal-time peers included."""
    rows = (S.valid_readings(readings).where(F.col("speed_kph").isNotNull())
            .select(S.KEY, S.TIME, "speed_kph"))
    return trailing_mean(rows, S.KEY, S.TIME, "speed_kph", width_s, "avg_speed_5min", slice_s)


SPEED_MOVING_AVERAGE_SQL = """
SELECT vehicle_id, time, speed_kph,
       avg(speed_kph) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(time)
                            RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS avg_speed_5min
FROM vehicle_readings
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND speed_kph IS NOT NULL
"""


def gapfill_speed_series(readings: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """One row per vehicle and minute of the last ``minutes`` whole minutes:
    the minute's average speed and that value carried forward through
    minutes without one. Only vehicles seen in the range get a series, and
    readings before the range never fill."""
    last = floor_micros(as_of, MINUTE) - MINUTE * MICROS
    first = last - (minutes - 1) * MINUTE * MICROS
    rows = S.valid_readings(readings).where(
        (F.col(S.TIME) >= ts_lit(first)) & (F.col(S.TIME) < ts_lit(last + MINUTE * MICROS)))
    per_minute = (rows.groupBy(floor_time(S.TIME, MINUTE).alias("bucket"), S.KEY)
                  .agg(F.avg("speed_kph").alias("avg_speed")))
    grid = (per_minute.select(S.KEY).distinct()
            .select(S.KEY, F.explode(F.sequence(ts_lit(first), ts_lit(last),
                                                F.expr("INTERVAL 1 MINUTE"))).alias("bucket")))
    w = (Window.partitionBy(S.KEY).orderBy("bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (grid.join(per_minute, ["bucket", S.KEY], "left")
            .withColumn("filled_speed", F.last("avg_speed", True).over(w))
            .select("bucket", S.KEY, "avg_speed", "filled_speed"))


GAPFILL_SPEED_SERIES_SQL = """
WITH m AS (
  SELECT time_bucket(INTERVAL '1 minute', time) AS bucket, vehicle_id, avg(speed_kph) AS avg_speed
  FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
    AND time >= TIMESTAMPTZ '2026-03-09 23:00:00+00' AND time < TIMESTAMPTZ '2026-03-10 00:00:00+00'
  GROUP BY 1, 2
), grid AS (
  SELECT v.vehicle_id, g.bucket
  FROM (SELECT DISTINCT vehicle_id FROM m) v,
       (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-09 23:00:00+00',
                                      TIMESTAMPTZ '2026-03-09 23:59:00+00',
                                      INTERVAL '1 minute')) AS bucket) g
)
SELECT grid.bucket, grid.vehicle_id, m.avg_speed,
       last_value(m.avg_speed IGNORE NULLS) OVER (PARTITION BY grid.vehicle_id ORDER BY grid.bucket
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_speed
FROM grid LEFT JOIN m USING (vehicle_id, bucket)
"""


def _positions(readings: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (S.valid_readings(readings)
            .where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
            .select(S.KEY, S.TIME, "latitude", "longitude").distinct())


def distance_per_vehicle_day(readings: DataFrame, max_step_s: float = GAP_S,
                             slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Great-circle distance per vehicle and UTC day, summed over consecutive
    positions at most ``max_step_s`` apart; a step counts on its later day."""
    pairs = consecutive_pairs(_positions(readings), [S.KEY], [S.TIME, "latitude", "longitude"],
                              [], S.TIME, slice_s)
    step = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                        F.col("latitude"), F.col("longitude"))
    return (pairs.where(seconds_between(S.TIME, f"prev_{S.TIME}") <= max_step_s)
            .groupBy(utc_date(S.TIME).alias("day"), S.KEY)
            .agg(F.sum(step).alias("distance_km"), F.count(F.lit(1)).alias("segments")))


DISTANCE_PER_VEHICLE_DAY_SQL = """
WITH p AS (
  SELECT DISTINCT vehicle_id, time, latitude, longitude FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), s AS (
  SELECT vehicle_id, time, latitude, longitude,
         lag(time) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM p WINDOW w AS (PARTITION BY vehicle_id ORDER BY time, latitude, longitude)
)
SELECT CAST(timezone('UTC', time) AS DATE) AS day, vehicle_id,
       sum(2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(latitude) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude))
             * pow(sin((radians(longitude) - radians(plon)) / 2), 2))))) AS distance_km,
       count(*) AS segments
FROM s
WHERE pt IS NOT NULL AND epoch_us(time) - epoch_us(pt) <= 300000000
GROUP BY 1, 2
"""


def refuel_events(readings: DataFrame, min_rise: float = 5.0,
                  slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Consecutive plausible fuel readings of a vehicle where the level rises
    by at least ``min_rise`` points, whatever the time between them."""
    fuel = (S.valid_readings(readings)
            .where(F.col("fuel_pct").between(0.0, 100.0))
            .select(S.KEY, S.TIME, "fuel_pct").distinct())
    pairs = consecutive_pairs(fuel, [S.KEY], [S.TIME, "fuel_pct"], [], S.TIME, slice_s)
    return (pairs.where(F.col("fuel_pct") - F.col("prev_fuel_pct") >= min_rise)
            .select(S.KEY, S.TIME, F.col("prev_fuel_pct").alias("fuel_before"),
                    F.col("fuel_pct").alias("fuel_after")))


REFUEL_EVENTS_SQL = """
WITH f AS (
  SELECT DISTINCT vehicle_id, time, fuel_pct FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND fuel_pct BETWEEN 0 AND 100
), s AS (
  SELECT vehicle_id, time, fuel_pct,
         lag(fuel_pct) OVER (PARTITION BY vehicle_id ORDER BY time, fuel_pct) AS prev
  FROM f
)
SELECT vehicle_id, time, prev AS fuel_before, fuel_pct AS fuel_after
FROM s WHERE fuel_pct - prev >= 5
"""


def fuel_empty_forecast(readings: DataFrame, as_of, lookback=dt.timedelta(days=7),
                        gap_s: float = GAP_S, min_points: int = 10,
                        slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Hours until empty per vehicle, from a least-squares line through the
    fuel readings of its latest trip in the look-back window.

    Regression sums are aggregated per trip (mergeable, no per-vehicle task);
    the latest trip is then picked from the small per-trip table. Time is
    measured from the trip start to keep the fit well conditioned.
    """
    a = to_micros(as_of)
    lb = int(lookback.total_seconds() * MICROS)
    rows = (S.valid_readings(readings)
            .where((F.col(S.TIME) >= ts_lit(a - lb)) & (F.col(S.TIME) <= ts_lit(a)))
            .select(S.KEY, S.TIME, "fuel_pct"))
    point = F.col("fuel_pct").between(0.0, 100.0)
    # x: seconds since the start of the row's slice; shifted to the trip start below
    x = F.when(point, seconds_between(S.TIME, F.timestamp_seconds(
        F.floor(F.unix_seconds(S.TIME) / slice_s) * slice_s)))
    y = F.when(point, F.col("fuel_pct"))
    # centred moments per piece (numerically stable built-ins), merged per trip below
    pieces = session_partials(rows, S.KEY, S.TIME, gap_s, [
        F.count(y).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        (F.var_pop(x) * F.count(y)).alias("m2x"), (F.covar_pop(x, y) * F.count(y)).alias("cxy"),
        F.min(F.when(point, F.col(S.TIME))).alias("p0"),
        F.max(F.when(point, F.col(S.TIME))).alias("p1")], slice_s, "trip_start")
    trip = Window.partitionBy(S.KEY, "trip_start")
    mx = F.col("mx") + seconds_between(SLICE, "trip_start")
    n = F.col("n").cast("double")
    trips = (pieces.where(F.col("n") > 0)
             .withColumn("mx", mx)
             .withColumn("tmx", F.sum(n * F.col("mx")).over(trip) / F.sum(n).over(trip))
             .withColumn("tmy", F.sum(n * F.col("my")).over(trip) / F.sum(n).over(trip))
             .groupBy(S.KEY, "trip_start", "tmx", "tmy")
             .agg(F.sum("n").alias("points"),
                  F.sum(F.col("m2x") + n * (F.col("mx") - F.col("tmx")) ** 2).alias("M2x"),
                  F.sum(F.col("cxy") + n * (F.col("mx") - F.col("tmx")) * (F.col("my") - F.col("tmy")))
                  .alias("Cxy"),
                  F.min("p0").alias("_t0"), F.max("p1").alias("_t1")))
    ends = pieces.groupBy(S.KEY, "trip_start").agg(F.max("_max").alias("trip_end"))
    latest = Window.partitionBy(S.KEY).orderBy(F.col("trip_start").desc())
    b = F.col("Cxy") / F.col("M2x")
    fit_at_end = F.col("tmy") + F.col("b") * (seconds_between("trip_end", "trip_start") - F.col("tmx"))
    return (ends.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .join(trips, [S.KEY, "trip_start"], "inner")
            .where((F.col("points") >= min_points) & (F.col("_t0") < F.col("_t1")))
            .withColumn("b", b)
            .where(F.col("b") < 0)
            .select(S.KEY, "trip_start", "points",
                    (F.col("b") * 3600).alias("slope_pct_per_hour"),
                    (-fit_at_end / F.col("b") / 3600).alias("hours_to_empty")))


FUEL_EMPTY_FORECAST_SQL = """
WITH r AS (
  SELECT vehicle_id, time, fuel_pct FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
    AND time >= TIMESTAMPTZ '2026-03-10 00:00:30+00' - INTERVAL '7 days'
    AND time <= TIMESTAMPTZ '2026-03-10 00:00:30+00'
), flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL
                   OR epoch_us(time) - epoch_us(lag(time) OVER w) > 300000000 THEN 1 ELSE 0 END AS b
  FROM r WINDOW w AS (PARTITION BY vehicle_id ORDER BY time)
), numbered AS (
  SELECT *, sum(b) OVER (PARTITION BY vehicle_id ORDER BY time
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
  FROM flagged
), last_trip AS (
  SELECT *, (epoch_us(time) - epoch_us(min(time) OVER (PARTITION BY vehicle_id))) / 1e6 AS x
  FROM numbered n
  WHERE trip = (SELECT max(trip) FROM numbered m WHERE m.vehicle_id = n.vehicle_id)
), fit AS (
  SELECT vehicle_id, min(time) AS trip_start, max(x) AS x_end,
         count(*) FILTER (WHERE fuel_pct BETWEEN 0 AND 100) AS points,
         count(DISTINCT time) FILTER (WHERE fuel_pct BETWEEN 0 AND 100) AS times,
         regr_slope(fuel_pct, x) FILTER (WHERE fuel_pct BETWEEN 0 AND 100) AS b,
         regr_intercept(fuel_pct, x) FILTER (WHERE fuel_pct BETWEEN 0 AND 100) AS a
  FROM last_trip GROUP BY vehicle_id
)
SELECT vehicle_id, trip_start, points, 3600 * b AS slope_pct_per_hour,
       -(a + b * x_end) / b / 3600 AS hours_to_empty
FROM fit WHERE points >= 10 AND times >= 2 AND b < 0
"""

__all__ = ["reporting_gaps", "trip_sessions", "speed_moving_average", "gapfill_speed_series",
           "distance_per_vehicle_day", "refuel_events", "fuel_empty_forecast", "SLICE",
           "epoch_seconds"]
