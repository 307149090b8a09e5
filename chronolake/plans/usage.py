"""How vehicles are used: depot visits, fuel economy, idling, exact speed
percentiles, and which device sent each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.measures import EARTH_RADIUS_KM, haversine_km
from chronolake.functions.time import MICROS, floor_time, seconds_between, utc_date
from chronolake.operators.sequence import DEFAULT_SLICE_S, consecutive_pairs, session_partials

MAX_STEP_S = 300.0
CELL_DEGREES = 0.05
NORMAL_TEMP = (70.0, 120.0)


def attribute_devices(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every valid reading with the device fitted in its vehicle at that time.

    Of several fittings that apply, the latest counts, then the greatest
    device id; without one ``device_id`` is NULL. The fittings of a vehicle are
    joined as one list, so overlapping or repeated ones never multiply readings.
    """
    fittings = registry.groupBy(S.KEY).agg(
        F.collect_set(F.struct("valid_from", "device_id", "valid_to")).alias("_fittings"))
    applying = F.filter("_fittings", lambda f: (f["valid_from"] <= F.col(S.TIME))
                        & (f["valid_to"].isNull() | (F.col(S.TIME) < f["valid_to"])))
    return (S.valid_readings(readings).select(*S.READING_COLUMNS).join(fittings, S.KEY, "left")
            .select(*S.READING_COLUMNS, F.array_max(applying)["device_id"].alias("device_id")))


ATTRIBUTE_DEVICES_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS n, * FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
), d AS (
  SELECT r.n, g.device_id,
         row_number() OVER (PARTITION BY r.n ORDER BY g.valid_from DESC, g.device_id DESC) AS rank
  FROM r JOIN vehicle_registry g ON g.vehicle_id = r.vehicle_id AND g.valid_from <= r.time
                                AND (g.valid_to IS NULL OR r.time < g.valid_to)
)
SELECT time, vehicle_id, speed_kph, fuel_pct, engine_temp, latitude, longitude, device_id
FROM r LEFT JOIN (SELECT n, device_id FROM d WHERE rank = 1) USING (n)
"""


def _depot_cells(depots: DataFrame) -> DataFrame:
    """Each depot once per grid cell that its circle may touch."""
    angle = F.degrees(F.col("radius_m") / 1000 / EARTH_RADIUS_KM) + 1e-6
    lat, lon = F.col("latitude"), F.col("longitude")
    # Meridians draw together towards the poles; a circle around one touches them all.
    across = F.when(F.abs(lat) + angle < 90, F.degrees(F.asin(F.least(
        F.lit(1.0), F.sin(F.radians(angle)) / F.cos(F.radians(lat))))) + 1e-6).otherwise(180.0)

    def cells(centre, reach):
        return F.explode(F.sequence(F.floor((centre - reach) / CELL_DEGREES), F.floor((centre + reach) / CELL_DEGREES)))

    return (depots.select("depot_id", "depot_name", lat.alias("depot_latitude"), lon.alias("depot_longitude"),
                          "radius_m", cells(lat, angle).alias("lat_cell"), across.alias("across"))
            .withColumn("lon_cell", cells(F.col("depot_longitude"), F.col("across")))
            .withColumn("lon_cell", _around_the_globe("lon_cell")).drop("across").distinct())


def _around_the_globe(cell: str):
    return F.pmod(F.col(cell), F.lit(round(360 / CELL_DEGREES)))


def depot_visits(readings: DataFrame, depots: DataFrame, gap_s: float = MAX_STEP_S,
                 slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Stays of vehicles within depots' circles.

    A visit ends where the vehicle's next reading inside the depot is more than
    ``gap_s`` later. Readings meet depots through grid cells, not as all pairs.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    positions = (S.valid_readings(readings)
                 .where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
                 .select(S.KEY, S.TIME, "latitude", "longitude", F.floor(lat / CELL_DEGREES).alias("lat_cell"),
                         F.floor(lon / CELL_DEGREES).alias("lon_cell"))
                 .withColumn("lon_cell", _around_the_globe("lon_cell")))
    distance = haversine_km(lat, lon, F.col("depot_latitude"), F.col("depot_longitude"))
    inside = (positions.join(_depot_cells(depots), ["lat_cell", "lon_cell"])
              .where(distance * 1000 <= F.col("radius_m"))
              .select(F.struct(S.KEY, "depot_id", "depot_name").alias("stay"), S.TIME).distinct())
    return (session_partials(inside, "stay", S.TIME, gap_s, [], slice_s)
            .groupBy("stay", "session_start").agg(F.min("_min").alias("arrived"), F.max("_max").alias("departed"))
            .select("stay.*", "arrived", "departed", seconds_between("departed", "arrived").alias("dwell_seconds")))


DEPOT_VISITS_SQL = """
WITH i AS (
  SELECT DISTINCT r.vehicle_id, d.depot_id, d.depot_name, r.time
  FROM vehicle_readings r, depots d
  WHERE r.time IS NOT NULL AND r.vehicle_id IS NOT NULL AND r.latitude IS NOT NULL
    AND r.longitude IS NOT NULL AND NOT (r.latitude = 0 AND r.longitude = 0)
    AND 2 * 6371000.0 * asin(sqrt(least(1.0,
          pow(sin((radians(d.latitude) - radians(r.latitude)) / 2), 2)
          + cos(radians(r.latitude)) * cos(radians(d.latitude))
            * pow(sin((radians(d.longitude) - radians(r.longitude)) / 2), 2)))) <= d.radius_m
), b AS (
  SELECT *, CASE WHEN epoch_us(time) - lag(epoch_us(time)) OVER w <= 300000000 THEN 0 ELSE 1 END AS opens
  FROM i WINDOW w AS (PARTITION BY vehicle_id, depot_id ORDER BY time)
), v AS (
  SELECT *, sum(opens) OVER (PARTITION BY vehicle_id, depot_id ORDER BY time) AS visit FROM b
)
SELECT vehicle_id, depot_id, depot_name, min(time) AS arrived, max(time) AS departed,
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS dwell_seconds
FROM v GROUP BY vehicle_id, depot_id, depot_name, visit
"""


def fuel_economy(readings: DataFrame, max_step_s: float = MAX_STEP_S,
                 slice_s: int = DEFAULT_SLICE_S) -> DataFrame:
    """Tank percentage burnt per 100 km, by vehicle and UTC day.

    Sums over consecutive readings at most ``max_step_s`` apart; a rising level
    (a refuel) counts as no use, and a step counts on its later day.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    order = [S.TIME, "latitude", "longitude", "fuel_pct"]
    rows = (S.valid_readings(readings)
            .where(F.col("fuel_pct").between(0, 100) & lat.isNotNull() & lon.isNotNull()
                   & ~((lat == 0) & (lon == 0)))
            .select(S.KEY, *order).distinct())
    step = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), lat, lon)
    burnt = F.greatest(F.col("prev_fuel_pct") - F.col("fuel_pct"), F.lit(0.0))
    km, used = F.col("distance_km"), F.col("fuel_used_pct")
    return (consecutive_pairs(rows, [S.KEY], order, [], S.TIME, slice_s)
            .where(seconds_between(S.TIME, f"prev_{S.TIME}") <= max_step_s)
            .groupBy(utc_date(S.TIME).alias("day"), S.KEY)
            .agg(F.sum(step).alias("distance_km"), F.sum(burnt).alias("fuel_used_pct"))
            .withColumn("pct_per_100km", F.when(km != 0, 100 * used / km)))


FUEL_ECONOMY_SQL = """
WITH p AS (
  SELECT DISTINCT vehicle_id, time, latitude, longitude, fuel_pct FROM vehicle_readings
  WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND fuel_pct BETWEEN 0 AND 100
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), s AS (
  SELECT *, lag(time) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
         lag(fuel_pct) OVER w AS pfuel
  FROM p WINDOW w AS (PARTITION BY vehicle_id ORDER BY time, latitude, longitude, fuel_pct)
), d AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, vehicle_id,
         sum(2 * 6371.0 * asin(sqrt(least(1.0,
             pow(sin((radians(latitude) - radians(plat)) / 2), 2)
             + cos(radians(plat)) * cos(radians(latitude))
               * pow(sin((radians(longitude) - radians(plon)) / 2), 2))))) AS distance_km,
         sum(greatest(pfuel - fuel_pct, 0)) AS fuel_used_pct
  FROM s WHERE pt IS NOT NULL AND epoch_us(time) - epoch_us(pt) <= 300000000 GROUP BY 1, 2
)
SELECT *, CASE WHEN distance_km <> 0 THEN 100 * fuel_used_pct / distance_km END AS pct_per_100km FROM d
"""


def idle_engine_time(readings: DataFrame) -> DataFrame:
    """Minutes per vehicle and UTC day in which it stood still and its engine grew hotter.

    The hottest normal engine temperature of a minute is compared with that of
    the minute before; without both, a minute is not idle.
    """
    speed, temp = F.col("speed_kph"), F.col("engine_temp")
    minutes = (S.valid_readings(readings).groupBy(S.KEY, floor_time(S.TIME, 60).alias("minute"))
               .agg(F.max(F.abs(speed)).alias("fastest"), F.max(F.when(temp.between(*NORMAL_TEMP), temp)).alias("hottest")))
    # One row per minute, so a vehicle's window grows with time and not with its readings.
    before = F.lag(F.struct("minute", "hottest")).over(Window.partitionBy(S.KEY).orderBy("minute"))
    follows = F.unix_micros("minute") - F.unix_micros(F.col("_before.minute")) == 60 * MICROS
    idle = (F.col("fastest") == 0) & follows & (F.col("hottest") > F.col("_before.hottest"))
    return (minutes.withColumn("_before", before).groupBy(utc_date("minute").alias("day"), S.KEY)
            .agg(F.count(F.when(idle, 1)).alias("idle_minutes")))


IDLE_ENGINE_TIME_SQL = """
WITH m AS (
  SELECT vehicle_id, time_bucket(INTERVAL '1 minute', time) AS minute,
         min(speed_kph) = 0 AND max(speed_kph) = 0 AS still,
         max(engine_temp) FILTER (engine_temp BETWEEN 70 AND 120) AS hottest
  FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(timezone('UTC', m.minute) AS DATE) AS day, m.vehicle_id,
       count(*) FILTER (m.still AND m.hottest > p.hottest) AS idle_minutes
FROM m LEFT JOIN m p ON p.vehicle_id = m.vehicle_id AND p.minute = m.minute - INTERVAL '1 minute'
GROUP BY 1, 2
"""


def speed_percentiles_by_day(readings: DataFrame) -> DataFrame:
    """Exact median and 95th percentile speed by vehicle and UTC day.

    Both are speeds that occur: the ones at ranks ceil(n / 2) and ceil(0.95 n).
    Readings are counted per distinct speed first, so ranks come from those
    counts and a busy vehicle's readings are never sorted together.
    """
    speeds = (S.valid_readings(readings).where(F.col("speed_kph").isNotNull())
              .groupBy(utc_date(S.TIME).alias("day"), S.KEY, "speed_kph").agg(F.count(F.lit(1)).alias("n")))
    of_day = Window.partitionBy("day", S.KEY)
    upto = of_day.orderBy("speed_kph").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def at(percent: int):
        # rank >= n * percent / 100, on whole numbers
        return F.min(F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col("speed_kph")))

    return (speeds.withColumn("rank", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(of_day))
            .groupBy("day", S.KEY).agg(F.sum("n").alias("speed_readings"), at(50).alias("p50_speed"),
                                       at(95).alias("p95_speed")))


SPEED_PERCENTILES_BY_DAY_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, vehicle_id, speed_kph,
         row_number() OVER (PARTITION BY CAST(timezone('UTC', time) AS DATE), vehicle_id ORDER BY speed_kph) AS rank,
         count(*) OVER (PARTITION BY CAST(timezone('UTC', time) AS DATE), vehicle_id) AS n
  FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL AND speed_kph IS NOT NULL
)
SELECT day, vehicle_id, count(*) AS speed_readings,
       max(speed_kph) FILTER (rank = (n * 50 + 99) // 100) AS p50_speed,
       max(speed_kph) FILTER (rank = (n * 95 + 99) // 100) AS p95_speed
FROM r GROUP BY 1, 2
"""
