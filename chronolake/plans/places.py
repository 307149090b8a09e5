"""Places where vehicles repeatedly stop, found by clustering the positions
of stationary readings.

Stationary readings are snapped to a grid of ``cell_deg`` degrees; cells
visited often enough are dense. Each dense cell links to the densest dense
cell of its 3 x 3 neighbourhood (itself included), and links are followed
to their end by pointer jumping, so a run of adjacent dense cells climbs to
one local maximum: that cell names the cluster. Neighbours are found with an
equi-join on nine shifted cell keys, never by pairing cells with each other.
Only the per-cell table takes part in the rounds, not the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import floor_time

CELL_KEYS = ["lat_cell", "lon_cell"]


def stationary_cells(readings: DataFrame, max_speed_kph: float = 2.0,
                     cell_deg: float = 0.001) -> DataFrame:
    """Per (cell, vehicle, hour): stationary readings and position sums."""
    scale = round(1 / cell_deg)
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = (S.valid_readings(readings)
            .where(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
                   & ~((lat == 0) & (lon == 0))
                   & F.col("speed_kph").isNotNull() & (F.col("speed_kph") <= max_speed_kph)))
    return (rows.groupBy(F.floor(lat * scale).cast("long").alias("lat_cell"),
                         F.floor(lon * scale).cast("long").alias("lon_cell"),
                         S.KEY, floor_time(S.TIME, 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(lat).alias("sum_lat"),
                 F.sum(lon).alias("sum_lon")))


def _cell_id(prefix: str = ""):
    return F.struct(F.col(f"{prefix}lat_cell").alias("lat_cell"),
                    F.col(f"{prefix}lon_cell").alias("lon_cell"))


def stop_location_clusters(spark: SparkSession, readings: DataFrame, max_speed_kph: float = 2.0,
                           cell_deg: float = 0.002, min_readings: int = 10, min_visits: int = 2) -> DataFrame:
    """Clusters of dense stationary cells: centre, cells, readings, vehicles
    and visits (distinct vehicle-hours)."""
    per_visit = stationary_cells(readings, max_speed_kph, cell_deg).checkpoint(eager=True)
    cells = (per_visit.groupBy(*CELL_KEYS)
             .agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("visits"))
             .where((F.col("readings") >= min_readings) & (F.col("visits") >= min_visits)))
    shifts = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db"))
                       for a in (-1, 0, 1) for b in (-1, 0, 1)])
    probes = (cells.select(*CELL_KEYS, F.explode(shifts).alias("s"))
              .select(F.col("lat_cell").alias("from_lat"), F.col("lon_cell").alias("from_lon"),
                      (F.col("lat_cell") + F.col("s.da")).alias("lat_cell"),
                      (F.col("lon_cell") + F.col("s.db")).alias("lon_cell")))
    rank = F.struct(F.col("readings").alias("r"), (-F.col("lat_cell")).alias("a"),
                    (-F.col("lon_cell")).alias("b"))
    links = (probes.join(cells, CELL_KEYS, "inner")
             .groupBy("from_lat", "from_lon")
             .agg(F.max(F.struct(rank.alias("k"), _cell_id().alias("to"))).alias("best"))
             .select(F.col("from_lat").alias("lat_cell"), F.col("from_lon").alias("lon_cell"),
                     F.col("best.to.lat_cell").alias("to_lat"),
                     F.col("best.to.lon_cell").alias("to_lon"))
             .checkpoint(eager=True))
    while True:     # each hop halves the way to a peak; ranks rule out cycles
        hop = links.select(F.col("lat_cell").alias("to_lat"), F.col("lon_cell").alias("to_lon"),
                           F.col("to_lat").alias("next_lat"), F.col("to_lon").alias("next_lon"))
        jumped = (links.join(hop, ["to_lat", "to_lon"], "left")
                  .select(*CELL_KEYS,
                          F.coalesce("next_lat", "to_lat").alias("to_lat"),
                          F.coalesce("next_lon", "to_lon").alias("to_lon"))
                  .checkpoint(eager=True))
        moved = (jumped.join(links.select(*CELL_KEYS, F.col("to_lat").alias("old_lat"),
                                          F.col("to_lon").alias("old_lon")), CELL_KEYS)
                 .where((F.col("to_lat") != F.col("old_lat")) | (F.col("to_lon") != F.col("old_lon")))
                 .limit(1).count())
        links = jumped
        if moved == 0:
            break
    members = per_visit.join(links, CELL_KEYS, "inner")
    per_vehicle = (members.groupBy("to_lat", "to_lon", S.KEY)
                   .agg(F.sum("n").alias("n"), F.sum("sum_lat").alias("sum_lat"),
                        F.sum("sum_lon").alias("sum_lon"), F.count(F.lit(1)).alias("visits")))
    sizes = links.groupBy("to_lat", "to_lon").agg(F.count(F.lit(1)).alias("cells"))
    return (per_vehicle.groupBy("to_lat", "to_lon")
            .agg(F.sum("n").alias("stationary_readings"), F.sum("sum_lat").alias("sum_lat"),
                 F.sum("sum_lon").alias("sum_lon"), F.count(F.lit(1)).alias("vehicles"),
                 F.sum("visits").alias("visits"))
            .join(sizes, ["to_lat", "to_lon"])
            .select(F.col("to_lat").alias("cluster_lat_cell"), F.col("to_lon").alias("cluster_lon_cell"),
                    (F.col("sum_lat") / F.col("stationary_readings")).alias("center_latitude"),
                    (F.col("sum_lon") / F.col("stationary_readings")).alias("center_longitude"),
                    "cells", "stationary_readings", "vehicles", "visits"))
