"""Fleet summaries over hours and days, made from stored minutes.

A minute keeps what can be merged: counts, sums and extremes per vehicle, and for the
whole fleet a quantile sketch of speeds. Longer spans only merge these, so
they stay available after the raw readings have expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.functions.time import floor_time
from chronolake.operators.rollup import MINUTE
from chronolake.sources.chunked import write_chunked
from chronolake.sources.settings import TableSettings, locate

SKETCH_SIZE = 1000          # keeps ranks within about 0.3 % of the readings
TIERS = {"hour": 3600, "day": 86400}
MINUTES = TableSettings("fleet_minutes", "bucket", 86400)
SPEEDS = TableSettings("fleet_speeds", "bucket", 86400)


def store_minutes(readings: DataFrame, minutes_path: str, speeds_path: str) -> None:
    """Append the minute summaries of readings to two stored tables.

    Summaries of one minute may come in several parts, as when readings arrive late; parts merge when read.
    """
    rows = S.valid_readings(readings).withColumn("bucket", floor_time(S.TIME, MINUTE))
    write_chunked(rows.groupBy("bucket", S.KEY).agg(
        F.count(F.lit(1)).alias("reading_count"), F.count("speed_kph").alias("speed_n"),
        F.sum("speed_kph").alias("speed_sum"), F.max("speed_kph").alias("max_speed"),
        F.count("engine_temp").alias("temp_n"), F.sum("engine_temp").alias("temp_sum"),
        F.min("fuel_pct").alias("min_fuel_pct")), minutes_path, settings=MINUTES)
    write_chunked(rows.where("speed_kph is not null").groupBy("bucket").agg(
        F.kll_sketch_agg_double("speed_kph", SKETCH_SIZE).alias("speeds")), speeds_path, key_col=None, settings=SPEEDS)


def fleet_history(spark: SparkSession, minutes_path: str, speeds_path: str) -> DataFrame:
    """Hourly and daily summaries of the whole fleet from stored minutes.

    Averages weigh every reading the same. ``p50_speed`` and ``p95_speed`` are speeds that were
    read, at about the rank asked for; they are null in hours without speeds.
    """
    minutes = spark.read.parquet(locate(spark, minutes_path)[0])
    speeds = spark.read.parquet(locate(spark, speeds_path)[0])
    tier = F.explode(F.array(*[F.struct(F.lit(name).alias("tier"), floor_time("bucket", width).alias("start"))
                               for name, width in TIERS.items()])).alias("span")
    quantile = lambda q: F.kll_sketch_get_quantile_double("speeds", F.lit(q))
    # Vehicles first, so that distinct ones are counted without gathering them.
    per_vehicle = minutes.select(tier, "*").groupBy("span", S.KEY).agg(
        *[F.sum(c).alias(c) for c in ("reading_count", "speed_n", "speed_sum", "temp_n", "temp_sum")],
        F.max("max_speed").alias("max_speed"), F.min("min_fuel_pct").alias("min_fuel_pct"))
    totals = per_vehicle.groupBy("span").agg(
        F.sum("reading_count").alias("reading_count"), F.count(F.lit(1)).alias("vehicles"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("avg_speed"), F.max("max_speed").alias("max_speed"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n")).alias("avg_engine_temp"),
        F.min("min_fuel_pct").alias("min_fuel_pct"))
    merged = speeds.select(tier, "speeds").groupBy("span").agg(F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("speeds"))
    return totals.join(merged, "span", "left").select(
        "span.tier", F.col("span.start").alias("bucket"), "reading_count", "vehicles", "avg_speed", "max_speed",
        "avg_engine_temp", "min_fuel_pct", quantile(0.5).alias("p50_speed"), quantile(0.95).alias("p95_speed"))


FLEET_TOTALS_SQL = """
SELECT tier, time_bucket(CASE tier WHEN 'hour' THEN INTERVAL '1 hour' ELSE INTERVAL '24 hours' END, time,
                         TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket,
       count(*) AS reading_count, count(DISTINCT vehicle_id) AS vehicles, avg(speed_kph) AS avg_speed,
       max(speed_kph) AS max_speed, avg(engine_temp) AS avg_engine_temp, min(fuel_pct) AS min_fuel_pct
FROM vehicle_readings, (VALUES ('hour'), ('day')) t(tier)
WHERE time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1, 2
"""
