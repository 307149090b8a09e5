"""Erasing vehicles from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake import schema as S
from chronolake.plans.maintenance import compact, listing_now, read_log
from chronolake.sources.catalog import chunks
from chronolake.sources.chunked import replace_chunks, require_removable
from chronolake.sources.settings import open_table, table_list

ERASED_SCHEMA = "table_name string, chunk_start timestamp, rows_before bigint, rows_erased bigint"


def erase(spark: SparkSession, table_path: str, log_path: str, vehicle_ids: list[int]) -> DataFrame:
    """Remove every row of the given vehicles from one table's files.

    Only chunks that hold such rows are rewritten, and their former files are deleted.
    Chunks left without rows go, and those that were compacted are compacted again.
    Returns one row per chunk that held such rows: ``table_name, chunk_start, rows_before, rows_erased``.
    """
    table_path, settings = open_table(spark, table_path)
    require_removable(table_path)
    rows = spark.read.option("basePath", table_path).option("mergeSchema", True).parquet(table_path)
    erased = F.coalesce(F.col(S.KEY).isin(vehicle_ids), F.lit(False))
    found = (rows.groupBy(S.CHUNK_COL).agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(erased).alias("rows_erased"))
             .where("rows_erased > 0").checkpoint(eager=True))
    touched = {r[0]: r[1] > r[2] for r in found.collect()}      # chunks, and whether rows remain
    if not touched:
        return spark.createDataFrame([], ERASED_SCHEMA)
    catalog = chunks(listing_now(spark, table_path, list(touched)), read_log(spark, log_path), table_list(spark, [table_path]))
    compacted = [r[0] for r in catalog.where("is_compressed").select("chunk_s").collect()]
    replace_chunks(spark, rows.where(F.col(S.CHUNK_COL).isin(list(touched)) & ~erased), table_path, list(touched))
    compact(spark, table_path, log_path, [c for c in compacted if touched[c]])
    return found.select(F.lit(settings.table_name).alias("table_name"), F.timestamp_seconds(S.CHUNK_COL).alias("chunk_start"),
                        "rows_before", "rows_erased")


def erase_vehicles(spark: SparkSession, tables: dict[str, str], vehicle_ids: list[int]) -> DataFrame:
    """Erase vehicles from several tables, given with the compaction log of each."""
    return reduce(DataFrame.unionByName, [erase(spark, table, log, vehicle_ids) for table, log in tables.items()])


ERASE_VEHICLES_SQL = """
WITH r AS (
  SELECT 'vehicle_telemetry' AS table_name, time_bucket(INTERVAL '1 hour', time) AS chunk_start, vehicle_id
  FROM vehicle_readings WHERE time IS NOT NULL AND vehicle_id IS NOT NULL
  UNION ALL
  SELECT 'telemetry_1min', time_bucket(INTERVAL '1 hour', bucket), vehicle_id FROM minute_rollup
)
SELECT table_name, chunk_start, count(*) AS rows_before, count(*) FILTER (WHERE vehicle_id = 17) AS rows_erased
FROM r GROUP BY 1, 2 HAVING rows_erased > 0
"""
