"""Keyed upserts into a Parquet table, one partition of keys at a time.

Rows carry a partition column (a hash bucket of the key, or a time chunk).
An upsert rewrites only the partitions its changed keys fall in: their
stored rows minus the changed keys, plus the changed rows. Because the new
rows are full values, not increments, applying the same change twice gives
the same table, which makes replayed micro-batches harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.sources.chunked import path_exists, replace_chunks

PART_COL = "key_bucket"


def key_bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))


def upsert(spark: SparkSession, changes: DataFrame, path: str, keys: list[str],
           schema: T.StructType, part_expr: Column, part_col: str = PART_COL) -> None:
    """Replace the rows of ``changes``' keys in the table at ``path``.

    ``schema`` is the table's row schema without the partition column.
    """
    changes = changes.select(*schema.fieldNames()).withColumn(part_col, part_expr.cast("long"))
    changes = changes.checkpoint(eager=True)
    touched = [int(r[0]) for r in changes.select(part_col).distinct().collect()]
    if not touched:
        return
    content = changes
    if path_exists(spark, path):
        file_schema = T.StructType(schema.fields + [T.StructField(part_col, T.LongType())])
        stored = (spark.read.schema(file_schema).option("basePath", path).parquet(path)
                  .where(F.col(part_col).isin(touched)))
        kept = stored.join(changes.select(*keys), keys, "left_anti")
        content = kept.unionByName(changes)
    replace_chunks(spark, content, path, touched, part_col)


def read_upserted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
