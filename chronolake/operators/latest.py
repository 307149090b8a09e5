"""Latest row per key (top-1 per group).

``row_number() == 1`` over a key window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most one
row per key: a key with many rows does not make a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (e.g. time descending)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))
