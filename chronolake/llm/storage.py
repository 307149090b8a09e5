"""Tables that cut lineage, free column names, and row numbers over sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.session import new_table_dir, remove_table_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh folder of the shared work area and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs a reread and not the steps before.
    """
    return _written(frame, new_table_dir(frame.sparkSession, name))


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for tables that nothing reads after this block, which removes them at its end.

    Within the block Spark also deletes each query's shuffle files as soon as the query ends.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, paths = spark.conf.get(key, "false"), []

    def keep(frame: DataFrame, name: str) -> DataFrame:
        paths.append(new_table_dir(spark, name))
        return _written(frame, paths[-1])

    spark.conf.set(key, "true")
    try:
        yield keep
    finally:
        spark.conf.set(key, before)
        for path in paths:
            remove_table_dir(spark, path)


def unused(frame: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``frame`` has it."""
    taken, found = {c.lower() for c in frame.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def numbered(frame: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``frame`` with gapless row numbers from 0 in the order of ``order``.

    Rows are range-partitioned and sorted, and each partition's rows are
    numbered from the sum of the counts before it, so no task sees more than
    its own range.
    """
    spark = frame.sparkSession
    place = (frame.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_id", F.monotonically_increasing_id()))
    part, at = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    rows = stored(place.withColumn("_part", part).withColumn("_at", at).drop("_id"), "numbered")
    # One count per partition: as many as the write had tasks, however many rows.
    counts = sorted((r["_part"], r["count"]) for r in rows.groupBy("_part").count().collect())
    starts, total = [], 0
    for number, count in counts:
        starts.append((number, total))
        total += count
    offsets = spark.createDataFrame(starts, T.StructType([
        T.StructField("_part", T.LongType()), T.StructField("_start", T.LongType())]))
    return (rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_start") + F.col("_at")).drop("_part", "_at", "_start"))
