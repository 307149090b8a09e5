"""Readers of the telemetry tables in a data folder, always with a fixed schema.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files): ``vehicle_readings``, ``minute_rollup``,
``chunk_files``, ``compaction_log``, ``managed_tables``, ``compaction_inputs``,
``vehicle_registry`` and ``depots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake import schema as S

TABLE_SCHEMAS = {
    "vehicle_readings": S.READINGS_SCHEMA,
    "minute_rollup": S.ROLLUP_SCHEMA,
    "chunk_files": S.CHUNK_FILES_SCHEMA,
    "compaction_log": S.COMPACTION_LOG_SCHEMA,
    "managed_tables": S.MANAGED_TABLES_SCHEMA,
    "compaction_inputs": S.COMPACTION_INPUTS_SCHEMA,
    "vehicle_registry": S.VEHICLE_REGISTRY_SCHEMA,
    "depots": S.DEPOTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_readings")


def read_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_rollup")


def read_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_files")


def read_compaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compaction_log")


def read_managed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "managed_tables")
