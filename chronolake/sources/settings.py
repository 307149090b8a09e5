"""Settings that travel with a chunked table.

A table's folder holds ``_table/<version>.json`` next to its chunks; Spark's readers
skip the name. Readers and maintenance take the chunk width, the time column, the
compaction order and the ages from there, so no caller has to know them. Versions
are only ever added, and the newest complete one holds. A version may name
another folder: the table then lives there, which is how its layout changes
in one step while readers keep using the old name.
"""

from __future__ import annotations

import dataclasses
import json

from pyspark.sql import DataFrame, SparkSession

from chronolake import schema as S

FOLDER = "_table"
HOUR = 3600


@dataclasses.dataclass(frozen=True)
class TableSettings:
    """One table's row of the managed-tables layout; ages are in seconds, None means never."""

    table_name: str = ""
    time_column: str = S.TIME
    chunk_width_s: int = HOUR
    compress_after_s: int | None = None
    drop_after_s: int | None = None
    segment_by: str | None = None
    order_by: str | None = None
    refresh_start_offset_s: int | None = None
    refresh_end_offset_s: int | None = None
    refresh_schedule_s: int | None = None
    root_path: str | None = None

    @classmethod
    def from_row(cls, row) -> TableSettings:
        """Settings from a row of the managed-tables table; where the table lies is not among them."""
        return cls(**{**row.asDict(), "root_path": None})


def file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object of a path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, folder = file_system(spark, f"{root.rstrip('/')}/{FOLDER}")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def write_settings(spark: SparkSession, root: str, settings: TableSettings) -> None:
    """Add a version of a table's settings. It is renamed into place, so readers see it whole or not at all."""
    version = max(_versions(spark, root), default=0) + 1
    folder = f"{root.rstrip('/')}/{FOLDER}"
    fs, unfinished = file_system(spark, f"{folder}/{version:06d}.unfinished")
    out = fs.create(unfinished, True)
    out.write(bytearray(json.dumps(dataclasses.asdict(settings), indent=1).encode()))
    out.close()
    if not fs.rename(unfinished, file_system(spark, f"{folder}/{version:06d}.json")[1]):
        raise RuntimeError(f"settings of {root} were changed by another writer; nothing was changed here")


def stored_settings(spark: SparkSession, root: str) -> TableSettings | None:
    """The newest settings in this folder, or None where there are none."""
    versions = _versions(spark, root)
    if not versions:
        return None
    fs, file = file_system(spark, f"{root.rstrip('/')}/{FOLDER}/{versions[-1]:06d}.json")
    source = fs.open(file)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
    return TableSettings(**json.loads(text))


def locate(spark: SparkSession, root: str) -> tuple[str, TableSettings | None]:
    """Folder that now holds the table's chunks, and its settings."""
    settings = stored_settings(spark, root)
    while settings is not None and settings.root_path is not None:
        root = settings.root_path
        settings = stored_settings(spark, root)
    return root, settings


def open_table(spark: SparkSession, root: str) -> tuple[str, TableSettings]:
    """As ``locate``, for tables that must have settings."""
    root, settings = locate(spark, root)
    if settings is None:
        raise FileNotFoundError(f"{root} has no table settings; write them with write_settings first")
    return root, settings


def ensure_settings(spark: SparkSession, root: str, wanted: TableSettings) -> tuple[str, TableSettings]:
    """Settings of a table about to be written; a new table gets ``wanted``, before its first row."""
    root, settings = locate(spark, root)
    if settings is None:
        write_settings(spark, root, wanted)
        settings = wanted
    return root, settings


def table_list(spark: SparkSession, roots: list[str]) -> DataFrame:
    """The managed-tables table of the given tables, made from the settings stored with them."""
    from chronolake.sources.chunked import qualified
    rows = []
    for root in roots:
        folder, settings = open_table(spark, root)
        rows.append(dataclasses.astuple(dataclasses.replace(settings, root_path=qualified(spark, folder))))
    return spark.createDataFrame(rows, S.MANAGED_TABLES_SCHEMA)
