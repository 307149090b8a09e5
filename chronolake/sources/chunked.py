"""Time-chunked Parquet tables: one directory ``chunk_start=<epoch seconds>``
per fixed-width slice of event time.

Chunks are the unit of pruning, compaction and retention. Range scans add a
bound on ``chunk_start`` next to the bound on the time column, which is what
lets Spark skip whole directories (a filter on the time column alone only
prunes row groups). How wide chunks are is stored with each table (see
``sources.settings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake import schema as S
from chronolake.functions.time import MICROS, floor_micros, to_micros, ts_lit, width_micros
from chronolake.sources.settings import HOUR, TableSettings, ensure_settings, file_system, locate


def chunk_start_seconds(col: str = S.TIME, width_s: int = HOUR):
    """Epoch seconds of the start of the chunk holding each instant."""
    u = F.unix_micros(F.col(col))
    w = width_micros(width_s)
    return F.floor((u - F.pmod(u, F.lit(w))) / F.lit(MICROS)).cast("long")


def with_chunk(df: DataFrame, width_s: int = HOUR, time_col: str = S.TIME) -> DataFrame:
    return df.withColumn(S.CHUNK_COL, chunk_start_seconds(time_col, width_s))


def write_chunked(df: DataFrame, path: str, width_s: int | None = None, time_col: str = S.TIME,
                  mode: str = "append", key_col: str | None = S.KEY,
                  observation: Observation | None = None, settings: TableSettings | None = None) -> None:
    """Write rows into their chunks under ``path``.

    A new table stores its settings first: ``settings``, or else ``width_s`` (one hour if
    not given) and ``time_col``. An existing one keeps its own; asking for another width is an error.
    Range partitioning on (chunk, key, time) keeps the file count near
    ``partitions + chunks`` and splits a hot chunk, or one key's many rows in
    it, over several tasks.
    An ``observation`` counts the rows written; it sits after the shuffle,
    so the sampling pass of range partitioning does not count them again.
    """
    spark = df.sparkSession
    pushdown_timestamps(spark)
    path, settings = ensure_settings(spark, path, settings or TableSettings(
        time_column=time_col, chunk_width_s=width_s or HOUR))
    if width_s not in (None, settings.chunk_width_s):
        raise ValueError(f"{path} has chunks of {settings.chunk_width_s} s, not {width_s} s")
    time_col = settings.time_column
    out = with_chunk(df, settings.chunk_width_s, time_col)
    order = [S.CHUNK_COL] + ([key_col] if key_col else []) + [time_col]
    out = out.repartitionByRange(*order)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    (out.write.mode(mode)
        .option("compression", "snappy")
        .partitionBy(S.CHUNK_COL)
        .parquet(path))


def pushdown_timestamps(spark: SparkSession) -> None:
    """Write Parquet timestamps as INT64 micros: row-group statistics of the
    legacy INT96 encoding cannot serve time filters."""
    if spark.conf.get("spark.sql.parquet.outputTimestampType", "INT96") == "INT96":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def read_chunked(spark: SparkSession, path: str,
                 file_schema: T.StructType = S.LANDED_FILE_SCHEMA) -> DataFrame:
    """Read a chunked table with its schema; ``chunk_start`` stays epoch seconds.

    A table all of whose chunks are gone has no rows.
    """
    path, _ = locate(spark, path)
    return spark.read.schema(file_schema).option("basePath", path).parquet(path)


def scan(spark: SparkSession, path: str, start, end,
         file_schema: T.StructType = S.LANDED_FILE_SCHEMA) -> DataFrame:
    """Rows with ``start < time <= end``, reading only chunks overlapping the range.

    Chunk width and time column are the table's own. In a table without stored
    settings any earlier chunk may reach into the range, so only later ones are
    left out. The output's ``chunk_start`` is a timestamp.
    """
    path, settings = locate(spark, path)
    df = read_chunked(spark, path, file_schema)
    if settings is None:
        time_col = next(f.name for f in file_schema.fields if isinstance(f.dataType, T.TimestampType))
        df = df.where(F.col(S.CHUNK_COL) <= to_micros(end) // MICROS)
    else:
        time_col = settings.time_column
        lo, hi = (floor_micros(t, settings.chunk_width_s) // MICROS for t in (start, end))
        df = df.where(F.col(S.CHUNK_COL).between(lo, hi))
    df = df.where((F.col(time_col) > ts_lit(start)) & (F.col(time_col) <= ts_lit(end)))
    return df.withColumn(S.CHUNK_COL, F.timestamp_seconds(S.CHUNK_COL))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, as Spark's file listings report it."""
    fs, hpath = file_system(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def list_files(spark: SparkSession, root: str, chunk_ids: list[int] | None = None) -> DataFrame:
    """Storage listing of a table, or of some of its chunks: ``path, size_bytes, modified_at`` per file.

    Uses the binaryFile source without its content column, so only file
    metadata is read; the listing itself is distributed for large tables.
    Hidden files (``_SUCCESS``, ``.crc``) are skipped by the listing.
    """
    folders = [root] if chunk_ids is None else [f"{root.rstrip('/')}/{S.CHUNK_COL}={c}" for c in chunk_ids]
    if not folders or not path_exists(spark, root):
        return spark.createDataFrame([], S.CHUNK_FILES_SCHEMA)
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(folders)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))


def chunk_folders(spark: SparkSession, root: str) -> list[int]:
    """Ids of a table's chunks, newest first, from the names of its folders."""
    fs, folder = file_system(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    prefix = f"{S.CHUNK_COL}="
    ids = [n.removeprefix(prefix) for n in names if n.startswith(prefix)]
    return sorted((int(i) for i in ids if i.removeprefix("-").isdigit()), reverse=True)


def partition_columns(listing: DataFrame) -> list[str]:
    """Partition columns of a table, outermost first, from one data file's path."""
    row = listing.where(F.col("path").rlike(CHUNK_DIR_PATTERN) & F.col("path").endswith(".parquet")).first()
    inner = row["path"][row["path"].index(f"/{S.CHUNK_COL}="):] if row else f"/{S.CHUNK_COL}=/"
    return [part.split("=")[0] for part in inner.split("/")[1:-1] if "=" in part]


CHUNK_DIR_PATTERN = r"/chunk_start=(-?[0-9]+)/"


def chunk_sizes(spark: SparkSession, root: str, listing: DataFrame | None = None) -> DataFrame:
    """Per chunk of a table: epoch-second start, bytes and data file paths.
    ``listing`` reuses an earlier storage listing of the same table."""
    files = (listing if listing is not None else list_files(spark, root)) \
        .where(F.col("path").endswith(".parquet"))
    return (files.withColumn("chunk_s", F.regexp_extract("path", CHUNK_DIR_PATTERN, 1)
                             .try_cast("long"))
                 .where(F.col("chunk_s").isNotNull())
                 .groupBy("chunk_s")
                 .agg(F.sum("size_bytes").alias("bytes"), F.collect_list("path").alias("files")))


def replace_chunks(spark: SparkSession, content: DataFrame, path: str, touched: list[int],
                   part_col: str = S.CHUNK_COL) -> None:
    """Make each partition in ``touched`` hold exactly ``content``'s rows for it.

    ``content`` carries the partition column. It is checkpointed first, so
    the write never reads the files it replaces; partitions are then swapped
    by dynamic partition overwrite, which leaves every other one alone. A
    touched partition left with no rows is removed.
    """
    pushdown_timestamps(spark)
    content = content.checkpoint(eager=True)
    present = {r[0] for r in content.select(part_col).distinct().collect()}
    # Rows of a partition together, so that each task writes to few of them.
    order = [part_col] + [c for c in (S.KEY,) if c in content.columns]
    (content.repartitionByRange(*order).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(path))
    for value in sorted(set(touched) - present):
        remove_chunk(spark, path, value, part_col)


def require_removable(root: str) -> None:
    """Raise unless chunks of this table may be removed by this process."""
    from chronolake.session import created_in_run
    if not created_in_run(root):
        raise PermissionError(
            f"{root} was not created by this run; chunk removal is limited to such tables")


def remove_chunk(spark: SparkSession, root: str, value: int, part_col: str = S.CHUNK_COL) -> bool:
    """Delete one partition directory of a table created by this run."""
    require_removable(root)
    fs, hpath = file_system(spark, f"{root.rstrip('/')}/{part_col}={int(value)}")
    return bool(fs.delete(hpath, True)) if fs.exists(hpath) else False
