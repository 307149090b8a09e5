"""Session settings and the shared working folder for jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution (partition
# coalescing and skew-join splitting), and Parquet timestamps that filters
# can be pushed into.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "chronolake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-changeable settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write, taken from the cluster's
    checkpoint setting.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    can reach. Only a local-mode session without that setting gets a fresh
    private folder, which is then also used for checkpoints.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) so jobs can write tables and checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronolake-"))
    return sc.getCheckpointDir()


_CREATED_IN_RUN: set[str] = set()


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work root for one run's table.

    Folders handed out here are remembered: only they may have chunks removed
    by this process (retention, emptied partitions).
    """
    path = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED_IN_RUN.add(path.rstrip("/"))
    return path


def created_in_run(path: str) -> bool:
    return path.rstrip("/") in _CREATED_IN_RUN


def remove_table_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_table_dir`` gave to this run, once nothing reads it."""
    if not created_in_run(path):
        raise PermissionError(f"{path} was not created by this run")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
