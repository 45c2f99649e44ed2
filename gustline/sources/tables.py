"""Readers and writers for stored tables.

Tables are Parquet folders.  A table root is a path (local folder, HDFS or
object store) holding one ``<name>.parquet`` entry per table.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LANDED_LINES = "turbine_csv_rows"
REGISTRY = "turbine_registry"
FARMS = "wind_farms"
# How tables are written.  Stored telemetry takes a tenth or less of its size in memory, so tasks
# get less of it than Spark's own settings give: a million readings or so, which can be sorted
# without spilling.
WRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table below ``root``; Catalyst prunes its columns
    and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw telemetry lines as the CSV reader returned them, with lineage."""
    return read_table(spark, root, LANDED_LINES)


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRY)


def farms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FARMS)


def _located(spark: SparkSession, path: str):
    """The path's file system (local, HDFS or object store) and the path for it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    files, where = _located(spark, path)
    return files.exists(where)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the caller has written in this run."""
    files, where = _located(spark, path)
    files.delete(where, True)


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Run the enclosed writes with ``WRITE_SETTINGS``; the session's own settings return afterwards."""
    before = {key: spark.conf.get(key) for key in WRITE_SETTINGS}
    for key, value in WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def write_table(df: DataFrame, path: str) -> None:
    """Publish a table, replacing any earlier version at ``path``.

    The new version is written beside the old one and takes its place when it
    is complete, so a write that stops midway leaves the old table as it was,
    and ``df`` may read the table that it replaces.  The old version is moved to
    ``<path>.replaced-<id>``, where it can serve as a backup until cleared.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if not table_exists(spark, path):
        with write_settings(spark):
            df.write.parquet(path)
        return
    run = uuid.uuid4().hex
    with write_settings(spark):
        df.write.parquet(f"{path}.new-{run}")
    files, where = _located(spark, path)
    for old, new in ((path, f"{path}.replaced-{run}"), (f"{path}.new-{run}", path)):
        if not files.rename(_located(spark, old)[1], _located(spark, new)[1]):
            raise OSError(f"could not move {old} to {new}")


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to a table, which ``df`` may read; what is stored there stays as it is."""
    with write_settings(df.sparkSession):
        df.write.mode("append").parquet(path)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df``, computed once, written to a new table and read back from there.
    The table is at ``path``, by default in a new folder below the shared one.

    Like a checkpoint it cuts the lineage, and every reader sees the same rows.
    Its columns are compressed, and a reader takes only those it needs, so it
    costs a fraction of a checkpoint's disk.
    """
    path = path or f"{shared_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    with write_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it so that
    every executor can read them and a lost executor loses nothing.  When
    the setting is absent and Spark runs in local mode, a fresh temporary
    folder is made and registered; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        made = tempfile.mkdtemp(prefix="gustline-")
        spark.conf.set("spark.checkpoint.dir", made)
        spark.sparkContext.setCheckpointDir(made)
        return made
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
