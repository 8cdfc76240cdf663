"""Streaming sources and the versioned tables that streaming jobs keep.

A streaming job that maintains keyed state (latest correction per paper,
labelled papers, counts) stores it as a sequence of immutable snapshot
folders ``v<version>-<unique>`` under one table root.  Each micro-batch
writes a complete new snapshot to a fresh folder; Spark's job commit writes
``_SUCCESS`` last, so a folder without it is an interrupted write and is
ignored.  Readers take the committed snapshot with the highest version.  A
replayed micro-batch writes the same rows again into another fresh folder,
so replays are harmless and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of files, with its declared schema.

    ``path`` is a folder that receives new files, or a single file (then its
    folder is watched for files of exactly that name).  Files are taken in
    arrival (modification time) order.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder or ".")


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(version, folder)`` of every committed snapshot under ``root``, ascending."""
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v")):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(name[1:].split("-")[0]), status.getPath().toString()))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def write_version(
    df: DataFrame, root: str, version: int, owner: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as snapshot ``version`` of the query ``owner`` into a fresh folder under ``root``."""
    path = f"{root.rstrip('/')}/v{version:012d}-{owner}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return path


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Make ``df`` the whole content of the table at ``root``; returns the snapshot's folder.

    Readers (``read_latest``) see the table before until the new one is
    complete, so a stopped run changes nothing and ``df`` may read the table
    that it replaces.
    """
    latest = latest_version(df.sparkSession, root)
    return write_version(df, root, latest[0] + 1 if latest else 0, "table", partition_by)


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed snapshot under ``root`` (empty when there is none)."""
    latest = latest_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1]).select(*schema.fieldNames())
