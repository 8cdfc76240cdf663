"""Writers for labelled snapshots and report tables.

A snapshot is always a new table: the job never writes over data its own
plan reads (that would truncate the input mid-read).  Spark's file commit
protocol stages task output and publishes it only when the job commits, so a
stopped job leaves no partial table, and a rerun in ``overwrite`` mode
replaces the whole output.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame


class UnsafeWriteError(ValueError):
    """The output location overlaps the input of the plan being written."""


def check_not_input(df: DataFrame, path: str) -> None:
    """Raise when ``path`` is, or holds, a file the plan reads.

    A path where nothing is stored yet needs no look at the plan's files.
    """
    sc = df.sparkSession.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return
    out = fs.makeQualified(p).toString().rstrip("/")
    for f in df.inputFiles():
        # Compared as text, without asking the store about each file.
        if f"{unquote(f).replace(':///', ':/', 1)}/".startswith(f"{out}/"):
            raise UnsafeWriteError(f"refusing to write {path}: the plan reads {f}")


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a table at ``path`` and return the path."""
    check_not_input(df, path)
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
