"""Append-only tables of changes, merged when they are read.

Each batch of changes is one immutable folder, so what is written follows the
batch and not the table.  From time to time the batches so far are merged into one
folder that later reads start from; the number of batches between two merges grows with
the table, so each change is rewritten only a few times however many batches come.
Batches are numbered: one that is delivered again is already there and changes
nothing.  Nothing is overwritten or deleted, and a stopped write is never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from biblioflow.sources.streams import committed_versions, latest_version, write_version

# Batches that readers merge before they are first stored together.
MERGE_AFTER = 16


def _batches(root: str) -> str:
    return f"{root.rstrip('/')}/batches"


def _merged(root: str) -> str:
    return f"{root.rstrip('/')}/merged"


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(number, folder)`` of every complete batch under ``root``."""
    return committed_versions(spark, _batches(root))


def _current(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The last batch that is merged (-1: none), and the folders to read by their last batch."""
    merged = latest_version(spark, _merged(root))
    last = merged[0] if merged else -1
    folders = {number: path for number, path in committed_batches(spark, root) if number > last}
    return last, folders | (dict([merged]) if merged else {})


def append_changes(changes: DataFrame, root: str, batch: int, owner: str = "table") -> bool:
    """Store ``changes`` as batch number ``batch``; False if that batch is already there."""
    if any(number == batch for number, _ in committed_batches(changes.sparkSession, root)):
        return False
    write_version(changes, _batches(root), batch, owner)
    return True


def read_changes(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All changes under ``root`` (none if nothing is stored)."""
    _, folders = _current(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders.values())


def merge_changes(
    spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], always: bool = False
) -> bool:
    """Store the changes so far as ``merge`` combines them, if enough batches came since the last time (or ``always``)."""
    last, folders = _current(spark, root)
    waiting = len(folders) - (last >= 0)
    if not waiting or not always and waiting < max(MERGE_AFTER, last + 1):
        return False
    changes = spark.read.schema(schema).parquet(*folders.values())
    write_version(merge(changes).select(*schema.fieldNames()), _merged(root), max(folders), "merged")
    return True
