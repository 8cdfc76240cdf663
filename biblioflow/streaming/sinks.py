"""How streaming jobs start, and the stored tables that their micro-batches feed.

Both kinds of table carry the id of the query that writes them, which lives in its
checkpoint: a root that another checkpoint wrote is refused before anything is
lost.  A batch that is already stored (a replay after a restart) is only read
through, which commits its state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from biblioflow.sources.changes import append_changes, committed_batches, merge_changes
from biblioflow.sources.streams import committed_versions, write_version


def start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_owner(batch: DataFrame, written: list[tuple[int, str]]) -> str:
    """The id of the query that runs ``batch``; raises if another one wrote any of ``written``."""
    owner = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")
    if strange := [path for _, path in written if f"-{owner}-" not in path.rsplit("/", 1)[1]]:
        raise ValueError(f"{strange[-1]} was written with another checkpoint: restart with that one, or use a new root")
    return owner


def _read_through(batch: DataFrame) -> None:
    batch.write.format("noop").mode("overwrite").save()


def change_sink(
    spark: SparkSession,
    root: str,
    schema: StructType,
    merge: Callable[[DataFrame], DataFrame],
    changes: Callable[[DataFrame], DataFrame] = lambda batch: batch,
):
    """A ``foreachBatch`` function that appends the ``changes`` of each batch to the table of changes at ``root``.

    ``merge`` combines stored changes into fewer that mean the same.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        owner = batch_owner(batch, committed_batches(spark, root))
        if not append_changes(changes(batch), root, batch_id, owner):
            _read_through(batch)
        merge_changes(spark, root, schema, merge)

    return publish


def versioned_sink(spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function publishing ``merge(previous, batch)`` as snapshot ``batch_id + 1``.

    For small tables: each batch writes the whole of it.  The batch's rows are first
    staged as files, which cuts the streaming lineage and lets the merge run as a
    plain batch plan.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        committed = committed_versions(spark, root)
        owner = batch_owner(batch, committed)
        if any(v >= version for v, _ in committed):
            _read_through(batch)
            return
        older = [path for v, path in committed if v < version]
        previous = spark.read.schema(schema).parquet(older[-1]) if older else spark.createDataFrame([], schema)
        staged = f"{root.rstrip('/')}/_batches/b{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(staged)
        changed = spark.read.schema(batch.schema).parquet(staged)
        write_version(merge(previous, changed), root, version, owner)

    return publish
