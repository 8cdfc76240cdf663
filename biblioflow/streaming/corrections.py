"""Streaming jobs over the feed of area corrections.

* ``dedupe_updates`` appends distinct events through the exactly-once file sink;
  a stateful ``dropDuplicates`` on ``update_id`` remembers them, without a
  watermark, because a redelivery must be dropped however late it arrives;
* ``store_corrections`` appends each micro-batch to a table of changes
  (:mod:`biblioflow.sources.changes`), so a batch writes its own corrections
  only.  The latest areas, the hourly counts, the corrected papers and the
  history of areas are read from it by the rules for the whole feed, which do
  not mind late or redelivered rows.

A restart with the same checkpoint resumes after the last committed batch; a
replayed batch is already stored and changes nothing.  A table root and its
checkpoint folder belong together: batches are numbered by the checkpoint, so a
fresh checkpoint needs a fresh table root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from biblioflow.plans.feed import (
    APPLY_AREA_UPDATES_SQL,
    LATEST_CORRECTIONS_SQL,
    apply_corrections,
    area_history,
    distinct_events,
    winning_corrections,
)
from biblioflow.plans.feed import latest_areas as latest_areas_of
from biblioflow.sources.changes import read_changes
from biblioflow.sources.schemas import AREA_UPDATES
from biblioflow.sources.streams import latest_version, read_latest, write_version
from biblioflow.streaming.sinks import change_sink, start


def dedupe_updates(
    updates: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each new ``update_id`` once to a Parquet table at ``table_path``."""
    writer = updates.dropDuplicates(["update_id"]).writeStream.format("parquet").option("path", table_path)
    return start(writer.outputMode("append"), checkpoint, available_now, processing_time)


def store_corrections(
    updates: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the feed to the table of corrections at ``table_root``, batch by batch."""
    sink = change_sink(updates.sparkSession, table_root, AREA_UPDATES, distinct_events)
    writer = updates.select(*AREA_UPDATES.fieldNames()).writeStream.foreachBatch(sink)
    return start(writer, checkpoint, available_now, processing_time)


def read_corrections(spark: SparkSession, table_root: str) -> DataFrame:
    """All corrections stored so far; a redelivered one may come more than once."""
    return read_changes(spark, table_root, AREA_UPDATES)


def read_latest_areas(spark: SparkSession, table_root: str) -> DataFrame:
    """``(_id, update_id, area, updated_at, n_updates)``: the winner per paper id."""
    return winning_corrections(read_corrections(spark, table_root))


def read_updates_per_hour(spark: SparkSession, table_root: str) -> DataFrame:
    """``(window_start, n_updates, n_papers)``: distinct events and papers per UTC hour.

    A late event counts in the hour of its own time.
    """
    hour = F.window("updated_at", "1 hour").start.alias("window_start")
    pairs = distinct_events(read_corrections(spark, table_root)).groupBy(hour, "_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_updates"), F.count(F.lit(1)).alias("n_papers")
    )


def apply_updates(
    updates: DataFrame,
    labelled: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge the feed into the stored labelled papers by ``_id``, never inserting.

    The papers are written once; after that a batch writes only its own
    corrections, and ``read_applied`` puts the winning ones in place.
    """
    papers = f"{table_root.rstrip('/')}/papers"
    if latest_version(updates.sparkSession, papers) is None:
        write_version(labelled, papers, 0, "start")
    return store_corrections(updates, f"{table_root.rstrip('/')}/corrections", checkpoint, available_now, processing_time)


def _papers_and_corrections(spark: SparkSession, table_root: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    root = table_root.rstrip("/")
    return read_latest(spark, f"{root}/papers", schema), read_corrections(spark, f"{root}/corrections")


def read_applied(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The papers with the area of their winning correction."""
    papers, corrections = _papers_and_corrections(spark, table_root, schema)
    return apply_corrections(papers, latest_areas_of(corrections)).select(*schema.fieldNames())


def read_area_history(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """Every area that each paper has had, with the time it held."""
    return area_history(*_papers_and_corrections(spark, table_root, schema))


# SQL for the final tables, equal to the same rules applied to the
# whole feed read at once.
STREAM_DEDUPE_UPDATES_SQL = "SELECT DISTINCT update_id, _id, area, updated_at FROM area_updates"

STREAM_LATEST_AREAS_SQL = LATEST_CORRECTIONS_SQL

STREAM_UPDATES_PER_HOUR_SQL = """
SELECT to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS window_start,
       CAST(count(*) AS BIGINT) AS n_updates, CAST(count(DISTINCT _id) AS BIGINT) AS n_papers
FROM (SELECT DISTINCT update_id, _id, area, updated_at FROM area_updates)
GROUP BY 1
"""

STREAM_APPLY_AREA_UPDATES_SQL = APPLY_AREA_UPDATES_SQL
