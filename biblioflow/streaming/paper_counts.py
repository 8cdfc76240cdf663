"""Running conference-paper counts per area over a stream of new paper records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from biblioflow.operators.classify import with_venue_area
from biblioflow.operators.ranking import literal_table
from biblioflow.plans.reports import PAPERS_PER_AREA_SQL
from biblioflow.sources.schemas import ALL_AREAS
from biblioflow.sources.streams import read_latest
from biblioflow.streaming.sinks import start, versioned_sink

AREA_COUNTS_SCHEMA = StructType([StructField("area", StringType()), StructField("n_papers", LongType())])


def papers_per_area(
    papers: DataFrame,
    venue_areas: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``(area, n_papers)`` for the five areas as paper records stream in.

    Each record is classified by a stream-static join with the (broadcast)
    taxonomy; the running counts live in the streaming aggregation's state,
    and every batch publishes all five totals, zeros included.
    """
    spark = papers.sparkSession
    labelled = with_venue_area(papers.select("booktitle"), venue_areas)
    counts = labelled.groupBy("area").agg(F.count(F.lit(1)).alias("n_papers"))
    grid = literal_table(spark, [(a,) for a in ALL_AREAS], StructType([StructField("area", StringType())]))

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        totals = batch.unionByName(previous.join(batch.select("area"), "area", "left_anti"))
        filled = totals.join(F.broadcast(grid), "area", "right")
        return filled.select("area", F.coalesce("n_papers", F.lit(0)).cast("bigint").alias("n_papers"))

    sink = versioned_sink(spark, table_root, AREA_COUNTS_SCHEMA, merge)
    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return start(writer, checkpoint, available_now, processing_time)


def read_papers_per_area(spark: SparkSession, table_root: str) -> DataFrame:
    return read_latest(spark, table_root, AREA_COUNTS_SCHEMA)


# SQL for the final counts: the same rule over the whole table.
STREAM_PAPERS_PER_AREA_SQL = PAPERS_PER_AREA_SQL
