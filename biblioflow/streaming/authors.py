"""Running reports on authors over streams of new papers from both collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from biblioflow.operators.coauthors import degree, distinct_links, with_names
from biblioflow.operators.publications import author_entries, bare_publications
from biblioflow.plans.reports import COLLABORATOR_DEGREE_SQL
from biblioflow.sources.changes import append_changes, committed_batches, merge_changes, read_changes
from biblioflow.sources.streams import read_latest
from biblioflow.streaming.sinks import batch_owner, start, versioned_sink

DEGREES_SCHEMA = StructType(
    [StructField("author", StringType()), StructField("decade", StringType()), StructField("n_collaborators", LongType())]
)

LINKS_SCHEMA = StructType([StructField(c, StringType()) for c in ("author_a", "author_b", "decade")])


def _sum_degrees(changes: DataFrame) -> DataFrame:
    return changes.groupBy("author", "decade").agg(F.sum("n_collaborators").alias("n_collaborators"))


def collaborator_degree(
    articles: DataFrame,
    inproceedings: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each author's number of distinct co-authors per decade as papers stream in.

    Every pair of names that wrote together in a decade is remembered in a table of
    its own beside the numbers.  A batch adds the pairs that are not there yet, and
    stores how many new collaborators each of its authors has; the current numbers
    are the sums.  A batch reads the pairs known so far, but no earlier papers.
    """
    spark, links_root = articles.sparkSession, f"{table_root.rstrip('/')}/links"
    papers = with_names(bare_publications(articles, inproceedings).where(F.col("decade").isNotNull()), ["decade"])
    papers = papers.where(F.size("names") > 1).withColumnRenamed("names", "authors")

    def publish(batch: DataFrame, batch_id: int) -> None:
        owner = batch_owner(batch, committed_batches(spark, links_root))
        # Pairs that a stopped run has stored are this batch's, whatever became of their numbers.
        if batch_id not in dict(committed_batches(spark, links_root)):
            links = distinct_links(batch, ["decade"])
            if committed_batches(spark, links_root):
                known = read_changes(spark, links_root, LINKS_SCHEMA)
                links = links.join(known, LINKS_SCHEMA.fieldNames(), "left_anti")
            append_changes(links, links_root, batch_id, owner)
        new = spark.read.schema(LINKS_SCHEMA).parquet(dict(committed_batches(spark, links_root))[batch_id])
        append_changes(degree(new, ["decade"]).select(*DEGREES_SCHEMA.fieldNames()), table_root, batch_id, owner)
        merge_changes(spark, links_root, LINKS_SCHEMA, lambda links: links)
        merge_changes(spark, table_root, DEGREES_SCHEMA, _sum_degrees)

    return start(papers.writeStream.foreachBatch(publish), checkpoint, available_now, processing_time)


def read_collaborator_degree(spark: SparkSession, table_root: str) -> DataFrame:
    """``(author, decade, n_collaborators)`` so far."""
    return _sum_degrees(read_changes(spark, table_root, DEGREES_SCHEMA))


STREAM_COLLABORATOR_DEGREE_SQL = COLLABORATOR_DEGREE_SQL

# A summary row counts entries of one author; the row without a name counts all
# entries, and ``missed`` there is how many any author may have more than counted.
HEAVY_SCHEMA = StructType(
    [StructField("author", StringType()), StructField("n", LongType()), StructField("missed", LongType())]
)
# Counters kept between batches.  No author can have more than one in so many of all
# entries uncounted: 4 % of the smallest share reported, half of ``LEAST_SHARE``.
COUNTERS = 50_000
LEAST_SHARE = 0.001


def merge_summaries(previous: DataFrame, entries: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``previous`` with the author counts ``entries`` added, in ``counters`` rows and the one for all.

    Where more authors have counts, the largest count without a place is taken off
    all of them (the Misra-Gries rule), so that frequent names stay whatever the
    order of arrival.
    """
    total = entries.agg(F.lit(None).cast("string").alias("author"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    new = entries.select("author", "n").unionByName(total).withColumn("missed", F.lit(0).cast("long"))
    both = previous.unionByName(new).groupBy("author").agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    named = both.where("author IS NOT NULL")
    n, least = named.orderBy(F.desc("n")).limit(counters + 1).agg(F.count(F.lit(1)), F.min("n")).first()
    cut = F.lit(least if n > counters else 0).cast("long")
    kept = named.select("author", (F.col("n") - cut).alias("n"), "missed").where("n > 0")
    return kept.unionByName(both.where("author IS NULL").withColumn("missed", F.col("missed") + cut))


def heavy_authors(
    articles: DataFrame,
    inproceedings: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Watch for authors with a large share of all author entries, in fixed memory."""
    entries = author_entries(articles.select("authors").unionByName(inproceedings.select("authors"))).select("author")

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return merge_summaries(previous, batch.groupBy("author").agg(F.count(F.lit(1)).alias("n")))

    sink = versioned_sink(articles.sparkSession, table_root, HEAVY_SCHEMA, merge)
    return start(entries.writeStream.foreachBatch(sink), checkpoint, available_now, processing_time)


def read_heavy_authors(spark: SparkSession, table_root: str) -> DataFrame:
    """``(author, share_est)``: every name with ``LEAST_SHARE`` of the entries, and none with under half of it."""
    summary = read_latest(spark, table_root, HEAVY_SCHEMA)
    total, missed = summary.where("author IS NULL").agg(F.max("n"), F.max("missed")).first()
    # In the middle of what the true count can be.
    share = (F.col("n") + (missed or 0) / 2) / F.lit(total or 1)
    found = summary.where("author IS NOT NULL").select("author", share.alias("share_est"))
    return found.where(F.col("share_est") >= 0.75 * LEAST_SHARE)
