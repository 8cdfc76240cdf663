"""How many authors were active in an area over any span of years, from stored summaries.

A summary is a HyperLogLog sketch of the authors of one area and year.  Sketches
merge, so any span of years is counted from them without reading papers again,
and new papers only add sketches of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from biblioflow.functions.columns import FIRST_DECADE_YEAR, LAST_DECADE_YEAR, parse_year
from biblioflow.operators.classify import papers_of_areas
from biblioflow.operators.publications import author_entries
from biblioflow.sources.changes import append_changes, merge_changes, read_changes

SKETCHES_SCHEMA = StructType(
    [StructField("area", StringType()), StructField("year", IntegerType()), StructField("authors", BinaryType())]
)
# The logarithm of a sketch's size; estimates are off by about 0.6 %.
SKETCH_SIZE = 15


def author_sketches(papers: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(area, year, authors)``: a sketch of the authors of each area and year from 1950 to 2019."""
    classified = papers_of_areas(papers, venue_areas, None, "year", "authors")
    years = classified.withColumn("year", parse_year("year")).where(F.col("year").between(FIRST_DECADE_YEAR, LAST_DECADE_YEAR))
    entries = author_entries(years, ["area", "year"])
    return entries.groupBy("area", "year").agg(F.hll_sketch_agg("author", F.lit(SKETCH_SIZE)).alias("authors"))


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("area", "year").agg(F.hll_union_agg("authors").alias("authors"))


def add_papers(papers: DataFrame, venue_areas: DataFrame, root: str, batch: int) -> None:
    """Add the authors of new ``papers`` to the summaries at ``root``; a batch that is there already changes nothing."""
    append_changes(author_sketches(papers, venue_areas), root, batch)
    merge_changes(papers.sparkSession, root, SKETCHES_SCHEMA, _merged)


def active_authors(spark: SparkSession, root: str, span: int = 5) -> DataFrame:
    """``(area, year, n_authors_est)``: authors active in the ``span`` years that end with ``year``."""
    sketches = _merged(read_changes(spark, root, SKETCHES_SCHEMA))
    last = F.least(F.col("year") + (span - 1), F.lit(LAST_DECADE_YEAR))
    spans = sketches.select("area", F.explode(F.sequence("year", last)).alias("year"), "authors")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double")
    return spans.groupBy("area", "year").agg(estimate.alias("n_authors_est"))
