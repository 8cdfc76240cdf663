"""Stored tables laid out for the reports that read them again and again.

``store_by_year`` keeps papers in a folder per year, so that a report on some years
never opens the files of others.  ``store_bucketed`` deals rows out by the keys that
later joins use, once, so that those joins need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.functions.columns import parse_year
from biblioflow.sources.streams import latest_version, replace_table


def store_by_year(papers: DataFrame, root: str) -> str:
    """Make ``papers`` the table at ``root``, its ``year`` a whole number (null if it is none) with a folder for each."""
    year = F.col("year") if dict(papers.dtypes)["year"] == "int" else parse_year("year")
    # A task writes few years, and a year with many papers is written by several.
    dealt = papers.withColumn("year", year).repartitionByRange("year", F.xxhash64("_id"))
    return replace_table(dealt, root, ["year"])


def read_years(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """The stored papers from ``first`` to ``last``; other years' files are not opened."""
    latest = latest_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no papers are stored at {root}")
    return spark.read.parquet(latest[1]).where(F.col("year").between(first, last))


def store_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int = 64) -> DataFrame:
    """Store ``df`` at ``path`` as the catalogue's ``table``, dealt out and sorted by ``keys``.

    Tables with the same keys and number of buckets join bucket by bucket.  About
    200 MB a bucket suits most joins.
    """
    dealt = df.repartition(buckets, *keys)
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)
