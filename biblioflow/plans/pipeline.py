"""The bibliography report: the eight read-only reports over one pair of inputs.

Both collections are projected once to the columns the reports read, and the
classified conference papers and the unified publications are persisted, so
each input is scanned once for the whole run instead of once per report.
Results can be returned lazily or written, one table per report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.plans import reports
from biblioflow.sources.sinks import write_table

REPORTS = (
    "publication_counts",
    "papers_per_area",
    "top_authors_in_area",
    "authors_in_two_areas",
    "journal_leaning_authors",
    "top_recent_authors",
    "papers_per_decade",
    "avg_collaborators",
)


def bibliography_report(
    articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The eight reports as lazy DataFrames, plus the inputs persisted for them.

    Call ``unpersist()`` on the returned inputs once the reports are consumed.
    """
    a = articles.select("_id", "year", "authors").persist(StorageLevel.MEMORY_AND_DISK)
    i = inproceedings.select("_id", "booktitle", "year", "authors").persist(StorageLevel.MEMORY_AND_DISK)
    v = venue_areas.select("booktitle", "area")
    out = {
        "publication_counts": reports.publication_counts(a, i),
        "papers_per_area": reports.papers_per_area(i, v),
        "top_authors_in_area": reports.top_authors_in_area(i, v),
        "authors_in_two_areas": reports.authors_in_two_areas(i, v),
        "journal_leaning_authors": reports.journal_leaning_authors(a, i),
        "top_recent_authors": reports.top_recent_authors(a, i, v),
        "papers_per_decade": reports.papers_per_decade(a, i),
        "avg_collaborators": reports.avg_collaborators(a, i, v),
    }
    return out, [a, i]


def store_bibliography_report(
    spark: SparkSession,
    articles: DataFrame,
    inproceedings: DataFrame,
    venue_areas: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write each report as a table under ``out_dir``; return ``(report, n_rows, path)``."""
    results, cached = bibliography_report(articles, inproceedings, venue_areas)
    rows = []
    try:
        for name in REPORTS:
            path = write_table(results[name], f"{out_dir.rstrip('/')}/{name}")
            n = spark.read.parquet(path).count()
            rows.append((name, n, path))
    finally:
        for df in cached:
            df.unpersist()
    summary = spark.createDataFrame(rows, "report string, n_rows long, path string")
    return summary.select("report", F.col("n_rows").cast("bigint").alias("n_rows"), "path")
