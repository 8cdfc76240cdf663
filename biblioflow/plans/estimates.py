"""Estimated statistics: distinct authors, heavy authors, team-size quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches per task, so a cell holding a third of all papers costs one sketch
per task, not one shuffle row per entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.functions.columns import team_size
from biblioflow.operators.publications import author_entries, bare_publications
from biblioflow.plans.sql_common import WITH_PUBS


def approx_distinct_authors_per_decade(
    articles: DataFrame, inproceedings: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """``(source, decade, n_authors_est)``: estimated distinct names per collection and decade.

    ``rsd`` is the relative standard deviation of the estimate (1% by default).
    """
    pubs = bare_publications(articles, inproceedings).where(F.col("decade").isNotNull())
    entries = author_entries(pubs, ["source", "decade"])
    return entries.groupBy("source", "decade").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("n_authors_est")
    )


APPROX_DISTINCT_AUTHORS_PER_DECADE_SQL = WITH_PUBS + """
SELECT source, decade, CAST(count(DISTINCT author) AS DOUBLE) AS n_authors_est
FROM entries WHERE decade IS NOT NULL GROUP BY source, decade
"""


def approx_heavy_authors(
    articles: DataFrame, inproceedings: DataFrame, min_share: float = 0.001, max_missed_share: float = 0.0005
) -> DataFrame:
    """``(author, share_est)``: names holding at least ``min_share`` of all author entries.

    Shares are computed exactly: entry counts per name are a partially
    aggregated count, and the total is a global sum over those counts.  The
    cut sits midway between ``max_missed_share`` and ``min_share``, so every
    name at or above ``min_share`` is kept and none below ``max_missed_share``.
    """
    counts = author_entries(bare_publications(articles, inproceedings)).groupBy("author").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n").alias("_total")).withColumn("_one", F.lit(1))
    cut = (min_share + max_missed_share) / 2
    shares = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "author", (F.col("n") / F.col("_total")).cast("double").alias("share_est")
    )
    return shares.where(F.col("share_est") >= cut)


APPROX_HEAVY_AUTHORS_SQL = WITH_PUBS + """
SELECT author, share_est FROM (
    SELECT author, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share_est
    FROM entries GROUP BY author
) WHERE share_est >= 0.00075
"""


def approx_team_size_quantiles(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, decade, n_papers, median_est, p90_est)`` of authors per paper.

    Papers are counted by team size, so the value at the rank nearest to the
    requested one is exact.  The windows hold one row for each size.
    """
    pubs = bare_publications(articles, inproceedings).where(F.col("decade").isNotNull())
    sizes = pubs.groupBy("source", "decade", team_size("authors").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    cell = Window.partitionBy("source", "decade")
    upto = cell.orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sizes.withColumn("last_rank", F.sum("n").over(upto)).withColumn("n_papers", F.sum("n").over(cell))

    def at(q: float) -> Column:
        rank = F.greatest(F.lit(1), F.round(F.lit(q) * F.col("n_papers")))
        return F.min(F.when(F.col("last_rank") >= rank, F.col("size"))).cast("int")

    return ranked.groupBy("source", "decade", "n_papers").agg(at(0.5).alias("median_est"), at(0.9).alias("p90_est"))
