"""Publication-level tables and counts by year, decade, area and team size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from biblioflow.functions.columns import decade_label, decade_labels, parse_year, team_size
from biblioflow.operators.classify import with_venue_area
from biblioflow.operators.publications import author_entries, bare_publications, publications
from biblioflow.operators.ranking import literal_table, zero_filled
from biblioflow.plans.sql_common import WITH_PUBS, YEAR_OF_INPROCEEDINGS
from biblioflow.sources.schemas import ALL_AREAS, ARTICLE, INPROCEEDINGS_SOURCE

_DECADES_SQL = "(VALUES ('1950s'), ('1960s'), ('1970s'), ('1980s'), ('1990s'), ('2000s'), ('2010s')) d(decade)"


def unified_publications(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(source, _id, area, year, decade, authors)`` for every paper of both collections."""
    return publications(articles, inproceedings, venue_areas)


UNIFIED_PUBLICATIONS_SQL = WITH_PUBS + """
SELECT source, _id, area, year, decade, authors FROM pubs
"""


def authorships(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(source, _id, position, author, area, year, decade)``: one row per non-null author entry."""
    pubs = publications(articles, inproceedings, venue_areas)
    entries = author_entries(pubs, ["source", "_id", "area", "year", "decade"])
    return entries.select("source", "_id", "position", "author", "area", "year", "decade")


AUTHORSHIPS_SQL = WITH_PUBS + """
SELECT source, _id, CAST(position AS INTEGER) AS position, author, area, year, decade FROM entries
"""


def papers_per_year(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, year, n_papers)`` for every year that occurs, null year included."""
    return bare_publications(articles, inproceedings).groupBy("source", "year").agg(F.count(F.lit(1)).alias("n_papers"))


PAPERS_PER_YEAR_SQL = WITH_PUBS + """
SELECT source, year, CAST(count(*) AS BIGINT) AS n_papers FROM pubs GROUP BY source, year
"""


def area_year_counts(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(area, year, n_papers)`` over conference papers, null year included."""
    labelled = with_venue_area(inproceedings.select("booktitle", "year"), venue_areas)
    return labelled.groupBy("area", parse_year("year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_papers")
    )


AREA_YEAR_COUNTS_SQL = f"""
SELECT COALESCE(v.area, 'Unknown') AS area, {YEAR_OF_INPROCEEDINGS} AS year, CAST(count(*) AS BIGINT) AS n_papers
FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
GROUP BY 1, 2
"""


def papers_per_area_decade(inproceedings: DataFrame, venue_areas: DataFrame, areas=ALL_AREAS) -> DataFrame:
    """``(area, decade, n_papers)``: the 35 cells of five areas by seven decades, zeros included."""
    labelled = with_venue_area(inproceedings.select("booktitle", "year"), venue_areas)
    conf = labelled.select("area", decade_label(parse_year("year")).alias("decade")).where(
        F.col("decade").isNotNull()
    )
    counts = conf.groupBy("area", "decade").agg(F.count(F.lit(1)).alias("n_papers"))
    schema = StructType([StructField("area", StringType()), StructField("decade", StringType())])
    grid = [(a, d) for a in areas for d in decade_labels()]
    return zero_filled(inproceedings.sparkSession, counts, ["area", "decade"], grid, schema, "n_papers")


PAPERS_PER_AREA_DECADE_SQL = WITH_PUBS + f""",
grid AS (
    SELECT a.area, d.decade
    FROM (VALUES ('Database'), ('Theory'), ('Systems'), ('ML-AI'), ('Unknown')) a(area), {_DECADES_SQL}
)
SELECT g.area, g.decade, CAST(count(p._id) AS BIGINT) AS n_papers
FROM grid g LEFT JOIN pubs p ON p.source = 'inproceedings' AND g.area = p.area AND g.decade = p.decade
GROUP BY g.area, g.decade
"""


def papers_by_team_size(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, n_authors, n_papers)``: papers per number of listed (non-null) authors."""
    pubs = bare_publications(articles, inproceedings)
    return pubs.groupBy("source", team_size("authors").cast("int").alias("n_authors")).agg(
        F.count(F.lit(1)).alias("n_papers")
    )


_TEAM_SQL = "COALESCE(len(list_filter(authors, lambda x: x IS NOT NULL)), 0)"

PAPERS_BY_TEAM_SIZE_SQL = WITH_PUBS + f"""
SELECT source, CAST({_TEAM_SQL} AS INTEGER) AS n_authors, CAST(count(*) AS BIGINT) AS n_papers
FROM pubs GROUP BY 1, 2
"""


def team_size_by_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, decade, n_papers, avg_authors, solo_share)`` per collection and decade."""
    pubs = bare_publications(articles, inproceedings).where(F.col("decade").isNotNull())
    size = team_size("authors")
    return pubs.groupBy("source", "decade").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.avg(size).cast("double").alias("avg_authors"),
        (F.count_if(size == 1) / F.count(F.lit(1))).cast("double").alias("solo_share"),
    )


TEAM_SIZE_BY_DECADE_SQL = WITH_PUBS + f"""
SELECT source, decade, CAST(count(*) AS BIGINT) AS n_papers,
       CAST(avg({_TEAM_SQL}) AS DOUBLE) AS avg_authors,
       CAST(count(*) FILTER (WHERE {_TEAM_SQL} = 1) AS DOUBLE) / count(*) AS solo_share
FROM pubs WHERE decade IS NOT NULL GROUP BY source, decade
"""


def journal_share_by_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(decade, n_article, n_inproceedings, journal_share)`` for the seven decades."""
    pubs = bare_publications(articles, inproceedings).where(F.col("decade").isNotNull())
    counts = pubs.groupBy("decade").agg(
        F.count_if(F.col("source") == ARTICLE).alias("n_article"),
        F.count_if(F.col("source") == INPROCEEDINGS_SOURCE).alias("n_inproceedings"),
    )
    spark = articles.sparkSession
    grid = literal_table(spark, [(d,) for d in decade_labels()], StructType([StructField("decade", StringType())]))
    filled = grid.join(counts, ["decade"], "left").select(
        "decade",
        F.coalesce("n_article", F.lit(0)).cast("bigint").alias("n_article"),
        F.coalesce("n_inproceedings", F.lit(0)).cast("bigint").alias("n_inproceedings"),
    )
    total = F.col("n_article") + F.col("n_inproceedings")
    return filled.withColumn(
        "journal_share", F.when(total > 0, F.col("n_article").cast("double") / total)
    )


JOURNAL_SHARE_BY_DECADE_SQL = WITH_PUBS + f"""
SELECT d.decade,
       CAST(count(p._id) FILTER (WHERE p.source = 'article') AS BIGINT) AS n_article,
       CAST(count(p._id) FILTER (WHERE p.source = 'inproceedings') AS BIGINT) AS n_inproceedings,
       CASE WHEN count(p._id) > 0
            THEN CAST(count(p._id) FILTER (WHERE p.source = 'article') AS DOUBLE) / count(p._id) END
            AS journal_share
FROM {_DECADES_SQL} LEFT JOIN pubs p ON p.decade = d.decade
GROUP BY d.decade
"""
