"""The eight bibliography reports: counts, author rankings and collaboration.

Every function takes DataFrames and returns a lazy DataFrame.  The report
constants (target area, k, year bounds) are keyword arguments whose defaults
are the standard report settings.  Areas come from the venue taxonomy, or from
the ``area`` stored on the papers where ``venue_areas`` is None.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from biblioflow.functions.columns import FIRST_DECADE_YEAR, LAST_DECADE_YEAR, decade_label, decade_labels, parse_year
from biblioflow.operators.classify import papers_of_areas, with_area
from biblioflow.operators.coauthors import decade_links, degree
from biblioflow.operators.publications import author_entries, bare_publications, publications
from biblioflow.operators.ranking import top_k, zero_filled
from biblioflow.plans.sql_common import WITH_PUBS
from biblioflow.sources.schemas import (
    ALL_AREAS,
    ARTICLE,
    INPROCEEDINGS_SOURCE,
    NAMED_AREAS,
    UNKNOWN_AREA,
)

YEARS = (FIRST_DECADE_YEAR, LAST_DECADE_YEAR)

# ---------------------------------------------------------------- counts


def publication_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, n_papers)``: rows of each collection; an empty table gives 0."""

    def count(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_papers")).select(
            F.lit(source).alias("source"), "n_papers"
        )

    return count(articles, ARTICLE).unionByName(count(inproceedings, INPROCEEDINGS_SOURCE))


PUBLICATION_COUNTS_SQL = """
SELECT 'article' AS source, CAST(count(*) AS BIGINT) AS n_papers FROM articles
UNION ALL
SELECT 'inproceedings', CAST(count(*) AS BIGINT) FROM inproceedings
"""


def papers_per_area(inproceedings: DataFrame, venue_areas: DataFrame | None, areas=ALL_AREAS) -> DataFrame:
    """``(area, n_papers)`` for each of the five areas, zeros included."""
    counts = with_area(inproceedings, venue_areas).groupBy("area").agg(F.count(F.lit(1)).alias("n_papers"))
    spark = inproceedings.sparkSession
    schema = StructType([StructField("area", StringType())])
    return zero_filled(spark, counts, ["area"], [(a,) for a in areas], schema, "n_papers")


PAPERS_PER_AREA_SQL = """
WITH labelled AS (
    SELECT COALESCE(v.area, 'Unknown') AS area
    FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
),
grid(area) AS (VALUES ('Database'), ('Theory'), ('Systems'), ('ML-AI'), ('Unknown'))
SELECT g.area, CAST(count(l.area) AS BIGINT) AS n_papers
FROM grid g LEFT JOIN labelled l ON g.area = l.area
GROUP BY g.area
"""


def papers_per_decade(articles: DataFrame, inproceedings: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """``(source, decade, n_papers)`` for both collections and each decade of ``years``, zeros included."""
    pubs = bare_publications(articles, inproceedings, years)
    counts = (
        pubs.where(F.col("decade").isNotNull())
        .groupBy("source", "decade")
        .agg(F.count(F.lit(1)).alias("n_papers"))
    )
    schema = StructType([StructField("source", StringType()), StructField("decade", StringType())])
    grid = [(s, d) for s in (ARTICLE, INPROCEEDINGS_SOURCE) for d in decade_labels(*years)]
    return zero_filled(articles.sparkSession, counts, ["source", "decade"], grid, schema, "n_papers")


PAPERS_PER_DECADE_SQL = WITH_PUBS + """,
grid AS (
    SELECT s.source, d.decade
    FROM (VALUES ('article'), ('inproceedings')) s(source),
         (VALUES ('1950s'), ('1960s'), ('1970s'), ('1980s'), ('1990s'), ('2000s'), ('2010s')) d(decade)
)
SELECT g.source, g.decade, CAST(count(p._id) AS BIGINT) AS n_papers
FROM grid g LEFT JOIN pubs p ON g.source = p.source AND g.decade = p.decade
GROUP BY g.source, g.decade
"""

# ---------------------------------------------------------------- authors


def top_authors_in_area(
    inproceedings: DataFrame, venue_areas: DataFrame | None, area: str = "Database", k: int = 20
) -> DataFrame:
    """``(author, n_papers)``: the ``k`` authors with most entries on papers of ``area``.

    Papers are restricted to the area's venues by a broadcast join before
    the author lists are exploded, so only that area's entries are shuffled.
    """
    papers = papers_of_areas(inproceedings, venue_areas, [area], "authors")
    counts = author_entries(papers).groupBy("author").agg(F.count(F.lit(1)).alias("n_papers"))
    return top_k(counts, [F.desc("n_papers"), F.asc("author")], k)


TOP_AUTHORS_IN_AREA_SQL = WITH_PUBS + """
SELECT author, CAST(count(*) AS BIGINT) AS n_papers
FROM entries WHERE source = 'inproceedings' AND area = 'Database'
GROUP BY author ORDER BY n_papers DESC, author LIMIT 20
"""


def named_area_entries(inproceedings: DataFrame, venue_areas: DataFrame | None, areas=NAMED_AREAS) -> DataFrame:
    """``(author, area)`` per author entry on conference papers of the named areas."""
    return author_entries(papers_of_areas(inproceedings, venue_areas, areas, "authors"), ["area"])


def areas_by_author(inproceedings: DataFrame, venue_areas: DataFrame, areas=NAMED_AREAS) -> DataFrame:
    """``(author, area)``: each distinct named area an author published in."""
    return named_area_entries(inproceedings, venue_areas, areas).select("author", "area").distinct()


def authors_in_two_areas(
    inproceedings: DataFrame, venue_areas: DataFrame, n_areas: int = 2
) -> DataFrame:
    """``(n_authors)``: authors whose conference papers span exactly ``n_areas`` named areas."""
    per_author = areas_by_author(inproceedings, venue_areas).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_areas")
    )
    return per_author.where(F.col("n_areas") == n_areas).agg(F.count(F.lit(1)).alias("n_authors"))


AUTHORS_IN_TWO_AREAS_SQL = WITH_PUBS + """
SELECT CAST(count(*) AS BIGINT) AS n_authors FROM (
    SELECT author FROM entries
    WHERE source = 'inproceedings' AND area IN ('Database', 'Theory', 'Systems', 'ML-AI')
    GROUP BY author HAVING count(DISTINCT area) = 2
)
"""


def author_source_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_journal, n_conference, n_total)`` entries per author, repeats counted."""
    pubs = publications(articles.select("_id", "year", "authors"), inproceedings.select("_id", "year", "authors"))
    entries = author_entries(pubs, ["source"])
    counts = entries.groupBy("author").agg(
        F.count_if(F.col("source") == ARTICLE).alias("n_journal"),
        F.count_if(F.col("source") == INPROCEEDINGS_SOURCE).alias("n_conference"),
    )
    return counts.withColumn("n_total", F.col("n_journal") + F.col("n_conference"))


AUTHOR_SOURCE_COUNTS_SQL = WITH_PUBS + """
SELECT author,
       CAST(count(*) FILTER (WHERE source = 'article') AS BIGINT) AS n_journal,
       CAST(count(*) FILTER (WHERE source = 'inproceedings') AS BIGINT) AS n_conference,
       CAST(count(*) AS BIGINT) AS n_total
FROM entries GROUP BY author
"""


def journal_leaning_authors(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(n_authors)``: authors with strictly more journal than conference entries."""
    counts = author_source_counts(articles, inproceedings)
    return counts.where(F.col("n_journal") > F.col("n_conference")).agg(
        F.count(F.lit(1)).alias("n_authors")
    )


JOURNAL_LEANING_AUTHORS_SQL = WITH_PUBS + """
SELECT CAST(count(*) AS BIGINT) AS n_authors FROM (
    SELECT author FROM entries GROUP BY author
    HAVING count(*) FILTER (WHERE source = 'article') > count(*) FILTER (WHERE source = 'inproceedings')
)
"""


def cohort_recent_counts(
    articles: DataFrame,
    inproceedings: DataFrame,
    venue_areas: DataFrame,
    area: str = "Database",
    since: int = 2000,
) -> DataFrame:
    """``(author, n_papers)`` for every author with a paper in ``area``: entries since ``since``.

    One grouped pass over all author entries computes both the cohort flag
    and the recent count, so cohort members without recent papers keep 0.
    """
    pubs = publications(
        articles.select("_id", "year", "authors"),
        inproceedings.select("_id", "booktitle", "year", "authors"),
        venue_areas,
    )
    entries = author_entries(pubs, ["source", "area", "year"])
    per_author = entries.groupBy("author").agg(
        F.count_if(F.col("year") >= since).alias("n_papers"),
        F.bool_or(F.col("area") == area).alias("_in_cohort"),
    )
    return per_author.where("_in_cohort").select("author", "n_papers")


COHORT_RECENT_COUNTS_SQL = WITH_PUBS + """
SELECT author, CAST(count(*) FILTER (WHERE year >= 2000) AS BIGINT) AS n_papers
FROM entries GROUP BY author
HAVING bool_or(source = 'inproceedings' AND area = 'Database')
"""


def top_recent_authors(
    articles: DataFrame,
    inproceedings: DataFrame,
    venue_areas: DataFrame,
    area: str = "Database",
    since: int = 2000,
    k: int = 5,
) -> DataFrame:
    """``(author, n_papers)``: the ``k`` cohort members with most entries since ``since``."""
    counts = cohort_recent_counts(articles, inproceedings, venue_areas, area, since)
    return top_k(counts, [F.desc("n_papers"), F.asc("author")], k)


TOP_RECENT_AUTHORS_SQL = COHORT_RECENT_COUNTS_SQL + "ORDER BY n_papers DESC, author LIMIT 5\n"

# ---------------------------------------------------------------- collaboration


def collaborator_degree(articles: DataFrame, inproceedings: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """``(author, decade, n_collaborators)``: distinct co-authors per author and decade."""
    return degree(decade_links(bare_publications(articles, inproceedings, years)), ["decade"])


COLLABORATOR_DEGREE_SQL = WITH_PUBS + """
SELECT author, decade, CAST(count(*) AS BIGINT) AS n_collaborators FROM (
    SELECT author_a AS author, decade FROM links WHERE decade IS NOT NULL
    UNION ALL
    SELECT author_b AS author, decade FROM links WHERE decade IS NOT NULL
) GROUP BY author, decade
"""


def area_memberships(
    inproceedings: DataFrame, venue_areas: DataFrame | None, years: tuple[int, int] = YEARS
) -> DataFrame:
    """``(author, decade, area)``: distinct memberships from conference papers of known area."""
    labelled = with_area(inproceedings, venue_areas, "year", "authors")
    papers = labelled.where(F.col("area") != UNKNOWN_AREA).select(
        "authors", "area", decade_label(parse_year("year"), *years).alias("decade")
    )
    members = author_entries(papers.where(F.col("decade").isNotNull()), ["decade", "area"])
    return members.select("author", "decade", "area").distinct()


AREA_MEMBERSHIPS_SQL = WITH_PUBS + """
SELECT DISTINCT author, decade, area FROM entries
WHERE source = 'inproceedings' AND area <> 'Unknown' AND decade IS NOT NULL
"""


def avg_collaborators(
    articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame | None, years: tuple[int, int] = YEARS
) -> DataFrame:
    """``(decade, area, n_authors, total_collaborators, avg_collaborators)``.

    Members are distinct ``(author, decade, area)`` from conference papers of
    a known area; their collaborator counts come from all papers of that
    decade in both collections.  The inner join drops members without any
    collaborator in the decade, so every average is at least 1.  Degree is
    aggregated before the join, so the join sees one row per key on each side
    and a prolific author cannot skew it.
    """
    members = area_memberships(inproceedings, venue_areas, years)
    degrees = collaborator_degree(articles, inproceedings, years)
    joined = members.join(degrees, ["author", "decade"], "inner")
    out = joined.groupBy("decade", "area").agg(
        F.count(F.lit(1)).alias("n_authors"),
        F.sum("n_collaborators").cast("bigint").alias("total_collaborators"),
    )
    return out.withColumn(
        "avg_collaborators", F.col("total_collaborators").cast("double") / F.col("n_authors")
    ).orderBy("decade", "area")


AVG_COLLABORATORS_SQL = WITH_PUBS + """,
members AS (
    SELECT DISTINCT author, decade, area FROM entries
    WHERE source = 'inproceedings' AND area <> 'Unknown' AND decade IS NOT NULL
),
deg AS (
    SELECT author, decade, count(*) AS n FROM (
        SELECT author_a AS author, decade FROM links WHERE decade IS NOT NULL
        UNION ALL
        SELECT author_b AS author, decade FROM links WHERE decade IS NOT NULL
    ) GROUP BY author, decade
)
SELECT m.decade, m.area, CAST(count(*) AS BIGINT) AS n_authors,
       CAST(sum(d.n) AS BIGINT) AS total_collaborators,
       CAST(sum(d.n) AS DOUBLE) / count(*) AS avg_collaborators
FROM members m JOIN deg d ON m.author = d.author AND m.decade = d.decade
GROUP BY m.decade, m.area ORDER BY m.decade, m.area
"""


def stored_area_report(articles: DataFrame, papers: DataFrame, years: tuple[int, int] = (1950, 2029)) -> DataFrame:
    """``(decade, area, n_papers, n_authors, avg_collaborators)`` from the areas stored on ``papers``.

    One row for each decade and area with a conference paper; areas count as
    they are written, except none and ``Unknown``.  Only authors with a
    collaborator in the decade count; without any, the mean is null.
    """
    counts = (
        papers.where(F.col("area") != UNKNOWN_AREA)
        .select(decade_label(parse_year("year"), *years).alias("decade"), "area")
        .where(F.col("decade").isNotNull())
        .groupBy("decade", "area")
        .agg(F.count(F.lit(1)).alias("n_papers"))
    )
    means = avg_collaborators(articles, papers, None, years)
    return counts.join(means, ["decade", "area"], "left").select(
        "decade", "area", "n_papers", F.coalesce("n_authors", F.lit(0)).cast("long").alias("n_authors"), "avg_collaborators"
    )
