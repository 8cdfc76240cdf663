"""The single dataflow steps the reports are built from, each usable on its own.

Every function takes the bibliography DataFrames and returns a lazy
DataFrame showing one step over the whole data: a projection, a filter, a
scalar function, a generator, a join, an aggregation, a sort or a set
operation.  The reports compose the same steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import decade_label, parse_year, team_size
from biblioflow.operators.classify import with_venue_area
from biblioflow.operators.coauthors import decade_links, mirrored, unordered_pairs
from biblioflow.operators.publications import author_entries, publications
from biblioflow.operators.ranking import top_k
from biblioflow.plans import reports
from biblioflow.plans.sql_common import WITH_PUBS
from biblioflow.sources.schemas import ARTICLE, INPROCEEDINGS_SOURCE, UNKNOWN_AREA


def _pubs(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame | None = None) -> DataFrame:
    cols = ["_id", "year", "authors"]
    conf = inproceedings.select(*cols, "booktitle") if venue_areas is not None else inproceedings.select(*cols)
    return publications(articles.select(*cols), conf, venue_areas)


# ---------------------------------------------------------------- projections and filters


def project_fields(inproceedings: DataFrame) -> DataFrame:
    """``(_id, venue, year)``: picked and renamed fields; only they are read."""
    return inproceedings.select("_id", F.col("booktitle").alias("venue"), "year")


def derive_area(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """Conference papers with the derived ``area`` column (not stored)."""
    return with_venue_area(inproceedings, venue_areas)


def filter_area(inproceedings: DataFrame, venue_areas: DataFrame, area: str = "Database") -> DataFrame:
    """Conference papers whose derived area equals ``area`` exactly."""
    return with_venue_area(inproceedings, venue_areas).where(F.col("area") == area)


def filter_known(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(_id, area, decade)`` of conference papers with a known area and a decade."""
    labelled = with_venue_area(inproceedings.select("_id", "booktitle", "year"), venue_areas)
    with_decade = labelled.select("_id", "area", decade_label(parse_year("year")).alias("decade"))
    return with_decade.where((F.col("area") != UNKNOWN_AREA) & F.col("decade").isNotNull())


def filter_has_year(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, year)`` of papers with a stored year (any text)."""
    raw = _raw_years(articles, inproceedings)
    return raw.where(F.col("raw_year").isNotNull()).select("source", "_id", F.col("raw_year").alias("year"))


def _raw_years(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    a = articles.select(F.lit(ARTICLE).alias("source"), "_id", F.col("year").alias("raw_year"))
    i = inproceedings.select(F.lit(INPROCEEDINGS_SOURCE).alias("source"), "_id", F.col("year").alias("raw_year"))
    return a.unionByName(i)


def filter_year_range(
    articles: DataFrame, inproceedings: DataFrame, first: int = 2000, last: int | None = None
) -> DataFrame:
    """``(source, _id, year)`` of papers whose parsed year is in ``[first, last]``."""
    pubs = _pubs(articles, inproceedings)
    cond = F.col("year") >= first if last is None else F.col("year").between(first, last)
    return pubs.where(cond).select("source", "_id", "year")


def filter_multi_author(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, n_entries)`` of papers listing more than one author; null entries are none."""
    pubs = _pubs(articles, inproceedings).select("source", "_id", team_size("authors").alias("n_entries"))
    return pubs.where(F.col("n_entries") > 1)


def filter_having(articles: DataFrame, inproceedings: DataFrame, min_entries: int = 10) -> DataFrame:
    """``(author, n_entries)`` of names with at least ``min_entries`` entries."""
    counts = count_by_author(articles, inproceedings)
    return counts.where(F.col("n_entries") >= min_entries)


# ---------------------------------------------------------------- scalar functions and generators


def parsed_years(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, year_text, year, decade)``: the year rule applied to every paper."""
    raw = _raw_years(articles, inproceedings)
    year = parse_year("raw_year")
    parsed = raw.select("source", "_id", F.col("raw_year").alias("year_text"), year.alias("year"))
    return parsed.withColumn("decade", decade_label("year"))


def compare_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_journal, n_conference, journal_leaning)`` with the strict comparison."""
    counts = reports.author_source_counts(articles, inproceedings)
    return counts.select(
        "author", "n_journal", "n_conference", (F.col("n_journal") > F.col("n_conference")).alias("journal_leaning")
    )


def explode_authors(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, position, author)``: one row per non-null entry, repeats kept."""
    return author_entries(_pubs(articles, inproceedings), ["source", "_id"])


def explode_with_context(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(author, area, decade)`` per entry of conference papers with a known area and decade."""
    labelled = with_venue_area(inproceedings.select("booktitle", "year", "authors"), venue_areas)
    papers = labelled.select(
        "authors", "area", decade_label(parse_year("year")).alias("decade")
    ).where((F.col("area") != UNKNOWN_AREA) & F.col("decade").isNotNull())
    return author_entries(papers, ["area", "decade"]).select("author", "area", "decade")


def coauthor_pairs(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, coauthor, decade)`` for every ordered pair of different names on each paper."""
    pairs = unordered_pairs(_pubs(articles, inproceedings), ["decade"], F.col("decade").isNotNull())
    return mirrored(pairs, ["decade"])


# ---------------------------------------------------------------- joins


def join_membership_degree(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(author, decade, area, n_collaborators)``: memberships inner-joined to degrees."""
    members = reports.area_memberships(inproceedings, venue_areas)
    degrees = reports.collaborator_degree(articles, inproceedings)
    return members.join(degrees, ["author", "decade"], "inner")


def join_aggregates(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(decade, area, n_authors, total_collaborators)``: a count joined one-to-one to a sum."""
    joined = join_membership_degree(articles, inproceedings, venue_areas)
    counts = joined.groupBy("decade", "area").agg(F.count(F.lit(1)).alias("n_authors"))
    sums = joined.groupBy("decade", "area").agg(F.sum("n_collaborators").cast("bigint").alias("total_collaborators"))
    return counts.join(sums, ["decade", "area"], "inner")


def outer_join_author_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_journal, n_conference)``: a full outer join, a missing side counting 0."""
    journal = author_entries(articles.select("authors")).groupBy("author").agg(F.count(F.lit(1)).alias("n_journal"))
    conference = author_entries(inproceedings.select("authors")).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_conference")
    )
    joined = journal.join(conference, "author", "full")
    return joined.select(
        "author",
        F.coalesce("n_journal", F.lit(0)).cast("bigint").alias("n_journal"),
        F.coalesce("n_conference", F.lit(0)).cast("bigint").alias("n_conference"),
    )


# ---------------------------------------------------------------- aggregations


def count_by_author(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_entries)``: entries per name over both collections."""
    return explode_authors(articles, inproceedings).groupBy("author").agg(F.count(F.lit(1)).alias("n_entries"))


def sum_by_key(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, decade, n_entries)``: author entries summed per collection and decade."""
    pubs = _pubs(articles, inproceedings).where(F.col("decade").isNotNull())
    sizes = pubs.select("source", "decade", team_size("authors").alias("k"))
    return sizes.groupBy("source", "decade").agg(F.sum("k").cast("bigint").alias("n_entries"))


def avg_by_key(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(decade, area, avg_collaborators)``: the mean degree of members per cell."""
    joined = join_membership_degree(articles, inproceedings, venue_areas)
    return joined.groupBy("decade", "area").agg(F.avg("n_collaborators").alias("avg_collaborators"))


# ---------------------------------------------------------------- sorts and set operations


def top_k_authors(articles: DataFrame, inproceedings: DataFrame, k: int = 20) -> DataFrame:
    """``(author, n_entries)``: the ``k`` names with most entries, ties by name."""
    return top_k(count_by_author(articles, inproceedings), [F.desc("n_entries"), F.asc("author")], k)


def sort_by_key(articles: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """The decade and area cells of the collaboration report, totally sorted by key."""
    return avg_by_key(articles, inproceedings, venue_areas).orderBy("decade", "area")


def union_all(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, year, authors)``: the bag union of both collections."""
    a = articles.select(F.lit(ARTICLE).alias("source"), "_id", "year", "authors")
    i = inproceedings.select(F.lit(INPROCEEDINGS_SOURCE).alias("source"), "_id", "year", "authors")
    return a.unionByName(i)


def distinct_rows(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(author, area)``: distinct pairs of a name and a named area it published in."""
    return reports.areas_by_author(inproceedings, venue_areas)


def union_distinct(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author_a, author_b, decade)``: set union of conference and journal links per decade."""
    pubs = _pubs(articles, inproceedings)
    conf = decade_links(pubs.where(F.col("source") == INPROCEEDINGS_SOURCE))
    jour = decade_links(pubs.where(F.col("source") == ARTICLE))
    return conf.unionByName(jour).distinct()


# ---------------------------------------------------------------- the same steps in SQL

PROJECT_FIELDS_SQL = "SELECT _id, booktitle AS venue, year FROM inproceedings"

FILTER_AREA_SQL = """
SELECT i.*, v.area FROM inproceedings i JOIN venue_areas v ON i.booktitle = v.booktitle
WHERE v.area = 'Database'
"""

FILTER_KNOWN_SQL = WITH_PUBS + """
SELECT _id, area, decade FROM pubs
WHERE source = 'inproceedings' AND area <> 'Unknown' AND decade IS NOT NULL
"""

FILTER_HAS_YEAR_SQL = """
SELECT 'article' AS source, _id, year FROM articles WHERE year IS NOT NULL
UNION ALL
SELECT 'inproceedings', _id, year FROM inproceedings WHERE year IS NOT NULL
"""

FILTER_YEAR_RANGE_SQL = WITH_PUBS + "SELECT source, _id, year FROM pubs WHERE year >= 2000"

FILTER_MULTI_AUTHOR_SQL = WITH_PUBS + """
SELECT source, _id, CAST(count(*) AS INTEGER) AS n_entries FROM entries GROUP BY source, _id HAVING count(*) > 1
"""

COUNT_BY_AUTHOR_SQL = WITH_PUBS + """
SELECT author, CAST(count(*) AS BIGINT) AS n_entries FROM entries GROUP BY author
"""

FILTER_HAVING_SQL = COUNT_BY_AUTHOR_SQL + "HAVING count(*) >= 10\n"

PARSE_YEAR_SQL = WITH_PUBS + """
SELECT p.source, p._id, r.year_text, p.year, p.decade FROM pubs p JOIN (
    SELECT 'article' AS source, _id, year AS year_text FROM articles
    UNION ALL SELECT 'inproceedings', _id, year FROM inproceedings
) r ON p.source = r.source AND p._id = r._id
"""

DECADE_LABEL_SQL = WITH_PUBS + "SELECT source, _id, decade FROM pubs"

COMPARE_COUNTS_SQL = WITH_PUBS + """
SELECT author,
       CAST(count(*) FILTER (WHERE source = 'article') AS BIGINT) AS n_journal,
       CAST(count(*) FILTER (WHERE source = 'inproceedings') AS BIGINT) AS n_conference,
       count(*) FILTER (WHERE source = 'article') > count(*) FILTER (WHERE source = 'inproceedings')
           AS journal_leaning
FROM entries GROUP BY author
"""

EXPLODE_AUTHORS_SQL = WITH_PUBS + """
SELECT source, _id, CAST(position AS INTEGER) AS position, author FROM entries
"""

EXPLODE_WITH_CONTEXT_SQL = WITH_PUBS + """
SELECT author, area, decade FROM entries
WHERE source = 'inproceedings' AND area <> 'Unknown' AND decade IS NOT NULL
"""

COAUTHOR_PAIRS_SQL = WITH_PUBS + """
SELECT x.author, y.author AS coauthor, x.decade
FROM paper_names x JOIN paper_names y ON x.source = y.source AND x._id = y._id AND x.author <> y.author
WHERE x.decade IS NOT NULL
"""

OUTER_JOIN_AUTHOR_COUNTS_SQL = WITH_PUBS + """
SELECT author,
       CAST(count(*) FILTER (WHERE source = 'article') AS BIGINT) AS n_journal,
       CAST(count(*) FILTER (WHERE source = 'inproceedings') AS BIGINT) AS n_conference
FROM entries GROUP BY author
"""

SUM_BY_KEY_SQL = WITH_PUBS + """
SELECT source, decade,
       CAST(sum(COALESCE(len(list_filter(authors, lambda a: a IS NOT NULL)), 0)) AS BIGINT) AS n_entries
FROM pubs WHERE decade IS NOT NULL GROUP BY source, decade
"""

TOP_K_SQL = COUNT_BY_AUTHOR_SQL + "ORDER BY n_entries DESC, author LIMIT 20\n"

UNION_ALL_SQL = """
SELECT 'article' AS source, _id, year, authors FROM articles
UNION ALL
SELECT 'inproceedings', _id, year, authors FROM inproceedings
"""

DISTINCT_ROWS_SQL = WITH_PUBS + """
SELECT DISTINCT author, area FROM entries
WHERE source = 'inproceedings' AND area IN ('Database', 'Theory', 'Systems', 'ML-AI')
"""

UNION_DISTINCT_SQL = WITH_PUBS + "SELECT DISTINCT author_a, author_b, decade FROM links WHERE decade IS NOT NULL"

JOIN_MEMBERSHIP_DEGREE_SQL = WITH_PUBS + """,
members AS (
    SELECT DISTINCT author, decade, area FROM entries
    WHERE source = 'inproceedings' AND area <> 'Unknown' AND decade IS NOT NULL
),
deg AS (
    SELECT author, decade, CAST(count(*) AS BIGINT) AS n_collaborators FROM (
        SELECT author_a AS author, decade FROM links WHERE decade IS NOT NULL
        UNION ALL
        SELECT author_b AS author, decade FROM links WHERE decade IS NOT NULL
    ) GROUP BY author, decade
)
SELECT m.author, m.decade, m.area, d.n_collaborators
FROM members m JOIN deg d ON m.author = d.author AND m.decade = d.decade
"""

JOIN_AGGREGATES_SQL = f"""
WITH j AS ({JOIN_MEMBERSHIP_DEGREE_SQL})
SELECT decade, area, CAST(count(*) AS BIGINT) AS n_authors, CAST(sum(n_collaborators) AS BIGINT) AS total_collaborators
FROM j GROUP BY decade, area
"""

AVG_BY_KEY_SQL = f"""
WITH j AS ({JOIN_MEMBERSHIP_DEGREE_SQL})
SELECT decade, area, avg(n_collaborators) AS avg_collaborators FROM j GROUP BY decade, area
"""

SORT_BY_KEY_SQL = AVG_BY_KEY_SQL + "ORDER BY decade, area\n"
