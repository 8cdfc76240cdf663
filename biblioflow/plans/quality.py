"""Data-quality reports: bad years, per-paper problems, duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import WHITE_SPACE_CLASS, is_bad_year, named_authors, strip_white_space
from biblioflow.operators.lookup import join_unique
from biblioflow.plans.sql_common import WS
from biblioflow.session import materialize
from biblioflow.sources.schemas import ARTICLE, INPROCEEDINGS_SOURCE


def _both(articles: DataFrame, inproceedings: DataFrame, cols: list[str]) -> DataFrame:
    a = articles.select(F.lit(ARTICLE).alias("source"), *cols)
    i = inproceedings.select(F.lit(INPROCEEDINGS_SOURCE).alias("source"), *cols)
    return a.unionByName(i)


def quarantine_bad_years(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, year)``: papers whose stored year is present but not a whole number."""
    both = _both(articles, inproceedings, ["_id", "year"])
    return both.where(is_bad_year("year"))


def good_years(papers: DataFrame) -> DataFrame:
    """The papers a quarantine leaves in place: null or whole-number years."""
    return papers.where(~is_bad_year("year"))


_TRIM_YEAR = f"regexp_replace(year, '^{WS}+|{WS}+$', '', 'g')"

QUARANTINE_BAD_YEARS_SQL = f"""
SELECT * FROM (
    SELECT 'article' AS source, _id, year FROM articles
    UNION ALL
    SELECT 'inproceedings', _id, year FROM inproceedings
) WHERE year IS NOT NULL AND NOT regexp_full_match({_TRIM_YEAR}, '[0-9]+')
"""

# Problem names reported by validate_papers, in check order.
PROBLEMS = (
    "null_authors",
    "empty_authors",
    "null_author_entry",
    "repeated_author",
    "missing_year",
    "bad_year",
    "missing_venue",
)


def validate_papers(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, problem)``: one row per problem found on a paper.

    All checks run as one array expression per row, exploded once; nothing is
    shuffled.
    """
    a = articles.select(
        F.lit(ARTICLE).alias("source"), "_id", "year", "authors", F.lit(False).alias("_no_venue")
    )
    i = inproceedings.select(
        F.lit(INPROCEEDINGS_SOURCE).alias("source"), "_id", "year", "authors",
        F.col("booktitle").isNull().alias("_no_venue"),
    )
    both = a.unionByName(i)
    authors = F.col("authors")
    names = named_authors(authors)
    checks = {
        "null_authors": authors.isNull(),
        "empty_authors": F.size(authors) == 0,
        "null_author_entry": F.exists(authors, lambda x: x.isNull()),
        "repeated_author": F.size(F.array_distinct(names)) < F.size(names),
        "missing_year": F.col("year").isNull(),
        "bad_year": is_bad_year("year"),
        "missing_venue": F.col("_no_venue"),
    }
    found = F.array(*[F.when(F.coalesce(checks[p], F.lit(False)), F.lit(p)) for p in PROBLEMS])
    rows = both.select("source", "_id", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("problem"))
    return rows


VALIDATE_PAPERS_SQL = f"""
WITH both_ AS (
    SELECT 'article' AS source, _id, year, authors, false AS no_venue FROM articles
    UNION ALL
    SELECT 'inproceedings', _id, year, authors, booktitle IS NULL FROM inproceedings
),
checks AS (
    SELECT source, _id, 'null_authors' AS problem FROM both_ WHERE authors IS NULL
    UNION ALL SELECT source, _id, 'empty_authors' FROM both_ WHERE len(authors) = 0
    UNION ALL SELECT source, _id, 'null_author_entry' FROM both_
        WHERE len(list_filter(authors, lambda x: x IS NULL)) > 0
    UNION ALL SELECT source, _id, 'repeated_author' FROM both_
        WHERE len(list_distinct(list_filter(authors, lambda x: x IS NOT NULL)))
              < len(list_filter(authors, lambda x: x IS NOT NULL))
    UNION ALL SELECT source, _id, 'missing_year' FROM both_ WHERE year IS NULL
    UNION ALL SELECT source, _id, 'bad_year' FROM both_
        WHERE year IS NOT NULL AND NOT regexp_full_match({_TRIM_YEAR}, '[0-9]+')
    UNION ALL SELECT source, _id, 'missing_venue' FROM both_ WHERE no_venue
)
SELECT source, _id, problem FROM checks
"""


def title_key(title) -> F.Column:
    """Lower-cased title with white space runs collapsed to one space and ends trimmed."""
    collapsed = F.regexp_replace(F.lower(title), rf"{WHITE_SPACE_CLASS}+", " ")
    return strip_white_space(collapsed)


def duplicate_papers(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, group_id, n_records)`` for records sharing title, year and author list.

    The match key is a digest of the normalised title, year text and exact
    author list, so groups are the classes of one key.  Group sizes and ids
    are a partial aggregation joined back to the records; keys shared by very many
    records are joined apart, so no task gathers them.
    """
    both = _both(articles, inproceedings, ["_id", "title", "year", "authors"])
    keyed = both.where(
        F.col("title").isNotNull() & F.col("year").isNotNull() & F.col("authors").isNotNull()
    )
    parts = F.to_json(F.struct("source", title_key(F.col("title")).alias("title"), "year", "authors"))
    keyed = materialize(keyed.select("source", "_id", F.sha2(parts, 256).alias("_key")), "paper_keys")
    groups = keyed.groupBy("_key").agg(
        F.min("_id").alias("group_id"), F.count(F.lit(1)).alias("n_records")
    ).where(F.col("n_records") >= 2)
    return join_unique(keyed, groups, "_key").select("source", "_id", "group_id", "n_records")


DUPLICATE_PAPERS_SQL = f"""
WITH both_ AS (
    SELECT 'article' AS source, _id, title, year, authors FROM articles
    UNION ALL
    SELECT 'inproceedings', _id, title, year, authors FROM inproceedings
),
keyed AS (
    SELECT source, _id, year, authors,
           regexp_replace(regexp_replace(lower(title), '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS t
    FROM both_ WHERE title IS NOT NULL AND year IS NOT NULL AND authors IS NOT NULL
),
g AS (
    SELECT source, _id,
           min(_id) OVER (PARTITION BY source, t, year, authors) AS group_id,
           CAST(count(*) OVER (PARTITION BY source, t, year, authors) AS BIGINT) AS n_records
    FROM keyed
)
SELECT * FROM g WHERE n_records >= 2
"""
