"""Shared pieces of the SQL statements that tests run on DuckDB.

Each report module states, next to its Spark plan, a SQL query over the
tables ``articles``, ``inproceedings``, ``venue_areas`` and ``area_updates``
that computes the same result.  The common table expressions below spell out
the shared rules once: year parsing, decades, venue areas and author entries.
"""

# White space around a year or venue, as an RE2 character class (same set as
# the Spark side: ASCII white space, U+001C..U+001F, U+0085, Unicode separators).
WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _year(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({trimmed}, '[0-9]+') THEN TRY_CAST({trimmed} AS INTEGER) END"


YEAR_OF_ARTICLE = _year("a.year")
YEAR_OF_INPROCEEDINGS = _year("i.year")

# pubs: both collections with source, area (null for articles), parsed year,
# decade and the stored author list.  entries: one row per non-null entry.
PUBS_CTE = f"""
labelled AS (
    SELECT i.*, COALESCE(v.area, 'Unknown') AS venue_area
    FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
),
pubs0 AS (
    SELECT 'article' AS source, a._id, CAST(NULL AS VARCHAR) AS area,
           {YEAR_OF_ARTICLE} AS year, a.authors
    FROM articles a
    UNION ALL
    SELECT 'inproceedings' AS source, i._id, i.venue_area AS area,
           {YEAR_OF_INPROCEEDINGS} AS year, i.authors
    FROM labelled i
),
pubs AS (
    SELECT *, CASE WHEN year BETWEEN 1950 AND 2019
                   THEN CAST(year - year % 10 AS VARCHAR) || 's' END AS decade
    FROM pubs0
),
entries AS (
    SELECT * FROM (
        SELECT source, _id, area, year, decade,
               unnest(authors) AS author,
               unnest(generate_series(1, len(authors))) AS position
        FROM pubs
    ) WHERE author IS NOT NULL
),
paper_names AS (
    SELECT DISTINCT source, _id, decade, year, author FROM entries
),
links AS (
    SELECT DISTINCT x.author AS author_a, y.author AS author_b, x.decade
    FROM paper_names x JOIN paper_names y
      ON x.source = y.source AND x._id = y._id AND x.author < y.author
),
all_links AS (
    SELECT DISTINCT author_a, author_b FROM links
)
"""

WITH_PUBS = "WITH " + PUBS_CTE.strip() + "\n"
