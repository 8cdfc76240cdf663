"""Author reports: areas, main area and its changes, rankings, careers, name variants.

Per-author aggregates always start from author entries and aggregate with
partial (map-side) combining, so a name on a third of all papers costs one
pre-aggregated row per task, not one shuffle row per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from biblioflow.functions.columns import decade_label, distinct_names, parse_year
from biblioflow.functions.text import name_key
from biblioflow.operators.classify import taxonomy_lookup
from biblioflow.operators.publications import author_entries, bare_publications
from biblioflow.operators.ranking import top_k_per_group, zero_filled
from biblioflow.plans.reports import areas_by_author, named_area_entries
from biblioflow.plans.sql_common import WITH_PUBS
from biblioflow.sources.schemas import ARTICLE, NAMED_AREAS

_NAMED_SQL = "('Database', 'Theory', 'Systems', 'ML-AI')"


def paper_authors(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(source, _id, year, decade, author, n_names)``: each distinct name of each paper once."""
    pubs = bare_publications(articles, inproceedings).select(
        "source", "_id", "year", "decade", distinct_names("authors").alias("names")
    )
    return pubs.select(
        "source", "_id", "year", "decade", F.size("names").alias("n_names"), F.explode("names").alias("author")
    )


# ---------------------------------------------------------------- areas


def areas_per_author(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(author, n_areas, areas)``: the sorted named areas of each author's conference papers."""
    pairs = areas_by_author(inproceedings, venue_areas)
    per_author = pairs.groupBy("author").agg(F.array_sort(F.collect_list("area")).alias("areas"))
    return per_author.select("author", F.size("areas").cast("bigint").alias("n_areas"), "areas")


AREAS_PER_AUTHOR_SQL = WITH_PUBS + f"""
SELECT author, CAST(count(DISTINCT area) AS BIGINT) AS n_areas, list_sort(list(DISTINCT area)) AS areas
FROM entries WHERE source = 'inproceedings' AND area IN {_NAMED_SQL}
GROUP BY author
"""


def authors_by_area_count(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(n_areas, n_authors)`` for 1 to 4 named areas, zeros included."""
    per_author = areas_by_author(inproceedings, venue_areas).groupBy("author").agg(
        F.count(F.lit(1)).cast("int").alias("n_areas")
    )
    counts = per_author.groupBy("n_areas").agg(F.count(F.lit(1)).alias("n_authors"))
    schema = StructType([StructField("n_areas", IntegerType())])
    grid = [(n,) for n in range(1, len(NAMED_AREAS) + 1)]
    return zero_filled(inproceedings.sparkSession, counts, ["n_areas"], grid, schema, "n_authors")


AUTHORS_BY_AREA_COUNT_SQL = WITH_PUBS + f""",
per_author AS (
    SELECT author, count(DISTINCT area) AS n FROM entries
    WHERE source = 'inproceedings' AND area IN {_NAMED_SQL} GROUP BY author
)
SELECT CAST(g.n AS INTEGER) AS n_areas, CAST(count(p.author) AS BIGINT) AS n_authors
FROM (VALUES (1), (2), (3), (4)) g(n) LEFT JOIN per_author p ON p.n = g.n
GROUP BY g.n
"""


def area_overlap_authors(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(area_a, area_b, n_authors)`` for the six pairs of named areas, zeros included.

    Each author's area set has at most four entries; the six candidate pairs
    are tested against it in place, so there is no self-join on author.
    """
    sets = areas_by_author(inproceedings, venue_areas).groupBy("author").agg(
        F.collect_set("area").alias("areas")
    )
    ordered = sorted(NAMED_AREAS)
    pairs = [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :]]
    hits = F.array(
        *[
            F.when(F.array_contains("areas", a) & F.array_contains("areas", b), F.struct(F.lit(a).alias("area_a"), F.lit(b).alias("area_b")))
            for a, b in pairs
        ]
    )
    rows = sets.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("p")).select("p.*")
    counts = rows.groupBy("area_a", "area_b").agg(F.count(F.lit(1)).alias("n_authors"))
    schema = StructType([StructField("area_a", StringType()), StructField("area_b", StringType())])
    return zero_filled(inproceedings.sparkSession, counts, ["area_a", "area_b"], pairs, schema, "n_authors")


AREA_OVERLAP_AUTHORS_SQL = WITH_PUBS + f""",
aa AS (SELECT DISTINCT author, area FROM entries WHERE source = 'inproceedings' AND area IN {_NAMED_SQL}),
grid AS (
    SELECT x.a AS area_a, y.a AS area_b
    FROM (VALUES {', '.join(f"('{a}')" for a in NAMED_AREAS)}) x(a),
         (VALUES {', '.join(f"('{a}')" for a in NAMED_AREAS)}) y(a)
    WHERE x.a < y.a
)
SELECT g.area_a, g.area_b, CAST((
    SELECT count(*) FROM aa p JOIN aa q ON p.author = q.author
    WHERE p.area = g.area_a AND q.area = g.area_b) AS BIGINT) AS n_authors
FROM grid g
"""


def _main_area(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Pick, per ``keys``, the area with most entries, ties to the smallest area name."""
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("area").alias("area"))).alias("best"),
        F.sum("n").cast("bigint").alias("n_known"),
    )
    return best.select(
        *keys,
        F.col("best.area").alias("main_area"),
        (-F.col("best.neg")).cast("bigint").alias("n_main"),
        "n_known",
    )


def author_main_area(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(author, main_area, n_main, n_known)`` over entries on named-area conference papers."""
    entries = named_area_entries(inproceedings, venue_areas)
    counts = entries.groupBy("author", "area").agg(F.count(F.lit(1)).alias("n"))
    return _main_area(counts, ["author"]).select("author", "main_area", "n_main", "n_known")


AUTHOR_MAIN_AREA_SQL = WITH_PUBS + f""",
c AS (
    SELECT author, area, count(*) AS n FROM entries
    WHERE source = 'inproceedings' AND area IN {_NAMED_SQL} GROUP BY author, area
)
SELECT author, max(area) FILTER (WHERE r = 1) AS main_area,
       CAST(max(n) FILTER (WHERE r = 1) AS BIGINT) AS n_main, CAST(sum(n) AS BIGINT) AS n_known
FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY n DESC, area) AS r FROM c)
GROUP BY author
"""


def area_migration(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(author, decade_from, area_from, decade_to, area_to)`` where the main area changes."""
    venues = taxonomy_lookup(venue_areas, NAMED_AREAS)
    papers = inproceedings.join(venues, inproceedings["booktitle"] == venues["_venue"], "inner").select(
        "authors", F.col("_venue_area").alias("area"), decade_label(parse_year("year")).alias("decade")
    )
    entries = author_entries(papers.where(F.col("decade").isNotNull()), ["area", "decade"])
    counts = entries.groupBy("author", "decade", "area").agg(F.count(F.lit(1)).alias("n"))
    main = _main_area(counts, ["author", "decade"]).select("author", "decade", "main_area")
    start = F.substring("decade", 1, 4).cast("int")
    prev = main.select(
        "author",
        F.concat((start + 10).cast("string"), F.lit("s")).alias("decade_to"),
        F.col("decade").alias("decade_from"),
        F.col("main_area").alias("area_from"),
    )
    nxt = main.select("author", F.col("decade").alias("decade_to"), F.col("main_area").alias("area_to"))
    joined = prev.join(nxt, ["author", "decade_to"], "inner").where(F.col("area_from") != F.col("area_to"))
    return joined.select("author", "decade_from", "area_from", "decade_to", "area_to")


AREA_MIGRATION_SQL = WITH_PUBS + f""",
c AS (
    SELECT author, decade, area, count(*) AS n FROM entries
    WHERE source = 'inproceedings' AND area IN {_NAMED_SQL} AND decade IS NOT NULL
    GROUP BY author, decade, area
),
m AS (
    SELECT author, decade, area FROM (
        SELECT *, row_number() OVER (PARTITION BY author, decade ORDER BY n DESC, area) AS r FROM c
    ) WHERE r = 1
)
SELECT a.author, a.decade AS decade_from, a.area AS area_from, b.decade AS decade_to, b.area AS area_to
FROM m a JOIN m b ON a.author = b.author
 AND CAST(substr(b.decade, 1, 4) AS INTEGER) = CAST(substr(a.decade, 1, 4) AS INTEGER) + 10
WHERE a.area <> b.area
"""

# ---------------------------------------------------------------- rankings


def top_authors_per_area(inproceedings: DataFrame, venue_areas: DataFrame, k: int = 20) -> DataFrame:
    """``(area, rank, author, n_papers)``: the ``k`` authors with most entries in each named area."""
    entries = named_area_entries(inproceedings, venue_areas)
    counts = entries.groupBy("area", "author").agg(F.count(F.lit(1)).alias("n_papers"))
    ranked = top_k_per_group(counts, ["area"], [F.desc("n_papers"), F.asc("author")], k)
    return ranked.select("area", "rank", "author", "n_papers")


TOP_AUTHORS_PER_AREA_SQL = WITH_PUBS + f"""
SELECT area, CAST(r AS INTEGER) AS rank, author, n_papers FROM (
    SELECT area, author, CAST(count(*) AS BIGINT) AS n_papers,
           row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, author) AS r
    FROM entries WHERE source = 'inproceedings' AND area IN {_NAMED_SQL}
    GROUP BY area, author
) WHERE r <= 20
"""


def top_authors_per_decade(articles: DataFrame, inproceedings: DataFrame, k: int = 10) -> DataFrame:
    """``(decade, rank, author, n_papers)``: the ``k`` authors with most entries in each decade."""
    pubs = bare_publications(articles, inproceedings).where(F.col("decade").isNotNull())
    counts = author_entries(pubs, ["decade"]).groupBy("decade", "author").agg(
        F.count(F.lit(1)).alias("n_papers")
    )
    ranked = top_k_per_group(counts, ["decade"], [F.desc("n_papers"), F.asc("author")], k)
    return ranked.select("decade", "rank", "author", "n_papers")


TOP_AUTHORS_PER_DECADE_SQL = WITH_PUBS + """
SELECT decade, CAST(r AS INTEGER) AS rank, author, n_papers FROM (
    SELECT decade, author, CAST(count(*) AS BIGINT) AS n_papers,
           row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, author) AS r
    FROM entries WHERE decade IS NOT NULL GROUP BY decade, author
) WHERE r <= 10
"""

# ---------------------------------------------------------------- careers


def first_author_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_first, n_first_journal)``: papers headed by each name."""
    pubs = bare_publications(articles, inproceedings)
    first = pubs.select("source", F.get(F.col("authors"), 0).alias("author")).where(F.col("author").isNotNull())
    return first.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_first"),
        F.count_if(F.col("source") == ARTICLE).alias("n_first_journal"),
    )


FIRST_AUTHOR_COUNTS_SQL = WITH_PUBS + """
SELECT authors[1] AS author, CAST(count(*) AS BIGINT) AS n_first,
       CAST(count(*) FILTER (WHERE source = 'article') AS BIGINT) AS n_first_journal
FROM pubs WHERE authors[1] IS NOT NULL GROUP BY 1
"""


def author_paper_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_papers)``: distinct papers listing each name."""
    return paper_authors(articles, inproceedings).groupBy("author").agg(F.count(F.lit(1)).alias("n_papers"))


def author_productivity_histogram(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(n_papers, n_authors)``: how many authors have each number of papers."""
    per_author = author_paper_counts(articles, inproceedings)
    return per_author.groupBy("n_papers").agg(F.count(F.lit(1)).alias("n_authors"))


AUTHOR_PRODUCTIVITY_HISTOGRAM_SQL = WITH_PUBS + """
SELECT n_papers, CAST(count(*) AS BIGINT) AS n_authors FROM (
    SELECT author, CAST(count(*) AS BIGINT) AS n_papers FROM paper_names GROUP BY author
) GROUP BY n_papers
"""


def author_career_span(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(author, n_papers, first_year, last_year, n_years)`` over both collections.

    Two partial aggregations (per author and year, then per author) replace a
    distinct count, so no per-author set of years is ever built.
    """
    per_year = paper_authors(articles, inproceedings).groupBy("author", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_year.groupBy("author").agg(
        F.sum("n").cast("bigint").alias("n_papers"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("year").alias("n_years"),
    )


AUTHOR_CAREER_SPAN_SQL = WITH_PUBS + """
SELECT author, CAST(count(*) AS BIGINT) AS n_papers, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT year) AS BIGINT) AS n_years
FROM paper_names GROUP BY author
"""


def new_authors_per_year(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(year, n_new_authors)``: authors counted in the year of their first dated paper."""
    entries = author_entries(bare_publications(articles, inproceedings).where(F.col("year").isNotNull()), ["year"])
    first = entries.groupBy("author").agg(F.min("year").alias("year"))
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("n_new_authors"))


NEW_AUTHORS_PER_YEAR_SQL = WITH_PUBS + """
SELECT year, CAST(count(*) AS BIGINT) AS n_new_authors FROM (
    SELECT author, min(year) AS year FROM entries WHERE year IS NOT NULL GROUP BY author
) GROUP BY year
"""

# ---------------------------------------------------------------- name variants


def author_name_variants(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(name, name_key, n_entries, n_variants)`` for names sharing a key with another name.

    Entries are counted per raw name first; the key is computed once per
    distinct name; variant counts per key are aggregated and joined back.
    """
    entries = author_entries(bare_publications(articles, inproceedings))
    per_name = entries.groupBy(F.col("author").alias("name")).agg(F.count(F.lit(1)).alias("n_entries"))
    keyed = per_name.withColumn("name_key", name_key(F.col("name")))
    shared = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_variants")).where(
        F.col("n_variants") >= 2
    )
    return keyed.join(shared, "name_key", "inner").select("name", "name_key", "n_entries", "n_variants")
