"""Venue and journal reports: classification lookup, rankings, spelling variants.

Papers are counted per exact booktitle first; the taxonomy is joined to those
per-venue counts afterwards, so the join sees one row per distinct venue
rather than one per paper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import strip_white_space
from biblioflow.operators.classify import taxonomy_lookup, with_venue_area
from biblioflow.operators.publications import author_entries
from biblioflow.operators.ranking import top_k
from biblioflow.operators.lookup import broadcast_if_small
from biblioflow.plans.sql_common import WS


def venue_counts(inproceedings: DataFrame) -> DataFrame:
    """``(booktitle, n_papers)`` per exact booktitle, null included."""
    return inproceedings.groupBy("booktitle").agg(F.count(F.lit(1)).alias("n_papers"))


def venue_area_lookup(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(booktitle, area, n_papers)`` for each distinct venue string, null included."""
    labelled = with_venue_area(venue_counts(inproceedings), venue_areas)
    return labelled.select("booktitle", "area", "n_papers")


VENUE_AREA_LOOKUP_SQL = """
SELECT i.booktitle, COALESCE(v.area, 'Unknown') AS area, CAST(count(*) AS BIGINT) AS n_papers
FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
GROUP BY i.booktitle, v.area
"""


def top_venues(inproceedings: DataFrame, venue_areas: DataFrame, k: int = 50) -> DataFrame:
    """``(rank, booktitle, area, n_papers)``: the ``k`` venues with most papers."""
    counts = venue_counts(inproceedings.where(F.col("booktitle").isNotNull()))
    best = top_k(counts, [F.desc("n_papers"), F.asc("booktitle")], k, rank="rank")
    labelled = with_venue_area(best, venue_areas)
    return labelled.select("rank", "booktitle", "area", "n_papers")


TOP_VENUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_papers DESC, booktitle) AS INTEGER) AS rank,
       booktitle, area, n_papers
FROM (
    SELECT i.booktitle, COALESCE(v.area, 'Unknown') AS area, CAST(count(*) AS BIGINT) AS n_papers
    FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
    WHERE i.booktitle IS NOT NULL
    GROUP BY i.booktitle, v.area
)
ORDER BY n_papers DESC, booktitle LIMIT 50
"""


def top_unknown_venues(inproceedings: DataFrame, venue_areas: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, booktitle, n_papers)``: the ``k`` unclassified venues with most papers."""
    lookup = taxonomy_lookup(venue_areas)
    papers = inproceedings.where(F.col("booktitle").isNotNull())
    unknown = papers.join(lookup, papers["booktitle"] == lookup["_venue"], "left_anti")
    best = top_k(venue_counts(unknown), [F.desc("n_papers"), F.asc("booktitle")], k, rank="rank")
    return best.select("rank", "booktitle", "n_papers")


TOP_UNKNOWN_VENUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_papers DESC, booktitle) AS INTEGER) AS rank, booktitle, n_papers
FROM (
    SELECT booktitle, CAST(count(*) AS BIGINT) AS n_papers FROM inproceedings
    WHERE booktitle IS NOT NULL AND booktitle NOT IN (SELECT booktitle FROM venue_areas)
    GROUP BY booktitle
)
ORDER BY n_papers DESC, booktitle LIMIT 20
"""


def venue_spelling_variants(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(booktitle, canonical, n_papers)``: venues off a taxonomy venue by case or edge spaces."""
    counts = venue_counts(inproceedings.where(F.col("booktitle").isNotNull()))
    canon = broadcast_if_small(
        venue_areas.select(
            F.col("booktitle").alias("canonical"), F.lower(F.col("booktitle")).alias("_key")
        )
    )
    keyed = counts.withColumn("_key", F.lower(strip_white_space("booktitle")))
    matched = keyed.join(canon, "_key", "inner").where(F.col("booktitle") != F.col("canonical"))
    return matched.select("booktitle", "canonical", "n_papers")


def top_journals(articles: DataFrame, k: int = 50) -> DataFrame:
    """``(rank, journal, n_papers, n_authors)``: the ``k`` journals with most papers.

    Distinct authors are counted only for the ``k`` kept journals: the ranking
    comes first, and a broadcast semi join (``k`` rows) limits the explode.
    """
    papers = articles.where(F.col("journal").isNotNull())
    counts = papers.groupBy("journal").agg(F.count(F.lit(1)).alias("n_papers"))
    best = top_k(counts, [F.desc("n_papers"), F.asc("journal")], k, rank="rank")
    kept = F.broadcast(best.select("journal"))
    entries = author_entries(papers.join(kept, "journal", "left_semi"), ["journal"])
    authors = entries.select("journal", "author").distinct().groupBy("journal").agg(
        F.count(F.lit(1)).alias("n_authors")
    )
    out = best.join(authors, "journal", "left")
    return out.select(
        "rank", "journal", "n_papers", F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors")
    )


TOP_JOURNALS_SQL = """
WITH counts AS (
    SELECT journal, CAST(count(*) AS BIGINT) AS n_papers FROM articles
    WHERE journal IS NOT NULL GROUP BY journal
),
authors AS (
    SELECT journal, CAST(count(DISTINCT author) AS BIGINT) AS n_authors FROM (
        SELECT journal, unnest(authors) AS author FROM articles WHERE journal IS NOT NULL
    ) GROUP BY journal
)
SELECT CAST(row_number() OVER (ORDER BY c.n_papers DESC, c.journal) AS INTEGER) AS rank,
       c.journal, c.n_papers, COALESCE(a.n_authors, 0) AS n_authors
FROM counts c LEFT JOIN authors a ON c.journal = a.journal
ORDER BY c.n_papers DESC, c.journal LIMIT 50
"""


VENUE_SPELLING_VARIANTS_SQL = f"""
SELECT i.booktitle, v.booktitle AS canonical, CAST(count(*) AS BIGINT) AS n_papers
FROM inproceedings i
JOIN venue_areas v ON lower(regexp_replace(i.booktitle, '^{WS}+|{WS}+$', '', 'g')) = lower(v.booktitle)
WHERE i.booktitle NOT IN (SELECT booktitle FROM venue_areas)
GROUP BY i.booktitle, v.booktitle
"""


def suggest_venue_areas(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """``(booktitle, suggested_area, overlap, n_shared, n_authors, n_papers)`` for unclassified venues.

    The area suggested is the one of whose authors the venue has the largest
    share; venues that share no author with any area are left out.  Authors
    and their areas are aggregated before they meet, so a prolific author is
    one row for each venue.
    """
    venues = taxonomy_lookup(venue_areas)
    papers = inproceedings.where(F.col("booktitle").isNotNull()).join(venues, F.col("booktitle") == F.col("_venue"), "left")
    members = author_entries(papers, ["booktitle", "_venue_area"]).select("booktitle", "_venue_area", "author").distinct()
    known = members.where(F.col("_venue_area").isNotNull()).select("author", F.col("_venue_area").alias("area")).distinct()
    sizes = known.groupBy("area").agg(F.count(F.lit(1)).alias("size"))
    new = members.where(F.col("_venue_area").isNull()).select("booktitle", "author")
    shared = new.join(known, "author").groupBy("booktitle", "area").agg(F.count(F.lit(1)).alias("n_shared"))

    def exact(a: Column, b: Column) -> Column:
        return a["n_shared"].cast("decimal(18,0)") * b["size"].cast("decimal(18,0)")

    def larger_first(a: Column, b: Column) -> Column:
        """Fractions compared by cross-multiplication, then areas by name."""
        first = (exact(a, b) > exact(b, a)) | ((exact(a, b) == exact(b, a)) & (a["area"] < b["area"]))
        return F.when(first, -1).when(a["area"] == b["area"], 0).otherwise(1)

    # A venue has at most one entry for each area of the taxonomy.
    best = shared.join(broadcast_if_small(sizes), "area").groupBy("booktitle").agg(
        F.array_sort(F.collect_list(F.struct("area", "n_shared", "size")), larger_first)[0].alias("best")
    )
    authors = new.groupBy("booktitle").agg(F.count(F.lit(1)).alias("n_authors"))
    counts = papers.where(F.col("_venue_area").isNull()).groupBy("booktitle").agg(F.count(F.lit(1)).alias("n_papers"))
    return best.join(authors, "booktitle").join(counts, "booktitle").select(
        "booktitle",
        F.col("best.area").alias("suggested_area"),
        (F.col("best.n_shared") / F.col("best.size")).alias("overlap"),
        F.col("best.n_shared").alias("n_shared"),
        "n_authors",
        "n_papers",
    )


SUGGEST_VENUE_AREAS_SQL = """
WITH members AS (
    SELECT DISTINCT booktitle, author FROM (SELECT booktitle, unnest(authors) AS author FROM inproceedings)
    WHERE author IS NOT NULL AND booktitle IS NOT NULL
),
known AS (SELECT DISTINCT v.area, m.author FROM members m JOIN venue_areas v ON v.booktitle = m.booktitle),
sizes AS (SELECT area, count(*) AS size FROM known GROUP BY area),
new_ AS (SELECT * FROM members WHERE booktitle NOT IN (SELECT booktitle FROM venue_areas)),
shared AS (
    SELECT n.booktitle, k.area, count(*) AS n_shared FROM new_ n JOIN known k ON k.author = n.author GROUP BY ALL
)
SELECT s.booktitle, s.area AS suggested_area, s.n_shared / z.size AS overlap, CAST(s.n_shared AS BIGINT) AS n_shared,
       (SELECT count(*) FROM new_ n WHERE n.booktitle = s.booktitle) AS n_authors,
       (SELECT count(*) FROM inproceedings i WHERE i.booktitle = s.booktitle) AS n_papers
FROM shared s JOIN sizes z ON z.area = s.area
QUALIFY row_number() OVER (PARTITION BY s.booktitle ORDER BY s.n_shared / z.size DESC, s.area) = 1
"""
