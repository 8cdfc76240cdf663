"""The feed of area corrections: redeliveries, winners, orphans, keyed updates.

Rules shared by every job here:

* a redelivered event repeats its row exactly, so events are deduplicated on
  ``update_id``;
* the winning correction of a paper has the latest ``updated_at``, ties broken
  by the largest ``update_id``; its area is taken as given (null included);
* a correction applies to the paper with exactly the same ``_id`` and never
  inserts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.operators.classify import with_venue_area
from biblioflow.plans.sql_common import YEAR_OF_ARTICLE, YEAR_OF_INPROCEEDINGS


def distinct_events(area_updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: redelivered copies removed."""
    return area_updates.dropDuplicates(["update_id"])


def winning_corrections(area_updates: DataFrame) -> DataFrame:
    """``(_id, update_id, area, updated_at, n_updates)``: the winner of each paper id.

    One aggregation keyed by ``_id``: the winner is the maximum of the struct
    ``(updated_at, update_id, area)``, which partial aggregation keeps per task,
    so a paper with very many corrections does not skew the shuffle.
    """
    events = distinct_events(area_updates)
    best = events.groupBy("_id").agg(
        F.max(F.struct("updated_at", "update_id", "area")).alias("w"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    return best.select(
        "_id",
        F.col("w.update_id").alias("update_id"),
        F.col("w.area").alias("area"),
        F.col("w.updated_at").alias("updated_at"),
        "n_updates",
    )


LATEST_CORRECTIONS_SQL = """
SELECT _id, update_id, area, updated_at, n_updates FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updated_at DESC, update_id DESC) AS r,
           CAST(count(*) OVER (PARTITION BY _id) AS BIGINT) AS n_updates
    FROM (SELECT DISTINCT update_id, _id, area, updated_at FROM area_updates)
) WHERE r = 1
"""


def latest_areas(area_updates: DataFrame) -> DataFrame:
    """``(_id, area)`` of each paper id's winning correction.

    Redelivered copies cannot change a maximum, so they need no removal first.
    """
    winner = F.max(F.struct("updated_at", "update_id", "area")).alias("w")
    return area_updates.groupBy("_id").agg(winner).select("_id", "w.area")


def update_feed_redeliveries(area_updates: DataFrame) -> DataFrame:
    """``(update_id, n_copies)`` for events delivered more than once."""
    counts = area_updates.groupBy("update_id").agg(F.count(F.lit(1)).alias("n_copies"))
    return counts.where(F.col("n_copies") >= 2)


UPDATE_FEED_REDELIVERIES_SQL = """
SELECT update_id, CAST(count(*) AS BIGINT) AS n_copies FROM area_updates
GROUP BY update_id HAVING count(*) >= 2
"""


def area_update_history(area_updates: DataFrame) -> DataFrame:
    """``(_id, n_updates, n_areas, has_clear, first_at, last_at)`` per paper id in the feed.

    Grouping by ``(_id, area)`` first turns the distinct-area count into a
    plain count of the second aggregation.
    """
    per_area = distinct_events(area_updates).groupBy("_id", "area").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
    )
    return per_area.groupBy("_id").agg(
        F.sum("n").cast("bigint").alias("n_updates"),
        F.count("area").alias("n_areas"),
        F.bool_or(F.col("area").isNull()).alias("has_clear"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


AREA_UPDATE_HISTORY_SQL = """
SELECT _id, CAST(count(*) AS BIGINT) AS n_updates, CAST(count(DISTINCT area) AS BIGINT) AS n_areas,
       bool_or(area IS NULL) AS has_clear, min(updated_at) AS first_at, max(updated_at) AS last_at
FROM (SELECT DISTINCT update_id, _id, area, updated_at FROM area_updates)
GROUP BY _id
"""


def orphan_area_updates(area_updates: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``(update_id, _id, area, updated_at)``: distinct events naming no conference paper."""
    events = distinct_events(area_updates)
    orphans = events.join(inproceedings.select("_id"), "_id", "left_anti")
    return orphans.select("update_id", "_id", "area", "updated_at")


ORPHAN_AREA_UPDATES_SQL = """
SELECT DISTINCT update_id, _id, area, updated_at FROM area_updates
WHERE _id NOT IN (SELECT _id FROM inproceedings)
"""


def correction_disagreements(
    area_updates: DataFrame, inproceedings: DataFrame, venue_areas: DataFrame
) -> DataFrame:
    """``(venue_area, corrected_area, n_papers)``: winner area against venue area per paper."""
    labelled = with_venue_area(inproceedings.select("_id", "booktitle"), venue_areas, "venue_area")
    winners = latest_areas(area_updates).withColumnRenamed("area", "corrected_area")
    joined = labelled.join(winners, "_id", "inner")
    return joined.groupBy("venue_area", "corrected_area").agg(F.count(F.lit(1)).alias("n_papers"))


CORRECTION_DISAGREEMENTS_SQL = f"""
WITH w AS ({LATEST_CORRECTIONS_SQL})
SELECT COALESCE(v.area, 'Unknown') AS venue_area, w.area AS corrected_area, CAST(count(*) AS BIGINT) AS n_papers
FROM inproceedings i JOIN w ON i._id = w._id
LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
GROUP BY 1, 2
"""


def apply_corrections(labelled: DataFrame, winners: DataFrame, column: str = "area") -> DataFrame:
    """Set ``column`` from the winning correction of each matched paper, by ``_id``.

    A left join from the papers never inserts a row; a match marker (rather
    than ``coalesce``) lets a correction store null.  ``winners`` must hold one
    row per ``_id``.
    """
    fix = winners.select("_id", F.col("area").alias("_new_area"), F.lit(True).alias("_matched"))
    joined = labelled.join(fix, "_id", "left")
    others = [c for c in labelled.columns if c != column]
    return joined.select(
        *[F.col(c) for c in others],
        F.when(F.col("_matched"), F.col("_new_area")).otherwise(F.col(column)).alias(column),
    )


def apply_area_updates(
    inproceedings: DataFrame, venue_areas: DataFrame, area_updates: DataFrame
) -> DataFrame:
    """Labelled conference papers with the feed's winning corrections applied."""
    labelled = with_venue_area(inproceedings, venue_areas)
    return apply_corrections(labelled, latest_areas(area_updates))


def area_history(labelled: DataFrame, area_updates: DataFrame) -> DataFrame:
    """``(_id, area, valid_from, valid_to)``: every area a paper has had, with the time it held.

    Corrections take effect in order of ``updated_at``, whenever they arrive; of
    several at one instant the largest ``update_id`` counts.  A correction to the
    area already held starts no new period.
    """
    winner = F.max(F.struct("update_id", "area")).alias("w")
    instants = area_updates.groupBy("_id", F.col("updated_at").alias("valid_from")).agg(winner)
    known = instants.join(labelled.select("_id"), "_id", "left_semi").select("_id", "w.area", "valid_from")
    first = labelled.select("_id", "area", F.lit(None).cast("timestamp").alias("valid_from"))
    in_order = Window.partitionBy("_id").orderBy(F.asc_nulls_first("valid_from"))
    held = first.unionByName(known).withColumn("_before", F.lag("area").over(in_order))
    periods = held.where(F.col("valid_from").isNull() | ~F.col("area").eqNullSafe(F.col("_before")))
    return periods.select("_id", "area", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


AREA_LABEL_HISTORY_SQL = """
WITH instants AS (
    SELECT _id, updated_at AS valid_from, arg_max(struct_pack(a := area), update_id).a AS area
    FROM area_updates GROUP BY ALL
),
held AS (
    SELECT _id, COALESCE(v.area, 'Unknown') AS area, NULL::TIMESTAMP AS valid_from, true AS first
    FROM inproceedings LEFT JOIN venue_areas v USING (booktitle)
    UNION ALL
    SELECT _id, area, valid_from, false FROM instants WHERE _id IN (SELECT _id FROM inproceedings)
),
changes AS (
    SELECT *, lag(area) OVER (PARTITION BY _id ORDER BY valid_from NULLS FIRST) AS before FROM held
)
SELECT _id, area, valid_from, lead(valid_from) OVER (PARTITION BY _id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM changes WHERE first OR area IS DISTINCT FROM before
"""

APPLY_AREA_UPDATES_SQL = f"""
WITH w AS ({LATEST_CORRECTIONS_SQL})
SELECT i.*, CASE WHEN w._id IS NOT NULL THEN w.area ELSE COALESCE(v.area, 'Unknown') END AS area
FROM inproceedings i
LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
LEFT JOIN w ON i._id = w._id
"""

CORRECTED_AREA_REPORT_SQL = f"""
WITH corrected AS ({APPLY_AREA_UPDATES_SQL}),
papers AS (
    SELECT 'i' AS source, _id, area, {YEAR_OF_INPROCEEDINGS} AS year, authors FROM corrected i
    UNION ALL
    SELECT 'a', _id, NULL, {YEAR_OF_ARTICLE}, authors FROM articles a
),
kept AS (SELECT *, (year - year % 10) || 's' AS decade FROM papers WHERE year BETWEEN 1950 AND 2029),
names AS (SELECT DISTINCT * FROM (SELECT source, _id, area, decade, unnest(authors) AS author FROM kept) WHERE author IS NOT NULL),
degrees AS (
    SELECT x.author, x.decade, count(DISTINCT y.author) AS n FROM names x
    JOIN names y ON y.source = x.source AND y._id = x._id AND y.author <> x.author GROUP BY ALL
),
members AS (SELECT DISTINCT decade, area, author FROM names WHERE area <> 'Unknown'),
means AS (
    SELECT m.decade, m.area, count(*) AS n_authors, avg(d.n) AS mean
    FROM members m JOIN degrees d ON d.author = m.author AND d.decade = m.decade GROUP BY ALL
)
SELECT k.decade, k.area, count(*) AS n_papers, COALESCE(any_value(n_authors), 0) AS n_authors, any_value(mean) AS avg_collaborators
FROM kept k LEFT JOIN means m ON m.decade = k.decade AND m.area = k.area
WHERE k.area <> 'Unknown' GROUP BY k.decade, k.area
"""
