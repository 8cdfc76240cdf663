"""Venue classification: the research area of each conference paper.

A paper's area is the taxonomy area whose booktitle equals the paper's
booktitle exactly (binary string equality, so case, spaces and Unicode form
all count).  A null or unmatched booktitle is ``Unknown``.  The taxonomy is a
small parameter table joined by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.operators.lookup import broadcast_if_small
from biblioflow.sources.schemas import UNKNOWN_AREA


def taxonomy_lookup(venue_areas: DataFrame, areas=None) -> DataFrame:
    """The taxonomy as ``(_venue, _venue_area)``, broadcast when small.

    With ``areas`` given, only venues of those areas are kept.  The size
    check runs once per taxonomy DataFrame; the broadcast hint then carries
    through the projection and the filter.
    """
    lookup = broadcast_if_small(venue_areas).select(
        F.col("booktitle").alias("_venue"), F.col("area").alias("_venue_area")
    )
    if areas is not None:
        lookup = lookup.where(F.col("_venue_area").isin(list(areas)))
    return lookup


def with_venue_area(papers: DataFrame, venue_areas: DataFrame, column: str = "area") -> DataFrame:
    """Add (or overwrite) ``column`` with the venue's area, last in column order.

    Every input row yields exactly one output row: the taxonomy has unique
    booktitles, and the join is a left join.
    """
    lookup = taxonomy_lookup(venue_areas)
    base = papers.drop(column) if column in papers.columns else papers
    joined = base.join(lookup, base["booktitle"] == lookup["_venue"], "left")
    return joined.select(
        *[base[c] for c in base.columns],
        F.coalesce(F.col("_venue_area"), F.lit(UNKNOWN_AREA)).alias(column),
    )


def with_area(papers: DataFrame, venue_areas: DataFrame | None, *cols: str) -> DataFrame:
    """``(*cols, area)``: the venue's area, or without a taxonomy the one stored on the paper.

    Stored areas are taken as they are, so reports over corrected papers show
    the corrections.
    """
    if venue_areas is None:
        return papers.select(*cols, "area")
    return with_venue_area(papers.select("booktitle", *cols), venue_areas).select(*cols, "area")


def papers_of_areas(papers: DataFrame, venue_areas: DataFrame | None, areas, *cols: str) -> DataFrame:
    """``(*cols, area)`` of the papers in ``areas``, which must not hold ``Unknown`` if a taxonomy is given."""
    if venue_areas is None:
        return papers.where(F.col("area").isin(list(areas))).select(*cols, "area")
    venues = taxonomy_lookup(venue_areas, areas)
    found = papers.select("booktitle", *cols).join(venues, F.col("booktitle") == F.col("_venue"))
    return found.select(*cols, F.col("_venue_area").alias("area"))


def reset_area(papers: DataFrame, value: str = UNKNOWN_AREA, column: str = "area") -> DataFrame:
    """Store one constant area on every paper, keeping all other columns."""
    base = papers.drop(column) if column in papers.columns else papers
    return base.withColumn(column, F.lit(value))
