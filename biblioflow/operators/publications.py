"""The unified publication relation and its author entries.

``publications`` unions both collections into one relation
``(source, _id, area, year, decade, authors)``; ``author_entries`` explodes it
to one row per non-null author entry.  Jobs build on these two so that each
input is scanned once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import FIRST_DECADE_YEAR, LAST_DECADE_YEAR, decade_label, parse_year
from biblioflow.operators.classify import with_venue_area
from biblioflow.sources.schemas import ARTICLE, INPROCEEDINGS_SOURCE


def labelled_inproceedings(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """Conference papers with their venue's area."""
    return with_venue_area(inproceedings, venue_areas)


def publications(
    articles: DataFrame,
    inproceedings: DataFrame,
    venue_areas: DataFrame | None = None,
    extra: tuple[str, ...] = (),
    years: tuple[int, int] = (FIRST_DECADE_YEAR, LAST_DECADE_YEAR),
    strict_years: bool = False,
) -> DataFrame:
    """Both collections as ``(source, _id, area, year, decade, authors, *extra)``.

    ``area`` is null for articles.  Conference papers are classified from
    ``venue_areas`` when it is given; otherwise their stored ``area`` is used
    as it is (or null when they have none).  ``year`` is the parsed integer
    year and ``decade`` its label, null outside ``years``.  Columns named in ``extra`` must exist in
    both inputs and are carried along.  With ``strict_years`` a malformed year fails the job.
    """
    if venue_areas is not None:
        conf = with_venue_area(inproceedings, venue_areas)
    else:
        conf = inproceedings
    conf_area = F.col("area") if "area" in conf.columns else F.lit(None).cast("string")

    def shape(df: DataFrame, source: str, area) -> DataFrame:
        parsed = df.select(
            F.lit(source).alias("source"),
            F.col("_id"),
            area.alias("area"),
            parse_year("year", strict_years).alias("year"),
            F.col("authors"),
            *[F.col(c) for c in extra],
        )
        return parsed.select(
            "source", "_id", "area", "year", decade_label("year", *years).alias("decade"), "authors", *extra
        )

    return shape(articles, ARTICLE, F.lit(None).cast("string")).unionByName(
        shape(conf, INPROCEEDINGS_SOURCE, conf_area)
    )


def bare_publications(
    articles: DataFrame, inproceedings: DataFrame, years: tuple[int, int] = (FIRST_DECADE_YEAR, LAST_DECADE_YEAR)
) -> DataFrame:
    """Publications read without the columns that only areas and venues need."""
    cols = ["_id", "year", "authors"]
    return publications(articles.select(*cols), inproceedings.select(*cols), years=years)


def author_entries(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null author entry: ``(*keep, position, author)``.

    ``position`` is the 1-based place in the stored list, so null entries keep
    their places; a name listed twice yields two rows; null and empty lists
    yield none.
    """
    exploded = df.select(*keep, F.posexplode("authors").alias("_pos", "author"))
    return exploded.where(F.col("author").isNotNull()).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "author"
    )
