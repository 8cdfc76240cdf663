"""Exports of the labelled conference papers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions.columns import decade_label, parse_year
from biblioflow.operators.classify import with_venue_area
from biblioflow.plans.sql_common import YEAR_OF_INPROCEEDINGS


def papers_with_decade(inproceedings: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """Labelled conference papers with all their columns plus ``area`` and ``decade``.

    Written partitioned by ``(area, decade)``, so readers that filter on area
    or decade prune whole folders; papers without a decade keep their own
    (null) partition.
    """
    labelled = with_venue_area(inproceedings, venue_areas)
    return labelled.withColumn("decade", decade_label(parse_year(F.col("year"))))


EXPORT_PAPERS_BY_AREA_SQL = f"""
SELECT i.*, COALESCE(v.area, 'Unknown') AS area,
       CASE WHEN {YEAR_OF_INPROCEEDINGS} BETWEEN 1950 AND 2019
            THEN CAST({YEAR_OF_INPROCEEDINGS} - {YEAR_OF_INPROCEEDINGS} % 10 AS VARCHAR) || 's' END AS decade
FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
"""

ASSIGN_AREAS_SQL = """
SELECT i.*, COALESCE(v.area, 'Unknown') AS area
FROM inproceedings i LEFT JOIN venue_areas v ON i.booktitle = v.booktitle
"""

RESET_AREA_SQL = "SELECT *, 'Unknown' AS area FROM inproceedings"

LOAD_INPROCEEDINGS_SQL = "SELECT _id, booktitle, year, authors, title, pages, mdate FROM inproceedings"

LOAD_ARTICLES_SQL = (
    "SELECT _id, journal, year, authors, title, volume, number, pages, mdate FROM articles"
)
