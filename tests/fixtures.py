"""A hand-made bibliography whose every row exercises one rule.

Names, venues and identifiers are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblioflow.sources import schemas

VENUES = [
    ("SIGMOD Conference", "Database"),
    ("VLDB", "Database"),
    ("ICDE", "Database"),
    ("PODS", "Database"),
    ("STOC", "Theory"),
    ("FOCS", "Theory"),
    ("SODA", "Theory"),
    ("ICALP", "Theory"),
    ("SIGCOMM", "Systems"),
    ("ISCA", "Systems"),
    ("HPCA", "Systems"),
    ("PLDI", "Systems"),
    ("ICML", "ML-AI"),
    ("NIPS", "ML-AI"),
    ("AAAI", "ML-AI"),
    ("IJCAI", "ML-AI"),
]

# (_id, booktitle, year, authors)
CONFERENCE = [
    ("p01", "SIGMOD Conference", "1999", ["Ann", "Bob"]),
    ("p02", "VLDB", "2000", ["Ann", "Cy"]),
    ("p03", "ICDE", "2009", ["Ann", "Ann"]),
    ("p04", "PODS", None, ["Dee"]),
    ("p05", "STOC", "2005", ["Bob", "Cy"]),
    ("p06", "FOCS", "1950", ["Eve"]),
    ("p07", "PLDI", "2019", ["Cy"]),
    ("p08", "NIPS", "2020", ["Ann", "Fay"]),
    ("p09", "vldb", "2001", ["Ann", "Gus"]),
    ("p10", None, "1949", ["Gus"]),
    ("p11", "ICML", "2010", []),
    ("p12", "VLDB", "2003", ["Hal"]),
]

# (_id, year, authors)
JOURNAL = [
    ("a01", "2001", ["Ann", "Cy"]),
    ("a02", "2016", ["Cy", "Ivy"]),
    ("a03", "1959", ["Ivy"]),
    ("a04", None, ["Fay"]),
    ("a05", "1960", ["Gus", "Eve"]),
    ("a06", "2002", ["Ivy", "Bob"]),
    ("a07", "1985", ["Eve"]),
]


def inproceedings(spark: SparkSession, rows=CONFERENCE) -> DataFrame:
    full = [(i, b, y, a, f"Title {i}", None, None) for i, b, y, a in rows]
    return spark.createDataFrame(full, schemas.INPROCEEDINGS)


def articles(spark: SparkSession, rows=JOURNAL) -> DataFrame:
    full = [(i, "J. Tests", y, a, f"Title {i}", "1", None, None, None) for i, y, a in rows]
    return spark.createDataFrame(full, schemas.ARTICLES)


def venue_areas(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENUES, schemas.VENUE_AREAS)
