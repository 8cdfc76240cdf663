"""Declared schemas of the bibliography tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUTHORS_TYPE = ArrayType(StringType(), containsNull=True)

INPROCEEDINGS = StructType(
    [
        StructField("_id", StringType()),
        StructField("booktitle", StringType()),
        StructField("year", StringType()),
        StructField("authors", AUTHORS_TYPE),
        StructField("title", StringType()),
        StructField("pages", StringType()),
        StructField("mdate", TimestampType()),
    ]
)
INPROCEEDINGS_REQUIRED = ("_id", "booktitle", "year", "authors")

ARTICLES = StructType(
    [
        StructField("_id", StringType()),
        StructField("journal", StringType()),
        StructField("year", StringType()),
        StructField("authors", AUTHORS_TYPE),
        StructField("title", StringType()),
        StructField("volume", StringType()),
        StructField("number", StringType()),
        StructField("pages", StringType()),
        StructField("mdate", TimestampType()),
    ]
)
ARTICLES_REQUIRED = ("_id", "year", "authors")

AREA_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("_id", StringType()),
        StructField("area", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)
AREA_UPDATES_REQUIRED = ("update_id", "_id", "area", "updated_at")

VENUE_AREAS = StructType(
    [
        StructField("booktitle", StringType()),
        StructField("area", StringType()),
    ]
)
VENUE_AREAS_REQUIRED = ("booktitle", "area")

# The four named research areas and the fallback label, in report order.
NAMED_AREAS = ("Database", "Theory", "Systems", "ML-AI")
UNKNOWN_AREA = "Unknown"
ALL_AREAS = NAMED_AREAS + (UNKNOWN_AREA,)

# Collection labels used in the `source` column.
ARTICLE = "article"
INPROCEEDINGS_SOURCE = "inproceedings"
