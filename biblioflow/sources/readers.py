"""Readers for the bibliography tables.

Every table is read with its declared schema; nothing is inferred from the
data.  For self-describing formats (Parquet, ORC) the schema stored in the
file footers is checked first, so a table missing a required column fails
before any row is returned; declared columns are conformed to their declared
types and any further stored columns are carried along.  Text formats such as
JSON Lines are read with the declared schema only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from biblioflow.sources import schemas

SELF_DESCRIBING = {"parquet", "orc"}


class MissingColumnError(ValueError):
    """A stored table lacks a column the job needs."""


_STORED_SCHEMAS: dict[tuple[str, int, int], StructType] = {}


def stored_schema(spark: SparkSession, path: str, fmt: str, options: dict[str, str]) -> StructType:
    """The schema in the files' footers.

    That of a single file is remembered per path and modification time.  A
    folder's time says nothing about the files further down, so their schemas are
    read and merged each time.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    if status.isDirectory():
        return spark.read.format(fmt).options(**{"mergeSchema": "true"} | options).load(path).schema
    key = (fs.makeQualified(hpath).toString(), status.getModificationTime(), status.getLen())
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.format(fmt).options(**options).load(path).schema
    return _STORED_SCHEMAS[key]


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: tuple[str, ...],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table with a declared schema.

    Declared columns come first, in declared order and type; stored columns
    the schema does not know follow unchanged.  Declared but optional columns
    that are not stored come back as typed nulls.
    """
    options = options or {}
    reader = spark.read.format(fmt).options(**options)
    if fmt not in SELF_DESCRIBING:
        return reader.schema(schema).load(path)
    stored = stored_schema(spark, path, fmt, options)
    stored_names = set(stored.fieldNames())
    missing = [c for c in required if c not in stored_names]
    if missing:
        raise MissingColumnError(f"{path} lacks required column(s): {', '.join(missing)}")
    declared = {f.name for f in schema.fields}
    extra = [f for f in stored.fields if f.name not in declared]
    return reader.schema(StructType(list(schema.fields) + extra)).load(path)


def read_inproceedings(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Conference papers with their declared schema."""
    return read_table(spark, path, schemas.INPROCEEDINGS, schemas.INPROCEEDINGS_REQUIRED, fmt, options)


def read_articles(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Journal papers with their declared schema."""
    return read_table(spark, path, schemas.ARTICLES, schemas.ARTICLES_REQUIRED, fmt, options)


def read_area_updates(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The feed of area corrections, in stored (arrival) order."""
    return read_table(spark, path, schemas.AREA_UPDATES, schemas.AREA_UPDATES_REQUIRED, fmt, options)


def read_venue_areas(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The venue taxonomy: booktitle to research area."""
    return read_table(spark, path, schemas.VENUE_AREAS, schemas.VENUE_AREAS_REQUIRED, fmt, options)


@dataclass(frozen=True)
class Bibliography:
    """The tables of one bibliography data set, each read (lazily) once per instance."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        suffix = {"parquet": ".parquet", "orc": ".orc", "json": ".jsonl"}.get(self.fmt, "")
        return f"{self.data_dir.rstrip('/')}/{table}{suffix}"

    @cached_property
    def inproceedings(self) -> DataFrame:
        return read_inproceedings(self.spark, self.path("inproceedings"), self.fmt)

    @cached_property
    def articles(self) -> DataFrame:
        return read_articles(self.spark, self.path("articles"), self.fmt)

    @cached_property
    def area_updates(self) -> DataFrame:
        return read_area_updates(self.spark, self.path("area_updates"), self.fmt)

    @cached_property
    def venue_areas(self) -> DataFrame:
        return read_venue_areas(self.spark, self.path("venue_areas"), self.fmt)

