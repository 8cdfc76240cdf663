"""Readers and writers: declared schemas, missing columns, round trips, safe writes.

Tables written here are made-up copies of the hand fixture.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import fixtures
from biblioflow.sources import readers, schemas
from biblioflow.sources.sinks import UnsafeWriteError, write_table


def test_parquet_round_trip_keeps_rows_and_extra_columns(spark):
    out = tempfile.mkdtemp(prefix="bf-rt-")
    df = fixtures.inproceedings(spark).withColumn("note", F.lit("x"))
    write_table(df, f"{out}/inproceedings")
    back = readers.read_inproceedings(spark, f"{out}/inproceedings")
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_lines_round_trip(spark):
    out = tempfile.mkdtemp(prefix="bf-json-")
    df = fixtures.articles(spark)
    df.write.json(f"{out}/articles")
    back = readers.read_articles(spark, f"{out}/articles", fmt="json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_missing_required_column_fails_before_reading(spark):
    out = tempfile.mkdtemp(prefix="bf-miss-")
    fixtures.inproceedings(spark).drop("authors").write.parquet(f"{out}/t")
    with pytest.raises(readers.MissingColumnError):
        readers.read_inproceedings(spark, f"{out}/t")


def test_missing_optional_column_reads_as_null(spark):
    out = tempfile.mkdtemp(prefix="bf-opt-")
    fixtures.inproceedings(spark).drop("pages").write.parquet(f"{out}/t")
    back = readers.read_inproceedings(spark, f"{out}/t")
    assert back.schema == schemas.INPROCEEDINGS
    assert back.where(F.col("pages").isNotNull()).count() == 0


def test_refuses_to_write_over_its_own_input(spark):
    out = tempfile.mkdtemp(prefix="bf-safe-")
    write_table(fixtures.inproceedings(spark), f"{out}/t")
    df = readers.read_inproceedings(spark, f"{out}/t")
    with pytest.raises(UnsafeWriteError):
        write_table(df, f"{out}/t")


def test_stored_tables_read_with_declared_schema(spark, small_dir):
    t = readers.Bibliography(spark, small_dir)
    assert t.inproceedings.schema == schemas.INPROCEEDINGS
    assert t.articles.schema == schemas.ARTICLES
    assert t.area_updates.schema == schemas.AREA_UPDATES
