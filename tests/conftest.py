"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("inproceedings", "articles", "area_updates", "venue_areas")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("biblioflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.01"


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sortable tuples: lists to tuples, floats rounded, time zones dropped."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, list):
                v = tuple(v)
            elif getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
