"""Edge cases: empty inputs, dirty values, stored areas, keyed updates.

All papers, names and corrections here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures
from biblioflow.functions.columns import decade_label, parse_year
from biblioflow.operators.classify import with_venue_area
from biblioflow.plans import feed, quality, reports
from biblioflow.sources import schemas


def test_empty_tables_give_zero_rows_and_zero_counts(spark):
    a = spark.createDataFrame([], schemas.ARTICLES)
    i = spark.createDataFrame([], schemas.INPROCEEDINGS)
    v = fixtures.venue_areas(spark)
    assert sorted(tuple(r) for r in reports.publication_counts(a, i).collect()) == [
        ("article", 0), ("inproceedings", 0)
    ]
    assert {r.n_papers for r in reports.papers_per_area(i, v).collect()} == {0}
    assert reports.authors_in_two_areas(i, v).collect()[0].n_authors == 0
    assert reports.journal_leaning_authors(a, i).collect()[0].n_authors == 0
    assert {r.n_papers for r in reports.papers_per_decade(a, i).collect()} == {0}
    assert reports.papers_per_decade(a, i).count() == 14
    assert reports.top_authors_in_area(i, v).count() == 0
    assert reports.top_recent_authors(a, i, v).count() == 0
    assert reports.avg_collaborators(a, i, v).count() == 0


def test_year_parsing_is_lenient_and_trims(spark):
    values = ["2004", " 2004", "2004 ", "", "n/a", "2004-05", "19xx", "MMIX", None, "\t1999\n", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "year string")
    got = [r.y for r in df.select(parse_year("year").alias("y")).collect()]
    assert got == [2004, 2004, 2004, None, None, None, None, None, None, 1999, None]


def test_decade_bounds(spark):
    df = spark.createDataFrame([(y,) for y in [1949, 1950, 2015, 2019, 2020, None]], "y int")
    got = [r.d for r in df.select(decade_label("y").alias("d")).collect()]
    assert got == [None, "1950s", "2010s", "2010s", None, None]


def test_null_lists_and_null_entries_add_no_author(spark):
    rows = [("p1", "VLDB", "2001", None), ("p2", "VLDB", "2001", [None, "Ann", None])]
    i = fixtures.inproceedings(spark, rows)
    v = fixtures.venue_areas(spark)
    assert [tuple(r) for r in reports.top_authors_in_area(i, v).collect()] == [("Ann", 1)]
    assert dict(tuple(r) for r in reports.papers_per_area(i, v).collect())["Database"] == 2


def test_classification_is_exact_and_overwrites_stored_area(spark):
    rows = [("p1", "VLDB ", "2001", ["A"]), ("p2", " STOC", "2001", ["B"]), ("p3", "ICDE Workshops", "2001", ["C"]),
            ("p4", "ICDE", "2001", ["D"]), ("p5", None, "2001", ["E"])]
    i = fixtures.inproceedings(spark, rows).withColumn("area", F.lit("Graphics"))
    out = {r._id: r.area for r in with_venue_area(i, fixtures.venue_areas(spark)).collect()}
    assert out == {"p1": "Unknown", "p2": "Unknown", "p3": "Unknown", "p4": "Database", "p5": "Unknown"}


def test_classification_keeps_unknown_columns_and_row_count(spark):
    i = fixtures.inproceedings(spark).withColumn("extra", F.lit("kept"))
    out = with_venue_area(i, fixtures.venue_areas(spark))
    assert out.count() == i.count()
    assert out.columns == i.columns + ["area"]
    again = with_venue_area(out, fixtures.venue_areas(spark))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def _updates(spark, rows):
    return spark.createDataFrame(rows, schemas.AREA_UPDATES)


def test_corrections_latest_wins_ties_by_id_and_redeliveries_count_once(spark):
    t = dt.datetime(2026, 1, 1, 12, 0)
    rows = [
        (1, "p01", "Theory", t),
        (2, "p01", "Systems", t),  # same time, larger id wins
        (2, "p01", "Systems", t),  # redelivered copy
        (3, "p02", None, t + dt.timedelta(hours=1)),  # clears the area
        (4, "p02", "Theory", t),  # late, older correction
        (5, "nope", "Database", t),  # names no paper
    ]
    upd = _updates(spark, rows)
    i = fixtures.inproceedings(spark)
    v = fixtures.venue_areas(spark)
    out = {r._id: r.area for r in feed.apply_area_updates(i, v, upd).collect()}
    assert out["p01"] == "Systems"
    assert out["p02"] is None
    assert out["p03"] == "Database"
    assert "nope" not in out and len(out) == 12
    winners = {r._id: (r.update_id, r.n_updates) for r in feed.winning_corrections(upd).collect()}
    assert winners == {"p01": (2, 2), "p02": (3, 2), "nope": (5, 1)}
    orphans = [r.update_id for r in feed.orphan_area_updates(upd, i).collect()]
    assert orphans == [5]


def test_bad_years_are_quarantined_and_the_rest_stays(spark):
    rows = [("p1", "VLDB", " 2004", ["A"]), ("p2", "VLDB", "n/a", ["A"]), ("p3", "VLDB", None, ["A"]),
            ("p4", "VLDB", "", ["A"])]
    i = fixtures.inproceedings(spark, rows)
    a = fixtures.articles(spark, [])
    bad = sorted(r._id for r in quality.quarantine_bad_years(a, i).collect())
    assert bad == ["p2", "p4"]
    assert sorted(r._id for r in quality.good_years(i).collect()) == ["p1", "p3"]


def test_validate_papers_names_each_problem_once(spark):
    rows = [("p1", None, "x", [None, "A", "A", None]), ("p2", "VLDB", "2001", None), ("p3", "VLDB", "2001", [])]
    i = fixtures.inproceedings(spark, rows)
    got = sorted((r._id, r.problem) for r in quality.validate_papers(fixtures.articles(spark, []), i).collect())
    assert got == [
        ("p1", "bad_year"), ("p1", "missing_venue"), ("p1", "null_author_entry"), ("p1", "repeated_author"),
        ("p2", "null_authors"), ("p3", "empty_authors"),
    ]


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_is_deterministic_across_partitionings(spark, k):
    i = fixtures.inproceedings(spark)
    v = fixtures.venue_areas(spark)
    base = [tuple(r) for r in reports.top_authors_in_area(i, v, k=k).collect()]
    shuffled = [tuple(r) for r in reports.top_authors_in_area(i.repartition(5), v, k=k).collect()]
    assert base == shuffled
