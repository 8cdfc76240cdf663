"""Reports on venues, journals and title words over few rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from biblioflow.plans import authors, titles, venues
from biblioflow.sources import schemas
from conftest import normalise

PAPERS = "_id string, booktitle string, year string, authors array<string>, title string"


@pytest.fixture(scope="module")
def taxonomy(spark):
    rows = [("VLDB", "Database"), ("STOC", "Theory"), ("FOCS", "Theory"), ("OSDI", "Systems")]
    return spark.createDataFrame(rows, schemas.VENUE_AREAS)


def papers(spark, rows):
    return spark.createDataFrame([(f"p{i}", *r) for i, r in enumerate(rows)], PAPERS)


def test_spelling_variants(spark, taxonomy):
    names = ["VLDB", "vldb", "vldb", " VLDB\t", "STOC ", "V LDB", "VLDB Workshops", None, ""]
    got = venues.venue_spelling_variants(papers(spark, [(n, "1999", None, None) for n in names]), taxonomy)
    assert normalise(got.collect()) == normalise([("vldb", "VLDB", 2), (" VLDB\t", "VLDB", 1), ("STOC ", "STOC", 1)])


def test_top_journals(spark):
    rows = [("B", ["Ann", "Ann", None]), ("B", ["Bob"]), ("A", None), ("A", ["Ann"]), ("C", []), (None, ["Eve"]), (None, []), (None, [])]
    got = venues.top_journals(spark.createDataFrame(rows, "journal string, authors array<string>"), k=2)
    assert normalise(got.collect()) == [(1, "A", 2, 1), (2, "B", 2, 2)]


def test_area_migration(spark, taxonomy):
    rows = [
        ("VLDB", "1991", ["Ann", "Bob", "Cyd"], None),
        ("STOC", " 1999", ["Bob", None], None),  # a tie of Bob's, which Database wins by name
        ("STOC", "2001", ["Ann", "Bob"], None),
        ("OSDI", "2002", ["Bob", "Bob"], None),  # twice on a paper counts twice
        ("STOC", "2015", ["Cyd", "Ann"], None),  # Cyd has no main area in the decade between
        ("Other", "2003", ["Cyd"], None),
    ]
    got = authors.area_migration(papers(spark, rows), taxonomy)
    assert normalise(got.collect()) == [
        ("Ann", "1990s", "Database", "2000s", "Theory"),
        ("Bob", "1990s", "Database", "2000s", "Systems"),
    ]


def test_emerging_title_words(spark):
    rows = [("V", "1985", None, "Old data"), ("V", "1989", None, "data"), ("V", "1991", None, "New DATA, new"), ("V", "2011", None, "Far away")]
    conference = papers(spark, [*rows, ("V", "1992", None, "..."), ("V", "n/a", None, "new")])
    journal = papers(spark, [("V", "1999", None, "Graphs")])
    got = titles.emerging_title_words(journal, conference)
    # Two papers in the 1990s; "data" fell from all to half, and nothing comes right before the 2010s.
    assert normalise(got.collect()) == [("1990s", "graphs", 1, 0.5, 0.5), ("1990s", "new", 1, 0.5, 0.5)]


def test_suggested_areas(spark, taxonomy):
    rows = [
        ("VLDB", None, ["Ann", "Bob", "Cyd", "Dan"], None),
        ("STOC", None, ["Bob", "Eve"], None),
        ("FOCS", None, ["Eve"], None),
        ("New", None, ["Ann", "Ann", "Bob"], None),
        ("New", None, ["Fay", None], None),
        ("Alone", None, ["Fay"], None),
        (None, None, ["Ann"], None),
    ]
    got = venues.suggest_venue_areas(papers(spark, rows), taxonomy)
    # Two of four Database authors and one of two Theory authors: a tie, which Database wins by name.
    assert normalise(got.collect()) == [("New", "Database", 0.5, 2, 3, 2)]
