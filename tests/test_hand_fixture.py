"""The eight reports on the hand-made bibliography, with values worked out by hand."""

from __future__ import annotations

import pytest

import fixtures
from biblioflow.plans import reports


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.articles(spark), fixtures.inproceedings(spark), fixtures.venue_areas(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_publication_counts(tables):
    a, i, v = tables
    assert sorted(rows(reports.publication_counts(a, i))) == [("article", 7), ("inproceedings", 12)]


def test_papers_per_area(tables):
    a, i, v = tables
    got = dict(rows(reports.papers_per_area(i, v)))
    assert got == {"Database": 5, "Theory": 2, "Systems": 1, "ML-AI": 2, "Unknown": 2}


def test_top_authors_in_area_counts_repeats_and_breaks_ties_by_name(tables):
    a, i, v = tables
    assert rows(reports.top_authors_in_area(i, v)) == [
        ("Ann", 4), ("Bob", 1), ("Cy", 1), ("Dee", 1), ("Hal", 1)
    ]


def test_authors_in_two_areas(tables):
    a, i, v = tables
    assert rows(reports.authors_in_two_areas(i, v)) == [(2,)]


def test_journal_leaning_authors_include_journal_only_and_exclude_ties(tables):
    a, i, v = tables
    assert rows(reports.journal_leaning_authors(a, i)) == [(2,)]


def test_top_recent_authors_keep_members_with_zero(tables):
    a, i, v = tables
    assert rows(reports.top_recent_authors(a, i, v)) == [
        ("Ann", 6), ("Cy", 5), ("Bob", 2), ("Hal", 1), ("Dee", 0)
    ]


def test_papers_per_decade(tables):
    a, i, v = tables
    got = {(s, d): n for s, d, n in rows(reports.papers_per_decade(a, i))}
    decades = ["1950s", "1960s", "1970s", "1980s", "1990s", "2000s", "2010s"]
    assert [got[("article", d)] for d in decades] == [1, 1, 0, 1, 0, 2, 1]
    assert [got[("inproceedings", d)] for d in decades] == [1, 0, 0, 0, 1, 5, 2]


def test_avg_collaborators(tables):
    a, i, v = tables
    assert rows(reports.avg_collaborators(a, i, v)) == [
        ("1990s", "Database", 2, 2, 1.0),
        ("2000s", "Database", 2, 4, 2.0),
        ("2000s", "Theory", 2, 4, 2.0),
        ("2010s", "Systems", 1, 1, 1.0),
    ]
