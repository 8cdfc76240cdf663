"""The cleaned table of all papers, on made-up records with known results."""

from __future__ import annotations

import datetime

from biblioflow.plans.cleaning import clean_bibliography, quarantined_records
from biblioflow.sources import schemas


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, n)


def records(spark):
    """Made-up papers: case and accent variants of names, repeated records, bad years."""
    e_composed, e_decomposed = "Ren\u00e9", "Rene\u0301"
    articles = [
        ("a1", "J", " 1999 ", [e_composed, "Bo"], "One  Title", None, None, None, day(1)),
        ("a2", "K", "1999", [e_decomposed, None, "BO", "Bo"], " one title", None, None, None, day(2)),
        ("a3", "J", "1999", ["Bo", e_composed], "One Title", None, None, None, day(3)),
        ("a4", "J", "MMIX", ["bo"], "One Title", None, None, None, day(3)),
        ("a5", "J", None, None, None, None, None, None, day(3)),
        ("a6", "J", None, None, None, None, None, None, day(3)),
    ]
    papers = [
        ("c1", "V", "1999", [e_composed, "Bo"], "One title", None, day(5)),
        ("c3", "W", "2001", [], "Empty", None, day(5)),
        ("c2", "V", "2001", [], "EMPTY", None, day(5)),
    ]
    a = spark.createDataFrame(articles, schemas.ARTICLES)
    i = spark.createDataFrame([(p[0], p[1], p[2], p[3], p[4], p[5], p[6]) for p in papers], schemas.INPROCEEDINGS)
    return a, i


def test_spellings_are_unified_and_records_merged(spark):
    rows = {(r.source, r._id): tuple(r)[2:] for r in clean_bibliography(*records(spark)).collect()}
    assert rows == {
        ("article", "a2"): ("K", 1999, " one title", ["Ren\u00e9", "Bo"], 2),
        ("article", "a3"): ("J", 1999, "One Title", ["Bo", "Ren\u00e9"], 1),
        ("article", "a5"): ("J", None, None, None, 1),
        ("article", "a6"): ("J", None, None, None, 1),
        ("inproceedings", "c1"): ("V", 1999, "One title", ["Ren\u00e9", "Bo"], 1),
        ("inproceedings", "c2"): ("V", 2001, "EMPTY", [], 2),
    }


def test_bad_years_are_set_aside_unchanged(spark):
    found = quarantined_records(*records(spark)).collect()
    assert [(r.source, r._id, r.year, r.authors) for r in found] == [("article", "a4", "MMIX", ["bo"])]
