"""Reviewers, family trees, namesakes and predicted co-authors, against hand-worked rows and plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from biblioflow import jobs
from biblioflow.operators.graph import node_degrees
from biblioflow.plans import people
from biblioflow.sources.readers import Bibliography
from conftest import normalise

ARTICLES = "_id string, journal string, year string, authors array<string>"
PAPERS = "_id string, booktitle string, year string, authors array<string>, title string"


def test_family_tree_by_hand(spark):
    papers = [
        ("p1", "V", "1980", ["Root"], ""),
        ("p2", "V", "1985", ["Root", "Child", "Other"], ""),
        ("p3", "V", "1990", ["Child", "Grandchild", "Root"], ""),
        ("p4", "V", "1994", ["Child", "Grandchild", "Grandchild"], ""),
        ("p5", "V", "1995", ["Root", "Grandchild"], ""),  # after Grandchild's first years
        ("p6", "V", "1984", ["Other"], ""),
        ("p7", "V", "n/a", ["Nobody", "Root"], ""),
    ]
    articles = spark.createDataFrame([("p1", "J", "1996", ["Late", "Grandchild"])], ARTICLES)
    got = people.academic_family_tree(articles, spark.createDataFrame(papers, PAPERS)).collect()
    assert normalise(got) == normalise([
        ("Root", 1980, None, "Root", 0),
        ("Other", 1984, None, "Other", 0),
        ("Child", 1985, "Root", "Root", 1),
        ("Grandchild", 1990, "Child", "Root", 2),
        ("Late", 1996, "Grandchild", "Root", 3),
    ])


def namesakes_by_hand(papers):
    """``papers``: (source, _id, venue, names)."""
    listed = defaultdict(list)
    for source, key, venue, names in papers:
        for name in names:
            listed[name].append((source, key, {(source, venue)} - {(source, None)} | {n for n in names if n != name}))
    out = []
    for name, rows in listed.items():
        groups = []
        for source, key, traits in sorted(rows, key=lambda r: r[:2]):
            joined = [g for g in groups if g[1] & traits]
            groups = [g for g in groups if not g[1] & traits]
            groups.append((sum((g[0] for g in joined), [(source, key)]), traits.union(*(g[1] for g in joined))))
        for person, (keys, _) in enumerate(sorted(groups, key=lambda g: min(g[0])), 1):
            out += [(name, *key, person) for key in keys]
    return out


def test_namesakes_equal_merging_one_name_at_a_time(spark, small_dir):
    t = Bibliography(spark, small_dir)
    papers = [
        (source, r[0], r[1], {a for a in r[2] or [] if a is not None})
        for source, table, venue in (("article", t.articles, "journal"), ("inproceedings", t.inproceedings, "booktitle"))
        for r in table.select("_id", venue, "authors").collect()
    ]
    expected = namesakes_by_hand(papers)
    assert max(p for *_, p in expected) > 1
    assert normalise(jobs.split_namesakes(spark, small_dir).collect()) == normalise(expected)


def test_papers_of_a_name_meet_without_stored_steps(spark, small_dir, monkeypatch):
    whole = normalise(jobs.split_namesakes(spark, small_dir).collect())
    monkeypatch.setattr(people, "connected_components", None)
    monkeypatch.setattr(people, "materialize", None)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    try:
        assert normalise(jobs.split_namesakes(spark, small_dir).collect()) == whole
    finally:
        spark.conf.set(batch, before)


def test_names_with_many_papers_are_spread_over_tasks(spark, small_dir, monkeypatch):
    whole = normalise(jobs.split_namesakes(spark, small_dir).collect())
    monkeypatch.setattr(people, "NAME_PAPERS", 12)
    assert normalise(jobs.split_namesakes(spark, small_dir).collect()) == whole


@pytest.fixture(scope="module")
def groups(spark):
    """Links within 20 groups of 12 authors, each linked with 4 others of its group, and a prolific author in all."""
    pairs = {tuple(sorted((f"g{g}-{i}", f"g{g}-{(i + d) % 12}"))) for g in range(20) for i in range(12) for d in (1, 3)}
    pairs |= {(f"g{g}-{i}", "hub") for g in range(20) for i in range(0, 12, 6)}
    return spark.createDataFrame(sorted(pairs), "author_a string, author_b string")
