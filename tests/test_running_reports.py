"""Reports kept up to date as papers arrive, and the cube, against exact counts over all papers."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from biblioflow import jobs
from biblioflow.plans import activity, cube, reports
from biblioflow.session import new_work_path
from biblioflow.sources import changes, schemas
from biblioflow.sources.readers import Bibliography
from biblioflow.sources.streams import read_stream
from biblioflow.streaming import authors
from conftest import normalise
from test_streaming import run, write_arrivals


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Bibliography(spark, small_dir)


@pytest.fixture
def arrivals(spark, tables):
    """Starts a job over both streams in two runs, the second after more papers have come."""

    def start(job, work):
        folders = {}
        for parts in (range(2), range(2, 5)):
            streams = []
            for table, schema in (("articles", schemas.ARTICLES), ("inproceedings", schemas.INPROCEEDINGS)):
                folders[table] = write_arrivals(tables.path(table), 5, parts, folders.get(table))
                streams.append(read_stream(spark, folders[table], schema, max_files_per_trigger=1))
            run(job(*streams, f"{work}/table", f"{work}/cp"))
        return f"{work}/table"

    return start


def test_streamed_collaborators_equal_the_whole_tables(spark, tables, arrivals):
    root = arrivals(authors.collaborator_degree, tempfile.mkdtemp(prefix="bf-degree-"))
    expected = normalise(reports.collaborator_degree(tables.articles, tables.inproceedings).collect())
    assert normalise(authors.read_collaborator_degree(spark, root).collect()) == expected
    assert changes.merge_changes(spark, root, authors.DEGREES_SCHEMA, authors._sum_degrees, always=True)
    assert normalise(authors.read_collaborator_degree(spark, root).collect()) == expected


def shares(*tables) -> dict[str, float]:
    entries = Counter(a for t in tables for r in t.select("authors").collect() for a in r.authors or [] if a is not None)
    return {a: n / entries.total() for a, n in entries.items()}


def test_heavy_authors_over_batches(spark, tables, arrivals):
    root = arrivals(authors.heavy_authors, tempfile.mkdtemp(prefix="bf-heavy-"))
    true = shares(tables.articles, tables.inproceedings)
    found = dict(authors.read_heavy_authors(spark, root).collect())
    assert {a for a, s in true.items() if s >= 0.001} <= found.keys()
    assert all(true[a] >= 0.0005 and abs(s / true[a] - 1) <= 0.1 for a, s in found.items())


def test_summaries_stay_small_and_keep_early_and_late_names(spark):
    summary = spark.createDataFrame([], authors.HEAVY_SCHEMA)
    true = Counter()
    for batch in range(6):
        counts = Counter({f"n{batch}-{i}": 1 + i % 3 for i in range(200)}) + Counter({"steady": 20})
        counts["early" if batch == 0 else "late" if batch == 5 else "steady"] += 150
        true += counts
        entries = spark.createDataFrame(list(counts.items()), "author string, n long")
        summary = spark.createDataFrame(authors.merge_summaries(summary, entries, counters=40).collect(), authors.HEAVY_SCHEMA)
        assert summary.count() <= 41
    kept = {r.author: r for r in summary.collect()}
    assert kept[None].n == true.total() and kept[None].missed <= true.total() / 41
    for name in ("early", "late", "steady"):
        assert 0 <= true[name] - kept[name].n <= kept[None].missed


def test_active_authors_are_close_and_need_only_new_papers(spark, tables):
    root = new_work_path(spark, "test_author_summaries")
    parts = tables.inproceedings.randomSplit([0.5, 0.3, 0.2], seed=3)
    for batch, papers in enumerate([*parts, parts[0]]):
        activity.add_papers(papers, tables.venue_areas, root, min(batch, 3))
    activity.add_papers(tables.inproceedings.limit(0), tables.venue_areas, root, 2)
    got = {(r.area, r.year): r.n_authors_est for r in activity.active_authors(spark, root).collect()}
    venues = {r.booktitle: r.area for r in tables.venue_areas.collect()}
    true = {}
    for r in tables.inproceedings.collect():
        year = (r.year or "").strip()
        if r.booktitle in venues and year.isdigit() and 1950 <= int(year) <= 2019:
            for y in range(int(year), min(int(year) + 5, 2020)):
                if names := {a for a in r.authors or [] if a is not None}:
                    true.setdefault((venues[r.booktitle], y), set()).update(names)
    assert got.keys() == true.keys()
    assert all(abs(got[k] / len(names) - 1) <= 0.05 for k, names in true.items())


def test_cube_by_hand(spark):
    papers = spark.createDataFrame(
        [("p1", "V", "1999", ["Ann", "Bob", None, "Ann"]), ("p2", "W", "n/a", ["Ann"]), ("p3", None, "1991", None)],
        "_id string, booktitle string, year string, authors array<string>",
    )
    articles = spark.createDataFrame([("p1", "2001", ["Cyd", "Ann"])], "_id string, year string, authors array<string>")
    venues = spark.createDataFrame([("V", "Theory")], schemas.VENUE_AREAS)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.bibliography_cube(articles, papers, venues).collect()}
    assert got["All", "All", "All"] == (4, 3)
    assert got["inproceedings", "All", "All"] == (3, 2)
    assert got["inproceedings", "Unknown", None] == (1, 1)
    assert got["inproceedings", "Unknown", "1990s"] == (1, 0)
    assert got["All", "All", "1990s"] == (2, 2)
    assert got["article", None, "All"] == got["All", None, "2000s"] == (1, 2)
    assert len(got) == 23
    empty = cube.bibliography_cube(articles.limit(0), papers.limit(0), venues)
    assert not empty.collect()


def test_estimates_over_whole_tables(spark, small_dir, tables):
    true = shares(tables.articles, tables.inproceedings)
    found = dict(jobs.stream_heavy_authors(spark, small_dir).collect())
    assert found == pytest.approx({a: true[a] for a in found})
    assert jobs.active_authors_by_area(spark, small_dir).where(F.col("n_authors_est") < 0.9).count() == 0


def test_collaborators_outlive_a_stop_between_the_two_tables(spark, tables, arrivals):
    def only_links(*args):
        # As if the job had stopped after it stored the pairs of a batch.
        with pytest.MonkeyPatch.context() as patch:
            store = authors.append_changes
            fail = lambda df, root, *more: store(df, root, *more) if root.endswith("links") else 1 / 0
            patch.setattr(authors, "append_changes", fail)
            with pytest.raises(StreamingQueryException):
                run(authors.collaborator_degree(*args))
        return authors.collaborator_degree(*args)

    root = arrivals(only_links, tempfile.mkdtemp(prefix="bf-stopped-"))
    expected = normalise(reports.collaborator_degree(tables.articles, tables.inproceedings).collect())
    assert normalise(authors.read_collaborator_degree(spark, root).collect()) == expected
