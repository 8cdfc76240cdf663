"""Estimates within their bounds, name variants and the title model, against plain Python."""

from __future__ import annotations

import collections
import re
import unicodedata

import pytest

from biblioflow import jobs
from biblioflow.functions.text import name_key_text
from biblioflow.plans import estimates, learning
from biblioflow.sources.readers import Bibliography
from conftest import duck_views


def _year(text):
    if text is None:
        return None
    t = text.strip()
    return int(t) if t and t.isascii() and t.isdigit() else None


def _decade(y):
    return f"{y - y % 10}s" if y is not None and 1950 <= y <= 2019 else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, test_data_dir):
    import os

    folder = f"{test_data_dir}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duck_views(folder)
    papers = [("article", y, a) for y, a in con.sql("select year, authors from articles").fetchall()]
    papers += [("inproceedings", y, a) for y, a in con.sql("select year, authors from inproceedings").fetchall()]
    return folder, papers


def test_distinct_author_estimates_within_five_percent(spark, data):
    folder, papers = data
    exact = collections.defaultdict(set)
    for source, y, authors in papers:
        d = _decade(_year(y))
        if d and authors:
            exact[(source, d)].update(a for a in authors if a is not None)
    exact = {k: len(v) for k, v in exact.items() if v}
    got = {(r.source, r.decade): r.n_authors_est for r in jobs.approx_distinct_authors_per_decade(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_team_size_quantiles_are_valid_ranks(spark, data):
    folder, papers = data
    cells = collections.defaultdict(list)
    for source, y, authors in papers:
        d = _decade(_year(y))
        if d:
            cells[(source, d)].append(sum(1 for a in authors or [] if a is not None))
    got = {(r.source, r.decade): r for r in jobs.approx_team_size_quantiles(spark, folder).collect()}
    assert got.keys() == cells.keys()
    for k, sizes in cells.items():
        sizes.sort()
        n = len(sizes)
        assert got[k].n_papers == n
        for q, v in ((0.5, got[k].median_est), (0.9, got[k].p90_est)):
            # Small cells may have no integer rank within 0.01 n of q n; the nearest ranks count then.
            slack = max(0.01 * n, min(abs(r - q * n) for r in range(1, n + 1))) + 1e-9
            ok = [r for r in range(1, n + 1) if abs(r - q * n) <= slack and sizes[r - 1] == v]
            assert ok, (k, q, v)


def test_heavy_authors_bounds(spark, data):
    folder, papers = data
    counts = collections.Counter(a for _, _, authors in papers for a in authors or [] if a is not None)
    total = sum(counts.values())
    got = {r.author: r.share_est for r in jobs.approx_heavy_authors(spark, folder).collect()}
    for name, c in counts.items():
        share = c / total
        if share >= 0.001:
            assert name in got and abs(got[name] - share) <= 0.1 * share
        if share < 0.0005:
            assert name not in got


def test_name_variants_match_plain_python(spark, data):
    folder, papers = data
    entries = collections.Counter(a for _, _, authors in papers for a in authors or [] if a is not None)
    by_key = collections.defaultdict(set)
    for name in entries:
        by_key[name_key_text(name)].add(name)
    exp = {
        n: (k, entries[n], len(names)) for k, names in by_key.items() if len(names) >= 2 for n in names
    }
    got = {r.name: (r.name_key, r.n_entries, r.n_variants) for r in jobs.author_name_variants(spark, folder).collect()}
    assert got == exp


def test_name_key_ignores_case_accent_form_and_spacing():
    # Made-up names: composed and decomposed accents, odd spacing and case.
    composed = "José  María"
    decomposed = unicodedata.normalize("NFD", "josé MARÍA")
    assert name_key_text(composed) == name_key_text(decomposed) == "josé maría"
    assert name_key_text(" Ann\tLee ") == "ann lee"
    assert re.fullmatch(r"\S+( \S+)*", name_key_text("  A   B  "))


def test_title_model_beats_the_accuracy_bar(spark, medium_dir):
    t = Bibliography(spark, medium_dir)
    model = learning.fit_area_model(learning.labelled_titles(t.inproceedings, t.venue_areas))
    assert model.held_out_accuracy >= 0.7
    predicted, _ = learning.predict_unknown_areas(t.inproceedings, t.venue_areas)
    rows = predicted.collect()
    targets = learning.unclassified_titles(t.inproceedings, t.venue_areas).count()
    assert len(rows) == targets == len({r._id for r in rows})
    assert {r.predicted_area for r in rows} <= {"Database", "Theory", "Systems", "ML-AI"}


def test_venue_topics_cover_titled_venues(spark, small_dir):
    rows = jobs.venue_topic_clusters(spark, small_dir).collect()
    t = Bibliography(spark, small_dir)
    venues = t.inproceedings.where("title is not null and booktitle is not null").select("booktitle").distinct().count()
    assert len(rows) == venues
    assert sum(r.n_papers for r in rows) == t.inproceedings.where("title is not null and booktitle is not null").count()


def test_venues_with_different_title_words_get_different_topics(spark):
    words = {"A": "query index join", "B": "join index storage", "C": "proof bound graph", "D": "graph bound tree"}
    rows = [(v, f"{w} {i}") for v, w in words.items() for i in range(5)] + [("E", None), (None, "query")]
    papers = spark.createDataFrame(rows, "booktitle string, title string")
    topic = {r.booktitle: r.topic for r in learning.venue_topic_clusters(papers, topics=2).collect()}
    assert set(topic) == set("ABCD")
    assert topic["A"] == topic["B"] != topic["C"] == topic["D"]
    assert learning.venue_topic_clusters(papers.where("false")).collect() == []


def test_bibliography_report_stores_all_eight(spark, small_dir):
    rows = {r.report: r.n_rows for r in jobs.bibliography_report(spark, small_dir).collect()}
    assert rows["publication_counts"] == 2 and rows["papers_per_area"] == 5 and rows["papers_per_decade"] == 14
    assert len(rows) == 8
    assert rows["avg_collaborators"] == jobs.avg_collaborators(spark, small_dir).count()


def test_estimates_module_exposes_exact_heavy_share_sql():
    assert "share_est" in estimates.APPROX_HEAVY_AUTHORS_SQL
