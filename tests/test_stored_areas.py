"""Stored tables that reruns replace, and reports over the areas stored in them."""

from __future__ import annotations

import fixtures
import pytest

from biblioflow import jobs
from biblioflow.operators.classify import with_venue_area
from biblioflow.plans import coauthorship, exports, feed, reports
from biblioflow.sources.streams import read_latest, replace_table


@pytest.fixture(scope="module")
def corrected(spark):
    """The made-up papers with three corrections: to another area, to none, and to a new label."""
    events = spark.createDataFrame(
        [(1, "p01", "Theory", 5), (2, "p01", "Systems", 4), (3, "p02", None, 1), (4, "p05", "Graphics", 1), (4, "p05", "Graphics", 1)],
        "update_id long, _id string, area string, at long",
    ).selectExpr("update_id", "_id", "area", "timestamp_seconds(at) AS updated_at")
    return feed.apply_area_updates(fixtures.inproceedings(spark), fixtures.venue_areas(spark), events)


def test_area_counts_follow_corrections(spark, corrected):
    before = {r.area: r.n_papers for r in reports.papers_per_area(corrected, fixtures.venue_areas(spark)).collect()}
    after = {r.area: r.n_papers for r in reports.papers_per_area(corrected, None).collect()}
    assert before == {"Database": 5, "Theory": 2, "Systems": 1, "ML-AI": 2, "Unknown": 2}
    assert after == {"Database": 3, "Theory": 2, "Systems": 1, "ML-AI": 2, "Unknown": 2}


def test_author_rankings_follow_corrections(corrected):
    rows = reports.top_authors_in_area(corrected, None, "Theory").collect()
    assert [tuple(r) for r in rows] == [("Ann", 1), ("Bob", 1), ("Eve", 1)]


def test_collaborator_means_follow_corrections(spark, corrected):
    rows = reports.avg_collaborators(fixtures.articles(spark), corrected, None).collect()
    cells = {(r.decade, r.area): r.n_authors for r in rows}
    # p01 moved to Theory; p05 has a label of its own; p02 has none.
    assert cells["1990s", "Theory"] == 2 and ("1990s", "Database") not in cells
    assert cells["2000s", "Graphics"] == 2


def test_later_decades_can_be_asked_for(spark):
    papers, articles = fixtures.inproceedings(spark), fixtures.articles(spark)
    rows = reports.papers_per_decade(articles, papers, (2010, 2029)).collect()
    counts = {(r.source, r.decade): r.n_papers for r in rows}
    assert counts == {
        ("article", "2010s"): 1, ("article", "2020s"): 0, ("inproceedings", "2010s"): 2, ("inproceedings", "2020s"): 1
    }
    means = reports.avg_collaborators(articles, papers, fixtures.venue_areas(spark), (2020, 2029)).collect()
    assert [(r.decade, r.area, r.n_authors, r.avg_collaborators) for r in means] == [("2020s", "ML-AI", 2, 1.0)]


def test_growth_compares_with_the_decade_before(spark):
    papers = fixtures.inproceedings(
        spark, [("x1", "V", "1985", ["A", "B"]), ("x2", "V", "1991", ["A", "B", "C"]), ("x3", "V", "2015", ["A", "B"])]
    )
    rows = coauthorship.collaborator_growth(fixtures.articles(spark, []), papers).collect()
    assert sorted(map(tuple, rows)) == [
        ("A", "1980s", 1, 0, 1), ("A", "1990s", 2, 1, 1), ("A", "2010s", 1, 0, 1),
        ("B", "1980s", 1, 0, 1), ("B", "1990s", 2, 1, 1), ("B", "2010s", 1, 0, 1),
        ("C", "1990s", 2, 0, 2),
    ]


def test_a_second_export_replaces_the_first(spark, small_dir, tmp_path):
    first = jobs.export_papers_by_area(spark, small_dir, str(tmp_path / "export"))
    n = first.count()
    assert jobs.export_papers_by_area(spark, small_dir, str(tmp_path / "export")).count() == n
    assert read_latest(spark, str(tmp_path / "export"), first.schema).count() == n


def test_a_table_can_be_replaced_from_itself_and_survives_a_stopped_run(spark, tmp_path):
    root = str(tmp_path / "papers")
    labelled = with_venue_area(fixtures.inproceedings(spark), fixtures.venue_areas(spark))
    replace_table(labelled, root)
    replace_table(read_latest(spark, root, labelled.schema).where("area = 'Theory'"), root)
    failing = labelled.selectExpr("*", "CAST(raise_error('stopped') AS int) AS stop")
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing, root)
    assert {r._id for r in read_latest(spark, root, labelled.schema).collect()} == {"p05", "p06"}


def test_an_export_writes_one_file_for_each_small_folder(spark, tmp_path):
    papers = exports.papers_with_decade(fixtures.inproceedings(spark).repartition(6), fixtures.venue_areas(spark))
    path = jobs._stored(spark, jobs.together(papers, "area", "decade"), "papers", str(tmp_path / "t"), ["area", "decade"])
    assert len(path.inputFiles()) == papers.select("area", "decade").distinct().count()
