"""Long author lists, hot keys and stored layouts: the same results, spread over tasks or read from fewer files."""

from __future__ import annotations

import random
from itertools import combinations

import fixtures
import pytest
from pyspark.sql import functions as F

from biblioflow import jobs
from biblioflow.functions.columns import parse_year
from biblioflow.operators import coauthors, graph, lookup
from biblioflow.plans import cube, learning, quality, steps, titles
from biblioflow.session import new_work_path
from biblioflow.sources import layouts
from biblioflow.sources.readers import Bibliography, read_inproceedings
from conftest import normalise
from test_plans import plan


def test_a_long_author_list_is_paired_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(coauthors, "BLOCK_NAMES", 300)
    names = [f"n{i:04d}" for i in range(2_000)]
    papers = spark.createDataFrame([(1, names + ["n0000", None]), (2, names[:3]), (3, names[:300]), (4, None)], "k int, authors array<string>")
    pairs = coauthors.unordered_pairs(papers, ["k"]).withColumn("task", F.spark_partition_id())
    spread = pairs.where("k = 1").groupBy("task").count().collect()
    assert len(spread) >= 5 and max(r["count"] for r in spread) < 0.5 * 1_999_000
    assert pairs.where("k = 1 AND author_a < author_b").select("author_a", "author_b").distinct().count() == 1_999_000 == sum(r["count"] for r in spread)
    few = pairs.where("k > 1").select("k", "author_a", "author_b").collect()
    assert normalise(few) == sorted((k, *p) for k, n in ((2, 3), (3, 300)) for p in combinations(names[:n], 2))


def test_a_hub_and_a_giant_component(spark, monkeypatch):
    links = [("hub", f"x{i:05d}") for i in range(3_000)] + [("a", "b"), ("b", "c")]
    links = spark.createDataFrame(links, "author_a string, author_b string")
    nodes = graph.node_degrees(links).select("author")
    seen = []
    monkeypatch.setattr(graph, "hot_keys", lambda *a: seen.append(lookup.hot_keys(*a)) or seen[-1])
    found = {r.author: r.component for r in graph.connected_components(nodes, links).collect()}
    assert seen == [["hub"]]
    assert len(found) == 3_004 and set(found.values()) == {"hub", "a"} and found["c"] == "a"


def test_very_many_records_of_one_paper(spark):
    rows = [(f"r{i:04d}", "A  Title", "1999", ["Ann", None]) for i in range(1_500)]
    rows += [("s1", "a title ", "1999", ["Ann"]), ("s2", "Other", "1999", []), ("s3", "OTHER", "1999", []), ("s4", None, "1999", [])]
    papers = spark.createDataFrame(rows, "_id string, title string, year string, authors array<string>")
    got = normalise(quality.duplicate_papers(papers.limit(0), papers).collect())
    expected = [("inproceedings", r[0], "r0000", 1_500) for r in rows[:1_500]]
    assert got == sorted([*expected, ("inproceedings", "s2", "s2", 2), ("inproceedings", "s3", "s2", 2)])


def test_stored_years_are_read_alone(spark, small_dir):
    t = Bibliography(spark, small_dir)
    got = jobs.papers_of_stored_years(spark, small_dir, 2003, 2004)
    assert "PartitionFilters: [isnotnull(year" in plan(got)
    files = {r[0].rsplit("/", 2)[1] for r in got.select(F.input_file_name()).distinct().collect()}
    assert files == {"year=2003", "year=2004"}
    expected = steps.filter_year_range(t.articles, t.inproceedings, 2003, 2004)
    assert normalise(got.select("source", "_id", "year").collect()) == normalise(expected.collect())
    with pytest.raises(FileNotFoundError):
        layouts.read_years(spark, new_work_path(spark, "nothing"), 1, 2)


def test_stored_keys_join_without_a_shuffle(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = plan(jobs.stored_membership_degree(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" in joined and "Exchange" not in joined


def test_years_can_be_strict(spark):
    years = spark.createDataFrame([(" 1999 ",), (None,)], "year string")
    assert [r[0] for r in years.select(parse_year("year", strict=True)).collect()] == [1999, None]
    for bad in ("n/a", "", "99999999999"):
        with pytest.raises(Exception, match="not a year"):
            spark.createDataFrame([(bad,)], "year string").select(parse_year("year", strict=True)).collect()


def test_null_entries_are_no_authors(spark):
    papers = spark.createDataFrame(
        [("p1", "1999", ["Ann", None]), ("p2", "1999", ["Ann", None, "Ann"]), ("p3", "1999", None)],
        "_id string, year string, authors array<string>",
    )
    assert [tuple(r) for r in steps.filter_multi_author(papers.limit(0), papers).collect()] == [("inproceedings", "p2", 2)]


def test_a_column_added_inside_a_folder_is_seen(spark):
    path = new_work_path(spark, "growing_table")
    row = spark.sql("SELECT 'p' AS _id, 'V' AS booktitle, '1999' AS year, array('Ann') AS authors")
    row.write.parquet(f"{path}/part=1")
    assert "note" not in read_inproceedings(spark, path).columns
    row.selectExpr("*", "'new' AS note").write.mode("append").parquet(f"{path}/part=1")
    assert {r.note for r in read_inproceedings(spark, path).collect()} == {None, "new"}


def test_no_labelled_paper_gives_no_prediction(spark):
    papers = spark.createDataFrame([("p", "V", "A title")], "_id string, booktitle string, title string")
    venues = spark.createDataFrame([("W", "Theory")], "booktitle string, area string")
    predictions, model = learning.predict_unknown_areas(papers, venues)
    assert predictions.columns == ["_id", "predicted_area"] and not predictions.collect() and model.n_train == 0


def test_versions_of_authors_with_many_papers(spark, monkeypatch):
    def papers(kind, year):
        rows = [(f"{kind}{i}", year, ["Ann", "Bob"][: 1 + i % 2], f"Topic{i} on large graph systems {kind if i % 3 else ''}") for i in range(30)]
        return spark.createDataFrame(rows, "_id string, year string, authors array<string>, title string")

    articles, conference = papers("a", "2004"), papers("c", "2001")
    few = normalise(titles.journal_versions(articles, conference).collect())
    monkeypatch.setattr(titles, "MANY_PAPERS", 20)
    assert normalise(titles.journal_versions(articles, conference).collect()) == few
    assert ("c0", "a0", 1.0, 3) in few and len(few) > 30


def test_cube_never_multiplies_author_entries(spark):
    got = cube.bibliography_cube(fixtures.articles(spark), fixtures.inproceedings(spark), fixtures.venue_areas(spark))
    assert not [line for line in plan(got).splitlines() if "Expand" in line and "author" in line]
    assert {r.n_authors for r in got.where("source = 'All' AND area = 'All' AND decade = 'All'").collect()} == {9}


def test_components_need_one_link_fewer_than_names(spark):
    papers = spark.createDataFrame([(["c", "a", "b", "d", None],), (["x", "x"],), (None,), (["b", "a"],)], "authors array<string>")
    assert normalise(coauthors.spanning_links(papers).collect()) == [("a", "b"), ("a", "c"), ("a", "d")]


def test_pagerank_of_a_long_chain_needs_few_rounds(spark, monkeypatch):
    links = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}", 1 + 8 * (i % 7 == 0)) for i in range(40)], "author_a string, author_b string, weight long")
    rounds, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: rounds.append(1) or cut(df))
    assert abs(sum(r.score for r in graph.weighted_pagerank(links).collect()) - 1) < 1e-9
    assert len(rounds) <= 30
