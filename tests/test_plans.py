"""Physical plans: pruned scans, no Python in the reports, top-k without a full sort."""

from __future__ import annotations

import pytest

from biblioflow import jobs

CORE = [
    "publication_counts",
    "papers_per_area",
    "top_authors_in_area",
    "authors_in_two_areas",
    "journal_leaning_authors",
    "top_recent_authors",
    "papers_per_decade",
    "avg_collaborators",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_reports_stay_in_the_jvm_and_have_no_cartesian_product(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in p


def test_scans_read_only_the_columns_used(spark, small_dir):
    p = plan(jobs.papers_per_area(spark, small_dir))
    assert "ReadSchema: struct<booktitle:string>" in p
    assert "BroadcastExchange" in p


def test_top_k_has_no_full_sort(spark, small_dir):
    p = plan(jobs.top_authors_in_area(spark, small_dir))
    assert "TakeOrderedAndProject" in p
    assert "SortMergeJoin" not in p


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    p = plan(jobs.top_authors_per_area(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_area_filter_reaches_the_taxonomy_scan(spark, small_dir):
    p = plan(jobs.top_authors_in_area(spark, small_dir))
    assert "EqualTo(area,Database)" in p
