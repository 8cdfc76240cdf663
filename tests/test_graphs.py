"""Graph reports against plain-Python versions of the same rules."""

from __future__ import annotations

import pytest

import brute
import fixtures
from biblioflow.operators import graph
from biblioflow.operators.coauthors import distinct_links, later_names, numbered_papers
from biblioflow.sources.readers import Bibliography

# Made-up papers: two components, a 6-clique (one big paper), a path, repeats,
# null entries, a solo paper, and a name alone in its own component.
PAPERS = [
    ["A", "B", "C", "D", "E", "F"],
    ["A", "B"],
    ["A", "B"],
    ["F", "G", None],
    ["G", "H", "H"],
    ["H", "I"],
    ["I", "J", "K"],
    ["K", "L"],
    ["X", "Y"],
    ["Y", "Z"],
    ["Z", "X", "W"],
    ["Solo"],
    [],
    None,
]


@pytest.fixture(scope="module")
def tables(spark):
    conf = [(f"c{k}", "VLDB", "2001", a) for k, a in enumerate(PAPERS[:7])]
    jour = [(f"j{k}", "1999", a) for k, a in enumerate(PAPERS[7:])]
    return fixtures.articles(spark, jour), fixtures.inproceedings(spark, conf)


@pytest.fixture(scope="module")
def model():
    return brute.graph(PAPERS)


def test_partners_and_stars_are_one_community(spark):
    links = [("a", "b", 1), ("hub", "p", 2), ("hub", "q", 2), ("hub", "r", 1)]
    table = spark.createDataFrame(links, "author_a string, author_b string, weight long")
    got = {r.author: r.community for r in graph.label_propagation(table).collect()}
    assert got["a"] == got["b"]
    assert len({got[n] for n in ("hub", "p", "q", "r")}) == 1


def test_pagerank_without_links_is_empty(spark):
    none = spark.createDataFrame([], "author_a string, author_b string, weight long")
    assert graph.weighted_pagerank(none).count() == 0


def test_names_are_numbered_by_fellow_authors(spark, tables):
    names, papers = numbered_papers(tables[1].select("authors"))
    number = {r.author: r.id for r in names.collect()}
    assert sorted(number.values()) == list(range(len(number)))
    assert number["G"] < number["I"] < number["C"] < number["A"]
    listed = sorted(sorted(number[n] for n in set(p) - {None}) for p in PAPERS[:7] if len(set(p) - {None}) > 1)
    assert sorted(sorted(r.authors) for r in papers.collect()) == listed


def test_triangles_of_a_long_list_move_lists_not_pairs(spark):
    # One made-up paper of 200 names has 1.3 million triangles.
    papers = fixtures.inproceedings(spark, [("p", "VLDB", "2001", [f"n{k:03}" for k in range(200)])])
    _, numbered = numbered_papers(papers)
    got = graph.triangle_counts(distinct_links(numbered)).collect()
    assert {(r.n_coauthors, r.n_triangles) for r in got} == {(199, 199 * 198 // 2)} and len(got) == 200


def test_a_chain_within_one_part_settles_in_one_round(spark, monkeypatch):
    rounds, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: rounds.append(1) or cut(df))
    step = spark.sparkContext.defaultParallelism
    chain = spark.createDataFrame([(k * step, (k + 1) * step) for k in range(40)], "author_a int, author_b int")
    assert {(r.author, r.core) for r in graph.core_numbers(chain).collect()} == {(k * step, 1) for k in range(41)}
    assert len(rounds) == 1


def test_each_name_moves_with_the_names_after_it(spark):
    papers = spark.createDataFrame([(["B", "A", None, "C", "A"],), (["A", "C"],), (["A"],), (None,)], "authors array<string>")
    got = sorted((r.author_a, r.later) for r in later_names(papers).collect())
    assert got == [("A", ["B", "C"]), ("A", ["C"]), ("B", ["C"]), ("C", []), ("C", [])]
    assert sorted(tuple(r) for r in distinct_links(papers).collect()) == [("A", "B"), ("A", "C"), ("B", "C")]
