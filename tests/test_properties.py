"""Properties that hold for any bibliography, checked on generated made-up data."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import fixtures
from biblioflow.operators.classify import with_venue_area
from biblioflow.plans import coauthorship, reports

NAMES = st.sampled_from(["Ann", "Bob", "Cy", "Dee", "Eve", "ann", "Bob ", None])
VENUES = st.sampled_from(["VLDB", "STOC", "PLDI", "ICML", "vldb", "Other", None])
YEARS = st.sampled_from(["1955", "1999", "2000", " 2012", "2019", "2020", "n/a", None])
PAPER = st.tuples(VENUES, YEARS, st.one_of(st.none(), st.lists(NAMES, max_size=5)))

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, conf_rows, jour_rows):
    conf = [(f"c{k}", v, y, a) for k, (v, y, a) in enumerate(conf_rows)]
    jour = [(f"j{k}", y, a) for k, (_, y, a) in enumerate(jour_rows)]
    return fixtures.articles(spark, jour), fixtures.inproceedings(spark, conf), fixtures.venue_areas(spark)


@SETTINGS
@given(conf=st.lists(PAPER, max_size=12), jour=st.lists(PAPER, max_size=8))
def test_invariants(spark, conf, jour):
    a, i, v = _tables(spark, conf, jour)
    area_total = sum(r.n_papers for r in reports.papers_per_area(i, v).collect())
    assert area_total == len(conf)

    once = with_venue_area(i, v)
    twice = with_venue_area(once, v)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))

    edges = {(r.author, r.coauthor, r.decade) for r in coauthorship.coauthor_edges(a, i).collect()}
    assert all((c, au, d) in edges for au, c, d in edges)
    assert all(au != c for au, c, _ in edges)

    assert all(r.avg_collaborators >= 1 for r in reports.avg_collaborators(a, i, v).collect())

    base = sorted(map(tuple, reports.top_recent_authors(a, i, v).collect()))
    spread = sorted(map(tuple, reports.top_recent_authors(a.repartition(3), i.repartition(4), v).collect()))
    assert base == spread
