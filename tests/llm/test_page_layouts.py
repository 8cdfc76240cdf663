"""The field that finds main text: against all labellings of small pages, and on layouts it has not learnt."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from biblioflow.llm import html_text

# Made-up pages; each main text is what stands in "expected".
MENU = "<a href=/>Start</a> <a href=/b>Boats</a>"
FIRST = "The old pier was taken down last week, after it had stood in the water for a hundred years."
SECOND = "A new one will be built of steel before the summer."
LAYOUTS = {
    "bare divs": f"<body class='with-sidebar'><div>{MENU}</div><div><div>{FIRST}</div><div>{SECOND}</div></div><div>Copyright 2020 Pier News</div></body>",
    "table": f"<table><tr><td>{MENU}</td></tr><tr><td><p>{FIRST}</p><p>{SECOND}</p></td></tr><tr><td>Copyright 2020 Pier News</td></tr></table>",
    "paragraphs": f"<p>{FIRST}</p><p>{SECOND}</p>",
    "comments inside": f"<main><article><p>{FIRST}</p><p>{SECOND}</p><div class=comments><p>I went there with my brother every summer, and we caught crabs.</p></div></article></main>",
    "cookies": f"<div id=cookie><p>We store cookies on your machine to show you better pages.</p></div><section><p>{FIRST}</p><p>{SECOND}</p></section>",
}


@pytest.fixture(scope="module")
def field():
    return html_text.BlockField([html_text.leaf_blocks(p) for p in html_text.labelled_pages()])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_new_layouts(field, layout):
    blocks = html_text.leaf_blocks(LAYOUTS[layout])
    assert [b.text for b, main in zip(blocks, field.main_blocks(blocks), strict=True) if main] == [FIRST, SECOND]


def test_plain_text_is_main_text(field):
    blocks = html_text.leaf_blocks(f"{FIRST}\n\n{SECOND}")
    assert [b.text for b in blocks] == [f"{FIRST} {SECOND}"] and field.main_blocks(blocks) == [True]


def test_labels_are_the_best_of_all_labellings(field):
    for html in html_text.labelled_pages():
        page = html_text.leaf_blocks(html)[:9]
        own = [sum(field.weights[field.index[f]] for f in html_text.features(b)) for b in page]
        score = lambda labels: sum(w for w, y in zip(own, labels, strict=True) if y) + sum(field.pairs[a][b] for a, b in pairwise(labels))
        best = max(product((False, True), repeat=len(page)), key=score)
        assert score(field.main_blocks(page)) == pytest.approx(score(best))


def test_slope_equals_the_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    lengths = (4, 1, 3)
    spots = np.array([(i, k) for i, n in enumerate(lengths) for k in range(n)])
    x, y, theta = rng.integers(0, 2, (8, 5)).astype(float), rng.integers(0, 2, 8), rng.normal(size=9)

    def counts(x, labels):
        pairs = np.zeros(4)
        for a, b in pairwise(labels):
            pairs[2 * a + b] += 1
        return np.concatenate([np.array(labels) @ x, pairs])

    expected = np.zeros(9)
    for i in range(len(lengths)):
        own = spots[:, 0] == i
        every = np.array([counts(x[own], labels) for labels in product((0, 1), repeat=int(own.sum()))])
        chance = np.exp(every @ theta)
        expected += counts(x[own], y[own].tolist()) - chance @ every / chance.sum()
    assert html_text.BlockField.slope(theta, x, y, spots) == pytest.approx(expected)
