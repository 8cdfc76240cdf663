"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its leaf blocks, the runs of text between block-level
tags.  Each block has features from its ancestors' tags and class names and from
its text.  The field's weights are learnt from labelled pages, and the Viterbi
path says which blocks are main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.rows import id_as_number, id_as_text

# Tags that do not end a block, tags without content, and tags whose text nobody reads.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNREAD = set("head noscript object script style svg template title".split())
# A head ends at anything else, as pages may leave out both </head> and <body>.
IN_HEAD = set("base link meta noframes noscript script style template title".split())
# An element ends where one of these begins.
ENDED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}

# Words that pages use in the class names and ids of what is not main text.
ASIDE = set(
    "ad ads advert banner breadcrumbs comment comments complementary contentinfo cookie cookies feedback footer login menu modal"
    " nav navigation newsletter notice popup privacy promo related search share sidebar social sponsor subscribe tags widget".split()
)
# How a page states who owns it.
_RIGHTS = re.compile(r"©|\bcopyright\b|\ball rights reserved\b", re.I)

# Elements open at once; deeper ones count as siblings, as in browsers.
DEEPEST = 512


@dataclass
class Block:
    """One leaf block: its text, the features of its place, and its label where the page has labels."""

    text: str
    place: frozenset[str]
    linked: int
    main: bool


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.names: Counter[str] = Counter()  # of all open elements
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unread = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            marks = {"+main", "+extra"}
            tag = next((t for t, _ in reversed(self.open) if t not in INLINE and t != "page"), "")
            labelled = not marks.isdisjoint(self.names)
            last = next((names & marks for _, names in reversed(self.open) if names & marks), ()) if labelled else ()
            self.blocks.append(Block(text, frozenset(self.names) - marks | {f"in {tag}"}, self.linked, "+main" in last))
        self.parts.clear()
        self.linked = 0

    def _close(self, at: int) -> None:
        for tag, names in self.open[at:]:
            self.links -= tag == "a"
            self.unread -= tag in UNREAD
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self._end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if tag in ENDED_BY.get(self.open[i][0], ()):
                    self._close(i)
                elif self.open[i][0] not in INLINE:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        # "page" holds a labelled page and is no part of it.
        names = set() if tag == "page" else {f"<{tag}>"}
        for key, value in attrs:
            # Names on the whole page, such as "with-sidebar", say nothing about a block.
            if key in ("class", "id", "role") and tag not in ("html", "body"):
                names.update(re.findall("[a-z]+", (value or "").lower()))
            elif key in ("data-main", "data-extra"):
                names.add("+" + key[5:])
        if len(self.open) >= DEEPEST and not self.unread:
            self._close(len(self.open) - 1)
        self.open.append((tag, frozenset(names)))
        self.names.update(names)
        self.links += tag == "a"
        self.unread += tag in UNREAD

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if f"<{tag}>" not in self.names:
            return None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return self._close(i)
            if tag in INLINE and self.open[i][0] not in INLINE:
                return None
        return None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...]>``; what no section may be called is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.unread:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of readable text in a page, in order, however broken its markup."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def features(block: Block) -> list[str]:
    """What the field sees of a block: its place, and its text's length, end, share of links and claim of rights."""
    words = block.text.count(" ") + 1
    return [
        *block.place,
        f"words {min(4, int(math.log2(words) / 1.5))}",
        "sentence" if block.text[-1] in ".!?:;\"'”»" else "no sentence",
        f"linked {round(2 * min(1.0, block.linked / len(block.text)))}",
        *(["named aside"] if not ASIDE.isdisjoint(block.place) else []),
        *(["rights"] if _RIGHTS.search(block.text) else []),
        "always",
    ]


class BlockField:
    """A chain of two labels: feature weights for main text, and weights of label pairs."""

    def __init__(self, pages: list[list[Block]], rounds: int = 400, rate: float = 0.1, ridge: float = 0.02):
        """Fit by gradient ascent (Adam) on the penalised likelihood of labelled ``pages``."""
        seen = [[features(b) for b in page] for page in pages if page]
        self.index = {f: i for i, f in enumerate(sorted({f for page in seen for block in page for f in block}))}
        spots = np.array([(i, k) for i, page in enumerate(seen) for k in range(len(page))]).reshape(-1, 2)
        x = np.zeros((len(spots), len(self.index)))
        for row, block in zip(x, (block for page in seen for block in page), strict=True):
            row[[self.index[f] for f in block]] = 1
        y = np.array([int(b.main) for page in pages for b in page])
        theta = np.zeros(x.shape[1] + 4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for t in range(1, rounds + 1 if len(y) else 1):
            slope = self.slope(theta, x, y, spots) - ridge * theta
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            theta += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        self.weights, self.pairs = theta[:-4].tolist(), theta[-4:].reshape(2, 2).tolist()

    @staticmethod
    def slope(theta: np.ndarray, x: np.ndarray, y: np.ndarray, spots: np.ndarray) -> np.ndarray:
        """Observed minus expected features, by the forward-backward recursion over all pages at once.

        ``x`` and ``y`` hold the features and labels of all blocks, ``spots`` each one's page and place in it.
        """
        page, place = spots.T
        lengths = np.bincount(page)
        local = np.ones((len(lengths), lengths.max(), 2))
        local[page, place, 1] = np.exp(np.clip(x @ theta[:-4], -30, 30))
        step = np.exp(theta[-4:].reshape(2, 2))
        ahead, back = local.copy(), np.ones_like(local)
        ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
        for i in range(1, lengths.max()):
            ahead[:, i] *= ahead[:, i - 1] @ step
            ahead[:, i] /= ahead[:, i].sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for i in range(lengths.max() - 2, -1, -1):
            inside = lengths > i + 1
            after = local[inside, i + 1] * back[inside, i + 1]
            both = ahead[inside, i, :, None] * step * after[:, None, :]
            expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
            back[inside, i] = after @ step.T
            back[:, i] /= back[:, i].sum(1, keepdims=True)
        chance = (ahead * back)[page, place]
        chance /= chance.sum(1, keepdims=True)
        seen = np.zeros((2, 2))
        follows = np.flatnonzero(place[1:] > 0)
        np.add.at(seen, (y[follows], y[follows + 1]), 1)
        return np.concatenate([(y - chance[:, 1]) @ x, (seen - expected).ravel()])

    def main_blocks(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        (oo, om), (mo, mm) = self.pairs
        other, main, steps = 0.0, 0.0, []
        for k, b in enumerate(page):
            own = sum(self.weights[i] for f in features(b) if (i := self.index.get(f)) is not None)
            if k:
                steps.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm) + own
            else:
                main = own
        labels = [main > other] if page else []
        for from_main in reversed(steps):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def labelled_pages() -> list[str]:
    """The made-up labelled pages that come with the library."""
    text = files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return re.findall(r"<page\b.*?</page>", text, re.S)


def extract_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page.

    ``labelled`` are pages to learn from, with ``data-main`` on elements that
    hold main text and ``data-extra`` on what does not belong to it inside them.
    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by an empty line.  Null and empty pages, and pages
    without main text, have an empty text.  Every row counts for itself.
    """
    field = BlockField([b for b in map(leaf_blocks, labelled or labelled_pages()) if b])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = []
            for html in b["html"]:
                blocks = leaf_blocks(html)
                texts.append("\n\n".join(x.text for x, main in zip(blocks, field.main_blocks(blocks), strict=True) if main))
            yield pd.DataFrame(
                {"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]}
            )

    texts = pages.select(id_as_text("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    found = texts.mapInPandas(run, "page_id string, url string, text string, n_chars long")
    return id_as_number(found, "page_id")
