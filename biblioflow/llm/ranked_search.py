"""The documents that best match each item of a query set, by their words.

Each document becomes the vector of its terms that some item asks for, the
rarest first.  In every block of documents these vectors form a trie: documents
that begin with the same terms share a path.  A node knows the highest count of
each term and the shortest length below it, so it bounds the score of all its
documents.  Each item searches the trie depth first from the highest bound on and
leaves out what cannot reach its best documents so far.

Scores are whole numbers: a term of an item weighs more the fewer documents hold
it, and counts more, but ever more slowly, the more often a document repeats it,
less so in long documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.session import materialize

# Items searched in one pass over the documents: at most so many, with about so much text.
ITEMS_AT_ONCE = 2_000
ITEM_BYTES_AT_ONCE = 4_000_000
# Documents in a trie, on average below a node of its last level, and nodes opened together.
TRIE_DOCS = 50_000
NODE_DOCS = 8
OPEN_AT_ONCE = 64

# ASCII letters, in lower case, and digits and all other characters make terms; other ASCII parts them.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_PLAIN).split()


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Items with the counts of their terms, in blocks of bounded size."""
    block, size = [], 0
    for item, text in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        block.append((item, Counter(terms_of(text))))
        size += len(text or b"")
        if len(block) >= ITEMS_AT_ONCE or size >= ITEM_BYTES_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: how many terms a text has, and the counts of those in ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, terms, counts = [], [], []
            for text in b.column(1):
                words = terms_of(text.as_py())
                codes = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                found, times = np.unique(codes[codes >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times)
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, n long, terms array<int>, counts array<int>")


def document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs; tasks count for themselves first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for b in batches:
            total += np.bincount(b.column(0).flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    counted = vectors.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df"))
    df = np.zeros(n_terms, np.int64)
    for term, n in counted.collect():
        df[term] = n
    return df


def _gains(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term counts for, by its count and the document's relative length."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * lengths)


class _Level:
    """Nodes of one depth: the gain of each term at most, and where each one's children start."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, gains: np.ndarray, children: np.ndarray | None) -> None:
        self.ends, self.terms, self.gains, self.children = ends, terms, gains, children

    def scores(self, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest score below each of ``nodes`` at most (of documents: the score)."""
        sizes = self.ends[nodes + 1] - self.ends[nodes]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.ends[nodes] - starts, sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.gains[at], starts)


class Trie:
    """Documents by their terms, the rarest first; ``terms`` are numbered in that order."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> None:
        """``sizes`` says how many of ``terms`` (ascending in each document) belong to each document, all at least one."""
        ends = np.concatenate([[0], np.cumsum(sizes)])
        paths, depth = [], 0
        same = np.zeros(len(sizes), np.int64)  # the node of each document so far
        while not paths or len(np.unique(same)) * NODE_DOCS < len(sizes) and depth < sizes.max():
            step = np.where(sizes > depth, terms[np.minimum(ends[:-1] + depth, len(terms) - 1)] + 1, 0)
            _, same = np.unique(same * (terms.max() + 2) + step, return_inverse=True)
            paths.append(same)
            depth += 1
        self.order = np.argsort(same, kind="stable")
        # Entries of the documents in that order.
        place = np.empty_like(self.order)
        place[self.order] = np.arange(len(sizes))
        owner = np.repeat(place, sizes)
        by_doc = np.argsort(owner, kind="stable")
        owner, terms, counts = owner[by_doc], terms[by_doc], counts[by_doc]
        lengths = lengths[self.order]
        doc_ends = np.concatenate([[0], np.cumsum(sizes[self.order])])
        self.levels = [_Level(doc_ends, terms, _gains(counts, lengths[owner]), None)]
        below = np.arange(len(sizes))
        for path in reversed(paths):
            node = path[self.order]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            key = node[owner] * (terms.max() + 1) + terms
            order = np.argsort(key, kind="stable")
            key = key[order]
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            highest = np.maximum.reduceat(counts[order], starts)
            shortest = np.minimum.reduceat(lengths, first)
            nodes, held = np.divmod(key[starts], terms.max() + 1)
            node_ends = np.searchsorted(nodes, np.arange(len(first) + 1))
            children = np.append(below[first], below[-1] + 1)
            self.levels.append(_Level(node_ends, held, _gains(highest, shortest[nodes]), children))
            below = node
        self.levels.reverse()

    def best(self, weights: np.ndarray, k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of the highest scores above 0, equal ones by ``ids``, and their scores."""
        found, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        top = np.arange(len(self.levels[0].ends) - 1)
        stack = [(0, top, self.levels[0].scores(top, weights))]
        while stack:
            depth, nodes, bounds = stack.pop()
            kept = bounds >= least
            nodes, bounds = nodes[kept], bounds[kept]
            if not len(nodes):
                continue
            children = self.levels[depth].children
            if children is None:
                found, scores = np.append(found, self.order[nodes]), np.append(scores, bounds)
                first = np.lexsort((ids[found], -scores))[:k]
                found, scores = found[first], scores[first]
                least = scores[-1] if len(found) == k else 1
                continue
            if len(nodes) > OPEN_AT_ONCE:
                # The highest bounds go first; the others wait.
                split = np.argpartition(-bounds, OPEN_AT_ONCE)
                later, split = split[OPEN_AT_ONCE:], split[:OPEN_AT_ONCE]
                stack.append((depth, nodes[later], bounds[later]))
                nodes = nodes[split]
            sizes = children[nodes + 1] - children[nodes]
            inner = np.arange(sizes.sum()) + np.repeat(children[nodes] - np.cumsum(sizes) + sizes, sizes)
            stack.append((depth + 1, inner, self.levels[depth + 1].scores(inner, weights)))
        return found, scores


def _search(
    vectors: DataFrame, items: list[tuple[int, list[int], list[int]]], rarity: np.ndarray, n: int, total: int, k: int
) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each block for each item.

    ``items`` lists terms and their weights; ``rarity`` has each term's place from the rarest on.
    """

    def found_in(docs: pa.Table) -> Iterator[pa.RecordBatch]:
        docs = docs.combine_chunks()
        lists = docs["terms"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        terms = rarity[lists.flatten().to_numpy()]
        counts = docs["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        order = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
        lengths = np.array([25 + 75 * size * n // total for size in docs["n"].to_pylist()], np.int64)
        trie = Trie(sizes, terms[order], counts[order], lengths)
        column = docs["doc_id"].combine_chunks()
        ids = column.fill_null(2**63 - 1 if column.type == pa.int64() else 2**31 - 1).to_numpy()
        for item, wanted, weight in items:
            weights = np.zeros(len(rarity), np.int64)
            weights[rarity[wanted]] = weight
            rows, scores = trie.best(weights, k, ids)
            if len(rows):
                columns = [pa.array(np.full(len(rows), item)), column.take(pa.array(rows)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            held.append(b)
            size += b.num_rows
            if size >= TRIE_DOCS:
                yield from found_in(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from found_in(pa.Table.from_batches(held))

    id_type = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.where(F.size("terms") > 0).mapInArrow(run, f"item long, doc_id {id_type}, score long")


def search_items(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each item, if they share a term with it.

    Terms are runs of ASCII letters (in lower case), digits and characters
    beyond ASCII.  Equal scores rank by ``doc_id``, missing ids last.  Equal
    rows of ``items`` count once; repeated documents each count.  A null or empty
    text has no terms: such an item finds nothing and such a document is never
    found.  Empty tables give no rows.  A text is read whole however long it is;
    one task holds it.  Other columns are not read.

    Items are taken in blocks of bounded size, each in one pass over the documents.
    """
    spark, out = docs.sparkSession, None
    item_type, doc_type = items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    for block in _item_blocks(items):
        numbers = {t: i for i, t in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
        vectors = materialize(term_vectors(docs, numbers), "term_vectors")
        n, total = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        df = document_frequencies(vectors, len(numbers))
        rarity = np.empty(len(df), np.int64)
        rarity[np.argsort(df, kind="stable")] = np.arange(len(df))
        weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in df]
        wanted = []
        for i, (_, terms) in enumerate(block):
            codes = [numbers[t] for t in terms]
            wanted.append((i, codes, [weights[c] * times for c, times in zip(codes, terms.values(), strict=True)]))
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search(vectors, wanted, rarity, n, total or 1, k).withColumn("rank", F.row_number().over(best))
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item long, item_id {item_type}")
        found = ranked.where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out or spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score long")
