"""Toxicity scores from the nearest labelled examples.

Documents are TF-IDF vectors over the terms that tell toxic examples from
others.  A document's nearest examples by cosine vote with their similarity as
weight, and a logistic curve, fitted on examples scored without themselves,
turns votes into probabilities.  The search is exact: an inverted index in
blocks of examples keeps each term's largest weight in a block, and blocks that
cannot hold a nearer example are skipped.

Only the labelled examples are a bounded sample (``EXAMPLES``); document counts
behind the term weights cover all documents, and every whole text is scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.rows import id_as_number, id_as_text
from biblioflow.session import materialize

# Labelled documents that vote at most, and terms that describe them at most.
EXAMPLES = 8_000
TERMS = 1_500
NEIGHBOURS = 15
# Likelihood ratio a term needs to count as telling (chance: one in a thousand).
TELLING = 10.83
STEMS = (4, 5, 6)
BLOCK = 512
# Votes that an absent neighbourhood counts for, all against toxicity.
DOUBT = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def term_counts(text: str) -> Counter[str]:
    """Lower-cased words of a text and their stems (marked by a star), with counts."""
    words = Counter(_WORD.findall(text.lower()))
    stems: Counter[str] = Counter()
    for w, n in words.items():
        for k in STEMS:
            if len(w) > k:
                stems[w[:k] + "*"] += n
    return words + stems


def _telling_terms(examples: DataFrame) -> list[str]:
    """The terms most associated with toxic ``examples`` (``text``, ``toxic``), at most ``TERMS``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found: dict[str, list[int]] = {}
            for text, toxic in zip(b["text"], b["toxic"], strict=True):
                for t in term_counts(text):
                    n = found.setdefault(t, [0, 0])
                    n[0] += 1
                    n[1] += toxic
            yield pd.DataFrame([(t, *n) for t, n in found.items()], columns=["term", "n", "toxic"])

    total, bad = examples.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not total or not 0 < bad < total:
        return []
    counts = examples.mapInPandas(count, "term string, n long, toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    rate = bad / total

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, k = F.col("n"), F.col("toxic")
    ratio = 2 * (
        part(k, n * rate)
        + part(n - k, n * (1 - rate))
        + part(bad - k, (total - n) * rate)
        + part(total - n - (bad - k), (total - n) * (1 - rate))
    )
    best = counts.where(k > n * rate).withColumn("ratio", ratio).where(F.col("ratio") >= TELLING)
    return [r["term"] for r in best.orderBy(F.desc("ratio"), "term").limit(TERMS).collect()]


def _vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``(doc_id, terms, counts)``: the places of a document's terms in ``terms``."""
    words = {t: i for i, t in enumerate(terms) if not t.endswith("*")}
    stems = {t[:-1]: i for i, t in enumerate(terms) if t.endswith("*")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"]:
                found: dict[int, int] = {}
                for w, n in Counter(_WORD.findall(text.lower())).items():
                    if (i := words.get(w)) is not None:
                        found[i] = found.get(i, 0) + n
                    for k in STEMS:
                        if len(w) > k and (i := stems.get(w[:k])) is not None:
                            found[i] = found.get(i, 0) + n
                at = sorted(found)
                rows.append((at, [found[i] for i in at]))
            yield pd.DataFrame(
                {"doc_id": b["doc_id"], "terms": [r[0] for r in rows], "counts": [r[1] for r in rows]}
            )

    texts = docs.select(id_as_text("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return id_as_number(texts.mapInPandas(run, "doc_id string, terms array<int>, counts array<int>"), "doc_id")


def _documents_with(vectors: DataFrame, n_terms: int) -> dict[int, int]:
    """How many documents hold each of the ``n_terms`` terms; every task counts its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(n_terms, np.int64)
        for b in batches:
            n += np.bincount(np.concatenate([np.zeros(0, np.int64), *b["terms"]]).astype(np.int64), minlength=n_terms)
        found = np.flatnonzero(n)
        yield pd.DataFrame({"term": found, "n": n[found]})

    counts = vectors.select("terms").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counts.collect()}


class BlockMaxIndex:
    """Unit vectors of labelled examples, searched exactly by cosine."""

    def __init__(self, idf: np.ndarray, examples: list[tuple[int, list[int], list[int], int]]):
        """``examples`` holds ``(doc_id, terms, counts, toxic)``."""
        self.idf = idf
        # Examples with the same strongest term share blocks, which keeps the bounds tight.
        vectors = [(e, *self.unit(e[1], e[2])) for e in examples if e[1]]
        vectors.sort(key=lambda v: (v[1][np.argmax(v[2])], v[0][0]))
        self.doc_ids = np.array([v[0][0] for v in vectors], np.int64)
        self.members = set(self.doc_ids.tolist())
        self.toxic = np.array([v[0][3] for v in vectors], float)
        blocks = -(-len(vectors) // BLOCK)
        # For each block, every term's weights in its examples; and their largest.
        self.postings = np.zeros((blocks, len(idf), BLOCK), np.float32)
        for at, (_, terms, weights) in enumerate(vectors):
            self.postings[at // BLOCK, terms, at % BLOCK] = weights
        self.largest = self.postings.max(axis=2) if blocks else np.zeros((0, len(idf)), np.float32)

    def unit(self, terms: Sequence[int], counts: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        at = np.asarray(terms)
        w = (1 + np.log(np.asarray(counts, float))) * self.idf[at]
        return at, w / np.linalg.norm(w)

    def nearest(self, terms: Sequence[int], counts: Sequence[int], but: int | None = None) -> list[tuple[float, int]]:
        """``(cosine, place)`` of the nearest examples, other than document ``but``."""
        if not len(terms):
            return []
        at, weights = self.unit(terms, counts)
        bounds = self.largest[:, at] @ weights
        places, scores = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(scores) == NEIGHBOURS and bounds[block] < scores[-1] - 1e-6:
                break
            found = weights @ self.postings[block, at]
            # Once there are enough, only examples as near as the last one can still enter.
            more = np.flatnonzero(found > (max(0.0, scores[-1] - 1e-6) if len(scores) == NEIGHBOURS else 0.0))
            more = more[self.doc_ids[block * BLOCK + more] != but]
            places = np.concatenate([places, block * BLOCK + more])
            scores = np.concatenate([scores, np.round(found[more], 6)])
            order = np.lexsort((self.doc_ids[places], -scores))[:NEIGHBOURS]
            places, scores = places[order], scores[order]
        return list(zip(scores.tolist(), places.tolist(), strict=True))

    def vote(self, nearest: list[tuple[float, int]]) -> float:
        """The share of similarity that toxic neighbours have, from 0 to 1."""
        return sum(s * self.toxic[i] for s, i in nearest) / (sum(s for s, _ in nearest) + DOUBT)


def _logistic(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability of label 1 given a vote, with Platt's smoothed targets."""
    bad = toxic.sum()
    goal = np.where(toxic > 0, (bad + 1) / (bad + 2), 1 / (len(toxic) - bad + 2))
    x = np.stack([votes, np.ones_like(votes)], 1)
    beta = np.zeros(2)
    for _ in range(50):  # Newton steps on a convex problem of two unknowns
        p = 1 / (1 + np.exp(-x @ beta))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (goal - p) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score, nearest)`` for every document.

    ``labels`` holds ``(doc_id, toxic)`` of the documents to learn from; rows
    without either are left out, and of a document labelled twice the larger
    label counts.  ``score`` is the probability of label 1.  ``nearest`` lists
    the voting examples, none for texts without telling terms (null and empty
    too), which get the lowest score.  A document has no vote on itself.
    Without labels of both kinds, every score is the share of toxic labels.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample = spark.createDataFrame(
        known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES).collect(), "doc_id long, toxic int"
    )
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    # Copies count once, or their words would look telling.
    examples = materialize(
        labelled.groupBy("text").agg(F.min(F.struct("doc_id", "toxic")).alias("e")).select("e.*", "text"), "toxicity_examples"
    )
    terms = _telling_terms(examples)
    vectors = materialize(_vectors(docs, terms), "toxicity_vectors")
    n_docs = max(1, vectors.count())
    seen = _documents_with(vectors, len(terms))
    idf = np.array([math.log(1 + n_docs / seen.get(i, 1)) for i in range(len(terms))])
    chosen = [
        (r["doc_id"], r["terms"], r["counts"], r["toxic"])
        for r in vectors.join(F.broadcast(examples.select("doc_id", "toxic")), "doc_id").collect()
    ]
    index = BlockMaxIndex(idf, chosen)
    votes = np.array([index.vote(index.nearest(t, c, but=d)) for d, t, c, _ in chosen])
    toxic = np.array([e[3] for e in chosen], float)
    if len(toxic) and 0 < toxic.sum() < len(toxic):
        slope, start = _logistic(votes, toxic)
    else:
        slope, start = 0.0, 30.0 * (2 * float(toxic.mean()) - 1) if len(toxic) else 0.0
    shared = spark.sparkContext.broadcast((index, slope, start))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, slope, start = shared.value
        # Copies, and all texts without telling terms, have equal vectors.
        nearest = lru_cache(2_000)(index.nearest)
        for b in batches:
            scores, evidence = [], []
            for doc_id, terms, counts in zip(b["doc_id"], b["terms"], b["counts"], strict=True):
                own = None if pd.isna(doc_id) else int(doc_id)
                near = nearest(tuple(terms), tuple(counts), own if own in index.members else None)
                scores.append(1 / (1 + math.exp(-(slope * index.vote(near) + start))))
                evidence.append([{"doc_id": int(index.doc_ids[i]), "similarity": s, "toxic": int(index.toxic[i])} for s, i in near])
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": scores, "nearest": evidence})

    scored = vectors.select(id_as_text("doc_id"), "terms", "counts").mapInPandas(
        run, "doc_id string, score double, nearest array<struct<doc_id: long, similarity: double, toxic: int>>"
    )
    return id_as_number(scored, "doc_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: one in three, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
