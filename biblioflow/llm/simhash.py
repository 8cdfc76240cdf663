"""Near-duplicates by SimHash fingerprints within a few bits of each other.

Fingerprints are compared by the pigeonring principle.  Cut into ``SEGMENTS``
segments on a ring, two fingerprints that differ in at most ``b`` bits have a
segment from which every chain of ``l`` consecutive segments differs in at most
``l * b / SEGMENTS`` bits.  Short chains must therefore be equal, which gives
the join key; longer ones prune the pairs before the full distance is taken.

Where many fingerprints share a key (near copies of one text), pairs would
grow with the square of their number.  There, fingerprints are linked through
shared variants instead: two that differ in at most ``b`` bits, and no others,
have a variant with ``b / 2`` bits changed in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.rows import id_as_number, id_as_text
from biblioflow.operators.graph import connected_components
from biblioflow.operators.lookup import join_unique
from biblioflow.session import materialize

BITS = 64
SEGMENTS = 5
# Fingerprints with one key from which variants are fewer than pairs.
CROWDED = 80
HASH_SEED = 42
_SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's lower-cased word shingles, as a signed 64-bit number (no words: 0)."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle - 1 :] or ends[-1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(last), _SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + _SHINGLES_AT_ONCE], last[at : at + _SHINGLES_AT_ONCE], strict=False)
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = [fingerprint(t, shingle) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": np.array(fps, np.int64)})

    texts = docs.select(id_as_text("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return id_as_number(texts.mapInPandas(run, "doc_id string, fp long"), "doc_id")


def _mask(first: int, n: int) -> int:
    """Bits of ``n`` consecutive segments on the ring from ``first``, as a signed number."""
    edges = [round(i * BITS / SEGMENTS) for i in range(SEGMENTS + 1)]
    bits = 0
    for s in range(first, first + n):
        a, b = edges[s % SEGMENTS], edges[s % SEGMENTS + 1]
        bits |= ((1 << (b - a)) - 1) << a
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _flips(fp: Column, free: Column, flips: int) -> Column:
    """``fp`` and its variants with up to ``flips`` of the ``free`` bits changed."""
    one_bit = F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << (BITS - 1))) for i in range(BITS)])
    usable = F.filter(one_bit, lambda b: b.bitwiseAND(free) != 0)
    variants = F.array(fp)
    for _ in range(flips):
        variants = F.array_distinct(
            F.concat(variants, F.flatten(F.transform(variants, lambda v: F.transform(usable, lambda b: v.bitwiseXOR(b)))))
        )
    return variants


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(author_a, author_b)``: links that join all fingerprints within ``max_bits`` of each other.

    ``prints`` is a stored table with each ``fp`` once; ``max_bits`` is even and below ``SEGMENTS``.
    """
    if max_bits % 2 or not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be even and below {SEGMENTS}, not {max_bits}")
    equal = (SEGMENTS - 1) // max_bits if max_bits else SEGMENTS
    starts = F.array(*[
        F.struct(F.lit(i).alias("start"), F.lit(_mask(i, equal)).alias("mask")) for i in range(SEGMENTS if max_bits else 1)
    ])
    keyed = prints.select("fp", F.inline(starts)).withColumn("part", F.col("fp").bitwiseAND(F.col("mask")))
    crowds = keyed.groupBy("start", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = materialize(keyed.join(crowds, ["start", "part"]), "fingerprint_keys")
    few = shared.where(F.col("n") <= CROWDED)

    a = few.select("start", "part", F.col("fp").alias("a"))
    b = few.select("start", "part", F.col("fp").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for i in range(SEGMENTS):
        within = F.lit(True)
        for n in range(equal + 1, SEGMENTS + 1):
            within &= F.bit_count(differing.bitwiseAND(F.lit(_mask(i, n)))) <= n * max_bits // SEGMENTS
        chains |= (F.col("start") == i) & within
    pairs = (
        a.join(b, ["start", "part"])
        .where((F.col("a") < F.col("b")) & chains)
        .where(F.bit_count(differing) <= max_bits)
        .select("a", "b")
    )
    variants = shared.where(F.col("n") > CROWDED).select(
        "fp", "start", "part", F.explode(_flips(F.col("fp"), F.bitwise_not(F.col("mask")), max_bits // 2)).alias("variant")
    )
    # All who share a variant are close to each other, so links to the smallest join them.
    smallest = variants.groupBy("start", "part", "variant").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n"))
    stars = (
        variants.join(smallest.where(F.col("n") > 1), ["start", "part", "variant"])
        .where(F.col("a") < F.col("fp"))
        .select("a", F.col("fp").alias("b"))
    )
    return pairs.unionByName(stars).distinct().select(F.col("a").alias("author_a"), F.col("b").alias("author_b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words (null and empty too) share fingerprint zero.  Repeated rows
    have equal fingerprints; a group without any ``doc_id`` has a null
    component.  No documents give no rows.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = materialize(close_links(prints, max_bits), "fingerprint_links")
    linked = links.select(F.explode(F.array("author_a", "author_b")).alias("author")).distinct()
    groups = connected_components(linked, links).select(F.col("author").alias("fp"), "component")
    members = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    members = materialize(members, "fingerprint_groups")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_unique(members, smallest, "component").select("fp", "component_id")
    return join_unique(rows, named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
