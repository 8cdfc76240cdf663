"""Best-fit packing of token sequences into training sequences of fixed length.

Bulk-synchronous best fit.  A round range-sorts the open pieces and the gaps
of the open sequences by size, largest first.  Each range is swept once: a
piece goes to its successor, the smallest gap that still holds it.  Pieces
whose range has no such gap are matched across ranges by rank, with the
nearest gaps left over in the ranges of larger sizes.  Gaps shrink by what they
took, new sequences open for what fits nowhere, and the next round begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.llm.rows import id_as_number, id_as_text
from biblioflow.llm.tokens import WordTokenizer
from biblioflow.session import materialize

SEPARATOR_ID = 0
# Pieces and gaps that one task sweeps; their state is a few numbers each.
ROWS_PER_RANGE = 250_000
_TEXTS_AT_ONCE = 1024
_CHARS_AT_ONCE = 4_000_000

_PLACED, _OPEN, _GAP, _SMALL_GAP = 0, 1, 2, 3


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of bounded number and total length."""
    start = chars = 0
    for i, t in enumerate(texts):
        if i > start and (i - start >= _TEXTS_AT_ONCE or chars + len(t) > _CHARS_AT_ONCE):
            yield start, i
            start, chars = i, 0
        chars += len(t)
    if start < len(texts):
        yield start, len(texts)


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 2048) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens, cut only where longer.

    A document's ids are those of its text (null: empty) and a closing
    ``SEPARATOR_ID``, so an empty text has one.  ``tokenizer`` is the JSON text
    of a word-level tokenizer (see ``WordTokenizer``).  ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    closing = SEPARATOR_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordTokenizer(definition.value)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            rows = []
            for a, b in _groups(texts):
                for doc_id, ids in zip(doc_ids[a:b], encoder.encode_batch(texts[a:b]), strict=True):
                    data = ids.tobytes() + closing
                    for k, at in enumerate(range(0, len(data), 4 * max_tokens)):
                        part = data[at : at + 4 * max_tokens]
                        rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    pieces = docs.select(id_as_text("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long"
    )
    return id_as_number(pieces, "doc_id")


def _sweep(capacity: int):
    """Best fit within one range of sizes, given largest first with gaps before pieces."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        gaps: dict[int, list[int]] = {}
        sizes = 0  # bit s is set while a gap of size s is open
        placed, still_open, lowest = [], [], capacity

        for batch in batches:
            for kind, key, size in zip(*(batch[c].tolist() for c in ("kind", "key", "size")), strict=True):
                lowest = size
                if kind == _GAP:
                    free = size
                    sequence = key
                elif fitting := sizes >> size:
                    free = size + (fitting & -fitting).bit_length() - 1
                    sequence = gaps[free].pop()
                    if not gaps[free]:
                        sizes ^= 1 << free
                    placed.append((_PLACED, key, sequence, capacity - free, part, 0))
                    free -= size
                else:
                    still_open.append((_OPEN, key, 0, size, part, len(still_open)))
                    continue
                if free:
                    gaps.setdefault(free, []).append(sequence)
                    sizes |= 1 << free
        rest, rank = [], 0
        for free in sorted(f for f, s in gaps.items() if s):
            for sequence in gaps[free]:
                # Gaps below this range's sizes may be too small for the next range's pieces.
                rest.append((_GAP if free >= lowest else _SMALL_GAP, 0, sequence, free, part, rank))
                rank += free >= lowest
        yield pd.DataFrame(placed + still_open + rest, columns=["kind", "key", "sequence", "size", "part", "rank"])

    return run


def _carry(swept: DataFrame) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of ranks ``(part, first, last, gap_part, gap_first, per_gap)`` that match across parts.

    The driver sees four numbers per part.  Parts come largest sizes first, so
    every gap left in an earlier part holds any piece of a later one; the
    nearest, which are the smallest, go first.  A gap takes as many pieces as
    are sure to fit.
    """
    summary = (
        swept.where(F.col("kind").isin(_OPEN, _GAP))
        .groupBy("part")
        .agg(
            F.count_if(F.col("kind") == _OPEN).alias("open"),
            F.max(F.when(F.col("kind") == _OPEN, F.col("size"))).alias("longest"),
            F.count_if(F.col("kind") == _GAP).alias("gaps"),
            F.min(F.when(F.col("kind") == _GAP, F.col("size"))).alias("smallest"),
        )
        .orderBy("part")
        .collect()
    )
    stack: list[list[int]] = []
    matches = []
    for r in summary:
        first = 0
        while first < r["open"] and stack:
            gap_part, gap_first, gaps, smallest = stack[-1]
            per_gap = max(1, smallest // r["longest"])
            n = min(r["open"] - first, gaps * per_gap)
            used = -(-n // per_gap)
            matches.append((r["part"], first, first + n, gap_part, gap_first, per_gap))
            first += n
            if used == gaps:
                stack.pop()
            else:
                stack[-1] = [gap_part, gap_first + used, gaps - used, smallest]
        if r["gaps"]:
            stack.append([r["part"], 0, r["gaps"], r["smallest"]])
    return matches


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``(key, sequence_id, offset)``: a place for every piece in as few sequences as it can.

    ``pieces`` holds a unique ``key`` and a ``length`` from 1 to ``capacity``,
    and is read several times, so it should be a stored table.  Sequences are
    filled without holes from offset 0; ``sequence_id`` is any number.
    """
    spark = pieces.sparkSession
    half = capacity // 2
    long = pieces.where(F.col("length") > half)
    placed = [long.select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    gaps = long.where(F.col("length") < capacity).select(
        F.lit(_GAP).alias("kind"), "key", (F.lit(capacity) - F.col("length")).alias("size")
    )
    todo = pieces.where(F.col("length") <= half).select(F.lit(_OPEN).alias("kind"), "key", F.col("length").alias("size"))
    # Sequences opened later have negative numbers, apart from those named by a piece's key.
    next_sequence, first_round = -1, True
    while True:
        n, total, shortest = todo.agg(F.count(F.lit(1)), F.sum("size"), F.min("size")).first()
        if not n:
            return reduce(DataFrame.unionByName, placed)
        if not first_round or gaps.isEmpty():
            # No packing of these pieces needs fewer new sequences than this.
            opened = max(-(-total // capacity), -(-n // (capacity // shortest)))
            fresh = spark.range(opened).select(
                F.lit(_GAP).alias("kind"), (F.lit(next_sequence) - F.col("id")).alias("key"), F.lit(capacity).cast("long").alias("size")
            )
            gaps = gaps.unionByName(fresh)
            next_sequence -= opened
        first_round = False
        events = gaps.where(F.col("size") >= shortest).unionByName(todo)
        ranges = 1 + (n + gaps.count()) // ROWS_PER_RANGE
        order = [F.desc("size"), F.desc("kind"), F.asc("key")]
        swept = materialize(
            events.repartitionByRange(ranges, *order)
            .sortWithinPartitions(*order)
            .mapInPandas(_sweep(capacity), "kind int, key long, sequence long, size long, part int, rank long"),
            "packing_round",
        )
        at_home = swept.where(F.col("kind") == _PLACED).select(
            "key", F.col("sequence").alias("sequence_id"), F.col("size").alias("offset")
        )
        placed.append(at_home)
        still_open = swept.where(F.col("kind") == _OPEN)
        left = swept.where(F.col("kind").isin(_GAP, _SMALL_GAP))
        if matches := _carry(swept):
            # At most two rows per range, so the table of matches is broadcast.
            carried = spark.createDataFrame(
                matches, "part int, first long, last long, gap_part int, gap_first long, per_gap long"
            )
            joined = still_open.join(F.broadcast(carried), "part", "left").where(
                F.col("first").isNull() | F.col("rank").between(F.col("first"), F.col("last") - 1)
            )
            matched = joined.where(F.col("first").isNotNull()).select(
                "key",
                "size",
                F.col("gap_part").alias("part"),
                (F.col("gap_first") + F.floor((F.col("rank") - F.col("first")) / F.col("per_gap"))).alias("rank"),
            )
            in_gap = Window.partitionBy("part", "rank").orderBy("key")
            moved = materialize(
                matched.withColumn("_end", F.sum("size").over(in_gap.rowsBetween(Window.unboundedPreceding, 0))).join(
                    left.where(F.col("kind") == _GAP).select("part", "rank", "sequence", F.col("size").alias("free")),
                    ["part", "rank"],
                ),
                "packing_carried",
            )
            placed.append(
                moved.select(
                    "key",
                    F.col("sequence").alias("sequence_id"),
                    (F.lit(capacity) - F.col("free") + F.col("_end") - F.col("size")).alias("offset"),
                )
            )
            still_open = still_open.join(moved.select("key"), "key", "left_anti")
            taken = moved.groupBy("sequence").agg(F.sum("size").alias("_taken"))
            left = left.join(taken, "sequence", "left").withColumn("size", F.col("size") - F.coalesce("_taken", F.lit(0)))
        todo = still_open.select(F.lit(_OPEN).alias("kind"), "key", "size")
        gaps = left.where(F.col("size") > 0).select(F.lit(_GAP).alias("kind"), F.col("sequence").alias("key"), "size")


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048) -> DataFrame:
    """Tokenise whole documents and give every piece its place in a training sequence.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.
    Null and empty texts hold one separator; rows that repeat a ``doc_id``, or
    have none, are packed like any other; no documents give no rows.  Other
    columns of ``docs`` are ignored.
    """
    pieces = materialize(
        token_pieces(docs, tokenizer, max_tokens).withColumn("key", F.monotonically_increasing_id()), "token_pieces"
    )
    return pieces.join(pack(pieces, max_tokens), "key").drop("key")
