"""Phrases whose words belong together, mined as relations.

The occurrences of words are a relation of (piece, position, word), stored in
that order.  Phrases grow one word at a time: the occurrences of frequent
phrases of ``k`` words meet those of the next word by piece and adjacent
position, the pairs are counted, and only occurrences of frequent ones go on.

The relation lies in blocks of whole documents of one language, as arrays in
order of piece and position, so that the merge join is a shift within a block.
A block counts its own phrases first; the counts of one range of phrases then
meet in one task, which gives the frequent ones an id and tells every block
which of its own they are.  A phrase that is everywhere is one entry per block
there, however often it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.session import materialize

# Words in a block, unless one document has more, and in a range of phrases on average.
BLOCK_WORDS = 1_000_000
RANGE_WORDS = 1_000_000

# Lower-cases A-Z, makes a tab a space and every end of a piece a full stop.
_PLAIN = bytes(
    ord(".") if b in b".,;:!?\n\v\f\r" else ord(" ") if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
# An odd factor deals phrases out evenly and can be undone, so different phrases stay different.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


class _Words(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class _Block:
    """Documents of one language: their words' numbers in order, 0 between pieces."""

    def __init__(self) -> None:
        self.numbers, self.parts, self.size = _Words({b".": 0}), [], 0

    def add(self, text: bytes) -> None:
        words = text.translate(_PLAIN).replace(b".", b" . ").split()
        words.append(b".")
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def row(self, block: int, lang: str) -> pa.RecordBatch:
        codes = np.concatenate(self.parts)
        counts = np.bincount(codes, minlength=len(self.numbers))[1:]
        words = pa.array(list(self.numbers)[1:], pa.binary()).cast(pa.string())
        listed = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
        columns = [
            pa.array([block], pa.int64()),
            pa.array([lang]),
            pa.array([codes.tobytes()]),
            listed,
            pa.array([counts], pa.list_(pa.int64())),
            pa.array([counts.sum()], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "lang", "codes", "words", "counts", "n"])


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Blocks of word occurrences: ``(block, lang, codes, words, counts, n)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, number = defaultdict(_Block), TaskContext.get().partitionId() << 32
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                blocks[lang].add(text.as_py())
                if blocks[lang].size >= BLOCK_WORDS:
                    yield blocks.pop(lang).row(number := number + 1, lang)
        for lang, block in blocks.items():
            yield block.row(number := number + 1, lang)

    texts = docs.where("length(text) > 0").select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(run, "block long, lang string, codes binary, words array<string>, counts array<long>, n long")


def _frequent_words(blocks: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``(id, lang, phrase, f)`` of the frequent words, and ``(of, codes, ids)``, each block's own."""
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "block", "lang", (F.col("at") + 1).alias("code"), F.col("w.words").alias("phrase"), F.col("w.counts").alias("n")
    )
    counts = words.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    numbered = materialize(counts.withColumn("at", F.monotonically_increasing_id()), "frequent_words")
    # Place in the partition, then partition: close together, and unique however many partitions there are.
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    parts = (numbered.agg(F.max(part)).first()[0] or 0) + 1
    frequent = numbered.select((place * parts + part).cast("int").alias("id"), "lang", "phrase", "f")
    own = words.join(frequent.select("lang", "phrase", "id"), ["lang", "phrase"]).groupBy(F.col("block").alias("of"))
    return frequent, own.agg(F.collect_list("code").alias("codes"), F.collect_list("id").alias("ids"))


def _runs(words: np.ndarray, phrases: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept places, with one -1 for each stretch of others."""
    stays = kept.copy()
    stays[1:] |= kept[:-1]
    words, phrases = np.where(kept, words, -1), np.where(kept, phrases, -1)
    return words[stays], phrases[stays]


_RELATION = "block long, words binary, phrases binary"


def _relation_row(block: int, words: np.ndarray, phrases: np.ndarray) -> pa.Table:
    data = {"block": [block], "words": [words.tobytes()], "phrases": [phrases.tobytes()]}
    return pa.table(data, pa.schema([("block", pa.int64()), ("words", pa.binary()), ("phrases", pa.binary())]))


def _first_relation(blocks: DataFrame, own: DataFrame) -> DataFrame:
    """The occurrences of frequent words, by id."""

    def run(block: pa.Table, own: pa.Table) -> pa.Table:
        if not block.num_rows or not own.num_rows:
            return _relation_row(0, np.zeros(0, np.int32), np.zeros(0, np.int32)).slice(0, 0)
        codes = np.frombuffer(block["codes"][0].as_py(), np.int32)
        ids = np.full(codes.max() + 1, -1, np.int32)
        ids[own["codes"].combine_chunks().flatten().to_numpy()] = own["ids"].combine_chunks().flatten().to_numpy()
        words = ids[codes]
        return _relation_row(block["block"][0].as_py(), *_runs(words, words, words >= 0))

    grouped = blocks.select("block", "codes").groupBy("block").cogroup(own.groupBy("of"))
    return grouped.applyInArrow(run, _RELATION)


def _extended(words: np.ndarray, phrases: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase of ``length`` words may start, and the key of each: its first words' phrase and its last word.

    Its first words and all but its first must both be frequent.
    """
    starts = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0))
    keys = phrases[starts].astype(np.uint64) << np.uint64(32) | words[starts + length - 1].astype(np.uint64)
    return starts, keys * np.uint64(_FACTOR)


def _block_counts(relation: DataFrame, length: int, ranges: int) -> DataFrame:
    """``(range, block, keys, counts)``: how often each block holds each phrase of ``length`` words."""
    step = -(-(2**64) // ranges)
    cuts = np.array([step * k for k in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, *arrays in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True):
                _, keys = _extended(*(np.frombuffer(a, np.int32) for a in arrays), length)
                keys, counts = np.unique(keys, return_counts=True)
                ends = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
                rows = [
                    (k, block, keys[i:j].tobytes(), counts[i:j].astype(np.uint32).tobytes())
                    for k, (i, j) in enumerate(zip(ends, ends[1:]))
                    if i < j
                ]
                if rows:
                    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["range", "block", "keys", "counts"])

    return relation.mapInArrow(run, "range int, block long, keys binary, counts binary")


_FOUND = pa.schema(
    [("block", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())]
    + [(c, pa.list_(pa.int64())) for c in ("id", "first", "last", "f")]
)


def _frequent_phrases(counts: DataFrame, ranges: int, least: int) -> DataFrame:
    """The frequent phrases of each range: a row per block with its own, and one without a block with all and their counts."""

    def run(part: pa.Table) -> pa.Table:
        owned = [np.frombuffer(k, np.uint64) for k in part["keys"].to_pylist()]
        keys, at = np.unique(np.concatenate(owned), return_inverse=True)
        sizes = np.concatenate([np.frombuffer(c, np.uint32) for c in part["counts"].to_pylist()])
        f = np.bincount(at, sizes).astype(np.int64)
        often = np.flatnonzero(f >= least)
        numbers = np.arange(len(often)) * ranges + part["range"][0].as_py()
        if len(often) and numbers[-1] >= 2**31:
            raise OverflowError("more frequent phrases than ids")
        ids = np.full(len(keys), -1, np.int32)
        ids[often] = numbers
        rows, start = [], 0
        for block, own in zip(part["block"].to_pylist(), owned, strict=True):
            own_ids = ids[at[start : start + len(own)]]
            start += len(own)
            if (own_ids >= 0).any():
                rows.append((block, own[own_ids >= 0].tobytes(), own_ids[own_ids >= 0].tobytes(), *[None] * 4))
        if len(often):
            plain = keys[often] * np.uint64(_INVERSE)
            first, last = (plain >> np.uint64(32)).astype(np.int64), (plain & np.uint64(2**32 - 1)).astype(np.int64)
            rows.append((None, None, None, numbers, first, last, f[often]))
        columns = zip(*rows, strict=True) if rows else [[]] * len(_FOUND)
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, _FOUND.types, strict=True)], _FOUND)

    schema = "block long, keys binary, ids binary, id array<long>, first array<long>, last array<long>, f array<long>"
    return counts.groupBy("range").applyInArrow(run, schema)


def _next_relation(relation: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """The occurrences of frequent phrases of ``length`` words."""

    def run(block: pa.Table, own: pa.Table) -> pa.Table:
        if not block.num_rows or not own.num_rows:
            return block.slice(0, 0)
        words, phrases = (np.frombuffer(block[c][0].as_py(), np.int32) for c in ("words", "phrases"))
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in own["keys"].to_pylist()])
        ids = np.concatenate([np.frombuffer(i, np.int32) for i in own["ids"].to_pylist()])
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        starts, wanted = _extended(words, phrases, length)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        longer = np.full(len(words), -1, np.int32)
        longer[starts] = np.where(keys[at] == wanted, ids[at], -1)
        kept = longer >= 0
        for shift in range(1, length):
            kept[shift:] |= longer[:-shift] >= 0
        return _relation_row(block["block"][0].as_py(), *_runs(words, longer, kept))

    own = found.where("block IS NOT NULL").select("block", "keys", "ids")
    return relation.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(run, _RELATION)


def frequent_phrases(docs: DataFrame, most_words: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, length, f)`` of all phrases of up to ``most_words`` words that occur ``least`` times, and ``(lang, n)``, all words."""
    blocks = materialize(word_occurrences(docs), "word_occurrences")
    sizes = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    ranges = -(-(sizes.agg(F.sum("n")).first()[0] or 1) // RANGE_WORDS)
    words, own = _frequent_words(blocks, least)
    relation = materialize(_first_relation(blocks, own), "phrase_occurrences")
    shorter, found = words, words.withColumn("length", F.lit(1))
    for length in range(2, most_words + 1):
        counts = _block_counts(relation, length, ranges)
        frequent = materialize(_frequent_phrases(counts, ranges, least), "counted_phrases")
        longer = frequent.where("block IS NULL").select(F.inline(F.arrays_zip("id", "first", "last", "f")))
        begin = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"))
        last = words.select(F.col("id").alias("last"), F.col("phrase").alias("word"))
        named = longer.join(begin, "first").join(last, "last")
        shorter = materialize(
            named.select("id", "lang", F.concat_ws(" ", "begin", "word").alias("phrase"), "f"), "frequent_phrases"
        )
        found = found.unionByName(shorter.withColumn("length", F.lit(length)))
        if length < most_words:
            relation = materialize(_next_relation(relation, frequent, length), "phrase_occurrences")
    return found.drop("id"), sizes


def find_collocations(
    docs: DataFrame, most_words: int = 4, least: int = 30, covered_percent: int = 80, per_language: int = 2000
) -> DataFrame:
    """The phrases of each language whose parts seldom go without each other.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, then at spaces
    and tabs.  A phrase of ``a`` occurrences cut in two has the score
    ``2,000,000 a / (l + r)``, rounded down, where ``l`` and ``r`` count its
    parts; its weakest cut decides.  A phrase gives way to a longer one around
    it that has ``covered_percent`` of its occurrences.  Returns ``(lang, rank,
    phrase, a, l, r, n, score)``, ``n`` being all words of the language.

    A null or empty text has no words, a null language is ``und``, repeated rows
    count each time, and an empty table has no phrases.  A text is read whole
    however long it is; one task holds it and its words.  Other columns are not
    read.
    """
    found, sizes = frequent_phrases(docs, most_words, least)
    phrases = found.where("length > 1").withColumnRenamed("f", "a")
    counts = found.select("lang", "phrase", "f")

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cut = cut.select("*", part(F.lit(1), F.col("k")).alias("begin"), part(F.col("k") + 1, F.col("length")).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("begin"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Decimals hold products beyond 64 bits.
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 DIV CAST(l + r AS DECIMAL(19, 0))").alias("score")
    weakest = (
        cut.join(left, ["lang", "begin"])
        .join(right, ["lang", "rest"])
        .select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("w"), F.lit(None).cast("long").alias("around"))
    )

    sizes_within = phrases.where("length > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    within = sizes_within.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    inner = within.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), F.col("a").alias("around"))
    # One aggregation finds each phrase's weakest cut and the most frequent phrase around it.
    judged = weakest.unionByName(inner, allowMissingColumns=True).groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.min("w").alias("w"), F.max("around").alias("around")
    )
    covered = F.coalesce(F.col("around") * 100 >= F.col("a") * covered_percent, F.lit(False))
    kept = judged.where(~covered).select("lang", "phrase", "a", "w.score", "w.l", "w.r")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    return top.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
