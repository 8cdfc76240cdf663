"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points has a rolling hash.  Of each ``WINDOW``
consecutive hashes the smallest is kept, the rightmost of equals, with its
position.  Two texts that share any passage of ``GRAM + WINDOW - 1`` code points
are therefore sure to share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Short enough for texts of a few words to be like a copy that keeps half of them.
GRAM = 8
WINDOW = 9
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 24
_AT_ONCE = 1 << 22


def _gram_hashes(points: np.ndarray) -> np.ndarray:
    """The polynomial hash of each ``GRAM`` code points (all of them, if fewer), mixed, in 40 bits."""
    h = points.astype(np.uint64) + np.uint64(1)
    if len(h) < GRAM:
        value = 0
        for p in h.tolist():
            value = (value * _BASE + p) % 2**64
        h = np.array([value], np.uint64)
    else:
        # Hashes of twice the length are sums of two shorter ones; GRAM is a power of two.
        n = 1
        while n < GRAM:
            h = h[:-n] * np.uint64(pow(_BASE, n, 2**64)) + h[n:]
            n *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h >> np.uint64(64 - 40)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text and their positions, in order (none for an empty text)."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = _gram_hashes(points)
    window = min(WINDOW, len(hashes))
    kept, places = [], []
    last = (1 << _PLACE_BITS) - 1
    for start in range(0, len(hashes) - window + 1, _AT_ONCE):
        part = hashes[start : start + _AT_ONCE + window - 1]
        # A later place makes a smaller number, so the smallest is the rightmost of equal hashes.
        low = (part << np.uint64(_PLACE_BITS)) | np.uint64(last) - np.arange(len(part), dtype=np.uint64)
        n = 1
        while n < window:
            step = min(n, window - n)
            low = np.minimum(low[:-step], low[step:])
            n += step
        low = low[np.flatnonzero(np.diff(low, prepend=low[:1] ^ np.uint64(1)))]
        kept.append(low >> np.uint64(_PLACE_BITS))
        places.append(start + last - (low & np.uint64(last)).astype(np.int64))
    found, at = np.concatenate(kept).astype(np.int64), np.concatenate(places)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return found[new], at[new]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the distinct hashes in common over the distinct hashes of both (two empty texts: 1)."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def _mapped(texts: DataFrame, columns: list[str], added: list[StructField], make: Callable[[pd.DataFrame], dict]) -> DataFrame:
    """``texts`` without its text ``columns`` but with what ``make`` finds in each batch of them.

    What is found takes the place of columns with the same names.
    """
    gone = {name.lower() for name in (*columns, *(f.name for f in added))}
    others = [f for f in texts.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in others]
    # Whole numbers go as text, because pandas rounds large ones beside nulls.
    whole = {f.name for f in others if isinstance(f.dataType, IntegralType)}
    sent = [StructField(f.name, StringType()) if f.name in whole else f for f in others]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[names].assign(**make(b))

    given = [F.col(f.name).cast(s.dataType).alias(f.name) for f, s in zip(others, sent, strict=True)]
    found = texts.select(*given, *columns).mapInPandas(run, StructType([*sent, *added]))
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in others], *[f.name for f in added])


def fingerprint_texts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Replace ``column`` (null: empty) by ``hashes`` and ``positions``, what winnowing keeps of it.

    Every row counts for itself; other columns stay as they are.
    """

    def make(b: pd.DataFrame) -> dict:
        found = [winnow(t or "") for t in b[column]]
        return {"hashes": [h for h, _ in found], "positions": [p for _, p in found]}

    longs = ArrayType(LongType())
    return _mapped(texts, [column], [StructField("hashes", longs), StructField("positions", longs)], make)


def compare_texts(texts: DataFrame, column: str, others: list[str]) -> DataFrame:
    """How like each text is to the ``others`` beside it, by their fingerprints.

    Text columns give way to ``<column>_fingerprint``, a digest of the hashes
    kept that equal texts share, and ``near_<other>`` from 0 to 1.
    """

    def make(b: pd.DataFrame) -> dict:
        hashes = {c: [winnow(t or "")[0] for t in b[c]] for c in (column, *others)}
        out = {f"{c}_fingerprint": [md5(h.tobytes()).hexdigest() for h in found] for c, found in hashes.items()}
        for c in others:
            out[f"near_{c}"] = [likeness(x, y) for x, y in zip(hashes[column], hashes[c], strict=True)]
        return out

    added = [StructField(f"{c}_fingerprint", StringType()) for c in (column, *others)]
    return _mapped(texts, [column, *others], added + [StructField(f"near_{c}", DoubleType()) for c in others], make)
