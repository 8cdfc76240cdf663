"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table shipped to every executor; larger ones take a shuffle join.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is.  Beyond the bound the plain DataFrame is returned and
    Catalyst (with adaptive execution) picks a shuffle join instead.  The
    decision is remembered on the DataFrame object, so one job checks each
    lookup table once.
    """
    checked = getattr(df, "_checked_for_broadcast", None)
    if checked is not None and checked[0] == max_rows:
        return checked[1]
    n = df.limit(max_rows + 1).count()
    out = F.broadcast(df) if n <= max_rows else df
    df._checked_for_broadcast = (max_rows, out)
    return out


# A key counts as hot when it holds more than this share of all rows, so there
# are never more hot keys than its inverse.
HOT_SHARE = 0.001


def hot_keys(rows: DataFrame, key: str) -> list:
    """The values of ``key`` that hold more than ``HOT_SHARE`` of the rows (and over 1,000)."""
    n = rows.count()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max(1000, n * HOT_SHARE))
    return [r[0] for r in counts.where(F.col(key).isNotNull()).select(key).collect()]


def join_unique(rows: DataFrame, lookup: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """Inner join of ``rows`` with a ``lookup`` that has each ``key`` once.

    Rows with a hot key never meet in one task: the few lookup rows of the hot
    keys (at most ``1 / HOT_SHARE``) are broadcast, the others are shuffled.
    ``rows`` is read several times and should be a stored table.  Pass its ``hot_keys``
    as ``hot`` where they are known.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, key)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return rows.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key).unionByName(
        rows.where(~is_hot).join(lookup.where(~is_hot), key)
    )
