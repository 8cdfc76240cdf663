"""Top-k, top-k per group and zero-filled bucket counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; ties must be settled by ``order`` itself.

    Planned as ``TakeOrderedAndProject``: every task keeps its own k best rows
    and only those reach the final merge, so there is no full sort.  With
    ``rank`` set, the 1-based place is added as an int column.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    Catalyst plans a partial ``WindowGroupLimit`` before the shuffle, so each
    map task forwards at most ``k`` rows per group: a group holding a third of
    all rows still sends only ``k`` rows per task to the final window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def zero_filled(
    spark: SparkSession,
    counts: DataFrame,
    keys: list[str],
    buckets: list[tuple],
    key_schema: StructType,
    value: str,
) -> DataFrame:
    """Counts over a fixed bucket list, with 0 where a bucket has no rows.

    ``counts`` must be keyed by ``keys``.  The bucket grid is a literal table of
    fixed size; every bucket appears exactly once.
    """
    joined = literal_table(spark, buckets, key_schema).join(counts, keys, "left")
    return joined.select(*keys, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))


def literal_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small constant table built from literals inside the JVM (no Python data path)."""
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    if not structs:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*structs)))
