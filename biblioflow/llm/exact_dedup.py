"""Exact duplicates of whole texts, safe for groups of any size.

Equal texts are combined in three steps: within each input partition, then
within salted groups of a digest, then across the salts.  Every step groups by
the full content beside its digest, so texts that only share a digest stay
apart, and a large group of copies meets in one task as one row for each salt.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.operators.lookup import join_unique
from biblioflow.session import materialize

SALTS = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"
# One more than the largest 64-bit id, and more than there are ids: a length and an id fit one decimal.
ID_END = Decimal(2**63)
IDS = Decimal(10**20)


def without_white_space(text: Column) -> Column:
    """``text`` (null: empty) without spaces, tabs and line breaks."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c))
    return text


def _rank(n_chars: Column, doc_id: Column) -> Column:
    """A number that rises with the length, then falls with the id (null last).

    Unlike a struct, a decimal can be maximised in a hash table, without sorting texts.
    """
    order = F.coalesce(F.lit(ID_END) - doc_id.cast("decimal(19,0)"), F.lit(0))
    return (n_chars.cast("decimal(10,0)") * F.lit(IDS) + order).cast("decimal(38,0)")


def _ranked_id(rank: Column) -> Column:
    """The id in a ``_rank``."""
    order = rank % F.lit(IDS)
    return F.when(order > 0, F.lit(ID_END) - order).cast("long")


def exact_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Texts are equal when they differ in white space only; null counts as
    empty, and long texts are compared whole.  The row with the most code points
    stays, then the one with the smallest ``doc_id`` (null last).  Rows that
    repeat the ``doc_id`` that stays are all marked as kept.  No documents give
    no rows.
    """
    content = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        without_white_space(F.col("text")).alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    # A second digest finds a row's group again, without its text.
    group = F.concat("text_sha256", F.md5("content")).alias("group")
    rows = materialize(content.select("doc_id", group), "text_digests")
    salted = (
        content.select("text_sha256", "content", _rank(F.col("n_chars"), F.col("doc_id")).alias("best"))
        .withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = salted.groupBy("text_sha256", "content").agg(
        F.max("best").alias("best"), F.sum("group_size").alias("group_size")
    )
    groups = winners.select(group, _ranked_id(F.col("best")).alias("keep_id"), "group_size")
    return join_unique(rows, groups, "group").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.substring("group", 1, 64).alias("text_sha256"),
    )
