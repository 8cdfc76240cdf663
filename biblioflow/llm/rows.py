"""Row identities for steps that must tell rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.session import materialize


def id_as_text(name: str) -> Column:
    """An id as it can go through pandas, which rounds large numbers where others are missing."""
    return F.col(name).cast("string").alias(name)


def id_as_number(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the id that ``id_as_text`` sent as a number again, in its place."""
    return df.select(*[F.col(c).cast("long").alias(c) if c == name else c for c in df.columns])


def with_row_id(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique non-null long that later reads repeat, and that column's name.

    It is ``doc_id`` where the table has each once.  Otherwise (repeated rows,
    missing ids) the rows are numbered in a stored copy of the table.
    """
    name = "_row"
    while name in map(str.lower, docs.columns):
        name = "_" + name
    n, filled, distinct = docs.agg(F.count(F.lit(1)), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if n == filled == distinct:
        return docs.withColumn(name, F.col("doc_id").cast("long")), name
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered_rows"), name
