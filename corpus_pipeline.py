"""A document collection turned into packed training sequences, in five stages.

``STAGES`` lists them in order; ``run`` applies them to the ``documents`` table
of a data folder, storing what each stage keeps.  A stage takes ``(spark, docs,
data_dir)``.  All but the last return documents with the columns they came
with, whatever those are; rows are told apart even where ``doc_id`` repeats or is
missing, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from biblioflow.llm.rows import with_row_id
from biblioflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the labelled examples make likely toxic."""
    rows, row = with_row_id(docs)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    known = rows.select(F.col(row), "doc_id").join(labels.select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(
        rows.select(F.col(row).alias("doc_id"), "text"), known.select(F.col(row).alias("doc_id"), "toxic")
    )
    toxic = scored.where(F.col("score") >= jobs.TOXIC_FROM).select(F.col("doc_id").alias(row))
    return rows.join(toxic, row, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space only."""
    rows, row = with_row_id(docs)
    groups = exact_dedup.exact_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    return rows.join(groups.where("kept").select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the first by id, of each group of near-duplicates."""
    rows, row = with_row_id(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, max_bits=2)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Hold each document as often as the mix of the sources takes it."""
    rows, row = with_row_id(docs)
    taken = mixing.mix_sources(rows.select(F.col(row).alias("doc_id"), "source", "text"))
    copies = taken.where(F.col("copies") > 0).select(
        F.col("doc_id").alias(row), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")
    )
    return rows.join(copies.select(row), row).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document's tokens their place in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before stored."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.lower().replace(" ", "_"))
    return docs
