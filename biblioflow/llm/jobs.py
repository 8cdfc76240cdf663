"""Text jobs over the tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm import (
    collocations,
    exact_dedup,
    html_text,
    licences,
    mixing,
    packing,
    ranked_search,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from biblioflow.session import new_work_path


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The JSON text of a tokenizer in ``folder`` (default: the one TOKENIZER_DIR names).

    The driver reads the file; executors get its text, not its path.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into training sequences of 2048."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packing.pack_documents(docs, tokenizer_definition())


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_dedup.exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


# The probability from which a document counts as toxic.
TOXIC_FROM = 0.7


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxicity.score_toxicity(
        spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where(~toxicity.held_out(F.col("doc_id")))
    )
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "nearest",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archive gives back."""
    path = new_work_path(spark, "web_archive")
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return ranked_search.search_items(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document gives secrets away."""
    return secret_scan.secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
