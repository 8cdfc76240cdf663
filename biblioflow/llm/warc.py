"""A content-addressed web archive that gives back its WARC records exactly.

The archive is two tables.  ``payloads`` stores the bytes of each payload once,
under their SHA-256.  ``records`` keeps every record's own header and the
digest of its payload.  Joining them on the digest rebuilds the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.operators.lookup import join_unique
from biblioflow.session import materialize

# Smaller payloads are not worth a revisit record.
REVISIT_FROM_BYTES = 1000
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_PAGE}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``pages`` (``page_id``, ``url``, ``html``) as an archive in the new folder ``path``.

    The payload is the html in UTF-8 (null: empty).  Of records with equal
    payloads of at least ``REVISIT_FROM_BYTES`` bytes, the one with the largest
    ``page_id`` is the response and the others revisit it; rows that repeat that
    ``page_id`` are all responses.  Payloads that share a digest are compared
    byte by byte, and a difference stops the job.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    seen = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    facts = materialize(
        seen.select("page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes")),
        "page_digests",
    )
    responses = facts.groupBy("sha256").agg(F.max("page_id").alias("_response"))
    revisits = (F.col("bytes") >= REVISIT_FROM_BYTES) & ~F.coalesce(F.col("page_id") == F.col("_response"), F.col("_response").isNull())
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.col("bytes").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, F.lit("\r\n\r\n")
    )
    # A revisit's block ends with its HTTP header; a response's goes on with the payload.
    block = F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_uri(F.col("page_id"))),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisits, _page_uri(F.col("_response")))),
        _field("WARC-Profile", F.when(revisits, F.lit(_PROFILE))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", block.cast("string")),
        F.lit("\r\n"),
        http,
    )
    join_unique(facts, responses, "sha256").select(header.alias("header"), "sha256").write.parquet(f"{path}/records")
    same = F.assert_true(F.min("payload") == F.max("payload"), F.lit("different payloads share a SHA-256"))
    seen.groupBy("sha256").agg(F.max("payload").alias("payload"), same.alias("_same")).where(
        F.col("_same").isNull()
    ).drop("_same").write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, rebuilt.

    Returns ``(header, payload, record_type, page_id, refers_to, url,
    payload_bytes, payload_digest)``.  Type and ids come from the header; size
    and SHA-1 are taken anew from the stored bytes, whose SHA-256 is verified.
    A revisit has the payload of the record it refers to.
    """
    records = spark.read.parquet(f"{path}/records")
    sound = F.assert_true(F.sha2("payload", 256) == F.col("sha256"), F.lit("a stored payload is damaged"))
    payloads = (
        spark.read.parquet(f"{path}/payloads")
        .where(sound.isNull())
        .select(
            "sha256",
            "payload",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )

    def field(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    return join_unique(records, payloads, "sha256").select(
        "header",
        "payload",
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Record-ID", f"<{_PAGE}(-?[0-9]*)>").cast("long").alias("page_id"),
        field("WARC-Refers-To", f"<{_PAGE}(-?[0-9]*)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI", "([^\r\n]*)").alias("url"),
        "payload_bytes",
        "payload_digest",
    )


def export_warc(records: DataFrame, path: str) -> None:
    """Write rebuilt ``records`` as compressed WARC files into the new folder ``path``."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", body).alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).text(path)
