"""A content-addressed archive of web records.

Payload bytes are stored once, under their SHA-256.  The exact header bytes of every record
are stored apart, with the digest of its payload.  Joining the two gives back the records as
they were.  Both parts are Parquet tables below one folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm.common import saved
from gridseries.operators.joins import broadcast_if_small

# Payloads below this many bytes are never stored as a reference to another record.
MIN_REVISIT_BYTES = 100
# What a revisit has in common with the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digested(records: DataFrame, record_id: str, payload: str) -> DataFrame:
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    return (records.select(F.struct("*").alias("record"), F.col(record_id).alias("id"), content.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256))
            .withColumn("n_bytes", F.octet_length("payload")))


def page_headers(record_type: Column, uri: Column, record_id: Column, refers_to: Column,
                 digest: Column, n_bytes: Column, archived_at: datetime) -> Column:
    """Header bytes of a page's record, up to and including the blank line."""
    date = archived_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = [F.lit("WARC/1.1"),
              F.concat(F.lit("WARC-Type: "), record_type),
              F.concat(F.lit("WARC-Record-ID: <urn:page:"), record_id.cast("string"), F.lit(">")),
              F.lit(f"WARC-Date: {date}"),
              F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(uri, r"[\r\n]", "")),
              F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">")),
              F.when(refers_to.isNotNull(), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
              F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
              F.lit("Content-Type: text/html; charset=utf-8"),
              F.concat(F.lit("Content-Length: "), n_bytes.cast("string"))]
    # Fields that are null (no URI, no reference) are left out.
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n")).cast("binary")


def pages_to_records(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                     html: str = "html", archived_at: datetime | None = None) -> DataFrame:
    """One record per page: ``record_id``, ``headers``, ``payload``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, that with the smallest id
    is a response and the others revisit it.  A null payload is empty.  Rows that repeat an id
    become equal records, and an empty table gives none.  All records are dated
    ``archived_at``, by default the present time.
    """
    archived_at = archived_at or datetime.now(timezone.utc)
    rows = _digested(pages, page_id, html)
    firsts = saved(rows.filter(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1"))
    types = saved(rows.select("id", "digest").join(firsts, "digest")
                  .filter("id > first_id").select(F.col("id").alias("later"), "first_id").distinct())
    typed = rows.join(broadcast_if_small(types), F.col("id") == F.col("later"), "left")
    revisit = F.col("first_id").isNotNull()
    headers = page_headers(F.when(revisit, "revisit").otherwise("response"), F.col(f"record.{url}"),
                           F.col("id"), F.col("first_id"), F.col("digest"), F.col("n_bytes"), archived_at)
    return typed.select(F.col("id").alias("record_id"), headers.alias("headers"), "payload")


def write_archive(records: DataFrame, folder: str) -> None:
    """Store records (``record_id``, ``headers``, ``payload``) below ``folder``, which must be new."""
    rows = _digested(records, "record_id", "payload").withColumn("headers", F.col("record.headers"))
    rows.select("id", "headers", "digest").write.parquet(f"{folder}/headers")
    (rows.select("digest", "payload").dropDuplicates(["digest"])
     .write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records: ``record_id``, ``headers``, ``payload``, ``digest``, ``n_bytes``.

    Each payload is hashed again when read; one that does not match its digest is an error.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "payload", F.octet_length("payload").cast("long").alias("n_bytes"),
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("digest"))
    return (spark.read.parquet(f"{folder}/headers").join(stored, "digest")
            .select(F.col("id").alias("record_id"), "headers", "payload", "digest", "n_bytes"))


def record_bytes(headers: str = "headers", payload: str = "payload") -> Column:
    """A record as it stands in a WARC file: headers, payload and two line ends."""
    return F.concat(F.col(headers), F.col(payload), F.lit(b"\r\n\r\n"))


def header_field(name: str, headers: str = "headers") -> Column:
    """The value of a named header field, null where the record has none."""
    found = F.regexp_extract(F.col(headers).cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.nullif(found, F.lit(""))
