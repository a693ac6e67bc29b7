"""The text operators applied to whole tables: each job takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm import (exact_dedup, html_text, mixing, near_dedup, packing, quality_model, rules,
                            spans, token_files, warc)
from gridseries.session import new_run_dir
from gridseries.sources.tables import read_table

# The id that ends each document in token files and packed sequences.
END_ID = 2
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """A vocabulary file below the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and describe its records."""
    folder = new_run_dir(spark, "warc")
    warc.write_archive(warc.pages_to_records(read_table(spark, base, "pages")), folder)
    refers_to = F.regexp_extract(warc.header_field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return warc.read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), warc.header_field("WARC-Type").alias("record_type"),
        F.nullif(refers_to, F.lit("")).cast("long").alias("refers_to"))


def deduplicate_exact(spark: SparkSession, base: str) -> DataFrame:
    """For every document the equal text that stays, with the digest of its normalised text."""
    digest = F.when(F.length("text_key") == 64, F.col("text_key")).otherwise(F.sha2("squeezed", 256))
    return exact_dedup.exact_duplicates(read_table(spark, base, "documents"), extra={"text_sha256": digest})


def deduplicate_near(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles overlap by 80 percent."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"), shingle_words=4)


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents mixed by source, weighted by the square root of the source's size."""
    return mixing.mix_sources(read_table(spark, base, "documents"), copy_col="copy")


def write_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the documents as token files, and check sizes and sums of what is read back."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, base, "documents"), folder,
                                  tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.with_checksums(token_files.read_token_files(spark, folder))


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack the documents into as few sequences of 1,024 tokens as possible, and check sums of the pieces."""
    packed = packing.pack_documents(read_table(spark, base, "documents"), SEQUENCE_TOKENS,
                                    tokenizer_file("byte_bpe_50k.json"), END_ID)
    place = F.struct("doc_id", "piece", "sequence_id", "offset")
    return token_files.with_checksums(packed.withColumn("place", place), "place").select(
        "place.doc_id", "place.piece", "start", F.col("n_tokens").alias("length"), "ids_crc32",
        "place.sequence_id", "place.offset")


def judge_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rule ledger of all documents under the current policy."""
    ledger = rules.apply_policy(rules.rule_ledger(read_table(spark, base, "documents")), max(rules.POLICIES))
    failed_base = F.col("failures").bitwiseAND(F.lit(rules.policy_mask(1))) != 0
    return ledger.withColumn("base_failed", failed_base)


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, base, "pages"))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return spans.drop_repeated_passages(read_table(spark, base, "documents"))


def trusted_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labelled documents, trusted when they are of good quality and not toxic."""
    return read_table(spark, base, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("trusted"))


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document by a language model of the trusted ones."""
    return quality_model.judge_quality(read_table(spark, base, "documents"), trusted_labels(spark, base))
