"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of tables) and works on all that the stage before
it kept.  Its result is written as Parquet and read again, so a failed run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridseries.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality_model
from gridseries.session import new_run_dir
from gridseries.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text."""
    return quality_model.drop_unusual(docs, jobs.trusted_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources approach their target weights, in random order."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs, jobs.SEQUENCE_TOKENS, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.END_ID)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the placed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
