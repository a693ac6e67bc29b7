"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Two texts count as equal when they are identical after deleting all ASCII white space.
A first scan groups documents by length and hash of the first characters.  Only documents
in a group of two or more are hashed in full by the second scan, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.llm.common import BLANKS, saved, text_or_empty, without

# Characters of the prefix hash.
PREFIX_CHARS = 128
# Groups that go on to the full hash are marked in a table of at most so many slots, which
# bounds what is broadcast.  Two groups in one slot only cost an unneeded hash.
SLOTS = 1 << 20


def squeezed(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), BLANKS + "+", "")


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """Each row as ``doc``, with its squeezed text, that text's length and prefix hash."""
    return (docs.select(F.struct("*").alias("doc"), squeezed(text).alias("squeezed"))
            .withColumn("size", F.char_length("squeezed"))
            .withColumn("head", F.xxhash64("size", F.substring("squeezed", 1, PREFIX_CHARS)))
            .withColumn("slot", F.pmod("head", F.lit(SLOTS)).cast("int")))


def with_text_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows as ``doc`` with ``squeezed`` and ``text_key``, which is equal for equal texts only.

    The key is the SHA-256 of the squeezed text where length and prefix hash are shared,
    and length and prefix hash themselves where they are already unique.
    """
    rows = _measured(docs, text)
    crowded = rows.groupBy("size", "head", "slot").count().filter("count > 1")
    slots = F.broadcast(saved(crowded.select("slot", F.lit(True).alias("crowded")).distinct()))
    own = F.concat_ws(":", "size", F.hex("head"))
    return (rows.join(slots, "slot", "left")
            .withColumn("text_key", F.when(F.col("crowded"), F.sha2("squeezed", 256)).otherwise(own))
            .select("doc", "squeezed", "text_key"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the one with the most characters as written stays, then the smallest id.
    Null and empty texts are equal to each other.  Rows that repeat an id are the same
    document: they count in ``group_size`` and are kept or dropped together.  A null id sorts
    first.  ``extra`` names further columns computed from ``doc`` and ``squeezed``.
    """
    body = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    marks = saved(with_text_key(docs, text).select(
        F.col(f"doc.{id_col}").alias("id"), F.char_length(body).alias("chars"), "text_key",
        *[column.alias(name) for name, column in (extra or {}).items()]))
    groups = saved(marks.groupBy("text_key")
                   .agg(F.count("*").alias("n"), F.min(F.struct((-F.col("chars")).alias("c"), "id")).alias("first"))
                   .filter("n > 1"))
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("first.id"))
    return (marks.join(groups, "text_key", "left")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"), *(extra or {})))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged.

    Rows with a null id always stay.
    """
    return without(docs, exact_duplicates(docs, id_col, text).filter("not kept"), id_col)
