"""A language model of trusted text that tells how unusual a document reads.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing.  Its units are
bytes, so it has no vocabulary to cap and knows every language.  A word that repeats the one
before it is read as one mark that the model never learns, which makes droning text unlikely.
Counts cover all trusted documents.  They live in tables sharded by n-gram, and probabilities
come from joins of these tables.  Each document is held against the usual rate of its language;
those that exceed it by far more than nearly all trusted documents do are rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.common import saved, small_batches, without
from gridseries.llm.words import words_of
from gridseries.operators.joins import broadcast_if_small

# Bytes in an n-gram, at most 7.  An n-gram is an integer whose lowest byte is the last one.
ORDER = 5
REPEAT = 1  # the byte that stands for a repeated word
# N-grams in a shard when documents are scored.  A shard is broadcast, 12 bytes each.
SHARD_GRAMS = 4_000_000
# Every text is scored as if it went on for so many bytes at its language's usual rate, which
# keeps short texts from being judged by a few odd letters.
PRIOR_BYTES = 100
QUANTILE = 0.99
# Rejected documents exceed the quantile by more than this factor in perplexity: good text on
# a new subject reads a little unusual, while damaged text is off by far more.
MARGIN = 1.5


def _grams(column: pa.Array):
    """(first row, n-grams ending at each byte, where each text begins among them), by slices."""
    for words in words_of(column):
        data = words.data.copy()
        keep = np.ones(len(data) + 1, np.int8)
        again = np.zeros(len(words.starts), bool)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        again[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
        data[words.starts[again]] = REPEAT
        # Of a repeated word only the first byte is left.
        drop = np.zeros(len(data) + 1, np.int32)
        np.add.at(drop, words.starts[again] + 1, 1)
        np.add.at(drop, words.ends[again], -1)
        keep = np.cumsum(drop[:-1]) == 0
        bounds = np.concatenate(([0], np.cumsum(keep)))[words.text_bounds]
        data = data[keep].astype(np.int64)
        place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        grams = data.copy()
        for back in range(1, ORDER):
            grams[back:] |= np.where(place[back:] >= back, data[:-back], 0) << (8 * back)
        yield words.first_row, grams, bounds


def count_grams(docs: DataFrame, text: str, trusted: str) -> DataFrame:
    """``gram`` and ``n``, its count in trusted texts, for every n-gram of any text."""
    def count(batches):
        for batch in batches:
            seen = []
            for row, grams, bounds in _grams(batch.column(0)):
                weight = np.array(batch.column(1).slice(row, len(bounds) - 1).fill_null(False), bool)
                codes, unique = pd.factorize(grams)
                counts = np.bincount(codes, np.repeat(weight, np.diff(bounds)), len(unique))
                for back in range(ORDER):
                    counts[(unique >> (8 * back)) & 0xFF == REPEAT] = 0
                seen.append(pd.Series(counts, unique))
            merged = pd.concat(seen)
            merged = merged.groupby(level=0, sort=False).sum()
            yield pa.RecordBatch.from_arrays([pa.array(merged.index.to_numpy(np.int64)),
                                              pa.array(merged.to_numpy().astype(np.int64))], names=["gram", "n"])

    parts = docs.select(text, trusted).mapInArrow(count, "gram long, n long")
    return parts.groupBy("gram").agg(F.sum("n").alias("n"))


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more."""
    n = dict(counts.filter("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (n.get(i, 0) for i in (1, 2, 3, 4))
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.75, 0.9]  # too little text for estimates
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.0), i + 1.0) for i, d in
            enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]


def gram_probabilities(counted: DataFrame) -> DataFrame:
    """``gram`` and ``bits``, minus the binary logarithm of its last byte's probability."""
    counts = {ORDER: counted.filter("n > 0")}
    for order in range(ORDER - 1, 0, -1):
        # Shorter n-grams count in how many different contexts they occur.
        counts[order] = saved(counts[order + 1].groupBy(_suffix(order).alias("gram")).agg(F.count("*").alias("n")))
    lower = None
    for order in range(1, ORDER + 1):
        d1, d2, d3 = _discounts(counts[order])
        taken = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        contexts = (counts[order].groupBy(F.shiftright("gram", 8).alias("context"))
                    .agg(F.sum("n").alias("total"), F.sum(taken).alias("spare")))
        wanted = counted.select("gram") if order == ORDER else counted.select(_suffix(order).alias("gram")).distinct()
        rows = (wanted.withColumn("context", F.shiftright("gram", 8)).join(contexts, "context", "left")
                .join(counts[order], "gram", "left"))
        if lower is None:
            rows = rows.withColumn("lower_p", F.lit(1 / 256))
        else:
            rows = rows.withColumn("shorter", _suffix(order - 1)).join(lower, "shorter", "left")
        own = F.coalesce(F.greatest(F.col("n") - taken, F.lit(0.0)), F.lit(0.0))
        p = F.when(F.col("total").isNull(), F.col("lower_p")).otherwise(
            (own + F.col("spare") * F.col("lower_p")) / F.col("total"))
        level = saved(rows.select("gram", p.alias("p")))
        lower = level.select(F.col("gram").alias("shorter"), F.col("p").alias("lower_p"))
    return level.select("gram", (-F.log2("p")).cast("float").alias("bits"))


def _score_shard(docs: DataFrame, shard: DataFrame, columns: list[str], text: str) -> DataFrame:
    """``columns``, ``bits`` of the n-grams found in the shard, and ``n``, how many those are."""
    table = shard.toArrow()
    grams, bits = table.column("gram").to_numpy(), table.column("bits").to_numpy()
    order = np.argsort(grams)
    model = docs.sparkSession.sparkContext.broadcast((grams[order], bits[order]))

    def score(batches):
        known, values = model.value
        index, values = pd.Index(known), np.append(values, np.float32(0))  # -1 finds the last value
        for batch in batches:
            for row, found, bounds in _grams(batch.column(0)):
                at = index.get_indexer(found)
                sums = np.concatenate(([0.0], np.cumsum(values[at], dtype=np.float64)))[bounds]
                hits = np.concatenate(([0], np.cumsum(at >= 0)))[bounds]
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(np.diff(sums)), pa.array(np.diff(hits))],
                                                 names=schema.names)

    schema = T.StructType([docs.schema[name] for name in columns]).add("bits", "double").add("n", "long")
    return docs.select(text, *columns).mapInArrow(score, schema)


def score_documents(docs: DataFrame, trusted: str, id_col: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """``id_col``, ``lang``, ``trusted``, ``bits`` and ``n`` (n-grams) of each text.

    The model is trained on the rows where the column ``trusted`` is true.  Each row gives one row,
    whatever the number of shards.
    """
    docs = small_batches(docs)
    model = saved(gram_probabilities(saved(count_grams(docs, text, trusted))))
    shards = max(1, -(-model.count() // SHARD_GRAMS))
    columns = [id_col, lang, trusted]
    if shards > 1:
        # Rows are numbered once and for all, so that the parts of a row find each other.
        docs, columns = saved(docs.withColumn("row", F.monotonically_increasing_id())), [*columns, "row"]
    parts = [_score_shard(docs, model.filter(F.pmod(F.xxhash64("gram"), F.lit(shards)) == i), columns, text)
             for i in range(shards)]
    if shards == 1:
        return parts[0]
    return reduce(DataFrame.union, parts).groupBy(columns).agg(F.sum("bits").alias("bits"), F.sum("n").alias("n")).drop("row")


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                  lang: str = "lang", quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """One row per document: id, language, ``perplexity`` (per byte), ``threshold`` and ``kept``.

    ``labels`` has ``id_col`` and ``trusted``; documents without a label are not trusted.
    Empty and null texts have the usual perplexity of their language and are kept; so is
    every document of a language without trusted ones.  A null language is one of its own.
    """
    trusted = labels.filter("trusted").select(F.col(id_col).alias("trusted_id")).distinct()
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
            .join(broadcast_if_small(trusted), F.col("id") == F.col("trusted_id"), "left")
            .select("id", "text", "lang", F.col("trusted_id").isNotNull().alias("trusted")))
    scores = saved(score_documents(rows, "trusted", "id"))
    # The median of all documents: the model has learned the trusted ones, so where they are few
    # their own rate is far too low for others.
    usual = scores.groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx(F.try_divide("bits", "n"), 0.5, 10_000).alias("usual"), F.max("trusted").alias("judged"))
    # Languages are few; adaptive execution broadcasts the small table once it is measured.
    rated = saved(scores.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left")
                  .withColumn("usual", F.coalesce("usual", F.lit(0.0)))
                  .withColumn("rate", (F.col("bits") + PRIOR_BYTES * F.col("usual")) / (F.col("n") + PRIOR_BYTES))
                  .select("id", "lang", "trusted", "judged", "usual", "rate"))
    excess = rated.filter("trusted").agg(F.percentile_approx(F.col("rate") - F.col("usual"), quantile, 10_000)).first()[0]
    bound = F.when(F.col("judged"), F.col("usual") + F.lit(excess).cast("double") + F.log2(F.lit(margin)))
    return rated.select(F.col("id").alias(id_col), "lang", F.pow(F.lit(2.0), "rate").alias("perplexity"),
                        F.pow(F.lit(2.0), bound).alias("threshold"),
                        F.coalesce(F.col("rate") <= bound, F.lit(True)).alias("kept"))


def drop_unusual(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """``docs`` without the documents that the model rejects, all columns unchanged."""
    return without(docs, judge_quality(docs, labels, id_col, text, lang).filter("not kept"), id_col)
