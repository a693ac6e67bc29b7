"""Repeated passages: runs of sentences that occur in several places are kept only once.

Texts are cut into sentences, and every run of ``RUN`` consecutive sentences is hashed.  A
passage can also repeat without whole sentences.  So spans of ``SPAN_WORDS`` words are hashed
too, at places that depend on the words nearby alone.  All but the first occurrence of a run
or span (by document id, then place) are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.common import saved, small_batches
from gridseries.llm.words import Words, run_hashes, words_of
from gridseries.operators.joins import broadcast_if_small

RUN = 3
# Of so many spans in a row, each a word further on, the one with the smallest hash is taken.  So
# any SPAN_WORDS + NEARBY - 1 = 51 words have a span that is taken wherever they occur.
SPAN_WORDS = 30
NEARBY = 22

# Hashes of repeated runs are marked in so many bits (32 MB), by which others are left out early.
MARK_BITS = 28

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence (and the end of all), and sentences before each text."""
    n = len(words.starts)
    if not n:
        return np.zeros(1, np.int64), np.zeros(len(words) + 1, np.int64)
    lines = np.cumsum(words.data == 10)
    first = np.zeros(n + 1, bool)
    first[1:n] = _STOP[words.data[words.ends[:-1] - 1]] | (lines[words.starts[1:]] > lines[words.ends[:-1] - 1])
    first[words.offsets] = True
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, words.offsets)


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:])


def word_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the spans that are taken."""
    n = len(words.starts)
    if n < SPAN_WORDS + NEARBY - 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.arange(n - SPAN_WORDS + 1)
    hashes = run_hashes(words.hashes, first, first + SPAN_WORDS)
    least = _sliding(np.minimum, hashes, NEARBY)
    text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
    least[first[:len(least)] + SPAN_WORDS + NEARBY - 1 > text_end[:len(least)]] = 0  # goes on in the next text
    none = np.zeros(NEARBY - 1, np.uint64)
    taken = np.flatnonzero(_sliding(np.maximum, np.concatenate((none, least, none)), NEARBY) == hashes)
    return taken, hashes[taken]


def mark_runs(runs: DataFrame) -> np.ndarray:
    """A bit for each possible end of a hash, set if a hash in ``run`` ends so.

    Its size is fixed, so the driver can hold it whatever the number of runs.  The more there are, the
    more others pass by chance; what passes is looked up exactly later on.
    """
    end = F.col("run").bitwiseAND(F.lit((1 << MARK_BITS) - 1))
    parts = (runs.groupBy(F.shiftright(end, 15).alias("part"))
             .agg(F.bitmap_construct_agg(end.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")))
    marks = np.zeros((1 << MARK_BITS - 15, 1 << 12), np.uint8)
    for part, bits in parts.toLocalIterator():
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def run_occurrences(docs: DataFrame, id_col: str, text: str, marks: np.ndarray | None = None) -> DataFrame:
    """``run`` (hash), ``id`` and ``place`` of every run of sentences and span of words.

    A place is the number of the first word in the text, times 2^32, plus the number of words.
    With ``marks`` only runs whose mark is set are returned.
    """
    marks = None if marks is None else docs.sparkSession.sparkContext.broadcast(marks)

    def find(batches):
        for batch in batches:
            for words in words_of(batch.column(1)):
                starts, offsets = sentences(words)
                runs = np.maximum(np.diff(offsets) - RUN + 1, 0)
                at = np.arange(runs.sum()) + np.repeat(offsets[:-1] - np.cumsum(runs) + runs, runs)
                first, hashes = word_spans(words)
                sizes = np.concatenate((starts[at + RUN] - starts[at], np.full(len(first), SPAN_WORDS)))
                if len(at):
                    hashes = np.concatenate((run_hashes(words.hashes, starts[at], starts[at + RUN]), hashes))
                    first = np.concatenate((starts[at], first))
                if marks is not None:
                    ends = hashes & np.uint64((1 << MARK_BITS) - 1)
                    marked = marks.value[ends >> np.uint64(3)] >> (ends & np.uint64(7)).astype(np.uint8) & 1 > 0
                    hashes, first, sizes = hashes[marked], first[marked], sizes[marked]
                texts = np.searchsorted(words.offsets, first, "right") - 1
                places = ((first - words.offsets[texts]) << 32) + sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(words.first_row + texts)),
                     pa.array(places.astype(np.int64))], names=["run", "id", "place"])

    schema = (T.StructType().add("run", "long").add("id", docs.schema[id_col].dataType).add("place", "long"))
    return docs.select(id_col, text).mapInArrow(find, schema)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``places``: the runs and spans of each document that are not the first of their kind."""
    # Most runs occur once: they are told by their hashes alone, and left out before any shuffle.
    repeated = saved(run_occurrences(docs, id_col, text).groupBy("run").count().filter("count > 1").select("run"))
    runs = saved(run_occurrences(docs, id_col, text, mark_runs(repeated)).join(broadcast_if_small(repeated), "run"))
    firsts = saved(runs.groupBy("run").agg(F.min(F.struct("id", "place")).alias("first")))
    return (runs.join(firsts, "run").filter(~F.struct("id", "place").eqNullSafe(F.col("first")))
            .groupBy("id").agg(F.collect_set("place").alias("places")))


def _cut(words: Words, places: list[list[int] | None]) -> tuple[list[str], list[list[str]]]:
    """Each text without its repeated stretches, and those."""
    texts, removed = [], []
    for i, marked in enumerate(places):
        low, high = words.text_bounds[i], words.text_bounds[i + 1]
        kept, gone, at = [], [], low
        if marked:
            marks = np.array(marked, np.int64)
            first, size = marks >> 32, marks & 0xFFFFFFFF
            steps = np.zeros(words.offsets[i + 1] - words.offsets[i] + 1, np.int64)
            np.add.at(steps, first, 1)
            np.add.at(steps, first + size, -1)
            edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False)) + words.offsets[i]
            for a, b in zip(edges[::2], edges[1::2]):
                begin = words.starts[a]
                end = words.starts[b] if b < words.offsets[i + 1] else high
                kept.append(words.data[at:begin])
                gone.append(words.data[begin:end].tobytes().decode())
                at = end
        texts.append(b"".join([*(x.tobytes() for x in kept), words.data[at:high].tobytes()]).decode())
        removed.append(gone)
    return texts, removed


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``text`` without repeated passages, and the ``removed`` ones.

    Words are compared as written; white space between them does not count.  Of a passage that
    begins or ends within a sentence, up to 21 words can stay at its ends.  A passage that
    a document repeats itself is also kept once.  A null text comes out empty.  Rows that
    repeat an id share their marks, so such rows should be equal.
    """
    marks = repeated_runs(small_batches(docs), id_col, text)
    joined = (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
              .join(marks.withColumnRenamed("id", "marked"), F.col("id").eqNullSafe(F.col("marked")), "left")
              .select("id", "text", "places"))

    def cut(batches):
        for batch in batches:
            for words in words_of(batch.column(1)):
                places = batch.column(2).slice(words.first_row, len(words)).to_pylist()
                texts, removed = _cut(words, places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, len(words)), pa.array(texts, pa.string()),
                     pa.array(removed, pa.list_(pa.string()))], names=[id_col, "text", "removed"])

    schema = (T.StructType().add(id_col, docs.schema[id_col].dataType).add("text", "string")
              .add("removed", T.ArrayType(T.StringType())))
    return joined.mapInArrow(cut, schema)
