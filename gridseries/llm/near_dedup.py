"""Near duplicates through an inverted index of MinHash signatures.

A document's signature has ``COORDINATES`` values.  It is posted under each (coordinate,
value) pair, and two documents can only be near duplicates if they collide in at least
``MATCHES`` pairs.  That bound prunes the index: pairs that one document alone has are
skipped, documents left with fewer than ``MATCHES`` pairs are done, and of the others only a
prefix is posted, rarest pairs first, so that the long lists are never merged.  Documents
chained by what remains form families.  Within a family collisions are counted on whole
signatures, and links are confirmed on the full shingle sets.

Documents with equal shingle sets are represented by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.common import saved, small_batches, without
from gridseries.llm.components import connected_components
from gridseries.llm.words import mix, window_hashes, words_of
from gridseries.operators.joins import broadcast_if_small

COORDINATES = 48
# A pair with similarity 0.8 has fewer collisions with a chance of 1.3e-5.
MATCHES = 26
SIMILARITY_PERCENT = 80
# A large family is compared in blocks of about so many documents or shingles, at most two to a task.
BLOCK = 512
BLOCK_SHINGLES = 1 << 19

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 32, COORDINATES, dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The signature of each non-empty set ``hashes[start:next start]``, a row each."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), COORDINATES), np.uint32)
    for k in range(COORDINATES):
        out[:, k] = np.minimum.reduceat((short * _FACTORS[k]) ^ _MASKS[k], starts)
    return out


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingle hashes of each text) slice by slice."""
    for words in words_of(column, fold_case=True):
        hashes, offsets = window_hashes(words, size)
        yield words.first_row, [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def sketches(docs: DataFrame, id_col: str, text: str, shingle_words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets, null without words), ``signature``."""
    def sketch(batches):
        for batch in batches:
            for row, sets in _sets(batch.column(1), shingle_words):
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                keys = [None] * len(sets)
                marks = np.zeros((0, COORDINATES), np.uint32)
                if len(full):
                    hashes = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    marks = signatures(hashes, starts)
                    sums = np.stack([np.add.reduceat(hashes, starts),
                                     np.add.reduceat(mix(hashes), starts)], axis=1)
                    for i, key in zip(full, sums):
                        keys[i] = key.tobytes()
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(sizes > 0) * COORDINATES)).astype(np.int32),
                    marks.view(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes), pa.array(keys, pa.binary()), lists],
                    names=["id", "n_shingles", "set_key", "signature"])

    id_type = docs.schema[id_col].dataType
    schema = (T.StructType().add("id", id_type).add("n_shingles", "long").add("set_key", "binary")
              .add("signature", T.ArrayType(T.IntegerType())))
    return docs.select(id_col, text).mapInArrow(sketch, schema)


def shingle_sets(docs: DataFrame, id_col: str, text: str, shingle_words: int) -> DataFrame:
    """``id`` and ``shingles``: the sorted distinct 64-bit shingle hashes as bytes."""
    def collect(batches):
        for batch in batches:
            for row, sets in _sets(batch.column(1), shingle_words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["id", "shingles"])

    schema = T.StructType().add("id", docs.schema[id_col].dataType).add("shingles", "binary")
    return docs.select(id_col, text).mapInArrow(collect, schema)


def families(sketched: DataFrame) -> DataFrame:
    """``id`` and ``component`` of documents that may have near duplicates.

    Near duplicates (``MATCHES`` collisions or more) are always in one component.
    """
    posts = (sketched.select("id", F.posexplode("signature").alias("coordinate", "value"))
             .select("id", F.shiftleft(F.col("coordinate").cast("long"), 32)
                     .bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("pair")))
    lengths = saved(posts.groupBy("pair").count().filter("count > 1"))
    prefix = F.expr(f"slice(pairs, 1, size(pairs) - {MATCHES - 1})")
    lists = saved(posts.join(lengths, "pair")
                  .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
                  .filter(F.size("pairs") >= MATCHES)
                  .select("id", F.explode(prefix).alias("post")).select("id", "post.pair"))
    firsts = saved(lists.groupBy("pair").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    return connected_components(lists.join(firsts, "pair").select(F.col("id").alias("a"), F.col("first").alias("b")))


def similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``percent`` with ``one``."""
    sizes = np.array([len(s) for s in others])
    values = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= percent * (len(one) + sizes - both)


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (member, root) that join the sets into their components.

    A set that has been linked is not compared as a partner again, so a dense group costs
    about one comparison per member.
    """
    marks = signatures(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]]))
    left, links = np.arange(len(sets)), []
    while len(left):
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            one = waiting.pop()
            hit = np.count_nonzero(marks[left] == marks[one], axis=1) >= MATCHES
            near = left[hit]
            if len(near):
                near = near[similar(sets[one], [sets[i] for i in near], percent)]
                links += [(i, root) for i in near]
                waiting += list(near)
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


def _compare(docs: DataFrame, dealt: DataFrame, id_col: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join similar documents dealt to the same ``group``."""
    ids = dealt.select(F.col("id").alias(id_col)).distinct()
    members = docs.join(broadcast_if_small(ids), id_col, "left_semi")
    sets = shingle_sets(members, id_col, text, shingle_words).dropDuplicates(["id"])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        found = link_sets([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")], percent)
        ids = table.column("id")
        pick = lambda side: ids.take(pa.array([pair[side] for pair in found], pa.int64()))
        return pa.table({"a": pick(0), "b": pick(1)})

    id_type = docs.schema[id_col].dataType
    return (sets.join(dealt.select("id", "group"), "id").groupBy("group")
            .applyInArrow(link, T.StructType().add("a", id_type).add("b", id_type)))


def _blocks(n: Column, shingles: Column) -> Column:
    """How many blocks hold ``n`` documents with so many shingles."""
    return F.ceil(F.greatest(n / F.lit(BLOCK), shingles / F.lit(BLOCK_SHINGLES))).cast("int")


def _deal_families(grouped: DataFrame) -> DataFrame:
    """Deal each document of a large family to two blocks at random, and small families whole."""
    large = saved(grouped.groupBy("component").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks")).filter("blocks > 1"))
    deals = F.sequence(F.lit(0), F.when(F.col("blocks") > 1, 1).otherwise(0))
    return (grouped.join(broadcast_if_small(large), "component", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .select("id", "component", "n_shingles", "blocks", F.explode(deals).alias("deal"))
            .withColumn("group", F.struct("component", "deal", F.pmod(F.xxhash64("deal", "id"), "blocks").alias("low"))))


def _deal_strays(large: DataFrame, joined: DataFrame) -> DataFrame:
    """Deal the large families that are still in several parts, for the comparisons not made yet.

    Documents outside a family's largest part meet each other and the whole family.  Those of
    the largest part need not meet again, so its size alone costs nothing.
    """
    parts = saved(large.join(joined.withColumnRenamed("component", "part"), "id", "left")
                  .withColumn("part", F.coalesce("part", "id")))
    sizes = parts.groupBy("component", "part").agg(F.count("*").alias("count"), F.sum("n_shingles").alias("shingles"))
    mains = (sizes.groupBy("component")
             .agg(F.max(F.struct("count", "part", "shingles")).alias("main"), F.sum("count").alias("n"),
                  F.sum("shingles").alias("shingles"))
             .filter("n > main.count")
             .select("component", F.col("main.part").alias("main"),
                     _blocks(F.col("main.count"), F.col("main.shingles")).alias("main_blocks"),
                     _blocks(F.col("n") - F.col("main.count"), F.col("shingles") - F.col("main.shingles")).alias("stray_blocks")))
    # Blocks of strays are numbered first, then those of the largest part.
    own = F.when(F.col("part") != F.col("main"), F.pmod(F.xxhash64("id"), "stray_blocks")).otherwise(
        F.col("stray_blocks") + F.pmod(F.xxhash64("id"), "main_blocks"))
    last = F.when(F.col("own") < F.col("stray_blocks"), F.col("stray_blocks") + F.col("main_blocks")).otherwise(
        F.col("stray_blocks")) - 1
    return (parts.join(broadcast_if_small(saved(mains)), "component").withColumn("own", own.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), last))).filter("other != own")
            .select("id", F.struct("component", F.least("own", "other").alias("low"),
                                   F.greatest("own", "other").alias("high")).alias("group")))


def linked_documents(docs: DataFrame, grouped: DataFrame, id_col: str, text: str,
                     shingle_words: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of documents linked to others of their family on full sets.

    ``grouped`` has ``id``, ``component`` and ``n_shingles``.

    A task holds at most about two blocks of a family.  Comparing random blocks joins nearly
    all copies of a large group at once; only what stays apart is compared with everything.
    """
    dealt = saved(_deal_families(grouped))
    options = (id_col, text, shingle_words, percent)
    joined = connected_components(_compare(docs, dealt, *options))
    strays = saved(_deal_strays(dealt.filter("blocks > 1 and deal = 0").select("id", "component", "n_shingles"), joined))
    if strays.isEmpty():
        return joined
    links = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(links.union(_compare(docs, strays, *options)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct shingles (runs of ``shingle_words``
    words, A-Z folded) have a Jaccard similarity of at least ``percent``.  ``component_id``
    is the smallest id reachable over links; the document that has it is kept.  A text with
    fewer words is one shingle; one without words, or null, is linked with nothing.  Rows
    that repeat an id should repeat the text too; they are kept or dropped together.
    Rows with a null id are linked with nothing.
    """
    sketched = saved(sketches(small_batches(docs), id_col, text, shingle_words))
    distinct = saved(sketched.filter("set_key is not null and id is not null").groupBy("set_key")
                     .agg(F.min(F.struct("id", "signature", "n_shingles")).alias("first")).select("set_key", "first.*"))
    grouped = saved(families(distinct).join(distinct.select("id", "n_shingles"), "id"))
    linked = linked_documents(docs, grouped, id_col, text, shingle_words, percent)
    roots = saved(distinct.select("set_key", "id").join(linked, "id", "left")
                  .select("set_key", F.coalesce("component", "id").alias("root")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return (sketched.select("id", "n_shingles", "set_key").join(roots, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                         shingle_words: int = 5, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    return without(docs, near_duplicates(docs, id_col, text, shingle_words, percent).filter("not kept"), id_col)
