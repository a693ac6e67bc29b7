"""Merkle trees over tables: one root digest vouches for every row, and a short proof for each.

The rows of a group are leaves, ordered by id.  ``ARITY`` consecutive nodes form a run, whose
digest is their parent, until one node is left: the group's root.  The groups' roots are the
leaves of a last tree, which gives the root of the table.

A run is put together by a self-join of its level: its first node looks up its siblings by their
computed places, and then stands for the parent.  So no task needs more than one run at a time,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.llm.common import saved
from gridseries.operators.joins import broadcast_if_small
from gridseries.operators.rowindex import id_block, number_within_units

ARITY = 16
# A task numbers at most 2 ** BLOCK_BITS rows of consecutive ids at a time.
BLOCK_BITS = 12


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes before it, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to by its proof; the true root only if the leaf is unchanged."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's level up and left to right."""
    proof = F.col(proof) if isinstance(proof, str) else proof
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _runs(nodes: DataFrame) -> DataFrame:
    """The parents of a level, each with the ``digests`` of its run."""
    firsts = nodes.filter(f"nodes > 1 and place % {ARITY} = 0").select(
        "tree", F.col("place").alias("first"), "nodes",
        F.explode(F.sequence("place", F.least(F.col("place") + ARITY, "nodes") - 1)).alias("place"))
    runs = (firsts.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
            .groupBy("tree", "first", "nodes").agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run")))
    return runs.select("tree", (F.col("first") / ARITY).cast("long").alias("place"),
                       F.ceil(F.col("nodes") / ARITY).alias("nodes"), F.col("run.digest").alias("digests"),
                       F.sha2(F.array_join("run.digest", ""), 256).alias("digest"))


def _with_proofs(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` with the way up to their tree's root; ``parents`` have theirs already."""
    slot = (F.col("place") % ARITY).cast("int")
    step = F.struct(F.array_join(F.slice("digests", 1, slot), "").alias("before"),
                    F.array_join(F.slice("digests", slot + 2, ARITY), "").alias("after"))
    above = parents.select("tree", F.col("place").alias("parent"), "digests", F.col("proof").alias("upper"))
    proof = F.when(F.col("digests").isNull(), F.array().cast("array<struct<before:string,after:string>>")).otherwise(
        F.concat(F.array(step), "upper"))
    return (nodes.withColumn("parent", F.when(F.col("nodes") > 1, (F.col("place") / ARITY).cast("long")))
            .join(above, ["tree", "parent"], "left").withColumn("proof", proof)
            .drop("parent", "upper", *({"digests"} - set(nodes.columns))))


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (``tree``, ``place`` from 0, ``nodes`` of its tree, ``digest``) with their proofs, and
    the root ``digest`` of each tree."""
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    levels, roots = [], leaves.filter("nodes = 1").select("tree", "digest")
    while most > 1:
        levels.append(saved(_runs(levels[-1] if levels else leaves)))
        roots = roots.union(levels[-1].filter("nodes = 1").select("tree", "digest"))
        most = -(-most // ARITY)
    none = leaves.select("tree", "place", F.array().cast("array<string>").alias("digests"),
                         F.array().cast("array<struct<before:string,after:string>>").alias("proof")).limit(0)
    above = none
    for level in reversed(levels):
        level = level.withColumnRenamed("digests", "own")
        above = _with_proofs(level, above).withColumnRenamed("own", "digests")
    return _with_proofs(leaves, above), roots


def add_proofs(rows: DataFrame, id_col: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (the root of their group), ``root`` (of the table) and ``proof``.

    ``leaf`` holds the rows' digests and ``id_col`` whole numbers.  A proof lists, from the leaf up to
    the table's root, the digests ``before`` and ``after`` a node in its run.  Leaves of equal id are
    ordered by digest, null ids come first, and null is a group of its own, the first.  Columns named
    like a result are replaced.  An empty table gives an empty result.
    """
    kept = rows.drop("subroot", "root", "proof")
    # Null has a name of its own, below those of all other groups.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = kept.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf).alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"))
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("nodes"))
    numbered = number_within_units(leaves, ["tree"], id_block("id", BLOCK_BITS), ["id", "digest"], "place")
    leaves, subroots = _trees(saved(numbered.join(broadcast_if_small(sizes), "tree").drop("id")))

    # The first bytes of a group's name are blocks to number the groups by, so these may be many too.
    subroots = saved(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("group"), "digest"))
    block = F.hex(F.substring(F.col("group").cast("binary"), 1, 4))
    placed = number_within_units(subroots, ["all"], block, ["group"], "place").select(
        F.lit("").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("nodes"), "digest", "group")
    tops, roots = _trees(saved(placed))
    tops = saved(tops.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("last"))
                 .crossJoin(F.broadcast(roots.select(F.col("digest").alias("root")))))  # one row
    return leaves.join(broadcast_if_small(tops), "tree").select(
        "row.*", "subroot", "root", F.concat("proof", "last").alias("proof"))
