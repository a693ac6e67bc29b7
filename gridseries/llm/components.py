"""Connected components of a graph given as links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.operators.joins import broadcast_if_small
from gridseries.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in a link (``a``, ``b``).

    In each round every id goes to the smallest end of the path from neighbour to smaller
    neighbour, and links between such ends are the next round's graph.  A group around its
    smallest id takes one round.  In two rounds at least half of the ids that still have
    links lose them.  Links to itself and repeated links do no harm.
    """
    spark = links.sparkSession
    folder, n_tables = new_run_dir(spark, "links"), 0

    def written(df: DataFrame) -> DataFrame:
        """``df`` as a table in files, which are read with few tasks when they are small.

        A checkpoint would hand on what the optimizer inferred about its columns, which
        multiplies from round to round until planning takes minutes.
        """
        nonlocal n_tables
        path, n_tables = f"{folder}/{n_tables}", n_tables + 1
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def larger_first(df: DataFrame) -> DataFrame:
        return written(df.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def followed(steps: DataFrame, further: DataFrame) -> DataFrame:
        """``steps`` from ``id`` to ``root``, and on to where ``further`` leads from there."""
        further = broadcast_if_small(further.select(F.col("id").alias("root"), F.col("root").alias("next")))
        return steps.select("id", "root").join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))

    links, rounds = larger_first(links), []
    while not links.isEmpty():
        roots = written(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root")))
        while True:
            roots = written(followed(roots, roots))
            if roots.filter("moved").isEmpty():
                break
        rounds.append(roots.select("id", "root"))
        ends = broadcast_if_small(rounds[-1])
        # Smaller ends without a root are roots themselves.
        links = larger_first(links.join(ends.withColumnsRenamed({"id": "a", "root": "root_a"}), "a")
                             .join(ends.withColumnsRenamed({"id": "b", "root": "root_b"}), "b", "left")
                             .select(F.col("root_a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    found = rounds.pop() if rounds else links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    for roots in reversed(rounds):
        found = written(followed(roots, found).select("id", "root").union(found))
    found = found.withColumnRenamed("root", "component")
    return found.union(found.select(F.col("component").alias("id"), "component").distinct())
