"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mixture over its present share.  Each
document is repeated a Poisson-distributed number of times with that rate as mean.  The
number comes from a hash of the document's id, so a rerun gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.llm.common import saved, text_or_empty
from gridseries.operators.joins import broadcast_if_small

# The inverted distribution ends so many standard deviations (and as many counts) past its mean.
TAIL = 12


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``source`` and ``size``: characters per source, a null source being one of its own."""
    return (docs.groupBy(F.col(source).alias("source"))
            .agg(F.sum(F.char_length(text_or_empty(text)).cast("double")).alias("size")))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target ``weight`` per source: its size to a power below 1, which lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``source`` and ``rate``, such that the mixture has ``epochs`` times the size of the input.

    Sources without a weight, or of size 0, get the rate 0.
    """
    shares = sizes.join(weights.withColumnRenamed("source", "wanted"),
                        F.col("source").eqNullSafe(F.col("wanted")), "left")
    all_size, all_weight = shares.agg(
        F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    scale = epochs * all_size / all_weight if all_size and all_weight else 0.0
    rate = F.when(F.col("size") > 0, F.col("weight") * F.lit(scale) / F.col("size"))
    return shares.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``source`` and ``steps``: the distribution function of its Poisson law at 0, 1, 2, ...

    A uniform number in [0, 1) is inverted by counting the steps at or below it.  Terms are
    taken as logarithms, so high rates do not underflow.  A rate of 0 has no steps.
    """
    last = F.ceil(F.col("rate") + TAIL * F.sqrt("rate") + TAIL).cast("int")
    terms = rates.select("source", "rate", F.explode_outer(F.when(F.col("rate") > 0, F.sequence(F.lit(0), last))).alias("k"))
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    log_p = F.sum(F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log(F.col("rate") / F.col("k")))).over(so_far)
    totals = terms.withColumn("log_p", log_p).withColumn("total", F.sum(F.exp("log_p")).over(so_far))
    return totals.groupBy("source").agg(F.sort_array(F.collect_list("total")).alias("steps"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 7,
                id_col: str = "doc_id", source: str = "source", text: str = "text",
                copy_col: str | None = None) -> DataFrame:
    """Documents repeated by their source's rate, in a random global order.

    ``weights`` has ``source`` and ``weight``; by default the square root of the source's
    size.  ``copy_col`` adds a column that numbers the repeats of a document from 0.
    Documents drawn 0 times are absent.  Rows with the same id, or a null id, are drawn
    alike; an empty table gives an empty mixture.
    """
    sizes = saved(source_sizes(docs, source, text))
    rates = repetition_rates(sizes, weights if weights is not None else tempered_weights(sizes), epochs)
    steps = broadcast_if_small(saved(poisson_steps(rates)))
    # 52 bits of the hash as a number in [0, 1).
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"doc.{id_col}")), 12) / F.lit(float(1 << 52))
    drawn = (docs.select(F.struct("*").alias("doc"))
             .join(steps, F.col(f"doc.{source}").eqNullSafe(F.col("source")))
             .filter(F.size("steps") > 0)
             .withColumn("u", uniform)
             .withColumn("n", F.size(F.filter("steps", lambda step: step <= F.col("u"))))
             .filter("n > 0")
             .select("doc", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), F.col(f"doc.{id_col}"), "copy")
    shuffled = drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
