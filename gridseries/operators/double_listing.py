"""Plants listed under two codes, found by their nearly equal output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators.joins import broadcast_if_small
from gridseries.session import checkpoint_root

MIN_COMMON = 24
MIN_SHARE = 0.9
TOLERANCE = 0.01
# Outputs are sorted into steps this much wider than the tolerance, so that most equal readings share a step.
STEP = 5 * TOLERANCE
# Successive readings that are compared as one, and how often two codes must agree in them to be compared in full.
RUN = 3
MIN_RUNS = 2


def _saved(table: DataFrame) -> DataFrame:
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def _runs(readings: DataFrame) -> DataFrame:
    """``mrid`` and the hash ``run`` of each ``RUN`` successive readings other than 0.

    Each time shifts the steps by an amount of its own.  A steady output near the edge of a step
    is therefore near it at some times only.
    """
    shift = F.pmod(F.xxhash64("timestamp"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    step = F.floor(F.log(F.abs("quantity")) / F.lit(math.log1p(STEP)) + shift)
    order = Window.partitionBy("mrid").orderBy("timestamp")
    part = F.struct("timestamp", F.signum("quantity").alias("sign"), step.alias("step"))
    marked = readings.where("quantity <> 0").select("mrid", "timestamp", part.alias("part"))
    later = [F.lead("part", i).over(order) for i in range(1, RUN)]
    return (marked.select("mrid", F.xxhash64("part", *later).alias("run"), later[-1].isNotNull().alias("whole"))
            .where("whole").select("mrid", "run"))


def double_listed(readings: DataFrame) -> DataFrame:
    """Pairs of codes whose outputs are nearly equal, so that a plant is not counted twice.

    ``readings`` has ``mrid``, ``timestamp`` and ``quantity``, each code and time once, without
    nulls.  Two codes are compared at the times where both have a reading and not both are 0.
    They match if there are at least ``MIN_COMMON`` of these (``n_common``), and at
    ``MIN_SHARE`` or more of them (``share``) the outputs differ by at most ``TOLERANCE`` of the
    larger one.

    Only codes that agree in a few short runs of readings are compared.  A matching pair shares
    many such runs and is hardly ever missed, unless one code reports at times between those of
    the other.  All pairs returned are exact.
    """
    readings = _saved(readings.select("mrid", "timestamp", "quantity"))
    runs = _saved(_runs(readings))
    other = runs.select(F.col("mrid").alias("mrid_b"), "run")
    pairs = _saved(runs.withColumnRenamed("mrid", "mrid_a").join(other, "run").where("mrid_a < mrid_b")
                   .groupBy("mrid_a", "mrid_b").count().where(F.col("count") >= MIN_RUNS).drop("count"))
    a = readings.select(F.col("mrid").alias("mrid_a"), "timestamp", F.col("quantity").alias("qa"))
    b = readings.select(F.col("mrid").alias("mrid_b"), "timestamp", F.col("quantity").alias("qb"))
    near = F.abs(F.col("qa") - F.col("qb")) <= TOLERANCE * F.greatest(F.abs("qa"), F.abs("qb"))
    return (a.join(broadcast_if_small(pairs), "mrid_a").join(b, ["mrid_b", "timestamp"])
            .where("qa <> 0 or qb <> 0")
            .groupBy("mrid_a", "mrid_b")
            .agg(F.count(F.lit(1)).alias("n_common"), F.avg(near.cast("double")).alias("share"))
            .where((F.col("n_common") >= MIN_COMMON) & (F.col("share") >= MIN_SHARE)))
