"""Outages of the platform: runs of failed fetches, whatever unit they were for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators import documents
from gridseries.operators.joins import broadcast_if_small

UNIT = ["zone", "year"]
# Responses of about an hour (2^32 microseconds) are put in order together.
BLOCK_BITS = 32


def between_answers(responses: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Failed fetches with the last answer ``before`` and the first one ``after`` them, by fetch time and id.

    The responses form one sequence, but no task orders all of it: within a block of time answers
    are found by a window, beyond it on a table with one row per block.
    """
    key = F.struct("fetched_at", "response_id")
    answer = F.when(F.col("fetch_state") != "UNAVAILABLE", F.col("at"))
    rows = responses.select(*UNIT, "fetch_state", key.alias("at"), F.shiftright(F.unix_micros("fetched_at"), bits).alias("block"))
    blocks = rows.groupBy("block").agg(F.min(answer).alias("first"), F.max(answer).alias("last"))
    up, down = (Window.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("block"), F.desc("block")))
    around = blocks.select("block", F.max("last").over(up).alias("earlier"), F.min("first").over(down).alias("later"))
    # Looking back in both orders is linear; a frame that looks ahead is not.
    inside = Window.partitionBy("block")
    up, down = (inside.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("at"), F.desc("at")))
    placed = rows.withColumn("before", F.max(answer).over(up)).withColumn("after", F.min(answer).over(down))
    return (placed.where("fetch_state = 'UNAVAILABLE'").join(broadcast_if_small(around), "block")
            .select(*UNIT, "at", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")))


def outage_episodes(responses: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """One row per outage: its first failed fetch, when it began and ended, and the units it hit.

    ``n_open`` units have had no response since that leaves them done.  An outage that goes on has
    no end.
    """
    done = (documents.classify_outcomes(responses).where("status = 1")
            .groupBy(*UNIT).agg(F.max(F.struct("fetched_at", "response_id")).alias("done")))
    failed = between_answers(responses, bits)
    # Failures between the same answers are one outage.  First they are counted per unit.
    hit = (failed.groupBy("before", "after", *UNIT).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
           .join(broadcast_if_small(done), UNIT, "left"))
    still_open = F.coalesce(F.col("done") < F.col("last"), F.lit(True))
    return (hit.groupBy("before", "after").agg(
        F.min("first").alias("first"), F.sum("n").alias("n_attempts"), F.count("*").alias("n_units"),
        F.count_if(still_open).alias("n_open"))
        .select("first.response_id", "first.fetched_at", F.col("after.fetched_at").alias("ended_at"), "n_attempts", "n_units", "n_open")
        .withColumnsRenamed({"response_id": "first_response_id", "fetched_at": "started_at"}))
