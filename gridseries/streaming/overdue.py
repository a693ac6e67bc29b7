"""Alarms for units that stay without a usable response for too long.

Requests and landed responses come as one stream of events in order of time.  Each unit has a small
state: since when it waits, whether it was ever answered and whether its wait was reported.  A batch
moves the clock on for every unit, so a wait is reported once it is overdue, even if nothing more
arrives for that unit.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridseries.operators import documents
from gridseries.operators import requests as request_ops
from gridseries.operators.folding import fold_groups

UNIT = ["zone", "year"]
EVENT_SCHEMA = "zone string, year int, at timestamp, kind int, resume boolean"
# Kinds of events, in their order at equal times.  Others only tell the time.
REQUEST, ANSWER, OTHER = 0, 1, 2
MAX_WAIT_DAYS = 7
_STATE = "since long, answered boolean, reported boolean, clock long"
_STATE_SCHEMA = f"zone string, year int, {_STATE}"
_ALARM_SCHEMA = "zone string, year int, waiting_since timestamp, overdue_at timestamp"


def unit_events(requests: DataFrame, zones: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests of valid runs, responses that leave their unit done, and everything else that tells the time."""
    failed = request_ops.unsupported_zones(requests, zones).select("run_id").distinct().withColumn("failed", F.lit(True))
    asked = requests.join(failed, "run_id", "left").select(
        *UNIT, F.col("requested_at").alias("at"), F.when(F.col("failed"), OTHER).otherwise(REQUEST).alias("kind"), "resume")
    landed = documents.classify_outcomes(responses).select(
        *UNIT, F.col("landed_at").alias("at"), F.when(F.col("status") == 1, ANSWER).otherwise(OTHER).alias("kind"),
        F.lit(None).cast("boolean").alias("resume"))
    return asked.union(landed)


def _follow_waits(max_wait: int):
    """Fold of a unit's state and new events: the waits to report, then the new state."""
    def follow(rows: Iterator[tuple]) -> Iterator[tuple]:
        since, answered, reported = None, False, False
        for at, kind, resume, old_since, old_answered, old_reported, clock in rows:
            if kind < REQUEST:
                since, answered, reported = old_since, old_answered, old_reported
            elif kind == REQUEST and since is None and not (resume and answered):
                since, reported = at, False
            elif kind == ANSWER:
                if since is not None and at - since > max_wait and not reported:
                    yield True, since, None, None, None
                since, answered = None, True
        if since is not None and clock - since > max_wait and not reported:
            reported = True
            yield True, since, None, None, None
        yield False, since, answered, reported, clock

    return follow


def _overdue_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_path: str, max_wait: int) -> None:
    events = batch.select(*UNIT, F.unix_micros("at").alias("at"), "kind", "resume")
    if batch_id:
        state = spark.read.schema(_STATE_SCHEMA).parquet(f"{output_path}/state/batch={batch_id - 1}")
    else:
        state = spark.createDataFrame([], _STATE_SCHEMA)
    clock = max((r[0] for r in (events.agg(F.max("at")).first(), state.agg(F.max("clock")).first()) if r[0] is not None), default=0)
    held = state.select(*UNIT, F.lit(None).cast("long").alias("at"), F.lit(REQUEST - 1).alias("kind"), "since", "answered", "reported")
    rows = held.unionByName(events, allowMissingColumns=True).select(
        *UNIT, "at", "kind", "resume", "since", "answered", "reported", F.lit(clock).cast("long").alias("clock"))
    followed = fold_groups(rows, UNIT, ["at", "kind"], _follow_waits(max_wait), f"alarm boolean, {_STATE}").checkpoint()
    alarms = followed.where("alarm").select(*UNIT, F.timestamp_micros("since").alias("waiting_since"),
                                            F.timestamp_micros(F.col("since") + max_wait).alias("overdue_at"))
    alarms.write.mode("overwrite").parquet(f"{output_path}/alarms/batch={batch_id}")
    followed.where("not alarm").drop("alarm").write.mode("overwrite").parquet(f"{output_path}/state/batch={batch_id}")


def stream_overdue_units(spark: SparkSession, landing_path: str, output_path: str, checkpoint_path: str,
                         max_wait_days: int = MAX_WAIT_DAYS, files_per_batch: int = 1000,
                         available_now: bool = True) -> StreamingQuery:
    """Report each wait of more than ``max_wait_days`` once, under ``<output_path>/alarms``.

    A unit starts to wait at a request, unless it waits already, or the run resumes and the unit was
    answered before.  It waits until the next answer.  Event files land in order of time, and events of
    equal time in one file; a replayed batch replaces its own alarms.
    """
    max_wait = max_wait_days * 86_400_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overdue_batch(spark, batch, batch_id, output_path, max_wait)

    writer = (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_path)
              .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def overdue_units(spark: SparkSession, output_path: str) -> DataFrame:
    """All waits reported so far."""
    return spark.read.schema(_ALARM_SCHEMA + ", batch bigint").parquet(f"{output_path}/alarms").drop("batch")
