"""The backfill queue: all requested runs in order, each starting from what the earlier ones left.

Runs depend on each other.  A run stops at a platform outage, so it leaves units untouched that a
later run then fetches; and each fetch of a unit gets the unit's next answer.  Given the place
where every run stops, though, each unit can be followed through all runs on its own.  So the
places are assumed (at first: no run stops), all units are followed at once, and the outages
met give better places, until they no longer change.  Each round settles at least one more run,
and usually a few rounds settle all; no run needs a job of its own.
"""

from __future__ import annotations

import logging
from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators import documents
from gridseries.operators import ledger as status_ops
from gridseries.operators import requests as request_ops
from gridseries.operators.folding import fold_groups
from gridseries.operators.joins import broadcast_if_small
from gridseries.operators.rowindex import number_by_global_order
from gridseries.session import checkpoint_root, new_run_dir
from gridseries.sources import archive as store
from gridseries.sources.ledger import LedgerStore
from gridseries.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

UNIT = ["zone", "year"]
FETCHED = ("WRITTEN", "NO_DATA", "BAD_RESPONSE", "MISSING_COLUMNS", "UNAVAILABLE")


def _follow_unit(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What happens to one unit in each run: first come its answers in order, then the runs that ask for it."""
    answers, outcomes = array("q"), []
    fetches, status = 0, None
    for is_run, at, number, place, fresh, stop, saved, outcome in rows:
        if not is_run:
            answers.append(number)
            outcomes.append(outcome)
            continue
        status = 0 if fresh else saved if status is None else status
        answer = None
        if stop is not None and place > stop:
            outcome = "NOT_REACHED"
        elif status:
            outcome = "SKIPPED"
        elif answers:
            # After the last answer the platform repeats it.
            answer, outcome = (x[min(fetches, len(answers) - 1)] for x in (answers, outcomes))
            fetches += 1
        else:
            outcome = "NO_DATA"
        if outcome in FETCHED:
            status = int(outcome in documents.DONE_OUTCOMES)
        yield at, number, place, fresh, outcome, status, answer


def plan_queue(requests: DataFrame, zones: DataFrame, ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """What every valid run does with each of its units: ``run_id``, unit, ``outcome``, ``status`` after the
    run and ``response_id``, with the run's ``requested_us``, the unit's ``place`` in it and ``fresh``.

    Runs go by ``requested_at``, then ``run_id``, and visit their units by smallest ``request_id``.  A run
    with an unsupported zone does nothing.  ``classified`` has every response's ``fetched_at`` and ``outcome``.
    """
    checkpoint_root(requests.sparkSession)
    failed = request_ops.unsupported_zones(requests, zones).select("run_id").distinct()
    saved = status_ops.merge_status(ledger).select(*UNIT, F.col("status").alias("saved"))
    runs = (requests.join(failed, "run_id", "left_anti").groupBy("run_id", *UNIT)
            .agg(F.min("request_id").alias("place"), (~F.bool_or("resume")).alias("fresh"),
                 F.min(F.unix_micros("requested_at")).alias("at"))
            .join(saved, UNIT, "left")
            .select(*UNIT, F.lit(True).alias("is_run"), "at", F.col("run_id").alias("number"), "place", "fresh",
                    F.coalesce("saved", F.lit(0)).alias("saved")).checkpoint())
    answers = classified.join(runs.select(*UNIT).distinct(), UNIT, "left_semi").select(
        *UNIT, F.lit(False).alias("is_run"), F.unix_micros("fetched_at").alias("at"),
        F.col("response_id").alias("number"), "outcome").checkpoint()
    stops = requests.sparkSession.createDataFrame([], "number long, stop long")
    while True:
        asked = runs.join(broadcast_if_small(stops), "number", "left")
        rows = asked.unionByName(answers, allowMissingColumns=True).select(
            *UNIT, "is_run", "at", "number", "place", "fresh", "stop", "saved", "outcome")
        followed = fold_groups(rows, UNIT, ["is_run", "at", "number"], _follow_unit,
                               "requested_us long, run_id long, place long, fresh boolean, outcome string, "
                               "status int, response_id long").checkpoint()
        found = (followed.where("outcome = 'UNAVAILABLE'").groupBy(F.col("run_id").alias("number"))
                 .agg(F.min("place").alias("stop")).checkpoint())
        if found.exceptAll(stops).isEmpty() and stops.exceptAll(found).isEmpty():
            return followed
        stops = found


def stopped_runs(planned: DataFrame) -> DataFrame:
    """Runs that an outage ended: the units they had finished or skipped, and those not reached."""
    counts = planned.groupBy("run_id").agg(
        F.max_by(F.struct(*UNIT), F.when(F.col("outcome") == "UNAVAILABLE", F.col("place"))).alias("stopped_at"),
        F.count_if(F.col("outcome").isin(*documents.DONE_OUTCOMES)).alias("n_finished"),
        F.count_if(F.col("outcome") == "SKIPPED").alias("n_skipped"),
        F.count_if(F.col("outcome") == "NOT_REACHED").alias("n_not_reached"))
    return counts.where("stopped_at is not null").select(
        "run_id", "stopped_at.*", "n_finished", "n_skipped", "n_not_reached")


def _ledger_entries(planned: DataFrame, classified: DataFrame, start: int) -> DataFrame:
    """Entries in the order of events: a run that starts afresh first sets its units to pending."""
    pending = planned.where("fresh").select("*", F.lit(0).alias("step")).withColumns(
        {"outcome": F.lit("PENDING"), "status": F.lit(0), "response_id": F.lit(None).cast("long")})
    fetched = planned.where(F.col("outcome").isin(*FETCHED)).withColumn("step", F.lit(1))
    rows = classified.select("response_id", "n_rows")
    events = pending.unionByName(fetched).join(rows, "response_id", "left")
    return number_by_global_order(events, ["requested_us", "run_id", "step", "place"], "entry_seq", start=start, bits=32).select(
        "entry_seq", "run_id", *UNIT, "outcome", F.col("status").cast("int").alias("status"), "n_rows",
        F.current_timestamp().alias("logged_at"))


def run_queue(requests: DataFrame, zones: DataFrame, responses: DataFrame, ledger: LedgerStore, output: str) -> DataFrame:
    """Work through all runs: write the archive, append to the ledger, report runs that an outage ended.

    Every unit's archive partition holds the last answer that was written; what a run finished before
    its outage stays.  Returns one row per valid run and unit.
    """
    checkpoint_root(requests.sparkSession)
    classified = documents.classify_outcomes(responses).select(
        *UNIT, "response_id", "fetched_at", "outcome", "n_rows").checkpoint()
    planned = plan_queue(requests, zones, ledger.read(), classified)

    last = (planned.where("outcome = 'WRITTEN'").groupBy(*UNIT)
            .agg(F.max_by("response_id", F.struct("requested_us", "run_id")).alias("response_id")))
    last = last.join(classified.select("response_id", "n_rows"), "response_id").checkpoint()
    bodies = responses.join(broadcast_if_small(last.select("response_id")), "response_id", "left_semi")
    empty = last.where("n_rows = 0").select(*UNIT)
    store.write_units(documents.normalize_responses(bodies).drop("response_id"), f"{output}/archive",
                      empty_units=None if empty.isEmpty() else empty)

    entries = _ledger_entries(planned, classified, ledger.max_seq() + 1)
    ledger.append(entries, ledger.next_batch_id("queue"))
    stopped_runs(planned).write.mode("overwrite").parquet(f"{output}/stopped_runs")
    stopped = requests.sparkSession.read.parquet(f"{output}/stopped_runs").count()
    if stopped:
        log.warning("%d runs were ended by an outage; see %s/stopped_runs", stopped, output)
    return planned.select("run_id", *UNIT, "outcome", "status", "response_id")


def backfill_queue(spark: SparkSession, base: str) -> DataFrame:
    """Work through all requested runs of a folder's tables."""
    output = new_run_dir(spark, "queue")
    ledger = LedgerStore(spark, f"{output}/ledger", seed_paths=(table_path(base, "status_ledger"),))
    return run_queue(*(read_table(spark, base, name) for name in ("unit_requests", "bidding_zones", "api_responses")),
                     ledger, output)
