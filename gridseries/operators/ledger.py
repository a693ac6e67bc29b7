"""Unit status from the append-only ledger.

The current state of a unit is its entry with the highest ``entry_seq``.  It
is taken with ``max_by`` in a hash aggregate, so the ledger's file order never
matters and no unit is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators.rowindex import number_by_global_order

UNIT = ["zone", "year"]
OUTCOMES = ("WRITTEN", "NO_DATA", "BAD_RESPONSE", "MISSING_COLUMNS", "UNAVAILABLE", "PENDING")


def merge_status(ledger: DataFrame) -> DataFrame:
    """Current entry per unit: outcome, status, rows, run, sequence and time of the latest entry."""
    latest = F.max_by(F.struct("entry_seq", "run_id", "outcome", "status", "n_rows", "logged_at"),
                      "entry_seq")
    return (ledger.groupBy(*UNIT).agg(latest.alias("e"))
            .select(*UNIT, "e.entry_seq", "e.run_id", "e.outcome", "e.status", "e.n_rows",
                    "e.logged_at"))


def run_units(requests: DataFrame) -> DataFrame:
    """Distinct (run_id, zone, year) of the requests with the run's resume flag."""
    return requests.groupBy("run_id", *UNIT).agg(F.bool_or("resume").alias("resume"))


def load_status(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Starting status of each run's units: saved status when resuming, else 0."""
    current = merge_status(ledger).select(*UNIT, F.col("status").alias("_saved"))
    j = run_units(requests).join(current, UNIT, "left")
    from_ledger = F.col("resume") & F.col("_saved").isNotNull()
    status = F.when(from_ledger, F.col("_saved")).otherwise(F.lit(0))
    return j.select("run_id", *UNIT, status.cast("int").alias("status"),
                    from_ledger.alias("from_ledger"))


def pending_units(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units of each run that are not done yet (earlier failures included)."""
    return load_status(requests, ledger).where(F.col("status") == 0).select("run_id", *UNIT)


def reset_entries(requests: DataFrame, start_seq: int, logged_at=None) -> DataFrame:
    """PENDING entries (status 0) for every unit of every non-resuming run.

    Entry numbers continue after ``start_seq`` in (run_id, zone, year) order.
    """
    units = run_units(requests).where(~F.col("resume")).select("run_id", *UNIT)
    numbered = number_by_global_order(units, ["run_id", "zone", "year"], "entry_seq",
                                      start=start_seq + 1)
    ts = F.current_timestamp() if logged_at is None else F.lit(logged_at).cast("timestamp")
    return numbered.select(
        "entry_seq", "run_id", *UNIT, F.lit("PENDING").alias("outcome"),
        F.lit(0).cast("int").alias("status"), F.lit(None).cast("long").alias("n_rows"),
        ts.alias("logged_at"))


def attempt_history(ledger: DataFrame) -> DataFrame:
    """Per unit: entries by outcome, current status and when it was first done."""
    counts = {"n_written": "WRITTEN", "n_no_data": "NO_DATA", "n_bad": "BAD_RESPONSE",
              "n_missing": "MISSING_COLUMNS", "n_unavailable": "UNAVAILABLE", "n_pending": "PENDING"}
    return ledger.groupBy(*UNIT).agg(
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(n) for n, o in counts.items()],
        F.max_by("status", "entry_seq").cast("int").alias("current_status"),
        F.min(F.when(F.col("status") == 1, F.col("logged_at"))).alias("first_done_at"))


def status_regressions(ledger: DataFrame, bits: int = 16) -> DataFrame:
    """Entries with status 0 whose previous entry of the same unit had status 1.

    Skew-safe: entries are ordered within (unit, block of ``2**bits`` sequence
    numbers), so a unit holding a large share of the ledger is spread over many
    tasks.  The first entry of a block takes as predecessor the last entry of the
    unit's previous non-empty block, found on a per-block summary table.
    """
    key = F.struct(*UNIT, F.shiftright("entry_seq", bits).alias("_blk"))
    rows = ledger.select(key.alias("_k"), "entry_seq", "run_id", "outcome", "status")
    last = F.struct("status", "outcome")
    in_block = rows.withColumn(
        "_prev", F.lag(last).over(Window.partitionBy("_k").orderBy("entry_seq")))
    blocks = rows.groupBy("_k").agg(F.max_by(last, "entry_seq").alias("_last"))
    unit_order = Window.partitionBy(*[F.col("_k")[c] for c in UNIT]).orderBy(F.col("_k._blk"))
    before = blocks.select(F.col("_k").alias("_bk"), F.lag("_last").over(unit_order).alias("_before"))
    j = in_block.join(before, F.col("_k") == F.col("_bk"), "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return (j.where((F.col("status") == 0) & (prev["status"] == 1))
            .select("entry_seq", *[F.col("_k")[c].alias(c) for c in UNIT], "run_id", "outcome",
                    prev["outcome"].alias("prev_outcome")))


def ingest_report(ledger: DataFrame) -> DataFrame:
    """Per run and outcome: distinct units, entries and rows written."""
    return ledger.groupBy("run_id", "outcome").agg(
        F.count_distinct("zone", "year").alias("units"),
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("rows_written"))


def resume_backfill(requests: DataFrame, ledger: DataFrame, run_id: int) -> DataFrame:
    """Units of run ``run_id`` a resumed run must fetch again, with their last outcome
    and number of real (non-PENDING) attempts."""
    run = requests.where(F.col("run_id") == F.lit(run_id))
    units = run.groupBy(*UNIT).agg(F.bool_or("resume").alias("resume"))
    history = ledger.groupBy(*UNIT).agg(
        F.max_by(F.struct("status", "outcome"), "entry_seq").alias("_last"),
        F.count_if(F.col("outcome") != F.lit("PENDING")).alias("attempts"))
    j = units.join(history, UNIT, "left")
    status = F.when(F.col("resume"), F.coalesce(F.col("_last.status"), F.lit(0))).otherwise(F.lit(0))
    return (j.where(status == 0)
            .select(*UNIT, F.col("_last.outcome").alias("last_outcome"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts")))


def zone_year_coverage(zones: DataFrame, ledger: DataFrame, last_year: int = 2025) -> DataFrame:
    """Per catalog zone: years in its publication grid that are done, pending or never tried."""
    end = F.least(F.coalesce(F.col("last_year"), F.lit(last_year)), F.lit(last_year))
    years = F.when(F.col("first_year") <= end, F.sequence(F.col("first_year"), end))
    grid = zones.select("zone", F.explode_outer(years).alias("year"))
    current = merge_status(ledger).select(*UNIT, "status")
    j = grid.join(current, UNIT, "left")
    has_year = F.col("year").isNotNull()
    return j.groupBy("zone").agg(
        F.count("year").alias("n_years"),
        F.count_if(has_year & (F.col("status") == 1)).alias("n_done"),
        F.count_if(has_year & (F.col("status") == 0)).alias("n_pending"),
        F.count_if(has_year & F.col("status").isNull()).alias("n_never"))
