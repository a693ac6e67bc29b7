"""The backfill job: ingest every pending unit of a run and record its status.

Steps, for run ``R``:

1. fail before fetching when a requested zone is not in the catalog;
2. list the run's distinct units (zone, year);
3. start from saved status when the run resumes (else 0) and skip done units;
4. take each remaining unit's newest fetch result (latest ``fetched_at``, ties
   highest id; none at all means the platform was unavailable) and classify it;
5. write the generation rows of ``WRITTEN`` units into the archive, replacing
   their partitions (an empty unit leaves a header-only file) and touching no
   other unit;
6. append one ledger entry per attempted unit -- after the data, so a crash in
   between only repeats an idempotent overwrite;
7. raise (or log a warning) at the end if any unit was unavailable.

Everything is a DataFrame plan; the only driver-side values are the tiny
"is any zone unsupported" check and the ledger's highest entry number.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators import documents
from gridseries.operators import ledger as status_ops
from gridseries.operators.joins import keep_matching
from gridseries.operators import requests as request_ops
from gridseries.operators.rowindex import number_by_global_order
from gridseries.plans.responses import OUTCOMES_CTE_SQL, RESPONSE_GENERATION_CTE_SQL
from gridseries.plans.status import default_run_id
from gridseries.session import new_run_dir
from gridseries.sources import archive as store
from gridseries.sources.ledger import LedgerStore
from gridseries.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

UNIT = ["zone", "year"]
REPORT_SCHEMA = "zone string, year int, outcome string, status int, n_rows bigint"
DONE = ("WRITTEN", "NO_DATA", "SKIPPED")


class UnsupportedZoneError(ValueError):
    """A requested zone is not in the catalog; the run fails before fetching."""


class PlatformUnavailableError(RuntimeError):
    """Some units could not be fetched because the platform was unavailable."""


def newest_responses(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Each unit's newest fetch result among ``responses`` (units without one are absent)."""
    wanted = keep_matching(responses, units, UNIT)
    return documents.latest_per_unit(wanted).drop("n_fetches")


def plan_backfill(requests: DataFrame, zones: DataFrame, responses: DataFrame,
                  ledger: DataFrame, run_id: int) -> tuple[DataFrame, DataFrame]:
    """The run's per-unit report and the generation rows to write, as lazy plans
    (zone validation is done by the caller)."""
    run = requests.where(F.col("run_id") == F.lit(run_id))
    units = run.groupBy(*UNIT).agg(F.bool_or("resume").alias("resume"))
    saved = status_ops.merge_status(ledger).select(*UNIT, F.col("status").alias("_saved"))
    units = units.join(saved, UNIT, "left")
    skipped = F.col("resume") & (F.coalesce(F.col("_saved"), F.lit(0)) == 1)
    attempted = units.where(~skipped).select(*UNIT)

    chosen = newest_responses(responses, attempted)
    classified = documents.classify_outcomes(chosen).select(*UNIT, "response_id", "outcome", "n_rows")
    written = chosen.join(classified.where(F.col("outcome") == "WRITTEN").select("response_id"),
                          "response_id", "left_semi")
    rows = documents.normalize_responses(written)

    outcome = (F.when(F.col("_skip"), F.lit("SKIPPED"))
               .when(F.col("outcome").isNull(), F.lit("UNAVAILABLE"))
               .otherwise(F.col("outcome")))
    report = (units.join(classified, UNIT, "left")
              .select(*UNIT, skipped.alias("_skip"), "outcome", "n_rows")
              .select(*UNIT, outcome.alias("outcome"), "n_rows"))
    report = report.select(
        *UNIT, "outcome",
        F.when(F.col("outcome").isin(*DONE), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("status"),
        F.when(F.col("outcome") == "WRITTEN", F.col("n_rows")).cast("long").alias("n_rows"))
    gen = rows.select("zone", "year", "row_index", "production_type", "plant_name", "quantity",
                      "unit", "timestamp")
    return report, gen


def run_backfill(spark: SparkSession, requests: DataFrame, zones: DataFrame,
                 responses: DataFrame, ledger: LedgerStore, archive_path: str, run_id: int,
                 append_ledger: bool = True, raise_on_unavailable: bool = True) -> DataFrame:
    """Run one backfill end to end and return its per-unit report.

    With ``append_ledger=False`` only the archive is written (the ledger entries
    can be appended by a later run of the same job).
    """
    run = requests.where(F.col("run_id") == F.lit(run_id))
    bad = request_ops.unsupported_zones(run, zones)
    if not bad.isEmpty():
        sample = [r["zone"] for r in bad.limit(10).collect()]
        raise UnsupportedZoneError(f"run {run_id} requests unsupported zones, e.g. {sample!r}")

    report, rows = plan_backfill(requests, zones, responses, ledger.read(), run_id)
    report = report.checkpoint()
    # Written units without rows get a header-only file; the check reads the saved report.
    empty = report.where((F.col("outcome") == "WRITTEN") & (F.col("n_rows") == 0)).select(*UNIT)
    store.write_units(rows, archive_path, empty_units=None if empty.isEmpty() else empty)

    if append_ledger:
        attempted = report.where(F.col("outcome") != "SKIPPED")
        start = ledger.max_seq() + 1
        entries = number_by_global_order(attempted, ["year", "zone"], "entry_seq", start=start)
        entries = entries.select("entry_seq", F.lit(run_id).cast("long").alias("run_id"), *UNIT,
                                 "outcome", "status", "n_rows",
                                 F.current_timestamp().alias("logged_at"))
        ledger.append(entries, ledger.next_batch_id(f"run{run_id}"))

    if not report.where(F.col("outcome") == "UNAVAILABLE").isEmpty():
        message = f"run {run_id}: some units were unavailable; rerun to resume"
        if raise_on_unavailable:
            raise PlatformUnavailableError(message)
        log.warning(message)
    return report


def _setup(spark: SparkSession, base: str, label: str) -> tuple[LedgerStore, str]:
    root = new_run_dir(spark, label)
    ledger = LedgerStore(spark, root + "/ledger", seed_paths=(table_path(base, "status_ledger"),))
    return ledger, root + "/archive"


def backfill_units(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Run the backfill of one run (the first unless given) and return its per-unit report;
    a run with an unsupported zone fails and reports nothing."""
    run_id = default_run_id(spark, base) if run_id is None else run_id
    ledger, archive = _setup(spark, base, "backfill")
    try:
        return run_backfill(spark, read_table(spark, base, "unit_requests"),
                            read_table(spark, base, "bidding_zones"),
                            read_table(spark, base, "api_responses"), ledger, archive, run_id,
                            raise_on_unavailable=False)
    except UnsupportedZoneError:
        return spark.createDataFrame([], REPORT_SCHEMA)


BACKFILL_UNITS_SQL = f"""
WITH {OUTCOMES_CTE_SQL},
{RESPONSE_GENERATION_CTE_SQL},
r AS (SELECT * FROM unit_requests WHERE run_id = (SELECT min(run_id) FROM unit_requests)),
u AS (SELECT zone, year, bool_or(resume) AS resume FROM r GROUP BY zone, year),
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY entry_seq DESC) AS rk
  FROM status_ledger) WHERE rk = 1),
pick AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY fetched_at DESC, response_id DESC) AS rk
  FROM outcomes) WHERE rk = 1),
gen AS (SELECT response_id, count(*) AS n FROM response_generation GROUP BY response_id),
rep AS (
  SELECT u.zone, u.year,
         CASE WHEN u.resume AND coalesce(c.status, 0) = 1 THEN 'SKIPPED'
              WHEN p.response_id IS NULL THEN 'UNAVAILABLE' ELSE p.outcome END AS outcome,
         g.n
  FROM u LEFT JOIN cur c ON c.zone = u.zone AND c.year = u.year
  LEFT JOIN pick p ON p.zone = u.zone AND p.year = u.year
  LEFT JOIN gen g ON g.response_id = p.response_id)
SELECT zone, year, outcome,
       CAST(CASE WHEN outcome IN ('WRITTEN', 'NO_DATA', 'SKIPPED') THEN 1 ELSE 0 END AS INTEGER) AS status,
       CASE WHEN outcome = 'WRITTEN' THEN coalesce(n, 0) END AS n_rows
FROM rep
WHERE NOT EXISTS (SELECT 1 FROM r WHERE zone NOT IN (SELECT zone FROM bidding_zones))
"""


def backfill_rounds(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Attempts per unit when each round retries every not-done unit with its next
    response (in fetch order) until it is done or its responses run out.

    Computed without iterating: a unit's attempts stop at its first response with
    status 1, so two hash aggregates give the count and the final outcome.  The
    narrow classified table is saved once (bodies are parsed a single time) and
    both aggregates read it.
    """
    classified = documents.classify_outcomes(responses).select(
        *UNIT, "response_id", "fetched_at", "outcome", "status").checkpoint()
    key = F.struct("fetched_at", "response_id")
    per_unit = classified.groupBy(*UNIT).agg(
        F.min(F.when(F.col("status") == 1, key)).alias("_first_done"))
    saved = status_ops.merge_status(ledger).select(*UNIT, F.col("status").alias("_start"))
    j = classified.join(per_unit, UNIT, "inner")
    used = F.col("_first_done").isNull() | (key <= F.col("_first_done"))
    agg = j.where(used).groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.max_by("outcome", key).alias("_last"),
        F.bool_or(F.col("status") == 1).alias("_done"))
    out = agg.join(saved, UNIT, "left")
    already = F.coalesce(F.col("_start"), F.lit(0)) == 1
    return out.select(
        *UNIT,
        F.when(already, F.lit(0)).otherwise(F.col("_attempts")).cast("int").alias("rounds"),
        F.when(already, F.lit(None).cast("string")).otherwise(F.col("_last")).alias("final_outcome"),
        (already | F.col("_done")).alias("done"))


def backfill_rounds_job(spark: SparkSession, base: str) -> DataFrame:
    """Rounds of retries each unit needs, from its fetch history and saved status."""
    return backfill_rounds(read_table(spark, base, "api_responses"),
                           read_table(spark, base, "status_ledger"))


BACKFILL_ROUNDS_SQL = f"""
WITH {OUTCOMES_CTE_SQL},
o AS (SELECT *, CASE WHEN outcome IN ('WRITTEN', 'NO_DATA') THEN 1 ELSE 0 END AS st,
             row_number() OVER (PARTITION BY zone, year ORDER BY fetched_at, response_id) AS k
      FROM outcomes),
f AS (SELECT zone, year, min(k) FILTER (WHERE st = 1) AS first_done, max(k) AS n FROM o
      GROUP BY zone, year),
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY entry_seq DESC) AS rk
  FROM status_ledger) WHERE rk = 1)
SELECT f.zone, f.year,
       CAST(CASE WHEN coalesce(c.status, 0) = 1 THEN 0 ELSE coalesce(f.first_done, f.n) END AS INTEGER)
         AS rounds,
       CASE WHEN coalesce(c.status, 0) = 1 THEN NULL ELSE o.outcome END AS final_outcome,
       coalesce(c.status, 0) = 1 OR f.first_done IS NOT NULL AS done
FROM f
JOIN o ON o.zone = f.zone AND o.year = f.year AND o.k = coalesce(f.first_done, f.n)
LEFT JOIN cur c ON c.zone = f.zone AND c.year = f.year
"""


def busiest_run_id(requests: DataFrame, zones: DataFrame, responses: DataFrame) -> int | None:
    """The run without unsupported zones that asks for the most units with an OK response."""
    bad = request_ops.unsupported_zones(requests, zones).select("run_id").distinct()
    answered = responses.where(F.col("fetch_state") == "OK").select(*UNIT).distinct()
    runs = (requests.join(bad, "run_id", "left_anti").select("run_id", *UNIT).distinct()
            .join(answered, UNIT, "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("n")))
    row = runs.orderBy(F.col("n").desc(), "run_id").first()
    return None if row is None else int(row["run_id"])


def crash_safe_rerun(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Run a backfill that stops between its archive write and its ledger append, then
    run it again; report per unit the outcome, the rows now archived and the ledger
    entries the run appended (exactly one per attempted unit, none duplicated).  Without
    ``run_id`` it takes the valid run with the most answered units, as if it started afresh."""
    requests, zones, responses = (read_table(spark, base, name) for name in
                                  ("unit_requests", "bidding_zones", "api_responses"))
    if run_id is None:
        run_id = busiest_run_id(requests, zones, responses)
        requests = requests.withColumn("resume", F.lit(False))
    ledger, archive = _setup(spark, base, "crash")
    args = (requests, zones, responses, ledger, archive, run_id)
    try:
        run_backfill(spark, *args, append_ledger=False, raise_on_unavailable=False)
        report = run_backfill(spark, *args, raise_on_unavailable=False)
    except UnsupportedZoneError:
        return spark.createDataFrame(
            [], REPORT_SCHEMA + ", archive_rows bigint, ledger_entries bigint")
    archived = (store.read_units(spark, archive).groupBy(*UNIT)
                .agg(F.count(F.lit(1)).alias("archive_rows")))
    entries = (ledger.read().where(F.col("run_id") == F.lit(run_id))
               .join(read_table(spark, base, "status_ledger").select("entry_seq"), "entry_seq",
                     "left_anti")
               .groupBy(*UNIT).agg(F.count(F.lit(1)).alias("ledger_entries")))
    return (report.join(archived, UNIT, "left").join(entries, UNIT, "left")
            .select(*UNIT, "outcome", "status", "n_rows",
                    F.coalesce("archive_rows", F.lit(0)).cast("long").alias("archive_rows"),
                    F.coalesce("ledger_entries", F.lit(0)).cast("long").alias("ledger_entries")))


def backfill(spark: SparkSession, transport, output_path: str, years: list[int],
             catalog: DataFrame, zones: list[str] | None = None, resume: bool = False,
             run_id: int | None = None, ledger_seed_paths: tuple[str, ...] = (),
             parallelism: int = 8, raise_on_unavailable: bool = True) -> DataFrame:
    """Fetch and ingest every (zone, year) of ``years`` x ``zones`` into ``output_path``.

    ``zones`` defaults to every catalog zone.  Without ``resume`` every unit of
    the grid is first reset to pending; with it, units the ledger marks done are
    skipped and never fetched.  Raw responses are stored once under
    ``<output_path>/responses`` and the archive, ledger and report are derived
    from that copy.  Returns the per-unit report.
    """
    from gridseries.sources.fetch import fetch_generation, store_responses

    ledger = LedgerStore(spark, f"{output_path}/ledger", seed_paths=ledger_seed_paths)
    if zones is None:
        zones = [r["zone"] for r in catalog.select("zone").distinct().collect()]
    if run_id is None:
        last = ledger.read().agg(F.max("run_id").alias("m")).first()["m"]
        run_id = int(last or 0) + 1
    grid = [(i, run_id, z, int(y), resume) for i, (z, y) in
            enumerate(((z, y) for y in dict.fromkeys(years) for z in dict.fromkeys(zones)), 1)]
    requests = (spark.createDataFrame(grid, "request_id long, run_id long, zone string, year int, "
                                            "resume boolean")
                .withColumn("requested_at", F.current_timestamp()))

    bad = request_ops.unsupported_zones(requests, catalog)
    if not bad.isEmpty():
        sample = [r["zone"] for r in bad.limit(10).collect()]
        raise UnsupportedZoneError(f"unsupported zones requested, e.g. {sample!r}")
    if not resume:
        ledger.append(status_ops.reset_entries(requests, ledger.max_seq()), f"reset{run_id}")

    pending = status_ops.pending_units(requests, ledger.read()).select(*UNIT)
    fetched = fetch_generation(pending, transport, parallelism).withColumn(
        "response_id", F.lit(run_id).cast("long") * F.lit(1 << 40) + F.monotonically_increasing_id())
    stored = store_responses(spark, fetched.withColumn("landed_at", F.col("fetched_at")),
                             f"{output_path}/responses/run={run_id}")
    return run_backfill(spark, requests, catalog, stored, ledger, f"{output_path}/archive", run_id,
                        raise_on_unavailable=raise_on_unavailable)
