"""Jobs over backfill requests, the zone catalog and the status ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators import ledger as status_ops
from gridseries.operators import requests as request_ops
from gridseries.session import new_run_dir
from gridseries.sources.ledger import LedgerStore
from gridseries.sources.tables import read_table, table_path


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def default_run_id(spark: SparkSession, base: str) -> int:
    """The run a run-scoped job reports on when none is given: the first run."""
    return int(_t(spark, base, "unit_requests").agg(F.min("run_id")).first()[0])


# Latest ledger entry per unit, in SQL.
CURRENT_STATUS_CTE_SQL = """
current_status AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY entry_seq DESC) AS rk
    FROM status_ledger) WHERE rk = 1)
"""


def merge_status(spark: SparkSession, base: str) -> DataFrame:
    """The ledger folded into current status per unit, written as a table and read back."""
    current = status_ops.merge_status(_t(spark, base, "status_ledger"))
    path = new_run_dir(spark, "status") + "/current_status"
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


MERGE_STATUS_SQL = f"""
WITH {CURRENT_STATUS_CTE_SQL}
SELECT zone, year, entry_seq, run_id, outcome, status, n_rows, logged_at FROM current_status
"""


def load_status(spark: SparkSession, base: str) -> DataFrame:
    """Starting status of every run's units (saved when resuming, else 0)."""
    return status_ops.load_status(_t(spark, base, "unit_requests"), _t(spark, base, "status_ledger"))


LOAD_STATUS_SQL = f"""
WITH {CURRENT_STATUS_CTE_SQL},
u AS (SELECT run_id, zone, year, bool_or(resume) AS resume FROM unit_requests
      GROUP BY run_id, zone, year)
SELECT u.run_id, u.zone, u.year,
       CAST(CASE WHEN u.resume AND c.status IS NOT NULL THEN c.status ELSE 0 END AS INTEGER) AS status,
       u.resume AND c.status IS NOT NULL AS from_ledger
FROM u LEFT JOIN current_status c ON c.zone = u.zone AND c.year = u.year
"""


def pending_units(spark: SparkSession, base: str) -> DataFrame:
    """Units of each run that still have to be fetched."""
    return status_ops.pending_units(_t(spark, base, "unit_requests"), _t(spark, base, "status_ledger"))


PENDING_UNITS_SQL = f"""
WITH {CURRENT_STATUS_CTE_SQL},
u AS (SELECT run_id, zone, year, bool_or(resume) AS resume FROM unit_requests
      GROUP BY run_id, zone, year)
SELECT u.run_id, u.zone, u.year
FROM u LEFT JOIN current_status c ON c.zone = u.zone AND c.year = u.year
WHERE NOT (u.resume AND coalesce(c.status, 0) = 1)
"""


def reset_status(spark: SparkSession, base: str) -> DataFrame:
    """Append a PENDING entry for every unit of every non-resuming run; return the entries."""
    store = LedgerStore(spark, new_run_dir(spark, "ledger") + "/ledger",
                        seed_paths=(table_path(base, "status_ledger"),))
    entries = status_ops.reset_entries(_t(spark, base, "unit_requests"), store.max_seq())
    store.append(entries, "reset")
    appended = spark.read.parquet(f"{store.path}/batch=reset")
    return appended.select("run_id", "zone", "year", "outcome", "status", "n_rows", "entry_seq")


RESET_STATUS_SQL = """
WITH u AS (SELECT DISTINCT run_id, zone, year FROM unit_requests WHERE NOT resume)
SELECT run_id, zone, year, 'PENDING' AS outcome, CAST(0 AS INTEGER) AS status,
       CAST(NULL AS BIGINT) AS n_rows,
       (SELECT coalesce(max(entry_seq), 0) FROM status_ledger)
         + row_number() OVER (ORDER BY run_id, zone, year) AS entry_seq
FROM u
"""


def attempt_history(spark: SparkSession, base: str) -> DataFrame:
    """Per unit: ledger entries by outcome, current status and first time done."""
    return status_ops.attempt_history(_t(spark, base, "status_ledger"))


ATTEMPT_HISTORY_SQL = """
SELECT zone, year,
       count(*) FILTER (WHERE outcome = 'WRITTEN') AS n_written,
       count(*) FILTER (WHERE outcome = 'NO_DATA') AS n_no_data,
       count(*) FILTER (WHERE outcome = 'BAD_RESPONSE') AS n_bad,
       count(*) FILTER (WHERE outcome = 'MISSING_COLUMNS') AS n_missing,
       count(*) FILTER (WHERE outcome = 'UNAVAILABLE') AS n_unavailable,
       count(*) FILTER (WHERE outcome = 'PENDING') AS n_pending,
       CAST(arg_max(status, entry_seq) AS INTEGER) AS current_status,
       min(logged_at) FILTER (WHERE status = 1) AS first_done_at
FROM status_ledger GROUP BY zone, year
"""


def status_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Units set back from done to not done, one row per such entry."""
    return status_ops.status_regressions(_t(spark, base, "status_ledger"))


STATUS_REGRESSIONS_SQL = """
WITH l AS (
  SELECT *, lag(status) OVER (PARTITION BY zone, year ORDER BY entry_seq) AS prev_status,
         lag(outcome) OVER (PARTITION BY zone, year ORDER BY entry_seq) AS prev_outcome
  FROM status_ledger)
SELECT entry_seq, zone, year, run_id, outcome, prev_outcome FROM l
WHERE status = 0 AND prev_status = 1
"""


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run and outcome: units, entries and rows written."""
    return status_ops.ingest_report(_t(spark, base, "status_ledger"))


INGEST_REPORT_SQL = """
SELECT run_id, outcome, count(DISTINCT (zone, year)) AS units, count(*) AS entries,
       coalesce(sum(n_rows), 0) AS rows_written
FROM status_ledger GROUP BY run_id, outcome
"""


def resume_backfill(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Units a resumed run must fetch again (the first run unless ``run_id`` is given)."""
    run_id = default_run_id(spark, base) if run_id is None else run_id
    return status_ops.resume_backfill(_t(spark, base, "unit_requests"),
                                      _t(spark, base, "status_ledger"), run_id)


RESUME_BACKFILL_SQL = """
WITH r AS (SELECT zone, year, bool_or(resume) AS resume FROM unit_requests
           WHERE run_id = (SELECT min(run_id) FROM unit_requests) GROUP BY zone, year),
h AS (SELECT zone, year, arg_max(status, entry_seq) AS status, arg_max(outcome, entry_seq) AS outcome,
             count(*) FILTER (WHERE outcome <> 'PENDING') AS attempts
      FROM status_ledger GROUP BY zone, year)
SELECT r.zone, r.year, h.outcome AS last_outcome, coalesce(h.attempts, 0) AS attempts
FROM r LEFT JOIN h ON h.zone = r.zone AND h.year = r.year
WHERE NOT (r.resume AND coalesce(h.status, 0) = 1)
"""


def zone_year_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog zone: publication years done, pending or never attempted."""
    return status_ops.zone_year_coverage(_t(spark, base, "bidding_zones"),
                                         _t(spark, base, "status_ledger"))


ZONE_YEAR_COVERAGE_SQL = f"""
WITH {CURRENT_STATUS_CTE_SQL},
grid AS (
  SELECT z.zone, g.year FROM bidding_zones z
  LEFT JOIN LATERAL (SELECT unnest(range(z.first_year, least(coalesce(z.last_year, 2025), 2025) + 1))
                     AS year) g ON true)
SELECT g.zone, count(g.year) AS n_years,
       count(*) FILTER (WHERE g.year IS NOT NULL AND c.status = 1) AS n_done,
       count(*) FILTER (WHERE g.year IS NOT NULL AND c.status = 0) AS n_pending,
       count(*) FILTER (WHERE g.year IS NOT NULL AND c.status IS NULL) AS n_never
FROM grid g LEFT JOIN current_status c ON c.zone = g.zone AND c.year = g.year
GROUP BY g.zone
"""


def unit_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct (zone, year) pair each run asks for."""
    return request_ops.unit_grid(_t(spark, base, "unit_requests"))


UNIT_GRID_SQL = """
SELECT z.run_id, z.zone, y.year
FROM (SELECT DISTINCT run_id, zone FROM unit_requests) z
JOIN (SELECT DISTINCT run_id, year FROM unit_requests) y ON y.run_id = z.run_id
"""


def unsupported_zones(spark: SparkSession, base: str) -> DataFrame:
    """Requested zones missing from the catalog, per run."""
    return request_ops.unsupported_zones(_t(spark, base, "unit_requests"),
                                         _t(spark, base, "bidding_zones"))


UNSUPPORTED_ZONES_SQL = """
SELECT run_id, zone, count(*) AS n_requests FROM unit_requests
WHERE zone NOT IN (SELECT zone FROM bidding_zones)
GROUP BY run_id, zone
"""


def period_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Request bounds of every distinct requested year."""
    return request_ops.period_bounds(_t(spark, base, "unit_requests"))


PERIOD_BOUNDS_SQL = """
SELECT DISTINCT year, CAST(year AS BIGINT) * 100000000 + 1010000 AS period_start,
       CAST(year AS BIGINT) * 100000000 + 12312359 AS period_end
FROM unit_requests
"""


def rejected_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs that fail validation (with their unsupported zones) and runs that pass."""
    return request_ops.rejected_runs(_t(spark, base, "unit_requests"),
                                     _t(spark, base, "bidding_zones"))


REJECTED_RUNS_SQL = """
WITH f AS (SELECT r.*, r.zone IN (SELECT zone FROM bidding_zones) AS ok FROM unit_requests r)
SELECT run_id, bool_and(ok) AS valid,
       coalesce(list_sort(list(DISTINCT zone) FILTER (WHERE NOT ok)), []) AS bad_zones,
       count(DISTINCT (zone, year)) AS n_units
FROM f GROUP BY run_id
"""


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: size, repeated requests, odd years and catalog validity."""
    return request_ops.run_summary(_t(spark, base, "unit_requests"), _t(spark, base, "bidding_zones"))


RUN_SUMMARY_SQL = f"""
WITH f AS (SELECT r.*, r.zone IN (SELECT zone FROM bidding_zones) AS ok FROM unit_requests r)
SELECT run_id, bool_or(resume) AS resume, min(requested_at) AS requested_at, count(*) AS n_rows,
       count(DISTINCT (zone, year)) AS n_units, count(*) - count(DISTINCT (zone, year)) AS n_repeats,
       count(DISTINCT year) AS n_years, count(DISTINCT zone) AS n_zones,
       count(DISTINCT year) FILTER (WHERE year < {request_ops.FIRST_YEAR} OR year > {request_ops.LAST_YEAR})
         AS odd_years,
       bool_and(ok) AS valid
FROM f GROUP BY run_id
"""


def requested_never_fetched(spark: SparkSession, base: str) -> DataFrame:
    """Valid requested units that were never fetched."""
    return request_ops.requested_never_fetched(_t(spark, base, "unit_requests"),
                                               _t(spark, base, "bidding_zones"),
                                               _t(spark, base, "api_responses"))


REQUESTED_NEVER_FETCHED_SQL = """
SELECT zone, year, min(requested_at) AS first_requested, count(DISTINCT run_id) AS n_runs
FROM unit_requests
WHERE zone IN (SELECT zone FROM bidding_zones)
  AND (zone, year) NOT IN (SELECT (zone, year) FROM api_responses)
GROUP BY zone, year
"""


def suggest_zones(spark: SparkSession, base: str) -> DataFrame:
    """The catalog zones probably meant by each unsupported zone text."""
    return request_ops.suggest_zones(_t(spark, base, "unit_requests"), _t(spark, base, "bidding_zones"))


SUGGEST_ZONES_SQL = """
WITH asked AS (
  SELECT zone, count(DISTINCT run_id) AS n_runs FROM unit_requests
  WHERE zone NOT IN (SELECT zone FROM bidding_zones) GROUP BY zone),
met AS (
  SELECT a.zone, a.n_runs, z.zone AS known, levenshtein(lower(trim(a.zone)), lower(trim(z.zone))) AS d
  FROM asked a CROSS JOIN (SELECT DISTINCT zone FROM bidding_zones) z),
best AS (SELECT zone, min(d) AS d FROM met GROUP BY zone HAVING min(d) <= 3)
SELECT a.zone, coalesce(list_sort((SELECT list(m.known) FROM met m WHERE m.zone = a.zone AND m.d = b.d)), []) AS suggestions,
       CAST(b.d AS INTEGER) AS distance, a.n_runs
FROM asked a LEFT JOIN best b ON b.zone = a.zone
"""
