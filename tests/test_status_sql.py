"""Jobs over requests, the catalog and the ledger agree with their reference SQL."""

import os

import pytest

from gridseries.plans import status as s
from oracle import assert_matches_sql

CASES = {
    "merge_status": (s.merge_status, s.MERGE_STATUS_SQL),
    "load_status": (s.load_status, s.LOAD_STATUS_SQL),
    "pending_units": (s.pending_units, s.PENDING_UNITS_SQL),
    "reset_status": (s.reset_status, s.RESET_STATUS_SQL),
    "attempt_history": (s.attempt_history, s.ATTEMPT_HISTORY_SQL),
    "status_regressions": (s.status_regressions, s.STATUS_REGRESSIONS_SQL),
    "ingest_report": (s.ingest_report, s.INGEST_REPORT_SQL),
    "resume_backfill": (s.resume_backfill, s.RESUME_BACKFILL_SQL),
    "zone_year_coverage": (s.zone_year_coverage, s.ZONE_YEAR_COVERAGE_SQL),
    "unit_grid": (s.unit_grid, s.UNIT_GRID_SQL),
    "unsupported_zones": (s.unsupported_zones, s.UNSUPPORTED_ZONES_SQL),
    "period_bounds": (s.period_bounds, s.PERIOD_BOUNDS_SQL),
    "rejected_runs": (s.rejected_runs, s.REJECTED_RUNS_SQL),
    "run_summary": (s.run_summary, s.RUN_SUMMARY_SQL),
    "requested_never_fetched": (s.requested_never_fetched, s.REQUESTED_NEVER_FETCHED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, base), base, sql, f"{name}@{scale}")
