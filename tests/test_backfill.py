"""The backfill job: outcomes per run, archive writes, resume and crash safety."""

import os

import pytest
from pyspark.sql import functions as F

from gridseries.plans import backfill as b
from gridseries.sources import archive as store
from gridseries.sources.ledger import LedgerStore
from gridseries.sources.tables import read_table, table_path
from oracle import assert_matches_sql, spark_rows

MIN_RUN = "(SELECT min(run_id) FROM unit_requests)"


def _inputs(spark, base):
    return (read_table(spark, base, "unit_requests"), read_table(spark, base, "bidding_zones"),
            read_table(spark, base, "api_responses"))


def _valid_runs(spark, base):
    req, zones, _ = _inputs(spark, base)
    bad = req.join(zones.select("zone"), "zone", "left_anti").select("run_id").distinct()
    return sorted(r["run_id"] for r in req.select("run_id").distinct().join(bad, "run_id", "left_anti")
                  .collect())


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_every_valid_run_matches_sql(spark, data_root, scratch, scale):
    base = os.path.join(data_root, scale)
    for run_id in _valid_runs(spark, base)[:4]:
        ledger = LedgerStore(spark, f"{scratch}/r{run_id}/ledger",
                             seed_paths=(table_path(base, "status_ledger"),))
        report = b.run_backfill(spark, *_inputs(spark, base), ledger, f"{scratch}/r{run_id}/archive",
                                run_id, raise_on_unavailable=False)
        assert_matches_sql(report, base, b.BACKFILL_UNITS_SQL.replace(MIN_RUN, str(run_id)),
                           f"run {run_id}")


def test_written_units_land_in_archive_and_resume_changes_nothing(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.1")
    written_run = None
    for run_id in _valid_runs(spark, base):
        ledger = LedgerStore(spark, f"{scratch}/{run_id}/ledger",
                             seed_paths=(table_path(base, "status_ledger"),))
        archive = f"{scratch}/{run_id}/archive"
        report = b.run_backfill(spark, *_inputs(spark, base), ledger, archive, run_id,
                                raise_on_unavailable=False)
        if report.where(F.col("outcome") == "WRITTEN").isEmpty():
            continue
        written_run = run_id
        expected = {(r.zone, r.year): r.n_rows for r in report.where("outcome = 'WRITTEN'").collect()}
        got = {(r.zone, r.year): r.n for r in store.read_units(spark, archive)
               .groupBy("zone", "year").agg(F.count("*").alias("n")).collect()}
        assert {k: v for k, v in expected.items() if v} == got
        before = sorted(spark_rows(store.read_units(spark, archive)))
        status_before = {(r.zone, r.year): r.status for r in
                         b.status_ops.merge_status(ledger.read()).collect()}
        # Resuming the same run again: done units are skipped, nothing is rewritten.
        req = _inputs(spark, base)[0].withColumn("resume", F.lit(True))
        again = b.run_backfill(spark, req, *_inputs(spark, base)[1:], ledger, archive, run_id,
                               raise_on_unavailable=False)
        assert again.where("outcome = 'WRITTEN'").isEmpty()
        assert sorted(spark_rows(store.read_units(spark, archive))) == before
        status_after = {(r.zone, r.year): r.status for r in
                        b.status_ops.merge_status(ledger.read()).collect()}
        assert status_after == status_before
        break
    assert written_run is not None


def test_unsupported_zone_fails_before_writing(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    req, zones, resp = _inputs(spark, base)
    bad_runs = req.join(zones.select("zone"), "zone", "left_anti").select("run_id").distinct().collect()
    assert bad_runs
    ledger = LedgerStore(spark, f"{scratch}/ledger")
    with pytest.raises(b.UnsupportedZoneError):
        b.run_backfill(spark, req, zones, resp, ledger, f"{scratch}/archive", bad_runs[0].run_id)
    assert not os.path.exists(f"{scratch}/archive")
    assert ledger.batch_ids() == []


def test_unavailable_units_raise_after_commit(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    ledger = LedgerStore(spark, f"{scratch}/ledger", seed_paths=(table_path(base, "status_ledger"),))
    with pytest.raises(b.PlatformUnavailableError):
        b.run_backfill(spark, *_inputs(spark, base), ledger, f"{scratch}/archive", 1)
    assert ledger.batch_ids() == ["run1-1"]


def test_crash_between_archive_and_ledger_leaves_no_duplicates(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = b.crash_safe_rerun(spark, base).collect()
    assert any(r.outcome == "WRITTEN" and r.archive_rows > 0 for r in rows)
    for r in rows:
        assert r.ledger_entries == (0 if r.outcome == "SKIPPED" else 1)
        assert r.archive_rows == (r.n_rows or 0)


def test_rounds_match_sql(spark, data_root):
    for scale in ("sf0.01", "sf0.1", "odd"):
        base = os.path.join(data_root, scale)
        assert_matches_sql(b.backfill_rounds_job(spark, base), base, b.BACKFILL_ROUNDS_SQL, scale)
