"""Archive jobs agree with their reference SQL."""

import os

import pytest

from gridseries.plans import archive as a
from oracle import assert_matches_sql

CASES = {
    "reload_archive": (a.reload_archive, a.RELOAD_ARCHIVE_SQL),
    "archive_layout_audit": (a.archive_layout_audit, a.ARCHIVE_LAYOUT_AUDIT_SQL),
    "archive_duplicate_units": (a.archive_duplicate_units, a.ARCHIVE_DUPLICATE_UNITS_SQL),
    "archive_index_gaps": (a.archive_index_gaps, a.ARCHIVE_INDEX_GAPS_SQL),
    "ledger_archive_consistency": (a.ledger_archive_consistency, a.LEDGER_ARCHIVE_CONSISTENCY_SQL),
    "archive_reconcile": (a.archive_reconcile, a.ARCHIVE_RECONCILE_SQL),
    "export_csv": (a.export_csv, a.EXPORT_CSV_SQL),
    "rewrite_archive": (a.rewrite_archive, a.REWRITE_ARCHIVE_SQL),
    "upsert_archive": (a.upsert_archive, a.UPSERT_ARCHIVE_SQL),
    "unit_status_snapshot": (a.unit_status_snapshot, a.UNIT_STATUS_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, base), base, sql, f"{name}@{scale}")
