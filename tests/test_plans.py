"""Plan shape: cleaning stays in the JVM, scans read only needed columns."""

import os

from gridseries.operators import quality
from gridseries.plans import records, responses


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_prunes_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(records.normalize_generation(spark, base))
    assert "Python" not in plan
    assert "resource_mrid" not in plan and "period_resolution" not in plan


def test_audits_push_filters_to_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(records.conflicting_points(spark, base))
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan


def test_classification_needs_no_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(responses.classify_outcomes(spark, base))
    assert "Exchange" not in plan and "Python" not in plan


def test_only_records_whose_hash_repeats_are_compared_in_full(spark):
    # The second and third record have the same hash, as nulls do not change it.
    rows = [(1, "A", None), (2, "x", None), (3, None, "x"), (4, "A", None), (5, None, None)]
    made = spark.createDataFrame(rows, "record_id long, psr_type string, resource_name string").selectExpr(
        "*", "'Z' AS zone", "2020 AS year", "'m' AS resource_mrid", "CAST(NULL AS double) AS point_quantity",
        "'MW' AS quantity_measure_unit_name", "'PT60M' AS period_resolution", "1 AS point_position",
        "TIMESTAMP '2020-01-01' AS timestamp")
    copies = quality.duplicate_records(made)
    assert [tuple(r) for r in copies.collect()] == [("Z", 2020, 1, 2)]
    assert "LeftSemi" in _plan(copies)
