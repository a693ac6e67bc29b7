"""Jobs beyond the cleaning: capacity estimates, series completeness and gaps, hourly profiles."""

import os

from gridseries.plans import records
from oracle import assert_matches_sql, duck_rows


def test_series_completeness_matches_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        base = os.path.join(data_root, scale)
        assert_matches_sql(records.series_completeness(spark, base), base,
                           records.SERIES_COMPLETENESS_SQL, scale)


def test_hourly_output_profile_matches_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        base = os.path.join(data_root, scale)
        assert_matches_sql(records.hourly_output_profile(spark, base), base,
                           records.HOURLY_OUTPUT_PROFILE_SQL, scale)


def test_series_gap_ranges_match_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        base = os.path.join(data_root, scale)
        assert_matches_sql(records.series_gap_ranges(spark, base), base,
                           records.SERIES_GAP_RANGES_SQL, scale)


def test_capacity_is_a_high_rank_of_each_plants_output(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {(r.zone, r.mrid, r.year): r for r in records.plant_capacity_estimate(spark, base).collect()}
    exact = duck_rows(base, f"""
        WITH {records.GENERATION_CTE_SQL}
        SELECT zone, resource_mrid, year, list_sort(list(quantity)), max(quantity)
        FROM generation WHERE quantity IS NOT NULL GROUP BY 1, 2, 3""")
    assert len(got) == len(exact)
    for zone, mrid, year, qs, peak in exact:
        row = got[(zone, mrid, year)]
        n = len(qs)
        assert row.n_points == n and row.peak_mw == peak
        lo = sum(1 for x in qs if x < row.capacity_mw)
        hi = sum(1 for x in qs if x <= row.capacity_mw)
        assert lo - 0.01 * n - 1 <= 0.99 * n <= hi + 0.01 * n + 1
