"""Jobs over raw responses agree with their reference SQL."""

import os

import pytest

from gridseries.plans import responses as r
from oracle import assert_matches_sql

CASES = {
    "decode_responses": (r.decode_responses, r.DECODE_RESPONSES_SQL),
    "flatten_series": (r.flatten_series, r.FLATTEN_SERIES_SQL),
    "derive_timestamps": (r.derive_timestamps, r.DERIVE_TIMESTAMPS_SQL),
    "classify_outcomes": (r.classify_outcomes, r.CLASSIFY_OUTCOMES_SQL),
    "normalize_response_bodies": (r.normalize_response_bodies, r.NORMALIZE_RESPONSE_BODIES_SQL),
    "latest_response_per_unit": (r.latest_response_per_unit, r.LATEST_RESPONSE_PER_UNIT_SQL),
    "quarantine_responses": (r.quarantine_responses, r.QUARANTINE_RESPONSES_SQL),
    "body_unit_mismatch": (r.body_unit_mismatch, r.BODY_UNIT_MISMATCH_SQL),
    "series_position_gaps": (r.series_position_gaps, r.SERIES_POSITION_GAPS_SQL),
    "landing_delay_by_day": (r.landing_delay_by_day, r.LANDING_DELAY_BY_DAY_SQL),
    "union_records": (r.union_records, r.UNION_RECORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, base), base, sql, f"{name}@{scale}")
