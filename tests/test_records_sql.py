"""Jobs over flat generation records agree with their reference SQL."""

import pytest

from gridseries.plans import records as r
from oracle import assert_matches_sql

CASES = {
    "normalize_generation": (r.normalize_generation, r.NORMALIZE_GENERATION_SQL),
    "project_records": (r.project_records, r.PROJECT_RECORDS_SQL),
    "check_required_columns": (r.check_required_columns, r.CHECK_REQUIRED_COLUMNS_SQL),
    "add_row_index": (r.add_row_index, r.ADD_ROW_INDEX_SQL),
    "decode_production_type": (r.decode_production_type, r.DECODE_PRODUCTION_TYPE_SQL),
    "drop_unmapped": (r.drop_unmapped, r.DROP_UNMAPPED_SQL),
    "unit_row_counts": (r.unit_row_counts, r.UNIT_ROW_COUNTS_SQL),
    "dedupe_generation": (r.dedupe_generation, r.DEDUPE_GENERATION_SQL),
    "null_field_profile": (r.null_field_profile, r.NULL_FIELD_PROFILE_SQL),
    "unit_of_measure_audit": (r.unit_of_measure_audit, r.UNIT_OF_MEASURE_AUDIT_SQL),
    "resolution_mix": (r.resolution_mix, r.RESOLUTION_MIX_SQL),
    "unit_time_span": (r.unit_time_span, r.UNIT_TIME_SPAN_SQL),
    "out_of_year_records": (r.out_of_year_records, r.OUT_OF_YEAR_RECORDS_SQL),
    "duplicate_records": (r.duplicate_records, r.DUPLICATE_RECORDS_SQL),
    "conflicting_points": (r.conflicting_points, r.CONFLICTING_POINTS_SQL),
    "suspect_quantities": (r.suspect_quantities, r.SUSPECT_QUANTITIES_SQL),
    "plant_name_variants": (r.plant_name_variants, r.PLANT_NAME_VARIANTS_SQL),
    "plant_type_conflicts": (r.plant_type_conflicts, r.PLANT_TYPE_CONFLICTS_SQL),
    "plant_registry": (r.plant_registry, r.PLANT_REGISTRY_SQL),
    "unmapped_code_report": (r.unmapped_code_report, r.UNMAPPED_CODE_REPORT_SQL),
    "zone_activity_violations": (r.zone_activity_violations, r.ZONE_ACTIVITY_VIOLATIONS_SQL),
    "energy_by_type_year": (r.energy_by_type_year, r.ENERGY_BY_TYPE_YEAR_SQL),
    "generation_mix_share": (r.generation_mix_share, r.GENERATION_MIX_SHARE_SQL),
    "top_plants_by_energy": (r.top_plants_by_energy, r.TOP_PLANTS_BY_ENERGY_SQL),
    "daily_peak_by_zone": (r.daily_peak_by_zone, r.DAILY_PEAK_BY_ZONE_SQL),
    "generation_with_zone_info": (r.generation_with_zone_info, r.GENERATION_WITH_ZONE_INFO_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    import os
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, base), base, sql, f"{name}@{scale}")
