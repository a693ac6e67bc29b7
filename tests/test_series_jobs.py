"""Hourly series, forecast scores, reading history and plant links against SQL and by hand."""

import datetime as dt
import os

import pytest

from gridseries.operators import forecasting, history
from gridseries.plans import series as s
from oracle import assert_matches_sql

CASES = {
    "hourly_generation_panel": (s.hourly_generation_panel, s.HOURLY_GENERATION_PANEL_SQL),
    "baseline_forecast_scores": (s.baseline_forecast_scores, s.BASELINE_FORECAST_SCORES_SQL),
    "generation_history": (s.generation_history, s.GENERATION_HISTORY_SQL),
    "unified_plant_history": (s.unified_plant_history, s.UNIFIED_PLANT_HISTORY_SQL),
    "link_archived_plants": (s.link_archived_plants, s.LINK_ARCHIVED_PLANTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, base), base, sql, f"{name}@{scale}")


def test_hours_are_weighted_by_the_time_covered(spark):
    at = dt.datetime(2024, 1, 1, 10, 45)
    # Made up for the test: an hour from 10:45, a repeat that replaces it, and a quarter at 11:45.
    points = [("Z", "M", "Solar", 9.0, at, "PT60M", 1), ("Z", "M", "Solar", 4.0, at, "PT60M", 2),
              ("Z", "M", "Solar", 8.0, dt.datetime(2024, 1, 1, 11, 45), "PT15M", 3),
              ("Z", "M", "Solar", 1.0, at, "PT7M", 4), ("Z", "M", "Solar", None, at, "PT15M", 5)]
    schema = "zone string, mrid string, production_type string, quantity double, timestamp timestamp, resolution string, record_id long"
    got = {r.hour.hour: (r.mean_mw, r.minutes) for r in
           forecasting.hourly_panel(spark.createDataFrame(points, schema)).collect()}
    assert got == {10: (4.0, 15.0), 11: (5.0, 60.0)}


def test_best_source_gives_the_value(spark):
    at = dt.datetime(2024, 1, 1)
    schema = "zone string, mrid string, timestamp timestamp, year int, row_index long, production_type string, quantity double, unit string"
    # Made up for the test: a reading in both sources, filed twice in the better one, and readings that do not count.
    fresh = [("Z", "M", at, 2023, 9, "Solar", 1.0, "MW"), ("Z", "M", at, 2024, 0, "Solar", 2.0, None),
             ("Z", None, at, 2024, 1, "Solar", 2.0, "MW"), ("Z", "N", at, 2024, 2, "Solar", None, "MW")]
    old = [("Z", "M", at, 2024, 5, "Other", 3.0, "MW"), ("Z", "N", at, 2024, 6, "Other", 4.0, "MW")]
    merged = history.merge_histories({"fresh": spark.createDataFrame(fresh, schema), "old": spark.createDataFrame(old, schema)})
    got = {r.mrid: (r.production_type, r.quantity, r.unit, r.source, r.sources, r.conflict) for r in merged.collect()}
    assert got == {"M": ("Solar", 2.0, None, "fresh", ["fresh", "old"], True), "N": ("Other", 4.0, "MW", "old", ["old"], False)}
