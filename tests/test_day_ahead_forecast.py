"""Forecasts a day ahead: accuracy, and that later readings never change them."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gridseries.operators.forecasting import day_ahead_forecast
from gridseries.plans import series

SCHEMA = "zone string, mrid string, production_type string, hour timestamp, mean_mw double, minutes double"
START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_better_than_repeating_yesterday(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rows = series.day_ahead_forecast(spark, base).checkpoint()
    panel = series.hourly_generation_panel(spark, base).where("minutes >= 60")
    assert rows.count() == panel.where("hour >= '2024-01-01'").count()
    assert rows.where("forecast_mw is null or isnan(forecast_mw) or abs(forecast_mw) > 100000").count() == 0
    earlier = panel.select("zone", "mrid", "production_type", (F.col("hour") + F.expr("interval 24 hours")).alias("hour"),
                           F.col("mean_mw").alias("earlier"))
    scored = rows.join(earlier, ["zone", "mrid", "production_type", "hour"]).where(
        "mean_mw between 0 and 100000 and earlier between 0 and 100000")
    ours, floor = scored.selectExpr("avg(abs(forecast_mw - mean_mw))", "avg(abs(earlier - mean_mw))").first()
    assert ours <= 0.88 * floor


def test_later_readings_change_no_forecast(spark):
    rng = random.Random(4)
    # Made up for the test: plants with gaps, a huge and a negative reading, and one that starts late.
    rows = [("Z", f"P{p}", "Solar" if p % 2 else "Other", START + dt.timedelta(hours=h),
             {50: 1e9, 51: -5.0}.get(h, rng.uniform(0, 100) + 50 * p), 60.0)
            for p in range(5) for h in range(200) if rng.random() < 0.9 and (p < 4 or h > 120)]
    cut = START + dt.timedelta(hours=130)
    changed = [r if r[3] < cut else (*r[:4], r[4] * 7 + 1, r[5]) for r in rows if r[3] < cut or rng.random() < 0.7]

    def forecasts(table):
        got = day_ahead_forecast(spark.createDataFrame(table, SCHEMA), START).collect()
        assert len(got) == len(table)
        return {(r.mrid, r.hour): r.forecast_mw for r in got}

    before, after = forecasts(rows), forecasts(changed)
    early = [key for key in after if key[1] < cut + dt.timedelta(hours=24)]
    assert len(early) > 500 and all(before[key] == after[key] for key in early)
    assert any(before[key] != after[key] for key in after)
    assert max(before.values()) < 400
    # A plant without a past takes the level of its type.
    first = min(key for key in before if key[0] == "P4")
    assert 50 < before[first] < 200
