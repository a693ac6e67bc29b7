"""End-to-end backfill through a made-up transport (no network is involved)."""

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from gridseries.plans import backfill as b
from gridseries.sources import archive as store

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpPlatform:
    """Made up for the test: Z1 has two plants (one unmapped), Z2 has no data, Z3 rejects."""

    def __call__(self, zone, start, end):
        year = start // 100000000
        if zone == "Z2":
            return "EMPTY", None
        if zone == "Z3":
            return "REJECTED", '{"reason": "window"}'
        series = [{"mkt_psrtype": {"psr_type": code, "power_system_resources": {"name": name}},
                   "quantity_measure_unit_name": "MW", "registered_resource": {"mrid": name},
                   "period": [{"start": f"{year}-01-01T00:00Z", "resolution": "PT60M",
                               "point": [{"position": 1, "quantity": 5.0},
                                         {"position": 2, "quantity": 6.0}]}]}
                  for code, name in (("B16", "Sun, Park"), ("A04", "Mixed"))]
        return "OK", json.dumps({"zone": zone, "year": year, "time_series": series})


def _catalog(spark):
    return spark.createDataFrame([("Z1",), ("Z2",), ("Z3",)], "zone string")


def test_backfill_then_resume(spark, scratch):
    report = b.backfill(spark, MadeUpPlatform(), scratch, [2020, 2021, 2020], _catalog(spark),
                        zones=["Z1", "Z2", "Z3"])
    got = {(r.zone, r.year): (r.outcome, r.status, r.n_rows) for r in report.collect()}
    assert got == {("Z1", 2020): ("WRITTEN", 1, 2), ("Z1", 2021): ("WRITTEN", 1, 2),
                   ("Z2", 2020): ("NO_DATA", 1, None), ("Z2", 2021): ("NO_DATA", 1, None),
                   ("Z3", 2020): ("BAD_RESPONSE", 0, None), ("Z3", 2021): ("BAD_RESPONSE", 0, None)}
    rows = sorted((r.zone, r.year, r.row_index, r.production_type, r.plant_name)
                  for r in store.read_units(spark, os.path.join(scratch, "archive")).collect())
    assert rows == [("Z1", y, i, "Solar", "Sun, Park") for y in (2020, 2021) for i in (0, 1)]

    again = b.backfill(spark, MadeUpPlatform(), scratch, [2020, 2021], _catalog(spark),
                       zones=["Z1", "Z2", "Z3"], resume=True)
    got = {(r.zone, r.year): r.outcome for r in again.collect()}
    assert got == {("Z1", 2020): "SKIPPED", ("Z1", 2021): "SKIPPED", ("Z2", 2020): "SKIPPED",
                   ("Z2", 2021): "SKIPPED", ("Z3", 2020): "BAD_RESPONSE", ("Z3", 2021): "BAD_RESPONSE"}
    fetched = spark.read.parquet(os.path.join(scratch, "responses"))
    assert fetched.where("run = 2").select("zone").distinct().collect()[0].zone == "Z3"


def test_unknown_zone_fails_before_fetching(spark, scratch):
    with pytest.raises(b.UnsupportedZoneError):
        b.backfill(spark, MadeUpPlatform(), scratch, [2020], _catalog(spark), zones=["Z1", "z1"])
    assert not os.path.exists(os.path.join(scratch, "responses"))


class FlakyPlatform(MadeUpPlatform):
    """Made up for the test: the platform is down for zone Z1 only."""

    def __call__(self, zone, start, end):
        if zone == "Z1":
            raise ConnectionError("down")
        return super().__call__(zone, start, end)


def test_interrupted_then_resumed_equals_one_clean_run(spark, scratch):
    clean = os.path.join(scratch, "clean")
    b.backfill(spark, MadeUpPlatform(), clean, [2020, 2021], _catalog(spark), zones=["Z1", "Z2"])
    resumed = os.path.join(scratch, "resumed")
    with pytest.raises(b.PlatformUnavailableError):
        b.backfill(spark, FlakyPlatform(), resumed, [2020, 2021], _catalog(spark), zones=["Z1", "Z2"])
    report = b.backfill(spark, MadeUpPlatform(), resumed, [2021, 2020], _catalog(spark),
                        zones=["Z2", "Z1"], resume=True)
    assert {r.outcome for r in report.where("zone = 'Z1'").collect()} == {"WRITTEN"}
    # A task stops requesting after an outage, so some Z2 units may only be fetched now.
    assert {r.outcome for r in report.where("zone = 'Z2'").collect()} <= {"SKIPPED", "NO_DATA"}

    def archived(root):
        return sorted(tuple(r) for r in store.read_units(spark, os.path.join(root, "archive")).collect())

    assert archived(resumed) == archived(clean)


class OnlyUnmappedPlatform:
    """Made up for the test: every plant of Z4 reports under an unmapped code."""

    def __call__(self, zone, start, end):
        year = start // 100000000
        series = [{"mkt_psrtype": {"psr_type": "A04", "power_system_resources": {"name": "Mixed"}},
                   "quantity_measure_unit_name": "MW", "registered_resource": {"mrid": "M"},
                   "period": [{"start": f"{year}-01-01T00:00Z", "resolution": "PT60M",
                               "point": [{"position": 1, "quantity": 5.0}]}]}]
        return "OK", json.dumps({"zone": zone, "year": year, "time_series": series})


def test_written_unit_without_rows_leaves_a_header_only_file(spark, scratch):
    catalog = spark.createDataFrame([("Z4",)], "zone string")
    report = b.backfill(spark, OnlyUnmappedPlatform(), scratch, [2020], catalog, zones=["Z4"])
    assert [(r.outcome, r.n_rows) for r in report.collect()] == [("WRITTEN", 0)]
    files = store.read_archive_files(spark, os.path.join(scratch, "archive")).collect()
    assert [f.csv_text.strip() for f in files] == ["," + ",".join(store.ARCHIVE_FIELDS[1:])]
    assert "zone=Z4" in files[0].file_path and "year=2020" in files[0].file_path
