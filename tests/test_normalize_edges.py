"""Cleaning rules on small made-up record sets, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from gridseries.operators import normalize
from gridseries.operators.rowindex import id_block, number_within_units

SCHEMA = ("record_id long, zone string, year int, psr_type string, resource_name string, "
          "point_quantity double, quantity_measure_unit_name string, timestamp timestamp, "
          "extra string")
T0 = dt.datetime(2020, 1, 1, 12, 0)


def _records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(rid, zone="Z1", year=2020, code="B01", plant="Plant A", q=1.0, unit="MW", ts=T0):
    return (rid, zone, year, code, plant, q, unit, ts, "ignored")


def _clean(spark, rows):
    out = normalize.normalize_generation(_records(spark, rows))
    return sorted((r.zone, r.year, r.row_index, r.production_type) for r in out.collect())


def test_numbering_happens_before_unmapped_rows_are_dropped(spark):
    rows = [_row(10, code="B01"), _row(11, code="A03"), _row(12, code="B16")]
    assert _clean(spark, rows) == [("Z1", 2020, 0, "Biomass"), ("Z1", 2020, 2, "Solar")]


def test_codes_match_exactly(spark):
    rows = [_row(1, code="b01"), _row(2, code="B26"), _row(3, code=None), _row(4, code=" B16"),
            _row(5, code=""), _row(6, code="B00"), _row(7, code="B25")]
    assert _clean(spark, rows) == [("Z1", 2020, 6, "Energy storage")]


def test_unit_missing_a_field_everywhere_is_rejected_whole(spark):
    rows = [_row(1, zone="Z1", unit=None), _row(2, zone="Z1", unit=None),
            _row(3, zone="Z2", unit=None), _row(4, zone="Z2")]
    assert _clean(spark, rows) == [("Z2", 2020, 0, "Biomass"), ("Z2", 2020, 1, "Biomass")]
    check = {(r.zone, r.year): (r.passes, r.missing) for r in
             normalize.check_required_columns(normalize.project_records(_records(spark, rows))).collect()}
    assert check == {("Z1", 2020): (False, ["unit"]), ("Z2", 2020): (True, [])}


def test_odd_values_all_stay(spark):
    late = dt.datetime(2021, 3, 1)
    rows = [_row(1, q=-5.0), _row(2, q=-5.0), _row(3, q=1e9, ts=late), _row(4, plant=None, q=None),
            _row(5, plant='  "Quoted", name\nline ')]
    out = normalize.normalize_generation(_records(spark, rows)).orderBy("row_index").collect()
    assert [r.row_index for r in out] == [0, 1, 2, 3, 4]
    assert out[2].year == 2020 and out[2].timestamp == late
    assert out[3].plant_name is None and out[3].quantity is None
    assert out[4].plant_name == '  "Quoted", name\nline '


def test_row_index_does_not_depend_on_input_split(spark):
    rows = [_row(rid, zone=f"Z{rid % 3}", code="B0" + str(1 + rid % 9)) for rid in range(1, 400)]
    base = _clean(spark, rows)
    shuffled = normalize.normalize_generation(_records(spark, rows).repartition(7, "record_id"))
    assert sorted((r.zone, r.year, r.row_index, r.production_type) for r in shuffled.collect()) == base


def test_blocked_numbering_equals_brute_force_for_a_hot_unit(spark):
    # Small blocks force a hot unit to be numbered across many blocks.
    rows = [(rid, "HOT" if rid % 10 else f"Z{rid % 7}") for rid in range(0, 3000, 3)]
    df = spark.createDataFrame(rows, "record_id long, zone string").withColumn("year", F.lit(2020))
    got = {r.record_id: r.row_index for r in
           number_within_units(df, ["zone", "year"], id_block("record_id", 3), ["record_id"]).collect()}
    expected = {}
    for zone in {z for _, z in rows}:
        for i, rid in enumerate(sorted(r for r, z in rows if z == zone)):
            expected[rid] = i
    assert got == expected
