"""Archive writes and reads on made-up rows with awkward text."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridseries.operators import archive as archive_ops
from gridseries.sources import archive as store

SCHEMA = ("zone string, year int, row_index long, production_type string, plant_name string, "
          "quantity double, unit string, timestamp timestamp")
T = dt.datetime(2020, 5, 1, 13, 0, 0)
# Made up for the test: plant names with commas, quotes, line breaks, edge spaces, non-ASCII.
ROWS = [
    ("10YAB-CDEF-----7", 2020, 0, "Solar", 'Plant "A", Unit 1', 1.5, "MW", T),
    ("10YAB-CDEF-----7", 2020, 2, "Biomass", "  padded  ", 12345678.9, "MW", T),
    ("10YAB-CDEF-----7", 2020, 3, "Nuclear", "two\nlines", None, None, None),
    ("007", 2021, 0, "Wind Onshore", "Łädun ø", -3.0, "mw", T),
    ("007", 2021, 1, "Wind Onshore", None, 100.0, "", T),
]


def _rows(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def _read(spark, path):
    return sorted(tuple(r) for r in store.read_units(spark, path).collect())


def test_round_trip_is_exact(spark, scratch):
    path = os.path.join(scratch, "archive")
    store.write_units(_rows(spark), path)
    got = _read(spark, path)
    assert got == sorted(ROWS)


def test_rewrite_replaces_only_written_units_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "archive")
    store.write_units(_rows(spark), path)
    fresh = [("007", 2021, 5, "Solar", "new", 1.0, "MW", T)]
    empty = spark.createDataFrame([("10YAB-CDEF-----7", 2020)], "zone string, year int")
    for _ in range(2):
        store.write_units(_rows(spark, fresh), path, empty_units=empty)
    assert _read(spark, path) == sorted(fresh)
    files = store.read_archive_files(spark, path)
    audit = {(r.zone, r.year): r.n_rows for r in archive_ops.archive_layout_audit(files).collect()}
    assert audit == {("007", 2021): 1, ("10YAB-CDEF-----7", 2020): 0}


def test_both_layouts_parse(spark):
    text = ',production_type,plant_name,quantity,unit,timestamp\n0,Solar,"a, ""b""\nc",100,MW,2020-01-01 00:00:00\n4,Solar,,100.0,,\n'
    files = spark.createDataFrame(
        [("exports/1/10YAB-CDEF-----7/2020.csv", text),
         ("exports/2/zone=007/year=2021/part-00000-2.csv", text),
         ("exports/3/odd/place.txt", text),
         ("exports/4/10YAB-CDEF-----7/2019.csv", ",production_type,plant_name,quantity,unit,timestamp\n")],
        "file_path string, csv_text string")
    audit = {r.file_path: (r.layout, r.zone, r.year, r.n_rows, r.header_only)
             for r in archive_ops.archive_layout_audit(files).collect()}
    assert audit == {
        "exports/1/10YAB-CDEF-----7/2020.csv": ("legacy", "10YAB-CDEF-----7", 2020, 2, False),
        "exports/2/zone=007/year=2021/part-00000-2.csv": ("partitioned", "007", 2021, 2, False),
        "exports/3/odd/place.txt": ("unknown", None, None, 2, False),
        "exports/4/10YAB-CDEF-----7/2019.csv": ("legacy", "10YAB-CDEF-----7", 2019, 0, True)}
    rows = store.parse_archive_files(files).where(F.col("zone") == "007").orderBy("row_index").collect()
    assert [(r.row_index, r.plant_name, r.quantity, r.unit) for r in rows] == [
        (0, 'a, "b"\nc', 100.0, "MW"), (4, None, 100.0, None)]
    gaps = [(r.file_path, r.gap_start, r.gap_len) for r in archive_ops.archive_index_gaps(files).collect()]
    assert ("exports/2/zone=007/year=2021/part-00000-2.csv", 1, 3) in gaps


def test_export_overwrites_and_keeps_values(spark, scratch):
    target = os.path.join(scratch, "a", "b", "zones")
    df = spark.createDataFrame([(" x,y ", 'q"', None), ("ü", "", 3)], "a string, b string, c int")
    store.write_csv(df.limit(1), target)
    store.write_csv(df, target)
    got = sorted(tuple(r) for r in store.read_csv(spark, target, "a string, b string, c int").collect())
    assert got == sorted([(" x,y ", 'q"', None), ("ü", "", 3)])


def test_csv_keeps_fractions_of_seconds(spark, scratch):
    times = [dt.datetime(2024, 1, 1, 0, 0, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 5), dt.datetime(2024, 1, 1), None]
    rows = spark.createDataFrame(list(enumerate(times)), "i int, at timestamp")
    store.write_csv(rows, f"{scratch}/t")
    back = store.read_csv(spark, f"{scratch}/t", "i int, at timestamp")
    assert sorted(back.collect()) == sorted(rows.collect())


def test_export_quotes_text_with_edge_spaces_and_tells_null_from_empty(spark, scratch):
    df = spark.createDataFrame([(" edge", None, 1), ("end ", "", 2), ('say "a"', "plain", 3)], "a string, b string, n int")
    store.write_csv(df.coalesce(1), f"{scratch}/q", index_column="n")
    text = spark.read.text(f"{scratch}/q", wholetext=True).first()[0]
    assert text == ',a,b\n1," edge",\n2,"end ",""\n3,"say ""a""",plain\n'
    store.write_csv(df.limit(0), f"{scratch}/none")
    assert [r[0] for r in spark.read.text(f"{scratch}/none").collect()] == ["a,b,n"]
    assert store.read_csv(spark, f"{scratch}/none", "a string, b string, n int").count() == 0


def test_archive_files_follow_rows_and_units(spark, scratch):
    rows = spark.range(0, 1000, 1, 16).select(
        F.when(F.col("id") % 4 == 0, "A").otherwise("B").alias("zone"), F.lit(2020).alias("year"),
        F.floor(F.col("id") / 2).alias("row_index"), F.lit("Solar").alias("production_type"),
        F.lit("P").alias("plant_name"), F.lit(1.0).alias("quantity"), F.lit("MW").alias("unit"),
        F.lit(T).alias("timestamp"))
    store.write_units(rows, f"{scratch}/files", rows_per_file=250)
    files = store.read_archive_files(spark, f"{scratch}/files").count()
    assert files <= 1000 / 250 + 2
    assert store.read_units(spark, f"{scratch}/files").count() == 1000
