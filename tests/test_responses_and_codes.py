"""Raw response files, dated codes, outages and zone suggestions on rows made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gridseries.operators import documents
from gridseries.operators.normalize import normalize_generation, normalize_with_dated_codes
from gridseries.operators.outages import outage_episodes
from gridseries.operators.requests import suggest_zones
from gridseries.sources.response_files import read_response_files, response_path
from gridseries.streaming import ingest

T0 = dt.datetime(2024, 1, 1)
RESPONSES = "response_id long, zone string, year int, fetch_state string, body string, fetched_at timestamp"
BODY = ('{"zone": "other", "time_series": [{"mkt_psrtype": {"psr_type": "B01", "power_system_resources": {"name": "P"}},\n'
        '"quantity_measure_unit_name": "MW", "period": [{"start": "2020-01-01T00:00Z", "resolution": "PT60M", '
        '"point": [{"position": 1, "quantity": %d}]}]}]}\r\n')
ZONES = ["A b/c", "0012", "é~%2A*+", "..", " ", "x=1", "10YAB-CDEF-----7"]


def at(micros):
    return T0 + dt.timedelta(microseconds=micros)


def test_response_files_at_once_and_as_a_stream(spark, scratch):
    rows = [(10 * i + k, zone, 2020 - i, "OK", BODY % (10 * i + k), at(7 * k)) for i, zone in enumerate(ZONES) for k in (2, 1, 3)]
    rows += [(900, ZONES[0], 2020, "OK", "", at(50)), (901, ZONES[1], 2019, "OK", "<html>", at(50)),
             (902, ZONES[2], 2018, "OK", (BODY % 1)[:90], at(50)), (903, ZONES[3], 2017, "OK", "", at(1))]
    frame = spark.createDataFrame(rows, RESPONSES)
    paths = {r[0]: r[1] for r in frame.select("response_id", response_path()).collect()}

    def land(some):
        for row in some:
            path = os.path.join(scratch, "files", paths[row[0]])
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as out:
                out.write(row[4].encode())

    def streamed():
        ingest.ingest_response_files(spark, f"{scratch}/files", f"{scratch}/out", f"{scratch}/checkpoint",
                                     files_per_batch=4).awaitTermination()
        return ingest.ingested_generation(spark, f"{scratch}/out")

    random.Random(1).shuffle(rows)
    land(rows[:12])
    streamed()
    land(rows[12:])
    read = read_response_files(spark, f"{scratch}/files")
    assert sorted(map(tuple, read.select(*frame.columns).collect())) == sorted(rows)
    want = {(10 * i + 3, zone, 2020 - i, 10 * i + 3.0) for i, zone in enumerate(ZONES) if i > 2}
    for generation in (documents.normalize_response_bodies(read), streamed()):
        assert {(r.response_id, r.zone, r.year, r.quantity) for r in generation.collect()} == want


def test_empty_files_are_looked_for_once_per_run(spark, scratch, monkeypatch):
    def land(number, year, body):
        row = spark.createDataFrame([(number, "Z", year, "OK", body, at(number))], RESPONSES)
        path = os.path.join(scratch, "files", row.select(response_path()).first()[0])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(body)

    def years():
        ingest.ingest_response_files(spark, f"{scratch}/files", f"{scratch}/out", f"{scratch}/checkpoint",
                                     files_per_batch=2).awaitTermination()
        return {r.year for r in ingest.ingested_generation(spark, f"{scratch}/out").collect()}

    looks, look = [], ingest.empty_files
    monkeypatch.setattr(ingest, "empty_files", lambda *args: looks.append(args) or look(*args))
    for number in range(5):
        land(number, 2010 + number, BODY % number)
    land(10, 2010, "")
    assert years() == {2011, 2012, 2013, 2014} and len(looks) == 1
    land(11, 2011, "")
    assert years() == {2012, 2013, 2014} and len(looks) == 2


def test_codes_that_change_their_meaning(spark):
    day = lambda text: text and dt.datetime.fromisoformat(text)
    codes = [("X", "old", None, "2020-03-01"), ("X", "new", "2020-03-01", None), ("Y", "late", "2021-01-01", None),
             ("Z", "wide", None, None), ("Z", "narrow", "2020-02-01", "2020-02-02"), ("Z", "narrow", "2020-02-01", "2020-02-02")]
    records = [("X", "2020-02-29 23:59:59"), ("X", "2020-03-01 00:00:00"), ("X", None), ("Y", "2020-12-31"), ("Y", "2021-01-01"),
               ("Y", None), ("Z", "2020-02-01"), ("Z", "2020-02-02"), ("x", "2020-01-01"), (" X", "2020-01-01"), (None, "2020-01-01")]
    table = spark.createDataFrame([(c, label, day(a), day(b)) for c, label, a, b in codes],
                                  "code string, label string, valid_from timestamp, valid_to timestamp")
    frame = spark.createDataFrame(
        [(i, "A", 2020, code, "P", 1.0, "MW", day(time)) for i, (code, time) in enumerate(records)],
        "record_id long, zone string, year int, psr_type string, resource_name string, point_quantity double, "
        "quantity_measure_unit_name string, timestamp timestamp")
    got = {r.row_index: r.production_type for r in normalize_with_dated_codes(frame, table).collect()}
    assert got == {0: "old", 1: "new", 2: "old", 4: "late", 6: "narrow", 7: "wide"}
    always = spark.createDataFrame([("X", "one", None, None)], table.schema)
    assert sorted(normalize_with_dated_codes(frame, always).collect()) == sorted(normalize_generation(frame, codes={"X": "one"}).collect())


@pytest.mark.parametrize("bits", [2, 32])
def test_outages(spark, bits):
    states = [("A", "UNAVAILABLE"), ("A", "REJECTED"), ("A", "UNAVAILABLE"), ("B", "UNAVAILABLE"), ("A", "UNAVAILABLE"),
              ("B", "EMPTY"), ("C", "UNAVAILABLE"), ("C", "OK"), ("A", "UNAVAILABLE"), ("C", "UNAVAILABLE")]
    # Two responses share each time; the first outage is of one response.
    rows = [(i, zone, 2020, state, BODY % 1 if state == "OK" else None, at(3 * (i // 2))) for i, (zone, state) in enumerate(states)]
    got = {r[0]: tuple(r[1:]) for r in outage_episodes(spark.createDataFrame(rows, RESPONSES).repartition(4), bits).collect()}
    assert got == {0: (at(0), at(0), 1, 1, 1), 2: (at(3), at(6), 3, 2, 1), 6: (at(9), at(9), 1, 1, 0), 8: (at(12), None, 2, 2, 2)}
    assert outage_episodes(spark.createDataFrame(rows[7:8], RESPONSES)).count() == 0


def test_suggested_zones(spark):
    catalog = ["10YAB", "10YAC", "20éXY", "a much longer name"]
    asked = ["10yab", " 10YAB ", "10YAX", "10YABCD", "20eXY", "", "zzzzz", "10YAB", "A MUCH LONGER NAM", "1"]
    requests = spark.createDataFrame([(run, zone) for run in (1, 2, 2) for zone in asked[run - 1:]], "run_id long, zone string")
    got = {r.zone: (r.suggestions, r.distance, r.n_runs) for r in
           suggest_zones(requests, spark.createDataFrame([(z,) for z in catalog + ["10YAC"]], "zone string")).collect()}
    assert got == {
        "10yab": (["10YAB"], 0, 1), " 10YAB ": (["10YAB"], 0, 2), "10YAX": (["10YAB", "10YAC"], 1, 2),
        "10YABCD": (["10YAB", "10YAC"], 2, 2), "20eXY": (["20éXY"], 1, 2), "": ([], None, 2), "zzzzz": ([], None, 2),
        "A MUCH LONGER NAM": (["a much longer name"], 1, 2), "1": ([], None, 2)}
