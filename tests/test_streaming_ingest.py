"""The ingest stream gives the same status and archive however files fall into batches."""

import datetime as dt
import json

import pytest

from gridseries.sources.archive import read_units
from gridseries.streaming import ingest


def _body(quantity):
    """Made up for the test: one plant with one point."""
    return json.dumps({"time_series": [{
        "mkt_psrtype": {"psr_type": "B01", "power_system_resources": {"name": "Plant"}},
        "quantity_measure_unit_name": "MW", "registered_resource": {"mrid": "M"},
        "period": [{"start": "2020-01-01T00:00Z", "resolution": "PT60M",
                    "point": [{"position": 1, "quantity": quantity}]}]}]})


# Made up for the test: (id, zone, state, body, hour of the fetch).
RESPONSES = [
    (1, "Z1", "OK", _body(1.0), 1), (2, "Z1", "EMPTY", None, 5), (3, "Z1", "OK", _body(3.0), 3),
    (4, "Z2", "OK", _body(4.0), 1), (5, "Z2", "UNAVAILABLE", None, 2), (6, "Z3", "OK", "{} trailing", 1),
]


@pytest.mark.parametrize("order, files_per_batch", [([0, 1, 2, 3, 4, 5], 1), ([0, 1, 2, 3, 4, 5], 10), ([5, 4, 2, 1, 3, 0], 1),
                                                    ([1, 0, 3, 2, 5, 4], 2)])
def test_status_and_archive_do_not_depend_on_batches(spark, scratch, order, files_per_batch):
    start = dt.datetime(2024, 1, 1)
    for place in order:
        number, zone, state, body, hour = RESPONSES[place]
        fetched = start + dt.timedelta(hours=hour)
        row = (number, zone, 2020, 0, 0, state, body, fetched, fetched, f"f{number}")
        spark.createDataFrame([row], ingest.RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if files_per_batch == 1:
            ingest.ingest_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", 1).awaitTermination()
    ingest.ingest_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", files_per_batch).awaitTermination()
    status = {r.zone: (r.response_id, r.outcome) for r in ingest.stream_unit_status(spark, f"{scratch}/out").collect()}
    assert status == {"Z1": (2, "NO_DATA"), "Z2": (5, "UNAVAILABLE"), "Z3": (6, "BAD_RESPONSE")}
    archived = {(r.zone, r.quantity) for r in read_units(spark, f"{scratch}/out/archive").collect()}
    assert archived == {("Z1", 3.0), ("Z2", 4.0)}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0]])
def test_late_files_are_flagged_alike_in_any_order(spark, scratch, order):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    # Made up for the test: (id, day of the fetch, day of landing).
    files = [(1, 0, 5), (2, 2, 4), (3, 3, 6)]
    for place in order:
        number, fetched, landed = files[place]
        row = (number, "Z", 2020, 0, 0, "EMPTY", None, day[fetched], day[landed], f"f{number}")
        spark.createDataFrame([row], ingest.RESPONSE_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")
        ingest.stream_late_arrivals(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = {r.response_id: (r.delay_hours, r.superseded) for r in ingest.late_arrivals(spark, f"{scratch}/out").collect()}
    assert got == {1: (120.0, True), 2: (48.0, False), 3: (72.0, False)}


@pytest.mark.parametrize("order", [[0, 2, 1], [2, 1, 0]])
def test_energy_totals_keep_only_the_newest_written_response(spark, scratch, order):
    start = dt.datetime(2024, 1, 1)
    for place in order:
        number, zone, state, body, hour = RESPONSES[place]
        fetched = start + dt.timedelta(hours=hour)
        row = (number, zone, 2020, 0, 0, state, body, fetched, fetched, f"f{number}")
        spark.createDataFrame([row], ingest.RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        ingest.stream_energy_totals(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = [(r.zone, r.response_id, r.energy_mwh, r.n_points) for r in ingest.energy_totals(spark, f"{scratch}/out").collect()]
    assert got == [("Z1", 3, 3.0, 1)]
