"""The backfill queue: runs that depend on each other, outages and later retries (all rows made up)."""

import datetime as dt
import random

import pytest

from gridseries.operators.ledger import merge_status
from gridseries.plans import queue
from gridseries.sources import archive as store
from gridseries.sources.ledger import LedgerStore

T0 = dt.datetime(2024, 1, 1)
REQUESTS = "request_id long, run_id long, zone string, year int, resume boolean, requested_at timestamp"
RESPONSES = "response_id long, zone string, year int, fetch_state string, body string, fetched_at timestamp"
LEDGER = ("entry_seq long, run_id long, zone string, year int, outcome string, status int, n_rows long, "
          "logged_at timestamp")
BODY = ('{"time_series": [{"mkt_psrtype": {"psr_type": "B01", "power_system_resources": {"name": "P"}}, '
        '"quantity_measure_unit_name": "MW", "period": [{"start": "2020-01-01T00:00Z", "resolution": "PT60M", '
        '"point": [{"position": 1, "quantity": %d}]}]}]}')


def hours(n):
    return T0 + dt.timedelta(hours=n)


def test_outage_and_later_retry(spark, scratch):
    """The first run stops at C's outage, so D waits for the second, which resumes and fetches both."""
    requests = [(1, 7, "A", 2020, False, hours(0)), (2, 7, "B", 2020, False, hours(0)), (3, 7, "C", 2020, False, hours(0)),
                (4, 7, "D", 2020, False, hours(0)), (5, 7, "A", 2020, False, hours(0)),
                (6, 3, "D", 2020, True, hours(1)), (7, 3, "C", 2020, True, hours(1)), (8, 3, "A", 2020, True, hours(1)),
                (9, 3, "B", 2020, True, hours(1)), (10, 9, "A", 2020, False, hours(2)), (11, 9, "a", 2020, False, hours(2)),
                (12, 8, "A", 2020, False, hours(3))]
    responses = [(1, "A", 2020, "OK", BODY % 1, hours(0)), (2, "A", 2020, "OK", BODY % 2, hours(1)),
                 (3, "B", 2020, "REJECTED", None, hours(0)), (4, "C", 2020, "UNAVAILABLE", None, hours(0)),
                 (5, "C", 2020, "EMPTY", None, hours(5)), (6, "D", 2020, "OK", BODY % 3, hours(0))]
    saved = [(1, 1, "D", 2020, "WRITTEN", 1, 5, T0)]
    zones = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "zone string")
    spark.createDataFrame(saved, LEDGER).write.parquet(f"{scratch}/seed")
    ledger = LedgerStore(spark, f"{scratch}/ledger", seed_paths=(f"{scratch}/seed",))
    rows = queue.run_queue(spark.createDataFrame(requests, REQUESTS), zones, spark.createDataFrame(responses, RESPONSES),
                           ledger, f"{scratch}/out").collect()
    assert {(r.run_id, r.zone): (r.outcome, r.status, r.response_id) for r in rows} == {
        (7, "A"): ("WRITTEN", 1, 1), (7, "B"): ("BAD_RESPONSE", 0, 3), (7, "C"): ("UNAVAILABLE", 0, 4),
        (7, "D"): ("NOT_REACHED", 0, None),  # starting afresh had set it to 0
        (3, "D"): ("WRITTEN", 1, 6), (3, "C"): ("NO_DATA", 1, 5), (3, "A"): ("SKIPPED", 1, None),
        (3, "B"): ("BAD_RESPONSE", 0, 3),
        (8, "A"): ("WRITTEN", 1, 2)}  # run 9 asks for an unsupported zone and does nothing
    assert {(r.zone, r.quantity) for r in store.read_units(spark, f"{scratch}/out/archive").collect()} == {("A", 2), ("D", 3)}
    assert {r.zone: (r.outcome, r.status) for r in merge_status(ledger.read()).collect()} == {
        "A": ("WRITTEN", 1), "B": ("BAD_RESPONSE", 0), "C": ("NO_DATA", 1), "D": ("WRITTEN", 1)}
    new = [r for r in ledger.read().orderBy("entry_seq").collect() if r.entry_seq > 1]
    assert [(r.run_id, r.zone, r.outcome) for r in new] == [
        (7, "A", "PENDING"), (7, "B", "PENDING"), (7, "C", "PENDING"), (7, "D", "PENDING"), (7, "A", "WRITTEN"),
        (7, "B", "BAD_RESPONSE"), (7, "C", "UNAVAILABLE"), (3, "D", "WRITTEN"), (3, "C", "NO_DATA"),
        (3, "B", "BAD_RESPONSE"), (8, "A", "PENDING"), (8, "A", "WRITTEN")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/stopped_runs").collect()] == [(7, "C", 2020, 1, 0, 1)]


def one_after_the_other(runs, answers, saved):
    """The queue as a plain loop over runs and units."""
    status, fetches, out = dict(saved), {}, {}
    for run, resume, units in runs:
        if not resume:
            status.update(dict.fromkeys(units, 0))
        stopped = False
        for unit in dict.fromkeys(units):
            answer, outcome = None, "NOT_REACHED"
            if not stopped and status.get(unit, 0):
                outcome = "SKIPPED"
            elif not stopped:
                mine = answers.get(unit, [(None, "NO_DATA")])
                answer, outcome = mine[min(fetches.get(unit, 0), len(mine) - 1)]
                fetches[unit] = fetches.get(unit, 0) + 1
                status[unit] = int(outcome in ("WRITTEN", "NO_DATA"))
                stopped = outcome == "UNAVAILABLE"
            out[run, unit] = outcome, status.get(unit, 0), answer
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_many_outages_equal_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    units = [(zone, year) for zone in "ABCD" for year in (2020, 2021)]
    runs = [(run, rng.random() < 0.6, rng.choices(units, k=rng.randint(1, 9))) for run in range(12)]
    kinds = ("WRITTEN", "NO_DATA", "BAD_RESPONSE", "UNAVAILABLE", "UNAVAILABLE")
    answers = {u: [(100 * i + k, rng.choice(kinds)) for k in range(rng.randint(1, 5))] for i, u in enumerate(units[:7])}
    saved = {u: rng.randint(0, 1) for u in units[::2]}
    requests = [(i, run, zone, year, resume, hours(run // 3)) for i, (run, resume, zone, year) in enumerate(
        (run, resume, *unit) for run, resume, asked in runs for unit in asked)]
    ledger = [(i, 0, *u, "PENDING", s, None, T0) for i, (u, s) in enumerate(saved.items())]
    classified = [(*u, response, hours(response), outcome) for u, mine in answers.items() for response, outcome in mine]
    planned = queue.plan_queue(
        spark.createDataFrame(requests, REQUESTS).repartition(3), spark.createDataFrame([(z,) for z in "ABCD"], "zone string"),
        spark.createDataFrame(ledger, LEDGER),
        spark.createDataFrame(classified, "zone string, year int, response_id long, fetched_at timestamp, outcome string"))
    got = {(r.run_id, (r.zone, r.year)): (r.outcome, r.status, r.response_id) for r in planned.collect()}
    assert got == one_after_the_other(runs, answers, saved)
    assert sum(outcome == "NOT_REACHED" for outcome, _, _ in got.values()) > 3
