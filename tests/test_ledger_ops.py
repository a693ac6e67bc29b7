"""Ledger folding, resume and reset on made-up entries."""

import datetime as dt

from gridseries.operators import ledger as status_ops
from gridseries.sources.ledger import LedgerStore

LEDGER = ("entry_seq long, run_id long, zone string, year int, outcome string, status int, "
          "n_rows long, logged_at timestamp")
REQ = "request_id long, run_id long, zone string, year int, resume boolean, requested_at timestamp"
T = dt.datetime(2024, 1, 1)


def _ledger(spark):
    return spark.createDataFrame([
        (1, 1, "A", 2020, "WRITTEN", 1, 10, T), (5, 2, "A", 2020, "BAD_RESPONSE", 0, None, T),
        (3, 1, "B", 2020, "NO_DATA", 1, None, T), (2, 1, "C", 2020, "PENDING", 0, None, T),
        (4, 2, "C", 2020, "MISSING_COLUMNS", 0, None, T)], LEDGER)


def test_latest_entry_wins_whatever_the_file_order(spark):
    for df in (_ledger(spark), _ledger(spark).repartition(3).orderBy("zone")):
        got = {(r.zone, r.year): (r.entry_seq, r.outcome, r.status)
               for r in status_ops.merge_status(df).collect()}
        assert got == {("A", 2020): (5, "BAD_RESPONSE", 0), ("B", 2020): (3, "NO_DATA", 1),
                       ("C", 2020): (4, "MISSING_COLUMNS", 0)}


def test_resume_fetches_only_unfinished_units(spark):
    requests = spark.createDataFrame([
        (1, 7, "B", 2020, True, T), (2, 7, "A", 2020, True, T), (3, 7, "D", 2020, True, T),
        (4, 7, "A", 2020, True, T)], REQ)
    got = {(r.zone, r.year): (r.last_outcome, r.attempts)
           for r in status_ops.resume_backfill(requests, _ledger(spark), 7).collect()}
    assert got == {("A", 2020): ("BAD_RESPONSE", 2), ("D", 2020): (None, 0)}
    fresh = requests.withColumn("resume", requests.resume & False)
    assert {(r.zone, r.year) for r in status_ops.resume_backfill(fresh, _ledger(spark), 7).collect()} == {
        ("A", 2020), ("B", 2020), ("D", 2020)}


def test_reset_appends_pending_after_every_entry(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger")
    store.append(_ledger(spark), "seed")
    requests = spark.createDataFrame([(1, 9, "B", 2020, False, T), (2, 9, "E", 2021, False, T),
                                      (3, 9, "B", 2020, False, T)], REQ)
    entries = status_ops.reset_entries(requests, store.max_seq())
    store.append(entries, "reset")
    assert sorted(r.entry_seq for r in entries.collect()) == [6, 7]
    current = {(r.zone, r.year): r.status for r in status_ops.merge_status(store.read()).collect()}
    assert current[("B", 2020)] == 0 and current[("E", 2021)] == 0
    store.append(entries, "reset")
    assert store.read().count() == 7


def _regressions_by_hand(rows):
    by_unit = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_unit.setdefault((r[2], r[3]), []).append(r)
    out = set()
    for entries in by_unit.values():
        for prev, cur in zip(entries, entries[1:]):
            if cur[5] == 0 and prev[5] == 1:
                out.add((cur[0], cur[2], cur[3], cur[1], cur[4], prev[4]))
    return out


def test_regressions_across_sequence_blocks(spark):
    # Made-up history: one hot unit with many entries and gaps in entry_seq, so that
    # with tiny blocks predecessors often sit in an earlier (not adjacent) block.
    outcomes = [("WRITTEN", 1), ("BAD_RESPONSE", 0), ("NO_DATA", 1), ("PENDING", 0),
                ("UNAVAILABLE", 0)]
    rows = []
    seq = 0
    for i in range(60):
        seq += 1 + (i % 4) * 3
        zone, year = ("HOT", 2020) if i % 5 else ("COLD", 2021 + i % 2)
        outcome, status = outcomes[(i * 7) % len(outcomes)]
        rows.append((seq, i // 10, zone, year, outcome, status, None, T))
    df = spark.createDataFrame(rows, LEDGER).repartition(4)
    expected = _regressions_by_hand(rows)
    assert expected
    for bits in (0, 1, 3, 16):
        got = {tuple(r) for r in status_ops.status_regressions(df, bits=bits).collect()}
        assert got == expected, bits
