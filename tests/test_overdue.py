"""Overdue units against a plain loop over all events, with restarts at any place (made-up rows)."""

import datetime as dt
import random

import pytest

from gridseries.streaming import overdue

T0 = dt.datetime(2024, 1, 1)
WEEK = dt.timedelta(days=7)


def plain(events):
    end = max(e[2] for e in events)
    out, since, answered = [], {}, set()
    for zone, year, at, kind, resume in sorted(events, key=lambda e: (e[2], e[3])):
        unit = zone, year
        if kind == overdue.REQUEST and unit not in since and not (resume and unit in answered):
            since[unit] = at
        if kind == overdue.ANSWER:
            answered.add(unit)
            if unit in since:
                out.append((*unit, since.pop(unit), at))
    out += [(*unit, at, end) for unit, at in since.items()]
    return sorted((zone, year, low, low + WEEK) for zone, year, low, high in out if high - low > WEEK)


@pytest.mark.parametrize("cuts", [[], [9, 10, 40]])
def test_waits_are_reported_once(spark, scratch, cuts):
    rng = random.Random(5)
    days = sorted(rng.randint(0, 60) for _ in range(55))
    events = [(rng.choice("ABC"), 2020, T0 + dt.timedelta(days=day), rng.choice((0, 0, 1, 2)), rng.random() < 0.5) for day in days]
    events += [("D", 2021, T0 + dt.timedelta(days=70), 0, True), ("E", 2021, T0 + dt.timedelta(days=77), 2, None)]  # a week to the hour
    events = [e[:4] + (e[4] if e[3] == 0 else None,) for e in events]
    # Files never part events of equal time.
    starts = [0, *[next(i for i in range(c, len(events)) if events[i][2] != events[i - 1][2]) for c in cuts], len(events)]
    for low, high in zip(starts, starts[1:]):
        spark.createDataFrame(events[low:high], overdue.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        overdue.stream_overdue_units(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    want = plain(events)
    assert len(want) >= 3 and sorted(map(tuple, overdue.overdue_units(spark, f"{scratch}/out").collect())) == want
