"""Codes with nearly equal output against a comparison of all pairs."""

import datetime as dt
import itertools
import random

from gridseries.operators.double_listing import double_listed

SCHEMA = "mrid string, timestamp timestamp, quantity double"


def matches(series):
    """All matching pairs, by comparing every two codes."""
    found = {}
    for a, b in itertools.combinations(sorted(series), 2):
        common = [(x, series[b][t]) for t, x in series[a].items() if t in series[b] and (x or series[b][t])]
        near = sum(abs(x - y) <= 0.01 * max(abs(x), abs(y)) for x, y in common)
        if len(common) >= 24 and near >= 0.9 * len(common):
            found[a, b] = (len(common), round(near / len(common), 9))
    return found


def test_pairs_with_nearly_equal_output(spark):
    rng = random.Random(3)
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(72)]
    series = {}
    # Made up for the test: plants, each with a noisy copy, a copy that is too different and one that is too short.
    for i in range(40):
        # Some plants run steadily, some stand still at times, some take in power.
        low, high = ((100, 100), (50, 400), (-80, -20))[i % 3]
        own = {t: 0.0 if i % 4 == 0 and t.hour < 6 else rng.uniform(low, high) + i * (1 if low > 0 else -1) * 7 for t in hours}
        series[f"P{i:02}"] = own
        series[f"P{i:02}-noisy"] = {t: q * rng.uniform(0.991, 1.009) if rng.random() < 0.95 else q * 2 for t, q in own.items()}
        series[f"P{i:02}-other"] = {t: q * rng.uniform(0.97, 1.03) for t, q in own.items()}
        series[f"P{i:02}-short"] = dict(list(own.items())[-23:])
    rows = [(code, t, q) for code, points in series.items() for t, q in points.items()]
    got = {(r.mrid_a, r.mrid_b): (r.n_common, round(r.share, 9)) for r in
           double_listed(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = matches(series)
    assert len(expected) >= 35
    assert got == expected


def test_no_readings(spark):
    assert double_listed(spark.createDataFrame([], SCHEMA)).count() == 0
