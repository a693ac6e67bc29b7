"""The fetch job with made-up transports (no network is involved)."""

import sys

from pyspark import cloudpickle

from gridseries.sources.fetch import PlatformUnavailable, fetch_generation

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FixedAnswer:
    """Made up for the test: answers every request with a tiny body naming the request."""

    def __call__(self, zone, start, end):
        return "OK", f'{{"zone": "{zone}", "start": {start}, "end": {end}}}'


class Outage:
    """Made up for the test: the platform is down."""

    def __call__(self, zone, start, end):
        raise ConnectionError("down")


def _units(spark):
    return spark.createDataFrame([("Z1", 2020), ("Z1", 2020), ("Z2", 2021), (" Z3", 1999)],
                                 "zone string, year int")


def test_one_request_per_distinct_unit_with_bounds(spark):
    rows = fetch_generation(_units(spark), FixedAnswer(), parallelism=2).collect()
    assert sorted((r.zone, r.year) for r in rows) == [(" Z3", 1999), ("Z1", 2020), ("Z2", 2021)]
    for r in rows:
        assert r.period_start == r.year * 100000000 + 1010000
        assert r.period_end == r.year * 100000000 + 12312359
        assert r.fetch_state == "OK" and f'"start": {r.period_start}' in r.body
        assert r.fetched_at is not None


def test_outage_marks_units_unavailable(spark):
    rows = fetch_generation(_units(spark), Outage(), parallelism=2).collect()
    assert len(rows) == 3
    assert {r.fetch_state for r in rows} == {"UNAVAILABLE"}
    assert all(r.body is None for r in rows)


class OneBadUnit:
    """Made up for the test: one zone's request fails, the platform itself is fine."""

    def __call__(self, zone, start, end):
        if zone == "Z2":
            raise ValueError("unreadable answer")
        return "OK", "{}"


class OutageAfterFirst:
    """Made up for the test: answers once, then reports an outage; later calls would answer."""

    def __init__(self):
        self.calls = 0

    def __call__(self, zone, start, end):
        self.calls += 1
        if self.calls == 2:
            raise PlatformUnavailable()
        return "OK", "{}"


def test_an_error_concerns_one_unit_only(spark):
    rows = fetch_generation(_units(spark), OneBadUnit(), parallelism=1).collect()
    assert {r.zone: r.fetch_state for r in rows} == {"Z1": "OK", "Z2": "UNAVAILABLE", " Z3": "OK"}


def test_an_outage_ends_the_requests_of_a_task(spark):
    rows = fetch_generation(_units(spark), OutageAfterFirst(), parallelism=1).collect()
    assert sorted(r.fetch_state for r in rows) == ["OK", "UNAVAILABLE", "UNAVAILABLE"]
