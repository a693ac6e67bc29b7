"""Response decoding, timestamps and outcomes on made-up bodies."""

import datetime as dt
import json

from gridseries.operators import documents

SCHEMA = ("response_id long, zone string, year int, fetch_state string, body string, "
          "fetched_at timestamp, landed_at timestamp")
T = dt.datetime(2024, 1, 1)


def _doc(series):
    return json.dumps({"zone": "Z", "year": 2020, "time_series": series})


def _series(code="B01", name="Plant", unit="MW", start="2020-01-01T00:00Z", res="PT60M",
            points=((1, 1.0), (2, 2.0))):
    return {"mkt_psrtype": {"psr_type": code, "power_system_resources": {"name": name}},
            "quantity_measure_unit_name": unit, "registered_resource": {"mrid": "M1"},
            "period": [{"start": start, "resolution": res,
                        "point": [{"position": p, "quantity": q} for p, q in points]}]}


def _responses(spark, items):
    return spark.createDataFrame([(i, "Z", 2020, s, b, T, T) for i, (s, b) in enumerate(items)], SCHEMA)


def test_decode_flags(spark):
    items = [("OK", None), ("OK", ""), ("OK", "null"), ("OK", "{}"), ("OK", '{"zone": "Z", "time'),
             ("OK", "<html>busy</html>"), ("OK", _doc([])), ("OK", _doc([_series()]))]
    got = {r.response_id: (r.parsed, r.empty, r.n_series, r.n_periods, r.n_points)
           for r in documents.decode_responses(_responses(spark, items)).collect()}
    assert got == {0: (False, True, 0, 0, 0), 1: (False, True, 0, 0, 0), 2: (False, True, 0, 0, 0),
                   3: (True, True, 0, 0, 0), 4: (False, False, 0, 0, 0), 5: (False, False, 0, 0, 0),
                   6: (True, True, 0, 0, 0), 7: (True, False, 1, 1, 2)}


def test_timestamps_from_every_start_spelling(spark):
    starts = ["2020-01-01T00:00Z", "2020-01-01T00:00:00Z", "2020-01-01T00:00+00:00", "2020-01-01 00:00"]
    series = [_series(start=s, points=((3, 1.0),)) for s in starts]
    series += [_series(res="PT7M"), _series(res="P1D", points=((2, 1.0),)), _series(start="soon")]
    pts = documents.response_points(_responses(spark, [("OK", _doc(series))]))
    got = sorted((r.series_pos, r.point_pos, r.timestamp) for r in pts.collect())
    two_hours = dt.datetime(2020, 1, 1, 2, 0)
    assert got == [(0, 0, two_hours), (1, 0, two_hours), (2, 0, two_hours), (3, 0, two_hours),
                   (4, 0, None), (4, 1, None), (5, 0, dt.datetime(2020, 1, 2)), (6, 0, None),
                   (6, 1, None)]


def test_outcomes_follow_the_ordered_rules(spark):
    items = [("UNAVAILABLE", None), ("REJECTED", '{"reason": "x"}'), ("OK", "<html/>"),
             ("EMPTY", None), ("OK", "{}"), ("OK", _doc([_series(points=())])),
             ("OK", _doc([_series(unit=None)])), ("OK", _doc([_series(unit=None), _series()])),
             ("OK", _doc([_series(res="PT7M")])), ("OK", _doc([_series(code="A03")]))]
    got = {r.response_id: (r.outcome, r.status, r.n_rows)
           for r in documents.classify_outcomes(_responses(spark, items)).collect()}
    assert got == {0: ("UNAVAILABLE", 0, None), 1: ("BAD_RESPONSE", 0, None),
                   2: ("BAD_RESPONSE", 0, None), 3: ("NO_DATA", 1, None), 4: ("NO_DATA", 1, None),
                   5: ("MISSING_COLUMNS", 0, None), 6: ("MISSING_COLUMNS", 0, None),
                   7: ("WRITTEN", 1, 4), 8: ("MISSING_COLUMNS", 0, None), 9: ("WRITTEN", 1, 0)}


def test_normalized_rows_of_a_body_number_before_dropping(spark):
    body = _doc([_series(code="B01"), _series(code="A03"), _series(code="B16", points=((1, None),))])
    rows = documents.normalize_responses(_responses(spark, [("OK", body)])).collect()
    assert sorted((r.row_index, r.production_type, r.quantity) for r in rows) == [
        (0, "Biomass", 1.0), (1, "Biomass", 2.0), (4, "Solar", None)]


def _rows_by_hand(series_list, labels):
    """Enumerate a body's points in order, numbering all, keeping mapped codes."""
    out, k = [], 0
    for s in series_list:
        for p in ((s or {}).get("period") or []):
            for pt in ((p or {}).get("point") or []):
                code = s["mkt_psrtype"]["psr_type"]
                if code in labels:
                    out.append((k, labels[code], pt["quantity"]))
                k += 1
    return out


def test_row_numbers_follow_body_order_across_odd_shapes(spark):
    # Made-up body: empty and missing point lists, a null series, a series without
    # periods and an unmapped code in the middle, so numbering must skip nothing.
    first = _series(points=((1, 1.0), (2, 2.0)))
    first["period"] += [{"start": "2020-01-02T00:00Z", "resolution": "PT60M", "point": []},
                        {"start": "2020-01-03T00:00Z", "resolution": "PT60M"},
                        {"start": "2020-01-04T00:00Z", "resolution": "PT7M",
                         "point": [{"position": 1, "quantity": 3.0}]}]
    bare = _series(code="B16")
    del bare["period"]
    series_list = [first, None, bare, _series(code="A04", points=((1, 4.0), (2, 5.0))),
                   _series(code="B16", points=((1, 6.0), (3, 7.0), (2, 8.0)))]
    body = _doc(series_list)
    got = sorted((r.row_index, r.production_type, r.quantity)
                 for r in documents.normalize_responses(_responses(spark, [("OK", body)])).collect())
    expected = _rows_by_hand(series_list, {"B01": "Biomass", "B16": "Solar"})
    assert got == expected
    assert [k for k, _, _ in got] == [0, 1, 2, 5, 6, 7]


def test_null_series_element_does_not_hide_points(spark):
    # Made-up body whose series list holds a null element beside a full series.
    df = _responses(spark, [("OK", _doc([None, _series()]))])
    decoded = documents.decode_responses(df).first()
    assert (decoded.n_series, decoded.n_periods, decoded.n_points) == (2, 1, 2)
    classified = documents.classify_outcomes(df).first()
    assert (classified.outcome, classified.n_rows) == ("WRITTEN", 2)


def test_damaged_bodies_are_not_documents(spark):
    """Bodies made up for the test: (text, is_object, parsed, n_series, n_points)."""
    series = '{"period":[{"point":[{"position":1,"quantity":2}]}]}'
    cases = [
        ('{"time_series":[%s]}' % series, True, True, 1, 1),
        ('{"time_series":[%s]} xyz' % series, False, False, 0, 0),
        ('{"time_series":[%s]}, "y":2' % series, False, False, 0, 0),
        ('{"time_series":[1,%s,"a",null]}' % series, True, True, 4, 1),
        ('{"time_series":{"a":1}}', True, False, 0, 0),
        ('[1]', False, False, 0, 0),
    ]
    rows = spark.createDataFrame([(i, "Z", 2020, "OK", c[0]) for i, c in enumerate(cases)],
                                 "response_id long, zone string, year int, fetch_state string, body string")
    decoded = documents.decode_responses(rows)
    got = {r.response_id: (r.is_object, r.parsed, r.n_series, r.n_points) for r in decoded.collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert {r.response_id for r in documents.flatten_series(decoded).collect()} == {0, 3}
    outcomes = {r.response_id: r.outcome for r in documents.classify_outcomes(rows).collect()}
    assert outcomes[1] == outcomes[2] == outcomes[5] == "BAD_RESPONSE" and outcomes[3] == "MISSING_COLUMNS"


def test_a_body_with_thousands_of_series_is_numbered_in_order(spark):
    # Made up for the test: every series has one period of two points.
    series = [{"mkt_psrtype": {"psr_type": "B01", "power_system_resources": {"name": f"P{i}"}},
               "quantity_measure_unit_name": "MW",
               "period": [{"start": "2020-01-01T00:00Z", "resolution": "PT60M",
                           "point": [{"position": 1, "quantity": i}, {"position": 2, "quantity": i}]}]} for i in range(5000)]
    row = (1, "Z", 2020, "OK", json.dumps({"time_series": series}))
    responses = spark.createDataFrame([row], "response_id long, zone string, year int, fetch_state string, body string")
    rows = documents.normalize_responses(responses).orderBy("row_index").collect()
    assert [r.row_index for r in rows] == list(range(10000))
    assert all(r.plant_name == f"P{i // 2}" and r.quantity == i // 2 and r.timestamp.hour == i % 2
               for i, r in enumerate(rows))
