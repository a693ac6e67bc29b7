"""Fields that are not known beforehand, against a plain walk through the bodies (made-up rows)."""

import datetime as dt
import json
from collections import Counter, defaultdict

from gridseries.operators import open_records as o

RESPONSES = "response_id long, zone string, year int, fetch_state string, body string, fetched_at timestamp"
BODIES = [
    {"zone": "A", "extra": {"deep": {"er": None, "x": [1, {"y": 2}]}, "none": {}}, "time_series": [
        {"mkt_psrtype": {"psr_type": "B01"}, "flag": True, "period": [
            {"start": "s", "point": [{"quantity": 1, "Quantity": "two"}, {"quantity": None, "note": 1.5}, 7, None]},
            {"start": 3, "point": []}, {"point": [{"quantity": "x"}]}]},
        {"lonely": 1, "period": []}, {"period": {"point": [1]}}, None]},
    {"time_series": []}, {"time_series": [{"period": [{"point": [{}]}]}]}, {"other": 1}, "cut {", None]
TYPES = {bool: "boolean", int: "number", float: "number", str: "string", list: "array"}


def flat(value, prefix, skip):
    for name, inner in (value.items() if isinstance(value, dict) else ()):
        if name == skip and isinstance(inner, list):
            continue
        if isinstance(inner, dict):
            yield from flat(inner, f"{prefix}{name}.", None)
        else:
            yield prefix + name, inner


def records(value, level=0, prefix=""):
    """The fields of every record, as a list of dictionaries."""
    names = ["time_series", "period", "point", None]
    own = dict(flat(value, prefix, names[level]))
    if level == 3:
        return [own]
    inner = value.get(names[level]) if isinstance(value, dict) else None
    return [own | r for entry in (inner if isinstance(inner, list) else ())
            for r in records(entry, level + 1, f"{prefix}{names[level]}.")]


def test_profile_and_table(spark):
    rows = [(i, "Z", i, "OK", b if b is None or isinstance(b, str) else json.dumps(b), dt.datetime(2024, 1, 1)) for i, b in enumerate(BODIES)]
    levels = o.record_levels(spark.createDataFrame(rows, RESPONSES)).checkpoint()
    fields = o.open_fields(levels)
    profile = o.profile_fields(levels, fields).checkpoint()
    want, carried = {}, {}
    for year, body in enumerate(BODIES):
        found = records(body) if isinstance(body, dict) else []
        present, null, types = Counter(), Counter(), defaultdict(set)
        for record in found:
            for field, value in record.items():
                present[field] += 1
                null[field] += value is None
                types[field] |= {TYPES[type(value)]} if value is not None else set()
        for field in {*present, *o.REQUIRED} if found else ():
            want[year, field] = (len(found), present[field], null[field], sorted(types[field]))
        carried[year] = found
    assert {(r.year, r.field): tuple(r[3:]) for r in profile.collect()} == want
    assert {r.year: r.missing for r in o.units_to_reject(profile).collect()} == {
        0: [o.REQUIRED[1], o.REQUIRED[2]], 2: sorted(o.REQUIRED)}

    table = o.record_table(levels, fields, profile)
    names = o.column_names(list({field for _, field in want}))
    assert table.count() == sum(map(len, carried.values()))
    first = table.where("year = 0").orderBy("place").collect()
    for row, record in zip(first, carried[0]):
        for field, name in names.items():
            value = record.get(field)
            value = json.dumps(value, separators=(",", ":")) if isinstance(value, list) else value
            assert row[name] == (str(value) if value is not None and isinstance(row[name], str) else value), field
    assert dict(table.dtypes)["time_series.flag"] == "boolean"
