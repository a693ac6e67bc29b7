"""Approximate jobs stay within their stated error of the exact answer."""

import os

from gridseries.plans import records
from oracle import duck_rows


def test_distinct_plants_within_five_percent(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        base = os.path.join(data_root, scale)
        exact = {(z, y): (n, c) for z, y, n, c in duck_rows(
            base, "SELECT zone, year, count(DISTINCT resource_mrid), count(*) FROM gen_records GROUP BY 1, 2")}
        got = {(r.zone, r.year): (r.n_plants, r.n_records)
               for r in records.approx_distinct_plants(spark, base).collect()}
        assert got.keys() == exact.keys()
        for key, (n, c) in exact.items():
            est, cnt = got[key]
            assert cnt == c
            assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = {r.production_type: r for r in records.approx_quantity_quantiles(spark, base).collect()}
    values = duck_rows(base, f"""
        SELECT c.label, list_sort(list(r.point_quantity))
        FROM gen_records r JOIN (SELECT * FROM {records.CODES_SQL}) c ON c.code = r.psr_type
        WHERE r.point_quantity IS NOT NULL GROUP BY c.label""")
    assert set(got) == {label for label, _ in values}
    for label, qs in values:
        n = len(qs)
        row = got[label]
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for x in qs if x < v)
            hi = sum(1 for x in qs if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
