"""Approximate aggregates stay within their stated bounds of the exact answers."""

import math

from ridelens.operators import approx
from ridelens.sources.tables import read_trips, read_zones
from tests.oracle import duck

SERVICE_DATE = "(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER))"


def test_distinct_routes_within_five_percent(spark, tables_dir):
    got = {r.month: r.distinct_routes for r in
           approx.approx_distinct_routes_by_month(read_trips(spark, tables_dir), read_zones(spark, tables_dir)).collect()}
    exact = dict(duck(tables_dir).execute(approx.EXACT_DISTINCT_ROUTES_BY_MONTH_SQL).fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_wait_quantiles_are_sample_values_of_the_right_rank(spark, tables_dir):
    got = {r.service_date: r for r in approx.approx_daily_wait_quantiles(read_trips(spark, tables_dir)).collect()}
    rows = duck(tables_dir).execute(
        f"SELECT {SERVICE_DATE} AS d, list(request_to_pickup ORDER BY request_to_pickup) "
        "FROM rideshare_trips WHERE request_to_pickup IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(rows)
    for day, values in rows:
        r = got[day]
        n = len(values)
        assert r.n_trips == n
        for q, v in ((0.5, r.median_wait), (0.9, r.p90_wait)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not one of the day's values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_routes_are_exact(spark, tables_dir):
    got = [(r.Route, r.trip_count) for r in
           approx.approx_top_routes(read_trips(spark, tables_dir), read_zones(spark, tables_dir)).collect()]
    want = duck(tables_dir).execute(approx.EXACT_TOP_ROUTES_SQL).fetchall()
    assert got == [(a, b) for a, b in want]
