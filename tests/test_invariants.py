"""Invariants: results do not depend on partitioning or the session time zone."""

import pytest
from pyspark.sql import functions as F

from ridelens.operators import graph, ranking, reports
from ridelens.sources.tables import read_trips, read_zones

REPORTS = {
    "monthly_business_kpis": lambda t, z: reports.monthly_business_kpis(t),
    "daily_wait_by_business": lambda t, z: reports.daily_wait_by_business(t),
    "weekday_period_volume": lambda t, z: reports.weekday_period_volume(t),
    "top_pickup_boroughs": lambda t, z: ranking.top_pickup_boroughs(t, z),
    "route_counts_by_business": lambda t, z: ranking.route_counts_by_business(t, z),
    "zone_daily_activity": lambda t, z: reports.zone_daily_activity(t, z),
    "zone_degree_stats": lambda t, z: graph.zone_degree_stats(graph.graph_vertices(z), graph.graph_edges(t)),
}


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=str)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_ignore_partitioning_and_session_zone(spark, tables_dir, name):
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    base = _rows(REPORTS[name](trips, zones))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        shuffled = _rows(REPORTS[name](trips.repartition(7, "business"), zones.repartition(3)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert base == shuffled


def test_monthly_counts_sum_to_the_enriched_row_count(spark, tables_dir):
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    total = reports.monthly_trip_counts(trips).agg(F.sum("trip_count")).first()[0]
    assert total == reports.trip_row_count(trips, zones).first().row_count == trips.count()
