"""Physical plan shapes: broadcast lookups, pushed-down scans, top-k, no Python UDFs."""

from ridelens.operators import enrich, ranking, reports
from ridelens.sources.tables import read_trips, read_zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_zone_table(spark, tables_dir):
    plan = _plan(enrich.enrich_trips(read_trips(spark, tables_dir), read_zones(spark, tables_dir)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, tables_dir):
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    plan = _plan(reports.period_trips_by_borough(trips, zones))
    assert "PushedFilters: [IsNotNull(time_of_day), EqualTo(time_of_day,evening)]" in plan
    assert "ReadSchema: struct<pickup_location:string,time_of_day:string>" in plan


def test_top_k_avoids_a_global_sort(spark, tables_dir):
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    plan = _plan(ranking.top_routes_by_volume(trips, zones, 10))
    assert "TakeOrderedAndProject" in plan


def test_monthly_report_aggregates_partially_before_the_shuffle(spark, tables_dir):
    plan = _plan(reports.monthly_business_report(read_trips(spark, tables_dir)))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_correction_merge_reads_the_trips_once_and_never_sorts_copies(spark, tables_dir):
    from ridelens.operators import corrections
    from ridelens.sources.tables import read_adjustments

    merged = corrections.trip_adjustment_upsert(read_trips(spark, tables_dir), read_adjustments(spark, tables_dir))
    plan = _plan(merged)
    assert plan.count("rideshare_trips.parquet") == 1
    # Copies are collapsed by hashing: nothing between the trips' scan and the result sorts them.  The corrections are sorted.
    assert "Sort" not in plan[:plan.index("rideshare_trips.parquet")]


def test_graph_work_runs_on_pair_counts(spark, tables_dir):
    from ridelens.operators import graph

    vertices, edges = graph.graph_vertices(read_zones(spark, tables_dir)), graph.graph_edges(read_trips(spark, tables_dir))
    plan = _plan(graph.same_area_connections(vertices, edges))
    assert "partial_count" in plan and "BroadcastHashJoin" in plan


def test_lookup_over_the_bound_is_not_hinted_and_gives_the_same_rows(spark, tables_dir):
    from ridelens.session import broadcast_if_bounded

    zones = read_zones(spark, tables_dir)
    assert "broadcast" not in broadcast_if_bounded(zones, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in broadcast_if_bounded(zones, max_rows=1000)._jdf.queryExecution().analyzed().toString().lower()
    trips = read_trips(spark, tables_dir)
    key = trips.join(broadcast_if_bounded(zones, max_rows=10), trips["pickup_location"] == zones["LocationID"], "left")
    assert key.count() == trips.count()
