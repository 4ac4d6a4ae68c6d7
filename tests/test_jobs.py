"""End-to-end jobs: what they write and the laws their results obey."""

import os

import pytest
from pyspark.sql import functions as F

from ridelens.operators.enrich import DuplicateZoneKeyError
from ridelens.plans import graph as graph_jobs
from ridelens.plans import jobs
from ridelens.sources.tables import read_trips
from tests import factories as fx


def test_enrichment_load_writes_the_table(spark, small_tables_dir, scratch):
    out = jobs.trip_enrichment_load(spark, small_tables_dir, f"{scratch}/enriched")
    assert out.count() == read_trips(spark, small_tables_dir).count()
    assert dict(out.dtypes)["date"] == "date" and len(out.columns) == 22


def test_enrichment_load_rejects_duplicate_zone_keys_and_writes_nothing(spark, scratch):
    tables = f"{scratch}/tables"
    fx.trips(spark, [{"pickup_location": "7", "dropoff_location": "48"}]).write.parquet(f"{tables}/rideshare_trips.parquet")
    fx.zones(spark, fx.STANDARD_ZONES + [("7", "Queens", "Astoria twice", "Boro Zone")]).write.parquet(
        f"{tables}/taxi_zones.parquet")
    with pytest.raises(DuplicateZoneKeyError):
        jobs.trip_enrichment_load(spark, tables, f"{scratch}/enriched")
    assert not os.path.exists(f"{scratch}/enriched")


def test_report_run_writes_every_report_and_four_exports(spark, small_tables_dir, scratch):
    summary = {r.report: r for r in jobs.rideshare_report_run(spark, small_tables_dir, f"{scratch}/run", "01-02-2024_03-04-05").collect()}
    exports = sorted(k for k in summary if k.startswith("export:"))
    assert exports == ["export:earnings_by_business_month", "export:profits_by_business_month",
                       "export:sorted_avg_waiting_time", "export:trip_counts"]
    assert all(summary[e].path.endswith("_01-02-2024_03-04-05") for e in exports)
    trips = read_trips(spark, small_tables_dir).count()
    assert summary["trip_row_count"].rows == 1
    assert summary["export:trip_counts"].rows == summary["export:profits_by_business_month"].rows > 0
    assert spark.read.parquet(summary["trip_row_count"].path).first().row_count == trips


def test_chart_series_trip_counts_sum_to_the_table(spark, small_tables_dir, scratch):
    series = jobs.report_chart_series_run(spark, small_tables_dir, f"{scratch}/exports", "01-01-2024_00-00-00")
    total = series.where(F.col("measure") == "trip_count").agg(F.sum("value")).first()[0]
    assert total == read_trips(spark, small_tables_dir).count()
    assert set(r.measure for r in series.select("measure").distinct().collect()) == {
        "trip_count", "total_profit", "total_earnings"}


def test_zone_graph_run_writes_its_reports(spark, small_tables_dir, scratch):
    ranked = graph_jobs.zone_graph_run(spark, small_tables_dir, f"{scratch}/graph")
    assert ranked.count() == 265
    assert abs(ranked.agg(F.sum("pagerank")).first()[0] - 265) < 1e-6
    for name in ["triplets", "same_area_connections", "top_pagerank"]:
        assert os.path.isdir(f"{scratch}/graph/{name}")
    assert spark.read.parquet(f"{scratch}/graph/top_pagerank").count() == 5


def test_report_run_reports_equal_the_standalone_reports(spark, tables_dir, scratch):
    from ridelens.plans import reports as report_jobs
    from tests.oracle import assert_same_rows, rows

    jobs.rideshare_report_run(spark, tables_dir, f"{scratch}/run", "01-02-2024_03-04-05").collect()
    for name in ["trip_row_count", "top_pickup_boroughs", "top_dropoff_boroughs", "top_earning_routes",
                 "route_counts_by_business", "top_routes_by_volume", "avg_pay_by_period", "avg_length_by_period",
                 "earning_per_mile_by_period", "low_volume_borough_periods", "period_trips_by_borough",
                 "days_over_wait_threshold", "borough_pair_trips", "daily_avg_wait"]:
        stored = spark.read.parquet(f"{scratch}/run/{name}")
        alone = getattr(report_jobs, name)(spark, tables_dir)
        assert stored.columns == alone.columns, name
        assert_same_rows(rows(stored.toPandas()), rows(alone.toPandas()))


def test_zone_graph_run_ranks_equal_the_standalone_pagerank(spark, small_tables_dir, scratch):
    ranked = {r.id: r.pagerank for r in graph_jobs.zone_graph_run(spark, small_tables_dir, f"{scratch}/g").collect()}
    alone = {r.id: r.pagerank for r in graph_jobs.zone_pagerank(spark, small_tables_dir).collect()}
    assert ranked.keys() == alone.keys()
    assert all(abs(ranked[k] - alone[k]) < 1e-9 for k in alone)


def test_enrichment_load_partitioned_by_date_keeps_rows_and_prunes(spark, small_tables_dir, scratch):
    flat = jobs.trip_enrichment_load(spark, small_tables_dir, f"{scratch}/flat")
    parted = jobs.trip_enrichment_load(spark, small_tables_dir, f"{scratch}/parted", partition_by_date=True)
    assert parted.columns == flat.columns
    assert parted.count() == flat.count()
    assert dict(parted.dtypes)["date"] == "date"
    one_day = parted.where(F.col("date") == F.lit("2023-01-01").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert one_day.count() == flat.where(F.col("date") == F.lit("2023-01-01").cast("date")).count()


def test_reports_run_from_csv_objects_and_export_back(spark, small_tables_dir, scratch):
    import os

    from ridelens.plans import jobs
    from ridelens.sources.object_store import config_from_env
    from ridelens.sources.reports import WRITE_OPTIONS
    from ridelens.sources.tables import read_trips, read_zones

    read_trips(spark, small_tables_dir).write.options(**WRITE_OPTIONS).csv(f"{scratch}/data/trips")
    read_zones(spark, small_tables_dir).write.options(**WRITE_OPTIONS).csv(f"{scratch}/data/zones")
    config = config_from_env({"TRIP_DATA_BUCKET": f"{scratch}/data", "REPORT_BUCKET": f"{scratch}/out"}, scheme="file")
    got = jobs.object_store_report_run(spark, config, "trips", "zones", stamp="01-01-2024_00-00-00")
    assert len(os.listdir(f"{scratch}/out/reports")) == 4
    counts = {(r.business, r.month): r.value for r in got.where("report = 'trip_counts'").collect()}
    monthly = jobs.monthly_business_report_export(spark, small_tables_dir, f"{scratch}/exports", "a")
    jobs.monthly_business_report_export(spark, small_tables_dir, f"{scratch}/exports", "b")
    assert counts == {(r.business, r.month): r.trip_count for r in monthly.collect()}
    assert len(os.listdir(f"{scratch}/exports")) == 6
