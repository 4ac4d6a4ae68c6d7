"""Hand-built cases for the report semantics that are easy to get wrong."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ridelens.functions.dates import service_date
from ridelens.operators import enrich, ranking, reports
from tests import factories as fx
from tests.factories import DAY, JAN_1_2023


def test_zone_keys_match_exactly_as_text(spark):
    t = fx.trips(spark, [{"pickup_location": k, "dropoff_location": "48"} for k in ["7", "07", " 48", "48 ", "161.0", None]])
    out = enrich.enrich_trips(t, fx.standard_zones(spark)).orderBy("trip_id").collect()
    assert [r.Pickup_Borough for r in out] == ["Queens", None, None, None, None, None]
    assert all(r.Dropoff_Zone == "Clinton East" for r in out)
    assert len(out) == 6


def test_duplicate_zone_key_stops_loading(spark):
    dup = fx.zones(spark, fx.STANDARD_ZONES + [("7", "Queens", "Astoria again", "Boro Zone")])
    assert [r.LocationID for r in enrich.zone_key_check(dup).collect()] == ["7"]
    try:
        enrich.require_unique_zone_keys(dup)
    except enrich.DuplicateZoneKeyError:
        pass
    else:
        raise AssertionError("duplicate key accepted")


def test_service_date_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(JAN_1_2023,), (JAN_1_2023 + 79200,), (JAN_1_2023 - 1,)], "date long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(service_date("date")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(2023, 1, 1), dt.date(2023, 1, 1), dt.date(2022, 12, 31)]
    ny = [r[0] for r in df.select(service_date("date", "America/New_York")).collect()]
    assert ny == [dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2022, 12, 31)]


def test_months_merge_years_and_business_compares_exactly(spark):
    jan_2022 = JAN_1_2023 - 365 * DAY
    t = fx.trips(spark, [
        {"business": "Uber", "date": JAN_1_2023},
        {"business": "Uber", "date": jan_2022},
        {"business": "uber", "date": JAN_1_2023},
        {"business": "Lyft ", "date": JAN_1_2023},
        {"business": None, "date": JAN_1_2023},
        {"business": None, "date": JAN_1_2023 + 40 * DAY},
    ])
    got = {(r.business, r.month): r.trip_count for r in reports.monthly_trip_counts(t).collect()}
    assert got == {("Uber", 1): 2, ("uber", 1): 1, ("Lyft ", 1): 1, (None, 1): 1, (None, 2): 1}


def test_sums_skip_nulls_and_are_null_over_none(spark):
    t = fx.trips(spark, [
        {"business": "Lyft", "rideshare_profit": -2.5, "driver_total_pay": None},
        {"business": "Lyft", "rideshare_profit": None, "driver_total_pay": None},
        {"business": "Uber", "rideshare_profit": 1.25, "driver_total_pay": 10.0},
    ])
    profit = {r.business: r.total_profit for r in reports.monthly_profit(t).collect()}
    pay = {r.business: r.total_earnings for r in reports.monthly_driver_earnings(t).collect()}
    assert profit == {"Lyft": -2.5, "Uber": 1.25}
    assert pay == {"Lyft": None, "Uber": 10.0}


def test_earning_per_mile_is_a_ratio_of_means(spark):
    t = fx.trips(spark, [
        {"time_of_day": "evening", "driver_total_pay": 10.0, "trip_length": 1.0},
        {"time_of_day": "evening", "driver_total_pay": 20.0, "trip_length": None},
        {"time_of_day": "evening", "driver_total_pay": None, "trip_length": 3.0},
        {"time_of_day": "night", "driver_total_pay": 5.0, "trip_length": 0.0},
        {"time_of_day": None, "driver_total_pay": 5.0, "trip_length": 1.0},
        {"time_of_day": "Evening", "driver_total_pay": 4.0, "trip_length": 2.0},
    ])
    got = {r.time_of_day: r.average_earning_per_mile for r in reports.earning_per_mile_by_period(t).collect()}
    assert got == {"evening": 15.0 / 2.0, "night": None, "Evening": 2.0}


def test_wait_threshold_is_strict_and_negative_waits_count(spark):
    t = fx.trips(spark, [
        {"date": JAN_1_2023, "request_to_pickup": 300.0},
        {"date": JAN_1_2023 + DAY, "request_to_pickup": 301.0},
        {"date": JAN_1_2023 + DAY, "request_to_pickup": -1.0},
        {"date": JAN_1_2023 + 2 * DAY, "request_to_pickup": 900.0},
        {"date": JAN_1_2023 + 3 * DAY, "request_to_pickup": None},
        {"date": JAN_1_2023 + 40 * DAY, "request_to_pickup": 999.0},
    ])
    daily = [(r.day, r.average_waiting_time) for r in reports.daily_avg_wait(t).collect()]
    assert daily == [(1, 300.0), (2, 150.0), (3, 900.0), (4, None)]
    assert [r.day for r in reports.days_over_wait_threshold(t).collect()] == [3]


def test_low_volume_bounds_are_exclusive(spark):
    rows = [{"pickup_location": "7", "time_of_day": "night"}] * 999 + [{"pickup_location": "48", "time_of_day": "night"}] * 1000
    got = reports.low_volume_borough_periods(fx.trips(spark, rows), fx.standard_zones(spark)).collect()
    assert [(r.Pickup_Borough, r.trip_count) for r in got] == [("Queens", 999)]


def test_rank_skips_and_dense_rank_does_not(spark):
    # Counts per borough in January: 9, 9, 8, 7, 6, 5, 5, 4 (made-up boroughs).
    counts = [9, 9, 8, 7, 6, 5, 5, 4]
    zone_rows = [(str(i), f"B{i}", f"Z{i}", "Boro Zone") for i in range(len(counts))]
    trip_rows = []
    for i, n in enumerate(counts):
        trip_rows += [{"pickup_location": str(i), "dropoff_location": str(i)}] * n
    t, z = fx.trips(spark, trip_rows), fx.zones(spark, zone_rows)
    assert len(ranking.top_pickup_boroughs(t, z, 5).collect()) == 5
    assert len(ranking.top_dropoff_boroughs(t, z, 5).collect()) == 7


def test_routes_propagate_null_and_merge_equal_names(spark):
    t = fx.trips(spark, [
        {"pickup_location": "7", "dropoff_location": "48", "business": "Uber"},
        {"pickup_location": "300", "dropoff_location": "48", "business": "Lyft"},
        {"pickup_location": "265", "dropoff_location": "48", "business": "Uber"},
        {"pickup_location": "999", "dropoff_location": "48", "business": "UBER"},
        {"pickup_location": "7", "dropoff_location": "48", "business": "Via"},
    ])
    got = {r.Route: (r.uber_count, r.lyft_count, r.total_count)
           for r in ranking.route_counts_by_business(t, fx.standard_zones(spark)).collect()}
    assert got == {"Astoria to Clinton East": (1, 1, 2), None: (1, 0, 1)}


def test_top_earning_routes_break_ties_on_route_with_null_last(spark):
    t = fx.trips(spark, [
        {"pickup_location": "7", "dropoff_location": "48", "driver_total_pay": 5.0},
        {"pickup_location": "11", "dropoff_location": "48", "driver_total_pay": 5.0},
        {"pickup_location": "999", "dropoff_location": "48", "driver_total_pay": 5.0},
        {"pickup_location": "5", "dropoff_location": "48", "driver_total_pay": None},
    ])
    got = [(r.Route, r.total_profit) for r in ranking.top_earning_routes(t, fx.standard_zones(spark), 3).collect()]
    assert got == [("Brooklyn to Manhattan", 5.0), ("Queens to Manhattan", 5.0), (None, 5.0)]


def test_growth_compares_with_the_calendar_previous_month(spark):
    t = fx.trips(spark, [
        {"business": "Uber", "date": JAN_1_2023},
        {"business": "Uber", "date": JAN_1_2023 + 60 * DAY},
        {"business": "Uber", "date": JAN_1_2023 + 90 * DAY},
        {"business": "Uber", "date": JAN_1_2023 + 91 * DAY},
        {"business": None, "date": JAN_1_2023},
        {"business": None, "date": JAN_1_2023 + 31 * DAY},
    ])
    got = {(r.business, r.month): (r.prev_trip_count, r.growth) for r in reports.monthly_trip_growth(t).collect()}
    assert got[("Uber", 1)] == (None, None)
    assert got[("Uber", 3)] == (None, None)
    assert got[("Uber", 4)] == (1, 1.0)
    assert got[(None, 2)] == (1, 0.0)


def test_airport_directions(spark):
    t = fx.trips(spark, [
        {"pickup_location": "132", "dropoff_location": "48", "passenger_fare": 50.0},
        {"pickup_location": "48", "dropoff_location": "138", "passenger_fare": None},
        {"pickup_location": "132", "dropoff_location": "138", "passenger_fare": 10.0},
        {"pickup_location": "7", "dropoff_location": "48", "passenger_fare": 10.0},
    ])
    got = {r.direction: (r.trip_count, r.avg_fare) for r in reports.airport_trip_report(t, fx.standard_zones(spark)).collect()}
    assert got == {"from_airport": (1, 50.0), "to_airport": (1, None), "between_airports": (1, 10.0)}


def test_time_of_day_shares_sum_to_one(spark, tables_dir):
    from ridelens.sources.tables import read_trips, read_zones

    mix = reports.time_of_day_mix_by_borough(read_trips(spark, tables_dir), read_zones(spark, tables_dir))
    sums = mix.groupBy("Pickup_Borough").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in sums)


def test_enrichment_keeps_rows_and_columns_whatever_the_partitioning(spark, tables_dir):
    from ridelens.sources.tables import read_trips, read_zones

    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    a = enrich.enrich_trips(trips, zones)
    b = enrich.enrich_trips(trips.repartition(13), zones.repartition(3))
    assert a.count() == trips.count()
    assert a.drop("Pickup_Borough", "Pickup_Zone", "Pickup_service_zone", "Dropoff_Borough", "Dropoff_Zone",
                  "Dropoff_service_zone").exceptAll(trips).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_route_wait_outliers_compare_with_the_borough(spark):
    slow = [{"pickup_location": "7", "dropoff_location": "48", "request_to_pickup": 600.0}] * 3
    normal = [{"pickup_location": "2", "dropoff_location": "48", "request_to_pickup": 200.0}] * 9
    few = [{"pickup_location": "7", "dropoff_location": "2", "request_to_pickup": 900.0}]
    unknown = [{"pickup_location": "7", "dropoff_location": "999", "request_to_pickup": 200.0}] * 5
    t = fx.trips(spark, slow + normal + few + unknown + [{"pickup_location": "2", "request_to_pickup": None}])
    got = ranking.route_wait_outliers(t, fx.standard_zones(spark), min_trips=3, ratio=1.25).collect()
    assert [(r.Route, r.trips, r.avg_wait) for r in got] == [("Astoria to Clinton East", 3, 600.0)]
    assert math.isclose(got[0].borough_avg_wait, (1800 + 1800 + 900 + 1000) / 18)
