"""Reports over six made-up trips, with results worked out by hand."""

import pytest

from ridelens.operators import ranking, reports
from tests import factories

FEBRUARY = factories.JAN_1_2023 + 31 * factories.DAY
COLUMNS = ("business", "pickup_location", "dropoff_location", "time_of_day", "driver_total_pay", "trip_length", "request_to_pickup",
           "date", "passenger_fare", "rideshare_profit")
TRIPS = [
    ("Uber", "11", "5", "evening", 10.0, 2.0, 100.0, factories.JAN_1_2023, 15.0, 5.0),
    ("Uber", "11", "5", "morning", 20.0, 4.0, 400.0, factories.JAN_1_2023, 22.0, 2.0),
    ("Lyft", "300", "5", "evening", 30.0, None, -1.0, FEBRUARY, 30.0, 0.0),
    ("Uber", "48", "2", "evening", None, 6.0, 301.0, factories.JAN_1_2023, None, None),
    ("Lyft", "48", "999", "Evening", 8.0, 1.0, None, FEBRUARY, 6.0, -2.0),
    ("Uber", None, "48", "morning", 4.0, 2.0, 300.0, factories.JAN_1_2023, 5.0, 1.0),
]


@pytest.fixture(scope="module")
def trips(spark):
    return factories.trips(spark, [dict(zip(COLUMNS, row, strict=True)) for row in TRIPS])


@pytest.fixture(scope="module")
def zones(spark):
    return factories.standard_zones(spark)


def _rows(df, *columns) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def test_means_per_period(trips):
    assert _rows(reports.avg_pay_by_period(trips)) == [("evening", 20.0), ("morning", 12.0), ("Evening", 8.0)]
    assert _rows(reports.avg_length_by_period(trips)) == [("evening", 4.0), ("morning", 3.0), ("Evening", 1.0)]


def test_trips_per_borough(trips, zones):
    assert set(_rows(reports.period_trips_by_borough(trips, zones))) == {("Brooklyn", "evening", 2), ("Manhattan", "evening", 1)}
    assert sorted(_rows(reports.borough_pair_trips(trips, zones), "Pickup_Zone")) == [("Astoria",), ("Bath Beach",), ("Bath Beach",)]
    assert set(_rows(reports.borough_month_flows(trips, zones), "month", "Pickup_Borough", "Dropoff_Borough", "trip_count", "total_pay")) == {
        (1, "Brooklyn", "Staten Island", 2, 30.0), (2, "Brooklyn", "Staten Island", 1, 30.0), (1, "Manhattan", "Queens", 1, None),
        (2, "Manhattan", None, 1, 8.0), (1, None, "Manhattan", 1, 4.0)}


def test_monthly_figures_per_business(trips):
    found = _rows(reports.monthly_business_kpis(trips), "business", "month", "trip_count", "total_fare", "total_pay", "total_profit",
                  "avg_trip_length", "avg_wait", "profit_margin")
    assert sorted(found) == [("Lyft", 2, 2, 36.0, 38.0, -2.0, 1.0, -1.0, -2 / 36), ("Uber", 1, 4, 42.0, 34.0, 8.0, 3.5, 275.25, 8 / 42)]


def test_share_of_slow_pickups(trips, zones):
    found = _rows(reports.borough_service_level(trips, zones), "Pickup_Borough", "month", "trip_count", "waited_trips", "slow_pickups", "slow_share")
    assert set(found) == {("Brooklyn", 1, 2, 2, 1, 0.5), ("Brooklyn", 2, 1, 0, 0, None), ("Manhattan", 1, 1, 1, 1, 1.0),
                          ("Manhattan", 2, 1, 0, 0, None), (None, 1, 1, 1, 0, 0.0)}


def test_routes(trips, zones):
    found = _rows(ranking.route_profit_and_volume(trips, zones), "Route", "trip_count", "total_pay", "total_profit", "avg_trip_length", "pay_per_mile")
    assert set(found) == {
        ("Bath Beach to Arden Heights", 2, 30.0, 7.0, 3.0, 5.0), ("Astoria to Arden Heights", 1, 30.0, 0.0, None, None),
        ("Clinton East to Jamaica Bay", 1, None, None, 6.0, None), (None, 2, 12.0, -1.0, 1.5, 4.0)}


def test_busiest_zones_and_first_trips(trips, zones):
    assert set(_rows(ranking.top_pickup_zones_per_borough(trips, zones, n=1))) == {
        ("Brooklyn", "11", "Bath Beach", 2, 1), ("Manhattan", "48", "Clinton East", 2, 1)}
    assert _rows(ranking.preview_rows(trips, 2, ["trip_id"]), "trip_id") == [(1,), (2,)]
