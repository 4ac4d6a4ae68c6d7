"""Report jobs over the input tables folder.

Each function takes a SparkSession and the folder holding the Parquet input
tables and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import approx, comparison, models, ranking, reports
from ridelens.operators.enrich import enrich_trips, prepared_zones, with_service_date, zone_lookup
from ridelens.operators.enrich import zone_key_check as _zone_key_check
from ridelens.operators.series import series_for_business as _series_for_business
from ridelens.sources.tables import read_trips, read_zones


def _tz(spark: SparkSession, tables_dir: str):
    return read_trips(spark, tables_dir), read_zones(spark, tables_dir)


def monthly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per business and month of year."""
    return reports.monthly_trip_counts(read_trips(spark, tables_dir))


def monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform profit per business and month, full double precision."""
    return reports.monthly_profit(read_trips(spark, tables_dir))


def monthly_driver_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver earnings per business and month, full double precision."""
    return reports.monthly_driver_earnings(read_trips(spark, tables_dir))


def monthly_business_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly operating figures per platform."""
    return reports.monthly_business_kpis(read_trips(spark, tables_dir))


def monthly_trip_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in trips per platform."""
    return reports.monthly_trip_growth(read_trips(spark, tables_dir))


def trip_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the enriched trip table."""
    return reports.trip_row_count(*_tz(spark, tables_dir))


def avg_pay_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean driver pay per period, highest first."""
    return reports.avg_pay_by_period(read_trips(spark, tables_dir))


def avg_length_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip length per period, highest first."""
    return reports.avg_length_by_period(read_trips(spark, tables_dir))


def earning_per_mile_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pay over mean length per period."""
    return reports.earning_per_mile_by_period(read_trips(spark, tables_dir))


def daily_avg_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait per day of January."""
    return reports.daily_avg_wait(read_trips(spark, tables_dir), month=1)


def days_over_wait_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of January with a mean wait above 300 seconds."""
    return reports.days_over_wait_threshold(read_trips(spark, tables_dir), month=1, seconds=300)


def daily_wait_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips and wait per platform."""
    return reports.daily_wait_by_business(read_trips(spark, tables_dir))


def weekday_period_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean wait per weekday and period."""
    return reports.weekday_period_volume(read_trips(spark, tables_dir))


def low_volume_borough_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough-period pairs with fewer than 1000 trips."""
    return reports.low_volume_borough_periods(*_tz(spark, tables_dir), low=0, high=1000)


def period_trips_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evening trips per pickup borough."""
    return reports.period_trips_by_borough(*_tz(spark, tables_dir), period="evening")


def time_of_day_mix_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period shares of each pickup borough's trips."""
    return reports.time_of_day_mix_by_borough(*_tz(spark, tables_dir))


def borough_pair_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from Brooklyn to Staten Island with their pickup zone."""
    return reports.borough_pair_trips(*_tz(spark, tables_dir), src="Brooklyn", dst="Staten Island")


def borough_month_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough-to-borough trips and pay per month."""
    return reports.borough_month_flows(*_tz(spark, tables_dir))


def airport_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly airport trips by direction."""
    return reports.airport_trip_report(*_tz(spark, tables_dir))


def top_pickup_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five pickup boroughs per month (rank)."""
    return ranking.top_pickup_boroughs(*_tz(spark, tables_dir), n=5)


def top_dropoff_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five dropoff boroughs per month (dense rank)."""
    return ranking.top_dropoff_boroughs(*_tz(spark, tables_dir), n=5)


def top_earning_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 borough routes with the most driver pay."""
    return ranking.top_earning_routes(*_tz(spark, tables_dir), k=30)


def route_counts_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone route split by platform."""
    return ranking.route_counts_by_business(*_tz(spark, tables_dir))


def top_routes_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest zone routes of the two platforms."""
    return ranking.top_routes_by_volume(*_tz(spark, tables_dir), k=10)


def route_profit_and_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, pay, profit and pay per mile per zone route."""
    return ranking.route_profit_and_volume(*_tz(spark, tables_dir))


def top_pickup_zones_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three busiest pickup zones per borough."""
    return ranking.top_pickup_zones_per_borough(*_tz(spark, tables_dir), n=3)


def preview_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten trips in trip_id order."""
    return ranking.preview_rows(read_trips(spark, tables_dir), n=10, order_by=["trip_id"])


def pickup_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pickup zone attributes."""
    trips, zones = _tz(spark, tables_dir)
    return zone_lookup(trips, prepared_zones(zones), "pickup_location", "Pickup")


def trip_service_dates(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Every trip with its epoch date replaced by the calendar date in ``tz`` (UTC by default)."""
    return with_service_date(read_trips(spark, tables_dir), tz=tz)


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with pickup and dropoff zone attributes and the service date."""
    return with_service_date(enrich_trips(*_tz(spark, tables_dir)))


def zone_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone keys that occur more than once."""
    return _zone_key_check(read_zones(spark, tables_dir))


def series_for_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trip counts of Lyft."""
    return _series_for_business(reports.monthly_trip_counts(read_trips(spark, tables_dir)), "Lyft", "trip_count")


def approx_distinct_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct zone routes per month."""
    return approx.approx_distinct_routes_by_month(*_tz(spark, tables_dir))


def approx_daily_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p90 wait per service date."""
    return approx.approx_daily_wait_quantiles(read_trips(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest zone routes."""
    return approx.approx_top_routes(*_tz(spark, tables_dir), k=10)


def driver_pay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares driver pay model per platform."""
    return models.driver_pay_model(read_trips(spark, tables_dir))


def daily_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-week daily trip forecast per pickup borough."""
    return models.daily_demand_forecast(*_tz(spark, tables_dir))


def wait_time_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted wait for every trip."""
    return models.wait_time_prediction(*_tz(spark, tables_dir))


def zone_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups and dropoffs per zone and service date."""
    return reports.zone_daily_activity(*_tz(spark, tables_dir))


def borough_service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of slow pickups (wait over 300 s) per pickup borough and month."""
    return reports.borough_service_level(*_tz(spark, tables_dir), seconds=300)


def route_wait_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone routes with at least 20 timed trips whose mean wait is 1.25x their borough's."""
    return ranking.route_wait_outliers(*_tz(spark, tables_dir), min_trips=20, ratio=1.25)


def platform_like_for_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lyft's fares, pay, profit and waits beside Uber's on the same routes and periods."""
    return comparison.platform_like_for_like(read_trips(spark, tables_dir))


def profit_change_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in profit by volume, route mix and profit per trip."""
    return comparison.profit_change_breakdown(*_tz(spark, tables_dir))
