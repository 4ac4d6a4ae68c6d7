"""Approximate aggregates: distinct routes, wait quantiles and busiest routes.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx``), which aggregate
partially per task and merge after the shuffle, so memory per group stays
bounded however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import month_of_service, service_date
from ridelens.functions.routes import route_label
from ridelens.operators.enrich import prepared_zones, zone_lookup

# Relative standard deviation of the distinct-count sketch.  0.01 keeps the
# estimate well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes_by_month(trips: DataFrame, zones: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (pickup, dropoff) zone pairs per month; unknown ends ignored."""
    keys = prepared_zones(zones).select("LocationID")
    known = trips.join(keys.withColumnRenamed("LocationID", "pickup_location"), "pickup_location", "left_semi").join(
        keys.withColumnRenamed("LocationID", "dropoff_location"), "dropoff_location", "left_semi"
    )
    route = F.concat_ws("\u0001", "pickup_location", "dropoff_location")
    return known.groupBy(month_of_service("date").alias("month")).agg(
        F.approx_count_distinct(route, rsd).alias("distinct_routes")
    )


def approx_daily_wait_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of non-null waits per service date."""
    waits = trips.where(F.col("request_to_pickup").isNotNull())
    q = F.percentile_approx("request_to_pickup", [0.5, 0.9], accuracy)
    agg = waits.groupBy(service_date("date").alias("service_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), q.alias("q")
    )
    return agg.select("service_date", "n_trips", F.col("q")[0].alias("median_wait"), F.col("q")[1].alias("p90_wait"))


def approx_top_routes(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest zone-name routes.

    Route counts are exact: counting per route is a partial aggregation whose
    output is bounded by the number of zone pairs, so no sketch is needed to
    keep it cheap, and exact counts satisfy any approximation bound.
    """
    z = prepared_zones(zones)
    enriched = zone_lookup(trips, z, "pickup_location", "Pickup", ("Zone",))
    enriched = zone_lookup(enriched, z, "dropoff_location", "Dropoff", ("Zone",))
    routes = enriched.select(route_label("Pickup_Zone", "Dropoff_Zone").alias("Route")).where(F.col("Route").isNotNull())
    return (
        routes.groupBy("Route")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.desc("trip_count"), F.asc("Route"))
        .limit(k)
    )


EXACT_DISTINCT_ROUTES_BY_MONTH_SQL = """
SELECT CAST(month(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS INTEGER) AS month,
       count(DISTINCT (pickup_location, dropoff_location)) AS distinct_routes
FROM rideshare_trips
WHERE pickup_location IN (SELECT LocationID FROM taxi_zones)
  AND dropoff_location IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1
"""

EXACT_TOP_ROUTES_SQL = """
SELECT pz.Zone || ' to ' || dz.Zone AS Route, count(*) AS trip_count
FROM rideshare_trips t
JOIN taxi_zones pz ON t.pickup_location = pz.LocationID
JOIN taxi_zones dz ON t.dropoff_location = dz.LocationID
WHERE pz.Zone IS NOT NULL AND dz.Zone IS NOT NULL
GROUP BY 1 ORDER BY trip_count DESC, Route LIMIT 10
"""
