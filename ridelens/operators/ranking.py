"""Top-n per group, top-k and route reports.

Top-n per month is a window ``rank``/``dense_rank`` over the *aggregated*
counts (a handful of rows per month), filtered directly on the rank so
Catalyst can apply its window group limit.  No tie-breaker is added to the
window order: tied groups are all kept.  Global top-k pairs ``orderBy`` with
``limit`` so Spark plans a per-task top-k instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import month_of_service
from ridelens.functions.routes import route_label
from ridelens.operators.enrich import ENRICHED_TRIPS_SQL, SERVICE_DATE_SQL, prepared_zones, zone_lookup


def _count() -> F.Column:
    return F.count(F.lit(1))


def top_n_per_month(counts: DataFrame, borough: str, n: int, rank_fn) -> DataFrame:
    """Keep each month's rows of ``(borough, Month, trip_count)`` whose rank is at most ``n``.

    No tie-breaker is added to the window order, so tied boroughs are all kept.
    """
    by_month = Window.partitionBy("Month").orderBy(F.desc("trip_count"))
    return (
        counts.withColumn("__rank", rank_fn().over(by_month))
        .where(F.col("__rank") <= n)
        .select(borough, "Month", "trip_count")
        .orderBy("Month", F.desc("trip_count"))
    )


def zone_pair_base(trips: DataFrame, keys: tuple[str, ...] = ("Month", "business")) -> DataFrame:
    """Trips and summed driver pay per (pickup key, dropoff key, *keys).

    The full report job derives all its route and borough rankings from this
    one aggregate, so they share a single scan of the trips and zone names
    are joined onto one row per key combination instead of one per trip.  A
    single ranking on its own is cheaper straight from the trips (fewer
    groups per task), which is what the standalone operators do.
    ``keys`` may hold ``Month`` and ``business``.
    """
    group = [F.col("pickup_location"), F.col("dropoff_location")]
    for k in keys:
        group.append(month_of_service("date").alias("Month") if k == "Month" else F.col(k))
    return trips.groupBy(*group).agg(_count().alias("trip_count"), F.sum("driver_total_pay").alias("total_pay"))


def borough_month_counts(base: DataFrame, zones: DataFrame, end: str) -> DataFrame:
    """``(<end>_Borough, Month, trip_count)`` from a zone-pair base with ``Month``."""
    key = "pickup_location" if end == "Pickup" else "dropoff_location"
    borough = f"{end}_Borough"
    looked = zone_lookup(base, prepared_zones(zones), key, end, ("Borough",))
    return looked.groupBy(borough, "Month").agg(F.sum("trip_count").alias("trip_count"))


def trip_borough_month_counts(trips: DataFrame, zones: DataFrame, end: str) -> DataFrame:
    """``(<end>_Borough, Month, trip_count)`` straight from trips.

    The broadcast lookup runs inside each scan task and the counts are
    pre-aggregated there, so each task sends at most one row per borough and
    month to the shuffle.
    """
    key = "pickup_location" if end == "Pickup" else "dropoff_location"
    borough = f"{end}_Borough"
    looked = zone_lookup(trips, prepared_zones(zones), key, end, ("Borough",))
    return looked.groupBy(borough, month_of_service("date").alias("Month")).agg(_count().alias("trip_count"))


def top_pickup_boroughs(trips: DataFrame, zones: DataFrame, n: int = 5) -> DataFrame:
    """Most frequent pickup boroughs per month; ties share a rank and ranks skip."""
    return top_n_per_month(trip_borough_month_counts(trips, zones, "Pickup"), "Pickup_Borough", n, F.rank)


def top_dropoff_boroughs(trips: DataFrame, zones: DataFrame, n: int = 5) -> DataFrame:
    """Most frequent dropoff boroughs per month; dense ranks, so ties never skip."""
    return top_n_per_month(trip_borough_month_counts(trips, zones, "Dropoff"), "Dropoff_Borough", n, F.dense_rank)


def _routes(trips: DataFrame, zones: DataFrame, level: str) -> DataFrame:
    z = prepared_zones(zones)
    enriched = zone_lookup(trips, z, "pickup_location", "Pickup", (level,))
    enriched = zone_lookup(enriched, z, "dropoff_location", "Dropoff", (level,))
    return enriched.withColumn("Route", route_label(f"Pickup_{level}", f"Dropoff_{level}"))


def earning_routes(base: DataFrame, zones: DataFrame, k: int = 30) -> DataFrame:
    """Top ``k`` borough routes by summed driver pay, from a zone-pair base."""
    return (
        _routes(base, zones, "Borough")
        .groupBy("Route")
        .agg(F.sum("total_pay").alias("total_profit"))
        .orderBy(F.desc_nulls_last("total_profit"), F.asc_nulls_last("Route"))
        .limit(k)
    )


def top_earning_routes(trips: DataFrame, zones: DataFrame, k: int = 30) -> DataFrame:
    """Borough-to-borough routes with the largest summed driver pay.

    The output column keeps the historical name ``total_profit`` although it
    sums ``driver_total_pay``.  Ties break on the route, nulls last.
    """
    return (
        _routes(trips, zones, "Borough")
        .groupBy("Route")
        .agg(F.sum("driver_total_pay").alias("total_profit"))
        .orderBy(F.desc_nulls_last("total_profit"), F.asc_nulls_last("Route"))
        .limit(k)
    )


def route_counts(base: DataFrame, zones: DataFrame, businesses: tuple[str, str] = ("Uber", "Lyft")) -> DataFrame:
    """Zone-route trip counts split by platform, from a zone-pair base with ``business``."""
    first, second = businesses
    per_business = (
        _routes(base, zones, "Zone")
        .groupBy("Route")
        .agg(
            F.sum(F.when(F.col("business") == first, F.col("trip_count")).otherwise(0)).alias("uber_count"),
            F.sum(F.when(F.col("business") == second, F.col("trip_count")).otherwise(0)).alias("lyft_count"),
        )
    )
    return per_business.withColumn("total_count", F.col("uber_count") + F.col("lyft_count"))


def route_counts_by_business(trips: DataFrame, zones: DataFrame, businesses: tuple[str, str] = ("Uber", "Lyft")) -> DataFrame:
    """Trips per zone-to-zone route split by platform, as a one-pass fixed pivot."""
    first, second = businesses
    counts = (
        _routes(trips, zones, "Zone")
        .groupBy("Route")
        .agg(
            F.count_if(F.col("business") == first).alias("uber_count"),
            F.count_if(F.col("business") == second).alias("lyft_count"),
        )
    )
    return counts.withColumn("total_count", F.col("uber_count") + F.col("lyft_count"))


def top_routes(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the largest ``total_count``, ties by route, null last."""
    return counts.orderBy(F.desc("total_count"), F.asc_nulls_last("Route")).limit(k)


def top_routes_by_volume(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the most trips on the two platforms."""
    return top_routes(route_counts_by_business(trips, zones), k)


def route_profit_and_volume(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Volume, pay, profit, mean length and pay per mile for every zone route."""
    both = F.col("driver_total_pay").isNotNull() & F.col("trip_length").isNotNull()
    agg = (
        _routes(trips, zones, "Zone")
        .groupBy("Route")
        .agg(
            _count().alias("trip_count"),
            F.sum("driver_total_pay").alias("total_pay"),
            F.sum("rideshare_profit").alias("total_profit"),
            F.avg("trip_length").alias("avg_trip_length"),
            F.sum(F.when(both, F.col("driver_total_pay"))).alias("__pay"),
            F.sum(F.when(both, F.col("trip_length"))).alias("__len"),
        )
    )
    return agg.select(
        "Route", "trip_count", "total_pay", "total_profit", "avg_trip_length",
        F.try_divide("__pay", "__len").alias("pay_per_mile"),
    )


def top_pickup_zones_per_borough(trips: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest pickup zones of every borough, ties kept (``rank``).

    Trips are counted per pickup key first and only then joined to the zone
    table, so the join sees one row per key rather than one per trip.
    """
    per_key = trips.groupBy(F.col("pickup_location").alias("LocationID")).agg(_count().alias("trip_count"))
    zone_cols = prepared_zones(zones).select("LocationID", "Borough", "Zone")
    counted = per_key.join(zone_cols, "LocationID", "inner")
    by_borough = Window.partitionBy("Borough").orderBy(F.desc("trip_count"))
    return (
        counted.withColumn("rank", F.rank().over(by_borough))
        .where(F.col("rank") <= n)
        .select("Borough", "LocationID", "Zone", "trip_count", F.col("rank").cast("int").alias("rank"))
    )


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; deterministic when an order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


MONTH_SQL = f"CAST(month({SERVICE_DATE_SQL}) AS INTEGER)"

TOP_PICKUP_BOROUGHS_SQL = f"""
SELECT Pickup_Borough, Month, trip_count FROM (
  SELECT *, rank() OVER (PARTITION BY Month ORDER BY trip_count DESC) AS r FROM (
    SELECT Pickup_Borough, {MONTH_SQL} AS Month, count(*) AS trip_count
    FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY ALL
  ) c
) t WHERE r <= 5
"""

TOP_DROPOFF_BOROUGHS_SQL = f"""
SELECT Dropoff_Borough, Month, trip_count FROM (
  SELECT *, dense_rank() OVER (PARTITION BY Month ORDER BY trip_count DESC) AS r FROM (
    SELECT Dropoff_Borough, {MONTH_SQL} AS Month, count(*) AS trip_count
    FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY ALL
  ) c
) t WHERE r <= 5
"""

TOP_EARNING_ROUTES_SQL = f"""
SELECT Pickup_Borough || ' to ' || Dropoff_Borough AS Route, sum(driver_total_pay) AS total_profit
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY 1
ORDER BY total_profit DESC NULLS LAST, Route ASC NULLS LAST LIMIT 30
"""

ROUTE_COUNTS_BY_BUSINESS_SQL = f"""
SELECT Pickup_Zone || ' to ' || Dropoff_Zone AS Route,
       CAST(count(*) FILTER (WHERE business = 'Uber') AS BIGINT) AS uber_count,
       CAST(count(*) FILTER (WHERE business = 'Lyft') AS BIGINT) AS lyft_count,
       CAST(count(*) FILTER (WHERE business IN ('Uber', 'Lyft')) AS BIGINT) AS total_count
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY 1
"""

TOP_ROUTES_BY_VOLUME_SQL = f"""
SELECT * FROM ({ROUTE_COUNTS_BY_BUSINESS_SQL}) r
ORDER BY total_count DESC, Route ASC NULLS LAST LIMIT 10
"""

ROUTE_PROFIT_AND_VOLUME_SQL = f"""
SELECT Pickup_Zone || ' to ' || Dropoff_Zone AS Route, count(*) AS trip_count,
       sum(driver_total_pay) AS total_pay, sum(rideshare_profit) AS total_profit,
       avg(trip_length) AS avg_trip_length,
       CASE WHEN sum(trip_length) FILTER (WHERE driver_total_pay IS NOT NULL AND trip_length IS NOT NULL) <> 0
            THEN sum(driver_total_pay) FILTER (WHERE driver_total_pay IS NOT NULL AND trip_length IS NOT NULL)
               / sum(trip_length) FILTER (WHERE driver_total_pay IS NOT NULL AND trip_length IS NOT NULL)
       END AS pay_per_mile
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY 1
"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = """
SELECT Borough, LocationID, Zone, trip_count, CAST(r AS INTEGER) AS rank FROM (
  SELECT z.Borough, z.LocationID, z.Zone, count(*) AS trip_count,
         rank() OVER (PARTITION BY z.Borough ORDER BY count(*) DESC) AS r
  FROM rideshare_trips t JOIN taxi_zones z ON t.pickup_location = z.LocationID
  GROUP BY z.Borough, z.LocationID, z.Zone
) x WHERE r <= 3
"""

PREVIEW_TRIPS_SQL = "SELECT * FROM rideshare_trips ORDER BY trip_id LIMIT 10"


def route_wait_outliers(trips: DataFrame, zones: DataFrame, min_trips: int = 20, ratio: float = 1.25) -> DataFrame:
    """Zone routes whose mean wait is at least ``ratio`` times their pickup borough's.

    Only routes with at least ``min_trips`` trips with a known wait, which is
    0 or more, are judged.  Waits are aggregated per zone route (sums and counts) and the
    borough means are window sums over that small aggregate, so the trips
    are scanned once.
    """
    z = prepared_zones(zones)
    looked = zone_lookup(trips, z, "pickup_location", "Pickup", ("Borough", "Zone"))
    looked = zone_lookup(looked, z, "dropoff_location", "Dropoff", ("Zone",))
    per_route = (
        looked.where(F.col("request_to_pickup") >= 0)
        .groupBy("Pickup_Borough", route_label("Pickup_Zone", "Dropoff_Zone").alias("Route"))
        .agg(_count().alias("trips"), F.sum("request_to_pickup").alias("wait_sum"))
    )
    in_borough = Window.partitionBy("Pickup_Borough")
    with_borough = per_route.withColumn(
        "borough_avg_wait", F.sum("wait_sum").over(in_borough) / F.sum("trips").over(in_borough)
    )
    judged = with_borough.where(
        F.col("Route").isNotNull() & F.col("Pickup_Borough").isNotNull() & (F.col("trips") >= min_trips)
    )
    scored = judged.select(
        "Pickup_Borough", "Route", "trips",
        (F.col("wait_sum") / F.col("trips")).alias("avg_wait"),
        "borough_avg_wait",
    )
    scored = scored.withColumn("wait_ratio", F.try_divide(F.col("avg_wait"), F.col("borough_avg_wait")))
    return scored.where(F.col("wait_ratio") >= ratio)


ROUTE_WAIT_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT Pickup_Borough, Pickup_Zone || ' to ' || Dropoff_Zone AS Route,
         count(*) AS trips, sum(request_to_pickup) AS wait_sum
  FROM ({ENRICHED_TRIPS_SQL}) e WHERE request_to_pickup >= 0 GROUP BY ALL
), b AS (SELECT Pickup_Borough, sum(wait_sum) / sum(trips) AS borough_avg_wait FROM r GROUP BY ALL)
SELECT r.Pickup_Borough, Route, trips, wait_sum / trips AS avg_wait, borough_avg_wait,
       CASE WHEN borough_avg_wait <> 0 THEN (wait_sum / trips) / borough_avg_wait END AS wait_ratio
FROM r JOIN b ON r.Pickup_Borough = b.Pickup_Borough
WHERE Route IS NOT NULL AND trips >= 20
  AND CASE WHEN borough_avg_wait <> 0 THEN (wait_sum / trips) / borough_avg_wait END >= 1.25
"""
