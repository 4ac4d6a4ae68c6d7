"""Like-for-like comparisons: between the platforms, and between a month and the one before.

Both work on sums per route, so no trip ever meets another: the trips are read once,
and a hot route is collapsed inside each task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import service_date
from ridelens.operators.enrich import prepared_zones, zone_lookup

#: Trips are alike if these are equal.
ALIKE = ("pickup_location", "dropoff_location", "time_of_day")
COMPARED = ("passenger_fare", "driver_total_pay", "rideshare_profit", "request_to_pickup")


def platform_like_for_like(trips: DataFrame) -> DataFrame:
    """Each measure's mean on Lyft and on Uber, over the same routes and periods.

    A Lyft trip is compared if there are Uber trips alike, with their mean.  Uber trips
    alone on their route and period change nothing.  Returns a row per measure,
    with null means if no trip could be compared.  Trips with a null in a column of
    ``ALIKE`` are left out, as are unknown measures: nulls, and waits below zero.
    """
    one = trips.where(F.col("business").isin("Lyft", "Uber")).dropna(subset=list(ALIKE)).select("trip_id", "business", *ALIKE, *COMPARED).distinct()
    known = one.withColumn("request_to_pickup", F.when(F.col("request_to_pickup") >= 0, F.col("request_to_pickup")))

    def of(business: str, measure: str) -> Column:
        value = F.when(F.col("business") == business, F.col(measure))
        return F.struct(F.count(value).alias("n"), F.sum(value).alias("total"))

    groups = known.groupBy(*ALIKE).agg(*(F.struct(of("Lyft", m).alias("lyft"), of("Uber", m).alias("uber")).alias(m) for m in COMPARED))
    rows = []
    for measure in COMPARED:
        lyft, uber = F.col(f"{measure}.lyft"), F.col(f"{measure}.uber")
        compared = uber["n"] > 0
        trip_count = F.coalesce(F.sum(F.when(compared, lyft["n"])), F.lit(0))
        rows.append(F.struct(
            F.lit(measure).alias("measure"), F.coalesce(F.sum(lyft["n"]), F.lit(0)).alias("lyft_trips"), trip_count.alias("compared_trips"),
            F.try_divide(F.sum(F.when(compared, lyft["total"])), trip_count).alias("lyft_mean"),
            F.try_divide(F.sum(F.when(compared, lyft["n"] * uber["total"] / uber["n"])), trip_count).alias("uber_mean")))
    return groups.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def profit_change_breakdown(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each month's change in platform profit, split into three effects that add up to it.

    * ``volume_effect``: more or fewer trips, at the earlier month's profit per trip;
    * ``mix_effect``: trips moving between borough routes of unequal profit;
    * ``margin_effect``: another profit per trip on the same routes.

    A row per business and month that has trips in the calendar month before.  A route
    without trips then takes that month's profit per trip.  Locations that match no zone
    count as one more borough, and trips with null profit do not count.
    """
    month = F.trunc(service_date("date"), "MM").alias("month")
    one = (trips.where(F.col("rideshare_profit").isNotNull())
           .select("trip_id", "business", month, "pickup_location", "dropoff_location", "rideshare_profit").distinct())
    lookup = prepared_zones(zones)
    for end in ("pickup", "dropoff"):
        one = zone_lookup(one, lookup, f"{end}_location", end, ("Borough",))
    routes = one.groupBy("business", "month", "pickup_Borough", "dropoff_Borough").agg(F.count("*").alias("n"), F.sum("rideshare_profit").alias("profit"))

    def before(value: str, *keys: str) -> Column:
        """``value`` in the calendar month before, null if that month has no row."""
        rows = Window.partitionBy("business", *keys).orderBy("month")
        return F.when(F.lag("month").over(rows) == F.add_months("month", -1), F.lag(value).over(rows))

    own_mean = before("mean", "pickup_Borough", "dropoff_Borough")
    months = (routes.withColumn("mean", F.col("profit") / F.col("n")).withColumn("mean_before", own_mean)
              .groupBy("business", "month").agg(
                  F.sum("n").alias("n"), F.sum("profit").alias("profit"),
                  F.coalesce(F.sum(F.col("n") * F.col("mean_before")), F.lit(0.0)).alias("at_old_means"),
                  F.coalesce(F.sum(F.when(F.col("mean_before").isNull(), F.col("n"))), F.lit(0)).alias("on_new_routes"))
              .withColumn("n_before", before("n")).withColumn("profit_before", before("profit")).where("n_before IS NOT NULL"))
    overall = F.col("profit_before") / F.col("n_before")
    # This month's trips, had each route kept the profit per trip of the month before.
    unchanged = F.col("at_old_means") + F.col("on_new_routes") * overall
    return months.select(
        "business", "month", (F.col("profit") - F.col("profit_before")).alias("profit_change"),
        ((F.col("n") - F.col("n_before")) * overall).alias("volume_effect"),
        (unchanged - F.col("n") * overall).alias("mix_effect"), (F.col("profit") - unchanged).alias("margin_effect"))


PLATFORM_LIKE_FOR_LIKE_SQL = f"""
WITH one AS (
  SELECT DISTINCT trip_id, business, {', '.join(ALIKE)}, passenger_fare, driver_total_pay, rideshare_profit,
         CASE WHEN request_to_pickup >= 0 THEN request_to_pickup END AS request_to_pickup
  FROM rideshare_trips
  WHERE business IN ('Uber', 'Lyft') AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL AND time_of_day IS NOT NULL
), known AS (
  UNPIVOT one ON {', '.join(COMPARED)} INTO NAME measure VALUE amount
), uber AS (
  SELECT measure, {', '.join(ALIKE)}, avg(amount) AS typical FROM known WHERE business = 'Uber' GROUP BY ALL
), lyft AS (SELECT * FROM known WHERE business = 'Lyft')
SELECT m.measure, count(l.amount) AS lyft_trips, count(u.typical) AS compared_trips,
       avg(l.amount) FILTER (WHERE u.typical IS NOT NULL) AS lyft_mean, avg(u.typical) AS uber_mean
FROM (SELECT unnest({list(COMPARED)}) AS measure) m LEFT JOIN lyft l USING (measure) LEFT JOIN uber u
  ON u.measure = l.measure AND {' AND '.join(f'u.{c} = l.{c}' for c in ALIKE)}
GROUP BY m.measure
"""

PROFIT_CHANGE_BREAKDOWN_SQL = """
WITH one AS (SELECT DISTINCT * FROM rideshare_trips WHERE rideshare_profit IS NOT NULL),
routes AS (
  SELECT coalesce(business, '<null>') AS business, coalesce(p.Borough, '<none>') AS a, coalesce(d.Borough, '<none>') AS b,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS DATE) AS month,
         count(*) AS n, avg(rideshare_profit) AS m
  FROM one LEFT JOIN taxi_zones p ON p.LocationID = pickup_location LEFT JOIN taxi_zones d ON d.LocationID = dropoff_location GROUP BY ALL
), months AS (SELECT business, month, sum(n) AS n, sum(n * m) AS p FROM routes GROUP BY ALL
), pairs AS (
  SELECT t.business, t.month, e.month AS month0, t.n AS n1, t.p AS p1, e.n AS n0, e.p AS p0
  FROM months t JOIN months e ON e.business = t.business AND e.month = t.month - INTERVAL 1 MONTH
), both_months AS (
  SELECT business, month, a, b, sum(s1) AS s1, sum(s0) AS s0, max(m1) AS m1, max(m0) AS m0 FROM (
    SELECT q.business, q.month, r.a, r.b, r.n / q.n1 AS s1, 0 AS s0, r.m AS m1, NULL AS m0 FROM pairs q JOIN routes r ON r.business = q.business AND r.month = q.month
    UNION ALL
    SELECT q.business, q.month, r.a, r.b, 0, r.n / q.n0, NULL, r.m FROM pairs q JOIN routes r ON r.business = q.business AND r.month = q.month0
  ) GROUP BY ALL
)
SELECT nullif(q.business, '<null>') AS business, q.month, any_value(p1 - p0) AS profit_change, any_value((n1 - n0) * p0 / n0) AS volume_effect,
       any_value(n1) * sum((s1 - s0) * coalesce(m0, p0 / n0)) AS mix_effect,
       any_value(n1) * sum(CASE WHEN s1 > 0 THEN s1 * (m1 - coalesce(m0, p0 / n0)) ELSE 0 END) AS margin_effect
FROM pairs q JOIN both_months USING (business, month) GROUP BY q.business, q.month
"""
