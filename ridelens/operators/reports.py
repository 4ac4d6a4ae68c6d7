"""Monthly, period, daily and borough reports over typed trips.

Every operator takes the typed trip table (``date`` in epoch seconds) and,
where zone attributes are needed, the zone table; only the lookups a report
uses are joined.  Aggregations are plain ``groupBy().agg()`` so Spark runs a
partial (map-side) aggregation before the shuffle: a hot key such as one
business holding almost every row is collapsed per task before it moves.
Group keys compare exactly: ``'uber'``, ``'Lyft '`` and null are groups of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import month_of_service, service_date, weekday_iso
from ridelens.operators.enrich import ENRICHED_TRIPS_SQL, SERVICE_DATE_SQL, enrich_trips, prepared_zones, zone_lookup


def _count() -> F.Column:
    return F.count(F.lit(1))


def _with_month(trips: DataFrame, name: str = "month") -> DataFrame:
    return trips.withColumn(name, month_of_service("date"))


def trip_row_count(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: the number of trip rows after pickup and dropoff enrichment."""
    return enrich_trips(trips, zones).agg(_count().alias("row_count"))


def monthly_business_report(trips: DataFrame, float32: bool = False) -> DataFrame:
    """Trips, platform profit and driver earnings per business and month, one pass.

    ``float32=True`` narrows the totals to 32-bit floats as older exports did.
    """
    total_type = "float" if float32 else "double"
    return (
        _with_month(trips)
        .groupBy("business", "month")
        .agg(
            _count().alias("trip_count"),
            F.sum("rideshare_profit").cast(total_type).alias("total_profit"),
            F.sum("driver_total_pay").cast(total_type).alias("total_earnings"),
        )
    )


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per business and month of year (years merge)."""
    return _with_month(trips).groupBy("business", "month").agg(_count().alias("trip_count"))


def monthly_profit(trips: DataFrame, float32: bool = False) -> DataFrame:
    """Summed platform profit per business and month; totals may be negative."""
    total = F.sum("rideshare_profit")
    return (
        _with_month(trips)
        .groupBy("business", "month")
        .agg((total.cast("float") if float32 else total).alias("total_profit"))
    )


def monthly_driver_earnings(trips: DataFrame, float32: bool = False) -> DataFrame:
    """Summed driver pay per business and month."""
    pay = F.col("driver_total_pay").cast("float") if float32 else F.col("driver_total_pay")
    total = F.sum(pay)
    return (
        _with_month(trips)
        .groupBy("business", "month")
        .agg((total.cast("float") if float32 else total).alias("total_earnings"))
    )


def monthly_business_kpis(trips: DataFrame) -> DataFrame:
    """Monthly operating figures per platform, with margin = profit / fare."""
    agg = (
        _with_month(trips)
        .groupBy("business", "month")
        .agg(
            _count().alias("trip_count"),
            F.sum("passenger_fare").alias("total_fare"),
            F.sum("driver_total_pay").alias("total_pay"),
            F.sum("rideshare_profit").alias("total_profit"),
            F.avg("trip_length").alias("avg_trip_length"),
            F.avg("request_to_pickup").alias("avg_wait"),
        )
    )
    margin = F.when(F.col("total_fare") != 0, F.col("total_profit") / F.col("total_fare"))
    return agg.withColumn("profit_margin", margin)


def monthly_trip_growth(trips: DataFrame) -> DataFrame:
    """Month-over-month change in trips per business.

    The previous month is matched by value (``month - 1``), not by position:
    ``lag`` over the small per-business aggregate gives the previous month
    that has rows, and it counts only when it is the calendar month before,
    so a month without rows gives a null previous count.  The trips are
    scanned once.
    """
    from pyspark.sql import Window

    counts = monthly_trip_counts(trips)
    by_month = Window.partitionBy("business").orderBy("month")
    prev_month, prev_count = F.lag("month").over(by_month), F.lag("trip_count").over(by_month)
    with_prev = counts.withColumn("prev_trip_count", F.when(prev_month == F.col("month") - 1, prev_count))
    growth = (F.col("trip_count") - F.col("prev_trip_count")) / F.col("prev_trip_count")
    return with_prev.select("business", "month", "trip_count", "prev_trip_count", growth.alias("growth"))


def avg_pay_by_period(trips: DataFrame) -> DataFrame:
    """Mean driver pay per time-of-day period, highest first."""
    return (
        trips.groupBy("time_of_day")
        .agg(F.avg("driver_total_pay").alias("average_driver_total_pay"))
        .orderBy(F.desc_nulls_last("average_driver_total_pay"))
    )


def avg_length_by_period(trips: DataFrame) -> DataFrame:
    """Mean trip length per time-of-day period, highest first."""
    return (
        trips.groupBy("time_of_day")
        .agg(F.avg("trip_length").alias("average_trip_length"))
        .orderBy(F.desc_nulls_last("average_trip_length"))
    )


def earning_per_mile_by_period(trips: DataFrame) -> DataFrame:
    """Mean pay divided by mean trip length per non-null period.

    Both means come from one aggregation (rather than joining two reports);
    a null period is dropped as an inner join of the two reports would.
    """
    means = (
        trips.where(F.col("time_of_day").isNotNull())
        .groupBy("time_of_day")
        .agg(F.avg("driver_total_pay").alias("pay"), F.avg("trip_length").alias("length"))
    )
    return means.select("time_of_day", F.try_divide("pay", "length").alias("average_earning_per_mile"))


def daily_avg_wait(trips: DataFrame, month: int = 1) -> DataFrame:
    """Mean request-to-pickup wait per day of the given month, ordered by day."""
    day = service_date("date")
    return (
        trips.where(F.month(day) == month)
        .groupBy(F.dayofmonth(day).alias("day"))
        .agg(F.avg("request_to_pickup").alias("average_waiting_time"))
        .orderBy("day")
    )


def days_over_wait_threshold(trips: DataFrame, month: int = 1, seconds: float = 300) -> DataFrame:
    """Days of the month whose mean wait is strictly above ``seconds``."""
    return daily_avg_wait(trips, month).where(F.col("average_waiting_time") > seconds)


def daily_wait_by_business(trips: DataFrame) -> DataFrame:
    """Trips, mean and maximum wait per business and service date."""
    return trips.groupBy("business", service_date("date").alias("service_date")).agg(
        _count().alias("trip_count"),
        F.avg("request_to_pickup").alias("avg_wait"),
        F.max("request_to_pickup").alias("max_wait"),
    )


def weekday_period_volume(trips: DataFrame) -> DataFrame:
    """Trips and mean wait per ISO weekday and time-of-day period."""
    return trips.groupBy(weekday_iso(service_date("date")).alias("weekday"), "time_of_day").agg(
        _count().alias("trip_count"), F.avg("request_to_pickup").alias("avg_wait")
    )


def _pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return zone_lookup(trips, prepared_zones(zones), "pickup_location", "Pickup", ("Borough",))


def low_volume_borough_periods(trips: DataFrame, zones: DataFrame, low: int = 0, high: int = 1000) -> DataFrame:
    """Pickup borough and period pairs with ``low < trips < high`` (both exclusive)."""
    counts = _pickup_borough(trips, zones).groupBy("Pickup_Borough", "time_of_day").agg(_count().alias("trip_count"))
    return counts.where((F.col("trip_count") > low) & (F.col("trip_count") < high))


def period_trips_by_borough(trips: DataFrame, zones: DataFrame, period: str = "evening") -> DataFrame:
    """Trips of one period (exact match) per pickup borough."""
    return (
        _pickup_borough(trips.where(F.col("time_of_day") == period), zones)
        .groupBy("Pickup_Borough", "time_of_day")
        .agg(_count().alias("trip_count"))
    )


def time_of_day_mix_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each pickup borough's trips split by period, with the period's share."""
    from pyspark.sql import Window

    counts = _pickup_borough(trips, zones).groupBy("Pickup_Borough", "time_of_day").agg(_count().alias("trip_count"))
    per_borough = Window.partitionBy("Pickup_Borough")
    return counts.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(per_borough))


def borough_pair_trips(trips: DataFrame, zones: DataFrame, src: str = "Brooklyn", dst: str = "Staten Island") -> DataFrame:
    """Every trip from borough ``src`` to borough ``dst``, with its pickup zone."""
    z = prepared_zones(zones)
    enriched = zone_lookup(trips, z, "pickup_location", "Pickup", ("Borough", "Zone"))
    enriched = zone_lookup(enriched, z, "dropoff_location", "Dropoff", ("Borough",))
    return enriched.where((F.col("Pickup_Borough") == src) & (F.col("Dropoff_Borough") == dst)).select(
        "Pickup_Borough", "Dropoff_Borough", "Pickup_Zone"
    )


def borough_month_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Origin-destination matrix of trips and pay between boroughs per month."""
    z = prepared_zones(zones)
    enriched = zone_lookup(trips, z, "pickup_location", "Pickup", ("Borough",))
    enriched = zone_lookup(enriched, z, "dropoff_location", "Dropoff", ("Borough",))
    return (
        _with_month(enriched)
        .groupBy("month", "Pickup_Borough", "Dropoff_Borough")
        .agg(_count().alias("trip_count"), F.sum("driver_total_pay").alias("total_pay"))
    )


def period_borough_base(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, and sums and counts of pay and length, per pickup borough and period.

    The period and borough reports of the full report job are derived from
    this small aggregate, so they share one scan of the trips.
    """
    return _pickup_borough(trips, zones).groupBy("Pickup_Borough", "time_of_day").agg(
        _count().alias("trip_count"),
        F.sum("driver_total_pay").alias("pay_sum"),
        F.count("driver_total_pay").alias("pay_n"),
        F.sum("trip_length").alias("length_sum"),
        F.count("trip_length").alias("length_n"),
    )


def _period_means(base: DataFrame) -> DataFrame:
    def mean(total: str, n: str) -> F.Column:
        return F.when(F.sum(n) > 0, F.sum(total) / F.sum(n))

    return base.groupBy("time_of_day").agg(
        mean("pay_sum", "pay_n").alias("pay"), mean("length_sum", "length_n").alias("length")
    )


def avg_pay_from_base(base: DataFrame) -> DataFrame:
    """:func:`avg_pay_by_period` from a borough-period base."""
    return (
        _period_means(base)
        .select("time_of_day", F.col("pay").alias("average_driver_total_pay"))
        .orderBy(F.desc_nulls_last("average_driver_total_pay"))
    )


def avg_length_from_base(base: DataFrame) -> DataFrame:
    """:func:`avg_length_by_period` from a borough-period base."""
    return (
        _period_means(base)
        .select("time_of_day", F.col("length").alias("average_trip_length"))
        .orderBy(F.desc_nulls_last("average_trip_length"))
    )


def earning_per_mile_from_base(base: DataFrame) -> DataFrame:
    """:func:`earning_per_mile_by_period` from a borough-period base."""
    means = _period_means(base.where(F.col("time_of_day").isNotNull()))
    return means.select("time_of_day", F.try_divide("pay", "length").alias("average_earning_per_mile"))


def low_volume_from_base(base: DataFrame, low: int = 0, high: int = 1000) -> DataFrame:
    """:func:`low_volume_borough_periods` from a borough-period base."""
    return base.where((F.col("trip_count") > low) & (F.col("trip_count") < high)).select(
        "Pickup_Borough", "time_of_day", "trip_count"
    )


def period_trips_from_base(base: DataFrame, period: str = "evening") -> DataFrame:
    """:func:`period_trips_by_borough` from a borough-period base."""
    return base.where(F.col("time_of_day") == period).select("Pickup_Borough", "time_of_day", "trip_count")


AIRPORT_SERVICE_ZONE = "Airports"


def airport_trip_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips from, to and between airport zones, with mean fare."""
    z = prepared_zones(zones)
    enriched = zone_lookup(trips, z, "pickup_location", "Pickup", ("service_zone",))
    enriched = zone_lookup(enriched, z, "dropoff_location", "Dropoff", ("service_zone",))
    from_airport = F.coalesce(F.col("Pickup_service_zone") == AIRPORT_SERVICE_ZONE, F.lit(False))
    to_airport = F.coalesce(F.col("Dropoff_service_zone") == AIRPORT_SERVICE_ZONE, F.lit(False))
    direction = (
        F.when(from_airport & to_airport, "between_airports")
        .when(from_airport, "from_airport")
        .when(to_airport, "to_airport")
    )
    return (
        _with_month(enriched.where(from_airport | to_airport))
        .groupBy("month", direction.alias("direction"))
        .agg(_count().alias("trip_count"), F.avg("passenger_fare").alias("avg_fare"))
    )


# Expected-result SQL (DuckDB) for the reports above, over the raw tables.
MONTH_SQL = f"CAST(month({SERVICE_DATE_SQL}) AS INTEGER)"

MONTHLY_TRIP_COUNTS_SQL = f"""
SELECT business, {MONTH_SQL} AS month, count(*) AS trip_count
FROM rideshare_trips GROUP BY ALL
"""

MONTHLY_PROFIT_SQL = f"""
SELECT business, {MONTH_SQL} AS month, sum(rideshare_profit) AS total_profit
FROM rideshare_trips GROUP BY ALL
"""

MONTHLY_DRIVER_EARNINGS_SQL = f"""
SELECT business, {MONTH_SQL} AS month, sum(driver_total_pay) AS total_earnings
FROM rideshare_trips GROUP BY ALL
"""

MONTHLY_BUSINESS_REPORT_SQL = f"""
SELECT business, {MONTH_SQL} AS month, count(*) AS trip_count,
       sum(rideshare_profit) AS total_profit, sum(driver_total_pay) AS total_earnings
FROM rideshare_trips GROUP BY ALL
"""

MONTHLY_BUSINESS_KPIS_SQL = f"""
SELECT *, CASE WHEN total_fare <> 0 THEN total_profit / total_fare END AS profit_margin
FROM (
  SELECT business, {MONTH_SQL} AS month, count(*) AS trip_count,
         sum(passenger_fare) AS total_fare, sum(driver_total_pay) AS total_pay,
         sum(rideshare_profit) AS total_profit, avg(trip_length) AS avg_trip_length,
         avg(request_to_pickup) AS avg_wait
  FROM rideshare_trips GROUP BY ALL
) k
"""

MONTHLY_TRIP_GROWTH_SQL = f"""
WITH c AS (
  SELECT business, {MONTH_SQL} AS month, count(*) AS trip_count FROM rideshare_trips GROUP BY ALL
)
SELECT c.business, c.month, c.trip_count, p.trip_count AS prev_trip_count,
       (c.trip_count - p.trip_count) / p.trip_count::DOUBLE AS growth
FROM c LEFT JOIN c p ON c.business IS NOT DISTINCT FROM p.business AND p.month = c.month - 1
"""

AVG_PAY_BY_PERIOD_SQL = """
SELECT time_of_day, avg(driver_total_pay) AS average_driver_total_pay
FROM rideshare_trips GROUP BY time_of_day ORDER BY average_driver_total_pay DESC NULLS LAST
"""

AVG_LENGTH_BY_PERIOD_SQL = """
SELECT time_of_day, avg(trip_length) AS average_trip_length
FROM rideshare_trips GROUP BY time_of_day ORDER BY average_trip_length DESC NULLS LAST
"""

EARNING_PER_MILE_BY_PERIOD_SQL = """
SELECT time_of_day,
       CASE WHEN avg(trip_length) <> 0 THEN avg(driver_total_pay) / avg(trip_length) END
         AS average_earning_per_mile
FROM rideshare_trips WHERE time_of_day IS NOT NULL GROUP BY time_of_day
"""

DAILY_AVG_WAIT_SQL = f"""
SELECT CAST(day({SERVICE_DATE_SQL}) AS INTEGER) AS day, avg(request_to_pickup) AS average_waiting_time
FROM rideshare_trips WHERE month({SERVICE_DATE_SQL}) = 1
GROUP BY 1 ORDER BY 1
"""

DAYS_OVER_WAIT_THRESHOLD_SQL = f"""
SELECT * FROM ({DAILY_AVG_WAIT_SQL}) d WHERE average_waiting_time > 300
"""

DAILY_WAIT_BY_BUSINESS_SQL = f"""
SELECT business, {SERVICE_DATE_SQL} AS service_date, count(*) AS trip_count,
       avg(request_to_pickup) AS avg_wait, max(request_to_pickup) AS max_wait
FROM rideshare_trips GROUP BY ALL
"""

WEEKDAY_PERIOD_VOLUME_SQL = f"""
SELECT CAST(isodow({SERVICE_DATE_SQL}) AS INTEGER) AS weekday, time_of_day,
       count(*) AS trip_count, avg(request_to_pickup) AS avg_wait
FROM rideshare_trips GROUP BY ALL
"""

LOW_VOLUME_BOROUGH_PERIODS_SQL = f"""
SELECT Pickup_Borough, time_of_day, count(*) AS trip_count
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY ALL HAVING count(*) > 0 AND count(*) < 1000
"""

PERIOD_TRIPS_BY_BOROUGH_SQL = f"""
SELECT Pickup_Borough, time_of_day, count(*) AS trip_count
FROM ({ENRICHED_TRIPS_SQL}) e WHERE time_of_day = 'evening' GROUP BY ALL
"""

TIME_OF_DAY_MIX_BY_BOROUGH_SQL = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY Pickup_Borough) AS share FROM (
  SELECT Pickup_Borough, time_of_day, count(*) AS trip_count FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY ALL
) c
"""

BOROUGH_PAIR_TRIPS_SQL = f"""
SELECT Pickup_Borough, Dropoff_Borough, Pickup_Zone
FROM ({ENRICHED_TRIPS_SQL}) e
WHERE Pickup_Borough = 'Brooklyn' AND Dropoff_Borough = 'Staten Island'
"""

BOROUGH_MONTH_FLOWS_SQL = f"""
SELECT {MONTH_SQL} AS month, Pickup_Borough, Dropoff_Borough,
       count(*) AS trip_count, sum(driver_total_pay) AS total_pay
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY ALL
"""

AIRPORT_TRIP_REPORT_SQL = f"""
SELECT {MONTH_SQL} AS month,
       CASE WHEN Pickup_service_zone = 'Airports' AND Dropoff_service_zone = 'Airports' THEN 'between_airports'
            WHEN Pickup_service_zone = 'Airports' THEN 'from_airport'
            ELSE 'to_airport' END AS direction,
       count(*) AS trip_count, avg(passenger_fare) AS avg_fare
FROM ({ENRICHED_TRIPS_SQL}) e
WHERE Pickup_service_zone = 'Airports' OR Dropoff_service_zone = 'Airports'
GROUP BY ALL
"""


def daily_wait(trips: DataFrame) -> DataFrame:
    """Trips and mean wait per service date (year kept)."""
    return trips.groupBy(service_date("date").alias("service_date")).agg(
        _count().alias("trip_count"), F.avg("request_to_pickup").alias("avg_wait")
    )


def borough_period_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough and time-of-day period."""
    return _pickup_borough(trips, zones).groupBy("Pickup_Borough", "time_of_day").agg(_count().alias("trip_count"))


def zone_daily_activity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone and service date.

    One scan: every trip becomes its two ends (``inline``), ends naming no
    zone are dropped by a semi join against the broadcast zone keys, and
    both counts come from one aggregation.
    """
    ends = trips.select(
        service_date("date").alias("service_date"),
        F.inline(
            F.array(
                F.struct(F.col("pickup_location").alias("LocationID"), F.lit(True).alias("is_pickup")),
                F.struct(F.col("dropoff_location").alias("LocationID"), F.lit(False).alias("is_pickup")),
            )
        ),
    )
    keys = prepared_zones(zones).select("LocationID")
    known = ends.join(keys, "LocationID", "left_semi")
    return known.groupBy("LocationID", "service_date").agg(
        F.count_if(F.col("is_pickup")).alias("pickups"),
        F.count_if(~F.col("is_pickup")).alias("dropoffs"),
    )


DAILY_WAIT_SQL = f"""
SELECT {SERVICE_DATE_SQL} AS service_date, count(*) AS trip_count, avg(request_to_pickup) AS avg_wait
FROM rideshare_trips GROUP BY ALL
"""

BOROUGH_PERIOD_COUNTS_SQL = f"""
SELECT Pickup_Borough, time_of_day, count(*) AS trip_count FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY ALL
"""

ZONE_DAILY_ACTIVITY_SQL = f"""
WITH ends AS (
  SELECT pickup_location AS LocationID, {SERVICE_DATE_SQL} AS service_date, 1 AS p, 0 AS d FROM rideshare_trips
  UNION ALL
  SELECT dropoff_location, {SERVICE_DATE_SQL}, 0, 1 FROM rideshare_trips
)
SELECT LocationID, service_date, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
FROM ends WHERE LocationID IN (SELECT LocationID FROM taxi_zones) GROUP BY ALL
"""


def borough_service_level(trips: DataFrame, zones: DataFrame, seconds: float = 300) -> DataFrame:
    """Per pickup borough and month: trips, trips with a known wait, and the
    share of those whose wait exceeds ``seconds`` (a service-level report).
    A negative wait stands for an unknown one."""
    wait = F.when(F.col("request_to_pickup") >= 0, F.col("request_to_pickup"))
    agg = (
        _with_month(_pickup_borough(trips, zones))
        .groupBy("Pickup_Borough", "month")
        .agg(
            _count().alias("trip_count"),
            F.count(wait).alias("waited_trips"),
            F.count_if(wait > seconds).alias("slow_pickups"),
        )
    )
    return agg.withColumn("slow_share", F.try_divide(F.col("slow_pickups"), F.col("waited_trips")))


BOROUGH_SERVICE_LEVEL_SQL = f"""
SELECT Pickup_Borough, {MONTH_SQL} AS month, count(*) AS trip_count,
       count(*) FILTER (WHERE request_to_pickup >= 0) AS waited_trips,
       count(*) FILTER (WHERE request_to_pickup > 300) AS slow_pickups,
       CASE WHEN count(*) FILTER (WHERE request_to_pickup >= 0) > 0
            THEN (count(*) FILTER (WHERE request_to_pickup > 300)) / (count(*) FILTER (WHERE request_to_pickup >= 0)) END AS slow_share
FROM ({ENRICHED_TRIPS_SQL}) e GROUP BY ALL
"""
