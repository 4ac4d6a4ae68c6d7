"""Months as known when they closed, beside what late trips and corrections made of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import SECONDS_PER_DAY, service_date
from ridelens.operators.corrections import distinct_corrections

#: A month closes at the start of this day of the next month, in UTC.
CLOSING_DAY = 6
MEASURES = {"rideshare_profit": "total_profit", "driver_total_pay": "total_earnings"}


def _before(instant: str, close: Column) -> Column:
    """Whether a timestamp lies before a UTC date's start, whatever the session's time zone."""
    return F.unix_micros(F.col(instant)) < F.unix_date(close).cast("bigint") * SECONDS_PER_DAY * 1_000_000


def _latest(field: str, counts: Column) -> Column:
    """The latest value that corrections set for ``field``, among those that count."""
    return F.max(F.when(counts & F.col(f"new_{field}").isNotNull(), F.struct("adjusted_at", "adjustment_id", F.col(f"new_{field}").alias("v"))))["v"]


def month_close_restatement(trips: DataFrame, arrivals: DataFrame, adjustments: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Trips, profit and driver earnings per month and business, at the month's close and now.

    At the close, only trips that had landed and corrections that had taken effect are
    known.  Both states come from one pass: a trip's corrections are folded into its
    latest values before the close and over all time, and its arrivals into the first.
    """
    month = F.trunc(service_date("date"), "MM").cast("date")
    one = trips.select("trip_id", "business", month.alias("service_month"), *MEASURES).distinct()
    closing = F.date_add(F.add_months("service_month", 1), closing_day - 1)
    changed = distinct_corrections(adjustments).select("trip_id", "adjusted_at", "adjustment_id", *(F.col(f).alias(f"new_{f}") for f in MEASURES))
    early = _before("adjusted_at", closing)
    corrected = (changed.join(one.select("trip_id", "service_month"), "trip_id").groupBy("trip_id")
                 .agg(*(_latest(f, early).alias(f"close_{f}") for f in MEASURES), *(_latest(f, F.lit(True)).alias(f"now_{f}") for f in MEASURES)))
    landed = arrivals.groupBy("trip_id").agg(F.min("landed_at").alias("landed_at"))
    states = one.join(corrected, "trip_id", "left").join(landed, "trip_id", "left").withColumn("known", F.coalesce(_before("landed_at", closing), F.lit(False)))
    sums = []
    for field, total in MEASURES.items():
        sums += [F.sum(F.when(F.col("known"), F.coalesce(f"close_{field}", field))).alias(f"{total}_at_close"),
                 F.sum(F.coalesce(f"now_{field}", field)).alias(f"{total}_now")]
    return states.groupBy("service_month", "business").agg(
        F.count_if("known").alias("trip_count_at_close"), F.count("*").alias("trip_count_now"), *sums)


def _winner_sql(field: str, only: str) -> str:
    return f"arg_max(a.{field}, (a.adjusted_at, a.adjustment_id)) FILTER (WHERE a.{field} IS NOT NULL AND {only})"


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH one AS (
  SELECT DISTINCT trip_id, business, rideshare_profit, driver_total_pay,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS DATE) AS service_month
  FROM rideshare_trips
), closing AS (
  SELECT *, CAST(service_month + INTERVAL 1 MONTH + INTERVAL {CLOSING_DAY - 1} DAY AS TIMESTAMPTZ) AS close FROM one
), corrected AS (
  SELECT c.trip_id, {_winner_sql('rideshare_profit', 'a.adjusted_at < c.close')} AS p0, {_winner_sql('rideshare_profit', 'true')} AS p1,
         {_winner_sql('driver_total_pay', 'a.adjusted_at < c.close')} AS e0, {_winner_sql('driver_total_pay', 'true')} AS e1
  FROM closing c JOIN (SELECT DISTINCT * FROM trip_adjustments) a ON a.trip_id = c.trip_id GROUP BY c.trip_id
), known AS (SELECT trip_id, min(landed_at) AS landed_at FROM trip_arrivals GROUP BY trip_id)
SELECT service_month, business, count(*) FILTER (WHERE landed_at < close) AS trip_count_at_close, count(*) AS trip_count_now,
       sum(coalesce(p0, rideshare_profit)) FILTER (WHERE landed_at < close) AS total_profit_at_close, sum(coalesce(p1, rideshare_profit)) AS total_profit_now,
       sum(coalesce(e0, driver_total_pay)) FILTER (WHERE landed_at < close) AS total_earnings_at_close, sum(coalesce(e1, driver_total_pay)) AS total_earnings_now
FROM closing LEFT JOIN corrected USING (trip_id) LEFT JOIN known USING (trip_id)
GROUP BY service_month, business
"""
