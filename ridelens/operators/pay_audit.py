"""Trips whose driver pay doesn't fit their distance and ride time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.corrections import distinct_corrections
from ridelens.operators.models import DRIVER_PAY_MODEL_SQL, driver_pay_model
from ridelens.session import broadcast_if_bounded, stored

BUSINESSES = ("Uber", "Lyft")
#: A pay is reported from this many typical errors, and from this many dollars, off the expected pay.
TYPICAL_ERRORS = 5
LEAST_DIFFERENCE = 0.01
#: Values between the approximate quantiles around the median: about one in 25,000.
QUANTILE_ACCURACY = 100_000


def group_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """(``group``, median): the exact median of each group's non-null values, the mean of the middle two if even.

    Works for groups of any size: approximate quantiles just below and above the middle
    enclose the median, and only the distinct values between them are put in order.
    ``values`` is read twice.
    """
    slack = 2 / QUANTILE_ACCURACY
    known = values.where(F.col(value).isNotNull())
    middle = stored(known.groupBy(group).agg(
        F.percentile_approx(value, [0.5 - slack, 0.5 + slack], QUANTILE_ACCURACY).alias("ends"), F.count("*").alias("n")), "middles")
    # Smaller values count as the lower end: that moves no value past the median.
    inner = (known.join(broadcast_if_bounded(middle), group).where(F.col(value) <= F.col("ends")[1])
             .groupBy(group, "n", F.greatest(F.col(value), F.col("ends")[0]).alias("one")).agg(F.count("*").alias("times")))
    upto = inner.withColumn("upto", F.sum("times").over(Window.partitionBy(group).orderBy("one")))
    lower, upper = (F.min(F.when(F.col("upto") >= F.floor((F.col("n") + more) / 2), F.col("one"))) for more in (1, 2))
    return upto.groupBy(group).agg(((lower + upper) / 2).alias("median"))


def trip_pay_audit(trips: DataFrame, adjustments: DataFrame, typical_errors: float = TYPICAL_ERRORS, least: float = LEAST_DIFFERENCE) -> DataFrame:
    """Trips whose corrected driver pay is far from what their distance and ride time lead to expect.

    The expected pay is a least-squares fit per business to the pay before corrections.
    Far means over ``typical_errors`` times the median absolute error of that fit, and
    over ``least`` dollars.  ``adjustment_id`` names the correction that set the pay, if
    any.  Trips without length or ride time are not audited, nor is a business whose
    lengths and times do not determine a fit.
    """
    columns = ["trip_id", "business", "trip_length", "total_ride_time", "driver_total_pay"]
    audited = stored(trips.where(F.col("business").isin(*BUSINESSES)).select(columns).dropna(subset=columns[2:4]).distinct(), "audited-trips")
    model = stored(driver_pay_model(audited, BUSINESSES), "pay-model").select("business", "intercept", "coef_trip_length", "coef_total_ride_time")
    expected = F.expr("intercept + coef_trip_length * trip_length + coef_total_ride_time * total_ride_time")
    fitted = audited.join(broadcast_if_bounded(model), "business").select("trip_id", "business", "driver_total_pay", expected.alias("expected_pay"))
    typical = stored(group_medians(fitted.select("business", F.abs(F.col("driver_total_pay") - F.col("expected_pay")).alias("error")), "business", "error"), "pay-errors")
    latest = (distinct_corrections(adjustments).where(F.col("driver_total_pay").isNotNull()).groupBy("trip_id")
              .agg(F.max(F.struct("adjusted_at", "adjustment_id", F.col("driver_total_pay").alias("pay"))).alias("correction")))
    paid = fitted.join(latest, "trip_id", "left").join(broadcast_if_bounded(typical), "business").select(
        "trip_id", "business", F.coalesce("correction.pay", "driver_total_pay").alias("driver_pay"), "correction.adjustment_id", "expected_pay", "median")
    difference = F.col("driver_pay") - F.col("expected_pay")
    return (paid.withColumn("difference", difference)
            .where((F.abs("difference") > typical_errors * F.col("median")) & (F.abs("difference") > least)).drop("median"))


TRIP_PAY_AUDIT_SQL = f"""
WITH one AS (SELECT DISTINCT * FROM rideshare_trips),
model AS ({DRIVER_PAY_MODEL_SQL.replace('FROM rideshare_trips', 'FROM one')}),
fitted AS (
  SELECT trip_id, o.business, driver_total_pay, intercept + coef_trip_length * trip_length + coef_total_ride_time * total_ride_time AS expected_pay
  FROM one o JOIN model m ON o.business = m.business WHERE trip_length IS NOT NULL AND total_ride_time IS NOT NULL
), typical AS (SELECT business, median(abs(driver_total_pay - expected_pay)) AS error FROM fitted GROUP BY business
), latest AS (
  SELECT trip_id, arg_max(driver_total_pay, (adjusted_at, adjustment_id)) AS pay, arg_max(adjustment_id, (adjusted_at, adjustment_id)) AS adjustment_id
  FROM trip_adjustments WHERE driver_total_pay IS NOT NULL GROUP BY trip_id
)
SELECT f.trip_id, f.business, coalesce(l.pay, f.driver_total_pay) AS driver_pay, l.adjustment_id, expected_pay,
       coalesce(l.pay, f.driver_total_pay) - expected_pay AS difference
FROM fitted f JOIN typical t ON t.business = f.business LEFT JOIN latest l ON l.trip_id = f.trip_id
WHERE abs(coalesce(l.pay, f.driver_total_pay) - expected_pay) > greatest({TYPICAL_ERRORS} * error, {LEAST_DIFFERENCE})
"""
