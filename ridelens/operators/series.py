"""Chart series from the monthly business reports.

Reports come in as (business, month, measure...) frames, typically read back
from their CSV exports.  Each measure value gets a ``<business>-<month>``
label for plotting and is rounded to cents, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def business_month_label(business: str = "business", month: str = "month") -> F.Column:
    """``'Uber-3'``: business, a dash and the unpadded month; null business gives null."""
    return F.concat(F.col(business), F.lit("-"), F.col(month).cast("string"))


def business_month_series(report: DataFrame, measures: list[str]) -> DataFrame:
    """One row per report row and measure: ``business, month, measure, label, value``."""
    entries = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("raw")) for m in measures]
    long = report.select("business", "month", F.inline(F.array(*entries)))
    return long.select(
        "business",
        F.col("month").cast("int").alias("month"),
        "measure",
        business_month_label().alias("label"),
        F.round(F.col("raw"), 2).alias("value"),
    )


def series_for_business(report: DataFrame, business: str = "Lyft", measure: str = "trip_count") -> DataFrame:
    """The monthly series of one business (exact match) from a business-month report."""
    return report.where(F.col("business") == business).select("month", measure)


SERIES_FOR_BUSINESS_SQL = """
SELECT CAST(month(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS INTEGER) AS month,
       count(*) AS trip_count
FROM rideshare_trips WHERE business = 'Lyft' GROUP BY 1
"""

_MONTHLY_REPORT_SQL = """
SELECT business, CAST(month(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS INTEGER) AS month,
       count(*) AS trip_count, sum(rideshare_profit) AS total_profit, sum(driver_total_pay) AS total_earnings
FROM rideshare_trips GROUP BY ALL
"""


def _cents(col: str) -> str:
    # Round the value's shortest decimal text to cents, halves away from zero.
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE)"


BUSINESS_MONTH_SERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT business, month, '{m}' AS measure, business || '-' || CAST(month AS VARCHAR) AS label, "
    f"{_cents(m)} AS value FROM ({_MONTHLY_REPORT_SQL}) r"
    for m in ("trip_count", "total_profit", "total_earnings")
)

TRIP_COUNT_EXPORT_LINES_SQL = f"""
SELECT business, CAST(month AS VARCHAR) AS month, CAST(trip_count AS VARCHAR) AS trip_count
FROM ({_MONTHLY_REPORT_SQL}) r
"""

TRIP_COUNT_READBACK_SQL = f"SELECT business, month, trip_count FROM ({_MONTHLY_REPORT_SQL}) r"
