"""Report export to headered CSV and read-back with numeric types.

An export is a folder ``<base>/<name>_<dd-MM-yyyy_HH-mm-ss>`` of CSV part
files written by the executors (no collection to the driver).  The stamp is
injectable for reproducible runs; ``single_file=True`` coalesces to one part
file, which is only sensible for small reports.  Quotes are doubled
(RFC 4180), so a comma or quote inside a label survives the round trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ridelens.sources.csv_files import read_csv_text, type_by_name

STAMP_FORMAT = "%d-%m-%Y_%H-%M-%S"
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"'}
# The CSV writer trims values unless told not to; exports keep text exactly.
WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _business_month(measure: str, measure_type) -> StructType:
    return StructType(
        [
            StructField("business", StringType(), True),
            StructField("month", IntegerType(), True),
            StructField(measure, measure_type, True),
        ]
    )


# Column types of the monthly business reports, keyed by report name.
REPORT_SCHEMAS: dict[str, StructType] = {
    "trip_counts": _business_month("trip_count", LongType()),
    "profits_by_business_month": _business_month("total_profit", DoubleType()),
    "earnings_by_business_month": _business_month("total_earnings", DoubleType()),
    "sorted_avg_waiting_time": StructType(
        [StructField("day", IntegerType(), True), StructField("average_waiting_time", DoubleType(), True)]
    ),
}


def export_name(name: str, stamp: dt.datetime | str | None = None) -> str:
    """``<name>_<dd-MM-yyyy_HH-mm-ss>``; ``stamp`` may be a datetime or preformatted text."""
    if stamp is None:
        stamp = dt.datetime.now()
    text = stamp.strftime(STAMP_FORMAT) if isinstance(stamp, dt.datetime) else str(stamp)
    return f"{name}_{text}"


def csv_export(
    df: DataFrame,
    base_uri: str,
    name: str,
    stamp: dt.datetime | str | None = None,
    single_file: bool = False,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as headered CSV (no index column); return the folder written.

    ``options`` are extra writer options, such as the store settings of
    :meth:`ridelens.sources.object_store.ObjectStoreConfig.reader_options`
    when ``base_uri`` is in an object store.
    """
    path = f"{base_uri.rstrip('/')}/{export_name(name, stamp)}"
    out = df.coalesce(1) if single_file else df
    out.write.options(**WRITE_OPTIONS).options(**(options or {})).mode("errorifexists").csv(path)
    return path


def report_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """An exported report's data lines as text columns (header excluded)."""
    return read_csv_text(spark, path, {"escape": '"', "quote": '"'})


def report_csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an export back; numeric columns typed by ``schema`` (or inferred)."""
    if schema is None:
        return spark.read.options(**CSV_OPTIONS).option("inferSchema", True).csv(path)
    return type_by_name(report_csv_text(spark, path), schema)
