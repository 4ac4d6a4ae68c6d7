"""Small hand-built tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.schemas import ADJUSTMENT_SCHEMA, ARRIVAL_SCHEMA, LINE_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA

DAY = 86400
JAN_1_2023 = 1672531200


def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = TRIP_SCHEMA.fieldNames()
    filled = []
    for i, r in enumerate(rows):
        base = {"trip_id": i + 1, "date": JAN_1_2023}
        base.update(r)
        filled.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(filled, TRIP_SCHEMA)


def zones(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ZONE_SCHEMA)


STANDARD_ZONES = [
    ("1", "EWR", "Newark Airport", "EWR"),
    ("2", "Queens", "Jamaica Bay", "Boro Zone"),
    ("7", "Queens", "Astoria", "Boro Zone"),
    ("48", "Manhattan", "Clinton East", "Yellow Zone"),
    ("132", "Queens", "JFK Airport", "Airports"),
    ("138", "Queens", "LaGuardia Airport", "Airports"),
    ("11", "Brooklyn", "Bath Beach", "Boro Zone"),
    ("5", "Staten Island", "Arden Heights", "Boro Zone"),
    ("264", "Unknown", "NV", "N/A"),
    ("265", "Unknown", None, "N/A"),
    ("300", "Brooklyn", "Astoria", "Boro Zone"),
]


def standard_zones(spark: SparkSession) -> DataFrame:
    return zones(spark, STANDARD_ZONES)


def adjustments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (adjustment_id, trip_id, adjusted_at, fare, pay, profit, reason)."""
    return spark.createDataFrame(rows, ADJUSTMENT_SCHEMA)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour, 0, 0)


def lines(spark: SparkSession, values: list[str]) -> DataFrame:
    rows = [(i + 1, "landing/a.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def arrivals(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (trip_id, file_name, landed_at)."""
    return spark.createDataFrame([(i + 1, trip, file, i + 2, landed) for i, (trip, file, landed) in enumerate(rows)], ARRIVAL_SCHEMA)
