"""Fixed schemas of the input tables, bound by column name."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Trip record columns in their canonical order, with their types.
TRIP_COLUMNS: list[tuple[str, object]] = [
    ("trip_id", LongType()),
    ("business", StringType()),
    ("pickup_location", StringType()),
    ("dropoff_location", StringType()),
    ("trip_length", DoubleType()),
    ("request_to_pickup", DoubleType()),
    ("total_ride_time", DoubleType()),
    ("on_scene_to_pickup", DoubleType()),
    ("on_scene_to_dropoff", DoubleType()),
    ("time_of_day", StringType()),
    ("date", LongType()),
    ("passenger_fare", DoubleType()),
    ("driver_total_pay", DoubleType()),
    ("rideshare_profit", DoubleType()),
    ("hourly_rate", DoubleType()),
    ("dollars_per_mile", DoubleType()),
]
TRIP_SCHEMA = StructType([StructField(n, t, True) for n, t in TRIP_COLUMNS])
TRIP_COLUMN_NAMES = [n for n, _ in TRIP_COLUMNS]

ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", StringType(), True),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)
ZONE_COLUMN_NAMES = [f.name for f in ZONE_SCHEMA.fields]
ZONE_ATTRIBUTES = ["Borough", "Zone", "service_zone"]

ADJUSTMENT_SCHEMA = StructType(
    [
        StructField("adjustment_id", LongType(), True),
        StructField("trip_id", LongType(), True),
        StructField("adjusted_at", TimestampType(), True),
        StructField("passenger_fare", DoubleType(), True),
        StructField("driver_total_pay", DoubleType(), True),
        StructField("rideshare_profit", DoubleType(), True),
        StructField("reason", StringType(), True),
    ]
)
CORRECTED_FIELDS = ["passenger_fare", "driver_total_pay", "rideshare_profit"]

# The landing file, line and time of every delivered trip record.
ARRIVAL_SCHEMA = StructType(
    [
        StructField("arrival_id", LongType(), True),
        StructField("trip_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("value", StringType(), True),
    ]
)

# Fields of a raw landing-file line, in order.
LANDING_LINE_FIELDS: list[tuple[str, str]] = [
    ("business", "text"),
    ("pickup_location", "text"),
    ("dropoff_location", "text"),
    ("time_of_day", "text"),
    ("date", "integer"),
    ("trip_length", "number"),
    ("driver_total_pay", "number"),
    ("rideshare_profit", "number"),
    ("request_to_pickup", "number"),
]
