"""Readers for the Parquet input tables, typed by column name.

Each table lives at ``<tables_dir>/<name>.parquet``.  Columns are selected by
name and cast to the fixed schemas of :mod:`ridelens.sources.schemas`, so a
reordered or wider file still binds correctly and later projections prune the
scan to the columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.sources.schemas import ADJUSTMENT_SCHEMA, ARRIVAL_SCHEMA, LINE_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA

TRIPS = "rideshare_trips"
ZONES = "taxi_zones"
ADJUSTMENTS = "trip_adjustments"
ARRIVALS = "trip_arrivals"
LINES = "trip_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, converted to its types.

    Columns that already have the type pass through unchanged; any other is
    converted with ``try_cast``, so a value that does not convert becomes
    null instead of failing the job.
    """
    current = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append((c if current.get(f.name) == f.dataType else c.try_cast(f.dataType)).alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return bind_schema(spark.read.parquet(table_path(tables_dir, name)), schema)


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIPS, TRIP_SCHEMA)


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONES, ZONE_SCHEMA)


def read_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ADJUSTMENTS, ADJUSTMENT_SCHEMA)


def read_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARRIVALS, ARRIVAL_SCHEMA)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES, LINE_SCHEMA)
