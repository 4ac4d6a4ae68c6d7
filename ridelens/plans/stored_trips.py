"""Enriched trips kept in partitions by service date, brought up to date as files land."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ridelens.functions.dates import service_date
from ridelens.operators import arrivals
from ridelens.operators.enrich import enrich_trips, require_unique_zone_keys
from ridelens.session import broadcast_if_bounded, scratch_path, stored
from ridelens.sources.partitions import PartitionedTables
from ridelens.sources.schemas import TRIP_SCHEMA, ZONE_ATTRIBUTES
from ridelens.sources.tables import read_arrivals, read_trips, read_zones

log = logging.getLogger(__name__)

ENRICHED_SCHEMA = StructType([*TRIP_SCHEMA.fields, *(StructField(f"{end}_{a}", TRIP_SCHEMA["business"].dataType) for end in ("Pickup", "Dropoff") for a in ZONE_ATTRIBUTES),
                              StructField("service_date", DateType())])
#: Every load adds a partition to ``loaded_files``: its files, and the service dates that each delivered (null: of unknown trips).
TABLES = {
    "trips": (ENRICHED_SCHEMA, "service_date"),
    "loaded_files": ("file_name string, service_date date, landed_at timestamp, load string", "load"),
}


def refresh_trip_partitions(trips: DataFrame, landed: DataFrame, zones: DataFrame, table_dir: str) -> bool:
    """Add the trips of newly landed files to the tables in ``table_dir``; False if no file is new.

    Only the service dates of those trips are rewritten: what is stored for them is
    joined by the new trips, each trip once.  ``trips`` must hold the trips of every
    new file; arrivals of other trips are left out, though their file counts as loaded.
    The outcome is the same however files are spread over runs, and a run that died is
    finished by the next one.
    """
    spark = trips.sparkSession
    require_unique_zone_keys(zones)
    tables = PartitionedTables(spark, table_dir, TABLES)
    tables.finish()
    new = landed.join(tables.read("loaded_files").select("file_name").distinct(), "file_name", "left_anti")
    if new.isEmpty():
        return False
    dated = trips.withColumn("service_date", service_date("date"))
    delivered = stored(new.join(dated.select("trip_id", "service_date").distinct(), "trip_id", "left").groupBy("file_name", "service_date")
                       .agg(F.max("landed_at").alias("landed_at")).withColumn("load", F.lit(uuid.uuid4().hex)), "loaded-files")
    dates = broadcast_if_bounded(delivered.select("service_date").distinct())
    held = tables.read("trips").join(dates, "service_date", "left_semi")
    # All by trip_id and before zones widen the rows, so that the trips are shuffled once.
    arriving = (dated.join(new.select("trip_id").distinct(), "trip_id", "left_semi").dropDuplicates(["trip_id"])
                .join(held.select("trip_id").hint("merge"), "trip_id", "left_anti"))
    tables.replace({"trips": held.unionByName(enrich_trips(arriving, zones)), "loaded_files": delivered})
    return True


def stored_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The enriched trips stored so far; filters on service_date read only its partitions."""
    return PartitionedTables(spark, table_dir, TABLES).read("trips")


def stored_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per service date: its trips, the files that delivered them, and when the last of these landed."""
    tables = PartitionedTables(spark, table_dir, TABLES)
    counts = tables.read("trips").groupBy("service_date").agg(F.count("*").alias("trip_count"))
    files = tables.read("loaded_files").groupBy("service_date").agg(F.count("*").alias("file_count"), F.max("landed_at").alias("last_landed_at"))
    return counts.join(files, "service_date")


def trip_partition_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored trips in ``out_dir`` up to date with all landed files and list their service dates."""
    out = out_dir or scratch_path(spark, "stored-trips")
    changed = refresh_trip_partitions(read_trips(spark, tables_dir), read_arrivals(spark, tables_dir), read_zones(spark, tables_dir), out)
    log.info("stored trips in %s %s", out, "brought up to date" if changed else "are up to date already")
    return stored_dates(spark, out)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late trip rows per landing file."""
    return arrivals.late_arrival_profile(read_trips(spark, tables_dir), read_arrivals(spark, tables_dir))


STORED_DATES_SQL = """
SELECT t.service_date, count(DISTINCT t.trip_id) AS trip_count, count(DISTINCT a.file_name) AS file_count, max(a.landed_at) AS last_landed_at
FROM (SELECT DISTINCT trip_id, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS service_date FROM rideshare_trips) t
JOIN trip_arrivals a USING (trip_id) GROUP BY t.service_date
"""
