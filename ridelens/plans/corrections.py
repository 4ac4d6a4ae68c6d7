"""Fare-correction jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import corrections, history, pay_audit, reports, restatement
from ridelens.session import scratch_path
from ridelens.sources.tables import read_adjustments, read_arrivals, read_trips

log = logging.getLogger(__name__)


def latest_trip_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current correction state per corrected trip id."""
    return corrections.latest_trip_adjustments(read_adjustments(spark, tables_dir))


def trip_adjustment_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge corrections into the deduplicated trip table, keyed by trip_id.

    The merged table is written to ``<out>/trips`` and corrections naming no
    known trip are set aside in ``<out>/unknown_trip_corrections``.
    """
    out = out_dir or scratch_path(spark, "trip-upsert")
    trips, adjustments = read_trips(spark, tables_dir), read_adjustments(spark, tables_dir)
    corrections.trip_adjustment_upsert(trips, adjustments).write.mode("errorifexists").parquet(f"{out}/trips")
    merged = spark.read.parquet(f"{out}/trips")
    # The merged table has every trip once, so its key column alone tells the unknown ones.
    corrections.unknown_trip_corrections(adjustments, merged).write.mode("errorifexists").parquet(
        f"{out}/unknown_trip_corrections"
    )
    log.info("corrected trip table written under %s", out)
    return merged


def corrected_monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly profit and earnings after dedup and corrections."""
    corrected = corrections.trip_adjustment_upsert(read_trips(spark, tables_dir), read_adjustments(spark, tables_dir))
    return reports.monthly_business_report(corrected)


def trip_fare_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each trip's fare, pay and margin to ``<out>/versions`` and return them.

    Corrections naming no known trip are set aside in ``<out>/unknown_trip_corrections``.
    """
    out = out_dir or scratch_path(spark, "fare-history")
    trips, adjustments = read_trips(spark, tables_dir), read_adjustments(spark, tables_dir)
    history.fare_versions(trips, adjustments).write.mode("errorifexists").parquet(f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    corrections.unknown_trip_corrections(adjustments, versions.where("version = 0")).write.mode("errorifexists").parquet(
        f"{out}/unknown_trip_corrections")
    return versions


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, profit and earnings as known at the month's close and now."""
    return restatement.month_close_restatement(read_trips(spark, tables_dir), read_arrivals(spark, tables_dir), read_adjustments(spark, tables_dir))


def trip_pay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose corrected driver pay doesn't fit their distance and ride time."""
    return pay_audit.trip_pay_audit(read_trips(spark, tables_dir), read_adjustments(spark, tables_dir))
