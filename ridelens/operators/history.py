"""Every version of a trip's fare, driver pay and margin, with its period of validity.

The trip as first recorded is version 0.  Each instant at which corrections took effect
starts a further version, which keeps the values that they leave unset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.corrections import distinct_corrections
from ridelens.sources.schemas import CORRECTED_FIELDS


def _set_at(field: str) -> F.Column:
    """The value that an instant's corrections set, from the larger adjustment_id if several do."""
    return F.max(F.when(F.col(field).isNotNull(), F.struct("adjustment_id", F.col(field).alias("v"))))["v"].alias(field)


def fare_versions(trips: DataFrame, adjustments: DataFrame) -> DataFrame:
    """(trip_id, version, valid_from, valid_to, the corrected fields) for known trips.

    ``valid_from`` is null for version 0 and ``valid_to`` for the last one.  Copies of
    trips and corrections count once, and corrections of one instant are folded
    before they move, so what a trip's window holds is one row per instant.
    """
    first = trips.select("trip_id", F.lit(None).cast("timestamp").alias("valid_from"), *CORRECTED_FIELDS).distinct()
    later = distinct_corrections(adjustments).groupBy("trip_id", F.col("adjusted_at").alias("valid_from")).agg(*map(_set_at, CORRECTED_FIELDS))
    in_order = Window.partitionBy("trip_id").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = first.unionByName(later).select(
        "trip_id", (F.row_number().over(in_order) - 1).alias("version"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        *(F.last(f, ignorenulls=True).over(so_far).alias(f) for f in CORRECTED_FIELDS),
        F.first(F.col("valid_from").isNull()).over(so_far).alias("known"))
    return versions.where("known").drop("known")


def fares_as_of(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The version of every trip that was valid at ``instant``; a version is valid from its start on, until the next one starts."""
    at = F.lit(instant).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


_LAST_SET = "last_value({f} IGNORE NULLS) OVER (PARTITION BY trip_id ORDER BY valid_from NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {f}"

FARE_VERSIONS_SQL = f"""
WITH later AS (
  SELECT trip_id, adjusted_at AS valid_from,
         {', '.join(f'arg_max({f}, adjustment_id) FILTER (WHERE {f} IS NOT NULL) AS {f}' for f in CORRECTED_FIELDS)}
  FROM (SELECT DISTINCT * FROM trip_adjustments) a
  WHERE trip_id IN (SELECT trip_id FROM rideshare_trips)
  GROUP BY ALL
), every AS (
  SELECT DISTINCT trip_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, {', '.join(CORRECTED_FIELDS)} FROM rideshare_trips
  UNION ALL SELECT * FROM later
)
SELECT trip_id, CAST(row_number() OVER w - 1 AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       {', '.join(_LAST_SET.format(f=f) for f in CORRECTED_FIELDS)}
FROM every WINDOW w AS (PARTITION BY trip_id ORDER BY valid_from NULLS FIRST)
"""
