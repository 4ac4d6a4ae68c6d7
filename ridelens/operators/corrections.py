"""Fare corrections: fold repeated, unordered corrections into a per-trip
state and merge that state into the trip table.

For each corrected field the winning correction is the one with the latest
``adjusted_at`` among those that set the field (ties go to the larger
``adjustment_id``).  That rule is a maximum over ``(adjusted_at,
adjustment_id, value)`` structs, so it is order-independent, idempotent and
partially aggregatable: a trip with a huge number of corrections is reduced
inside each task before the shuffle.  Repeated correction rows are removed
first (equal ``adjustment_id`` means an exact copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.quality import dedup_trips
from ridelens.sources.schemas import CORRECTED_FIELDS, TRIP_COLUMN_NAMES


def _winner(field: str) -> F.Column:
    return F.max(
        F.when(F.col(field).isNotNull(), F.struct("adjusted_at", "adjustment_id", F.col(field).alias("v")))
    )["v"]


def distinct_corrections(adjustments: DataFrame) -> DataFrame:
    """One row per ``adjustment_id`` (re-delivered copies removed).

    The correction table guarantees that ``adjustment_id`` is never null and
    that rows sharing one are exact copies, so the id alone identifies a row.
    """
    return adjustments.dropDuplicates(["adjustment_id"])


def latest_trip_adjustments(adjustments: DataFrame) -> DataFrame:
    """The current correction state of every corrected trip id."""
    last = F.max(F.struct("adjusted_at", "adjustment_id"))
    return distinct_corrections(adjustments).groupBy("trip_id").agg(
        *[_winner(f).alias(f) for f in CORRECTED_FIELDS],
        last["adjustment_id"].alias("last_adjustment_id"),
        last["adjusted_at"].alias("last_adjusted_at"),
        F.count(F.lit(1)).alias("adjustment_count"),
    )


def unknown_trip_corrections(adjustments: DataFrame, trips: DataFrame) -> DataFrame:
    """Corrections whose trip id is not in the trip table (set aside, not applied).

    The trip ids are made distinct first: re-delivered copies collapse inside
    each task, so a trip with very many copies cannot overload one task of
    the anti join.
    """
    known = trips.select("trip_id").distinct()
    return distinct_corrections(adjustments).join(known, "trip_id", "left_anti")


def apply_corrections(trips: DataFrame, state: DataFrame) -> DataFrame:
    """Deduplicate ``trips`` and merge a per-trip correction state into them, see :func:`merge_state`."""
    return merge_state(dedup_trips(trips), state)


def merge_state(trips: DataFrame, state: DataFrame) -> DataFrame:
    """Merge a per-trip correction state into trips that hold each trip once, keyed by trip_id.

    Corrected fields take the state's value when it has one; uncorrected
    trips get ``adjustment_count = 0`` and a null ``last_adjusted_at``.
    State rows for unknown trips find no partner and change nothing.
    """
    s = state.select(
        "trip_id",
        *[F.col(f).alias(f"__new_{f}") for f in CORRECTED_FIELDS],
        "adjustment_count",
        "last_adjusted_at",
    )
    merged = trips.join(s, "trip_id", "left")
    cols = []
    for c in TRIP_COLUMN_NAMES:
        if c in CORRECTED_FIELDS:
            cols.append(F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(
        *cols,
        F.coalesce(F.col("adjustment_count"), F.lit(0)).cast("bigint").alias("adjustment_count"),
        F.col("last_adjusted_at"),
    )


def trip_adjustment_upsert(trips: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Deduplicated trips carrying their latest corrected fare, pay and margin."""
    return apply_corrections(trips, latest_trip_adjustments(adjustments))


_WINNER_SQL = """
  arg_max({f}, (adjusted_at, adjustment_id)) FILTER (WHERE {f} IS NOT NULL) AS {f}"""

LATEST_TRIP_ADJUSTMENTS_SQL = f"""
SELECT trip_id,{','.join(_WINNER_SQL.format(f=f) for f in CORRECTED_FIELDS)},
  arg_max(adjustment_id, (adjusted_at, adjustment_id)) AS last_adjustment_id,
  max(adjusted_at) AS last_adjusted_at,
  count(*) AS adjustment_count
FROM (SELECT DISTINCT * FROM trip_adjustments) a
GROUP BY trip_id
"""

TRIP_ADJUSTMENT_UPSERT_SQL = f"""
SELECT t.trip_id, t.business, t.pickup_location, t.dropoff_location, t.trip_length, t.request_to_pickup,
       t.total_ride_time, t.on_scene_to_pickup, t.on_scene_to_dropoff, t.time_of_day, t.date,
       coalesce(s.passenger_fare, t.passenger_fare) AS passenger_fare,
       coalesce(s.driver_total_pay, t.driver_total_pay) AS driver_total_pay,
       coalesce(s.rideshare_profit, t.rideshare_profit) AS rideshare_profit,
       t.hourly_rate, t.dollars_per_mile,
       coalesce(s.adjustment_count, 0) AS adjustment_count, s.last_adjusted_at
FROM (SELECT DISTINCT * FROM rideshare_trips) t
LEFT JOIN ({LATEST_TRIP_ADJUSTMENTS_SQL}) s ON t.trip_id = s.trip_id
"""

CORRECTED_MONTHLY_PROFIT_SQL = f"""
SELECT business, CAST(month(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS INTEGER) AS month,
       count(*) AS trip_count, sum(rideshare_profit) AS total_profit, sum(driver_total_pay) AS total_earnings
FROM ({TRIP_ADJUSTMENT_UPSERT_SQL}) c GROUP BY ALL
"""
