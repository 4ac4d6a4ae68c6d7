"""Zone enrichment: attach pickup and dropoff zone attributes to trips.

The zone table is a small dimension (one row per taxi zone).  It is joined
with a broadcast hash join after its size has been checked, so the trip side
is never shuffled and a hot pickup zone cannot skew the join.  Keys match
exactly as text: ``'07'``, ``' 48'`` and ``'161.0'`` match nothing, and an
unmatched or null key yields null attributes (left join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import service_date
from ridelens.session import broadcast_if_bounded
from ridelens.sources.schemas import ZONE_ATTRIBUTES


class DuplicateZoneKeyError(ValueError):
    """The zone table holds a LocationID more than once."""


def zone_key_check(zones: DataFrame) -> DataFrame:
    """LocationID values occurring in two or more zone rows (nulls never count)."""
    return (
        zones.where(F.col("LocationID").isNotNull())
        .groupBy("LocationID")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def require_unique_zone_keys(zones: DataFrame) -> None:
    """Raise :class:`DuplicateZoneKeyError` when any LocationID repeats.

    A repeated key would multiply every trip that matches it, so loading jobs
    call this before joining.
    """
    dupes = zone_key_check(zones).limit(5).collect()
    if dupes:
        keys = ", ".join(repr(r["LocationID"]) for r in dupes)
        raise DuplicateZoneKeyError(f"taxi zone keys occur more than once: {keys}")


def prepared_zones(zones: DataFrame) -> DataFrame:
    """The zone table, broadcast-hinted when provably small (checked once per frame)."""
    return broadcast_if_bounded(zones)


def zone_lookup(
    trips: DataFrame,
    zones: DataFrame,
    key: str = "pickup_location",
    prefix: str = "Pickup",
    attributes: tuple[str, ...] = tuple(ZONE_ATTRIBUTES),
) -> DataFrame:
    """Left-join ``zones`` on ``trips[key] == LocationID``.

    Adds ``<prefix>_<attribute>`` columns and keeps every trip column and row.
    ``zones`` should come from :func:`prepared_zones` (or be otherwise small).
    """
    lookup_key = f"__{prefix}_LocationID"
    renamed = zones.select(
        F.col("LocationID").alias(lookup_key),
        *[F.col(a).alias(f"{prefix}_{a}") for a in attributes],
    )
    joined = trips.join(renamed, trips[key] == renamed[lookup_key], "left")
    return joined.drop(lookup_key)


def enrich_trips(trips: DataFrame, zones: DataFrame, attributes: tuple[str, ...] = tuple(ZONE_ATTRIBUTES)) -> DataFrame:
    """Attach pickup and dropoff zone attributes (two broadcast left joins)."""
    z = prepared_zones(zones)
    with_pickup = zone_lookup(trips, z, "pickup_location", "Pickup", attributes)
    return zone_lookup(with_pickup, z, "dropoff_location", "Dropoff", attributes)


def epoch_to_date(df: DataFrame, col: str = "date", tz: str = "UTC") -> DataFrame:
    """Replace epoch seconds in ``col`` by the calendar date in ``tz``, in place."""
    return df.withColumn(col, service_date(col, tz))


def with_service_date(trips: DataFrame, col: str = "date", tz: str = "UTC") -> DataFrame:
    """Trips with their epoch-seconds date replaced by the service date."""
    return epoch_to_date(trips, col, tz)


def known_zone_keys(zones: DataFrame) -> DataFrame:
    """Distinct non-null LocationIDs, for semi and anti joins."""
    return zones.select("LocationID").where(F.col("LocationID").isNotNull())


ZONE_KEY_CHECK_SQL = """
SELECT LocationID, count(*) AS occurrences
FROM taxi_zones
WHERE LocationID IS NOT NULL
GROUP BY LocationID
HAVING count(*) >= 2
"""

# Enriched trips with the service date, as used by the oracle queries.
ENRICHED_TRIPS_SQL = """
SELECT t.*,
       pz.Borough AS Pickup_Borough, pz.Zone AS Pickup_Zone, pz.service_zone AS Pickup_service_zone,
       dz.Borough AS Dropoff_Borough, dz.Zone AS Dropoff_Zone, dz.service_zone AS Dropoff_service_zone
FROM rideshare_trips t
LEFT JOIN taxi_zones pz ON t.pickup_location = pz.LocationID
LEFT JOIN taxi_zones dz ON t.dropoff_location = dz.LocationID
"""

SERVICE_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER))"

TRIP_ENRICHMENT_SQL = f"""
SELECT trip_id, business, pickup_location, dropoff_location, trip_length, request_to_pickup,
       total_ride_time, on_scene_to_pickup, on_scene_to_dropoff, time_of_day,
       {SERVICE_DATE_SQL} AS date,
       passenger_fare, driver_total_pay, rideshare_profit, hourly_rate, dollars_per_mile,
       Pickup_Borough, Pickup_Zone, Pickup_service_zone, Dropoff_Borough, Dropoff_Zone, Dropoff_service_zone
FROM ({ENRICHED_TRIPS_SQL}) e
"""

PICKUP_ZONE_LOOKUP_SQL = """
SELECT t.*, z.Borough AS Pickup_Borough, z.Zone AS Pickup_Zone, z.service_zone AS Pickup_service_zone
FROM rideshare_trips t LEFT JOIN taxi_zones z ON t.pickup_location = z.LocationID
"""

TRIP_SERVICE_DATES_SQL = f"""
SELECT trip_id, business, pickup_location, dropoff_location, trip_length, request_to_pickup,
       total_ride_time, on_scene_to_pickup, on_scene_to_dropoff, time_of_day,
       {SERVICE_DATE_SQL} AS date,
       passenger_fare, driver_total_pay, rideshare_profit, hourly_rate, dollars_per_mile
FROM rideshare_trips
"""

TRIP_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({ENRICHED_TRIPS_SQL}) e"
