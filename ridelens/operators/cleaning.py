"""Repair the spellings of trips for reporting, and set aside those that can't be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.enrich import known_zone_keys
from ridelens.operators.quality import dedup_trips
from ridelens.session import broadcast_if_bounded
from ridelens.sources.schemas import TRIP_COLUMN_NAMES

SPELLINGS = {"business": ("Uber", "Lyft"), "time_of_day": ("morning", "afternoon", "evening", "night")}
LOCATIONS = ("pickup_location", "dropoff_location")
WHITE_SPACE = " \t\r\n"


def _trimmed(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(WHITE_SPACE))


def _spelled(column: str) -> Column:
    """The accepted spelling that a value equals but for case and surrounding white space, else null."""
    found = F.lit(None).cast("string")
    for spelling in SPELLINGS[column]:
        found = F.when(F.lower(_trimmed(column)) == spelling.lower(), spelling).otherwise(found)
    return found


def _plain_key(column: str) -> Column:
    """A location without surrounding white space, an ending such as ``.0``, and leading zeros."""
    return F.regexp_replace(F.regexp_replace(_trimmed(column), r"\.0+\z", ""), "^0+", "")


def check_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip once: its columns as received, ``clean`` (a struct of them, repaired) and ``failing`` (the names of columns beyond repair).

    A location that is a zone's key stays; any other is looked up again in its plain
    form.  A negative wait means unknown and becomes null.
    """
    keys = broadcast_if_bounded(known_zone_keys(zones).distinct())
    checked, clean = dedup_trips(trips), {name: F.col(name) for name in TRIP_COLUMN_NAMES} | {name: _spelled(name) for name in SPELLINGS}
    for column in LOCATIONS:
        for form, key in (("exact", F.col(column)), ("plain", _plain_key(column))):
            found = keys.select(F.col("LocationID").alias(f"{form}_{column}"))
            checked = checked.join(found, key == F.col(f"{form}_{column}"), "left")
        clean[column] = F.coalesce(f"exact_{column}", f"plain_{column}")
    clean["request_to_pickup"] = F.when(F.col("request_to_pickup") >= 0, F.col("request_to_pickup"))
    failing = F.filter(F.array(*(F.when(clean[c].isNull(), c) for c in (*SPELLINGS, *LOCATIONS))), lambda c: c.isNotNull())
    return checked.select(*TRIP_COLUMN_NAMES, F.struct(*(clean[c].alias(c) for c in TRIP_COLUMN_NAMES)).alias("clean"), failing.alias("failing"))


def cleaned(checked: DataFrame) -> DataFrame:
    """The repaired trips of :func:`check_trips`."""
    return checked.where(F.size("failing") == 0).select("clean.*")


def quarantined(checked: DataFrame) -> DataFrame:
    """The trips beyond repair as received, with the names of the columns that fail."""
    return checked.where(F.size("failing") > 0).select(*TRIP_COLUMN_NAMES, "failing")


def was_repaired() -> Column:
    """Whether a trip of :func:`check_trips` was changed and is returned."""
    changed = F.lit(False)
    for name in TRIP_COLUMN_NAMES:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"clean.{name}"))
    return (F.size("failing") == 0) & changed


def _key_sql(column: str) -> str:
    plain = f"regexp_replace(regexp_replace(trim({column}, E' \\t\\r\\n'), '\\.0+$', ''), '^0+', '')"
    return (f"CASE WHEN {column} IN (SELECT LocationID FROM taxi_zones) THEN {column} "
            f"WHEN {plain} IN (SELECT LocationID FROM taxi_zones) THEN {plain} END AS {column}")


def _spelling_sql(column: str) -> str:
    cases = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in SPELLINGS[column])
    return f"CASE lower(trim({column}, E' \\t\\r\\n')) {cases} END AS {column}"


CLEANED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT * REPLACE ({_spelling_sql('business')}, {_spelling_sql('time_of_day')}, {_key_sql('pickup_location')}, {_key_sql('dropoff_location')},
    CASE WHEN request_to_pickup >= 0 THEN request_to_pickup END AS request_to_pickup)
  FROM rideshare_trips
) c WHERE business IS NOT NULL AND time_of_day IS NOT NULL AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
"""
