"""Service-date expressions.

Trip rows carry their service day as UNIX epoch seconds.  Reports group by
the calendar date of that instant in UTC unless another zone is asked for,
and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_date(epoch_seconds: str | Column = "date", tz: str = "UTC") -> Column:
    """Calendar date of epoch seconds in ``tz`` (UTC by default).

    The UTC form is integer arithmetic on the day number, so it is exact and
    independent of ``spark.sql.session.timeZone``.  Other zones go through a
    zone-free timestamp and ``convert_timezone`` so daylight saving applies.
    """
    secs = _as_col(epoch_seconds)
    if tz.upper() == "UTC":
        return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("SECOND", secs.cast("bigint"), epoch)
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return local_wall.cast("date")


def month_of_service(epoch_seconds: str | Column = "date") -> Column:
    """Month number 1-12 of the UTC service date; years merge."""
    return F.month(service_date(epoch_seconds))


def weekday_iso(day: Column) -> Column:
    """ISO day of week, 1 = Monday ... 7 = Sunday."""
    return (F.weekday(day) + 1).cast("int")
