"""Route labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_SEPARATOR = " to "


def route_label(origin: str, destination: str) -> Column:
    """``"<origin> to <destination>"``; null when either end is null.

    ``concat`` propagates nulls, so every trip with an unknown end shares
    the single null route instead of producing a half label.
    """
    return F.concat(F.col(origin), F.lit(ROUTE_SEPARATOR), F.col(destination))
