"""Column expressions shared by the operators (all JVM-side built-ins)."""

from ridelens.functions.dates import month_of_service, service_date, weekday_iso
from ridelens.functions.routes import route_label

__all__ = [
    "service_date",
    "month_of_service",
    "weekday_iso",
    "route_label",
]
