"""Comfort bands and humidity alerts for a temperature and humidity.

Bounds are strict and the first matching band wins, so 30 is warm, 25 and 8
are comfortable and 2 is cold.  Null or NaN readings are ``unknown`` and never
raise a humidity alert (in Spark ``NaN > 30`` is true, hence the guard).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comfort bands in evaluation order: (test, bound, status, severity).
TEMPERATURE_BANDS = (
    (">", 30.0, "heat stress", "error"),
    (">", 25.0, "warm", "warning"),
    ("<", 2.0, "freezing", "error"),
    ("<", 8.0, "cold", "warning"),
)
COMFORTABLE = ("comfortable", "success")
UNKNOWN = "unknown"

#: Humidity above this percentage raises an alert.
HUMIDITY_LIMIT = 80.0

#: Statuses that raise a temperature warning or error.
ALERT_STATUSES = tuple(band[2] for band in TEMPERATURE_BANDS)


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def temperature_status(temp: Column, bands=TEMPERATURE_BANDS) -> Column:
    """The comfort status of a temperature."""
    expr = F.when(~_usable(temp), F.lit(UNKNOWN))
    for op, bound, status, _ in bands:
        expr = expr.when(temp > bound if op == ">" else temp < bound, F.lit(status))
    return expr.otherwise(F.lit(COMFORTABLE[0]))


def temperature_severity(temp: Column, bands=TEMPERATURE_BANDS) -> Column:
    """The severity of a temperature's status; null when it is unknown."""
    expr = F.when(~_usable(temp), F.lit(None).cast("string"))
    for op, bound, _, severity in bands:
        expr = expr.when(temp > bound if op == ">" else temp < bound, F.lit(severity))
    return expr.otherwise(F.lit(COMFORTABLE[1]))


def high_humidity(humidity: Column, limit: float = HUMIDITY_LIMIT) -> Column:
    """True when humidity is above ``limit``; false for null or NaN."""
    return F.coalesce(_usable(humidity) & (humidity > limit), F.lit(False))
