"""Message keys of the two topics.

The raw topic is keyed by the city's UTF-8 bytes.  The aggregated topic's key
is the city's bytes followed by the window start in epoch milliseconds as an
8-byte big-endian integer, so one city's windows share a key prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: City given to a windowed key that holds no city bytes.
UNKNOWN_CITY = "unknown"


def city_key(city: Column) -> Column:
    return F.encode(city, "UTF-8")


def window_key(city: Column, start_ms: Column) -> Column:
    """City bytes followed by the 8-byte big-endian window start."""
    start_bytes = F.unhex(F.lpad(F.hex(start_ms.cast("bigint")), 16, "0"))
    return F.concat(F.encode(city, "UTF-8"), start_bytes)


def key_has_city(key: Column) -> Column:
    return key.isNotNull() & (F.octet_length(key) > 8)


def window_key_city_bytes(key: Column) -> Column:
    """All but the last 8 bytes of a windowed key."""
    return F.substring(key, 1, F.octet_length(key) - 8)


def window_key_city(key: Column) -> Column:
    """City of a windowed key: ``unknown`` when the key is null or 8 bytes or
    shorter, else the leading bytes as UTF-8 text (null if they are not valid
    UTF-8)."""
    return F.when(
        key_has_city(key),
        F.try_validate_utf8(window_key_city_bytes(key).cast("string")),
    ).otherwise(F.lit(UNKNOWN_CITY))

