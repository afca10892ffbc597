"""The three clocks of a reading, as zone-independent column expressions.

* observation time: the service's local wall-clock text ``yyyy-MM-ddTHH:mm``;
* record time: the message's creation instant (``msg_ts``);
* arrival: the message position, or the insert time of a stored row.

Instants are built from explicit zones and epoch arithmetic, never through
the session time zone, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The service's observation-time text: a minute, no zone, no seconds.
WALLCLOCK_TEXT = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$(?!\n)"

#: Zone the weather service reports local time in.
SERVICE_ZONE = "Pacific/Auckland"


def wallclock(text: Column, zone: str = "UTC") -> Column:
    """Observation text read as a wall-clock minute in ``zone``, as an instant.

    Null for text of any other form or naming no real calendar minute (such
    as February 30 or 24:00).  In a repeated hour at the end of daylight
    saving the earlier instant is taken.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    instant = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0), F.lit(zone)
    )
    return F.when(text.rlike(WALLCLOCK_TEXT), instant)


def wallclock_sql(text: str, zone: str = "UTC") -> str:
    """SQL form of ``wallclock`` over the SQL expression ``text``."""
    parts = ", ".join(f"int(substring({text}, {start}, {length}))" for start, length in _PARTS)
    return f"CASE WHEN {text} RLIKE '{WALLCLOCK_TEXT}' THEN try_make_timestamp({parts}, 0, '{zone}') END"


_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))


def wallclock_utc(text: Column) -> Column:
    """Observation text taken as a UTC wall clock, with no zone shift: the
    convention of the stored readings table."""
    return wallclock(text, "UTC")


def local_to_utc(text: Column, zone: str = SERVICE_ZONE) -> Column:
    """Observation text read as local time of the service's zone, as the
    instant it names."""
    return wallclock(text, zone)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86_400)).cast("int"))


def utc_hour(instant: Column) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    return (F.floor(F.unix_seconds(instant) / F.lit(3_600)) % 24).cast("int")


def hour_folder_parts(instant: Column) -> list[Column]:
    """year, month, day and hour of an instant in UTC as text with leading
    zeros: the names of the hourly lake folders."""
    d = utc_date(instant)
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
        F.lpad(utc_hour(instant).cast("string"), 2, "0").alias("hour"),
    ]


def floor_hour(instant: Column) -> Column:
    """An instant floored to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / F.lit(3_600)) * F.lit(3_600))


def epoch_ms(instant: Column) -> Column:
    return F.unix_millis(instant)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)
