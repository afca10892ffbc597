"""Queries over the stored readings table.

Every stored row counts: rows inserted twice after a restart are kept, as the
table holds them.  Observation times are compared as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions import alerts, clocks
from gustline.schemas import MEASURES

LATEST_COLUMNS = ("id", "city", "temperature_c", "humidity_pct", "wind_speed_kmh", "observed_at")


def latest_reading(readings: DataFrame) -> DataFrame:
    """The reading with the greatest ``observed_at``, ties to the greatest id.

    Planned as a top-1 (``TakeOrderedAndProject``): every task keeps its own
    best row and only those meet, so no full sort or shuffle happens.
    """
    return readings.select(*LATEST_COLUMNS).orderBy(F.desc("observed_at"), F.desc("id")).limit(1)


def latest_reading_per_city(readings: DataFrame) -> DataFrame:
    """For each city (exact text), its reading with the greatest
    ``observed_at``, ties to the greatest id.

    ``max_by`` over an ordering struct aggregates partially inside every task
    before the shuffle, so a city holding a large share of rows costs one row
    per task, not a sort of all its rows.
    """
    fields = ["id", *MEASURES, "observed_at"]
    best = F.max_by(F.struct(*fields), F.struct("observed_at", "id"))
    return (
        readings.groupBy("city")
        .agg(best.alias("r"))
        .select("city", *[F.col(f"r.{f}").alias(f) for f in fields])
    )


def readings_over_time(readings: DataFrame) -> DataFrame:
    """All readings ascending by observation time, then id."""
    return readings.select("id", "observed_at", "temperature_c", "humidity_pct", "wind_speed_kmh").orderBy(
        "observed_at", "id"
    )


def hourly_statistics(readings: DataFrame, by: tuple[str, ...] = (), time_col: str = "observed_at") -> DataFrame:
    """Temperature mean, minimum and maximum with humidity and wind means per
    hour of ``time_col`` (and per ``by`` columns), ascending.

    Nulls are skipped; a NaN makes a mean NaN and is the greatest value for
    ``max``.  Aggregation is partial per task, then one shuffle on the group.
    """
    hour = clocks.floor_hour(F.col(time_col)).alias("hour")
    stats = readings.groupBy(*by, hour).agg(
        F.avg("temperature_c").alias("avg_temp"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.avg("humidity_pct").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind"),
    )
    return stats.orderBy(*by, "hour")


def ingest_summary(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Row count and first and last observation time, overall or per ``by``.
    Overall on an empty table: one row of 0, null, null."""
    return readings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.min("observed_at").alias("first_reading"),
        F.max("observed_at").alias("last_reading"),
    )


def temperature_status(readings: DataFrame) -> DataFrame:
    """Comfort band and severity of every reading's temperature."""
    t = F.col("temperature_c")
    return readings.select(
        "id",
        "city",
        "temperature_c",
        alerts.temperature_status(t).alias("status"),
        alerts.temperature_severity(t).alias("severity"),
    )


def humidity_alerts(readings: DataFrame) -> DataFrame:
    """Readings whose humidity is above the alert limit."""
    return readings.where(alerts.high_humidity(F.col("humidity_pct"))).select(
        "id", "city", "humidity_pct", "observed_at"
    )
