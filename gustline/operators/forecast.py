"""Tomorrow's temperatures, hour by hour.

A city's forecast is its recent level plus how each hour of the day usually
differs from the city's mean. Cities with few readings of an hour lean on how
that hour differs in all cities, so an hour that a city never reported has a
forecast too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions import alerts, clocks

#: Hours after which a reading says half as much about a city's level.
HALF_LIFE = 96.0
#: As many of a city's own hours weigh as much as the pattern of all cities.
SHARED_PATTERN = 8.0
#: Forecasts are rounded, so that the order of adding up readings doesn't show.
DECIMALS = 3


def hourly_temperatures(readings: DataFrame, first_hour: dt.datetime) -> DataFrame:
    """The mean temperature of each city's hours before ``first_hour``, with the
    hour of the day and the hour's age. Only finite temperatures count."""
    start = F.lit(first_hour)
    usable = readings.where(F.col("observed_at") < start).where(F.abs("temperature_c") < float("inf"))
    return usable.groupBy("city", clocks.floor_hour(F.col("observed_at")).alias("hour")).agg(F.avg("temperature_c").alias("mean")).select(
        "city", "mean", clocks.utc_hour(F.col("hour")).alias("of_day"),
        ((F.unix_seconds(start) - F.unix_seconds("hour")) / 3600).alias("age"),
    )


def forecast_temperatures(readings: DataFrame, first_hour: dt.datetime, hours: int = 24) -> DataFrame:
    """(city, hour, forecast_c) for ``hours`` hours from ``first_hour`` on, which
    is a whole hour. Only readings from before it are learned from.

    Readings are reduced to sums per city and hour of the day first; all that
    follows works on 24 rows a city.
    """
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)
    sums = hourly_temperatures(readings, first_hour).groupBy("city", "of_day").agg(
        F.count("*").alias("n"), F.sum("mean").alias("total"), F.sum(weight).alias("w"), F.sum(weight * F.col("mean")).alias("recent"),
    )
    cities = sums.groupBy("city").agg(
        (F.sum("total") / F.sum("n")).alias("city_mean"), F.sum("w").alias("city_w"), F.sum("recent").alias("city_recent"),
        F.map_from_entries(F.collect_list(F.struct("of_day", F.struct("n", "total", "w")))).alias("own"),  # 24 at most
    )
    # A row per hour of the day, whatever the number of cities.
    pattern = (
        sums.join(cities.select("city", "city_mean"), "city").groupBy("of_day")
        .agg((F.sum(F.col("total") - F.col("n") * F.col("city_mean")) / F.sum("n")).alias("usual"))
        .agg(F.map_from_entries(F.collect_list(F.struct("of_day", "usual"))).alias("pattern"))
    )

    def difference(of_day):
        """How an hour of the day differs from the city's mean."""
        own, usual = F.try_element_at("own", of_day), F.coalesce(F.try_element_at("pattern", of_day), F.lit(0.0))
        known = (own["total"] - own["n"] * F.col("city_mean") + SHARED_PATTERN * usual) / (own["n"] + SHARED_PATTERN)
        return F.coalesce(known, usual)

    # The level is what recent hours show beyond the pattern of their time of day.
    expected = F.aggregate(F.map_keys("own"), F.lit(0.0), lambda s, h: s + F.try_element_at("own", h)["w"] * difference(h))
    level = (F.col("city_recent") - expected) / F.col("city_w")
    hour = F.timestamp_seconds(F.unix_seconds(F.lit(first_hour)) + F.col("ahead") * 3600)
    return (
        cities.join(F.broadcast(pattern))  # a single row
        .select("city", "own", "pattern", "city_mean", level.alias("level"), F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead"))
        .select("city", hour.alias("hour"), "own", "pattern", "city_mean", "level")
        .select("city", "hour", F.round(F.col("level") + difference(clocks.utc_hour(F.col("hour"))), DECIMALS).alias("forecast_c"))
    )


def forecast_comfort(readings: DataFrame, first_hour: dt.datetime, hours: int = 24) -> DataFrame:
    """The forecast with the comfort status and severity of its temperatures."""
    t = F.col("forecast_c")
    return forecast_temperatures(readings, first_hour, hours).select(
        "city", "hour", "forecast_c", alerts.temperature_status(t).alias("status"), alerts.temperature_severity(t).alias("severity")
    )
