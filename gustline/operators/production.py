"""Daily production counts beside daily weather, and how they go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.series import utc_date

VARIABLES = ("temperature_c", "humidity_pct", "pressure_hpa")
#: Means that differ by less, and coefficients below it, are rounding errors.
NOISE = 1e-9


def daily_weather(readings: DataFrame) -> DataFrame:
    """Per city and date of observation the mean of each variable, without nulls and NaN."""
    means = [F.avg(F.when(~F.isnan(v), F.col(v))).alias(v) for v in VARIABLES]
    return readings.groupBy("city", utc_date(F.col("observed_at")).alias("date")).agg(*means)


def daily_table(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per city and date: the production count (``produced``) and the
    weather, null where one of them is missing. ``counts`` has city, date and
    produced."""
    return counts.select("city", "date", "produced").join(weather, ["city", "date"], "full")


def correlations(daily: DataFrame, least_days: int = 3) -> DataFrame:
    """Pearson's coefficient of production and each weather variable per city,
    over the dates that have both. It is null if either never changes.

    Spark merges centred sums across tasks, so neither large values nor their unit
    matter. Its ``corr`` would fail on values that never change in ANSI mode.
    """
    long = daily.where("produced IS NOT NULL").unpivot(["city", "produced"], list(VARIABLES), "variable", "mean").where("mean IS NOT NULL")
    stats = long.groupBy("city", "variable").agg(
        F.count("*").alias("days"),
        F.try_divide(F.covar_pop("produced", "mean"), F.stddev_pop("produced") * F.stddev_pop("mean")).alias("r"),
        (F.max("produced") - F.min("produced")).alias("count_range"),
        (F.max("mean") - F.min("mean")).alias("mean_range"),
    )
    r = F.when(F.abs("r") < NOISE, 0.0).otherwise(F.col("r"))
    return stats.where(F.col("days") >= least_days).select(
        "city", "variable", "days", F.when((F.col("count_range") > 0) & (F.col("mean_range") > NOISE), r).alias("correlation")
    )
