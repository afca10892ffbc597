"""How long each city stayed in each comfort band."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions import alerts
from gustline.operators.series import utc_date


def observed_temperatures(readings: DataFrame) -> DataFrame:
    """One temperature per city and observation time: of several rows the one with
    the greatest id. Null and NaN temperatures don't count."""
    usable = readings.where("temperature_c IS NOT NULL AND NOT isnan(temperature_c)")
    return usable.groupBy("city", "observed_at").agg(F.max_by("temperature_c", "id").alias("temperature_c"))


def comfort_spells(readings: DataFrame) -> DataFrame:
    """Every longest run of a city's observations with one comfort status. A gap in
    time doesn't end a spell.

    Runs are found within each city's days. A day's first run goes on with the
    last one of the city's day before if they share a status, so no task sorts
    more than a day of observations or a city's list of days.
    """
    seen = observed_temperatures(readings).withColumns({
        "day": utc_date(F.col("observed_at")), "status": alerts.temperature_status(F.col("temperature_c")),
    })
    of_day = Window.partitionBy("city", "day").orderBy("observed_at")
    changed = F.coalesce(F.col("status") != F.lag("status").over(of_day), F.lit(True))
    runs = (
        seen.withColumn("changed", changed).withColumn("run", F.sum(F.col("changed").cast("int")).over(of_day))
        .groupBy("city", "day", "run", "status")
        .agg(
            F.min("observed_at").alias("first"), F.max("observed_at").alias("last"), F.count("*").alias("observations"),
            F.min("temperature_c").alias("min_temp"), F.max("temperature_c").alias("max_temp"),
        )
    )
    days = runs.groupBy("city", "day").agg(
        F.min_by("status", "run").alias("opening"), F.max_by("status", "run").alias("closing"),
        F.max("run").alias("runs"), F.max("first").alias("last_start"),
    )
    of_city = Window.partitionBy("city").orderBy("day")
    earlier = of_city.rowsBetween(Window.unboundedPreceding, -1)
    # Where a day's last run began, unless it began on an earlier day.
    began = F.when((F.col("runs") > 1) | ~F.col("goes_on"), F.col("last_start"))
    carried = (
        days.withColumn("goes_on", F.coalesce(F.col("opening") == F.lag("closing").over(of_city), F.lit(False)))
        .withColumn("began", F.last(began, ignorenulls=True).over(earlier))
        .where("goes_on").select("city", "day", F.lit(1).alias("run"), "began")
    )
    return (
        runs.join(carried, ["city", "day", "run"], "left")
        .groupBy("city", F.coalesce("began", "first").alias("started_at"), "status")
        .agg(
            F.max("last").alias("ended_at"), F.sum("observations").alias("observations"),
            F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
        )
        .select(
            "city", "started_at", "ended_at", "status",
            alerts.temperature_severity(F.col("min_temp")).alias("severity"), "observations", "min_temp", "max_temp",
        )
    )
