"""The stored readings of each city as a series in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Minutes between two observations of the weather service.
STEP_MINUTES = 15
#: The measures of trend charts.
CHARTED = ("temperature_c", "humidity_pct", "wind_speed_kmh")
#: Filled values below it are rounding errors.
ROUNDING = 1e-9


def utc_date(instant: Column) -> Column:
    """The date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def observation_gaps(readings: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Where a city's distinct observation times lie further apart than a step:
    the times before and after, and the number of steps missing between them.

    Times are compared within each city's days, then the first time of a day with
    the last one of the city's day before, so no task sorts more than a day of
    observations or a city's list of days.
    """
    seen = readings.select("city", "observed_at").distinct().withColumn("day", utc_date(F.col("observed_at")))
    of_day, of_city = Window.partitionBy("city", "day").orderBy("observed_at"), Window.partitionBy("city").orderBy("day")
    inside = seen.select("city", F.lag("observed_at").over(of_day).alias("last_seen"), F.col("observed_at").alias("next_seen"))
    days = seen.groupBy("city", "day").agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    between = days.select("city", F.lag("last").over(of_city).alias("last_seen"), F.col("first").alias("next_seen"))
    step = step_minutes * 60_000_000
    apart = F.unix_micros("next_seen") - F.unix_micros("last_seen")
    gaps = inside.unionByName(between).where(apart > step)
    return gaps.select("city", "last_seen", "next_seen", F.expr(f"(unix_micros(next_seen) - unix_micros(last_seen) - 1) DIV {step}").alias("missing"))


def regular_series(readings: DataFrame, measures: tuple[str, ...] = CHARTED, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """One row per city and step from its first observation to its last, without
    holes. ``measured`` tells whether there are readings in a step.

    A step's value is its latest usable one, neither null nor NaN. Without one it
    lies on the straight line between the nearest steps that have one, and is null
    before the first and after the last of them.

    Holes are filled within each city's days. What lies beyond a day comes from the
    city's list of days, so no task sorts a city's whole series.
    """
    seconds = step_minutes * 60
    a_day = 86_400 // seconds
    usable = lambda m: F.when(F.col(m).isNotNull() & ~F.isnan(m), F.struct("observed_at", "id"))
    points = readings.groupBy("city", F.floor(F.unix_seconds("observed_at") / seconds).alias("step")).agg(
        *[F.max_by(m, usable(m)).alias(m) for m in measures]
    )
    known = lambda m, value: F.when(value.isNotNull(), F.struct("step", value.alias("value")))
    days = points.groupBy("city", F.floor(F.col("step") / a_day).alias("day")).agg(
        F.min("step").alias("first"), F.max("step").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("step", F.struct(*measures)))).alias("points"),  # a day's steps at most
        *[F.min(known(m, F.col(m))).alias(f"{m}_first") for m in measures],
        *[F.max(known(m, F.col(m))).alias(f"{m}_last") for m in measures],
    )
    of_city = Window.partitionBy("city").orderBy("day")
    so_far, later = of_city.rowsBetween(Window.unboundedPreceding, 0), of_city.rowsBetween(1, Window.unboundedFollowing)
    # Days without readings are listed with the day before them.
    listed = days.drop("points").select(
        "city", "day", F.lag("day").over(of_city).isNull().alias("opens"), "first", "last",
        F.lead("day").over(of_city).alias("next_day"),
        *[F.last(f"{m}_last", ignorenulls=True).over(so_far).alias(f"{m}_so_far") for m in measures],
        *[F.last(f"{m}_last", ignorenulls=True).over(of_city.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{m}_earlier") for m in measures],
        *[F.first(f"{m}_first", ignorenulls=True).over(later).alias(f"{m}_later") for m in measures],
    ).withColumn("date", F.explode(F.sequence("day", F.coalesce(F.col("next_day") - 1, "day"))))
    own = F.col("date") == F.col("day")
    whole = listed.select(
        "city", "date",
        F.when(own & F.col("opens"), F.col("first")).otherwise(F.col("date") * a_day).alias("begin"),
        F.when(F.col("next_day").isNull(), F.col("last")).otherwise(F.col("date") * a_day + (a_day - 1)).alias("end"),
        *[F.when(own, F.col(f"{m}_earlier")).otherwise(F.col(f"{m}_so_far")).alias(f"{m}_earlier") for m in measures],
        *[f"{m}_later" for m in measures],
    )
    steps = (
        whole.join(days.select("city", F.col("day").alias("date"), "points"), ["city", "date"], "left")
        .withColumn("step", F.explode(F.sequence("begin", "end")))
        .withColumn("point", F.try_element_at("points", F.col("step"))).drop("points")
    )
    of_day = Window.partitionBy("city", "date").orderBy("step")
    until, since = of_day.rowsBetween(Window.unboundedPreceding, 0), of_day.rowsBetween(0, Window.unboundedFollowing)
    near = steps.select(
        "city", "step", F.col("point").isNotNull().alias("measured"),
        *[F.coalesce(F.last(known(m, F.col("point")[m]), ignorenulls=True).over(until), f"{m}_earlier").alias(f"{m}_before") for m in measures],
        *[F.coalesce(F.first(known(m, F.col("point")[m]), ignorenulls=True).over(since), f"{m}_later").alias(f"{m}_after") for m in measures],
    )
    return near.select("city", F.timestamp_seconds(F.col("step") * seconds).alias("step_at"), "measured", *[_between(m) for m in measures])


def _between(measure: str) -> Column:
    """The value at ``step``: measured there, or on the line between its neighbours."""
    before, after = F.col(f"{measure}_before"), F.col(f"{measure}_after")
    share = (F.col("step") - before["step"]) / F.nullif(after["step"] - before["step"], F.lit(0))
    line = before["value"] + (after["value"] - before["value"]) * share
    filled = F.when(F.abs(line) < ROUNDING, 0.0).otherwise(line)
    return F.when(before["step"] == F.col("step"), before["value"]).otherwise(filled).alias(measure)
