"""Series, spells and forecasts over small readings made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import data_dir
from gustline.operators import forecast, series, spells
from gustline.plans import stored
from gustline.sources import tables

UTC = dt.timezone.utc
START = dt.datetime(2024, 4, 1, 23, 0, tzinfo=UTC)
SCHEMA = "id long, city string, observed_at timestamp, temperature_c double, humidity_pct double, wind_speed_kmh double"


def readings(spark, rows):
    """Rows of city, minutes after START and up to three measures."""
    full = [(i, c, START + dt.timedelta(minutes=m), *v, *[None] * (3 - len(v))) for i, (c, m, *v) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def minutes(instant):
    return (instant.replace(tzinfo=instant.tzinfo or UTC) - START).total_seconds() / 60


def test_spells_go_on_over_days_and_gaps(spark):
    rows = [("A", 0, 31.0), ("A", 15, 32.0), ("A", 120, 33.0), ("A", 3000, 30.5), ("A", 4500, 10.0), ("A", 4515, math.nan), ("A", 4530, 9.0),
            ("A", 4530, 40.0), ("B", 60, 1.0), ("B", 75, None)]
    got = spells.comfort_spells(readings(spark, rows)).orderBy("city", "started_at").collect()
    assert [(r.city, minutes(r.started_at), minutes(r.ended_at), r.status, r.severity, r.observations, r.min_temp, r.max_temp) for r in got] == [
        ("A", 0, 3000, "heat stress", "error", 4, 30.5, 33.0),
        ("A", 4500, 4500, "comfortable", "success", 1, 10.0, 10.0),
        ("A", 4530, 4530, "heat stress", "error", 1, 40.0, 40.0),
        ("B", 60, 60, "freezing", "error", 1, 1.0, 1.0),
    ]


def test_series_fills_holes_longer_than_days(spark):
    rows = [("A", 5, None, 50.0), ("A", 20, 1.0), ("A", 14, None, 60.0), ("A", 15 * 401, 401.0), ("A", 15 * 402 + 1, math.nan, 62.0)]
    got = {minutes(r.step_at): r for r in series.regular_series(readings(spark, rows)).collect()}
    assert sorted(got) == [15 * k for k in range(403)]
    assert [k / 15 for k, r in got.items() if r.measured and k] and sum(r.measured for r in got.values()) == 4
    assert got[0].temperature_c is None and got[15 * 402].temperature_c is None
    assert all(abs(got[15 * k].temperature_c - k) < 1e-9 for k in range(1, 402))
    assert got[0].humidity_pct == 60.0 and abs(got[15 * 201].humidity_pct - 61.0) < 1e-9
    assert all(r.wind_speed_kmh is None for r in got.values())


def test_empty_tables_give_nothing(spark):
    none = readings(spark, [("A", 0, 1.0)]).limit(0)
    assert spells.comfort_spells(none).count() == series.regular_series(none).count() == forecast.forecast_comfort(none, START).count() == 0
    assert stored.last_day(none) is None


def test_forecast_learns_only_from_earlier_readings(spark):
    rows = [("A", 60 * h, 10.0 + 5 * math.sin(h / 24 * 2 * math.pi)) for h in range(-240, 0)] + [("B", -90, 3.0), ("C", 30, 3.0)]
    later = [("A", 60 * h, 99.0) for h in range(24)]
    got, same = ({(r.city, minutes(r.hour)): r for r in forecast.forecast_comfort(readings(spark, x), START).collect()} for x in (rows, rows + later))
    assert got == same and set(got) == {(c, 60 * h) for c in "AB" for h in range(24)}
    assert all(abs(got["A", 60 * h].forecast_c - (10 + 5 * math.sin(h / 24 * 2 * math.pi))) < 0.1 for h in range(24))


def test_forecast_beats_a_constant(spark):
    table = tables.readings(spark, data_dir("sf0.1"))
    end = stored.last_day(table)
    usable = table.where("NOT isnan(temperature_c)")
    for days in (0, 3, 6):
        first = end - dt.timedelta(days=days)
        means = usable.where(F.col("observed_at") < first).groupBy("city").agg(F.avg("temperature_c").alias("constant"))
        real = usable.groupBy("city", F.date_trunc("hour", "observed_at").alias("hour")).agg(F.avg("temperature_c").alias("real"))
        both = forecast.forecast_temperatures(table, first).join(real, ["city", "hour"]).join(means, "city")
        errors = both.agg(F.avg(F.abs(F.col("forecast_c") - F.col("real"))), F.avg(F.abs(F.col("constant") - F.col("real")))).first()
        assert errors[0] <= 0.4 * errors[1]
