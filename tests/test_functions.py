"""Column functions on small made-up rows, including odd values."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gustline.functions import alerts, clocks, keys, numbers
from gustline.functions.jsonvals import python_double_text_sql


def test_fixed_text_rounds_exact_binary_value_half_even(spark):
    rng = random.Random(7)
    values = [0.05, 0.15, 0.25, 0.35, 2.5, 3.5, 72.5, -0.04, -0.05, 1e-7, 123.45, 99.95, 1e15, 2.675, 0.0]
    values += [round(rng.uniform(-50, 120), rng.choice([1, 2, 3, 15])) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", numbers.fixed_text(F.col("x"), 1).alias("one"), numbers.fixed_text(F.col("x"), 0).alias("zero"))
    for r in got.collect():
        assert r.one == "%.1f" % r.x, r.x
        assert r.zero == "%.0f" % r.x, r.x


def test_python_float_text(spark):
    values = [20.3, 11.0, 0.0, -0.0, 1013.25, 1e7, 12345678.5, 1e-5, 0.00012, 0.1 + 0.2, 1e16, 1e22, 5e-324]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.selectExpr("x", f"{python_double_text_sql('x')} AS t").collect()
    for r in got:
        want = repr(r.x)
        if "e" in want:
            assert float(r.t) == r.x
        else:
            assert r.t == want


@pytest.mark.parametrize(
    "text, utc",
    [
        ("2024-01-15T12:15", dt.datetime(2024, 1, 14, 23, 15)),
        ("2024-04-07T02:30", dt.datetime(2024, 4, 6, 13, 30)),  # repeated hour: the earlier instant
        ("2024-04-07T03:30", dt.datetime(2024, 4, 6, 15, 30)),
        ("2024-02-30T10:00", None),
        ("2024-04-07T24:00", None),
        ("pending", None),
        ("", None),
        ("2024-04-07 02:30", None),
        (None, None),
    ],
)
def test_local_to_utc(spark, text, utc):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(clocks.local_to_utc(F.col("t")).alias("u")).first().u
    assert got == utc


def test_wallclock_is_session_zone_independent(spark):
    df = spark.createDataFrame([("2024-04-07T02:30",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        a = df.select(F.unix_seconds(clocks.wallclock_utc(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == int(dt.datetime(2024, 4, 7, 2, 30, tzinfo=dt.timezone.utc).timestamp())


def test_window_key_round_trip(spark):
    rows = [("A", 1704067200000), ("Ōtaki", 1704067200000)]
    df = spark.createDataFrame(rows, "city string, ms long")
    got = df.select(keys.window_key(F.col("city"), F.col("ms")).alias("k")).collect()
    assert bytes(got[0].k).hex().upper() == "410000018CC251F400"
    assert bytes(got[1].k).hex().upper() == "C58C74616B690000018CC251F400"
    # Keys made up for the test: 8 bytes only, empty, null, and invalid UTF-8.
    odd = spark.createDataFrame(
        [(bytes.fromhex("0000018CC251F400"),), (b"",), (None,), (bytes.fromhex("FF0000018CC251F400"),)], "k binary"
    )
    cities = [r.c for r in odd.select(keys.window_key_city(F.col("k")).alias("c")).collect()]
    assert cities == ["unknown", "unknown", "unknown", None]


@pytest.mark.parametrize(
    "temp, status, severity",
    [(1.9, "freezing", "error"), (2.0, "cold", "warning"), (7.9, "cold", "warning"), (8.0, "comfortable", "success"),
     (25.0, "comfortable", "success"), (25.1, "warm", "warning"), (30.0, "warm", "warning"),
     (30.1, "heat stress", "error"), (None, "unknown", None), (float("nan"), "unknown", None)],
)
def test_temperature_bands(spark, temp, status, severity):
    df = spark.createDataFrame([(temp,)], "t double")
    r = df.select(alerts.temperature_status(F.col("t")).alias("s"), alerts.temperature_severity(F.col("t")).alias("v")).first()
    assert (r.s, r.v) == (status, severity)


def test_humidity_alert(spark):
    df = spark.createDataFrame([(80.0,), (80.1,), (None,), (float("nan"),)], "h double")
    assert [r.a for r in df.select(alerts.high_humidity(F.col("h")).alias("a")).collect()] == [False, True, False, False]


def test_ingest_summary_of_an_empty_table(spark):
    from gustline.operators import stored
    from gustline.schemas import STORED_READING

    empty = spark.createDataFrame([], STORED_READING)
    row = stored.ingest_summary(empty).collect()
    assert [tuple(r) for r in row] == [(0, None, None)]
    assert stored.hourly_statistics(empty).count() == 0
