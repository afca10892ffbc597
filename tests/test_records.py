"""Decoding and validation of single made-up messages, one rule at a time."""

import json

import pytest
from pyspark.sql import types as T

from gustline.operators import records
from gustline.schemas import ENVELOPE

# Every value below is invented for the test.
GOOD = {
    "city": "Vellamar Sound", "latitude": -12.5, "longitude": 98.25, "temperature_c": 18.4,
    "humidity_pct": 72, "wind_speed_kmh": 14.2, "precipitation_mm": 0.0, "pressure_hpa": 1013.2,
    "cloud_cover_pct": 40, "observed_at": "2024-01-01T13:00",
}


def envelope(value, key=b"k", topic="weather-raw", offset=0):
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    return (topic, 0, offset, None, 0, key, value)


def decode_raw(spark, values):
    rows = [envelope(v, offset=i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ENVELOPE)
    out = records.decode_readings(df).orderBy("msg_offset").collect()
    return out


def with_(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return d


CASES = [
    (None, "null_value"),
    (b"\xff\xfe{}", "bad_utf8"),
    ("{bad", "bad_json"),
    ('{"city": "x", "lat', "bad_json"),
    ("[1]", "not_object"),
    ('"ok"', "not_object"),
    ("42", "not_object"),
    (with_(pressure_hpa=KeyError), "missing_key"),
    (with_(pressure_hpa=None), None),
    (with_(city=None), "bad_city"),
    (with_(city=""), "bad_city"),
    (with_(city="x" * 51), "bad_city"),
    (with_(city="x" * 50), None),
    (with_(observed_at=None), "bad_observed_at"),
    (with_(observed_at="pending"), "bad_observed_at"),
    (with_(observed_at="2024-02-30T10:00"), "bad_observed_at"),
    (with_(temperature_c="1.5"), None),
    (with_(temperature_c=""), "bad_number"),
    (with_(temperature_c="r94"), "bad_number"),
    (with_(temperature_c=True), "bad_number"),
    (with_(uv_index=3.2), None),
    (json.dumps(GOOD) + "],[", "bad_json"),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), "bad_json"),
    ('{"a": 1}]', "bad_json"),
    ("5],[", "bad_json"),
    ("+INF", "bad_json"),
    (json.dumps(GOOD).replace("18.4", "+Infinity"), "bad_json"),
    (json.dumps(GOOD).replace("18.4", "-Infinity"), None),
    (with_(city='\\"+INF'), None),
]


@pytest.mark.parametrize("value, reason", CASES)
def test_raw_reason(spark, value, reason):
    (row,) = decode_raw(spark, [value])
    assert row.reason == reason
    assert row.valid == (reason is None)


def test_raw_values(spark):
    nan_text = json.dumps(GOOD).replace("18.4", "NaN")
    rows = decode_raw(spark, [with_(temperature_c="1.5"), nan_text, with_(city="Ōtaki ")])
    assert rows[0].temperature_c == 1.5
    assert rows[1].valid and rows[1].temperature_c != rows[1].temperature_c
    assert rows[2].city == "Ōtaki "


UPDATE = {"WINDOW_START": 1704067200000, "WINDOW_END": 1704067500000, "AVG_TEMPERATURE": 12.0,
          "AVG_HUMIDITY": 80.0, "AVG_WIND_SPEED": 5.0, "READING_COUNT": 3}
KEY = "A".encode() + (1704067200000).to_bytes(8, "big")


def decode_update(spark, value, key=KEY):
    df = spark.createDataFrame([envelope(value, key=key, topic="weather-aggregated")], ENVELOPE)
    return records.decode_updates(df).first()


def test_update_lower_case_and_precedence(spark):
    lower = {k.lower(): v for k, v in UPDATE.items()}
    assert decode_update(spark, lower).avg_temperature == 12.0
    both = dict(UPDATE, AVG_TEMPERATURE=None, avg_temperature=2.0)
    row = decode_update(spark, both)
    assert row.valid and row.avg_temperature is None
    only_lower = {k: v for k, v in UPDATE.items() if k != "AVG_TEMPERATURE"}
    only_lower["avg_temperature"] = 2
    assert decode_update(spark, only_lower).avg_temperature == 2.0


@pytest.mark.parametrize(
    "key, city, reason",
    [(KEY, "A", None), (bytes(8), "unknown", None), (b"", "unknown", None), (None, "unknown", None),
     (b"\xff" + bytes(8), None, "bad_key"), ("x".encode() * 51 + bytes(8), None, "bad_city")],
)
def test_update_keys(spark, key, city, reason):
    row = decode_update(spark, UPDATE, key=key)
    assert (row.city, row.reason) == (city, reason)


def test_update_bounds_and_numbers(spark):
    no_start = {k: v for k, v in UPDATE.items() if k != "WINDOW_START"}
    assert decode_update(spark, no_start).reason == "missing_bound"
    assert decode_update(spark, dict(UPDATE, WINDOW_END="1704067500000")).valid
    assert decode_update(spark, dict(UPDATE, AVG_HUMIDITY="wet")).reason == "bad_number"
    row = decode_update(spark, dict(UPDATE, AVG_WIND_SPEED=None))
    assert row.valid and row.avg_wind_speed is None
    assert str(row.window_start) == "2024-01-01 00:00:00"


# Deliberately malformed values, made up for the test.
@pytest.mark.parametrize("broken", ["", "  ", "{} x", '{"city": "A"} {"city": "B"}', "{'city': 'A'}", '{"a": 1},{"a": 2}'])
def test_only_one_whole_object_is_json(spark, broken):
    env = spark.createDataFrame([envelope(broken)], ENVELOPE)
    assert records.decode_readings(env).first().reason == "bad_json"
    assert records.typed_readings(env).count() == 0
    assert records.value_objects(env).count() == 0


def test_impossible_window_bound_rejects_one_record(spark):
    good = {"WINDOW_START": 1700000000000, "WINDOW_END": 1700000300000, "AVG_TEMPERATURE": 1.5, "READING_COUNT": 2}
    rows = [envelope(good, topic="weather-aggregated"), envelope(good | {"WINDOW_START": 9 * 10**18}, topic="weather-aggregated", offset=1)]
    got = {r.msg_offset: r.reason for r in records.decode_updates(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == {0: None, 1: "missing_bound"}
