"""Decoding of many random made-up messages against the Python model."""

import json
import math
import random

import message_model as model
from gustline.operators import records
from gustline.schemas import ENVELOPE

KINDS = ["int", "float", "nan", "numtext", "text", "empty", "bool", "null", "object", "list"]


def value(rng, kind):
    return {
        "int": lambda: rng.randint(-50, 1100),
        "float": lambda: round(rng.uniform(-60, 1100), rng.choice([0, 1, 2, 6])),
        "nan": lambda: float("nan"),
        "numtext": lambda: rng.choice(["12", "-3.5", "0.25", ".5", "7."]),
        "text": lambda: rng.choice(["r9", "n/a", "1e5", " 3", "NaN"]),
        "empty": lambda: "",
        "bool": lambda: rng.choice([True, False]),
        "null": lambda: None,
        "object": lambda: {"v": 1},
        "list": lambda: [1, 2],
    }[kind]()


def message(rng):
    obj = {}
    for name in model.READING_FIELDS:
        if rng.random() < 0.05:
            continue
        if name == "city":
            obj[name] = rng.choice(["Ōtaki", "A", "", "x" * 51, None, 7, "Łęsmir Ridge "])
        elif name == "observed_at":
            obj[name] = rng.choice(["2024-04-07T02:30", "2024-02-30T10:00", "pending", None, 5, "2024-04-07 02:30"])
        else:
            obj[name] = value(rng, rng.choice(KINDS[:4] * 6 + KINDS[4:]))
    if rng.random() < 0.1:
        obj["extra"] = value(rng, rng.choice(KINDS))
    return json.dumps(obj).encode()  # made-up content; NaN written as a bare literal


def test_random_messages_match_model(spark):
    rng = random.Random(20240407)
    values = [message(rng) for _ in range(600)]
    rows = [("weather-raw", 0, i, None, 0, b"k", v) for i, v in enumerate(values)]
    got = {r.msg_offset: r for r in records.decode_readings(spark.createDataFrame(rows, ENVELOPE)).collect()}
    for i, v in enumerate(values):
        reason, obj = model.raw_reason(v)
        row = got[i]
        assert row.reason == reason, (v, row.reason)
        if reason is None:
            for name in model.NUMERIC:
                want = model.as_double(obj[name])
                have = getattr(row, name)
                assert (want is None and have is None) or (math.isnan(want) and math.isnan(have)) or want == have, (v, name)


def update_message(rng):
    obj = {}
    for name in model.UPDATE_FIELDS:
        for spelling in (name.upper(), name):
            if rng.random() < 0.45:
                if name.startswith("window"):
                    obj[spelling] = rng.choice([1704067200000, "1704067500000", None, 1.7e12, "soon", 1704067200000.5])
                else:
                    obj[spelling] = value(rng, rng.choice(KINDS[:4] * 6 + KINDS[4:]))
    return json.dumps(obj).encode()  # made-up content


def update_key(rng):
    city = rng.choice([b"A", "Ōtaki".encode(), b"", b"\xff\xfe", ("x" * 51).encode(), None])
    if city is None:
        return None
    return city + rng.choice([(1704067200000).to_bytes(8, "big"), b"", b"\x00" * 3])


def test_random_updates_match_model(spark):
    rng = random.Random(20240415)
    items = [(update_key(rng), update_message(rng)) for _ in range(600)]
    rows = [("weather-aggregated", 0, i, None, 0, k, v) for i, (k, v) in enumerate(items)]
    got = {r.msg_offset: r for r in records.decode_updates(spark.createDataFrame(rows, ENVELOPE)).collect()}
    for i, (k, v) in enumerate(items):
        reason, fields = model.update_reason(k, v)
        row = got[i]
        assert row.reason == reason, (k, v, row.reason)
        if fields:
            assert row.city == fields["city"]
            assert row.window_start_ms == fields["window_start"] and row.window_end_ms == fields["window_end"]
            assert row.reading_count == fields["reading_count"], (v,)
            for name in ("avg_temperature", "avg_humidity", "avg_wind_speed"):
                a, b = getattr(row, name), fields[name]
                assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b, (v, name)
