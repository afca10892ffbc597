"""A row-by-row model of the message rules in plain Python, for checking the
Spark jobs against an independent implementation on small tables."""

import datetime as dt
import json
import math
import re

READING_FIELDS = ("city", "latitude", "longitude", "temperature_c", "humidity_pct", "wind_speed_kmh",
                  "precipitation_mm", "pressure_hpa", "cloud_cover_pct", "observed_at")
NUMERIC = READING_FIELDS[1:9]
UPDATE_FIELDS = ("window_start", "window_end", "avg_temperature", "avg_humidity", "avg_wind_speed", "reading_count")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
WALL = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$")


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def numeric_ok(v, present=True):
    return (not present) or v is None or is_number(v) or (isinstance(v, str) and bool(DECIMAL.match(v)))


def as_double(v):
    if is_number(v):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    return None


def wallclock(text):
    if not isinstance(text, str) or not WALL.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def decode(value):
    """(reason or None, object or None) for the envelope-level checks."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def raw_reason(value):
    reason, obj = decode(value)
    if reason:
        return reason, None
    if any(k not in obj for k in READING_FIELDS):
        return "missing_key", obj
    city = obj["city"]
    if not isinstance(city, str) or not 1 <= len(city) <= 50:
        return "bad_city", obj
    if wallclock(obj["observed_at"]) is None:
        return "bad_observed_at", obj
    if not all(numeric_ok(obj[k]) for k in NUMERIC):
        return "bad_number", obj
    return None, obj


def pick(obj, name):
    if name.upper() in obj:
        return True, obj[name.upper()]
    if name in obj:
        return True, obj[name]
    return False, None


def as_long(v):
    d = as_double(v)
    if d is None or math.isnan(d) or math.isinf(d) or d != math.floor(d):
        return None
    return int(d)


def update_reason(key, value):
    """(reason, fields) of an aggregated-topic record."""
    reason, obj = decode(value)
    if reason:
        return reason, None
    key = bytes(key) if key is not None else None
    if key is None or len(key) <= 8:
        city = "unknown"
    else:
        try:
            city = key[:-8].decode("utf-8")
        except UnicodeDecodeError:
            return "bad_key", None
    fields = {n: pick(obj, n)[1] for n in UPDATE_FIELDS}
    start, end = as_long(fields["window_start"]), as_long(fields["window_end"])
    if start is None or end is None:
        return "missing_bound", None
    if len(city) > 50:
        return "bad_city", None
    if not all(numeric_ok(fields[n]) for n in UPDATE_FIELDS[2:]):
        return "bad_number", None
    out = {
        "city": city,
        "window_start": start,
        "window_end": end,
        "avg_temperature": as_double(fields["avg_temperature"]),
        "avg_humidity": as_double(fields["avg_humidity"]),
        "avg_wind_speed": as_double(fields["avg_wind_speed"]),
        "reading_count": as_long(fields["reading_count"]),
    }
    return None, out


def distinct_envelopes(records):
    """One envelope per position."""
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["topic_partition"], r["msg_offset"]), r)
    return list(seen.values())
