"""Comparison helpers shared by the tests."""

import datetime as dt
import math


def norm(value):
    """A value in a form that compares across engines: floats rounded to 9
    significant digits (NaN kept as a marker), instants as naive UTC."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)
