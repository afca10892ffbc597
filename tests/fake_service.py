"""A made-up weather service for the tests: answers by site latitude."""

import json

CALLS = []


def answer(latitude):
    # Invented answers: not real service output.
    body = {
        "latitude": latitude,
        "current": {
            "time": "2024-04-06T12:00",
            "temperature_2m": 12.5,
            "relative_humidity_2m": 81,
            "wind_speed_10m": 3.0,
            "precipitation": None,
            "pressure_msl": 1012.0,
            "cloud_cover": 40,
        },
    }
    return json.dumps(body)


def transport(url, params, timeout):
    lat = params["latitude"]
    if lat == -41.0:
        raise TimeoutError("read timed out")
    if lat == -42.0:
        return 404, '{"error": true}'
    if lat == -43.0:
        return 503, '{"error": true}'
    return 200, answer(lat)


def flaky(url, params, timeout):
    """503 twice, then an answer."""
    CALLS.append(params["latitude"])
    if len(CALLS) <= 2:
        return 503, '{"error": true}'
    return 200, answer(params["latitude"])
