"""Building topic messages and their log lines.

Raw-topic messages are keyed by the city's UTF-8 bytes and carry a JSON object
of all ten reading fields, nulls written as ``null``.  Aggregated-topic
messages are keyed by city bytes plus the 8-byte window start and carry the
upper-case update fields without the city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions import clocks, keys, numbers
from gustline.schemas import AGGREGATED_TOPIC, NUMERIC_FIELDS, RAW_TOPIC, READING_FIELDS, UPDATE_AVERAGES

_KEEP_NULLS = {"ignoreNullFields": "false"}


def raw_messages(readings: DataFrame, keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """Readings (city, eight numbers, observation text) as raw-topic
    messages: ``topic``, ``msg_key`` (binary) and ``msg_value`` (JSON text),
    with the columns ``keep`` in front."""
    value = F.to_json(F.struct(*[F.col(f) for f in READING_FIELDS]), _KEEP_NULLS)
    return readings.select(
        *keep,
        F.lit(RAW_TOPIC).alias("topic"),
        keys.city_key(F.col("city")).alias("msg_key"),
        bare_numbers(value).alias("msg_value"),
    )


def bare_numbers(value: Column) -> Column:
    """JSON text of a message with numbers that are NaN or infinite as bare
    words, like all numbers; ``to_json`` quotes them. Quotes inside a text field
    are escaped, so its content never matches."""
    numbers_ = "|".join(("(?:avg|AVG)_[A-Za-z_]+", *NUMERIC_FIELDS))
    return F.regexp_replace(value, f'"({numbers_})":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def update_key_value() -> list[Column]:
    """``msg_key`` (windowed key) and ``msg_value`` (upper-case JSON text) of
    a window update with columns city, window_start, window_end (timestamps),
    the three averages and reading_count."""
    start_ms = clocks.epoch_ms(F.col("window_start"))
    value = F.to_json(
        F.struct(
            start_ms.alias("WINDOW_START"),
            clocks.epoch_ms(F.col("window_end")).alias("WINDOW_END"),
            *[F.col(a).alias(a.upper()) for a in UPDATE_AVERAGES],
            F.col("reading_count").cast("bigint").alias("READING_COUNT"),
        ),
        _KEEP_NULLS,
    )
    return [keys.window_key(F.col("city"), start_ms).alias("msg_key"), bare_numbers(value).alias("msg_value")]


def update_messages(updates: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Window updates (city, bounds as timestamps, averages, count) as
    aggregated-topic messages: windowed key and upper-case JSON fields, with the
    columns ``keep`` in front."""
    return updates.select(*keep, F.lit(AGGREGATED_TOPIC).alias("topic"), *update_key_value())


def reading_log_lines(decoded: DataFrame) -> DataFrame:
    """One summary line per decoded reading (``decode_readings`` with
    ``keep_values``), measures printed as the decoded JSON values print."""
    t, h, w = F.col("text_temperature_c"), F.col("text_humidity_pct"), F.col("text_wind_speed_kmh")
    line = F.concat(
        F.lit("[raw] "), F.col("city"), F.lit(": "), t, F.lit("°C, "), h, F.lit("% humidity, "), w, F.lit(" km/h wind")
    )
    return decoded.select("topic_partition", "msg_offset", line.alias("line"))


def window_log_lines(updates: DataFrame) -> DataFrame:
    """One summary line per update whose three averages are present:
    temperature and wind with one decimal, humidity with none."""
    complete = updates.where(
        F.col("avg_temperature").isNotNull() & F.col("avg_humidity").isNotNull() & F.col("avg_wind_speed").isNotNull()
    )
    line = F.concat(
        F.lit("[agg] "),
        F.col("city"),
        F.lit(": avg "),
        numbers.fixed_text(F.col("avg_temperature"), 1),
        F.lit("°C, avg "),
        numbers.fixed_text(F.col("avg_humidity"), 0),
        F.lit("% humidity, avg "),
        numbers.fixed_text(F.col("avg_wind_speed"), 1),
        F.lit(" km/h wind"),
    )
    return complete.select("topic_partition", "msg_offset", line.alias("line"))
