"""Declared schemas, field lists and constants of the message formats.

Every schema is declared once here; readers never infer one.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TOPIC = "weather-raw"
AGGREGATED_TOPIC = "weather-aggregated"

#: The six measures a weather-service answer carries, as reading columns.
MEASURES = (
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "pressure_hpa",
    "cloud_cover_pct",
)

#: The eight numeric fields of a raw-topic reading.
NUMERIC_FIELDS = ("latitude", "longitude") + MEASURES

#: All ten keys a raw-topic reading must carry, in the published order.
READING_FIELDS = ("city",) + NUMERIC_FIELDS + ("observed_at",)

#: Fields of an aggregated-topic update, lower-case column names; the topic
#: sends them upper-case.
UPDATE_FIELDS = (
    "window_start",
    "window_end",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_speed",
    "reading_count",
)
UPDATE_AVERAGES = ("avg_temperature", "avg_humidity", "avg_wind_speed")

#: Current-conditions variables of the weather service, with the reading
#: column each one becomes.
SERVICE_VARIABLES = (
    ("temperature_2m", "temperature_c"),
    ("relative_humidity_2m", "humidity_pct"),
    ("wind_speed_10m", "wind_speed_kmh"),
    ("precipitation", "precipitation_mm"),
    ("pressure_msl", "pressure_hpa"),
    ("cloud_cover", "cloud_cover_pct"),
)

#: Longest city name storage accepts, in code points.
MAX_CITY_LENGTH = 50

#: Message envelope as landed from the topics (one row per delivery).
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_ts_type", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

#: A position identifies one message; repeated deliveries share it.
POSITION = ("topic", "topic_partition", "msg_offset")

#: Record order of messages: creation time, then position.
RECORD_ORDER = ("msg_ts", "topic_partition", "msg_offset")

STORED_READING = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("city", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in NUMERIC_FIELDS]
    + [
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STORED_UPDATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in UPDATE_AVERAGES]
    + [
        T.StructField("reading_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

#: Hour partition columns of the lake, always text with leading zeros.
LAKE_PARTITIONS = ("year", "month", "day", "hour")

#: A lake folder read as lines, partition columns declared as text so that
#: ``04`` never becomes the integer 4.
LAKE_LINES = T.StructType(
    [T.StructField("value", T.StringType())]
    + [T.StructField(p, T.StringType()) for p in LAKE_PARTITIONS]
)

LAKE_RAW_FOLDER = "topics/weather-raw"
LAKE_AGGREGATED_FOLDER = "topics/weather-aggregated"
