"""Batch queries over the landed message envelopes of both topics.

Each position counts once: repeated deliveries are identical, and where a
query's result could change with them, rows are reduced to one per position
after projecting to the few columns the query needs, so the shuffle carries
small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import session
from gustline.functions import clocks, jsonvals
from gustline.operators import live, messages, records, windows
from gustline.schemas import AGGREGATED_TOPIC, NUMERIC_FIELDS, RAW_TOPIC
from gustline.sources import tables, topics

#: Start positions used by ``subscribe_topics``: the raw topic from offset 100
#: of every partition, the aggregated topic from its first offset.
SUBSCRIBE_STARTS = {RAW_TOPIC: 100, AGGREGATED_TOPIC: "earliest"}


def _topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.topic_records(spark, root).where(F.col("topic") == name)


def valid_readings(spark: SparkSession, root: str, keep_values: bool = False) -> DataFrame:
    """Raw-topic records storage accepts, with their decoded fields; repeated
    deliveries are not removed."""
    return records.decode_readings(_topic(spark, root, RAW_TOPIC), keep_values).where("valid")


def valid_updates(spark: SparkSession, root: str) -> DataFrame:
    """Aggregated-topic records storage accepts, decoded; repeated
    deliveries are not removed."""
    return records.decode_updates(_topic(spark, root, AGGREGATED_TOPIC)).where("valid")


def one_per_position(df: DataFrame) -> DataFrame:
    """One row per position.  The columns are functions of the envelope, so
    repeated deliveries give equal rows and a plain ``distinct`` keeps one;
    it plans as a hash aggregate, partial inside each task."""
    return df.distinct()


def validate_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Whether storage accepts each raw-topic record, and the first reason it
    fails."""
    decoded = records.decode_readings(_topic(spark, root, RAW_TOPIC))
    return one_per_position(decoded.select("topic_partition", "msg_offset", "valid", "reason"))


def validate_window_updates(spark: SparkSession, root: str) -> DataFrame:
    """Each aggregated-topic record decoded and checked."""
    decoded = records.decode_updates(_topic(spark, root, AGGREGATED_TOPIC))
    return one_per_position(
        decoded.select(
            "topic_partition",
            "msg_offset",
            "valid",
            "reason",
            "city",
            "window_start",
            "window_end",
            "avg_temperature",
            "avg_humidity",
            "avg_wind_speed",
            "reading_count",
        )
    )


def rejects(env: DataFrame) -> DataFrame:
    """Records of both topics that storage rejects, with the reason and the
    envelope's bytes unchanged; one per position."""
    cols = ["topic", "topic_partition", "msg_offset", "reason", "msg_key", "msg_value"]
    raw = records.decode_readings(env.where(F.col("topic") == RAW_TOPIC)).where(~F.col("valid")).select(*cols)
    agg = records.decode_updates(env.where(F.col("topic") == AGGREGATED_TOPIC)).where(~F.col("valid")).select(*cols)
    return raw.unionByName(agg).distinct()


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected record of both topics written to a quarantine table with
    its reason, read back."""
    out = session.job_folder(spark, "quarantine")
    rejects(tables.topic_records(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def typed_reading_stream(spark: SparkSession, root: str) -> DataFrame:
    """The raw topic typed as readings keyed by the message key, one per
    position."""
    typed = records.typed_readings(_topic(spark, root, RAW_TOPIC))
    return one_per_position(typed).select(
        "topic_partition", "msg_offset", "record_ts", "city", *NUMERIC_FIELDS, "observed_at"
    )


def window_averages(spark: SparkSession, root: str) -> DataFrame:
    """Batch 5-minute tumbling averages per city on record time."""
    typed = records.typed_readings(_topic(spark, root, RAW_TOPIC))
    return windows.window_averages(typed).select(*windows.UPDATE_COLUMNS)


def window_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The continuous aggregate replayed over history, one update per record."""
    typed = records.typed_readings(_topic(spark, root, RAW_TOPIC))
    return windows.window_changelog(typed)


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Each city's last valid reading to arrive."""
    return live.current_conditions(valid_readings(spark, root))


def comfort_status(spark: SparkSession, root: str) -> DataFrame:
    """Comfort band and humidity alert of each city's current conditions."""
    return live.comfort_status(live.current_conditions(valid_readings(spark, root)))


def recent_readings_frame(spark: SparkSession, root: str) -> DataFrame:
    buffered = live.recent_by_arrival(valid_readings(spark, root), live.READING_BUFFER)
    return buffered.select(
        "city", "topic_partition", "msg_offset", "temperature_c", "humidity_pct", "wind_speed_kmh", "observed_at"
    )


def recent_readings(spark: SparkSession, root: str) -> DataFrame:
    """The last 500 valid readings of each city by arrival."""
    return recent_readings_frame(spark, root)


def recent_window_updates(spark: SparkSession, root: str) -> DataFrame:
    """The last 100 valid window updates of each city by arrival."""
    buffered = live.recent_by_arrival(valid_updates(spark, root), live.UPDATE_BUFFER)
    return buffered.select(
        "city",
        "topic_partition",
        "msg_offset",
        "window_start",
        "avg_temperature",
        "avg_humidity",
        "avg_wind_speed",
        "reading_count",
    )


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    """Each city's buffered temperature, humidity and wind in long form."""
    return live.trend_series(recent_readings_frame(spark, root))


def live_view_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per city: buffered readings, buffered updates, distinct windows."""
    return live.live_view_stats(recent_readings_frame(spark, root), recent_window_updates(spark, root))


def reading_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """One summary line per stored raw reading."""
    lines = messages.reading_log_lines(valid_readings(spark, root, keep_values=True))
    return one_per_position(lines)


def window_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """One summary line per stored window update with rounded averages."""
    return one_per_position(messages.window_log_lines(valid_updates(spark, root)))


def observed_at_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct observation text of the raw topic, as a UTC instant."""
    objects = records.value_objects(_topic(spark, root, RAW_TOPIC))
    distinct = objects.select("observed_at").where(F.col("observed_at").isNotNull()).distinct()
    return distinct.select("observed_at", clocks.local_to_utc(F.col("observed_at")).alias("observed_utc"))


def subscribe_topics(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of both topics from the given start positions."""
    subscribed = topics.subscribe(tables.topic_records(spark, root), SUBSCRIBE_STARTS)
    return subscribed.select("topic", "topic_partition", "msg_offset", "msg_ts", "msg_key", "msg_value")


def reconcile_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stored final window updates against windows recomputed from the raw
    topic: which windows match, differ or are missing on one side."""
    stored_final = windows.final_per_window(tables.window_rows(spark, root))
    recomputed = windows.window_averages(records.typed_readings(_topic(spark, root, RAW_TOPIC)))
    return windows.reconcile(stored_final, recomputed)


def final_windows_report(spark: SparkSession, root: str) -> DataFrame:
    """Each city's last 100 window updates compacted to one row per window,
    newest first, under the live view's display names."""
    buffered = live.recent_by_arrival(valid_updates(spark, root), live.UPDATE_BUFFER)
    return live.final_windows_report(buffered)
