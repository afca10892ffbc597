"""Continuous jobs run over the landed topic table, with their results read back.

Each function streams ``topic_records`` (or ``payloads``) from the table
folder, runs the job to the end of what has landed with its own checkpoint
under the session's shared checkpoint folder, and returns the job's output
as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import session
from gustline.operators import fetches, live, messages, windows
from gustline.schemas import AGGREGATED_TOPIC, RAW_TOPIC
from gustline.sources import tables, topics
from gustline.streaming import buffers, jobs, sinks


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed envelopes of both topics as a stream."""
    return topics.read_envelope_stream(spark, tables.stream_path(root, "topic_records"))


def _consume(spark: SparkSession, root: str, job: str, topics_=(RAW_TOPIC, AGGREGATED_TOPIC)) -> str:
    folder = session.job_folder(spark, job)
    query = jobs.consume_to_tables(topic_stream(spark, root), f"{folder}/tables", f"{folder}/checkpoint", topics_)
    sinks.run_to_end(query)
    return f"{folder}/tables"


def store_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Consumer of the raw topic: valid readings appended to the stored table."""
    out = _consume(spark, root, "store_raw_readings", (RAW_TOPIC,))
    return sinks.read_batches(spark, f"{out}/readings", jobs.STORED_READINGS).drop(sinks.BATCH_COLUMN)


def store_window_updates(spark: SparkSession, root: str) -> DataFrame:
    """Consumer of the aggregated topic: every valid update appended."""
    out = _consume(spark, root, "store_window_updates", (AGGREGATED_TOPIC,))
    return sinks.read_batches(spark, f"{out}/window_updates", jobs.STORED_UPDATES).drop(sinks.BATCH_COLUMN)


def consume_topics_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """The whole consumer over both topics; reports records per (topic,
    reason), reason null for stored records."""
    out = _consume(spark, root, "consume_topics_to_tables")
    stored_raw = sinks.read_batches(spark, f"{out}/readings", jobs.STORED_READINGS).select(
        F.lit(RAW_TOPIC).alias("topic"), F.lit(None).cast("string").alias("reason")
    )
    stored_upd = sinks.read_batches(spark, f"{out}/window_updates", jobs.STORED_UPDATES).select(
        F.lit(AGGREGATED_TOPIC).alias("topic"), F.lit(None).cast("string").alias("reason")
    )
    rejected = sinks.read_batches(spark, f"{out}/quarantine", jobs.QUARANTINE).select("topic", "reason")
    everything = stored_raw.unionByName(stored_upd).unionByName(rejected)
    return everything.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def _windows(spark: SparkSession, root: str, job: str, watermark: str | None = None):
    folder = session.job_folder(spark, job)
    updates = jobs.window_update_stream(topic_stream(spark, root), watermark=watermark)
    query = sinks.run_to_end(jobs.publish_window_updates(updates, f"{folder}/published", f"{folder}/checkpoint"))
    return sinks.read_batches(spark, f"{folder}/published", jobs.PUBLISHED), query


def stream_window_averages(spark: SparkSession, root: str) -> DataFrame:
    """Continuous 5-minute averages published as a changelog; returns the
    published updates compacted to the last one per (city, window)."""
    published, _ = _windows(spark, root, "stream_window_averages")
    return sinks.latest_per_key(published, ["city", "window_start"]).select(*windows.UPDATE_COLUMNS)


def stream_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Each city's last reading, held across triggers, with its comfort status."""
    folder = session.job_folder(spark, "stream_current_status")
    sinks.run_to_end(jobs.save_current_conditions(topic_stream(spark, root), f"{folder}/current", f"{folder}/checkpoint"))
    return live.comfort_status(buffers.current(spark, f"{folder}/current"))


def stream_recent_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each city's buffer of its 500 most recent readings, kept across
    triggers."""
    folder = session.job_folder(spark, "stream_recent_readings")
    sinks.run_to_end(jobs.save_recent_readings(topic_stream(spark, root), f"{folder}/buffers", f"{folder}/checkpoint"))
    return buffers.current(spark, f"{folder}/buffers").select(
        "city", "topic_partition", "msg_offset", "temperature_c", "humidity_pct", "wind_speed_kmh", "observed_at"
    )


def stream_recent_window_updates(spark: SparkSession, root: str) -> DataFrame:
    """Each city's buffer of its 100 most recent window updates."""
    folder = session.job_folder(spark, "stream_recent_window_updates")
    sinks.run_to_end(jobs.save_recent_updates(topic_stream(spark, root), f"{folder}/buffers", f"{folder}/checkpoint"))
    return buffers.current(spark, f"{folder}/buffers").select(
        "city",
        "topic_partition",
        "msg_offset",
        "window_start",
        "avg_temperature",
        "avg_humidity",
        "avg_wind_speed",
        "reading_count",
    )


def stream_live_view_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-city counts of buffered readings, buffered updates and distinct
    windows, maintained from both buffers kept across triggers."""
    folder = session.job_folder(spark, "stream_live_view_stats")
    sinks.run_to_end(jobs.save_live_buffers(topic_stream(spark, root), f"{folder}/buffers", f"{folder}/checkpoint"))
    return buffer_counts(buffers.current(spark, f"{folder}/buffers"))


def buffer_counts(buffer: DataFrame) -> DataFrame:
    return buffer.groupBy("city").agg(
        F.count(F.when(F.col("kind") == "r", 1)).alias("raw_readings"),
        F.count(F.when(F.col("kind") == "u", 1)).alias("aggregated_windows"),
        F.count_distinct(F.when(F.col("kind") == "u", F.col("window_start"))).alias("distinct_windows"),
    )


def stream_alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Readings raising a temperature or humidity alert, appended to an
    alert folder exactly once."""
    folder = session.job_folder(spark, "stream_alert_feed")
    feed = jobs.alert_feed_stream(topic_stream(spark, root))
    sinks.run_to_end(jobs.append_files(feed, f"{folder}/alerts", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/alerts")


def stream_payloads_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Newly landed service answers turned into raw-topic messages."""
    folder = session.job_folder(spark, "stream_payloads_to_topic")
    schema = tables.payloads(spark, root).schema
    landed = spark.readStream.schema(schema).parquet(tables.stream_path(root, "payloads"))
    flat = fetches.flatten_payloads(landed, tables.locations(spark, root))
    sinks.run_to_end(jobs.append_files(messages.raw_messages(flat), f"{folder}/messages", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/messages").select("fetch_id", "topic", "msg_key", "msg_value")



def mirror_topics(spark: SparkSession, root: str) -> DataFrame:
    """Both topics copied, from the columns that a broker delivers to those that
    it accepts; ``offset`` is the message's place in the source."""
    folder = session.job_folder(spark, "mirror_topics")
    delivered = topic_stream(spark, root).selectExpr(
        "msg_key AS key", "msg_value AS value", "topic", "topic_partition AS partition", "msg_offset AS offset",
        "msg_ts AS timestamp", "msg_ts_type AS timestampType",
    )
    sinks.run_to_end(jobs.mirror(delivered, f"{folder}/mirror", f"{folder}/checkpoint"))
    copied = topics.read_envelope_folder(spark, f"{folder}/mirror")
    named = copied.withColumnsRenamed({"topic_partition": "partition", "msg_offset": "offset"})
    return topics.to_kafka(named, "partition", "offset")
