"""The producer: ask for every site's conditions on each tick and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.operators import fetches, messages
from gustline.streaming import publishing


def with_fetch_id(attempts: DataFrame) -> DataFrame:
    """A stable id per fetch attempt, from its site, tick and attempt number."""
    return attempts.withColumn("fetch_id", F.xxhash64("location_id", "tick_at", "attempt"))


def reading_messages(attempts: DataFrame, locations: DataFrame) -> DataFrame:
    """Every successful answer as a raw-topic message, dated when the answer
    came. Failed fetches and incomplete answers give none."""
    dated = with_fetch_id(attempts).withColumn("msg_ts", F.col("fetched_at"))
    readings = fetches.flatten_payloads(dated, locations, ("fetch_id", "msg_ts"))
    return messages.raw_messages(readings, ("fetch_id", "msg_ts")).withColumnRenamed("fetch_id", "message_id")


def publish_readings(attempts: DataFrame, locations: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Land a stream of fetch attempts under ``folder`` and publish its readings
    to the raw topic there, each once. ``every`` keeps the producer running, with
    a trigger that often."""
    return publishing.publish(attempts, folder, checkpoint, lambda landed: reading_messages(landed, locations), every=every)
