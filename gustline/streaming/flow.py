"""The whole flow: from polls of the weather service to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators import messages
from gustline.sources import topics
from gustline.streaming import jobs, producer, publishing, sinks


def dated_update_messages(updates: DataFrame) -> DataFrame:
    """Window updates as messages dated by their window, so that they are archived
    in the hour that they describe, whenever they are made."""
    dated = updates.withColumns({"message_id": F.xxhash64("city", "window_start"), "msg_ts": F.col("window_start")})
    return messages.update_messages(dated, ("message_id", "msg_ts"))


def poll_to_storage(attempts: DataFrame, locations: DataFrame, folder: str) -> None:
    """Publish the readings of a stream of fetch attempts, average them in
    5-minute windows, publish every change of an average, and archive and store
    both topics. All of it lies under ``folder``: ``raw`` and ``aggregated`` (the
    topics), ``lake`` and ``tables``.

    Each part processes what the one before has finished, from its own saved
    position. After a stop at any point, run it again to go on.
    """
    spark = attempts.sparkSession
    checkpoint = lambda part: f"{folder}/checkpoints/{part}"
    stream = lambda topic: topics.read_envelope_stream(spark, publishing.messages_folder(f"{folder}/{topic}"))

    sinks.run_to_end(producer.publish_readings(attempts, locations, f"{folder}/raw", checkpoint("readings")))
    updates = jobs.window_update_stream(stream("raw"))
    sinks.run_to_end(publishing.publish(updates, f"{folder}/aggregated", checkpoint("windows"), dated_update_messages, mode="update"))
    sinks.run_to_end(jobs.archive_raw(stream("raw"), f"{folder}/lake", checkpoint("raw_archive")))
    sinks.run_to_end(jobs.archive_updates(stream("aggregated"), f"{folder}/lake", checkpoint("window_archive")))
    both = topics.envelopes(stream("raw")).unionByName(topics.envelopes(stream("aggregated")))
    sinks.run_to_end(jobs.consume_to_tables(both, f"{folder}/tables", checkpoint("tables")))
