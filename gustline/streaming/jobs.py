"""Continuous jobs over the topic streams.

Every job reads envelopes as a stream, keeps its progress (and any state) in
its own checkpoint folder, and writes through a sink that makes replays
harmless, so a job stopped at any point resumes from its own position without
losing or repeating records.  A job processes what has landed and stops, to be
run again later, or with ``every`` (``"1 minute"``) runs on until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gustline.operators import live, messages, records, storage, windows
from gustline import schemas, session
from gustline.schemas import AGGREGATED_TOPIC, MEASURES, RAW_TOPIC, RECORD_ORDER, UPDATE_AVERAGES
from gustline.sources import lake
from gustline.sources import topics as topics_
from gustline.streaming import buffers, positions, sinks


def _start(stream: DataFrame, checkpoint: str, batch_fn=None, mode: str = "append", every: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    return session.start(stream.sparkSession, writer, every)


def _topic(envelopes: DataFrame, topic: str) -> DataFrame:
    return topics_.envelopes(envelopes).where(F.col("topic") == topic)


# Storage -------------------------------------------------------------------


def consume_to_tables(envelopes: DataFrame, tables_root: str, checkpoint: str, topics=(RAW_TOPIC, AGGREGATED_TOPIC), every: str | None = None) -> StreamingQuery:
    """The consumer: route each first delivery by topic, validate it, append
    valid readings to ``readings``, valid updates to ``window_updates`` and
    rejects to ``quarantine`` under ``tables_root``."""
    stream = positions.first_deliveries(topics_.envelopes(envelopes).where(F.col("topic").isin(list(topics))))

    def write(batch: DataFrame, batch_id: int) -> None:
        # First deliveries are found once, not again for each topic. Each record is
        # decoded once; the decoded batch feeds both its table and the quarantine.
        batch = batch.persist()
        raw = records.decode_readings(_topic(batch, RAW_TOPIC)).persist()
        upd = records.decode_updates(_topic(batch, AGGREGATED_TOPIC)).persist()
        if RAW_TOPIC in topics:
            sinks.write_batch(storage.stored_readings(raw), f"{tables_root}/readings", batch_id)
        if AGGREGATED_TOPIC in topics:
            sinks.write_batch(storage.stored_updates(upd), f"{tables_root}/window_updates", batch_id)
        rejects = storage.rejected(raw).unionByName(storage.rejected(upd))
        sinks.write_batch(rejects, f"{tables_root}/quarantine", batch_id)
        for kept in (raw, upd, batch):
            kept.unpersist()

    return _start(stream, checkpoint, write, every=every)


STORED_READINGS = schemas.STORED_READING
STORED_UPDATES = schemas.STORED_UPDATE
QUARANTINE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)


# Lake ----------------------------------------------------------------------


def archive_raw(envelopes: DataFrame, lake_root: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Archive the raw topic's JSON objects to the hourly lake."""
    first = positions.first_deliveries(_topic(envelopes, RAW_TOPIC))
    return lake.archive(lake.raw_lines(first), lake_root, "topics/weather-raw", checkpoint, every=every)


def archive_updates(envelopes: DataFrame, lake_root: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Archive every valid window update to the hourly lake."""
    first = positions.first_deliveries(_topic(envelopes, AGGREGATED_TOPIC))
    return lake.archive(lake.update_lines(records.decode_updates(first)), lake_root, "topics/weather-aggregated", checkpoint, every=every)


# Window averages -----------------------------------------------------------

PUBLISHED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("city", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
    + [T.StructField(n, T.DoubleType()) for n in UPDATE_AVERAGES]
    + [T.StructField("reading_count", T.LongType())]
)


def window_update_stream(envelopes: DataFrame, size: str = windows.WINDOW_SIZE, watermark: str | None = None) -> DataFrame:
    """Tumbling-window averages per city on record time, as an update-mode
    stream: each trigger emits every window that changed.  State holds
    sums and counts, so the last update of a window equals the batch result but
    for the rounding of floating-point sums."""
    raw = _topic(envelopes, RAW_TOPIC)
    if watermark:
        # With a lateness allowance, a copy or record later than the allowance
        # is dropped anyway, so de-duplication needs only the positions seen
        # within it: Spark's own operator, with state bounded by the allowance.
        first = raw.withWatermark("msg_ts", watermark).dropDuplicatesWithinWatermark(list(schemas.POSITION))
        typed = records.typed_readings(first)
    else:
        # All tasks decode; then a block of offsets meets in one, without its messages.
        measures = [src for _, src in windows.AVERAGED]
        typed = positions.first_deliveries(records.typed_readings(raw).select(*schemas.POSITION, "record_ts", "city", *measures))
    w = F.window("record_ts", size)
    means = [F.avg(src).alias(avg) for avg, src in windows.AVERAGED]
    agg = typed.groupBy("city", w.alias("w")).agg(*means, F.count(F.lit(1)).alias("reading_count"))
    return agg.select(
        "city",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[avg for avg, _ in windows.AVERAGED],
        "reading_count",
    )


def publish_window_updates(updates: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Publish each trigger's changed windows as aggregated-topic messages
    to an envelope folder (one sub-folder per trigger)."""

    key, value = messages.update_key_value()

    def write(batch: DataFrame, batch_id: int) -> None:
        published = batch.select(
            F.lit(AGGREGATED_TOPIC).alias("topic"),
            key,
            value.cast("binary").alias("msg_value"),
            "city",
            "window_start",
            "window_end",
            *UPDATE_AVERAGES,
            "reading_count",
        )
        sinks.write_batch(published, out, batch_id)

    return _start(updates, checkpoint, write, mode="update", every=every)


# Live view -----------------------------------------------------------------

def save_current_conditions(envelopes: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the last reading of each city, in record order, as a table of one
    row per city. A late-landing older record changes nothing."""
    columns = ["city", "kind", *RECORD_ORDER, *MEASURES, "observed_at"]
    readings = records.decode_readings(_topic(envelopes, RAW_TOPIC)).where("valid").withColumn("kind", F.lit("r"))
    return buffers.save_buffers(readings.select(*columns), "city", {"r": 1}, folder, checkpoint, every=every)


READING_BUFFER_COLUMNS = ["city", "kind", "msg_ts", "topic_partition", "msg_offset",
                          "temperature_c", "humidity_pct", "wind_speed_kmh", "observed_at"]
UPDATE_BUFFER_COLUMNS = ["city", "kind", "msg_ts", "topic_partition", "msg_offset", "window_start",
                         "avg_temperature", "avg_humidity", "avg_wind_speed", "reading_count"]


def recent_readings_rows(envelopes: DataFrame) -> DataFrame:
    """Valid readings in the shape the reading buffer keeps."""
    decoded = records.decode_readings(_topic(envelopes, RAW_TOPIC)).where("valid")
    return decoded.select("*", F.lit("r").alias("kind")).select(*READING_BUFFER_COLUMNS)


def recent_updates_rows(envelopes: DataFrame) -> DataFrame:
    """Valid window updates in the shape the update buffer keeps."""
    decoded = records.decode_updates(_topic(envelopes, AGGREGATED_TOPIC)).where("valid")
    return decoded.select("*", F.lit("u").alias("kind")).select(*UPDATE_BUFFER_COLUMNS)


def save_recent_readings(envelopes: DataFrame, folder: str, checkpoint: str, n: int = live.READING_BUFFER, every: str | None = None) -> StreamingQuery:
    """Keep each city's buffer of its ``n`` most recent valid readings."""
    return buffers.save_buffers(recent_readings_rows(envelopes), "city", {"r": n}, folder, checkpoint, every=every)


def save_recent_updates(envelopes: DataFrame, folder: str, checkpoint: str, n: int = live.UPDATE_BUFFER, every: str | None = None) -> StreamingQuery:
    """Keep each city's buffer of its ``n`` most recent valid window updates."""
    return buffers.save_buffers(recent_updates_rows(envelopes), "city", {"u": n}, folder, checkpoint, every=every)


def save_live_buffers(envelopes: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep both buffers of each city in one table: readings and updates."""
    cols = ["city", "kind", "msg_ts", "topic_partition", "msg_offset", "window_start"]
    raw = recent_readings_rows(envelopes).withColumn("window_start", F.lit(None).cast("timestamp")).select(*cols)
    both = raw.unionByName(recent_updates_rows(envelopes).select(*cols))
    limits = {"r": live.READING_BUFFER, "u": live.UPDATE_BUFFER}
    return buffers.save_buffers(both, "city", limits, folder, checkpoint, every=every)


def alert_feed_stream(envelopes: DataFrame) -> DataFrame:
    """Valid readings that raise a temperature warning or error or a humidity
    alert, each position once."""
    first = positions.first_deliveries(_topic(envelopes, RAW_TOPIC))
    return live.alert_feed(records.decode_readings(first).where("valid"))


def append_files(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files through the file sink, whose commit
    log writes every row exactly once across restarts."""
    writer = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return session.start(stream.sparkSession, writer, every)


def mirror(envelopes: DataFrame, folder: str, checkpoint: str, broker: dict[str, str] | None = None, every: str | None = None) -> StreamingQuery:
    """Copy topics, each position once, byte for byte, to an envelope folder, or
    with the options ``broker`` of Spark's Kafka sink to another broker.

    A partition's messages go out in the order of their offsets. A broker takes
    them from one task per partition; files of a folder each hold a range.
    """
    first = positions.first_deliveries(topics_.envelopes(envelopes))

    def write(batch: DataFrame, batch_id: int) -> None:
        place = [F.col("topic"), F.col("topic_partition")]
        block = [] if broker else [F.shiftright("msg_offset", positions.BLOCK_BITS)]
        ordered = batch.repartition(*place, *block).sortWithinPartitions(*place, "msg_offset")
        if broker:
            partitioned = ordered.withColumnRenamed("topic_partition", "partition")
            topics_.to_kafka(partitioned, "partition").write.format("kafka").options(**broker).save()
        else:
            sinks.write_batch(ordered, folder, batch_id)

    return _start(first, checkpoint, write, every=every)
