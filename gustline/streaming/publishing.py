"""Topics kept as folders of envelopes, written the way a broker writes them.

Each message gets the partition of its key and that partition's next offset, in
the order of record times. Readers of the folder see the same columns as readers
of a broker, positions included.

A trigger first lands what it received, then writes its messages, then the next
free offsets. Each step is skipped if an earlier attempt of the same trigger
finished it. So a trigger that is repeated after a stop, at whatever point,
publishes the same messages at the same positions, even if its source would
answer differently now, as a polled service does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline import session
from gustline.sources.topics import ENVELOPE_COLUMNS
from gustline.sources.versions import VersionedTable, finished
from gustline.streaming.sinks import BATCH_COLUMN

PARTITIONS = 16
PLACE = ["topic", "topic_partition"]


def positioned(messages: DataFrame, free: DataFrame | None, partitions: int = PARTITIONS) -> DataFrame:
    """Envelopes of ``messages`` (topic, msg_ts, msg_key, msg_value and
    message_id, which settles the order of equal times).

    ``free`` holds the next offset of each partition used so far. Rows are
    numbered within a minute of their partition, after those of earlier minutes,
    so that one task never orders a whole partition.
    """
    dealt = messages.withColumns({
        "topic_partition": F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int"),
        "_minute": F.floor(F.unix_seconds("msg_ts") / 60),
    })
    earlier = Window.partitionBy(*PLACE).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    start = dealt.groupBy(*PLACE, "_minute").agg(F.count("*").alias("_n")).withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if free is not None:
        start = start.join(free, PLACE, "left").withColumn("_start", F.col("_start") + F.coalesce("next_offset", F.lit(0)))
    within = Window.partitionBy(*PLACE, "_minute").orderBy("msg_ts", "message_id")
    return (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(start.select(*PLACE, "_minute", "_start"), [*PLACE, "_minute"])
        .withColumns({"msg_offset": F.col("_start") + F.col("_row"), "msg_ts_type": F.lit(0), "msg_value": F.col("msg_value").cast("binary")})
        .select(*ENVELOPE_COLUMNS)
    )


def publish(
    stream: DataFrame, folder: str, checkpoint: str, encode: Callable[[DataFrame], DataFrame],
    partitions: int = PARTITIONS, mode: str = "append", every: str | None = None,
) -> StreamingQuery:
    """Publish a stream to the topics under ``folder``. ``encode`` turns the
    rows of a trigger into messages, as ``positioned`` takes them."""
    free = VersionedTable(stream.sparkSession, f"{folder}/free_offsets")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        received, out = f"{folder}/received/{BATCH_COLUMN}={batch_id}", f"{messages_folder(folder)}/{BATCH_COLUMN}={batch_id}"
        if not finished(spark, received):
            batch.write.mode("overwrite").parquet(received)
        known = free.read(batch_id - 1) if batch_id else None
        if not finished(spark, out):
            messages = encode(spark.read.parquet(received))
            positioned(messages, known, partitions).write.mode("overwrite").parquet(out)
        ends = spark.read.parquet(out).groupBy(*PLACE).agg((F.max("msg_offset") + 1).alias("next_offset"))
        if known is not None:
            ends = ends.unionByName(known).groupBy(*PLACE).agg(F.max("next_offset").alias("next_offset"))
        free.write(ends.coalesce(1), batch_id)  # a row per partition

    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return session.start(stream.sparkSession, writer, every)


def messages_folder(folder: str) -> str:
    """Where the envelopes under ``folder`` lie, for readers of the topics."""
    return f"{folder}/messages"


def received(spark: SparkSession, folder: str) -> DataFrame:
    """What the triggers received, before it became messages."""
    return spark.read.parquet(f"{folder}/received").drop(BATCH_COLUMN)
