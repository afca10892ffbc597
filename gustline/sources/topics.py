"""Topic message envelopes, in batch and as streams.

An envelope carries the columns a topic source delivers: topic, partition,
offset, creation time, key bytes and value bytes.  Landed envelopes may hold a
message more than once (a redelivery lands an identical copy); a position
``(topic, topic_partition, msg_offset)`` identifies the message.

Topics are read from envelope folders of Parquet files, the landing format of
a topic connector. Spark's Kafka source and sink name their columns otherwise;
``from_kafka`` and ``to_kafka`` map them, so that a live broker can replace the
folders without changing any operator.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.schemas import ENVELOPE

ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE.fields)


def envelopes(df: DataFrame) -> DataFrame:
    """The envelope columns alone, also from rows as a broker delivers them."""
    return df.select(*ENVELOPE_COLUMNS) if "msg_key" in df.columns else from_kafka(df)


def from_kafka(records: DataFrame) -> DataFrame:
    """Envelopes from the rows of Spark's Kafka source, batch or stream."""
    return records.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("timestampType").alias("msg_ts_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame, *more: str) -> DataFrame:
    """The columns that Spark's Kafka sink takes, and ``more``; the broker gives
    each message its partition (by key), offset and time."""
    return messages.select("topic", *more, F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))


def distinct_positions(df: DataFrame) -> DataFrame:
    """One envelope per position.  Copies are identical rows, so a plain
    ``distinct`` keeps one; Spark plans it as a hash aggregate, partial inside
    each input task, then one shuffle."""
    return envelopes(df).distinct()


def start_offset(topic: Column, partition: Column, starts: Mapping) -> Column:
    """The first offset to read for each row's (topic, partition).

    ``starts`` maps a topic to ``"earliest"``, to ``"latest"``-free offsets per
    partition (``{partition: offset}``), or to one offset for every partition
    of that topic.  Partitions absent from a map start at their first offset.
    The lookup is a literal map inside the expression, so it costs no join.
    """
    expr = None
    for name, spec in starts.items():
        if spec == "earliest" or spec is None:
            value = F.lit(0).cast("bigint")
        elif isinstance(spec, Mapping):
            if not spec:
                value = F.lit(0).cast("bigint")
            else:
                pairs = []
                for p, off in spec.items():
                    pairs += [F.lit(int(p)), F.lit(int(off)).cast("bigint")]
                value = F.coalesce(F.element_at(F.create_map(*pairs), partition), F.lit(0).cast("bigint"))
        else:
            value = F.lit(int(spec)).cast("bigint")
        expr = (expr if expr is not None else F).when(topic == F.lit(name), value)
    return F.lit(0).cast("bigint") if expr is None else expr.otherwise(F.lit(None).cast("bigint"))


def subscribe(df: DataFrame, starts: Mapping) -> DataFrame:
    """Envelopes of the topics in ``starts`` at or after each partition's start
    position, one per position."""
    begin = start_offset(F.col("topic"), F.col("topic_partition"), starts)
    picked = df.where(F.col("topic").isin(list(starts)) & (F.col("msg_offset") >= begin))
    return distinct_positions(envelopes(picked))


def read_envelope_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelopes landing in ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_envelope_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.schema(ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def latest_positions(df: DataFrame) -> DataFrame:
    """The newest offset of each (topic, partition): where a reader that
    starts at the latest position begins (it reads offsets above these)."""
    return df.groupBy("topic", "topic_partition").agg(F.max("msg_offset").alias("msg_offset"))


def after_positions(stream: DataFrame, latest: DataFrame) -> DataFrame:
    """Envelopes past the given newest positions: what a reader that starts
    at the latest position sees.  ``latest`` holds one row per (topic,
    partition), so the join against it is small and Spark broadcasts it;
    partitions it does not name are read from their start."""
    marks = latest.select("topic", "topic_partition", F.col("msg_offset").alias("_start_after"))
    joined = stream.join(marks, on=["topic", "topic_partition"], how="left")
    return joined.where(F.col("_start_after").isNull() | (F.col("msg_offset") > F.col("_start_after"))).drop(
        "_start_after"
    )
