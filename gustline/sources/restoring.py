"""Stored tables rebuilt from the lake, after the originals are lost.

Every archive line passes the checks that its message passed before storage.
Accepted lines become rows of the stored tables, the others are kept with their
reason. Each table is replaced whole (``versions``), so a rebuild can be repeated,
and readers never see part of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions import clocks
from gustline.operators import records, storage
from gustline.schemas import LAKE_AGGREGATED_FOLDER, LAKE_RAW_FOLDER, MAX_CITY_LENGTH, RAW_TOPIC, STORED_READING, STORED_UPDATE, UPDATE_AVERAGES
from gustline.sources import lake
from gustline.sources.versions import VersionedTable

READINGS, UPDATES, REJECTS = "readings", "window_updates", "rejected_lines"


def _hour(lines: DataFrame) -> Column:
    """The instant at which an archive folder's hour begins."""
    return F.make_timestamp(*[F.col(c).cast("int") for c in ("year", "month", "day", "hour")], F.lit(0), F.lit(0), F.lit("UTC"))


def decoded_readings(lines: DataFrame) -> DataFrame:
    """Raw archive lines checked like the messages they came from. The archive
    doesn't hold their positions."""
    unknown = {"topic_partition": "int", "msg_offset": "bigint", "msg_key": "binary"}
    return records.decode_readings(lines.withColumns({
        "topic": F.lit(RAW_TOPIC), "msg_ts": _hour(lines), "msg_value": F.col("value").cast("binary"),
        **{name: F.lit(None).cast(kind) for name, kind in unknown.items()},
    }))


def restored_readings(decoded: DataFrame) -> DataFrame:
    """Rows of the stored readings table, with new ids."""
    return storage.stored_readings(decoded).withColumn("id", F.monotonically_increasing_id()).select(STORED_READING.names)


def decoded_updates(lines: DataFrame) -> DataFrame:
    """Aggregated archive lines as stored updates, with ``reason`` for those that
    storage doesn't take."""
    typed = lake.typed_windows(lines, ("value",))
    bad_bound = F.col("window_start").isNull() | F.col("window_end").isNull()
    bad_city = F.col("city").isNull() | (F.char_length("city") > MAX_CITY_LENGTH)
    return typed.select(
        storage.position_id(F.col("topic_partition"), F.col("seq")).alias("id"),
        "city",
        clocks.from_epoch_ms(F.col("window_start")).alias("window_start"),
        clocks.from_epoch_ms(F.col("window_end")).alias("window_end"),
        *UPDATE_AVERAGES,
        "reading_count",
        F.current_timestamp().alias("ingested_at"),
        F.when(bad_bound, "missing_bound").when(bad_city, "bad_city").alias("reason"),
        _hour(typed).alias("archived_hour"),
        F.col("value").alias("line"),
    )


def rebuild_tables(spark: SparkSession, lake_root: str, tables_root: str) -> None:
    """Replace the tables ``READINGS``, ``UPDATES`` and ``REJECTS`` under
    ``tables_root`` with what the lake's two archives hold."""
    readings = decoded_readings(lake.read_lines(spark, lake_root, LAKE_RAW_FOLDER)).persist()
    updates = decoded_updates(lake.read_lines(spark, lake_root, LAKE_AGGREGATED_FOLDER)).persist()
    table(spark, tables_root, READINGS).write(restored_readings(readings))
    table(spark, tables_root, UPDATES).write(updates.where("reason IS NULL").select(STORED_UPDATE.names))
    rejected = readings.where(~F.col("valid")).select("reason", F.col("msg_ts").alias("archived_hour"), F.col("msg_value").cast("string").alias("line"))
    rejected = rejected.unionByName(updates.where("reason IS NOT NULL").select("reason", "archived_hour", "line"))
    table(spark, tables_root, REJECTS).write(rejected)
    readings.unpersist()
    updates.unpersist()


def table(spark: SparkSession, tables_root: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{tables_root}/{name}")
