"""Stored tables: one Parquet dataset per table under a root folder.

``readings`` and ``window_rows`` are what the consumer stores; ``topic_records``
holds the landed message envelopes of both topics; ``payloads`` the landed
answers of the weather service; ``locations`` the polled sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path pattern that streams a table stored as one file or as a folder of
    files; a file stream takes no plain file path."""
    return table_path(root, name)[:-1] + "[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def window_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_rows")


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def scan_city_range(rows: DataFrame, city: str, start, end, time_col: str = "observed_at") -> DataFrame:
    """Rows of one city (exact text) with ``start <= time_col < end``.

    Both predicates are plain comparisons on stored columns, so the Parquet
    scan receives them as pushed filters and skips row groups by their
    statistics; a table written sorted by (city, time) reads only the row
    groups it needs.
    """
    return rows.where(
        (F.col("city") == F.lit(city))
        & (F.col(time_col) >= utc_instant(start))
        & (F.col(time_col) < utc_instant(end))
    )


def utc_instant(value) -> Column:
    """A literal instant: a datetime as it is, or text ``yyyy-MM-dd HH:mm[:ss]``
    read as UTC whatever the session time zone."""
    if isinstance(value, str):
        text = value if len(value) > 16 else value + ":00"
        return F.to_timestamp(F.lit(text.replace("T", " ") + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return F.lit(value)


def write_sorted_for_lookup(rows: DataFrame, path: str, partitions: int, time_col: str = "observed_at") -> None:
    """Write a readings table laid out for city and time-range lookups:
    range-partitioned and sorted by (city, time), so each file and row group
    covers a narrow key range and pushed filters prune most of them."""
    (
        rows.repartitionByRange(partitions, "city", time_col)
        .sortWithinPartitions("city", time_col)
        .write.mode("overwrite")
        .parquet(path)
    )
