"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, folder: str, order: tuple[str, ...] = ("doc_id",), per_bucket: int = 50_000) -> DataFrame:
    """Add ``number``, counting from 0 in every group.

    A group is first dealt by hash into buckets of about ``per_bucket`` rows at
    most, so no task gets a whole large group; the rows are numbered within
    their bucket, after all rows of earlier buckets. ``order`` names columns
    that spread well and settle the order in a bucket. Counts of the buckets
    are stored in ``folder`` (a shared one).
    """
    buckets = max(32, rows.count() // per_bucket)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts.select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    ).write.parquet(folder)
    offsets = rows.sparkSession.read.parquet(folder)
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("number", F.col("_before") + F.col("_row"))
        .drop("_bucket", "_row", "_group", "_b", "_before")
    )
