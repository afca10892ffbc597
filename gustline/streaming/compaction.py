"""A compacted window table kept up to date by merging batches of updates.

The stored changelog holds every update of a window.  The compacted table
holds one row per (city, window_start): the update with the greatest count,
the earliest inserted on ties.  Each merge compacts the union of the table's
rows and the batch, which is associative and idempotent: batch borders do not
matter and merging a batch again changes nothing.

The table is partitioned by the UTC day of the window start.  A merge reads
only the days the batch touches, writes their merged rows to a staging
folder, then replaces exactly those day partitions (dynamic partition
overwrite).  Its cost follows the batch, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gustline.functions import clocks
from gustline.operators import windows

DAY = "window_day"


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.date_format(clocks.utc_date(F.col("window_start")), "yyyy-MM-dd"))


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, staging: str) -> None:
    """Merge ``batch`` (stored window updates) into the compacted table at
    ``table``; only the day partitions the batch touches are rewritten."""
    cols = list(windows.final_per_window_columns())
    incoming = _with_day(batch.select(*cols))
    if incoming.isEmpty():
        return
    current = read_table(spark, table)
    rows = incoming
    if current is not None:
        stored = current.withColumn(DAY, F.col(DAY).cast("string"))
        touched = stored.join(incoming.select(DAY).distinct(), DAY, "left_semi")
        rows = touched.select(*cols, DAY).unionByName(incoming)
    merged = windows.final_per_window(rows.drop(DAY)).select(*cols)
    _with_day(merged).write.mode("overwrite").partitionBy(DAY).parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(table)
    )


def merge_in_batches(spark: SparkSession, updates: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """Merge ``updates`` into a new compacted table at ``folder/table`` in
    ``batches`` batches of rising id; returns the table after the last merge.

    Batch borders are approximate id quantiles computed by Spark from a
    sketch; only a handful of numbers reach the driver.
    """
    probs = [i / batches for i in range(1, batches)]
    borders = updates.approxQuantile("id", probs, 0.01) if probs else []
    edges = [None, *sorted(set(borders)), None]
    table = f"{folder}/table"
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("id") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("id") < F.lit(hi))
        merge_batch(spark, table, updates.where(cond), f"{folder}/staging/{i}")
    return spark.read.parquet(table).select(*windows.final_per_window_columns())
