"""Lands a table as a sequence of files, in its row order, for stream tests."""

import glob
import os
import shutil
import tempfile


def land(spark, table_path: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Split the table's rows, in file order, into ``parts`` files and land
    files ``first`` to ``last`` (exclusive) in ``folder``, oldest first."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(table_path)
    indexed = df.select("*", F.col("_metadata.row_index").alias("_row"))
    total = indexed.count()
    size = -(-total // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, parts if last is None else last):
        chunk = indexed.where((F.col("_row") >= i * size) & (F.col("_row") < (i + 1) * size)).drop("_row")
        tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "out"))
        (part,) = glob.glob(os.path.join(tmp, "out", "part-*.parquet"))
        shutil.move(part, os.path.join(folder, f"chunk-{i:04d}.parquet"))
