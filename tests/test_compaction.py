"""The compacted window table: batch borders and repeated merges do not
change the result."""

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows
from gustline.operators import windows
from gustline.sources import tables
from gustline.streaming import compaction


def test_merges_equal_compaction_and_are_idempotent(spark, scratch):
    updates = tables.window_rows(spark, data_dir("odd"))
    want = rows(windows.final_per_window(updates).collect())
    got = compaction.merge_in_batches(spark, updates, f"{scratch}/a", batches=5)
    assert rows(got.collect()) == want
    # Merging the last batch again, and a batch of re-inserted copies, changes nothing.
    table = f"{scratch}/a/table"
    compaction.merge_batch(spark, table, updates.where(F.col("id") > 2000), f"{scratch}/again")
    assert rows(spark.read.parquet(table).select(*windows.final_per_window_columns()).collect()) == want


def test_merge_rewrites_only_touched_days(spark, scratch):
    updates = tables.window_rows(spark, data_dir("sf0.01"))
    table = f"{scratch}/t/table"
    compaction.merge_batch(spark, table, updates, f"{scratch}/t/s0")
    days = spark.read.parquet(table).select("window_day").distinct().count()
    one_day = updates.where(F.to_date("window_start") == F.lit("2024-04-05").cast("date"))
    compaction.merge_batch(spark, table, one_day, f"{scratch}/t/s1")
    staged = spark.read.parquet(f"{scratch}/t/s1").select("window_day").distinct().collect()
    assert [str(r.window_day) for r in staged] == ["2024-04-05"]
    assert spark.read.parquet(table).select("window_day").distinct().count() == days
