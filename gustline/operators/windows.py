"""Tumbling-window averages, their changelog, and its compaction.

Windows are aligned to the epoch and half-open, ``[start, start + size)``, on
record time.  Empty windows produce nothing.  Cities are compared as exact
text.  Batch, replay and streaming means agree but for the rounding of
floating-point sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.schemas import UPDATE_AVERAGES

WINDOW_SIZE = "5 minutes"

#: (average column, reading column) pairs of a window update.
AVERAGED = (
    ("avg_temperature", "temperature_c"),
    ("avg_humidity", "humidity_pct"),
    ("avg_wind_speed", "wind_speed_kmh"),
)

UPDATE_COLUMNS = ("city", "window_start", "window_end", *UPDATE_AVERAGES, "reading_count")


def _windowed(typed: DataFrame, size: str, time_col: str) -> DataFrame:
    w = F.window(F.col(time_col), size)
    return typed.select(
        "city",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        "topic_partition",
        "msg_offset",
        F.col(time_col).alias("record_ts"),
        *[src for _, src in AVERAGED],
    )


def _one_per_position(windowed: DataFrame) -> DataFrame:
    """Drop repeated deliveries inside each (city, window).

    The shuffle is on (city, window_start) only; the de-duplication and the
    later per-window aggregate or window function reuse that partitioning, so
    the whole operator costs one shuffle.  Windows are small, so a city
    holding a large share of rows still spreads over many tasks.
    """
    return windowed.repartition("city", "window_start").dropDuplicates(
        ["city", "window_start", "topic_partition", "msg_offset"]
    )


def window_averages(typed: DataFrame, size: str = WINDOW_SIZE, time_col: str = "record_ts") -> DataFrame:
    """Means of temperature, humidity and wind and the row count per city and
    tumbling window of ``time_col``.  Rows are typed readings with a position
    (``topic_partition``, ``msg_offset``); each position counts once."""
    rows = _one_per_position(_windowed(typed, size, time_col))
    return rows.groupBy("city", "window_start").agg(
        F.first("window_end").alias("window_end"),
        *[F.avg(src).alias(avg) for avg, src in AVERAGED],
        F.count(F.lit(1)).alias("reading_count"),
    )


def window_changelog(typed: DataFrame, size: str = WINDOW_SIZE, time_col: str = "record_ts") -> DataFrame:
    """The update a continuous aggregate emits after each record: running
    means and count of the record's (city, window) over it and all earlier
    records in record order ``(record_ts, topic_partition, msg_offset)``."""
    rows = _one_per_position(_windowed(typed, size, time_col))
    running = (
        Window.partitionBy("city", "window_start")
        .orderBy("record_ts", "topic_partition", "msg_offset")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select(
        "topic_partition",
        "msg_offset",
        "city",
        "window_start",
        "window_end",
        *[F.avg(src).over(running).alias(avg) for avg, src in AVERAGED],
        F.count(F.lit(1)).over(running).alias("reading_count"),
    )


def _final_rank(count: Column, rank_id: Column) -> Column:
    """Ordering of competing updates of one window: greater count first (a
    null count loses to any number), then the smaller id."""
    return F.struct(
        count.isNotNull().cast("int").alias("has_count"),
        F.coalesce(count, F.lit(0)).alias("count"),
        (-rank_id).alias("neg_id"),
    )


def final_per_window(updates: DataFrame) -> DataFrame:
    """One row per (city, window_start): the stored update with the greatest
    ``reading_count``, ties to the smallest id.  Re-inserted copies carry a
    larger id and so never win over their original.

    ``max_by`` aggregates partially inside each task, so the shuffle carries
    one candidate per window per task.
    """
    cols = ["window_end", *UPDATE_AVERAGES, "reading_count", "id"]
    best = F.max_by(F.struct(*cols), _final_rank(F.col("reading_count"), F.col("id")))
    return (
        updates.groupBy("city", "window_start")
        .agg(best.alias("u"))
        .select("city", "window_start", *[F.col(f"u.{c}").alias(c) for c in cols])
    )


def merge_final(compacted: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of stored updates into a compacted window table.

    A key's row is replaced when the incoming row has a greater count, or an
    equal count and a smaller id.  Merging is a compaction of the union, so
    the result does not depend on batch borders and a batch merged twice
    changes nothing.
    """
    cols = list(final_per_window_columns())
    return final_per_window(compacted.select(*cols).unionByName(batch.select(*cols)))


def final_per_window_columns() -> tuple[str, ...]:
    return ("city", "window_start", "window_end", *UPDATE_AVERAGES, "reading_count", "id")


def recent_windows(updates: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stored updates with the greatest window start, ties to the
    greater id, newest first; humidity is left out.  A top-n: each task keeps
    its own best ``n`` rows."""
    return updates.select(
        "id", "city", "window_start", "window_end", "avg_temperature", "avg_wind_speed", "reading_count"
    ).orderBy(F.desc("window_start"), F.desc("id")).limit(n)


def reconcile(stored_final: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare the stored final window updates with windows recomputed from
    the raw topic, per (city, window_start).

    ``status`` is ``match`` when counts agree and means agree within 1e-9,
    ``count_differs`` or ``mean_differs`` otherwise, ``only_stored`` or
    ``only_recomputed`` when one side lacks the window.  Both sides are one
    row per key, so the full outer join is a single co-partitioned merge.
    """
    keys = ["city", "window_start"]
    s = stored_final.select(*keys, *[F.col(c).alias(f"stored_{c}") for c in (*UPDATE_AVERAGES, "reading_count")])
    r = recomputed.select(*keys, *[F.col(c).alias(f"recomputed_{c}") for c in (*UPDATE_AVERAGES, "reading_count")])
    joined = s.join(r, on=keys, how="full_outer")

    def same(c: str) -> Column:
        a, b = F.col(f"stored_{c}"), F.col(f"recomputed_{c}")
        close = (a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | (F.abs(a - b) <= F.lit(1e-9))
        return F.coalesce(close, F.lit(False))

    status = (
        F.when(F.col("recomputed_reading_count").isNull(), F.lit("only_stored"))
        .when(F.col("stored_reading_count").isNull(), F.lit("only_recomputed"))
        .when(F.col("stored_reading_count") != F.col("recomputed_reading_count"), F.lit("count_differs"))
        .when(~(same("avg_temperature") & same("avg_humidity") & same("avg_wind_speed")), F.lit("mean_differs"))
        .otherwise(F.lit("match"))
    )
    return joined.select(
        *keys, "stored_reading_count", "recomputed_reading_count",
        "stored_avg_temperature", "recomputed_avg_temperature", status.alias("status"),
    )
