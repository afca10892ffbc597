"""Exactly-once delivery from a topic stream that may redeliver messages.

A landed topic can hold a message twice (a redelivery lands an identical
copy later).  A position ``(topic, topic_partition, msg_offset)`` names the
message, so a stream is made exactly-once by remembering which offsets of each
partition were already passed on.

Offsets of a partition are dense and arrive nearly in order, so the seen
offsets are kept as a short list of closed ranges per partition: state stays a
handful of numbers per partition however long the stream runs, and the check
is exact whatever the arrival order.  State is kept per block of offsets, so
a hot partition does not funnel into one task.  (Spark's own ``dropDuplicates`` would
keep every position forever; ``dropDuplicatesWithinWatermark`` would forget
them and let late copies through.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "starts array<bigint>, ends array<bigint>"

#: Offsets are tracked in blocks of 2**BLOCK_BITS: a block is its own state
#: key, so a partition holding a large share of the messages is spread over
#: several tasks once a micro-batch covers more than one of its blocks.
BLOCK_BITS = 16


def merge_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add sorted, distinct ``offsets`` to the closed ranges ``[starts, ends]``,
    merging ranges that touch."""
    if len(offsets):
        breaks = np.flatnonzero(np.diff(offsets) != 1)
        run_starts = offsets[np.concatenate(([0], breaks + 1))]
        run_ends = offsets[np.concatenate((breaks, [len(offsets) - 1]))]
        starts = np.concatenate((starts, run_starts))
        ends = np.concatenate((ends, run_ends))
    if len(starts) <= 1:
        return starts.astype(np.int64), ends.astype(np.int64)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    merged_s, merged_e = [int(starts[0])], [int(ends[0])]
    for s, e in zip(starts[1:].tolist(), ends[1:].tolist()):
        if s <= merged_e[-1] + 1:
            merged_e[-1] = max(merged_e[-1], e)
        else:
            merged_s.append(s)
            merged_e.append(e)
    return np.asarray(merged_s, dtype=np.int64), np.asarray(merged_e, dtype=np.int64)


def covered(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which ``offsets`` lie inside one of the ranges."""
    if not len(starts):
        return np.zeros(len(offsets), dtype=bool)
    idx = np.searchsorted(starts, offsets, side="right") - 1
    inside = idx >= 0
    inside[inside] = offsets[inside] <= ends[idx[inside]]
    return inside


def _first_deliveries(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        s, e = state.get
        starts, ends = np.asarray(s, dtype=np.int64), np.asarray(e, dtype=np.int64)
    else:
        starts = ends = np.empty(0, dtype=np.int64)
    for pdf in pdfs:
        pdf = pdf.drop_duplicates(subset=["msg_offset"])
        offsets = pdf["msg_offset"].to_numpy(dtype=np.int64)
        fresh = pdf[~covered(starts, ends, offsets)]
        if len(fresh):
            starts, ends = merge_ranges(starts, ends, np.sort(fresh["msg_offset"].to_numpy(dtype=np.int64)))
            yield fresh
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The stream with each position passed on once: the first delivery of
    every message, later copies dropped.  Needs ``topic``,
    ``topic_partition`` and ``msg_offset``; keeps every column.

    Copies share their offset, hence their block, so keying the state by
    (topic, partition, block) keeps the check exact."""
    # Times pass through Python as numbers, which no session time zone shifts.
    times = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    # Python returns NaN as null, so its places are marked.
    doubles = [f.name for f in stream.schema if isinstance(f.dataType, T.DoubleType)]
    blocked = stream.withColumns(
        {t: F.unix_micros(t) for t in times}
        | {f"_nan_{d}": F.isnan(d) for d in doubles}
        | {"_block": F.shiftright(F.col("msg_offset"), BLOCK_BITS)}
    )
    out = blocked.groupBy("topic", "topic_partition", "_block").applyInPandasWithState(
        _first_deliveries, blocked.schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    restored = {t: F.timestamp_micros(t) for t in times} | {
        d: F.when(F.col(f"_nan_{d}"), F.lit(float("nan"))).otherwise(F.col(d)) for d in doubles
    }
    return out.withColumns(restored).select(stream.columns)
