"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks. Block ``j`` of a source with weight ``w`` may
start from slot ``floor((j - 1) / w)`` and must be placed before slot
``ceil(j / w)``; of the blocks that may start, the one with the earliest
deadline comes first. At every slot each source is then less than one block
from its target. When a source is used up, the others share its weight and the
schedule starts anew. No row is dropped or repeated.

Weights enter as exact fractions, so no rounding adds up however long the
schedule is. The Spark driver plans every block, but no row: its work grows with
the rows divided by the block size. The schedule is stored and joined by source and
run of blocks, so it may be of any size, and a large source spreads over its runs.

Edge cases: a null source is a source of its own. A source without a target
weight comes after all others. An empty table stays empty.
"""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.numbering import number_rows

#: Blocks of a source whose slots share one row of the schedule.
RUN = 256

SCHEDULE = "_source string, _run bigint, _slots array<bigint>"


def whole_weights(weights: dict[str | None, float]) -> dict[str | None, int]:
    """The weights as whole numbers in exactly the same proportions."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def plan(blocks: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, array]:
    """The slots of every source's blocks."""
    slots: dict[str | None, array] = {s: array("q") for s in blocks}
    slot = 0
    while left := {s: n - len(slots[s]) for s, n in blocks.items() if n > len(slots[s])}:
        active = whole_weights({s: weights[s] for s in left if weights.get(s, 0) > 0} or dict.fromkeys(left, 1))
        total, base = sum(active.values()), slot
        done = dict.fromkeys(active, 0)
        waiting = [(0, k, s) for k, s in enumerate(active)]  # by release time
        ready: list[tuple[int, int, str | None]] = []  # by deadline
        while True:
            while waiting and waiting[0][0] <= slot - base:
                _, k, s = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(done[s] + 1) * total // active[s]), k, s))
            _, k, s = heapq.heappop(ready)
            slots[s].append(slot)
            slot += 1
            done[s] += 1
            if done[s] == left[s]:
                break
            heapq.heappush(waiting, (done[s] * total // active[s], k, s))
    return slots


def smoothed(counts: dict[str | None, int], power: float = 0.5) -> dict[str | None, float]:
    """Target weights that lift small sources: size to the given power."""
    return {s: n**power for s, n in counts.items()}


def mix(docs: DataFrame, folder: str, weights: dict[str | None, float] | None = None, block: int = 64,
        slot: str = "slot", place: str = "place") -> DataFrame:
    """Add a slot and the place in it; the mixed order is by both. Small intermediate
    tables go to ``folder``. Without ``weights`` targets are ``smoothed``."""
    counts = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    slots = plan({s: -(-n // block) for s, n in counts.items()}, weights or smoothed(counts))
    runs = [(s, at // RUN, x[at : at + RUN].tolist()) for s, x in slots.items() for at in range(0, len(x), RUN)]
    docs.sparkSession.createDataFrame(runs, SCHEDULE).write.parquet(f"{folder}/schedule")
    schedule = docs.sparkSession.read.parquet(f"{folder}/schedule")
    numbered = number_rows(docs, "source", f"{folder}/numbers").withColumn("_block", F.floor(F.col("number") / block))
    own = F.col("source").eqNullSafe(F.col("_source")) & (F.floor(F.col("_block") / RUN) == F.col("_run"))
    return (
        numbered.join(schedule, own)
        .withColumn(slot, F.get("_slots", (F.col("_block") % RUN).cast("int")))
        .withColumn(place, (F.col("number") % block).cast("int"))
        .drop("_source", "_run", "_slots", "_block", "number")
    )
