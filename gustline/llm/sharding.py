"""Shards of nearly equal size that keep groups of equal texts together.

Groups are ordered by a hash of their text. The smallest capacity with which
the ordered groups fit into the given number of contiguous shards is found by
binary search, filling shards greedily at each trial; the shards are cut for
that capacity.

The driver sees sizes of hash ranges, never of all groups: 65,536 ranges first,
then finer ones only where a cut may fall, until every possible cut lies
between known groups. That holds some thousand rows whatever the input size.

Edge cases: a group larger than an even share sets the capacity by itself; the
other shards are still cut evenly. With fewer groups than shards some shards
are empty. An empty table has no cuts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the key that a range leaves open, from coarse to single keys.
OPEN_BITS = (48, 40, 32, 24, 16, 8, 0)


@dataclass
class Pieces:
    """Neighbouring key ranges: first key, bytes before each end, one group or more."""

    first: np.ndarray
    size: np.ndarray
    single: np.ndarray

    def __post_init__(self):
        self.ends = np.concatenate([[0], np.cumsum(self.size)])

    def fill(self, start: int, capacity: int) -> int:
        """The last border that a shard from border ``start`` reaches."""
        return int(np.searchsorted(self.ends, self.ends[start] + capacity, "right")) - 1

    def fits(self, capacity: int, shards: int) -> bool:
        at = 0
        for _ in range(shards):
            at = self.fill(at, capacity)
        return at == len(self.size)

    def smallest(self, shards: int) -> int:
        low, high = max(int(self.size.max()), -(-int(self.ends[-1]) // shards)), int(self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fits(middle, shards) else (middle + 1, high)
        return low

    def undecided(self, shards: int) -> np.ndarray:
        """Ranges of several groups in which a cut may fall for some capacity
        between the lower bound and what the ranges allow as they are."""
        upper = self.smallest(shards)
        lower = max(-(-int(self.ends[-1]) // shards), int(self.size[self.single].max(initial=0)))
        maybe, early, late = np.zeros(len(self.size), bool), 0, 0
        for _ in range(shards - 1):
            early = self.fill(early, lower)
            late = min(int(self.ends[-1]), late + upper)
            maybe[early : int(np.searchsorted(self.ends, late, "left"))] = True
        return maybe & ~self.single

    def cut(self, shards: int) -> list[int]:
        """Borders between shards. Within the capacity each shard takes an even
        share of what is left, as long as the rest still fits."""
        capacity, borders, at = self.smallest(shards), [], 0
        need = [len(self.size)]  # earliest border from which the rest fits, from the last shard back
        for _ in range(shards - 1):
            need.append(int(np.searchsorted(self.ends, self.ends[need[-1]] - capacity, "left")))
        for k in range(1, shards):
            most, least = self.fill(at, capacity), need[shards - k]
            even = self.ends[at] + (self.ends[-1] - self.ends[at]) / (shards - k + 1)
            at = min(most, max(least, at, int(np.abs(self.ends - even).argmin())))
            borders.append(at)
        return borders


def shard_cuts(groups: DataFrame, shards: int, key: str = "key", size: str = "size") -> list[int]:
    """Keys at which shards 1, 2, ... begin. Rows with one key stay together."""
    pieces = None
    for bits in OPEN_BITS:
        rows = groups
        if pieces is not None:
            open_ = pieces.undecided(shards)
            if not open_.any():
                break
            ranges = [int(k) >> last for k in pieces.first[open_]]
            rows = groups.where(F.shiftright(key, last).isin(ranges))
        found = (
            rows.groupBy(F.shiftright(key, bits).alias("range"))
            .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.sum(size).alias("size"))
            .collect()
        )
        if not found:
            return []
        first, sizes = (np.array([r[c] for r in found], np.int64) for c in ("first", "size"))
        single = np.array([r["first"] == r["last"] for r in found])
        if pieces is not None:
            first, sizes, single = (
                np.concatenate([old[~open_], new])
                for old, new in ((pieces.first, first), (pieces.size, sizes), (pieces.single, single))
            )
        order = np.argsort(first)
        pieces, last = Pieces(first[order], sizes[order], single[order]), bits
    return [int(pieces.first[b]) if b < len(pieces.first) else 2**63 - 1 for b in pieces.cut(shards)]


def shard_of(cuts: list[int], key: str = "key") -> Column:
    """The shard of a key."""
    return sum(((F.col(key) >= F.lit(c)).cast("int") for c in cuts), F.lit(0))
