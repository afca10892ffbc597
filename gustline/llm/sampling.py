"""Bounded samples of rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of doc_id. Ids are ranked
    without their texts, which only the chosen rows then bring along."""
    ids = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return rows.join(F.broadcast(ids), "doc_id").limit(size)  # ids: `size` rows at most


def first_by_hash(rows: DataFrame, size: int, *columns: str) -> list[Row]:
    """The ``size`` rows that come first by a hash of ``columns``, equal hashes by
    all columns.

    Sorting makes every task send ``size`` rows to the Spark driver. So rows whose
    hash is too large to be among the first are left out before; only if very
    frequent values leave too few are all rows sorted.
    """
    order = F.xxhash64(*columns)
    first = lambda some: some.orderBy(order, *rows.columns).limit(size).collect()
    total = rows.count()
    if total > 2 * size:
        found = first(rows.where(order < F.lit(2 * size * 2**64 // total - 2**63)))
        if len(found) == size:
            return found
    return first(rows)
