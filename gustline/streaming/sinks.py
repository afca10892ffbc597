"""Idempotent sinks for micro-batches, and reading their output back.

``foreachBatch`` may run a micro-batch again after a failure.  Each batch is
written to a folder named by its batch id and overwritten on a rerun, so a
replay replaces its own earlier output and a table built this way holds every
record exactly once.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``folder/batch_id=<id>``, replacing
    what an earlier attempt of the same batch wrote."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(folder)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the last batch that wrote it: the state of an
    update-mode query's table after its last trigger. Each task passes one row
    per key on."""
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_last"))
    return last.select(*keys, "_last.*").select(*[c for c in rows.columns if c != BATCH_COLUMN])


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process what was there when it
    started, and surface its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


class DroppedRows(StreamingQueryListener):
    """Counts the rows that stateful operators drop as too late, over all
    triggers of a query's run. A query itself holds only its last progress
    reports. Add it to the session before the query starts."""

    def __init__(self) -> None:
        self._dropped: dict[str, int] = {}
        self._ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        late = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        self._dropped[run] = self._dropped.get(run, 0) + late

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def total(self, query: StreamingQuery, patience: float = 300) -> int:
        """The count of a query that has ended, once its last report is in."""
        run = str(query.runId)
        if not self._ended.setdefault(run, threading.Event()).wait(patience):
            raise RuntimeError(f"no report of the end of streaming run {run}")
        return self._dropped.get(run, 0)
