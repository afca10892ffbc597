"""Columns computed in Python, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows handled at once, which bounds a task's memory.
ROWS = 500


def add_columns(df: DataFrame, fields: dict[str, T.DataType], values: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append the columns ``fields``, which ``values`` computes from the other
    columns. Columns already named so are replaced, all others pass through."""
    kept = [i for i, c in enumerate(df.columns) if c not in fields]
    names = [*(df.columns[i] for i in kept), *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *values(batch)], names)

    return df.mapInArrow(run, T.StructType([*(df.schema[i] for i in kept), *(T.StructField(n, t) for n, t in fields.items())]))
