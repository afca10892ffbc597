"""How document filters interact, over all orders of applying them.

A set of filters already applied is a state; applying one more is an edge. What
an edge removes depends on the state alone: the documents that fail the new
filter and none before. So 2^n states describe all n! orders. Counting the
orders that reach a state, forwards, and those that lead on from it, backwards,
gives each edge its weight: the number of orders that pass through it. The
removals summed with these weights are a filter's Shapley value times n!. The
steps of each single order are read from the same edges.

Documents are reduced to counts per part and set of failed filters before
anything is shuffled by part, so a large part is no burden.

Edge cases: a null or empty text has no words and fails A alone, unless it
repeats. A null part counts as the empty one. Documents without an id repeat
nothing; documents with equal ids and texts don't repeat each other. A document
with several labels has each flag that any of them sets.
"""

from __future__ import annotations

import functools
import hashlib
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.batches import add_columns

#: A few words, repeated words, capitals, symbols, a repeated text.
FILTERS = "ABCDE"
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str | None) -> int:
    """The filters A to D that a text fails, as bits from the lowest."""
    raw = (text or "").encode()
    words = raw.split()  # at the six ASCII white-space characters
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 10 * len(text or "")) << 2
        | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3
    )


def failures(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, part and ``failed``, the filters that each document fails as bits.

    ``docs`` has doc_id, text and part. ``folder`` is a shared one for
    intermediate tables.
    """
    def values(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [t.as_py() for t in batch.column("text")]
        digests = [hashlib.sha256((t or "").encode()).digest() for t in texts]
        return [pa.array([text_failures(t) for t in texts], pa.int32()), pa.array(digests, pa.binary())]

    read = add_columns(docs.select("doc_id", "part", "text"), {"failed": T.IntegerType(), "digest": T.BinaryType()}, values)
    read.drop("text").write.parquet(f"{folder}/texts")
    texts = docs.sparkSession.read.parquet(f"{folder}/texts")
    # Joined by document, so that a text with very many copies meets in no task.
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 16).otherwise(0)
    return texts.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(repeats).alias("failed"))


def failure_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: all, good and toxic ones."""
    flags = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return (
        failed.join(flags, "doc_id", "left")
        .groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed")
        .agg(F.count("*").alias("documents"), F.count(F.when(F.col("quality") == 1, 1)).alias("good"), F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    )


@functools.cache
def edge_weights(filters: int) -> dict[tuple[int, int], int]:
    """For every state and filter outside it, the orders through that edge."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in range(full, -1, -1):
        for f in range(filters):
            if state >> f & 1:
                leaving[state ^ 1 << f] += leaving[state]
    return {(s, f): reaching[s] * leaving[s | 1 << f] for s in range(full) for f in range(filters) if not s >> f & 1}


def steps_of_orders(counts: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """Every step of every order for one part. ``counts`` has a row for each set
    of failed filters: failed, documents, good, toxic."""
    rows = list(counts[["failed", "documents", "good", "toxic"]].astype(object).itertuples(index=False, name=None))
    weights = edge_weights(len(filters))

    def total(chosen) -> tuple[int, int, int]:
        return tuple(sum(r[k] for r in rows if chosen(r[0])) for k in (1, 2, 3))

    lost = {(s, f): total(lambda m, s=s, f=f: m >> f & 1 and not m & s) for s, f in weights}
    kept = [total(lambda m, s=s: not m & s)[0] for s in range(1 << len(filters))]
    alone = [total(lambda m, f=f: m == 1 << f)[0] for f in range(len(filters))]
    shapley = [sum(w * lost[s, f][0] for (s, f), w in weights.items() if f == g) for g in range(len(filters))]
    out = []
    for order in permutations(range(len(filters))):
        state, name = 0, "".join(filters[f] for f in order)
        for step, f in enumerate(order, 1):
            removed, good, toxic = lost[state, f]
            out.append((name, step, kept[state | 1 << f], removed, lost[0, f][0] - removed, alone[f], good, toxic, shapley[f]))
            state |= 1 << f
    return pd.DataFrame(out, columns=[c.split()[0] for c in STEPS.split(", ")][1:])


def audit(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Every part's documents kept and removed at every step of every order of
    the filters, with each filter's Shapley value over all orders.

    ``docs`` has doc_id, text and part, ``labels`` has doc_id, quality and toxic.
    """
    counts = failure_counts(failures(docs, folder), labels)

    def steps(key, rows: pd.DataFrame) -> pd.DataFrame:  # a row per set of failed filters
        return steps_of_orders(rows).assign(part=key[0])[[c.split()[0] for c in STEPS.split(", ")]]

    return counts.groupBy("part").applyInPandas(steps, STEPS)
