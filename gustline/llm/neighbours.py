"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Unit vectors are cut into two halves, each quantised by its own centroids; a
vector's cell is the pair of its nearest centroids. A query visits cells by the
sum of its distances to both centroids, taken from a heap, until the visited
cells hold enough vectors, and those are reranked by their exact cosine.

Centroids are fitted on a bounded sample; every vector is indexed. Small cells
share a shelf, large ones are cut, so that blocks are of bounded size, and so are
groups of queries. Each block answers the queries of one group that visit any of its
cells with their best few, so neither a full cell nor a much visited one meets in one
task. A query goes to each block once, with the cells that it visits there. Equal vectors are stored once with their smallest ids: more than ``k + 1``
of them can't appear in a result.

Edge cases: vectors that are null, zero or hold null or non-finite components
take no part, nor do vectors of another length than the most common one's.
Ties go to the smaller id. A repeated id counts once per distinct vector.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per block, in small and in large tables, and queries that meet a block in one task.
BLOCK, LARGE_BLOCK, QUERIES = 2000, 20_000, 20_000
#: Queries handled at once, which bounds a task's memory.
AT_ONCE = 100


def _centroids(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centroids, the first ones spread over the sample."""
    centres = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of summed distance until they hold ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of either
    half, ``sizes`` the number of vectors of every pair of centroids.
    """
    a, b = np.argsort(first), np.argsort(second)
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def shelve(sizes: np.ndarray, most: int) -> np.ndarray:
    """The shelf of every cell. Neighbouring cells share one while they hold at
    most ``most`` vectors; a larger cell has its own."""
    shelves, shelf, held = np.zeros(len(sizes), np.int64), 0, 0
    for cell, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            shelf, held = shelf + 1, 0
        shelves[cell] = shelf
        held += size
    return shelves


def usable(vector: str) -> Column:
    """Whether a vector has a direction."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col(vector)
    return F.coalesce(v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))


def search(
    vectors: DataFrame, queries: Column, folder: str, k: int = 5, share: float = 0.85, sample: int = 20_000,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each query.

    ``vectors`` has vec_id and embedding; ``queries`` selects the rows that ask.
    Each query reranks ``share`` of the vectors. The default finds nine in ten
    neighbours even among vectors that barely cluster (nearest cosines near 0.4);
    clustered ones need a small fraction of it. The work grows with queries times
    vectors times ``share``.
    ``folder`` is a shared one for intermediate tables.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("embedding") == usual["n"])
    # Ids of copies: the few smallest, ranked in each task before the shuffle.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = good.distinct().withColumn("_place", place).where(F.col("_place") <= k + 1)
    stored = copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))

    # Cells grow in number with the table, so that each holds a bounded number of vectors.
    total, half = usual["count"], max(1, usual["n"] // 2)
    count = int(min(1024, max(4, (total / 500) ** 0.5)))
    wanted = max(k + 1, math.ceil(share * total))
    chosen = good.select("vec_id").distinct().orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    x = _unit(pd.Series([r.embedding for r in good.join(F.broadcast(chosen), "vec_id").select("embedding").limit(sample).toLocalIterator()]))
    centres = _centroids(x[:, :half], count), _centroids(x[:, half:], count)
    pairs = len(centres[0]) * len(centres[1])

    def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(x[:, :half], centres[0]), _distances(x[:, half:], centres[1])

    def place_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            a, b = halves(_unit(frame["embedding"])) if len(frame) else (np.zeros((0, 1)),) * 2
            yield frame.assign(cell=a.argmin(1) * len(centres[1]) + b.argmin(1))

    stored.mapInPandas(place_vectors, "embedding array<double>, ids array<long>, cell long").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    sizes = np.zeros(pairs, np.int64)  # one number per pair of centroids
    for r in index.groupBy("cell").count().toLocalIterator():
        sizes[r["cell"]] = r["count"]

    most = min(LARGE_BLOCK, max(BLOCK, total // 32))
    shelves = shelve(sizes, most)
    blocks = np.ceil(np.bincount(shelves, sizes) / most).astype(int)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for at in range(0, len(whole), AT_ONCE):
                frame, rows = whole.iloc[at : at + AT_ONCE], []
                for i, (a, b) in enumerate(zip(*halves(_unit(frame["embedding"])), strict=True)):
                    cells = np.sort(visit(a, b, sizes, wanted))
                    visited, starts = np.unique(shelves[cells], return_index=True)
                    for shelf, some in zip(visited.tolist(), np.split(cells, starts[1:]), strict=True):
                        rows += [(i, shelf, n, some) for n in range(blocks[shelf])]
                found = pd.DataFrame(rows, columns=["i", "shelf", "block", "cells"])
                yield frame.iloc[found["i"]].reset_index(drop=True).assign(shelf=found["shelf"], block=found["block"], cells=found["cells"])

    asked = good.where(queries).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    groups = max(1, -(-asked.count() // QUERIES))
    asked = asked.mapInPandas(ask, "query_id long, embedding array<double>, shelf long, block long, cells array<long>")
    asked = asked.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)))
    places = pd.DataFrame({"cell": np.arange(pairs), "shelf": shelves, "blocks": blocks[shelves]})
    places = spark.createDataFrame(places.to_numpy().tolist(), "cell long, shelf long, blocks long")
    index = index.join(places, "cell").withColumn("block", F.pmod(F.xxhash64("ids"), F.col("blocks"))).drop("blocks")
    index = index.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def answer(key, queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        y, parts = _unit(held["embedding"]), []
        owners = held["ids"].tolist()
        cells, cell = np.unique(held["cell"], return_inverse=True)
        for at in range(0, len(queries), AT_ONCE):
            some = queries.iloc[at : at + AT_ONCE]
            visited = np.array([np.isin(cells, c) for c in some["cells"]])
            score = np.where(visited[:, cell], _unit(some["embedding"]) @ y.T, -np.inf)
            least = min(k + 1, len(y))
            best = np.partition(score, len(y) - least, 1)[:, len(y) - least]
            for i, j in zip(*np.nonzero((score >= best[:, None] - 1e-12) & (score > -np.inf)), strict=True):
                q = some["query_id"].iat[i]
                parts += [(q, v, score[i, j]) for v in owners[j] if v != q]
        return pd.DataFrame(parts, columns=["query_id", "vec_id", "score"])

    found = (
        asked.groupBy("shelf", "block", "group").cogroup(index.groupBy("shelf", "block", "group"))
        .applyInPandas(answer, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
