"""Exact k-means over integer vectors, with Orchard's nearest-centroid search.

Components are scaled and floored to integers, so sums, means and distances are
exact and the result depends neither on partitions nor on the order of rows.

Each centroid has a list of the others, nearest first. The search for a vector
walks the list of its best centroid so far and jumps to a closer centroid's list
whenever it finds one. Once the list's next centroid lies more than twice as far
from the best centroid as the vector does, no later one can be closer.

Every task adds up its own vectors, so only sums per centroid are shuffled, and
the Spark driver holds the centroids alone.

Edge cases: vectors of another length, null ones, and those holding null,
non-finite or huge components (distances over 64 bits) take no part. Ties go to
the centroid with the smaller number. With fewer vectors than centroids, each
vector starts one. A centroid without vectors stays where it is. Repeated rows
count each. Extra columns are left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.batches import add_columns

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and ``point``: every component times ``scale``, rounded down."""
    most = 2.0 ** ((60 - math.ceil(math.log2(max(size, 1)))) // 2 - 1)
    x = F.transform("embedding", lambda v: v.cast("double") * scale)
    usable = (F.size("embedding") == size) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < most))  # a NaN is above all
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform(x, lambda v: F.floor(v)).alias("point"))


class Orchard:
    """Centroids with their neighbour lists."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.between = ((centres[:, None] - centres) ** 2).sum(2)
        self.neighbours = np.argsort(self.between, 1, kind="stable")

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of ``x`` and the squared distance;
        all rows take a step of their search at a time."""
        count = len(self.centres)
        best, at = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        distance = ((x - self.centres[0]) ** 2).sum(1)
        seen = np.zeros((len(x), count), bool)
        seen[:, 0] = True
        rows = np.arange(len(x))
        while True:
            rows = rows[at[rows] < count]
            other = self.neighbours[best[rows], at[rows]]
            # Squared, twice the distance is four times.
            go_on = self.between[best[rows], other] <= 4 * distance[rows]
            rows, other = rows[go_on], other[go_on]
            if not len(rows):
                return best, distance
            at[rows] += 1
            new = ~seen[rows, other]
            i, c = rows[new], other[new]
            seen[i, c] = True
            d = ((x[i] - self.centres[c]) ** 2).sum(1)
            closer = (d < distance[i]) | ((d == distance[i]) & (c < best[i]))
            i, c = i[closer], c[closer]
            best[i], distance[i], at[i] = c, d[closer], 0


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def moved(data: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored means of their vectors."""
    count, size = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, totals = Orchard(centres), np.zeros((count, size + 1), np.int64)  # vectors, then sums
        for batch in batches:
            x = _matrix(batch, size)
            own, _ = search.nearest(x)
            np.add.at(totals, own, np.insert(x, 0, 1, axis=1))
        some = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_pydict({"cluster": some, "totals": totals[some].tolist()}, pa.schema([("cluster", pa.int64()), ("totals", pa.list_(pa.int64()))]))

    sums = data.select("point").mapInArrow(add_up, "cluster long, totals array<long>").select("cluster", F.posexplode("totals"))
    whole = np.zeros((count, size + 1), np.int64)
    for r in sums.groupBy("cluster", "pos").agg(F.sum("col").alias("sum")).collect():  # a number per centroid and component
        whole[r["cluster"], r["pos"]] = r["sum"]
    return np.where(whole[:, :1] > 0, whole[:, 1:] // np.maximum(whole[:, :1], 1), centres)


def cluster(
    vectors: DataFrame, folder: str, first: Column, centroids: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
) -> DataFrame:
    """Every vector's cluster and squared distance, with its cluster's inertia,
    the whole inertia and a digest of its centroid.

    ``vectors`` has vec_id and embedding. The vectors that come first by the
    column ``first`` are the starting centroids. ``folder`` is a shared one for
    intermediate tables.
    """
    spark = vectors.sparkSession
    points(vectors, size, scale).write.parquet(f"{folder}/points")
    data = spark.read.parquet(f"{folder}/points")
    start = data.orderBy(first.asc_nulls_last(), "vec_id", "point").limit(centroids).collect()
    if not start:
        return spark.createDataFrame([], RESULT)
    centres = np.array([r["point"] for r in start], np.int64)
    for _ in range(rounds):
        centres = moved(data, centres)
    search = Orchard(centres)

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        own, distance = search.nearest(_matrix(batch, size))
        return [pa.array(own, pa.int32()), pa.array(distance)]

    placed = add_columns(data, {"cluster": T.IntegerType(), "distance": T.LongType()}, place).drop("point")
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [
        (c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest())
        for c in sorted(inertia)
    ]
    known = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # a row per centroid
