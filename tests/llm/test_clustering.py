"""Clusters against plain k-means over whole numbers, on vectors invented here."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from gustline.llm import clustering


def plain_clusters(rows, count, rounds, size, scale):
    """Distances to every centroid, in plain Python numbers."""
    good = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [p for _, p in sorted(good)[:count]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, p in good:
            groups.setdefault(nearest(p)[1], []).append(p)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c for k, c in enumerate(centres)]
    found = [(i, *nearest(p)[::-1]) for i, p in good]
    sums = {k: sum(d for _, c, d in found if c == k) for k in range(count)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, sums[k], sum(sums.values()), digest[k]) for i, k, d in found)


def test_clusters_equal_plain_kmeans(spark, scratch):
    r = random.Random(4)
    # Coarse values, so that many distances and whole vectors are equal.
    rows = [(i, [r.choice([-1.0, -0.26, 0.0, 0.5]) * (1 + i % 3) for _ in range(4)]) for i in range(400)]
    rows += [(400, None), (401, [1.0]), (402, [1.0, None, 0.0, 0.0]), (403, [math.nan, 0.0, 0.0, 0.0]), (404, [0.0] * 4), (405, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    got = clustering.cluster(table, f"{scratch}/a", F.col("vec_id"), centroids=9, rounds=3, size=4, scale=4)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 9, 3, 4, 4)
    assert clustering.cluster(table.limit(0), f"{scratch}/b", F.col("vec_id")).count() == 0


def test_few_vectors(spark, scratch):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    got = clustering.cluster(table, scratch, F.col("vec_id"), size=2).collect()
    assert sorted((r.vec_id is None, r.cluster, r.distance) for r in got) == [(False, 0, 0), (False, 0, 0), (True, 2, 0)]


def test_search_equals_all_distances():
    rng = np.random.default_rng(2)
    centres, x = rng.integers(-9, 9, (60, 3)), rng.integers(-9, 9, (2000, 3))
    best, distance = clustering.Orchard(centres).nearest(x)
    every = ((x[:, None] - centres) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
