"""Clusters against a plain k-means in Python's integers."""

import random

import numpy as np
from pyspark.sql import functions as F

from smogline.llm import clustering


def plain(points, centroids, rounds):
    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for x in points:
            members.setdefault(nearest(x)[1], []).append(x)
        for k, xs in members.items():
            centroids[k] = [sum(column) // len(xs) for column in zip(*xs)]
    return [nearest(x)[::-1] for x in points], centroids


def test_equals_plain_k_means(spark):
    rng = random.Random(3)
    # Small whole numbers make many ties, also between equal centroids.
    points = [[rng.randint(-3, 3) for _ in range(4)] for _ in range(400)] + [[1, 1, 1, 1]] * 300 + [[10**6, -(10**6), 0, 5]]
    start = [points[0], points[1], points[0], points[2], [500, 500, 500, 500], points[700]]
    vectors = spark.createDataFrame([(k, x, "a") for k, x in enumerate(points)], "vec_id long, x array<int>, cluster_name string")
    found, centroids = clustering.cluster(vectors, spark.createDataFrame([(x,) for x in start], "x array<int>").coalesce(1), rounds=4)
    want, moved = plain(points, [list(x) for x in start], 4)
    assert centroids.tolist() == moved
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(want))


def test_bounds_never_exceed_distances_and_rule_most_out():
    rng = np.random.default_rng(5)
    middles = rng.integers(-200, 200, (20, 16))
    xs = middles[rng.integers(0, 20, 3000)] + rng.integers(-9, 10, (3000, 16))
    pivots = clustering.spread_out(middles, clustering.N_PIVOTS)
    to_pivots = np.sqrt(clustering.squared(xs[:, None], pivots[None]))
    bounds = clustering.Nearest(middles, pivots).lower_bounds(to_pivots)
    true = clustering.squared(xs[:, None], middles[None])
    assert (bounds**2 <= true).all()
    assert (bounds**2 > true.min(axis=1)[:, None]).mean() > 0.9


def test_unusable_vectors(spark):
    odd = [[1.5, -0.1], [1.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e30, 1.0]]
    rows = spark.createDataFrame([(x,) for x in odd], "v array<float>")
    assert [r.x for r in rows.select(clustering.whole_numbers(F.col("v"), 256, 2).alias("x")).collect()] == [[384, -26]] + [None] * 7
    none = rows.select(F.lit(1).alias("vec_id"), clustering.whole_numbers(F.col("v"), 256, 2).alias("x")).limit(0)
    found, _ = clustering.cluster(none, none.select("x"), 2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0
