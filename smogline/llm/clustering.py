"""k-means over integer vectors, with exact distances and few of them.

Distances from each vector to a few fixed pivots are computed once and stored.
For a vector x, a centroid c and pivots p and q, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q),

so most centroids are ruled out from stored distances alone.  Bounds are
rounded down by more than floating-point error, and what they leave is compared
exactly, in integers.  A round sends one partial sum for each centroid and batch
of vectors; centroids alone reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.common import stored, text_session

N_PIVOTS = 8
# Components beyond this don't fit: squared distances must stay below 2 ** 63.
LARGEST = 1 << 26
# Far more than the relative error of a few operations on doubles.
_SLACK = 1e-12


def whole_numbers(vector: Column, scale: float, n: int) -> Column:
    """Each component times ``scale``, rounded down, as array<int>.  Null for a
    vector without exactly ``n`` components, with a null, infinite or not-a-number
    component, or with one that is too large for exact distances."""
    floored = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.when((F.size(vector) == n) & usable, floored.cast("array<int>"))


def _matrix(column: pa.Array | pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def squared(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows in two integer matrices, row by row."""
    apart = xs - ys
    return np.einsum("...i,...i->...", apart, apart)


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows, each the farthest from those before it."""
    chosen, left = [0], squared(points, points[:1])
    while len(chosen) < n and left.max() > 0:
        chosen.append(int(left.argmax()))
        left = np.minimum(left, squared(points, points[chosen[-1:]]))
    return points[chosen]


class Nearest:
    """Finds the nearest of some centroids for vectors with known pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self.to_pivots = np.sqrt(squared(centroids[:, None], pivots[None]))
        between = np.sqrt(squared(pivots[:, None], pivots[None]))
        self.pairs = [(p, q, between[p, q]) for q in range(len(pivots)) for p in range(q)]

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """For each vector and centroid, a distance that the true one is never below."""
        bounds = np.zeros((len(to_pivots), len(self.centroids)))
        for p, q, apart in self.pairs:
            one = to_pivots[:, p, None] * self.to_pivots[:, q]
            other = to_pivots[:, q, None] * self.to_pivots[:, p]
            np.maximum(bounds, (np.abs(one - other) - _SLACK * (one + other)) / apart, out=bounds)
        return bounds * (1 - _SLACK)

    def __call__(self, xs: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest centroid (the smaller of equals) and its squared distance."""
        bounds = self.lower_bounds(to_pivots)
        guess = bounds.argmin(axis=1)
        best = squared(xs, self.centroids[guess])
        # The guess takes part again, so that equal distances are settled by number.
        row, k = np.nonzero(bounds * bounds * (1 - _SLACK) <= best[:, None])
        found = squared(xs[row], self.centroids[k])
        order = np.lexsort((k, found, row))
        first = order[np.unique(row[order], return_index=True)[1]]
        return k[first], found[first]


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def measured(xs: pa.Array) -> pa.Array:
        far = np.sqrt(squared(_matrix(xs)[:, None], pivots[None]))
        return pa.array(list(far), pa.list_(pa.float64()))

    return vectors.withColumn("to_pivots", measured("x"))


def _partial_sums(vectors: DataFrame, nearest: Nearest, n: int) -> DataFrame:
    """(cluster, n, s0, s1, ...) for each batch of vectors."""
    names = ["cluster", "n", *[f"s{i}" for i in range(n)]]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                xs = _matrix(batch["x"])
                cluster, _ = nearest(xs, _matrix(batch["to_pivots"], np.float64))
                order = np.argsort(cluster, kind="stable")
                each, begins, counts = np.unique(cluster[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(xs[order], begins, axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (each, counts, *sums.T)], names)

    return vectors.select("x", "to_pivots").mapInArrow(summed, ", ".join(f"{c} long" for c in names))


def cluster(vectors: DataFrame, start: DataFrame, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest centroid and move the centroids, ``rounds``
    times, then assign once more.

    ``vectors`` has ``x`` (array<int>, all equally long) and any other columns.
    ``start`` has ``x`` alone: the first centroids, in order; as many as there are
    clusters, so few.  A centroid moves to the mean of its vectors, each component
    rounded down; one without vectors stays.  Returns the vectors without ``x``,
    with ``cluster`` and ``distance`` (squared), and the final centroids.  Without
    a centroid there are no rows.
    """
    text_session(vectors.sparkSession)
    others = [c for c in vectors.columns if c != "x"]
    centroids = np.array([r.x for r in start.collect()], np.int64)
    if not len(centroids):
        return vectors.limit(0).select(*others, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    pivots = spread_out(centroids, N_PIVOTS)
    vectors = stored(_with_pivot_distances(vectors, pivots), "vectors")
    n = centroids.shape[1]
    for _ in range(rounds):
        parts = _partial_sums(vectors, Nearest(centroids, pivots), n)
        for row in parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(n)]).collect():
            centroids[row[0]] = np.array(row[2:]) // row[1]
    nearest = Nearest(centroids, pivots)

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assigned(xs: pa.Array, to_pivots: pa.Array) -> pa.Array:
        k, distance = nearest(_matrix(xs), _matrix(to_pivots, np.float64))
        return pa.StructArray.from_arrays([pa.array(k, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    found = vectors.select(*others, assigned("x", "to_pivots").alias("found")).select(*others, "found.*")
    return stored(found, "clusters"), centroids
