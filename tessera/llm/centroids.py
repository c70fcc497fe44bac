"""Exact centroid clustering of integer vectors, with candidates filtered by n-simplex projection.

Each vector's distances to a few pivots are worked out once and stored as its apex: the point that has
those distances from the pivots when they are laid out in as few dimensions as they need. For two vectors,
the distance of their apexes is a lower bound of their own, and the distance with one apex mirrored at
the pivots' plane is an upper bound. A round so compares vectors of a few coordinates first, and works
out exact integer distances only for the centroids whose lower bound is within the least upper bound.

Only centroids and the sums of their vectors' components leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import portions
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
UPDATES = 3
PIVOTS = 8
#: Squared distances of components up to this size fit into 64 bits, and into a double without loss of order.
LARGEST_COMPONENT = 1 << 24
#: Bounds are widened by this share, far above the rounding errors of apexes.
_MARGIN = 1e-6
#: A pivot must stand out of the others' plane by this share of its distance from the first.
_LEAST_HEIGHT = 0.05
_BATCH = 4096


def quantised(vector: Column, dimensions: int, scale: int) -> Column:
    """The components times ``scale``, rounded down; NULL unless there are ``dimensions`` finite ones."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale))
    small = F.forall(whole, lambda v: F.abs(v) <= LARGEST_COMPONENT)
    return F.when(usable, F.when(small, whole.cast("array<int>")).otherwise(
        F.raise_error(F.lit("a vector component is too large for exact distances")).cast("array<int>")))


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


class Simplex:
    """A few pivots laid out in as few dimensions as they need."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        """Choose up to ``most`` pivots from ``points``, each as far out of the plane of the earlier ones as can be."""
        shifted = (points - points[0]).astype(float)
        left, self.chosen = shifted.copy(), [0]
        while len(self.chosen) < most:
            heights = np.einsum("ij,ij->i", left, left)
            best = int(np.argmax(heights))
            if heights[best] <= _LEAST_HEIGHT ** 2 * max(1.0, float(shifted[best] @ shifted[best])):
                break
            axis = left[best] / np.sqrt(heights[best])
            left -= np.outer(left @ axis, axis)
            self.chosen.append(best)
        self.pivots = points[self.chosen]
        sides = shifted[self.chosen[1:]]
        self.base = np.linalg.cholesky(sides @ sides.T) if len(sides) else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """The apex of each vector; its last coordinate is the height above the pivots' plane."""
        squared = np.stack([squared_distances(vectors, pivot) for pivot in self.pivots], axis=1).astype(float)
        lengths = np.einsum("ij,ij->i", self.base, self.base)
        right = (squared[:, :1] - squared[:, 1:] + lengths) / 2
        flat = np.linalg.solve(self.base, right.T).T if len(self.base) else right
        height = np.sqrt(np.maximum(0, squared[:, 0] - np.einsum("ij,ij->i", flat, flat)))
        return np.concatenate([flat, height[:, None]], axis=1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and the squared distance to it, both exact."""
    lower = np.stack([squared_distances(apexes, apex) for apex in centroid_apexes], axis=1)
    upper = lower + 4 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    size = np.einsum("ij,ij->i", apexes, apexes)[:, None] + np.einsum("ij,ij->i", centroid_apexes, centroid_apexes)
    margin = _MARGIN * (size + 1)
    possible = lower - margin <= (upper + margin).min(axis=1, keepdims=True)
    cluster, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        exact = squared_distances(vectors[rows], centroid)
        closer = exact < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return np.asarray(column.flatten()).astype(dtype).reshape(len(column), width)


def _with_apexes(simplex: Simplex, dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, _BATCH):
            apexes = simplex.apexes(_matrix(batch["vector"], dimensions, np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, apexes.size + 1, apexes.shape[1], dtype=np.int32), apexes.ravel())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists], names=["id", "vector", "apex"])

    return run


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    tops = simplex.apexes(centroids)
    for batch in portions(batches, _BATCH):
        vectors = _matrix(batch["vector"], centroids.shape[1], np.int64)
        yield batch, vectors, *nearest(vectors, _matrix(batch["apex"], tops.shape[1], float), centroids, tops)


def _moved(stored: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, simplex):
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(centroids))
        number, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums.ravel()),
                                          pa.array(np.repeat(counts, sums.shape[1]))], names=["cluster", "place", "total", "n"])

    totals = stored.mapInArrow(run, "cluster int, place int, total long, n long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in totals.where("n > 0").collect():  # as many as the centroids have components
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved


def cluster_vectors(rows: DataFrame, *, id_column: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS,
                    scale: int = SCALE, clusters: int = CLUSTERS, updates: int = UPDATES, seed: int = 1) -> DataFrame:
    """Cluster all vectors of ``dimensions`` finite components around ``clusters`` centroids.

    Components are multiplied by ``scale`` and rounded down; all further work is exact. Centroids start as the
    vectors whose id has the smallest SHA-256 after ``seed`` and a colon, and move ``updates`` times to the
    rounded-down mean of their vectors. A vector belongs to the nearest centroid, of several to the first.

    Returns ``id_column, cluster, distance`` (squared), ``cluster_inertia``, ``inertia`` (sums of distances) and
    ``centroid_sha256`` (of the centroid's components joined by commas). Other vectors give no row. A NULL id is
    chosen last as a start; repeated rows count each time. With fewer vectors than ``clusters``, each is a start.
    Components beyond ``LARGEST_COMPONENT`` after scaling stop the job, as their distances don't fit a long.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "centroids")
    whole = write_and_reopen(rows.select(F.col(id_column).alias("id"), quantised(F.col(vector), dimensions, scale).alias("vector"))
                             .where(F.col("vector").isNotNull()), f"{folder}/vectors")
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    starts = whole.orderBy(chosen.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not starts:
        return whole.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256"))
    centroids = np.array([row.vector for row in starts], np.int64)
    simplex = Simplex(centroids)
    id_type = whole.schema["id"].dataType.simpleString()
    stored = write_and_reopen(whole.mapInArrow(_with_apexes(simplex, dimensions), f"id {id_type}, vector array<int>, apex array<double>"),
                              f"{folder}/apexes")
    for _ in range(updates):
        centroids = _moved(stored, centroids, simplex)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, simplex):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster), pa.array(distance)], names=["id", "cluster", "distance"])

    final = write_and_reopen(stored.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), f"{folder}/assigned")
    inertia = {row.cluster: row.inertia for row in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for number, centroid in enumerate(centroids.tolist())]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select(  # one row per centroid
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
