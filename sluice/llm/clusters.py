"""Cluster vectors around centroids, found with the threshold algorithm.

Every component becomes a whole number on a grid of 1/1024, so all distances and means are
exact and do not depend on how rows are spread over tasks.  For each dimension the
centroids lie in a list sorted by their value there.  A vector walks all lists outward from
its own values, nearest first, and measures every centroid that it meets for the first
time.  A centroid that it has not met yet is at least as far away in each dimension as the
last value read there, so the walk ends as soon as these squared gaps add up to more than
the best distance.  It must be strictly more, as equal distances go to the smaller number.

Tasks sum up their vectors by centroid, so each round returns no more than one number per
centroid and dimension, however large a cluster is.

Vectors that are null, have another number of dimensions or hold null or non-finite
components take no part, nor do those with a component of 131,072 or more, whose distances
would not fit into a long.  A repeated row is a vector of its own.  With fewer vectors than
centroids, each starts one.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import settled, table, whole_vectors

FAR = np.iinfo(np.int64).max
STEP = 4096


class Centroids:
    """Centroids as rows of whole numbers, with their sorted list in each dimension."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.order = np.argsort(values, axis=0, kind="stable")
        self.lists = np.take_along_axis(values, self.order, 0)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid to each point, and its squared distance."""
        (count, width), dimensions = self.values.shape, np.arange(self.values.shape[1])
        cluster, best = np.zeros(len(points), np.int64), np.full(len(points), FAR)
        met = np.zeros((len(points), count), bool)
        # Places of the next values above and below the point's own in every list.
        above = np.stack([np.searchsorted(self.lists[:, i], points[:, i]) for i in dimensions], 1)
        below, left = above - 1, np.arange(len(points))
        for _ in range(count):
            at = points[left]
            up = np.where(above < count, self.lists[np.minimum(above, count - 1), dimensions] - at, FAR)
            down = np.where(below >= 0, at - self.lists[np.maximum(below, 0), dimensions], FAR)
            rising = up < down
            read = self.order[np.where(rising, above, below), dimensions]
            above, below = above + rising, below - ~rising
            new = np.zeros((len(left), count), bool)
            new[np.arange(len(left))[:, None], read] = True
            new &= ~met[left]
            met[left] |= new
            rows, found = np.nonzero(new)
            distances = np.full(new.shape, FAR)
            distances[rows, found] = ((at[rows] - self.values[found]) ** 2).sum(1)
            nearest = distances.argmin(1)
            distance = distances[np.arange(len(left)), nearest]
            closer = (distance < best[left]) | (distance == best[left]) & (nearest < cluster[left])
            best[left[closer]], cluster[left[closer]] = distance[closer], nearest[closer]
            on = (np.minimum(up, down) ** 2).sum(1) <= best[left]
            left, above, below = left[on], above[on], below[on]
        return cluster, best

    def assigned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Slices of the batches with their points, clusters and distances."""
        for batch in batches:
            for start in range(0, len(batch), STEP):
                rows = batch.slice(start, STEP)
                points = rows.column("point").flatten().to_numpy().reshape(len(rows), -1)
                yield rows, points, *self.nearest(points)

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums by cluster and dimension over one task's vectors."""
        count, width = self.values.shape
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for _, points, cluster, _ in self.assigned(batches):
            np.add.at(sums, cluster, points)
            sizes += np.bincount(cluster, minlength=count)
        cluster, dimension = np.indices(sums.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "dimension": dimension.ravel(), "total": sums.ravel(), "size": np.repeat(sizes, width)})

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, cluster, distance in self.assigned(batches):
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])


def first_centroids(points: DataFrame, count: int, seed: int) -> Centroids | None:
    """The vectors whose keys have the smallest hashes, in their order; none without vectors."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(place.asc_nulls_last(), "point").limit(count).collect()
    return Centroids(np.array([r.point for r in rows], np.int64)) if rows else None


def moved(points: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    parts = points.select("point").mapInArrow(centroids.totals, "cluster long, dimension long, total long, size long")
    values = centroids.values.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).where("size > 0").collect():
        values[r.cluster, r.dimension] = r.total // r["size"]
    return Centroids(values)


def clusters(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3, width: int = 64) -> DataFrame:
    """The cluster of each of ``vectors(vec_id, embedding)``, after ``rounds`` of moving ``count`` centroids.

    ``distance`` is squared and in grid steps, ``cluster_inertia`` and ``inertia`` are its sums over
    the cluster and over all vectors, and ``centroid`` holds the final centroid's components.
    """
    spark = vectors.sparkSession
    points = settled(whole_vectors(vectors, width))
    centroids = first_centroids(points, count, seed)
    if centroids is None:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = moved(points, centroids)
    members = settled(points.mapInArrow(centroids.members, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row for each centroid, and their number is a parameter.
    known = [(i, inertia[i], sum(inertia.values()), centroids.values[i].tolist()) for i in inertia]
    return members.join(F.broadcast(spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")), "cluster")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all vectors with 64 components, with a hash of each one's centroid."""
    found = clusters(table(spark, data_dir, "embeddings"))
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(text, 256).alias("centroid_sha256"))
