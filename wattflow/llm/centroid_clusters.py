"""Centroid clustering of vectors that skips most distances.

Each vector keeps a lower bound on its distance to every centroid but its own.  When the
centroids move, the bound is loosened by no more than any vector of its cluster can have
been approached.  A cluster lies in a sphere around its old centroid.  In the plane through
the sphere's centre and the old and new place of another centroid, the approach is largest
at one corner of the square around the sphere's disc, which is mostly far less than the
whole way that the centroid moved.  A vector whose own centroid is nearer than the bound
stays; all others are compared with every centroid.

Vectors are turned into whole numbers first, and distances are exact, so the result is that
of comparing everything, whatever the partitions.  Each round's assignment is written to the
shared folder.  The driver sees one row for each cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm.textcols import binary_column, list_values
from wattflow.session import fresh_path, ship_package

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
LARGEST = 2**27            # of a component as a whole number: squared distances then fit a BIGINT
_SLACK = 1e-9              # covers the rounding of distances and bounds

_STATE = "id {id}, point array<int>, cluster int, distance bigint, bound double"


def whole_vectors(vectors: DataFrame, vector: str, size: int, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``point``, the floor of each component times ``scale``.

    Rows without exactly ``size`` components are left out, and so are those with a
    component that is null, not finite or beyond ``LARGEST``.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == size) & F.forall(scaled, lambda x: F.abs(x) <= LARGEST)
    return vectors.filter(usable).withColumn("point", F.transform(scaled, lambda x: F.floor(x).cast("int")))


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer a point moving from ``old`` to ``new`` can come to any place in a sphere."""
    way = math.dist(old, new)
    if way == 0:
        return 0.0
    # Coordinates in the plane: along the way, from its middle, and away from its line.
    off = centre - (old + new) / 2
    along = float(off @ (new - old)) / way
    away = math.sqrt(max(float(off @ off) - along**2, 0.0))
    x, y = along + radius, max(away - radius, 0.0)
    if x <= 0:
        return 0.0
    return min(way, math.hypot(x + way / 2, y) - math.hypot(x - way / 2, y)) * (1 + _SLACK) + _SLACK


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the largest approach of another centroid to its sphere."""
    k = len(old)
    return np.array([max((approach(old[i], radius[i], old[j], new[j]) for j in range(k) if j != i), default=0.0)
                     for i in range(k)])


def half_gaps(centroids: np.ndarray) -> np.ndarray:
    """Half the distance from each centroid to the nearest other one."""
    apart = np.sqrt(((centroids[:, None, :] - centroids[None, :, :])**2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    return apart.min(axis=1) / 2


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster, squared distance and distance to the second nearest centroid, comparing all."""
    apart = np.stack([((points - c)**2).sum(axis=1) for c in centroids], axis=1)
    cluster = apart.argmin(axis=1)
    distance = apart[np.arange(len(points)), cluster]
    if len(centroids) == 1:
        return cluster, distance, np.full(len(points), np.inf)
    return cluster, distance, np.sqrt(np.partition(apart, 1, axis=1)[:, 1])


def reassign(points: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray, loose: np.ndarray,
             gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """New clusters, squared distances and bounds, and which vectors had to be compared with all centroids."""
    distance = ((points - centroids[cluster])**2).sum(axis=1)
    own = np.sqrt(distance)
    bound = np.maximum(np.maximum(bound - loose[cluster], 2 * gaps[cluster] - own), 0.0)
    unsure = own * (1 + _SLACK) + _SLACK >= np.maximum(bound, gaps[cluster])
    cluster = cluster.copy()
    if unsure.any():
        cluster[unsure], distance[unsure], bound[unsure] = nearest(points[unsure], centroids)
    return cluster, distance, bound, unsure


def _assign(state: DataFrame, centroids: np.ndarray, moved: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Assign the vectors of ``state`` to ``centroids``; ``moved`` holds the loosening and gaps after a move."""
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = list_values(batch.column("point"))
            points = values.astype(np.int64).reshape(-1, size)
            if moved is None:
                cluster, distance, bound = nearest(points, centroids)
            else:
                cluster, distance, bound, _ = reassign(points, batch.column("cluster").to_numpy(),
                                                       batch.column("bound").to_numpy(), centroids, *moved)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), binary_column(values, offsets, pa.int32()), pa.array(cluster.astype(np.int32)),
                 pa.array(distance), pa.array(bound)], names=["id", "point", "cluster", "distance", "bound"])

    ship_package(state.sparkSession)
    return state.mapInArrow(run, _STATE.format(id=state.schema["id"].dataType.simpleString()))


def _means(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The floor of each cluster's mean, and the radius of its sphere; an empty cluster keeps its centroid."""
    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    new, radius = centroids.copy(), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"), *sums).collect():
        new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(centroids.shape[1])]
        radius[row["cluster"]] = math.sqrt(row["far"]) * (1 + _SLACK)
    return new, radius


def cluster_vectors(vectors: DataFrame, size: int, id: str = "vec_id", vector: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """The cluster of each usable vector after ``rounds`` moves of the centroids.

    Returns ``(id, cluster, distance, cluster_inertia, inertia, centroid)``: squared distances
    as whole numbers, their sums over the cluster and over all, and the final centroid.  The
    vectors whose ids hash lowest with ``seed`` are the first centroids; with fewer vectors
    there are fewer clusters.  Ties go to the smaller cluster number.  Repeated rows count as
    often as they occur, and without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")), "vector", size)
    points = points.select("id", "point")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    first = points.orderBy(order, "point").limit(clusters).select("point").collect()
    centroids = np.array([row["point"] for row in first], dtype=np.int64).reshape(-1, size)
    state, moved = points, None
    if len(first):
        for turn in range(rounds + 1):
            path = fresh_path(spark, f"clusters-{turn}")
            assigned = _assign(state, centroids, moved)
            (assigned.drop("point", "bound") if turn == rounds else assigned).write.parquet(path)
            state = spark.read.parquet(path)
            if turn < rounds:
                new, radius = _means(state, centroids)
                moved = loosening(centroids, new, radius), half_gaps(new)
                centroids = new
    else:
        state = points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    sums = {r["cluster"]: int(r["s"]) for r in
            state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    summary = spark.createDataFrame([(c, s, sum(sums.values()), centroids[c].tolist()) for c, s in sums.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
