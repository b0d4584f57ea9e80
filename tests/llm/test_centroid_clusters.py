"""Centroid clustering against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from wattflow.llm import centroid_clusters as cc


def plain(rows, k, rounds):
    points = np.floor(np.array([v for _, v in rows]) * cc.SCALE).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[order[:k]].copy()
    for turn in range(rounds + 1):
        apart = ((points[:, None] - centroids[None])**2).sum(axis=2)
        cluster, distance = apart.argmin(axis=1), apart.min(axis=1)
        if turn < rounds:
            for c in set(cluster.tolist()):
                centroids[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), centroids[c].tolist())
                  for (i, _), c, d in zip(rows, cluster, distance))


def test_equals_the_plain_method(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 5))
    rows = [(i, (centres[i % 9] + rng.normal(size=5) * 0.3).tolist()) for i in range(700)]
    rows += [(i % 5, [1.0, 0.0, 0.0, 0.0, -1.0]) for i in range(300)]                # repeated vectors and ids
    odd = [(1000, None), (1001, [1.0]), (1002, [1.0, None, 0.0, 0.0, 0.0]), (1003, [math.nan] * 5), (1004, [math.inf] * 5), (1005, [1e30] * 5)]
    df = spark.createDataFrame([(i, v, 0, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, point int")
    for k, rounds in ((8, 6), (1, 2), (16, 0)):
        found = cc.cluster_vectors(df.repartition(3), 5, clusters=k, rounds=rounds).collect()
        assert sorted(map(tuple, found)) == [tuple(r) for r in plain(rows, k, rounds)]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(7, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:5] for r in cc.cluster_vectors(df, 2).collect()] == [(7, 0, 0, 0, 0)]
    assert cc.cluster_vectors(df, 3).collect() == []


def test_bounds_hold_and_spare_most_comparisons():
    rng = np.random.default_rng(5)
    for _ in range(300):
        centre, old, new = rng.normal(size=(3, 4)) * 100
        radius = rng.uniform(0, 150)
        way = rng.normal(size=(400, 4))
        inside = centre + way / np.linalg.norm(way, axis=1, keepdims=True) * radius * rng.uniform(0, 1, (400, 1))**0.25
        nearer = np.linalg.norm(inside - old, axis=1) - np.linalg.norm(inside - new, axis=1)
        assert nearer.max() <= cc.approach(centre, radius, old, new) <= math.dist(old, new) * (1 + 1e-6) + 1e-6
    points = np.rint(np.concatenate([rng.normal(c, 20, size=(500, 8)) for c in (-100, 0, 100, 250)])).astype(np.int64)
    old = points[[1, 600, 1200, 1700]]
    cluster, distance, bound = cc.nearest(points, old)
    new = np.array([points[cluster == c].mean(axis=0) for c in range(4)]).astype(np.int64)
    radius = np.array([math.sqrt(distance[cluster == c].max()) for c in range(4)])
    got = cc.reassign(points, cluster, bound, new, cc.loosening(old, new, radius), cc.half_gaps(new))
    want = cc.nearest(points, new)
    assert (got[0] == want[0]).all() and (got[1] == want[1]).all() and (got[2] <= want[2] + 1e-6).all()
    assert got[3].mean() < 0.1
