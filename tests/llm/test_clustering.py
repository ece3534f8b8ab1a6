"""Exact k-means against a plain loop over all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from riskloom.llm.clustering import assign, centroid_clusters, embedding_clusters


def plain_clusters(rows, size, clusters, rounds):
    """``(id, cluster, distance, cluster inertia, inertia, digest)`` by computing every distance."""
    points = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    apart = lambda p, c: sum((x - y) ** 2 for x, y in zip(p, c))
    nearest = lambda p: min((apart(p, c), number) for number, c in enumerate(centroids))
    centroids = [p for _, p in sorted(points, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for _ in range(rounds):
        members = {}
        for _, p in points:
            members.setdefault(nearest(p)[1], []).append(p)
        for number, some in members.items():
            centroids[number] = [sum(column) // len(some) for column in zip(*some)]
    found = [(i, *nearest(p)[::-1]) for i, p in points]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sum(x for _, e, x in found if e == c), sum(x for _, _, x in found), digest[c])
                  for i, c, d in found)


def test_stored_vectors(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_clusters(spark, odd).collect())) == plain_clusters(rows, 64, 16, 3)


@pytest.mark.parametrize("clusters, rounds", [(5, 6), (1, 2), (40, 3)])
def test_ties_repeats_and_odd_vectors(spark, clusters, rounds):
    draw = random.Random(clusters)
    # Made-up vectors on a coarse grid, so that many centroids are equally near.
    rows = [(i, [draw.choice([-0.5, 0.0, 0.5]) for _ in range(3)]) for i in range(150)]
    rows += [rows[0], (150, None), (151, []), (152, [1.0]), (153, [1.0, None, 0.0]), (154, [1.0, math.nan, 0.0]),
             (155, [math.inf, 0.0, 0.0]), (156, [-0.01, 0.01, 99.99])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, Cluster int").repartition(5)
    got = centroid_clusters(df, size=3, clusters=clusters, rounds=rounds)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 3, clusters, rounds)


def test_huge_components_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0]), (2, None)], "vec_id bigint, embedding array<double>")
    assert centroid_clusters(df, size=2).count() == 0
    assert centroid_clusters(df.limit(0), size=2).columns[0] == "vec_id"


def test_bounds_save_distances(monkeypatch):
    draw = np.random.default_rng(5)
    centroids = draw.integers(-500, 500, (16, 8))
    points = centroids[draw.integers(0, 16, 4000)] + draw.integers(-9, 9, (4000, 8))
    state = assign(points, centroids, None, np.zeros(16))
    computed = []
    monkeypatch.setattr("riskloom.llm.clustering.squared", lambda a, b: computed.append(len(a)) or ((a - b) ** 2).sum(1))
    moved = centroids + draw.integers(-2, 3, centroids.shape)
    again = assign(points, moved, state, np.sqrt(((moved - centroids) ** 2).sum(1)))
    assert (again[0] == ((points[:, None] - moved) ** 2).sum(2).argmin(1)).all()
    assert sum(computed) < 4000
