"""Clusters from bit planes against plain integer arithmetic, on vectors made up for these tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmill.llm import clustering


def by_hand(ids, values, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), values[i].tolist()))
    centroids = values[order[:k]].copy()
    for final in [False] * rounds + [True]:
        apart = ((values[:, None] - centroids) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        if final:
            return cluster, apart[np.arange(len(ids)), cluster], centroids
        for i in set(cluster.tolist()):
            members = values[cluster == i]
            centroids[i] = [int(s) // len(members) for s in members.sum(axis=0)]


@pytest.mark.parametrize(("n", "spread"), [(900, 600), (3, 5), (400, 1), (200, 10**6)])
def test_clusters_equal_plain_arithmetic(spark, n, spread):
    rng = np.random.default_rng(n)
    values = rng.integers(-spread, spread + 1, (n, 64)) + rng.integers(0, 4, (n, 1)) * spread
    values[n // 2 :: 7] = values[0]
    rows = [(i, v.tolist(), "a", 3) for i, v in enumerate(values)] + [(10_000, None, "b", 3)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, inertia string, label int").repartition(4)
    got = clustering.with_clusters(table)
    assert got.columns == ["vec_id", "label", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = {r.vec_id: r for r in got.collect()}
    cluster, distance, centroids = by_hand(range(n), values, 8, 10)
    assert len(rows) == n
    for i, r in rows.items():
        assert (r.cluster, r.distance, r.inertia) == (cluster[i], distance[i], distance.sum())
        assert r.cluster_inertia == distance[cluster == cluster[i]].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[cluster[i]])).encode()).hexdigest()


def test_whole_components_and_odd_tables(spark):
    good = [0.5, -0.0001] * 32
    rows = [(1, good), (2, good[:-1]), (3, [*good[:-1], None]), (4, [*good[:-1], math.nan]), (5, [*good[:-1], -math.inf]), (6, None), (None, good), (1, good)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", clustering.whole_components().alias("vector"))
    assert [r.vector for r in table.where("vec_id in (1, 2, 3, 4, 5, 6)").orderBy("vec_id").collect()] == [[512, -1] * 32] * 2 + [None] * 5
    got = clustering.with_clusters(table)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in got.collect()) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert clustering.with_clusters(table.where("false")).count() == 0
    with pytest.raises(ValueError, match="2\\*\\*27"):
        clustering.with_clusters(table.withColumn("vector", F.transform("vector", lambda x: x * (1 << 30))))
