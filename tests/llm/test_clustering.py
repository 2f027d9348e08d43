"""Clusters against a plain version of the algorithm on Python integers."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from statlake.llm.clustering import chosen_by_hash, cluster_vectors, fixed_point


def brute_force(vectors, centroids, rounds):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for v in vectors if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return [nearest(v)[::-1] for v in vectors], centroids


@pytest.mark.parametrize("largest", [300, 1 << 27])
def test_clusters_match_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr("statlake.llm.clustering.SHARD_DIMENSIONS", 3)
    draw = random.Random(1)
    cells = [[draw.randint(-largest, largest) for _ in range(7)] for _ in range(200)] + [[5] * 7] * 100
    table = spark.createDataFrame(list(enumerate(cells)), "vec_id long, cells array<long>").repartition(5)
    # The last two can win no vector: one is far off and one repeats another.
    first = cells[:6] + [[largest * 8] * 7, cells[0]]
    assigned, centroids = cluster_vectors(table, first, 4)
    want, want_centroids = brute_force(cells, first, 4)
    assert centroids.tolist() == want_centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == dict(enumerate(want))


def test_vectors_that_take_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [-inf, 1.0]), (7, []),
            (None, [1.0, 2.0]), (8, [0.0, 1.999]), (8, [0.0, 1.999])]
    vectors = fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2)
    cells = {1: [128, -1], None: [256, 512], 8: [0, 511]}
    assert {r.vec_id: r.cells for r in vectors.collect()} == cells
    first = sorted([1, 8, 8], key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    assert chosen_by_hash(vectors, 5, 2) == [cells[i] for i in first]
    assigned, _ = cluster_vectors(vectors, [[0, 0]], 1)
    assert sorted(str(r.vec_id) for r in assigned.collect()) == ["1", "8", "8", "None"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, cells array<long>")
    assert cluster_vectors(empty, chosen_by_hash(empty, 3, 2))[0].collect() == []
    assigned, centroids = cluster_vectors(empty, [[1, 2]], 2)
    assert assigned.collect() == [] and centroids.tolist() == [[1, 2]]
