"""Clusters of vectors against a plain-Python version."""
import hashlib
import random

from coinflow.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, v string"


def plain_clusters(rows, clusters, rounds):
    whole = [(i, [int(64 * x // 1) for x in v]) for i, v in rows]
    order = sorted(whole, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    centroids = [v for _, v in order[:clusters]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in whole]
        if turn < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), (_, j) in zip(whole, near) if j == k]
                centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    return sorted((i is None, i or 0, k, d) for (i, _), (d, k) in zip(whole, near)), centroids


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(6)
    rows = [(i, [rng.randint(-64, 64) / 32 for _ in range(4)]) for i in range(60)]
    rows += [(7, rows[7][1]), (7, [0.0] * 4), (None, [1.0] * 4), (None, [1.0] * 4), (90, [1e5, 0.0, 0.0, 0.0])]
    odd = [(91, None), (92, []), (93, [1.0] * 5), (94, [1.0, None, 0.0, 0.0]), (95, [float("nan"), 0.0, 0.0, 0.0]), (96, [float("inf"), 0.0, 0.0, 0.0])]
    docs = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], SCHEMA)
    assigned, clusters = cluster_vectors(docs, clusters=5, dimensions=4)
    want, centroids = plain_clusters(rows, 5, 3)
    assert sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance) for r in assigned.collect()) == want
    got = {r.cluster: r for r in clusters.collect()}
    assert [got[k].centroid for k in range(5)] == centroids
    assert all((r.n_vectors, r.inertia) == (sum(w[2] == k for w in want), sum(w[3] for w in want if w[2] == k)) for k, r in got.items())


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], 1, "x"), (2, [1.0, 1.0], 1, "x")], SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(two, dimensions=2)[0].collect()) == [0, 0]
    assert all(t.count() == 0 for t in cluster_vectors(two.limit(0)))
