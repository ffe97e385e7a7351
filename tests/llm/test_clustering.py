import hashlib
import math

import numpy as np

from tidemark.llm.clustering import cluster_vectors, clustering_job, reassign


def plain_clusters(rows, k=8, rounds=10):
    """Every vector against every centroid in each round, in Python integers."""
    rows = [(i, [math.floor(1024 * v) for v in x]) for i, x in rows]
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in order[:k]]
    distances = lambda x: [sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in centroids]
    for turn in range(rounds + 1):
        near = [min(range(len(centroids)), key=distances(x).__getitem__) for _, x in rows]
        if turn < rounds:
            for c in range(len(centroids)):
                own = [x for (_, x), n in zip(rows, near, strict=True) if n == c]
                if own:
                    centroids[c] = [sum(v) // len(own) for v in zip(*own, strict=True)]
    return [(i, n, distances(x)[n]) for (i, x), n in zip(rows, near, strict=True)], centroids


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_small_vectors_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    good = [(i, [float(v) for v in rng.integers(-3, 4, 3)]) for i in range(150)] + [(7, [1.0, 1.0, 1.0])] * 40
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 2.0]),
           (905, [float("-inf"), 0.0, 1.0])]
    table = spark.createDataFrame([(i, x, "a") for i, x in good + odd], "vec_id long, embedding array<double>, cluster string")
    for k in (1, 5):
        found, centroids = cluster_vectors(table, k=k, width=3)
        want, want_centroids = plain_clusters(good, k)
        assert _sorted(found.collect()) == _sorted(want)
        assert centroids == want_centroids
    few, centroids = cluster_vectors(table.where("vec_id < 2"), width=3)
    assert (few.count(), len(centroids)) == (2, 2)
    assert cluster_vectors(table.where("vec_id > 899"), width=3)[0].count() == 0


def test_large_components_are_exact(spark):
    good = [(i, [65_000.0 - i / 7, -64_000.0 + i * i, 0.5]) for i in range(40)]
    found, _ = cluster_vectors(spark.createDataFrame(good, "vec_id long, embedding array<double>"), k=3, width=3)
    assert _sorted(found.collect()) == _sorted(plain_clusters(good, 3)[0])


def test_only_vectors_whose_gap_ran_out_are_compared():
    x = np.array([[0, 0], [1, 0], [9, 0], [10, 0]])
    heaps = [[(8.0, 0), (6.0, 1)], [(6.0, 2), (8.0, 3)]]
    for heap in heaps:
        heap.sort()
    # Both centroids drifted by 7: rows 1 and 2 are compared again, rows 0 and 3 keep their old entries.
    moved = reassign(x, heaps, np.array([[10, 0], [0, 0]]), np.array([7.0, 7.0]))
    assert sorted(moved) == [(1, 0, 1), (2, 1, 0)]
    assert (8.0, 0) in heaps[0] and (8.0, 3) in heaps[1]


def test_whole_table(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()
            if r.embedding is not None and len(r.embedding) == 64]
    want, centroids = plain_clusters(rows)
    found = clustering_job(spark, small).collect()
    assert _sorted((r.vec_id, r.cluster, r.distance) for r in found) == _sorted(want)
    for r in found:
        assert r.inertia == sum(d for *_, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
