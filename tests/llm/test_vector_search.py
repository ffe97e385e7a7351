import numpy as np

from tidemark.llm.vector_search import nearest, nearest_vectors_job, search


def brute_force(rows, queries, k=5):
    out = set()
    rows = [(i, np.floor(256 * np.array(v, np.float64))) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for q, x in rows:
        if queries(q):
            found = sorted((-int(x @ v), i) for i, v in rows if i != q and len(v) == len(x))[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(found)}
    return out


def test_whole_table(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_vectors_job(spark, small).collect()} == brute_force(rows, lambda i: i % 50 == 0)


def test_odd_vectors(spark):
    # Vectors made up for this test, with ties and unsound ones.
    rows = [(i, [float(i % 3), 1.0]) for i in range(40)] + [
        (50, None), (51, []), (52, [None, 1.0]), (53, [float("nan"), 1.0]), (54, [float("inf"), 1.0]), (None, [9.0, 9.0]),
        (55, [1.0, 2.0, 3.0]), (60, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = nearest(vectors, vectors.where("vec_id % 5 = 0")).collect()
    assert {tuple(r) for r in got} == brute_force(rows, lambda i: i % 5 == 0)
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_tree_search_equals_full_scan():
    rng = np.random.default_rng(4)
    x = rng.integers(-9, 9, (3000, 3)).astype(float)
    ids = rng.permutation(3000)
    best = search(x, ids, x[:50], ids[:50], np.full(50, -np.inf), 5, leaf_rows=16)
    for q in range(50):
        scores = x @ x[q]
        want = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != ids[q])[:5]
        assert list(zip(-best.scores[q], best.ids[q], strict=True)) == want
