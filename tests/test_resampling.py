"""Neighbour search and the cleaning jobs against all pairs, with many ties and equal rows."""

import hashlib

import numpy as np
import pytest

from tidemark.operators import neighbours


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(6)
    return [(int(i), int(rng.random() < 0.25), [float(v) for v in rng.integers(0, 7, 3)]) for i in rng.permutation(260)]


@pytest.fixture(scope="module")
def rows(spark, points):
    return spark.createDataFrame(points, "id long, label int, x array<double>").cache()


def near(points, queries, k):
    """Ids of the k nearest points of each query."""
    distance = lambda a, b: sum((u - v) ** 2 for u, v in zip(a, b, strict=True))
    return {q: [i for _, i in sorted((distance(x, y), i) for i, _, y in points if i != q)[:k]] for q, _, x in queries}


def kept_without_links(points):
    one, label = near(points, points, 1), {i: y for i, y, _ in points}
    return {(i, y) for i, y, _ in points if y == 1 or not (one[i] and label[one[i][0]] == 1 and one[one[i][0]] == [i])}


def test_nearest_rows_over_several_blocks(rows, points, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    found = {}
    for r in neighbours.nearest_rows(rows, rows, 4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    assert found == near(points, points, 4)
    assert neighbours.nearest_rows(rows.where("id < 2"), rows.where("id < 2"), 4).count() == 2
    assert neighbours.nearest_rows(rows.limit(0), rows, 4).count() == 0


@pytest.mark.parametrize(("offset", "size"), [(0, 1), (1e6, 1), (0, 1e25)])
def test_closest_is_exact_for_values_of_any_size(offset, size):
    rng = np.random.default_rng(8)
    rows, ids = offset + size * rng.integers(-9, 9, (500, 3)).astype(float), rng.permutation(500)
    queries, at, distance = neighbours.closest(rows[:300], ids[:300], rows, ids, 3)
    every = ((rows[:300, None] - rows) ** 2).sum(2)
    every[np.arange(300), np.arange(300)] = np.inf
    nearest = np.array([np.lexsort((ids, own))[:3] for own in every])
    assert (queries == np.repeat(np.arange(300), 3)).all() and (at == nearest.ravel()).all()
    assert (distance == np.take_along_axis(every, nearest, 1).ravel()).all()


def test_blocks_do_not_follow_partitions(spark, rows):
    batch_rows = spark.conf.get(neighbours.BATCH_ROWS)
    assert neighbours._packed(rows.repartition(30), "row").count() == 1
    assert neighbours.nearest_rows(rows.repartition(30), rows.repartition(20), 1).count() == 260
    assert spark.conf.get(neighbours.BATCH_ROWS) == batch_rows
