import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.operators import sampling
from tidemark.plans import campaigns


def _ordered(ids):
    return sorted(ids, key=lambda i: (int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16), i))


def test_groups_have_exact_sizes_whatever_the_partitioning(spark):
    ids = _ordered(range(5_000))
    for parts in (1, 7):
        drawn = sampling.random_groups(spark.range(5_000).repartition(parts), {"a": 1_234, "none": 0, "b": 700})
        assert {tuple(r) for r in drawn.collect()} == {(i, "a") for i in ids[:1_234]} | {(i, "b") for i in ids[1_234:1_934]}
    with pytest.raises(ValueError, match="only 5000"):
        sampling.random_groups(spark.range(5_000), {"a": 5_001})


def test_rows_with_equal_hashes_are_told_apart_by_id(spark, monkeypatch):
    monkeypatch.setattr(sampling, "md5_order", lambda seed, key: (F.col(key) % 3) * 70_000)
    drawn = sampling.random_groups(spark.range(30), {"a": 4, "b": 13})
    assert {tuple(r) for r in drawn.collect()} == {(i, "a") for i in (0, 3, 6, 9)} | {(i, "b") for i in (*range(12, 30, 3), *range(1, 20, 3))}


def test_retention_groups_take_half_of_a_small_table(spark):
    scores = spark.range(101).select("id", F.lit(1).alias("y_true"), F.rand().alias("proba"))
    ids = _ordered(range(101))
    want = {(i, "campaign") for i in ids[:50]} | {(i, "control") for i in ids[50:100]}
    assert {tuple(r) for r in campaigns.retention_test_groups(scores).collect()} == want
