"""Churn screening and preparation on small hand-built tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import churn

TEXT = ["Var191", "Var192"]
NUM = ["Var1", "Var2", "Var3"]


def _table(spark, rows):
    schema = "record_id long, Var1 double, Var2 double, Var3 double, Var191 string, Var192 string, label int"
    return spark.createDataFrame(rows, schema)


def _rows():
    out = []
    for i in range(40):
        label = 1 if i % 4 in (0, 1) else 0
        v191 = "a" if i % 2 == 0 else ("b" if i % 3 else None)
        out.append((i, float(i) if i % 5 else None, 3.0, None, v191, "x" if i < 38 else "y", label))
    return out


def test_useless_columns(spark):
    df = _table(spark, _rows()).drop("label")
    got = {r.column: r.reason for r in churn.useless_columns(df, NUM, TEXT).collect()}
    assert got == {"Var2": "constant", "Var3": "all_null"}


def test_chi_square_matches_hand_computation(spark):
    rows = _rows()
    df = _table(spark, rows)
    got = {r.column: r for r in churn.chi_square_screen(df, TEXT).collect()}
    obs = np.zeros((2, 2))
    for r in rows:
        if r[4] is not None:
            obs["ab".index(r[4]), 1 - r[6]] += 1
    n = obs.sum()
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / n
    diff = np.abs(obs - exp)
    chi2 = float((((diff - np.minimum(0.5, diff)) ** 2) / exp).sum())
    r = got["Var191"]
    assert r.usable and r.df == 1
    assert r.chi2 == pytest.approx(chi2)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-6)
    assert r.cramers_v == pytest.approx(math.sqrt(chi2 / n))
    assert r.p_adjust == pytest.approx(r.p_value)
    # Var192 has a level seen twice only: half its cells are small.
    assert not got["Var192"].usable and got["Var192"].chi2 is None


def test_split_and_folds_are_stratified(spark):
    df = _table(spark, _rows())
    split = churn.split_rows(df).collect()
    for label, size in ((1, 20), (0, 20)):
        tests = [r for r in split if r.label == label and r.split == "test"]
        assert len(tests) == math.floor(0.2 * size)
    folds = churn.stratified_folds(df).collect()
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r.label == label and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = churn.split_rows(df).collect()
    assert sorted(split) == sorted(again)


def test_helmert_codes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "record_id long, Var191 string")
    got = {}
    for r in churn.helmert_encode(df, ["Var191"]).collect():
        got.setdefault(r.record_id, {})[r.j] = r.value
    # Levels in text order: a, b, c, missing.
    assert got[1] == {1: -1, 2: -1, 3: -1}
    assert got[2] == {1: 1, 2: -1, 3: -1}
    assert got[3] == {1: 0, 2: 2, 3: -1}
    assert got[4] == {1: 0, 2: 0, 3: 3}


def test_helmert_codes_of_a_small_input_use_many_tasks(spark):
    df = spark.createDataFrame([(i, f"level {i}") for i in range(200)], "record_id long, Var191 string").coalesce(1)
    found = churn.helmert_encode(df, ["Var191"])
    assert found.groupBy(F.spark_partition_id()).count().count() > 1
    assert found.count() == 200 * 199


def test_impute_and_scale_uses_training_rows(spark):
    rows = [(i, float(i), None, None, None, "z", i % 2) for i in range(10)]
    df = _table(spark, rows)
    splits = spark.createDataFrame([(i, "train" if i < 8 else "test") for i in range(10)], "record_id long, split string")
    long = churn.impute_and_scale(df, splits, NUM, TEXT)
    vals = {r.record_id: r.num_value for r in long.where(F.col("column") == "Var1").collect()}
    train = np.arange(8, dtype=float)
    assert vals[9] == pytest.approx((9 - train.mean()) / train.std())
    assert long.where(F.col("column") == "Var2").count() == 0
    texts = {r.text_value for r in long.where(F.col("column") == "Var191").collect()}
    assert texts == {"missing"}


def test_select_by_mcc_perfect_indicator(spark):
    rows = [(i, None, None, None, "hit" if i % 4 == 0 else "miss", None, 1 if i % 4 == 0 else 0) for i in range(20)]
    got = churn.select_by_mcc(_table(spark, rows), TEXT, top=1).collect()
    assert len(got) == 1 and abs(got[0].mcc) == pytest.approx(1.0)
