"""Model helpers: held-out accuracy on planted data, threshold choice and resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import models


def test_embedding_classifier_beats_majority(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        label = int(i % 4 == 0)          # class 0 of the target is the minority here
        centre = np.full(8, 1.5 if label else -0.5)
        vec = (centre + rng.normal(size=8)).astype(float)
        rows.append((i, [float(v) for v in vec], 0 if label else 1 + i % 3))
    rows.append((400, None, 2))          # a missing vector gets a null score
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    out = models.embedding_classifier(df, hidden=(16, 8))
    assert out.count() == 401
    assert out.where("vec_id = 400").first().proba is None
    truth = df.select("vec_id", (F.col("label") == 0).cast("int").alias("y"))
    from tidemark.functions.random import uniform
    held = out.join(truth, "vec_id").where(uniform(42, "vec_id") >= 0.8).where(F.col("predicted").isNotNull())
    acc = held.agg(F.avg((F.col("predicted") == F.col("y")).cast("double"))).first()[0]
    majority = held.agg(F.avg((F.col("y") == 0).cast("double"))).first()[0]
    assert acc >= majority


def test_resample_strategies(spark):
    df = spark.createDataFrame([(i, int(i < 20)) for i in range(200)], "record_id long, label int")
    under = models.resample(df, "undersample")
    n1 = under.where("label = 1").count()
    n0 = under.where("label = 0").count()
    assert n1 == 20 and 5 <= n0 <= 45
    over = models.resample(df, "oversample")
    w1 = over.where("label = 1").agg(F.sum("w")).first()[0]
    assert w1 == pytest.approx(180, abs=20)
    weighted = models.resample(df, "class_weight").groupBy("label").agg(F.sum("w").alias("s")).collect()
    sums = {r.label: r.s for r in weighted}
    assert sums[0] == pytest.approx(sums[1])
