"""Models fitted from Spark-aggregated cross-products agree with NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.random import poisson1, uniform
from tidemark.operators.linear import logit, ols, replicated_logit, weighted_blocks
from tidemark.plans import regression


@pytest.fixture(scope="module")
def castings(spark):
    rng = np.random.default_rng(5)
    n = 120
    x = rng.normal(size=(n, 6)) * 0.1 + 0.5
    y = 1.0 + x @ np.array([2.0, -1.0, 0.5, 0.0, 3.0, -2.0]) + rng.normal(size=n) * 0.05
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    rows.append((n, None, 0.5, 0.5, 0.5, 0.5, 0.5, 1.0))  # incomplete row, left out of the fit
    schema = "melt_id long, C double, Si double, P double, Ni double, Cu double, Al double, castability double"
    return spark.createDataFrame(rows, schema), x, y


def test_ols_matches_numpy(castings):
    df, x, y = castings
    table = {r.term: r for r in regression.castability_model(df).collect()}
    X = np.column_stack([np.ones(len(y)), x])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    n, p = X.shape
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * rss[0] / (n - p))
    for i, term in enumerate(["Intercept", "C", "Si", "P", "Ni", "Cu", "Al"]):
        assert table[term].estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert table[term].std_error == pytest.approx(se[i], rel=1e-6)
    aic = n * math.log(rss[0] / n) + n * (math.log(2 * math.pi) + 1) + 2 * (p + 1)
    assert table["C"].aic == pytest.approx(aic)
    assert table["C"].n_rows == n


def test_stepwise_drops_null_term(castings):
    df, _, _ = castings
    kept = {r.term for r in regression.stepwise_backward(df).collect()}
    assert "Intercept" in kept and "C" in kept and "Cu" in kept


def test_bootstrap_interval_covers_estimate(castings):
    df, _, _ = castings
    for r in regression.ols_bootstrap(df, replicates=200).collect():
        assert r.lo < r.estimate < r.hi and r.failed_fits == 0


def test_logit_matches_numpy_irls(spark):
    rng = np.random.default_rng(2)
    n = 400
    x = rng.normal(size=(n, 2))
    p = 1 / (1 + np.exp(-(0.3 + x @ np.array([1.5, -0.7]))))
    y = (rng.uniform(size=n) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    fit = logit(df, ["a", "b"], "y")
    X = np.column_stack([np.ones(n), x])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ beta))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (y - mu))
    mu = 1 / (1 + np.exp(-X @ beta))
    dev = -2 * np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu))
    assert fit.beta == pytest.approx(beta, rel=1e-6)
    assert fit.deviance == pytest.approx(dev, rel=1e-8)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (mu * (1 - mu))[:, None]))))
    assert fit.se == pytest.approx(se, rel=1e-5)
    assert fit.converged


def test_anova_type2_matches_numpy(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(80):
        furnace = "EAF" if i % 3 else "open-hearth"
        c0, c1 = 0.5 + rng.uniform() * 0.3, 0.2 + rng.uniform() * 0.1
        items = 100
        defects = int(10 + 20 * (c0 - c1) + (5 if furnace == "EAF" else 0) + rng.integers(0, 5))
        rows.append((i, furnace, items, defects, c0, c1))
    df = spark.createDataFrame(rows, "melt_id long, furnace string, n_items int, n_defects int, C_0 double, C_1 double")
    got = {r.source: r for r in regression.deoxidation_anova(df).collect()}
    y = np.array([r[3] / r[2] for r in rows])
    d = np.array([r[4] - r[5] for r in rows])
    f = np.array([1.0 if r[1] == "open-hearth" else 0.0 for r in rows])

    def rss(*cols):
        X = np.column_stack([np.ones(len(y)), *cols])
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        return float(np.sum((y - X @ beta) ** 2))

    assert got["deoxid"].sum_sq == pytest.approx(rss(f) - rss(d, f), rel=1e-6)
    assert got["furnace"].sum_sq == pytest.approx(rss(d) - rss(d, f), rel=1e-6)
    assert got["deoxid:furnace"].sum_sq == pytest.approx(rss(d, f) - rss(d, f, d * f), rel=1e-5, abs=1e-12)
    assert got["Residual"].df == len(y) - 4


def _forecast_rows(spark, rng, n):
    x = rng.normal(1, 0.1, (n, 6))
    y = 2 + x[:, :5] @ np.array([1.0, -2.0, 0.5, 3.0, 0.0]) + rng.normal(0, 0.01, n)
    return x, y, "C double, Si double, P double, Ni double, Cu double, Al double, castability double"


def test_forecast_leaves_out_outlying_trials(spark):
    x, y, schema = _forecast_rows(spark, np.random.default_rng(5), 80)
    x[3, 4], y[3] = 9.0, 500.0  # outlying in copper, which is no term of the fit
    trials = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], schema)
    melts = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x[:10])] + [(10, None, 1.0, 1.0, 1.0, 1.0, 1.0),
                                  (11, 50.0, 1.0, 1.0, 1.0, 1.0, 1.0)], "melt_id long, " + schema.rsplit(",", 1)[0])
    found = {r.melt_id: r for r in regression.castability_forecast(trials, melts).collect()}
    lo, hi = np.percentile(x, [25, 75], axis=0)
    keep = ((x >= lo - 1.5 * (hi - lo)) & (x <= hi + 1.5 * (hi - lo))).all(axis=1)
    design = np.column_stack([np.ones(80), x[:, [0, 1, 2, 3, 5]]])
    beta = np.linalg.lstsq(design[keep], y[keep], rcond=None)[0]
    assert [found[i].predicted for i in range(10)] == pytest.approx(list(design[:10] @ beta))
    assert (found[10].predicted, found[10].in_range) == (None, None)
    assert found[11].predicted is not None and found[11].in_range is False


def test_forecast_needs_trials_that_determine_it(spark):
    x, y, schema = _forecast_rows(spark, np.random.default_rng(6), 40)
    x[:, 1] = 2 * x[:, 0]
    trials = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], schema)
    melts = trials.drop("castability").withColumn("melt_id", F.lit(1).cast("long"))
    for rows in (trials, trials.limit(0)):
        assert {tuple(r)[1:] for r in regression.castability_forecast(rows, melts).collect()} == {(None, None)}


def test_replicated_logit_reads_each_row_once(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=600)
    y = (rng.uniform(size=600) < 1 / (1 + np.exp(-x))).astype(float)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y double")
    draw = lambda r: uniform(7, "id", r)
    blocks = weighted_blocks(df, ["x"], "y", F.transform(F.sequence(F.lit(0), F.lit(4)), draw))
    assert blocks.map(lambda b: b.weights.nbytes).sum() == 600 * 5
    for r, (beta, converged) in enumerate(replicated_logit(blocks, [0.0, 0.0], 5)):
        fit = logit(df.withColumn("w", poisson1(draw(F.lit(r))).cast("double")), ["x"], "y", F.col("w"))
        assert converged and beta == pytest.approx(fit.beta, rel=1e-6)
    blocks.unpersist()
