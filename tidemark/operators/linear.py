"""Linear and logistic models fitted from aggregated cross-products.

Spark reduces the data to X'WX, X'Wy, y'Wy and the weight total per group in
one aggregation (partial sums per task, then a small merge); the driver only
solves p-by-p systems, where p is the number of model terms. Many bootstrap
replicates are fitted in the same pass. Logistic regression runs iteratively
reweighted least squares, one aggregation per iteration. Its replicates read
each row once, with a small weight for every replicate beside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_sf, norm_sf, t_sf2
from tidemark.functions.random import poisson1_counts
from tidemark.operators.blocks import sum_over
from tidemark.operators.partitioning import ROWS_PER_PARTITION, right_size
from tidemark.session import ship_package

INTERCEPT = "Intercept"
# Rows that meet all replicates at once: few enough for their arrays to stay in a core's cache.
BLOCK_ROWS = 256


def design(terms: Sequence[str]) -> list[Column]:
    """Columns of the design matrix: the intercept, then each term."""
    return [F.lit(1.0)] + [F.col(t).cast("double") for t in terms]


def cross_products(df: DataFrame, x: Sequence[Column], y: Column, weight: Column | None = None,
                   group: Sequence[str] = ()) -> DataFrame:
    """Per group: n (weight total), xx_i_j (i <= j), xy_i and yy."""
    w = weight if weight is not None else F.lit(1.0)
    aggs = [F.sum(w).alias("n")]
    for i in range(len(x)):
        for j in range(i, len(x)):
            aggs.append(F.sum(w * x[i] * x[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(w * x[i] * y).alias(f"xy_{i}"))
    aggs.append(F.sum(w * y * y).alias("yy"))
    return df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)


@dataclass
class Gram:
    n: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float


def to_gram(row, p: int) -> Gram:
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xy = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
    return Gram(float(row["n"] or 0.0), xx, xy, float(row["yy"] or 0.0))


@dataclass
class OlsFit:
    beta: np.ndarray
    se: np.ndarray
    rss: float
    tss: float
    n: float
    p: int

    @property
    def aic(self) -> float:
        return self.n * math.log(self.rss / self.n) + self.n * (math.log(2 * math.pi) + 1) + 2 * (self.p + 1)

    @property
    def r2(self) -> float:
        return 1 - self.rss / self.tss

    @property
    def f_stat(self) -> float:
        return ((self.tss - self.rss) / (self.p - 1)) / (self.rss / (self.n - self.p))

    def t_values(self) -> np.ndarray:
        return self.beta / self.se

    def p_values(self) -> list[float]:
        return [t_sf2(float(t), self.n - self.p) for t in self.t_values()]


def ols_from_gram(g: Gram, keep: Sequence[int] | None = None) -> OlsFit:
    """Least squares on the columns ``keep`` of the design (all by default)."""
    idx = list(range(len(g.xy))) if keep is None else list(keep)
    xx, xy = g.xx[np.ix_(idx, idx)], g.xy[idx]
    beta = np.linalg.solve(xx, xy)
    rss = float(g.yy - 2 * beta @ xy + beta @ xx @ beta)
    ybar = g.xy[0] / g.n
    tss = float(g.yy - g.n * ybar * ybar)
    sigma2 = rss / (g.n - len(idx))
    se = np.sqrt(np.diag(np.linalg.inv(xx)) * sigma2)
    return OlsFit(beta, se, rss, tss, g.n, len(idx))


def ols(df: DataFrame, terms: Sequence[str], target: str) -> tuple[OlsFit, Gram]:
    x = design(terms)
    row = cross_products(df, x, F.col(target).cast("double")).first()
    g = to_gram(row, len(x))
    return ols_from_gram(g), g


@dataclass
class LogitFit:
    beta: np.ndarray
    se: np.ndarray
    deviance: float
    null_deviance: float
    n: float
    iterations: int
    converged: bool

    @property
    def aic(self) -> float:
        return self.deviance + 2 * len(self.beta)

    def z_values(self) -> np.ndarray:
        return self.beta / self.se

    def p_values(self) -> list[float]:
        return [2 * norm_sf(abs(float(z))) for z in self.z_values()]


def _eta(x: Sequence[Column], beta: Sequence[float] | Sequence[Column]) -> Column:
    out = F.lit(0.0)
    for xi, b in zip(x, beta):
        out = out + xi * (b if isinstance(b, Column) else F.lit(float(b)))
    return out


def _irls_columns(x, y, beta, weight):
    eta = _eta(x, beta)
    mu = 1 / (1 + F.exp(-eta))
    var = F.greatest(mu * (1 - mu), F.lit(1e-12))
    z = eta + (y - mu) / var
    w = var if weight is None else var * weight
    return w, z


def _deviance(x, y, beta, weight) -> Column:
    mu = 1 / (1 + F.exp(-_eta(x, beta)))
    mu = F.least(F.greatest(mu, F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = y * F.ln(mu) + (1 - y) * F.ln(1 - mu)
    return F.sum(-2 * ll * (weight if weight is not None else F.lit(1.0)))


def logit(df: DataFrame, terms: Sequence[str], target: str, weight: Column | None = None,
          max_iter: int = 50, tol: float = 1e-9) -> LogitFit:
    """Maximum-likelihood logistic regression of a 0/1 target by IRLS."""
    x = design(terms)
    y = F.col(target).cast("double")
    data = df.select(*[c.alias(f"_x{i}") for i, c in enumerate(x)], y.alias("_y"),
                     (weight if weight is not None else F.lit(1.0)).alias("_w"))
    data = right_size(data)
    xs, ys, ws = [F.col(f"_x{i}") for i in range(len(x))], F.col("_y"), F.col("_w")
    # Start from the intercept-only fit: the log-odds of the weighted mean outcome.
    sy, sw = data.agg(F.sum(ws * ys), F.sum(ws)).first()
    ybar = min(max((sy or 0.0) / (sw or 1.0), 1e-6), 1 - 1e-6)
    beta = np.zeros(len(x))
    beta[0] = math.log(ybar / (1 - ybar))
    converged, it = False, 0
    for it in range(1, max_iter + 1):
        w, z = _irls_columns(xs, ys, beta, ws)
        step_rows = data.select(*xs, w.alias("_iw"), z.alias("_iz"))
        g = to_gram(cross_products(step_rows, xs, F.col("_iz"), F.col("_iw")).first(), len(xs))
        new = np.linalg.solve(g.xx, g.xy)
        step = float(np.max(np.abs(new - beta)))
        beta = new
        if step < tol * (1 + float(np.max(np.abs(beta)))):
            converged = True
            break
    w, _ = _irls_columns(xs, ys, beta, ws)
    step_rows = data.select(*xs, w.alias("_iw"))
    g = to_gram(cross_products(step_rows, xs, F.lit(0.0), F.col("_iw")).first(), len(xs))
    se = np.sqrt(np.diag(np.linalg.inv(g.xx)))
    stats = data.agg(_deviance(xs, ys, beta, ws).alias("dev"), F.sum(ws * ys).alias("sy"), F.sum(ws).alias("n")).first()
    data.unpersist()
    ybar = stats["sy"] / stats["n"]
    null_dev = -2 * (stats["sy"] * math.log(ybar) + (stats["n"] - stats["sy"]) * math.log(1 - ybar))
    return LogitFit(beta, se, float(stats["dev"]), float(null_dev), float(stats["n"]), it, converged)


def likelihood_ratio(full: LogitFit, reduced: LogitFit) -> tuple[float, int, float]:
    lr = reduced.deviance - full.deviance
    dfree = len(full.beta) - len(reduced.beta)
    return lr, dfree, chi2_sf(lr, dfree)


class Weighted(NamedTuple):
    """Rows of a design matrix ``x`` with their outcome ``y`` and how often each replicate (column) drew them."""

    x: np.ndarray
    y: np.ndarray
    weights: np.ndarray


def weighted_blocks(df: DataFrame, terms: Sequence[str], target: str, draws: Column) -> RDD[Weighted]:
    """The rows in cached blocks. ``draws``: an array with a value in [0, 1) for each replicate.

    A weight takes one byte, so a row takes about as many bytes as there are
    replicates. Rows are dealt in small parts, however the table was partitioned.
    """
    spark = df.sparkSession
    ship_package(spark)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = [c.flatten().to_numpy(zero_copy_only=False) for c in batch.slice(at, BLOCK_ROWS).columns[:2]]
                y = batch.column(2).slice(at, BLOCK_ROWS).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([values.tobytes()]) for values in (part[0], y, poisson1_counts(part[1]))], ["x", "y", "weights"])

    def unpack(row) -> Weighted:
        y = np.frombuffer(row["y"], np.float64)
        return Weighted(np.frombuffer(row["x"], np.float64).reshape(len(y), -1), y, np.frombuffer(row["weights"], np.uint8).reshape(len(y), -1))

    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_PARTITION))
    # Rows are dealt before their draws are made.
    rows = df.repartition(tasks).select(F.array(*design(terms)).alias("x"), draws.alias("draws"), F.col(target).cast("double").alias("y"))
    return rows.mapInArrow(pack, "x binary, y binary, weights binary").rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def replicated_logit(blocks: RDD[Weighted], start: Sequence[float], replicates: int, max_iter: int = 25, tol: float = 1e-8
                     ) -> list[tuple[np.ndarray | None, bool]]:
    """Logistic fits of many weighted replicates of the same rows at once.

    Each iteration sums every replicate's X'WX in one pass over the blocks.
    Returns each replicate's coefficients (None when singular) and whether it
    converged.
    """
    p = len(start)
    beta = np.tile(np.array(start, float)[:, None], replicates)
    done, failed = np.zeros(replicates, bool), np.zeros(replicates, bool)
    for _ in range(max_iter):
        active = np.flatnonzero(~done & ~failed)
        if not len(active):
            break

        def products(b: Weighted, now: np.ndarray = beta[:, active], active: np.ndarray = active) -> np.ndarray:
            eta, weights = b.x @ now, b.weights[:, active]
            mu = 1 / (1 + np.exp(-eta))
            var = np.maximum(mu * (1 - mu), 1e-12)
            squares = (b.x[:, :, None] * b.x[:, None, :]).reshape(len(b.x), -1)
            return np.hstack([(weights * var).T @ squares, (weights * (var * eta + b.y[:, None] - mu)).T @ b.x])

        for g, sums in zip(active, sum_over(blocks, products), strict=True):
            try:
                new = np.linalg.solve(sums[:p * p].reshape(p, p), sums[p * p:])
            except np.linalg.LinAlgError:
                failed[g] = True
                continue
            if not np.all(np.isfinite(new)):
                failed[g] = True
                continue
            done[g] = np.max(np.abs(new - beta[:, g])) < tol * (1 + np.max(np.abs(new)))
            beta[:, g] = new
    return [(None if failed[g] else beta[:, g], bool(done[g])) for g in range(replicates)]


def grouped_ols(df: DataFrame, terms: Sequence[str], target: str, weight: Column, group: str
                ) -> dict[int, np.ndarray | None]:
    """Least-squares coefficients of many weighted replicates in one pass."""
    x = design(terms)
    rows = cross_products(df, x, F.col(target).cast("double"), weight, group=[group]).collect()
    out = {}
    for row in rows:
        g = to_gram(row, len(x))
        try:
            out[row[group]] = np.linalg.solve(g.xx, g.xy)
        except np.linalg.LinAlgError:
            out[row[group]] = None
    return out
