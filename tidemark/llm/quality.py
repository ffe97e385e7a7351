"""Document quality by regularised quadratic discriminant analysis.

A document becomes a dozen statistics of its characters, words and lines,
transformed so that each class is roughly normal: logarithms of sizes and the
arcsine of square roots of shares. Each class gets a mean and a covariance,
shrunk towards the covariance pooled over both classes and towards its
diagonal. The score is the chance of the good class by the difference of the
two log densities; their Mahalanobis distances use triangular factors that are
computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.common import bucket_of, labelled_sample, read_parquet
from tidemark.session import ship_package

THRESHOLD = 0.3
FOLDS = 5
# Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 50_000
# Weights of the pooled covariance and of its diagonal in each class's covariance.
POOLED_SHARE, DIAGONAL_SHARE = 0.1, 0.05

# Character classes by byte value: upper case, lower case, digit, white space, common punctuation, other ASCII, not ASCII.
_CLASSES = np.array([
    6 if b > 127 else 0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 else 2 if 48 <= b <= 57
    else 3 if b == 32 or 9 <= b <= 13 else 4 if chr(b) in ".,;:'\"()-?" else 5 for b in range(256)])


def statistics(text: str) -> list[float]:
    """Transformed statistics of one text; an empty text has a defined value for each."""
    data = np.frombuffer(text.encode(), np.uint8)
    by_byte = np.bincount(data, minlength=256)
    upper, lower, digits, spaces, points, symbols, other = np.bincount(_CLASSES, by_byte, 7)
    n = max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n_words = max(1, len(words))
    seen = by_byte[by_byte > 0] / n
    share = lambda part, whole: float(np.arcsin(np.sqrt(part / max(1, whole))))
    return [
        float(np.log1p(len(data))),
        float(np.log1p((n - spaces) / n_words)),
        share(upper, upper + lower),
        share(digits, n),
        share(spaces, n),
        share(points, n),
        share(symbols, n),
        share(other, n),
        float(np.log1p(len(set(words))) / np.log1p(n_words)),
        float(np.log1p(len(set(lines))) / np.log1p(len(lines))),
        float(np.log1p(n_words / len(lines))),
        float(-(seen * np.log2(seen)).sum()),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): log share, mean, inverse Cholesky factor and log determinant of the covariance."""

    log_share: np.ndarray
    mean: np.ndarray
    factor: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of statistics."""
        logs = [self.log_share[k] - 0.5 * (((x - self.mean[k]) @ self.factor[k].T) ** 2).sum(1) - 0.5 * self.log_det[k]
                for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QualityModel:
    """Model from each class's row count, sums and sums of products of the statistics.

    A class without rows takes the other's mean, so that only the shares of
    the classes (each counted once more) decide.
    """
    size = sums.shape[1]
    total = max(1.0, counts.sum())
    mean = np.array([sums[k] / counts[k] if counts[k] else sums.sum(0) / total for k in (0, 1)])
    spread = np.array([products[k] - counts[k] * np.outer(mean[k], mean[k]) if counts[k] else np.zeros((size, size))
                       for k in (0, 1)])
    pooled = spread.sum(0) / total + 1e-6 * np.eye(size)
    factor, log_det = [], []
    for k in (0, 1):
        own = spread[k] / counts[k] if counts[k] > size else pooled
        shrunk = (1 - POOLED_SHARE - DIAGONAL_SHARE) * own + POOLED_SHARE * pooled + DIAGONAL_SHARE * np.diag(np.diag(pooled))
        lower = np.linalg.cholesky(shrunk)
        factor.append(np.linalg.inv(lower))
        log_det.append(2 * np.log(np.diag(lower)).sum())
    return QualityModel(np.log((counts + 1) / (total + 2)), mean, np.array(factor), np.array(log_det))


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on the columns ``text`` and ``label``; only each class's sums reach the driver."""
    ship_package(sample.sparkSession)
    size = len(statistics(""))
    rows = sample.select("label", arrow_udf(
        lambda texts: pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64())), "array<double>")(
            "text").alias("x"))
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = rows.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(size)]).alias("sums"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("products")).collect()
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for r in found:
        k = int(r["label"] > 0)
        counts[k], sums[k] = r["n"], r["sums"]
        for (i, j), value in zip(pairs, r["products"], strict=True):
            products[k, i, j] = products[k, j, i] = value
    return fit(counts, sums, products)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Chance between 0 and 1 that a text is of good quality; null counts as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([statistics(t.as_py() or "") for t in texts])))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    The model learns from ``labels`` (doc_id, quality) outside the held-out
    fifth of ids. Each input row gives one row, with null and repeated ids too.
    Without labels every score is a half. Other columns are ignored.
    """
    model = fit_quality(labelled_sample(docs, labels, "quality", bucket_of(F.col("doc_id"), FOLDS) != 0, SAMPLE_ROWS,
                                        id_col, text_col))
    return docs.select(F.col(id_col).alias("doc_id"), (bucket_of(F.col(id_col), FOLDS) == 0).alias("held_out"),
                       quality_score(text_col, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    model = fit_quality(labelled_sample(docs, labels, "quality", bucket_of(F.col("doc_id"), FOLDS) != 0, SAMPLE_ROWS))
    return docs.where(quality_score("text", model) >= THRESHOLD)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents``."""
    return score_quality(read_parquet(spark, root, "documents"), read_parquet(spark, root, "labels"))
