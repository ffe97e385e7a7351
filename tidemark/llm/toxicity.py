"""Toxicity by a word model whose scores do not depend on which group is named.

A logistic regression on words and their beginnings (insults are inflected)
learns from labelled documents. For each of them that mentions a group of
people, a counterpart is made in which the mention names another group. The
fit adds a penalty on the squared difference between the two scores, so a
group's name earns no weight of its own even where it often stands in toxic
documents, and neutral mentions stay clean.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.common import bucket_of, labelled_sample, map_arrow, read_parquet
from tidemark.session import ship_package

THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
# Most labelled documents that a model is fitted on, and most features that it uses.
SAMPLE_ROWS, FEATURES = 20_000, 1_000
SLOTS = 1 << 18
PREFIXES = (3, 4, 5, 6)
RIDGE, COUNTERFACTUAL = 1.0, 100.0

# Names of groups, by kind; a counterpart names the next group of the same kind.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)
SWAP = {name: kind[(i + 1) % len(kind)] for kind in GROUPS for i, name in enumerate(kind)}

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> set[str]:
    """Distinct lower-case words of letters."""
    return set(_WORD.findall(text.lower()))


def slots(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    return [zlib.crc32(x.encode()) % SLOTS for x in (f"{word} ", *[word[:n] for n in PREFIXES if len(word) >= n])]


def counterpart(found: set[str]) -> set[str]:
    """The words with each group's name swapped for another's."""
    return {SWAP.get(w, w) for w in found}


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature slot, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance of a toxic text, from the summed weights of its distinct words."""
        known: dict[str, float] = {}
        totals = np.zeros(len(texts))
        for i, text in enumerate(texts):
            total = self.intercept
            for word in words(text):
                value = known.get(word)
                if value is None:
                    value = known[word] = float(self.weights[slots(word)].sum())
                total += value
            totals[i] = total
        return 1 / (1 + np.exp(-np.clip(totals, -700, 700)))


def fit(x: np.ndarray, gaps: np.ndarray, y: np.ndarray, ridge: float = RIDGE,
        counterfactual: float = COUNTERFACTUAL) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton steps.

    ``gaps`` has the features of each document less those of its counterpart;
    the penalty is ``counterfactual`` times the squared score of each gap.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    w, b = np.zeros(x.shape[1]), float(np.log(share / (1 - share)))
    fixed = ridge * np.eye(x.shape[1]) + counterfactual * gaps.T @ gaps
    loss = lambda w, b: np.logaddexp(0, z := x @ w + b).sum() - y @ z + 0.5 * w @ fixed @ w
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w + b, -700, 700)))
        slope = np.append(x.T @ (p - y) + fixed @ w, (p - y).sum())
        v = np.maximum(p * (1 - p), 1e-6)
        vx = x.T @ v
        curve = np.block([[(x.T * v) @ x + fixed, vx[:, None]], [vx[None], v.sum() + 1e-6]])
        step, now, size = np.linalg.solve(curve, slope), loss(w, b), 1.0
        while size > 1e-4 and loss(w - size * step[:-1], b - size * step[-1]) > now:
            size /= 2
        w, b = w - size * step[:-1], b - size * step[-1]
        if np.abs(size * step).max() < 1e-5:
            break
    return w, b


def fit_toxicity(sample: DataFrame, counterfactual: float = COUNTERFACTUAL) -> ToxicityModel:
    """Fit on the columns ``text`` and ``label`` of a bounded sample.

    First the features that tell the classes apart best are found by document
    counts, then those features alone are gathered for each document.
    Without rows of both classes every score is the share of toxic rows.
    """

    def counts(batches):
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                seen[label.as_py() > 0].update({s for w in words(text.as_py()) for s in slots(w)})
            keys = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()), *[pa.array([c[k] for k in keys], pa.int64()) for c in seen]],
                ["slot", "clean", "toxic"])

    sizes = {r["label"] > 0: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = sizes.get(False, 0), sizes.get(True, 0)
    if not n0 or not n1:
        share = (n1 + 0.5) / (n0 + n1 + 1)
        return ToxicityModel(np.zeros(SLOTS), float(np.log(share / (1 - share))))
    both = F.col("clean") + F.col("toxic")
    gap = F.abs(F.col("toxic") / n1 - F.col("clean") / n0)
    best = map_arrow(sample, counts, "slot int, clean long, toxic long") \
        .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .where(both >= 3).orderBy((gap / F.sqrt(both)).desc(), "slot").limit(FEATURES).collect()
    chosen = sorted({r["slot"] for r in best} | {s for name in SWAP for s in slots(name)[:1]})
    place = {s: i for i, s in enumerate(chosen)}

    def gathered(batches):
        for batch in batches:
            own, other = [], []
            for text in batch.column(0):
                found = words(text.as_py())
                for out, these in ((own, found), (other, counterpart(found))):
                    out.append([place[s] for w in these for s in slots(w) if s in place])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(own, pa.list_(pa.int32())), pa.array(other, pa.list_(pa.int32()))],
                ["label", "own", "other"])

    rows = map_arrow(sample, gathered, "label int, own array<int>, other array<int>").collect()
    x = np.zeros((len(rows), len(chosen)), np.float32)
    gaps = []
    for i, r in enumerate(rows):
        np.add.at(x[i], r["own"], 1)
        if sorted(r["own"]) != sorted(r["other"]):
            gaps.append(x[i].copy())
            np.subtract.at(gaps[-1], r["other"], 1)
    w, b = fit(x, np.array(gaps).reshape(-1, len(chosen)), np.array([float(r["label"] > 0) for r in rows]),
               counterfactual=counterfactual)
    weights = np.zeros(SLOTS)
    weights[chosen] = w
    return ToxicityModel(weights, float(b))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Chance between 0 and 1 that a text is toxic; null counts as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([t.as_py() or "" for t in texts]), pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    The model learns from ``labels`` (doc_id, toxic) outside the held-out
    quarter of ids. Each input row gives one row, with null and repeated ids
    too; an empty text gets the score of a text without known words. Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", bucket_of(F.col("doc_id"), FOLDS) != HELD_OUT,
                                         SAMPLE_ROWS, id_col, text_col))
    return docs.select(F.col(id_col).alias("doc_id"), (bucket_of(F.col(id_col), FOLDS) == HELD_OUT).alias("held_out"),
                       toxicity_score(text_col, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``."""
    return score_toxicity(read_parquet(spark, root, "documents"), read_parquet(spark, root, "labels"))
