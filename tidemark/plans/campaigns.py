"""Retention-campaign economics on a scored table (id, y_true, proba).

Users are ranked by score (highest first, ties by id). Targeting the first n
users reaches TP(n) churners; an offer of cost c is accepted with
probability p, and a retained churner is worth the monthly income. The
ranking is one range-bucketed ordinal with a running churner count
(tidemark.operators.ordered), shared by every scenario.

Finding the best audience size for many (slope, cost) scenarios does not
cross the scenarios with all rows: the gain ``a * TP(n) - c * n`` is linear in
(n, TP(n)), so its maximum lies on the upper hull of those points. Each range
bucket keeps only its own hull (a bucket is bounded in size), and only the
surviving points meet the scenario grid.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import _BUCKET, global_ordinal
from tidemark.operators.sampling import random_groups
from tidemark.plans.metrics import score_levels
from tidemark.sources.tables import read_table

# Monthly income of a retained user.
INCOME = 10.0
# User base the per-user gain is scaled to.
USER_BASE = 50_000_000
# Acceptance slopes of the offer.
SLOPES = (0.1, 0.2, 0.3)


def rank_users(scored: DataFrame, label: str = "y_true", score: str = "proba", key: str = "id") -> DataFrame:
    """Rows with ``rank`` 1..N (score descending, ties by key) and ``tp`` =
    churners among the first ``rank`` rows."""
    return global_ordinal(scored, [(score, False), (key, True)], name="rank",
                          sums={"tp": (F.col(label) == 1).cast("long")})


def acceptance(cost, slope, cost_threshold: float = 2.0):
    """Share of targeted users who accept an offer of ``cost``:
    ``1 / (1 + exp(-(2 * cost / cost_threshold - 1) / slope))``."""
    return 1.0 / (1.0 + F.exp(-((2 * cost / cost_threshold) - 1) / slope))


def campaign_impact(scored: DataFrame, income: float = INCOME, cost: float = 1.0, p: float = 0.5,
                    steps: int = 20) -> DataFrame:
    """Gain of targeting the top ``i / steps`` share, for i = 1..steps."""
    ranked = rank_users(scored)
    total = scored.agg(F.count("*")).scalar()
    spark = scored.sparkSession
    tops = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("_i"))
    # n = floor(N * i / steps) in integer arithmetic.
    plan = tops.select("_i", total.alias("_N"), F.floor(total * F.col("_i") / steps).cast("bigint").alias("n"))
    at_n = ranked.select(F.col("rank").alias("n"), "tp")
    out = plan.join(at_n, "n", "left").select(
        (F.col("_i") / steps).alias("top"), "n", F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"), "_N")
    gain = F.col("tp") * p * income - F.col("n") * cost
    return out.select("top", "n", "tp", gain.alias("gain"), (gain / F.col("_N")).alias("gain_per_user"))


def campaign_losses(scored: DataFrame, top: float = 0.2, p: float = 0.5) -> DataFrame:
    """Churners the campaign still loses: every churner outside the targeted
    first n, plus the floor(TP * (1 - p)) highest-ranked targeted churners."""
    ranked = rank_users(scored)
    n = scored.agg(F.floor(F.count("*") * F.lit(top)).cast("bigint")).scalar()
    tp = ranked.where(F.col("rank") <= n).agg(F.max("tp")).scalar()
    k = F.floor(F.coalesce(tp, F.lit(0)) * (1 - p)).cast("bigint")
    positives = ranked.where(F.col("y_true") == 1)
    return positives.where((F.col("rank") > n) | (F.col("tp") <= k)).select("id")


def _upper_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    """Points of (n, tp) that are not strictly below the upper hull; collinear
    points stay so ties keep every candidate."""
    pdf = pdf.sort_values("n")
    xs, ys = pdf["n"].to_numpy(), pdf["tp"].to_numpy()
    hull: list[int] = []
    for i in range(len(xs)):
        while len(hull) >= 2:
            o, a = hull[-2], hull[-1]
            cross = (xs[a] - xs[o]) * (ys[i] - ys[o]) - (ys[a] - ys[o]) * (xs[i] - xs[o])
            if cross > 0:
                hull.pop()
            else:
                break
        hull.append(i)
    return pd.DataFrame({"n": xs[hull].astype(np.int64), "tp": ys[hull].astype(np.int64)})


def gain_candidates(scored: DataFrame) -> DataFrame:
    """Audience sizes that can maximise a campaign gain for some scenario:
    n = 0 and the upper-hull points of (n, TP(n)) at churner rows."""
    ranked = rank_users(scored)
    points = ranked.where(F.col("y_true") == 1).select(_BUCKET, F.col("rank").alias("n"), "tp")
    hulls = points.groupBy(_BUCKET).applyInPandas(_upper_hull, "n long, tp long")
    zero = scored.sparkSession.createDataFrame([(0, 0)], "n long, tp long")
    return hulls.unionByName(zero)


def best_depth(scored: DataFrame, scenarios: list[tuple[float, float]], income: float = INCOME) -> DataFrame:
    """For each scenario (k, cost): the smallest n with the highest gain per user.

    Scenarios are a parameter grid fixed by the caller; each candidate
    audience size is expanded over it with a literal array, no join."""
    total = scored.agg(F.count("*")).scalar()
    grid_values = F.array(*[F.struct(F.lit(float(k)).alias("k"), F.lit(float(c)).alias("cost")) for k, c in scenarios])
    grid = gain_candidates(scored).select("n", "tp", total.alias("_N"), F.explode(grid_values).alias("_s")).select(
        "n", "tp", "_N", "_s.k", "_s.cost").withColumn("_p", acceptance(F.col("cost"), F.col("k")))
    gain = (F.col("tp") * F.col("_p") * income - F.col("n") * F.col("cost")) / F.col("_N")
    scored_grid = grid.withColumn("gain", gain)
    best = scored_grid.groupBy("k", "cost", "_N").agg(
        F.max(F.struct(F.col("gain"), (-F.col("n")).alias("neg_n"))).alias("_b"))
    return best.select("k", "cost", (-F.col("_b.neg_n")).alias("best_n"), F.col("_b.gain").alias("gain_per_user"),
                       "_N")


def campaign_depth_plan(scored: DataFrame, costs: int = 49, user_base: int = USER_BASE) -> DataFrame:
    spark = scored.sparkSession
    scenarios = [(k, i / 10) for k in SLOPES for i in range(1, costs + 1)]
    best = best_depth(scored, scenarios)
    return best.select("k", "cost", "best_n", (F.col("best_n") / F.col("_N")).alias("best_top"), "gain_per_user",
                       (F.col("gain_per_user") * user_base).alias("total_gain"))


def best_campaign_offer(scored: DataFrame, max_cost_cents: int = 200, user_base: int = USER_BASE) -> DataFrame:
    """Per slope, the (cost, n) with the highest gain; ties to the smaller
    cost, then the smaller n."""
    spark = scored.sparkSession
    scenarios = [(k, i / 100) for k in SLOPES for i in range(0, max_cost_cents + 1)]
    best = best_depth(scored, scenarios)
    per_k = best.groupBy("k").agg(F.max(F.struct(F.col("gain_per_user"), (-F.col("cost")).alias("nc"),
                                                 (-F.col("best_n")).alias("nn"))).alias("_b"))
    return per_k.select("k", (-F.col("_b.nc")).alias("best_cost"), (-F.col("_b.nn")).alias("best_n"),
                        F.col("_b.gain_per_user").alias("gain_per_user"),
                        (F.col("_b.gain_per_user") * user_base).alias("total_gain"))


def auc_sensitivity(scored: DataFrame, limit: int = 400) -> DataFrame:
    """ROC-AUC after removing the m highest-scored negatives, m = 0..limit.

    Each negative contributes the positives scored above it plus half of
    those tied with it; removing the first m subtracts a running sum of those
    contributions. Only the first ``limit`` negatives are ever read.
    """
    levels = score_levels(scored)
    totals = levels.agg(F.struct(F.sum("pos").alias("P"), F.sum("neg").alias("Q"),
                                 F.sum(F.col("neg") * (F.col("pos_above") + 0.5 * F.col("pos"))).alias("S"))).scalar()
    top_neg = scored.where(F.col("y_true") != 1).orderBy(F.col("proba").desc(), F.col("id").asc()).limit(limit)
    contrib = top_neg.join(F.broadcast(levels.select("proba", "pos", "pos_above")), "proba").select(
        "proba", "id", (F.col("pos_above") + 0.5 * F.col("pos")).alias("_c"))
    # At most ``limit`` rows: a window without partitioning is fine here.
    w = Window.orderBy(F.col("proba").desc(), F.col("id").asc())
    removed = contrib.select(F.row_number().over(w).alias("m"), F.sum("_c").over(w).alias("_removed"))
    zero = scored.sparkSession.createDataFrame([(0, 0.0)], "m int, _removed double")
    steps = removed.unionByName(zero)
    auc = F.try_divide(totals["S"] - F.col("_removed"), totals["P"] * (totals["Q"] - F.col("m")))
    with_auc = steps.select(F.col("m").cast("int").alias("m"), auc.alias("auc"))
    base = with_auc.where(F.col("m") == 1).agg(F.max("auc")).scalar()
    return with_auc.select("m", "auc", (100 * (F.col("auc") / base - 1)).alias("gain_pct"))


# Bootstrap of the median score gap ------------------------------------------------------------

def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    """Median (mean of the two middle values when the size is even) of a
    sample given as sorted distinct values with counts."""
    n = int(counts.sum())
    cum = np.cumsum(counts)
    lo = values[np.searchsorted(cum, (n + 1) // 2)]
    hi = values[np.searchsorted(cum, n // 2 + 1)]
    return float((lo + hi) / 2)


def _resample_medians(seed: int, per_block: int):
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        arm, block = int(pdf["arm"].iloc[0]), int(pdf["block"].iloc[0])
        values = pdf["value"].to_numpy()
        counts = pdf["cnt"].to_numpy()
        n = int(counts.sum())
        rng = np.random.default_rng([seed, arm, block])
        draws = rng.multinomial(n, counts / n, size=per_block)
        meds = [_weighted_median(values, d) for d in draws]
        reps = block * per_block + np.arange(per_block)
        return pd.DataFrame({"arm": arm, "rep": reps, "median": meds})
    return draw


def bootstrap_median_gap(scored: DataFrame, reps: int = 1000, seed: int = 42, blocks: int = 20,
                         label: str = "y_true", score: str = "proba") -> DataFrame:
    """Median score of churners minus that of the others, with a 2.5-97.5%
    bootstrap interval; each arm is resampled independently at its own size.

    A resample of an arm is a multinomial draw over its distinct scores, so
    each task holds one arm's distinct score levels, not its rows; the
    replicates are split into ``blocks`` independent tasks per arm.
    """
    arms = scored.select(F.col(label).cast("int").alias("arm"), F.col(score).alias("value"))
    exact = arms.groupBy("arm").agg(F.median("value").alias("_m"))
    diff = exact.agg((F.max(F.when(F.col("arm") == 1, F.col("_m"))) - F.max(F.when(F.col("arm") == 0, F.col("_m"))))
                     .alias("diff"))
    levels = arms.groupBy("arm", "value").agg(F.count("*").alias("cnt"))
    per_block = math.ceil(reps / blocks)
    blocked = levels.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    medians = blocked.groupBy("arm", "block").applyInPandas(
        _resample_medians(seed, per_block), "arm int, rep long, median double").where(F.col("rep") < reps)
    gaps = (medians.where(F.col("arm") == 1).alias("a").join(medians.where(F.col("arm") == 0).alias("b"), "rep")
            .select((F.col("a.median") - F.col("b.median")).alias("g")))
    bounds = gaps.agg(F.struct(F.percentile("g", 0.025).alias("lo"), F.percentile("g", 0.975).alias("hi"))).scalar()
    return diff.select("diff", bounds["lo"].alias("lo"), bounds["hi"].alias("hi"))


# Jobs over a folder of raw tables ---------------------------------------------------------------

def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_scores")


def campaign_impact_job(spark, root):
    return campaign_impact(_scores(spark, root))


def campaign_losses_job(spark, root):
    return campaign_losses(_scores(spark, root))


def campaign_depth_plan_job(spark, root):
    return campaign_depth_plan(_scores(spark, root))


def best_campaign_offer_job(spark, root):
    return best_campaign_offer(_scores(spark, root))


def auc_sensitivity_job(spark, root):
    return auc_sensitivity(_scores(spark, root))


def bootstrap_median_gap_job(spark, root):
    return bootstrap_median_gap(_scores(spark, root))


def roc_auc_job(spark, root):
    from tidemark.plans.metrics import roc_auc
    return roc_auc(_scores(spark, root))


def classification_metrics_job(spark, root):
    from tidemark.plans.metrics import classification_metrics
    return classification_metrics(_scores(spark, root))


def retention_test_groups(scores: DataFrame, size: int = 4_000, seed: int = 42) -> DataFrame:
    """Two separate random groups for a retention test, ``id`` and ``arm``: one gets the campaign, one is left alone.

    Both have ``size`` users, or half of all users each if there are fewer.
    """
    each = min(size, scores.count() // 2)
    return random_groups(scores.select("id"), {"campaign": each, "control": each}, seed)


def retention_test_groups_job(spark, root):
    return retention_test_groups(read_table(spark, root, "campaign_scores"))
