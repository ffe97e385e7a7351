"""Regression and process models for castings and melts.

Castability is modelled by ordinary least squares on chemistry; defect risk
by logistic regression on ladle chemistry; defect rate by a two-factor
analysis of variance. Every model is fitted from cross-products that Spark
aggregates in one pass (see ``tidemark.operators.linear``), so the data never
leaves the executors; bootstraps weight each row by a Poisson(1) count drawn
from a hash of (seed, melt, replicate) and fit all replicates in the same
aggregation.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.distributions import f_sf
from tidemark.functions.random import poisson1, uniform
from tidemark.operators.linear import (INTERCEPT, cross_products, design, grouped_ols, likelihood_ratio, logit, ols,
                                       ols_from_gram, replicated_logit, to_gram, weighted_blocks)
from tidemark.plans.steel import defect_rate, fences, to_long
from tidemark.sources.tables import read_table

CAST_TERMS = ["C", "Si", "P", "Ni", "Cu", "Al"]
FORECAST_TERMS = ["C", "Si", "P", "Ni", "Al"]
# Readings on a fence count as inside, whatever the rounding of its last digits.
FENCE_SLACK = 1e-9
LADLE_TERMS = ["C_3", "Mn_3", "Si_3", "P_3", "S_3", "Cr_3", "Ti_3", "Al_3"]
SULPHUR = "S_3"
RISK_CUT = 0.15
REPLICATES = 1000
SEED = 42
# Odds ratio is reported per this increase of sulphur (weight percent).
SULPHUR_STEP = 0.001


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(F.lit(True) if not cols else
                    F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))


def castability_rows(castings: DataFrame, terms: list[str] = CAST_TERMS, target: str = "castability") -> DataFrame:
    return complete_rows(castings, terms + [target])


def _coef_table(spark: SparkSession, names: list[str], cols: dict[str, list], schema: str) -> DataFrame:
    rows = [tuple([names[i]] + [cols[k][i] for k in cols]) for i in range(len(names))]
    return spark.createDataFrame(rows, schema)


def castability_model(castings: DataFrame, terms: list[str] = CAST_TERMS, target: str = "castability") -> DataFrame:
    """OLS coefficient table with standard errors, t and p-values, R squared,
    F statistic and Gaussian AIC."""
    rows = castability_rows(castings, terms, target)
    fit, _ = ols(rows, terms, target)
    names = [INTERCEPT] + terms
    k = len(names)
    return _coef_table(rows.sparkSession, names, {
        "estimate": [float(b) for b in fit.beta], "std_error": [float(s) for s in fit.se],
        "t_value": [float(t) for t in fit.t_values()], "p_value": fit.p_values(),
        "r2": [fit.r2] * k, "f_stat": [fit.f_stat] * k, "aic": [fit.aic] * k, "n_rows": [int(fit.n)] * k},
        "term string, estimate double, std_error double, t_value double, p_value double, r2 double, "
        "f_stat double, aic double, n_rows bigint")


def stepwise_backward(castings: DataFrame, terms: list[str] = CAST_TERMS, target: str = "castability"
                      ) -> DataFrame:
    """Backward elimination by AIC: drop the term whose removal lowers AIC
    most while it is strictly lower; the intercept stays. All candidate
    models come from the one aggregated cross-product matrix."""
    rows = castability_rows(castings, terms, target)
    _, gram = ols(rows, terms, target)
    keep = list(range(len(terms) + 1))
    current = ols_from_gram(gram, keep)
    while len(keep) > 1:
        trials = [(ols_from_gram(gram, [i for i in keep if i != drop]), drop) for drop in keep[1:]]
        best, drop = min(trials, key=lambda t: t[0].aic)
        if best.aic < current.aic:
            keep = [i for i in keep if i != drop]
            current = best
        else:
            break
    names = [([INTERCEPT] + terms)[i] for i in keep]
    return _coef_table(rows.sparkSession, names, {
        "estimate": [float(b) for b in current.beta], "std_error": [float(s) for s in current.se],
        "p_value": current.p_values(), "aic": [current.aic] * len(names)},
        "term string, estimate double, std_error double, p_value double, aic double")


def castability_forecast(castings: DataFrame, melts: DataFrame, terms: list[str] = FORECAST_TERMS,
                         screened: list[str] = CAST_TERMS, target: str = "castability") -> DataFrame:
    """Castability of every melt by its final chemistry, fitted on trials without outlying readings.

    ``predicted`` is null for a melt without all readings, or for all melts if
    the trials don't determine every coefficient. ``in_range`` tells whether
    each reading lies within those of the trials.
    """
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    trials = castings.select(*screened, target).where(reduce(Column.__and__, map(known, [*screened, target])))
    limits = {r["column"]: r for r in fences(to_long(trials, [], screened), ["column"]).collect()}
    if limits:
        trials = trials.where(reduce(Column.__and__, [
            F.col(c).between(limits[c].lo - FENCE_SLACK, limits[c].hi + FENCE_SLACK) for c in screened]))
    stats = trials.agg(*[f(t).alias(f"{f.__name__}_{t}") for t in terms for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()
    scaled = [(F.col(t) - F.lit(stats[f"avg_{t}"])) / F.lit(stats[f"stddev_pop_{t}"]) for t in terms]
    predicted = F.lit(None).cast("double")
    if all(stats[f"stddev_pop_{t}"] for t in terms):
        columns = [F.lit(1.0), *scaled]
        gram = to_gram(cross_products(trials, columns, F.col(target)).first(), len(columns))
        # Of standardised terms, so that a dependent one shows as a rank too low.
        if np.linalg.matrix_rank(gram.xx / gram.n, tol=1e-9, hermitian=True) == len(columns):
            beta = np.linalg.solve(gram.xx, gram.xy)
            value = reduce(Column.__add__, [F.lit(float(b)) * c for b, c in zip(beta, columns, strict=True)])
            predicted = F.when(reduce(Column.__and__, map(known, terms)), value)
    inside = reduce(Column.__and__, [F.col(t).between(stats[f"min_{t}"], stats[f"max_{t}"]) for t in terms])
    return melts.select("melt_id", *terms, predicted.alias("predicted")).select(
        "melt_id", "predicted", F.when(F.col("predicted").isNotNull(), inside).alias("in_range"))


def castability_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return castability_forecast(read_table(spark, root, "castings"), read_table(spark, root, "melts"))


def replicate_rows(rows: DataFrame, key: str, replicates: int, seed: int) -> DataFrame:
    """Each row once per replicate with a Poisson(1) weight from (seed, key,
    replicate); zero weights are dropped."""
    rep = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_rep"))
    rep = rep.withColumn("_bw", poisson1(uniform(seed, key, "_rep")).cast("double"))
    return rep.where(F.col("_bw") > 0)


def _percentiles(values: list[float]) -> tuple[float, float]:
    arr = np.array(values)
    return float(np.percentile(arr, 2.5)), float(np.percentile(arr, 97.5))


def ols_bootstrap(castings: DataFrame, terms: list[str] = CAST_TERMS, target: str = "castability",
                  replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """Full-data estimates with 2.5% and 97.5% bootstrap percentiles."""
    rows = castability_rows(castings, terms, target)
    fit, _ = ols(rows, terms, target)
    fits = grouped_ols(replicate_rows(rows, "melt_id", replicates, seed), terms, target, F.col("_bw"), "_rep")
    good = [b for b in fits.values() if b is not None]
    failed = replicates - len(good)
    names = [INTERCEPT] + terms
    lo_hi = [_percentiles([float(b[i]) for b in good]) for i in range(len(names))]
    return _coef_table(rows.sparkSession, names, {
        "estimate": [float(b) for b in fit.beta], "lo": [x[0] for x in lo_hi], "hi": [x[1] for x in lo_hi],
        "failed_fits": [failed] * len(names)}, "term string, estimate double, lo double, hi double, failed_fits int")


def term_contributions(castings: DataFrame, terms: list[str] = CAST_TERMS, target: str = "castability"
                       ) -> DataFrame:
    """Per casting and term: value, coefficient * value and the prediction."""
    rows = castability_rows(castings, terms, target)
    fit, _ = ols(rows, terms, target)
    coef = {t: float(b) for t, b in zip(terms, fit.beta[1:])}
    pred = F.lit(float(fit.beta[0]))
    for t in terms:
        pred = pred + F.lit(coef[t]) * F.col(t)
    items = [F.struct(F.lit(t).alias("term"), F.col(t).cast("double").alias("value"),
                      (F.lit(coef[t]) * F.col(t)).alias("contribution")) for t in terms]
    return rows.select("melt_id", pred.alias("prediction"), F.explode(F.array(*items)).alias("kv")).select(
        "melt_id", "kv.term", "kv.value", "kv.contribution", "prediction")


def defect_rows(melts: DataFrame, terms: list[str] = LADLE_TERMS, cut: float = RISK_CUT) -> DataFrame:
    """Melts with a known defect rate and complete ladle chemistry; y = 1
    when the rate is above ``cut``."""
    rate = defect_rate(melts)
    out = melts.select("melt_id", *terms, rate.alias("defect_rate")).where(F.col("defect_rate").isNotNull())
    return complete_rows(out, terms).withColumn("y", (F.col("defect_rate") > cut).cast("double"))


def defect_logit(melts: DataFrame, terms: list[str] = LADLE_TERMS) -> DataFrame:
    rows = defect_rows(melts, terms)
    fit = logit(rows, terms, "y")
    names = [INTERCEPT] + terms
    k = len(names)
    return _coef_table(rows.sparkSession, names, {
        "estimate": [float(b) for b in fit.beta], "std_error": [float(s) for s in fit.se],
        "z_value": [float(z) for z in fit.z_values()], "p_value": fit.p_values(),
        "deviance": [fit.deviance] * k, "null_deviance": [fit.null_deviance] * k, "aic": [fit.aic] * k,
        "n_rows": [int(fit.n)] * k},
        "term string, estimate double, std_error double, z_value double, p_value double, deviance double, "
        "null_deviance double, aic double, n_rows bigint")


def defect_likelihood_ratio(melts: DataFrame, terms: list[str] = LADLE_TERMS, reduced_terms: list[str] = None
                            ) -> DataFrame:
    reduced_terms = reduced_terms or [SULPHUR]
    rows = defect_rows(melts, terms).cache()
    full, reduced = logit(rows, terms, "y"), logit(rows, reduced_terms, "y")
    lr, dfree, p = likelihood_ratio(full, reduced)
    rows.unpersist()
    return melts.sparkSession.createDataFrame(
        [(full.deviance, reduced.deviance, dfree, lr, p)],
        "deviance_full double, deviance_reduced double, df int, lr double, p_value double")


def sulphur_odds_bootstrap(melts: DataFrame, terms: list[str] = LADLE_TERMS, replicates: int = REPLICATES,
                           seed: int = SEED, step: float = SULPHUR_STEP) -> DataFrame:
    """Bootstrap of the sulphur-only logistic model: mean slope, its 2.5% and
    97.5% percentiles and the odds ratio per ``step`` of sulphur."""
    rows = defect_rows(melts, terms).select("melt_id", SULPHUR, "y")
    start = logit(rows, [SULPHUR], "y").beta
    draws = F.transform(F.sequence(F.lit(0), F.lit(replicates - 1)), lambda replicate: uniform(seed, "melt_id", replicate))
    blocks = weighted_blocks(rows, [SULPHUR], "y", draws)
    fits = replicated_logit(blocks, start, replicates)
    blocks.unpersist()
    slopes = [float(b[1]) for b, ok in fits if b is not None and ok]
    failed = replicates - len(slopes)
    mean = float(np.mean(slopes))
    lo, hi = _percentiles(slopes)
    return melts.sparkSession.createDataFrame(
        [(mean, lo, hi, math.exp(mean * step), failed)],
        "beta_mean double, lo double, hi double, odds_ratio double, failed_fits int")


def deoxidation_anova(melts: DataFrame, factor: str = "furnace") -> DataFrame:
    """Type II ANOVA of defect rate on deoxid = C_0 - C_1, the two-level
    furnace factor and their interaction. All four nested models come from
    one aggregated cross-product matrix."""
    rows = melts.select(defect_rate(melts).alias("rate"), (F.col("C_0") - F.col("C_1")).alias("deoxid"), factor) \
        .where(F.col("rate").isNotNull() & F.col("deoxid").isNotNull() & F.col(factor).isNotNull())
    levels = sorted(r[0] for r in rows.select(factor).distinct().limit(3).collect())
    if len(levels) != 2:
        raise ValueError(f"{factor} must have exactly two levels, found {levels}")
    is_second = (F.col(factor) == levels[1]).cast("double")
    rows = rows.select("rate", "deoxid", is_second.alias("_f"))
    x = design(["deoxid", "_f"]) + [F.col("deoxid") * F.col("_f")]
    g = to_gram(cross_products(rows, x, F.col("rate")).first(), len(x))
    rss = {name: ols_from_gram(g, keep).rss for name, keep in
           {"f": [0, 2], "d": [0, 1], "df": [0, 1, 2], "full": [0, 1, 2, 3]}.items()}
    res_df = g.n - 4
    ms_res = rss["full"] / res_df
    table = [("deoxid", rss["f"] - rss["df"]), ("furnace", rss["d"] - rss["df"]),
             ("deoxid:furnace", rss["df"] - rss["full"])]
    out = [(name, float(ss), 1.0, float(ss / ms_res), f_sf(ss / ms_res, 1, res_df)) for name, ss in table]
    out.append(("Residual", float(rss["full"]), float(res_df), None, None))
    return melts.sparkSession.createDataFrame(out, "source string, sum_sq double, df double, f_value double, "
                                                   "p_value double")


def _castings(spark, root):
    return read_table(spark, root, "castings")


def _melts(spark, root):
    return read_table(spark, root, "melts")


def castability_model_job(spark, root):
    return castability_model(_castings(spark, root))


def stepwise_backward_job(spark, root):
    return stepwise_backward(_castings(spark, root))


def ols_bootstrap_job(spark, root):
    return ols_bootstrap(_castings(spark, root))


def term_contributions_job(spark, root):
    return term_contributions(_castings(spark, root))


def defect_logit_job(spark, root):
    return defect_logit(_melts(spark, root))


def defect_likelihood_ratio_job(spark, root):
    return defect_likelihood_ratio(_melts(spark, root))


def sulphur_odds_bootstrap_job(spark, root):
    return sulphur_odds_bootstrap(_melts(spark, root))


def deoxidation_anova_job(spark, root):
    return deoxidation_anova(_melts(spark, root))
