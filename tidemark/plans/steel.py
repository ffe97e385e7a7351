"""Steel plant process analytics over the melts table.

Wide per-melt chemistry (element columns with a stage suffix) is turned into
long (melt, column, value) rows once, and every statistic is an aggregation
grouped by (furnace, column): profiling, outlier fences, histograms, kernel
densities, straight-line trends, bootstrap intervals and two-sample tests.
Quantiles use Spark's exact ``percentile`` (linear interpolation).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import norm_ppf_udf, norm_sf_udf, t_sf2_udf
from tidemark.functions.random import poisson1, uniform
from tidemark.operators.ordered import global_ordinal, ordinal_within
from tidemark.session import materialize
from tidemark.sources.tables import ALLOYS, FINAL_ELEMENTS, LADLE_ELEMENTS, SCHEMAS, STAGE_ELEMENTS, read_table

# Defect rate above which a melt is high risk.
RISK_CUT = 0.15
# Largest number of group values attached as a literal list to a histogram grid.
MAX_GRID_GROUPS = 10_000
# Tukey fence multiplier.
FENCE_K = 1.5
# Differences of readings up to this size are rounding.
TOLERANCE = 1e-9
# Elements whose recovery from ferro-alloys is measured.
RECOVERY_ELEMENTS = ["Mn", "Si", "Ti", "Al"]
# Stand-in for a missing stage reading of Mn or Si when measuring recovery.
MISSING_STAGE_VALUE = 0.01


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("melt_id",)) -> list[str]:
    from pyspark.sql import types as T
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def to_long(df: DataFrame, keys: list[str], columns: list[str], name: str = "column", value: str = "value",
            keep_nulls: bool = False) -> DataFrame:
    """Wide to long: one row per key and column, values as double."""
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])).alias("_kv")
    ).select(*keys, f"_kv.{name}", f"_kv.{value}")
    return long if keep_nulls else long.where(F.col(value).isNotNull())


def defect_rate(melts: DataFrame) -> Column:
    """n_defects / n_items; null when defects are unknown or no item was cast."""
    return F.try_divide(F.col("n_defects").cast("double"), F.nullif(F.col("n_items"), F.lit(0)).cast("double"))


def defect_risk(melts: DataFrame, cut: float = RISK_CUT) -> DataFrame:
    rate = defect_rate(melts)
    return melts.select("melt_id", "furnace", rate.alias("defect_rate")).withColumn(
        "defect_risk", F.when(F.col("defect_rate") > cut, "high").when(F.col("defect_rate").isNotNull(), "low"))


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each numeric
    column, computed in long form (one aggregation for all columns)."""
    columns = columns or numeric_columns(df)
    long = to_long(df, [], columns, keep_nulls=True)
    q = F.percentile("value", [0.25, 0.5, 0.75])
    agg = long.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max"))
    return agg.select("column", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def fences(long: DataFrame, group: list[str], k: float = FENCE_K) -> DataFrame:
    """Quartiles and Tukey fences per group of a long table; nulls ignored."""
    q = long.groupBy(*group).agg(F.percentile("value", [0.25, 0.75]).alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return q.select(*group, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                    (F.col("_q")[0] - k * iqr).alias("lo"), (F.col("_q")[1] + k * iqr).alias("hi"))


def iqr_outliers(melts: DataFrame, columns: list[str] = FINAL_ELEMENTS, by: str = "furnace") -> DataFrame:
    """Per melt, the number of readings strictly outside its group's fences."""
    long = to_long(melts, ["melt_id", by], columns)
    f = fences(long, [by, "column"])
    flagged = long.join(F.broadcast(f), [by, "column"]).groupBy("melt_id").agg(
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("_n"))
    out = melts.select("melt_id", by).join(flagged, "melt_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return out.select("melt_id", by, n.alias("n_flags"), (n > 0).alias("outlier"))


def box_summary(melts: DataFrame, by: str = "furnace") -> DataFrame:
    """Quartiles, whiskers and outlier count of the defect rate per group."""
    rates = melts.select(by, defect_rate(melts).alias("value")).where(F.col("value").isNotNull())
    f = fences(rates, [by])
    joined = rates.join(F.broadcast(f), by)
    inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    agg = joined.groupBy(by).agg(
        F.count("*").alias("n"), F.first("q1").alias("q1"), F.median("value").alias("median"),
        F.first("q3").alias("q3"), F.min(F.when(inside, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_hi"), F.count_if(~inside).alias("n_outliers"))
    return agg.select(by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def histogram_table(melts: DataFrame, columns: list[str] = FINAL_ELEMENTS, by: str = "furnace",
                    bins: int = 12) -> DataFrame:
    """Equal-width bins per column, shared by every group; all bins listed."""
    long = to_long(melts, [by], columns)
    ranges = long.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / w) + 1, F.lit(bins))).cast("int")
    counts = long.join(F.broadcast(ranges), "column").groupBy("column", by, b.alias("bin")).agg(
        F.count("*").alias("count"))
    # The grid is columns x groups x bins. Every group of the table is listed
    # for every column; the group values (a checked, bounded list) are
    # attached as a literal array and expanded with the bin numbers.
    found = [r[0] for r in melts.select(by).distinct().limit(MAX_GRID_GROUPS + 1).collect()]
    if len(found) <= MAX_GRID_GROUPS:
        grid = ranges.withColumn(by, F.explode(F.array(*[F.lit(v) for v in found])))
    else:
        grid = ranges.join(melts.select(by).distinct(), how="cross")
    grid = grid.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, ["column", by, "bin"], "left")
    return out.select("column", by, "bin", (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                      (F.col("_lo") + F.col("bin") * w).alias("bin_hi"),
                      F.coalesce("count", F.lit(0)).alias("count"))


def density_table(melts: DataFrame, column: str = "S", by: str = "furnace", points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a shared grid from the overall
    minimum to maximum; bandwidth by Scott's rule. Equal values are counted
    once with a weight, so the grid meets distinct values, not rows."""
    vals = melts.select(by, F.col(column).alias("v")).where(F.col("v").isNotNull())
    stats = vals.groupBy(by).agg(F.count("*").alias("_n"), F.stddev_samp("v").alias("_s")).where(F.col("_n") >= 2)
    bounds = vals.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).first()
    lo, hi = bounds[0]["lo"], bounds[0]["hi"]
    if lo is None:
        lo = hi = 0.0
    grid_x = F.array(*[F.struct(F.lit(i).alias("grid_index"),
                                F.lit(float(lo + (hi - lo) * i / (points - 1))).alias("x")) for i in range(points)])
    levels = vals.groupBy(by, "v").agg(F.count("*").alias("_c")).join(
        F.broadcast(stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))), by)
    # A group whose values are all equal has no bandwidth and so a null density.
    z = F.try_divide(F.col("x") - F.col("v"), F.col("_h"))
    kern = F.try_divide(F.col("_c") * F.exp(-z * z / 2), F.col("_h") * math.sqrt(2 * math.pi))
    # Each distinct value meets every grid point: the kernel sum needs all of them.
    dens = levels.withColumn("_g", F.explode(grid_x)).select("*", "_g.grid_index", "_g.x").groupBy(
        by, "grid_index", "x").agg(
        (F.sum(kern) / F.first("_n")).alias("density"))
    return dens.select(by, "grid_index", "x", "density")


def pairwise_trends(melts: DataFrame, x: str = "melt_volume", columns: list[str] = FINAL_ELEMENTS,
                    by: str = "furnace") -> DataFrame:
    """Least-squares line of each column on ``x`` per group, with r2."""
    long = to_long(melts.where(F.col(x).isNotNull()).withColumn("_x", F.col(x).cast("double")), [by, "_x"], columns)
    agg = long.groupBy(by, "column").agg(
        F.count("*").alias("n"), F.regr_sxx("value", "_x").alias("_sxx"), F.regr_sxy("value", "_x").alias("_sxy"),
        F.regr_syy("value", "_x").alias("_syy"), F.avg("_x").alias("_mx"), F.avg("value").alias("_my"))
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(ok, F.col("_sxy") / F.col("_sxx"))
    r2 = F.when(ok & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")))
    return agg.select(by, "column", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      r2.alias("r2"))


def high_risk_trends(melts: DataFrame, by: str = "furnace", cut: float = RISK_CUT) -> DataFrame:
    """Least-squares line of the defect rate on carbon and on sulphur removal
    per group, over melts with a defect rate above ``cut``.

    Melts whose rate or removal lies outside the group's fences are trimmed
    first; a missing removal is never outside. Each removal trims for itself."""
    removed = lambda element: F.nullif(F.col(f"{element}_0") - F.col(f"{element}_1"), F.lit(float("nan")))
    long = melts.withColumn("_rate", defect_rate(melts)).where(F.col("_rate") > cut).select(
        F.col(by).alias("_by"), "_rate", F.inline(F.array(
            F.struct(F.lit("deoxid").alias("measure"), removed("C").alias("_x")),
            F.struct(F.lit("desulf").alias("measure"), removed("S").alias("_x")))))
    quartiles = long.groupBy(F.col("_by").alias(by), F.col("measure").alias("_m")).agg(
        F.percentile("_x", [0.25, 0.75]).alias("_qx"), F.percentile("_rate", [0.25, 0.75]).alias("_qr"))

    def outside(value: str, q: str) -> Column:
        reach = FENCE_K * (F.col(q)[1] - F.col(q)[0]) + TOLERANCE
        return F.coalesce((F.col(value) < F.col(q)[0] - reach) | (F.col(value) > F.col(q)[1] + reach), F.lit(False))

    marked = long.join(quartiles, F.col("_by").eqNullSafe(F.col(by)) & (F.col("measure") == F.col("_m"))) \
        .withColumn("_out", outside("_x", "_qx") | outside("_rate", "_qr")).withColumn("_x", F.when(~F.col("_out"), F.col("_x")))
    varied = F.max("_x") - F.min("_x") > TOLERANCE
    return marked.groupBy(by, "measure").agg(
        F.count_if("_out").alias("trimmed"), F.count("_x").alias("n"),
        F.when(varied, F.regr_slope("_rate", "_x")).alias("slope"),
        F.when(varied, F.regr_intercept("_rate", "_x")).alias("intercept"))


def group_mean_interval(melts: DataFrame, by: str = "furnace", reps: int = 1000, seed: int = 42) -> DataFrame:
    """Mean defect rate per group with a 95% bootstrap interval.

    Each replicate gives every row an independent Poisson(1) weight drawn
    from a hash of (seed, melt, replicate); replicate means are weighted
    means, all computed in one aggregation grouped by (group, replicate).
    """
    rates = melts.select("melt_id", by, defect_rate(melts).alias("v")).where(F.col("v").isNotNull())
    exact = rates.groupBy(by).agg(F.count("*").alias("n"), F.avg("v").alias("mean"))
    reps_of = F.explode(F.sequence(F.lit(0), F.lit(reps - 1)).cast("array<bigint>")).alias("rep")
    weighted = rates.select("*", reps_of).withColumn("_w", poisson1(uniform(seed, "melt_id", "rep")))
    means = weighted.where(F.col("_w") > 0).groupBy(by, "rep").agg(
        (F.sum(F.col("_w") * F.col("v")) / F.sum("_w")).alias("_m"))
    bounds = means.groupBy(by).agg(F.percentile("_m", [0.025, 0.975]).alias("_b"))
    return exact.join(bounds, by).select(by, "n", "mean", F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi"))


# Reshaping stages -----------------------------------------------------------------------------

STAGES = ["0", "1", "2", "3", "mark"]


def _stage_col(element: str, stage: str) -> str:
    return element if stage == "mark" else f"{element}_{stage}"


def stack_stages(melts: DataFrame, elements: list[str] = STAGE_ELEMENTS, stages: list[str] = STAGES) -> DataFrame:
    """One row per melt and sample stage with the elements as columns;
    stages with any missing element are dropped."""
    structs = [F.struct(F.lit(s).alias("stage"), *[F.col(_stage_col(e, s)).alias(e) for e in elements])
               for s in stages]
    out = melts.select("melt_id", "furnace", F.inline(F.array(*structs)))
    return out.na.drop(subset=elements)


def stage_deviation(melts: DataFrame, elements: list[str] = STAGE_ELEMENTS, stages: tuple[int, ...] = (0, 1, 2, 3)
                    ) -> DataFrame:
    """(stage - final) / final per melt, element and stage; null when final is 0."""
    structs = [F.struct(F.lit(e).alias("feature"), F.lit(s).alias("stage"), F.col(f"{e}_{s}").alias("_v"),
                        F.col(e).alias("_f")) for e in elements for s in stages]
    long = melts.select("melt_id", "furnace", F.inline(F.array(*structs)))
    long = long.where(F.col("_v").isNotNull() & F.col("_f").isNotNull())
    return long.select("melt_id", "furnace", "feature", F.col("stage").cast("int").alias("stage"),
                       F.try_divide(F.col("_v") - F.col("_f"), F.nullif(F.col("_f"), F.lit(0.0))).alias("deviation"))


def material_recovery(melts: DataFrame, composition: DataFrame) -> DataFrame:
    """Expected gain of each element from the ferro-alloys added, the gain
    actually measured, and their ratio (null outside [0, 1.05])."""
    additions = to_long(melts.select("melt_id", *ALLOYS), ["melt_id"], ALLOYS, name="additive", value="kg",
                        keep_nulls=True)
    shares = to_long(composition, ["additive"], RECOVERY_ELEMENTS, name="element", value="pct", keep_nulls=True)
    # The composition table lists one row per alloy: bounded by the alloy catalogue.
    expected = additions.join(F.broadcast(shares), "additive").groupBy("melt_id", "element").agg(
        F.sum(F.coalesce("kg", F.lit(0.0)) * F.coalesce("pct", F.lit(0.0))).alias("_mass"))
    m = melts.select("melt_id", "furnace", "melt_volume", *[_stage_col(e, "3") for e in RECOVERY_ELEMENTS],
                     *[f"{e}_2" for e in ("Mn", "Si")])

    def actual(e: str) -> Column:
        if e in ("Mn", "Si"):
            return F.coalesce(F.col(f"{e}_3"), F.lit(MISSING_STAGE_VALUE)) - F.coalesce(F.col(f"{e}_2"),
                                                                                     F.lit(MISSING_STAGE_VALUE))
        return F.col(f"{e}_3")

    acts = m.select("melt_id", "furnace", "melt_volume", F.inline(F.array(*[
        F.struct(F.lit(e).alias("element"), actual(e).alias("actual")) for e in RECOVERY_ELEMENTS])))
    out = acts.join(expected, ["melt_id", "element"], "left")
    exp_val = F.nullif(F.try_divide(F.coalesce("_mass", F.lit(0.0)), F.col("melt_volume")) / 1000, F.lit(0.0))
    out = out.withColumn("expected", exp_val)
    ratio = F.try_divide(F.col("actual"), F.col("expected"))
    return out.select("melt_id", "furnace", "element", "expected", "actual",
                      F.when((ratio >= 0) & (ratio <= 1.05), ratio).alias("ratio"))


# Two-sample comparison of the ladle and the final marking samples -----------------------------

# Royston (1995) polynomial coefficients for the Shapiro-Wilk weights and p-value.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def shapiro_wilk(long: DataFrame, group: list[str]) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (n >= 4), Royston's method.

    Values are ranked with the range-bucketed ordinal, the expected normal
    order statistics come from the rank and n, and W is a ratio of two
    aggregates, so no group is ever gathered into one task.
    """
    ranked = ordinal_within(long, group, [("value", True)], name="_i")
    n = long.groupBy(*group).agg(F.count("*").alias("_n"), F.avg("value").alias("_mean"))
    r = ranked.join(n, group).where(F.col("_n") >= 4)
    r = r.withColumn("_m", norm_ppf_udf((F.col("_i") - 0.375) / (F.col("_n") + 0.25)))
    m_stats = r.groupBy(*group).agg(
        F.sum(F.col("_m") * F.col("_m")).alias("_summ2"),
        F.max(F.when(F.col("_i") == 1, F.col("_m"))).alias("_m1"),
        F.max(F.when(F.col("_i") == 2, F.col("_m"))).alias("_m2"))
    rsn = 1 / F.sqrt(F.col("_n").cast("double"))
    ss = F.sqrt(F.col("_summ2"))
    a1 = _poly(SW_C1, rsn) - F.col("_m1") / ss
    a2 = -F.col("_m2") / ss + _poly(SW_C2, rsn)
    big = F.col("_n") > 5
    fac = F.when(big, F.sqrt((F.col("_summ2") - 2 * F.col("_m1") ** 2 - 2 * F.col("_m2") ** 2)
                             / (1 - 2 * a1 * a1 - 2 * a2 * a2))).otherwise(
        F.sqrt((F.col("_summ2") - 2 * F.col("_m1") ** 2) / (1 - 2 * a1 * a1)))
    coefs = m_stats.join(n, group).select(*group, "_n", a1.alias("_a1"), a2.alias("_a2"), fac.alias("_fac"))
    i, nn = F.col("_i"), F.col("_n")
    mirror = nn + 1 - i
    weight = (F.when(i == 1, -F.col("_a1")).when(mirror == 1, F.col("_a1"))
              .when(big & (i == 2), -F.col("_a2")).when(big & (mirror == 2), F.col("_a2"))
              .otherwise(F.col("_m") / F.col("_fac")))
    w_df = r.join(F.broadcast(coefs.drop("_n")), group).groupBy(*group).agg(
        F.first("_n").alias("n"), F.sum(weight * F.col("value")).alias("_num"),
        F.sum((F.col("value") - F.col("_mean")) ** 2).alias("_ssq"))
    # Equal values have no spread to judge: W and p are null.
    w = F.when(F.col("_ssq") > 0, F.least(F.lit(1.0), F.try_divide(F.col("_num") * F.col("_num"), F.col("_ssq"))))
    out = w_df.withColumn("W", w)
    y = F.ln(1 - F.col("W"))
    ln_n = F.ln(F.col("n").cast("double"))
    small = F.col("n") <= 11
    gamma = _poly(SW_G, F.col("n").cast("double"))
    y_small = -F.ln(gamma - y)
    mu = F.when(small, _poly(SW_C3, F.col("n").cast("double"))).otherwise(_poly(SW_C5, ln_n))
    sd = F.exp(F.when(small, _poly(SW_C4, F.col("n").cast("double"))).otherwise(_poly(SW_C6, ln_n)))
    z = (F.when(small, y_small).otherwise(y) - mu) / sd
    p = F.when(F.col("W") >= 1, F.lit(1.0)).when(small & (y >= gamma), F.lit(0.0)).otherwise(norm_sf_udf(z))
    return out.select(*group, "n", "W", p.alias("p_value"))


def mann_whitney(long: DataFrame, group: list[str], arm: str = "arm") -> DataFrame:
    """Two-sided Mann-Whitney U per group (arm 1 against arm 0), normal form
    with tie and continuity corrections. U is that of arm 1.

    Mid-ranks come from counts per distinct value and a running count over
    the values of the group, so the cost follows the number of distinct values.
    """
    levels = long.groupBy(*group, "value").agg(F.count("*").alias("_t"), F.count_if(F.col(arm) == 1).alias("_t1"))
    # Rows below each level: running count of the group's earlier levels.
    below = global_ordinal(levels, [*[(g, True) for g in group], ("value", True)], name="_o", sums={"_cum": "_t"})
    below = below.select(*group, "value", "_t", "_t1", (F.col("_cum") - F.col("_t")).alias("_below"))
    first_cum = below.groupBy(*group).agg(F.min(F.col("_below")).alias("_base"))
    b = below.join(first_cum, group).withColumn("_mid", F.col("_below") - F.col("_base") + (F.col("_t") + 1) / 2)
    agg = b.groupBy(*group).agg(
        F.sum(F.col("_t1") * F.col("_mid")).alias("_r1"), F.sum("_t1").alias("_n1"),
        (F.sum("_t") - F.sum("_t1")).alias("_n2"), F.sum(F.col("_t") ** 3 - F.col("_t")).alias("_ties"))
    n1, n2 = F.col("_n1"), F.col("_n2")
    nt = n1 + n2
    u1 = F.col("_r1") - n1 * (n1 + 1) / 2
    u = F.greatest(u1, n1 * n2 - u1)
    sigma = F.sqrt(n1 * n2 / 12 * ((nt + 1) - F.try_divide(F.col("_ties"), nt * (nt - 1))))
    # Without spread the arms cannot differ: p is 1.
    z = F.try_divide(u - n1 * n2 / 2 - 0.5, sigma)
    return agg.select(*group, u1.alias("stat"), F.least(F.lit(1.0), 2 * norm_sf_udf(z)).alias("p_value"))


def t_test(long: DataFrame, group: list[str], arm: str = "arm") -> DataFrame:
    """Two-sided pooled-variance t test per group (arm 1 minus arm 0)."""
    a = long.groupBy(*group).agg(
        F.count_if(F.col(arm) == 1).alias("_n1"), F.count_if(F.col(arm) == 0).alias("_n2"),
        F.avg(F.when(F.col(arm) == 1, F.col("value"))).alias("_m1"),
        F.avg(F.when(F.col(arm) == 0, F.col("value"))).alias("_m2"),
        F.var_samp(F.when(F.col(arm) == 1, F.col("value"))).alias("_v1"),
        F.var_samp(F.when(F.col(arm) == 0, F.col("value"))).alias("_v2"))
    df = F.col("_n1") + F.col("_n2") - 2
    sp = ((F.col("_n1") - 1) * F.col("_v1") + (F.col("_n2") - 1) * F.col("_v2"))
    sp = F.try_divide(sp, df)
    # Null where neither arm has any spread.
    one = F.lit(1)
    t = F.try_divide(F.col("_m1") - F.col("_m2"),
                     F.sqrt(sp * (F.try_divide(one, F.col("_n1")) + F.try_divide(one, F.col("_n2")))))
    return a.select(*group, t.alias("stat"), t_sf2_udf(t, df.cast("double")).alias("p_value"))


def fdr_adjust(tests: DataFrame, p: str = "p_value", alpha: float = 0.05, order: list[str] | None = None
               ) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values and reject flags. The input is a
    table of tests (one row per test), so a whole-table window is fine."""
    order = order or []
    w = Window.orderBy(F.col(p).asc_nulls_last(), *order)
    ranked = tests.withColumn("_rank", F.row_number().over(w)).withColumn("_m", F.count("*").over(Window.partitionBy()))
    w_rev = Window.orderBy(F.col("_rank").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adj = F.least(F.lit(1.0), F.min(F.col(p) * F.col("_m") / F.col("_rank")).over(w_rev))
    out = ranked.withColumn("p_adjust", F.when(F.col(p).isNotNull(), adj))
    return out.withColumn("null_reject", F.col("p_adjust") <= alpha).drop("_rank", "_m")


def furnace_sample_comparison(melts: DataFrame, elements: list[str] = LADLE_ELEMENTS) -> DataFrame:
    """Per furnace and element: ladle (_3) against final marking sample.
    Mann-Whitney when either sample has an IQR outlier or fails normality
    (Shapiro-Wilk p < 0.05), else a pooled t test; then BH correction."""
    structs = []
    for e in elements:
        both = F.col(f"{e}_3").isNotNull() & F.col(e).isNotNull()
        structs.append(F.struct(F.lit(e).alias("feature"), F.lit(1).alias("arm"),
                                F.when(both, F.col(f"{e}_3")).alias("value")))
        structs.append(F.struct(F.lit(e).alias("feature"), F.lit(0).alias("arm"),
                                F.when(both, F.col(e)).alias("value")))
    # Every test below reads this long table: it is written once, not rebuilt per test.
    long = materialize(melts.select("melt_id", "furnace", F.inline(F.array(*structs))).where(F.col("value").isNotNull()))
    grp = ["furnace", "feature"]
    f = fences(long, [*grp, "arm"])
    outl = long.join(F.broadcast(f), [*grp, "arm"]).groupBy(*grp).agg(
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("_out"))
    normal = shapiro_wilk(long, [*grp, "arm"]).groupBy(*grp).agg(F.min("p_value").alias("_sw"))
    choice = outl.join(normal, grp, "left").select(
        *grp, F.when((F.col("_out") > 0) | (F.col("_sw") < 0.05) | F.col("_sw").isNull(), "mannwhitneyu")
        .otherwise("ttest").alias("test"))
    mw = mann_whitney(long, grp).withColumn("test", F.lit("mannwhitneyu"))
    tt = t_test(long, grp).withColumn("test", F.lit("ttest"))
    res = choice.join(mw.unionByName(tt), [*grp, "test"])
    return fdr_adjust(res, order=grp).select("furnace", "feature", "test", "stat", "p_value", "p_adjust",
                                             "null_reject")


# Jobs over a folder of raw tables ---------------------------------------------------------------

def _melts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "melts")


def profile_columns_job(spark, root):
    melts = _melts(spark, root)
    return profile_columns(melts, [f.name for f in SCHEMAS["melts"].fields if f.name not in ("melt_id", "furnace")])


def defect_risk_job(spark, root):
    return defect_risk(_melts(spark, root))


def box_summary_job(spark, root):
    return box_summary(_melts(spark, root))


def iqr_outliers_job(spark, root):
    return iqr_outliers(_melts(spark, root))


def histogram_table_job(spark, root):
    return histogram_table(_melts(spark, root))


def density_table_job(spark, root):
    return density_table(_melts(spark, root))


def pairwise_trends_job(spark, root):
    return pairwise_trends(_melts(spark, root))


def high_risk_trends_job(spark, root):
    return high_risk_trends(_melts(spark, root))


def group_mean_interval_job(spark, root):
    return group_mean_interval(_melts(spark, root))


def stack_stages_job(spark, root):
    return stack_stages(_melts(spark, root))


def stage_deviation_job(spark, root):
    return stage_deviation(_melts(spark, root))


def material_recovery_job(spark, root):
    return material_recovery(_melts(spark, root), read_table(spark, root, "additive_composition"))


def furnace_sample_comparison_job(spark, root):
    return furnace_sample_comparison(_melts(spark, root))
