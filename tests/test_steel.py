import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.plans import steel

CHECKED = [
    ("profile_columns", steel.profile_columns_job),
    ("defect_risk", steel.defect_risk_job),
    ("box_summary", steel.box_summary_job),
    ("iqr_outliers", steel.iqr_outliers_job),
    ("histogram_table", steel.histogram_table_job),
    ("pairwise_trends", steel.pairwise_trends_job),
    ("high_risk_trends", steel.high_risk_trends_job),
    ("stack_stages", steel.stack_stages_job),
    ("stage_deviation", steel.stage_deviation_job),
    ("material_recovery", steel.material_recovery_job),
    ("density_table", steel.density_table_job),
]


def test_fences_small_case(spark):
    df = spark.createDataFrame([(i, "a", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])],
                               "melt_id long, furnace string, C double")
    f = steel.fences(steel.to_long(df, ["furnace"], ["C"]), ["furnace"]).first()
    assert (f.lo, f.hi) == (-1.0, 7.0)
    out = {r.melt_id: r.outlier for r in steel.iqr_outliers(df, ["C"]).collect()}
    assert out == {0: False, 1: False, 2: False, 3: False, 4: True, 5: False}


def test_material_recovery_small_case(spark):
    melts = spark.createDataFrame([(1, "EAF", 10.0, 100.0, 0.20, 0.76)],
                                  "melt_id long, furnace string, melt_volume double, FeMn double, Mn_2 double, Mn_3 double")
    for c in steel.ALLOYS:
        if c not in melts.columns:
            melts = melts.withColumn(c, F.lit(None).cast("double"))
    for c in ("Si_2", "Si_3", "Ti_3", "Al_3"):
        melts = melts.withColumn(c, F.lit(None).cast("double"))
    comp = spark.createDataFrame([("FeMn", 70.0, None, None, None)], "additive string, Mn double, Si double, Ti double, Al double")
    row = steel.material_recovery(melts, comp).where("element = 'Mn'").first()
    assert row.expected == pytest.approx(0.7) and row.ratio == pytest.approx(0.8)


def test_fdr_small_case(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03)], "k string, p_value double")
    got = {r.k: r.p_adjust for r in steel.fdr_adjust(df).collect()}
    assert got == pytest.approx({"a": 0.03, "b": 0.04, "c": 0.04})


def _shapiro_numpy(x):
    """Same Royston approximation, computed directly with NumPy for a check of the Spark plan."""
    from statistics import NormalDist
    x = np.sort(x)
    n = len(x)
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    summ2 = (m ** 2).sum()
    rsn = 1 / np.sqrt(n)
    a1 = np.polyval(steel.SW_C1[::-1], rsn) - m[0] / np.sqrt(summ2)
    a2 = -m[1] / np.sqrt(summ2) + np.polyval(steel.SW_C2[::-1], rsn)
    fac = np.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
    a = m / fac
    a[0], a[1], a[-1], a[-2] = -a1, -a2, a1, a2
    return (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()


def test_shapiro_wilk_normal_and_skewed(spark):
    rng = np.random.default_rng(1)
    normal, skewed = rng.normal(size=300), rng.exponential(size=300)
    rows = [("n", float(v)) for v in normal] + [("s", float(v)) for v in skewed]
    df = spark.createDataFrame(rows, "g string, value double")
    res = {r.g: r for r in steel.shapiro_wilk(df, ["g"]).collect()}
    assert res["n"].W == pytest.approx(_shapiro_numpy(normal), rel=1e-9)
    assert res["n"].p_value > 0.05 and res["s"].p_value < 1e-6


def test_mann_whitney_and_t_test(spark):
    x = [1.0, 2.0, 2.0, 3.0, 5.0]
    y = [2.0, 4.0, 6.0, 6.0, 7.0, 8.0]
    rows = [("g", 1, v) for v in x] + [("g", 0, v) for v in y]
    df = spark.createDataFrame(rows, "g string, arm int, value double")
    mw = steel.mann_whitney(df, ["g"]).first()
    # Mid-ranks by hand: the three 2s share rank 3, so x ranks 1, 3, 3, 5, 7 -> R1 = 19, U1 = 4.
    assert mw.stat == pytest.approx(4.0)
    tt = steel.t_test(df, ["g"]).first()
    nx, ny = len(x), len(y)
    sp = ((nx - 1) * np.var(x, ddof=1) + (ny - 1) * np.var(y, ddof=1)) / (nx + ny - 2)
    t = (np.mean(x) - np.mean(y)) / np.sqrt(sp * (1 / nx + 1 / ny))
    assert tt.stat == pytest.approx(t)
    assert 0 < tt.p_value < 0.05
