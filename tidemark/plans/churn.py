"""Churn extract: profiling, screening, splitting and feature preparation.

The extract is wide (Var1..Var190 numeric, Var191..Var230 categorical) and the
labels arrive in a separate table keyed by record_id. Column statistics are
computed in one pass with one wide aggregate (one output row); categorical
tests work on long (column, level, label) counts, which are partially
aggregated before the shuffle. Only results sized by the number of columns or
levels ever reach the driver (means and deviations used as literals).

Splits and folds are pure functions of (seed, record_id) so a retried task or
an outside SQL engine reproduces them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_sf_udf
from tidemark.functions.random import md5_order
from tidemark.operators.ordered import drop_internal, global_ordinal, ordinal_within
from tidemark.sources.tables import CHURN_NUMERIC, CHURN_TEXT, read_table

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
MISSING = "missing"
# Cells with an observed count below this are "small" in the chi-square gate.
SMALL_CELL = 5
MAX_SMALL_SHARE = 0.2
WEAK_GAP_COUNT = 20
ALPHA = 0.05
MCC_TOP = 2000


def training_table(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Features joined to labels on record_id; label 1 churn, 0 stay."""
    lab = labels.select("record_id", F.when(F.col("label") == 1, 1).otherwise(0).cast("int").alias("label"))
    return records.join(lab, "record_id")


def class_balance(labels: DataFrame) -> DataFrame:
    counts = labels.groupBy("label").agg(F.count("*").alias("n"))
    total = labels.agg(F.count("*")).scalar()
    return counts.select(F.col("label").cast("int"), "n", (F.col("n") / total).alias("share"))


def long_values(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., column, v): one row per input row and column. Aggregating
    this grouped by column keeps one small partial row per column and task,
    and compiles to a handful of expressions however wide the table is."""
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])
    return df.select(*keep, F.explode(items).alias("kv")).select(*keep, "kv.column", "kv.v")


def useless_columns(records: DataFrame, numeric: list[str] = CHURN_NUMERIC, text: list[str] = CHURN_TEXT
                    ) -> DataFrame:
    """Columns null in every row ('all_null') and numeric columns with at
    least two non-null values, all equal ('constant')."""
    num = long_values(records, numeric).groupBy("column").agg(
        F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    num = num.select("column", F.when(F.col("n") == 0, "all_null")
                     .when((F.col("n") >= 2) & (F.col("lo") == F.col("hi")), "constant").alias("reason"))
    txt = long_values(records, text).groupBy("column").agg(F.count("v").alias("n")).select(
        "column", F.when(F.col("n") == 0, "all_null").alias("reason"))
    return num.unionByName(txt).where(F.col("reason").isNotNull())


def class_mean_gap(table: DataFrame, numeric: list[str] = CHURN_NUMERIC) -> DataFrame:
    """Per numeric column: (mean among churners - mean among stayers) / range,
    null when the range is 0 or a class has no value; ranked by |gap|
    descending, ties by column name, null gaps last."""
    stats = long_values(table, numeric, ("label",)).groupBy("column").agg(
        F.avg(F.when(F.col("label") == 1, F.col("v"))).alias("m1"),
        F.avg(F.when(F.col("label") == 0, F.col("v"))).alias("m0"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    gap = F.when(F.col("hi") > F.col("lo"), (F.col("m1") - F.col("m0")) / (F.col("hi") - F.col("lo")))
    every = table.sparkSession.createDataFrame([(c,) for c in numeric], "column string")
    long = every.join(stats.select("column", gap.alias("gap")), "column", "left")
    # One row per column: a whole-table window over it is bounded by the column count.
    w = Window.orderBy(F.abs("gap").desc_nulls_last(), F.col("column"))
    return long.select("column", "gap", F.row_number().over(w).cast("int").alias("rank"))


def level_counts(table: DataFrame, text: list[str] = CHURN_TEXT) -> DataFrame:
    """Long (column, level, n1, n0): rows per non-null level and label."""
    long = table.select("label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in text])).alias("kv"))
    long = long.select("label", "kv.column", "kv.level").where(F.col("level").isNotNull())
    return long.groupBy("column", "level").agg(F.count_if(F.col("label") == 1).alias("n1"),
                                               F.count_if(F.col("label") == 0).alias("n0"))


def _bh(tests: DataFrame, p: str = "p_value") -> DataFrame:
    """Benjamini-Hochberg over a table of tests (one row per column)."""
    w = Window.orderBy(F.col(p).asc_nulls_last(), F.col("column"))
    ranked = tests.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_m", F.count(p).over(Window.partitionBy()))
    w_rev = Window.orderBy(F.col("_rank").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adj = F.least(F.lit(1.0), F.min(F.col(p) * F.col("_m") / F.col("_rank")).over(w_rev))
    return ranked.withColumn("p_adjust", F.when(F.col(p).isNotNull(), adj)).drop("_rank", "_m")


def chi_square_screen(table: DataFrame, text: list[str] = CHURN_TEXT) -> DataFrame:
    """Chi-square test of independence of each categorical column and the
    label (nulls dropped), with Yates' correction on 2 x 2 tables, Cramer's V
    and Benjamini-Hochberg adjusted p-values over the usable columns.

    A column is usable with at least 2 levels and under 20% of its observed
    cells below 5 (zero cells included)."""
    counts = level_counts(table, text)
    per_col = counts.groupBy("column").agg(
        F.count("*").alias("r"), F.sum("n1").alias("c1"), F.sum("n0").alias("c0"),
        (F.sum(F.when(F.col("n1") < SMALL_CELL, 1).otherwise(0))
         + F.sum(F.when(F.col("n0") < SMALL_CELL, 1).otherwise(0))).alias("small"))
    per_col = per_col.withColumn("n", F.col("c1") + F.col("c0")).withColumn(
        "c", (F.col("c1") > 0).cast("int") + (F.col("c0") > 0).cast("int"))
    cells = counts.join(per_col, "column")
    n = F.col("n")

    def term(obs: Column, col_total: Column) -> Column:
        exp = (F.col("n1") + F.col("n0")) * col_total / n
        diff = F.abs(obs - exp)
        yates = F.when((F.col("r") == 2) & (F.col("c") == 2), F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
        return F.when(exp > 0, F.pow(diff - yates, 2) / exp).otherwise(F.lit(0.0))

    stats = cells.groupBy("column").agg(
        F.sum(term(F.col("n1"), F.col("c1")) + term(F.col("n0"), F.col("c0"))).alias("chi2"))
    out = per_col.join(stats, "column")
    usable = (F.col("r") >= 2) & (F.col("c") == 2) & (F.col("small") / (F.col("r") * 2) < MAX_SMALL_SHARE)
    dfree = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    out = out.select("column", usable.alias("usable"), "chi2", dfree.alias("df"), "n", "r", "c")
    out = out.select("column", "usable",
                     F.when(F.col("usable"), F.col("chi2")).alias("chi2"),
                     F.when(F.col("usable"), F.col("df")).alias("df"),
                     F.when(F.col("usable"), chi2_sf_udf(F.col("chi2"), F.col("df").cast("double"))).alias("p_value"),
                     F.when(F.col("usable"), F.sqrt(F.col("chi2") / (F.col("n") * (F.least("r", "c") - 1))))
                     .alias("cramers_v"))
    # Columns without any non-null value still get a row.
    every = table.sparkSession.createDataFrame([(c,) for c in text], "column string")
    out = every.join(out, "column", "left").select(
        "column", F.coalesce("usable", F.lit(False)).alias("usable"), "chi2", "df", "p_value", "cramers_v")
    return _bh(out).select("column", "usable", "chi2", "df", "p_value", "cramers_v", "p_adjust")


def split_order(seed: int = SEED) -> list:
    return [("_split_key", True), ("record_id", True)]


def split_rows(table: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Stratified, repeatable split: within each label rows are ordered by
    md5('<seed>:<record_id>') (first 8 hex digits) then record_id; the first
    floor(test_share * class size) are 'test', the rest 'train'."""
    keyed = table.select("record_id", "label").withColumn("_split_key", md5_order(seed, "record_id"))
    numbered = ordinal_within(keyed, ["label"], split_order(seed), name="_pos")
    sizes = keyed.groupBy("label").agg(F.count("*").alias("_size"))
    out = numbered.join(sizes, "label")
    split = F.when(F.col("_pos") <= F.floor(F.col("_size") * test_share), "test").otherwise("train")
    return out.select("record_id", F.col("label").cast("int"), split.alias("split"))


def stratified_folds(table: DataFrame, seed: int = SEED, folds: int = FOLDS) -> DataFrame:
    """Fold = (position within label in the split order, from 0) mod folds."""
    keyed = table.select("record_id", "label").withColumn("_split_key", md5_order(seed, "record_id"))
    numbered = ordinal_within(keyed, ["label"], split_order(seed), name="_pos")
    return numbered.select("record_id", F.col("label").cast("int"),
                           ((F.col("_pos") - 1) % folds).cast("int").alias("fold"))


def class_weights(table: DataFrame) -> DataFrame:
    """Balanced weights N / (2 * n_class)."""
    total = table.agg(F.count("*")).scalar()
    sizes = table.groupBy("label").agg(F.count("*").alias("_n"))
    return table.select("record_id", "label").join(sizes, "label").select(
        "record_id", F.col("label").cast("int"), (total / (2 * F.col("_n"))).alias("weight"))


def fit_imputer(train: DataFrame, numeric: list[str] = CHURN_NUMERIC) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation of every numeric column that has
    a value among training rows. One aggregate; the result is column-sized."""
    rows = long_values(train, numeric).groupBy("column").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    stats = {r["column"]: (r["m"], r["s"]) for r in rows if r["m"] is not None}
    return {c: stats[c] for c in numeric if c in stats}


def scaled_columns(stats: dict[str, tuple[float, float]]) -> dict[str, Column]:
    """Mean-filled, standardised expressions; 0 where the deviation is 0."""
    out = {}
    for c, (mean, std) in stats.items():
        filled = F.coalesce(F.col(c), F.lit(mean))
        out[c] = (filled - F.lit(mean)) / F.lit(std) if std and std > 0 else F.lit(0.0)
    return out


def impute_and_scale(table: DataFrame, splits: DataFrame, numeric: list[str] = CHURN_NUMERIC,
                     text: list[str] = CHURN_TEXT) -> DataFrame:
    """Long (record_id, column, num_value, text_value) for every record:
    numeric columns filled with the training mean and standardised by the
    training population deviation; text nulls become 'missing'. Numeric
    columns with no training value are dropped."""
    train = table.join(splits.where(F.col("split") == "train").select("record_id"), "record_id", "left_semi")
    stats = fit_imputer(train, numeric)
    exprs = scaled_columns(stats)
    items = [F.struct(F.lit(c).alias("column"), e.cast("double").alias("num_value"),
                      F.lit(None).cast("string").alias("text_value")) for c, e in exprs.items()]
    items += [F.struct(F.lit(c).alias("column"), F.lit(None).cast("double").alias("num_value"),
                       F.coalesce(F.col(c), F.lit(MISSING)).alias("text_value")) for c in text]
    return table.select("record_id", F.explode(F.array(*items)).alias("kv")).select("record_id", "kv.*")


def level_index(records: DataFrame, text: list[str] = CHURN_TEXT) -> DataFrame:
    """(column, level, idx 0..K-1, K): levels in binary text order, null as
    'missing'. The level table is numbered per column without a per-column
    window task."""
    levels = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(MISSING)).alias("level")) for c in text]))
        .alias("kv")).select("kv.*").distinct()
    numbered = ordinal_within(levels, ["column"], [("level", True)], name="_pos")
    sizes = levels.groupBy("column").agg(F.count("*").alias("K"))
    return numbered.join(sizes, "column").select("column", "level", (F.col("_pos") - 1).alias("idx"), "K")


def helmert_encode(records: DataFrame, text: list[str] = CHURN_TEXT) -> DataFrame:
    """Helmert contrasts: for a row at level i of K, contrast j in 1..K-1 is
    -1 if i < j, j if i = j, else 0. Columns with one level give no rows."""
    long = records.select("record_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(MISSING)).alias("level")) for c in text]))
        .alias("kv")).select("record_id", "kv.*")
    idx = level_index(records, text).where(F.col("K") >= 2)
    # A row becomes up to K - 1 rows, so even a small input is dealt to as many tasks as a shuffle has.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coded = long.join(idx, ["column", "level"]).select("record_id", "column", "idx", "K").repartition(tasks, "record_id", "column")
    j = F.explode(F.sequence(F.lit(1), (F.col("K") - 1).cast("int"))).alias("j")
    rows = coded.select("record_id", "column", "idx", j)
    value = F.when(F.col("idx") < F.col("j"), -1).when(F.col("idx") == F.col("j"), F.col("j")).otherwise(0)
    return rows.select("record_id", "column", F.col("j").cast("int"), value.cast("int").alias("value"))


def select_by_mcc(table: DataFrame, text: list[str] = CHURN_TEXT, top: int = MCC_TOP) -> DataFrame:
    """Matthews correlation of every (column, level) indicator with the
    label over all rows; the ``top`` largest |mcc|, ties by column then level."""
    counts = level_counts(table, text)
    n1 = table.agg(F.count_if(F.col("label") == 1)).scalar()
    n0 = table.agg(F.count_if(F.col("label") == 0)).scalar()
    tp, fp = F.col("n1").cast("double"), F.col("n0").cast("double")
    fn, tn = n1 - tp, n0 - fp
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(denom > 0, (tp * tn - fp * fn) / denom).otherwise(F.lit(0.0))
    scored = counts.select("column", "level", mcc.alias("mcc"))
    best = scored.orderBy(F.abs("mcc").desc(), "column", "level").limit(top)
    # At most ``top`` rows: numbering them in one window is bounded.
    w = Window.orderBy(F.abs("mcc").desc(), "column", "level")
    return best.select("column", "level", "mcc", F.row_number().over(w).cast("int").alias("rank"))


def screen_features(table: DataFrame, records: DataFrame, numeric: list[str] = CHURN_NUMERIC,
                    text: list[str] = CHURN_TEXT, weakest: int = WEAK_GAP_COUNT, alpha: float = ALPHA
                    ) -> DataFrame:
    """keep / reason per column: 'useless', 'weak_gap' (the ``weakest``
    smallest |gap| among numeric columns), 'unusable' or 'not_significant'
    (raw chi-square p >= alpha) for text columns."""
    useless = useless_columns(records, numeric, text).select("column", F.lit(True).alias("_useless"))
    gaps = class_mean_gap(table, numeric).join(useless, "column", "left_anti")
    w = Window.orderBy(F.abs("gap").asc_nulls_last(), F.col("column"))
    weak = gaps.where(F.col("gap").isNotNull()).select("column", F.row_number().over(w).alias("_r")) \
        .where(F.col("_r") <= weakest).select("column", F.lit(True).alias("_weak"))
    chi = chi_square_screen(table, text).select("column", "usable", "p_value")
    spark = table.sparkSession
    every = spark.createDataFrame([(c, c in set(numeric)) for c in numeric + text], "column string, numeric boolean")
    j = every.join(useless, "column", "left").join(weak, "column", "left").join(chi, "column", "left")
    reason = (F.when(F.col("_useless"), "useless")
              .when(F.col("numeric") & F.col("_weak"), "weak_gap")
              .when(~F.col("numeric") & ~F.coalesce(F.col("usable"), F.lit(False)), "unusable")
              .when(~F.col("numeric") & (F.col("p_value") >= alpha), "not_significant"))
    return j.select("column", reason.isNull().alias("keep"), reason.alias("reason"))


def _table(spark: SparkSession, root: str) -> DataFrame:
    return training_table(read_table(spark, root, "churn_records"), read_table(spark, root, "churn_labels"))


def class_balance_job(spark, root):
    return class_balance(read_table(spark, root, "churn_labels"))


def useless_columns_job(spark, root):
    return useless_columns(read_table(spark, root, "churn_records"))


def class_mean_gap_job(spark, root):
    return class_mean_gap(_table(spark, root))


def chi_square_screen_job(spark, root):
    return chi_square_screen(_table(spark, root))


def split_rows_job(spark, root):
    return split_rows(_table(spark, root))


def stratified_folds_job(spark, root):
    return stratified_folds(_table(spark, root))


def class_weights_job(spark, root):
    return class_weights(_table(spark, root))


def impute_and_scale_job(spark, root):
    table = _table(spark, root)
    return impute_and_scale(table, split_rows(table))


def helmert_encode_job(spark, root):
    return helmert_encode(read_table(spark, root, "churn_records"))


def select_by_mcc_job(spark, root):
    return select_by_mcc(_table(spark, root))


def screen_features_job(spark, root):
    return screen_features(_table(spark, root), read_table(spark, root, "churn_records"))
