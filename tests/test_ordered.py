import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import global_ordinal, ordinal_within, with_previous


def _frame(spark, n=500, seed=3):
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 20), rng.choice([None, 1.5, 2.5, rng.random()]), rng.randint(0, 1)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, g long, score double, y int")


def test_global_ordinal_matches_naive_window(spark):
    df = _frame(spark)
    for parts in (1, 3, 7):
        got = global_ordinal(df.repartition(parts), [("score", False), ("id", True)], sums={"tp": "y"},
                             rows_per_bucket=37)
        w = Window.orderBy(F.col("score").desc_nulls_last(), "id")
        want = df.select("id", F.row_number().over(w).alias("ordinal"),
                         F.sum("y").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("tp"))
        a = {r.id: (r.ordinal, r.tp) for r in got.select("id", "ordinal", "tp").collect()}
        b = {r.id: (r.ordinal, r.tp) for r in want.collect()}
        assert a == b


def test_ordinal_within_groups(spark):
    df = _frame(spark)
    got = ordinal_within(df, ["g"], [("id", True)], name="rn", rows_per_bucket=29)
    w = Window.partitionBy("g").orderBy("id")
    want = df.select("id", F.row_number().over(w).alias("rn"))
    assert {r.id: r.rn for r in got.select("id", "rn").collect()} == {r.id: r.rn for r in want.collect()}


def test_dense_rank_within_groups(spark):
    df = _frame(spark).withColumn("s2", F.coalesce(F.round("score", 1), F.lit(0.0)))
    got = ordinal_within(df, ["g"], [("s2", True), ("id", True)], name="dr", dense_of=["s2"], rows_per_bucket=31)
    w = Window.partitionBy("g").orderBy("s2")
    want = df.select("id", F.dense_rank().over(w).alias("dr"))
    assert {r.id: r.dr for r in got.select("id", "dr").collect()} == {r.id: r.dr for r in want.collect()}


def test_previous_row(spark):
    df = _frame(spark)
    got = with_previous(df, [("id", True)], ["score", "g"], rows_per_bucket=41)
    w = Window.orderBy("id")
    want = df.select("id", F.lag("score").over(w).alias("prev_score"), F.lag("g").over(w).alias("prev_g"))
    assert {r.id: (r.prev_score, r.prev_g) for r in got.select("id", "prev_score", "prev_g").collect()} == \
        {r.id: (r.prev_score, r.prev_g) for r in want.collect()}


def test_single_and_many_buckets_agree(spark):
    from tidemark.operators.ordered import drop_internal, global_ordinal, with_previous
    rows = [(i % 7, i, float(i % 3)) for i in range(60)] + [(None, 99, 1.0)]
    df = spark.createDataFrame(rows, "g long, o long, v double")

    def run(per_bucket):
        ranked = drop_internal(global_ordinal(df, ["g", "o"], name="n", sums={"s": "v"}, rows_per_bucket=per_bucket))
        prev = with_previous(df, ["g", "o"], ["o"], rows_per_bucket=per_bucket)
        def key(t):
            return tuple((x is None, x if x is not None else 0) for x in t)
        return (sorted(((r.g, r.o, r.n, r.s) for r in ranked.collect()), key=key),
                sorted(((r.o, r.prev_o) for r in prev.collect()), key=key))

    assert run(1_000_000) == run(5)


def test_few_values_with_many_rows_spread_over_buckets(spark):
    from tidemark.operators.ordered import _BUCKET, bucketize
    sizes = bucketize(spark.range(60_000).select((F.col("id") % 50).alias("v")), ["v"], 3_000).groupBy(_BUCKET).count().collect()
    assert len(sizes) > 10 and max(r["count"] for r in sizes) < 15_000
