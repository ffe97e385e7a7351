import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.oracle import assert_same, load_sql
from tidemark.plans import baskets

CHECKED = [
    ("last_order_labels", baskets.last_order_labels_job),
    ("item_order_counts", baskets.item_order_counts_job),
    ("consecutive_reorders", baskets.consecutive_reorders_job),
    ("basket_size_stats", baskets.basket_size_stats_job),
    ("offer_flags", baskets.offer_flags_job),
    ("item_recency", baskets.item_recency_job),
    ("weekday_profile", baskets.weekday_profile_job),
    ("hour_profile", baskets.hour_profile_job),
    ("period_frequency_stats", baskets.period_frequency_stats_job),
    ("heavy_user_trim", baskets.heavy_user_trim_job),
    ("basket_log_ingest", baskets.basket_log_ingest_job),
    ("target_encoding", baskets.target_encoding_job),
]


@pytest.mark.parametrize("name,job", CHECKED, ids=[c[0] for c in CHECKED])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, which):
    root = f"{data_root}/{which}"
    assert_same(job(spark, root), load_sql("tidemark.plans", f"{name}.sql"), root)


def _log(spark, orders):
    rows = []
    for i, items in enumerate(orders):
        for it in items:
            rows.append((1, dt.datetime(2021, 1, 1 + i, 10), it))
    return spark.createDataFrame(rows, "user_id long, order_completed_at timestamp_ntz, cart long")


def test_holdout_and_reorders_small_case(spark):
    log = _log(spark, [[10, 20], [10], [10, 30]])
    labels = {r.cart: r.target for r in baskets.Holdout(log).labels().collect()}
    assert labels == {10: 1, 20: 0}
    reorders = {r.cart: r.reorders for r in baskets.consecutive_reorders(baskets.history_of(log)).collect()}
    assert reorders == {10: 1, 20: 0}


def test_history_bits_repeat_cyclically(spark):
    # Buyer 1: history orders {10}, {20}; buyer 2: five history orders, so the width is 5.
    rows = [(1, dt.datetime(2021, 1, 1), 10), (1, dt.datetime(2021, 1, 2), 20), (1, dt.datetime(2021, 1, 3), 10)]
    rows += [(2, dt.datetime(2021, 2, d), 99) for d in range(1, 7)]
    log = spark.createDataFrame(rows, "user_id long, order_completed_at timestamp_ntz, cart long")
    bits = {(r.user_id, r.cart): r.bits for r in baskets.purchase_history_bits(baskets.history_of(log)).collect()}
    assert bits[(1, 10)] == [1, 0, 1, 0, 1]
    assert bits[(1, 20)] == [0, 1, 0, 1, 0]
    assert bits[(2, 99)] == [1, 1, 1, 1, 1]


def test_recency_counts_whole_days(spark):
    rows = [(1, dt.datetime(2021, 1, 1, 23), 10), (2, dt.datetime(2021, 1, 2, 1), 11), (1, dt.datetime(2021, 1, 5), 10),
            (2, dt.datetime(2021, 1, 6), 11)]
    log = spark.createDataFrame(rows, "user_id long, order_completed_at timestamp_ntz, cart long")
    got = {r.cart: r.days_since for r in baskets.item_recency(baskets.history_of(log)).collect()}
    assert got == {10: 0, 11: 0}


def test_results_do_not_depend_on_partitioning(spark, small):
    log = baskets.read_table(spark, small, "basket_log")
    a = baskets.consecutive_reorders(baskets.history_of(log.repartition(1)))
    b = baskets.consecutive_reorders(baskets.history_of(log.repartition(7, "cart")))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_power_transform_lambda_and_scale(spark):
    import numpy as np
    rng = np.random.default_rng(0)
    xs = rng.exponential(3.0, 400)
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "k long, x double")
    out = baskets.power_transform(df, ["k"], ["x"])
    lam = out.first()["lambda"]

    def yj(x, l):
        return np.log1p(x) if abs(l) < 1e-12 else ((x + 1) ** l - 1) / l

    def llf(l):
        y = yj(xs, l)
        return -len(xs) / 2 * np.log(y.var()) + (l - 1) * np.log1p(xs).sum()

    grid = np.linspace(-3, 3, 6001)
    best = grid[np.argmax([llf(g) for g in grid])]
    assert abs(lam - best) < 0.01
    vals = np.array([r.value for r in out.collect()])
    assert abs(vals.mean()) < 1e-6 and abs(vals.std() - 1) < 1e-6


def test_mutual_information_counts_bins_without_a_row_per_value(spark):
    nan = float("nan")
    # Equal bins of a (four), b (missing or not) and c (not-a-number joins the first bin); d is constant, e is missing.
    rows = [(i % 2, float(i % 4), None if i % 2 else 3.0, nan if i == 5 else float(i), 7.0, None) for i in range(8)]
    table = spark.createDataFrame([*rows, (None, 0.0, None, 1.0, 7.0, None)], "y int, a double, b double, c double, d double, e double")
    found = baskets.mutual_information(table, list("abcde"), "y")
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()

    def information(pairs):
        n = len(pairs)
        part = lambda i, v: sum(p[i] == v for p in pairs)
        return sum(pairs.count(p) / n * math.log(pairs.count(p) * n / (part(0, p[0]) * part(1, p[1]))) for p in set(pairs))

    labels = [r[0] for r in rows] + [None]
    want = {"a": information(list(zip([*[r[1] for r in rows], 0.0], labels, strict=True))),
            "b": information(list(zip([*[r[2] for r in rows], None], labels, strict=True))), "c": 0.0, "d": 0.0, "e": 0.0}
    assert {r.feature: r.mi for r in found.collect()} == pytest.approx(want)
    assert baskets.mutual_information(table.limit(0), ["a"], "y").count() == 0


def test_mutual_information_positive_for_label_copy(spark):
    df = spark.createDataFrame([(i % 2, float(i % 2), 1.0) for i in range(100)], "target int, a double, b double")
    mi = {r.feature: r.mi for r in baskets.mutual_information(df, ["a", "b"]).collect()}
    assert abs(mi["a"] - np.log(2)) < 1e-9 if (np := __import__("numpy")) else False
    assert abs(mi["b"]) < 1e-12


def test_column_roles(spark):
    df = spark.createDataFrame([(0, 1.0, 5, 3), (1, 1.0, 6, 3), (1, None, 7, 3), (None, 2.0, 5, 3)],
                               "flag int, two double, many int, const int")
    got = {r.column: r.role for r in baskets.column_roles(df.withColumnRenamed("many", "hits_y"),
                                                          ["flag", "two", "hits_y", "const"]).collect()}
    assert got == {"flag": "binary", "two": "binary", "hits_y": "item", "const": "other"}


def times_read(df) -> int:
    """How often a plan reads Parquet files."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parquet")


@pytest.fixture
def stored_log(spark, tmp_path):
    """Ten buyers with seven orders each."""
    day = F.expr("TIMESTAMP_NTZ '2024-01-01 10:00:00' + make_dt_interval(int(id % 7))")
    log = spark.range(150).select((F.col("id") % 10).alias("user_id"), day.alias("order_completed_at"), (F.col("id") % 13).alias("cart"))
    log.write.parquet(str(tmp_path / "log"))
    return spark.read.parquet(str(tmp_path / "log"))


def test_trimming_reads_the_log_once_more_for_its_result(stored_log):
    assert times_read(baskets.trim_heavy_users(stored_log)) == 1


def test_consecutive_orders_need_no_join_of_the_lines_with_themselves(stored_log):
    # The lines, and the first and last time of each buyer.
    assert times_read(baskets.consecutive_reorders(baskets.history_of(stored_log))) == 2


def test_target_encoding_reads_its_rows_once_more_for_its_result(stored_log):
    labels = stored_log.select("user_id", "cart", (F.col("cart") % 2).cast("int").alias("target"))
    assert times_read(baskets.target_encoding(labels)) == 1


def test_column_roles_read_the_table_once(stored_log):
    assert times_read(baskets.column_roles(stored_log, ["user_id", "cart"])) == 1


def test_history_bits_are_dealt_to_many_tasks(stored_log):
    bits = baskets.purchase_history_bits(baskets.history_of(stored_log))
    assert bits.rdd.getNumPartitions() == 8
