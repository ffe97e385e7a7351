"""Time zones, constant samples, repeated cans and many buckets. All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ordered import drop_internal, global_ordinal, with_previous
from tidemark.plans import baskets, steel
from tidemark.relational import painting


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_a_day_across_the_clock_change_is_a_day(new_york):
    rows = [(1, dt.datetime(2021, 3, 13, 12), 5), (1, dt.datetime(2021, 3, 14, 12), 6)]
    log = new_york.createDataFrame(rows, "user_id long, order_completed_at timestamp_ntz, cart long")
    assert {r.cart: r.days_since for r in baskets.item_recency(log).collect()} == {5: 1, 6: 0}


def test_constant_samples_have_defined_results(spark):
    rows = [("C", i % 2, 3.0) for i in range(12)] + [("S", i % 2, float(i)) for i in range(12)]
    long = spark.createDataFrame(rows, "element string, arm int, value double")
    assert {r.element: r.p_value is None or r.p_value != r.p_value for r in steel.t_test(long, ["element"]).collect()} \
        == {"C": True, "S": False}
    assert {r.element: r.W is None for r in steel.shapiro_wilk(long, ["element"]).collect()} == {"C": True, "S": False}
    assert steel.mann_whitney(long, ["element"]).count() == 2
    melts = spark.createDataFrame([("EAF", 0.1), ("EAF", 0.1), ("open", 0.1), ("open", 0.3)], "furnace string, S double")
    found = steel.density_table(melts).groupBy("furnace").agg(F.count("density").alias("n")).collect()
    assert {r.furnace: r.n for r in found} == {"EAF": 0, "open": 200}


def test_a_can_listed_twice_holds_its_paint_once(spark):
    cans = spark.createDataFrame([(1, "r"), (1, "r"), (2, "g"), (3, "b")], "v_id int, v_color string")
    strokes = spark.createDataFrame([(7, 1, 10), (7, 2, 10), (7, 3, 10)], "b_q_id int, b_v_id int, b_vol int")
    squares = spark.createDataFrame([(7, "x")], "q_id int, q_name string")
    assert [tuple(r) for r in painting.equal_components(squares, cans, strokes).collect()] == [("x", 10)]


@pytest.mark.parametrize("rows_per_bucket", [2, 10, 10**9])
def test_any_number_of_buckets_gives_the_same_order(spark, rows_per_bucket):
    df = spark.range(4_000).select((F.col("id") * 7919 % 4_000).alias("x"))
    got = drop_internal(global_ordinal(df, ["x"], name="n", sums={"s": "x"}, rows_per_bucket=rows_per_bucket))
    assert got.where((F.col("n") != F.col("x") + 1) | (F.col("s") != F.col("x") * (F.col("x") + 1) / 2)).count() == 0
    previous = with_previous(df, ["x"], ["x"], rows_per_bucket=rows_per_bucket)
    assert previous.where(~F.col("prev_x").eqNullSafe(F.when(F.col("x") > 0, F.col("x") - 1))).count() == 0
