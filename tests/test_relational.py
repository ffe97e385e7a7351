"""Relational patterns on small hand-built tables, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row

from tidemark.operators.asof import asof_forward
from tidemark.operators.ordered import running_sum_within
from tidemark.relational import catalogue, fleet, ledgers, painting

D = dt.date


def test_id_gap_bounds(spark):
    df = spark.createDataFrame([(1,), (2,), (5,), (7,)], "q_id long")
    assert tuple(painting.id_gap_bounds(df).first()) == (3, 6)
    df = spark.createDataFrame([(1,), (2,), (3,)], "q_id long")
    assert tuple(painting.id_gap_bounds(df).first()) == (None, None)


def test_alternating_product(spark):
    t0 = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(t0 + dt.timedelta(seconds=i), 1, i, v) for i, v in enumerate([8, 2, 3, 4])],
                               "b_datetime timestamp_ntz, b_q_id long, b_v_id long, b_vol int")
    got = [r.sv for r in painting.alternating_product(df).orderBy("b_v_id").collect()]
    assert got == pytest.approx([8, 4, 12, 3])


def test_triples(spark):
    df = spark.createDataFrame([(v,) for v in [3, 4, 5, 6, 6, None]], "b_vol int")
    got = sorted(tuple(r) for r in painting.non_obtuse_triples(df).collect())
    assert got == [(3, 4, 5), (4, 5, 6)]
    df = spark.createDataFrame([(v,) for v in [2, 5, 8]], "b_vol int")
    (r,) = painting.midpoint_triples(df).collect()
    assert (r.up, r.down, r.side, r.rad) == (2, 8, 5.0, 2.0)


def test_time_islands(spark):
    t0 = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(t0 + dt.timedelta(seconds=s),) for s in [0, 1, 2, 10, 10]], "b_datetime timestamp_ntz")
    got = [tuple(r) for r in painting.time_islands(df).collect()]
    assert got == [(t0, t0 + dt.timedelta(seconds=2))]


def test_last_event_per_hour_uses_24_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 1, 10),), (dt.datetime(2020, 1, 1, 13, 20),)],
                               "b_datetime timestamp_ntz")
    assert painting.last_event_per_hour(df).count() == 2


def test_next_free_day(spark):
    # 2021-01-02 is a Saturday; payouts on Saturday and Monday push collection to Tuesday.
    inc = spark.createDataFrame([(1, D(2021, 1, 2)), (1, D(2021, 1, 6))], "point long, date date")
    out = spark.createDataFrame([(1, D(2021, 1, 2)), (1, D(2021, 1, 4))], "point long, date date")
    got = {r.DP: r.DI for r in ledgers.next_free_day(inc, out).collect()}
    assert got == {D(2021, 1, 2): D(2021, 1, 5), D(2021, 1, 6): D(2021, 1, 6)}


def _naive_next_free(receipts, payouts):
    out = {}
    for p, d in receipts:
        if (p, d) not in payouts:
            out[(p, d)] = d
            continue
        f = d + dt.timedelta(days=1)
        while (p, f) in payouts or f.isoweekday() == 7:
            f += dt.timedelta(days=1)
        out[(p, d)] = f
    return out


def test_next_free_day_matches_naive(spark):
    import random
    rnd = random.Random(3)
    base = D(2021, 3, 1)
    receipts = {(rnd.randint(1, 4), base + dt.timedelta(days=rnd.randint(0, 40))) for _ in range(60)}
    payouts = {(rnd.randint(1, 4), base + dt.timedelta(days=rnd.randint(0, 45))) for _ in range(120)}
    inc = spark.createDataFrame(sorted(receipts), "point long, date date")
    out = spark.createDataFrame(sorted(payouts), "point long, date date")
    got = {(r.point, r.DP): r.DI for r in ledgers.next_free_day(inc, out).collect()}
    assert got == _naive_next_free(receipts, payouts)


def test_asof_forward_matches_naive(spark):
    left = [(k, t) for k in (1, 2, None) for t in range(0, 30, 3)]
    right = [(k, t, f"{k}-{t}") for k in (1, 1, 2) for t in range(0, 30, 4)]
    l = spark.createDataFrame(left, "k long, t long")
    r = spark.createDataFrame(right, "k long, t long, tag string")
    got = {(x.k, x.t): x.next_t for x in asof_forward(l, r, ["k"], "t", ["t", "tag"], rows_per_bucket=7).collect()}
    want = {}
    for k, t in left:
        later = [rt for rk, rt, _ in right if rk == k and k is not None and rt > t]
        want[(k, t)] = min(later) if later else None
    assert got == want


def test_running_sum_within_matches_naive(spark):
    rows = [("a" if i % 3 else "b", i, i % 5) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {r.o: r.running for r in running_sum_within(df, ["g"], ["o"], "v", rows_per_bucket=6).collect()}
    for g in ("a", "b"):
        total = 0
        for _, o, v in sorted(x for x in rows if x[0] == g):
            total += v
            assert got[o] == total


def test_greedy_allocation_matches_naive(spark):
    utq = spark.createDataFrame([(q, f"Q{q}") for q in range(1, 7)], "q_id long, q_name string")
    utv = spark.createDataFrame([(v, "rgb"[v % 3]) for v in range(1, 10)], "v_id long, v_color string")
    strokes = [(dt.datetime(2020, 1, 1), q, v, vol) for q, v, vol in
               [(1, 1, 200), (1, 2, 255), (2, 3, 100), (3, 4, 50), (4, 5, 255), (5, 1, 50), (6, 7, 10)]]
    utb = spark.createDataFrame(strokes, "b_datetime timestamp_ntz, b_q_id long, b_v_id long, b_vol int")
    got = {r.q_id for r in painting.greedy_allocation(utq, utv, utb).collect()}
    colour = {v: "rgb"[v % 3] for v in range(1, 10)}
    used_can = {}
    paint = {}
    for _, q, v, vol in strokes:
        used_can[v] = used_can.get(v, 0) + vol
        paint[(q, colour[v])] = paint.get((q, colour[v]), 0) + vol
    want = set()
    for c in "rgb":
        stock = sum(255 - used_can.get(v, 0) for v in colour if colour[v] == c and used_can.get(v, 0) < 255)
        needs = sorted((255 - paint.get((q, c), 0), q) for q in range(1, 7))
        run = 0
        for need, q in needs:
            run += need
            if run > stock:
                want.add(q)
    assert got == want


def test_four_rankings(spark):
    df = spark.createDataFrame([("B", 3), ("A", 1), ("A", 2), ("C", 9), ("B", 4)], "maker string, model long")
    got = sorted(tuple(r) for r in catalogue.four_rankings(df).collect())
    assert got == [("A", 1, 1, 1, 1, 2), ("A", 2, 2, 1, 1, 2), ("B", 3, 3, 2, 3, 4), ("B", 4, 4, 2, 3, 4),
                   ("C", 9, 5, 3, 5, 5)]


def test_marker_segments(spark):
    rows = [(1, 10, "y", "laser", 100), (2, 11, "n", "jet", 200), (3, 12, "y", "jet", 300), (4, 9, "n", "laser", 50)]
    df = spark.createDataFrame(rows, "code long, model long, color string, type string, price int")
    got = {r.code: (r.max_model, r.distinct_types, float(r.avg_price)) for r in catalogue.marker_segments(df).collect()}
    assert got == {1: (10, 1, 100.0), 2: (12, 1, 250.0), 3: (12, 1, 250.0), 4: (9, 1, 50.0)}


def test_doubling_chain_null_fails(spark):
    rows = [(1, 2, 4, 8, 16), (2, 2, 4, None, 16), (3, 2, 3, 8, 16)]
    df = spark.createDataFrame(rows, "code long, speed int, ram int, price int, screen int")
    assert [r.code for r in catalogue.geometric_chain_rows(df).collect()] == [1]


def test_gun_rows_null_and_zero(spark):
    df = spark.createDataFrame([("A", "bc", 2), ("B", "bc", 0), ("C", "bc", None), ("D", "bb", 3)],
                               "class string, type string, numguns int")
    assert sorted(tuple(r) for r in fleet.expand_by_count(df).collect()) == [("A", "bc-1"), ("A", "bc-2")]


def test_next_leap_election(spark):
    df = spark.createDataFrame([("X", D(1896, 5, 1)), ("Y", D(2024, 1, 1))], "name string, date date")
    got = {r.name: r.election_dt for r in fleet.next_leap_election(df).collect()}
    assert got == {"X": D(1904, 4, 5), "Y": D(2024, 4, 2)}


def test_elapsed_until_next(spark):
    df = spark.createDataFrame([("a", D(2021, 1, 31)), ("b", D(2021, 2, 28))], "name string, date date")
    got = {r.date1: r.age for r in fleet.elapsed_until_next(df, D(2022, 5, 1)).collect()}
    assert got == {D(2021, 1, 31): "1 m.", D(2021, 2, 28): "1 y., 2 m."}
    df = spark.createDataFrame([("a", D(2021, 1, 31)), ("b", D(2021, 2, 10))], "name string, date date")
    got = {r.date1: r.age for r in fleet.elapsed_until_next(df, D(2021, 3, 1)).collect()}
    assert got[D(2021, 1, 31)] == ""


def test_last_friday(spark):
    df = spark.createDataFrame([("a", D(2024, 2, 3))], "name string, date date")
    assert fleet.last_weekday_of_month(df).first().last_friday == D(2024, 2, 23)


def test_zip_ledgers_pads(spark):
    inc = spark.createDataFrame([(1, 1, D(2021, 1, 1), 10), (2, 1, D(2021, 1, 1), 20)],
                                "code long, point long, date date, inc int")
    out = spark.createDataFrame([(5, 2, D(2021, 1, 1), 7)], "code long, point long, date date, out int")
    got = sorted(tuple(r) for r in ledgers.zip_ledgers(inc, out).collect())
    assert got == [(D(2021, 1, 1), 1, 1, 10, 2, 7), (D(2021, 1, 1), 2, 1, 20, None, None)]


def test_interleave_ends(spark):
    pc = spark.createDataFrame([(c, c * 10, 100) for c in (1, 2, 3)], "code long, model long, price int")
    laptop = spark.createDataFrame([(c, c * 100, 200) for c in (1, 2)], "code long, model long, price int")
    printer = spark.createDataFrame([], "code long, model long, price int")
    got = [(r.type, r.model) for r in catalogue.interleave_ends(pc, laptop, printer).orderBy("id").collect()]
    # first of each type, then last of each, then second ones.
    assert got == [("Laptop", 100), ("PC", 10), ("Laptop", 200), ("PC", 30), ("PC", 20)]


def test_complete_sets_left(spark):
    utv = spark.createDataFrame([(1, "r"), (2, "g"), (3, "b"), (4, "b")], "v_id long, v_color string")
    utb = spark.createDataFrame([(1, 55), (2, 255), (3, 100)], "b_v_id long, b_vol int")
    assert painting.complete_sets_left(utv, utb).first().Qty == 0
    utb = spark.createDataFrame([(1, 55), (2, 0), (3, 100)], "b_v_id long, b_vol int")
    assert painting.complete_sets_left(utv, utb).first().Qty == 0
    utv2 = spark.createDataFrame([(1, "r"), (2, "g"), (3, "b"), (5, "r"), (6, "g")], "v_id long, v_color string")
    utb2 = spark.createDataFrame([(3, 0)], "b_v_id long, b_vol int")
    assert painting.complete_sets_left(utv2, utb2).first().Qty == 1
