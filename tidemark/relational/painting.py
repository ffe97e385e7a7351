"""Paint consumption: squares painted from cans of three colours.

Tables: ``utq`` (q_id, q_name) squares, ``utv`` (v_id, v_color) cans with
colour 'r', 'g' or 'b', and ``utb`` (b_datetime, b_q_id, b_v_id, b_vol) paint
strokes. A can holds 255 units and a square is white at 255 of each colour.

Strokes are the large table. Time-ordered steps use the whole-table ordinal
helpers; set-of-values puzzles work on distinct values first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import seconds_between
from tidemark.operators.ordered import drop_internal, global_ordinal, running_sum_within, with_previous

CAN = 255
WHITE = 3 * CAN

def time_islands(utb: DataFrame, ts: str = "b_datetime", gap_seconds: int = 1, min_instants: int = 2
                 ) -> DataFrame:
    """Runs of distinct instants where consecutive instants are at most
    ``gap_seconds`` apart; runs with fewer than ``min_instants`` are dropped."""
    instants = utb.select(F.col(ts).alias("t")).where(F.col("t").isNotNull()).distinct()
    prev = with_previous(instants, ["t"], ["t"])
    gap = seconds_between(F.col("t"), F.col("prev_t"))
    starts = F.when(F.col("prev_t").isNull() | (gap > gap_seconds), 1).otherwise(0)
    runs = drop_internal(global_ordinal(prev, ["t"], name="_rn", sums={"run": starts}))
    out = runs.groupBy("run").agg(F.min("t").alias("date_start"), F.max("t").alias("date_finish"),
                                  F.count("*").alias("_n"))
    return out.where(F.col("_n") >= min_instants).select("date_start", "date_finish")


def id_gap_bounds(utq: DataFrame, id_col: str = "q_id") -> DataFrame:
    """Smallest and largest unused id strictly inside [min id, max id]; one
    row of nulls when the range has no gap. Anti joins of id + 1 and id - 1."""
    ids = utq.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    lo, hi = ids.agg(F.min("id")).scalar(), ids.agg(F.max("id")).scalar()
    up = ids.select((F.col("id") + 1).alias("id")).where(F.col("id") < hi).join(ids, "id", "left_anti")
    down = ids.select((F.col("id") - 1).alias("id")).where(F.col("id") > lo).join(ids, "id", "left_anti")
    spark = utq.sparkSession
    return spark.range(1).select(up.agg(F.min("id")).scalar().alias("q_min"),
                                 down.agg(F.max("id")).scalar().alias("q_max"))


def last_event_per_hour(utb: DataFrame, ts: str = "b_datetime") -> DataFrame:
    """Latest timestamp within each clock hour (24-hour buckets per date)."""
    return utb.groupBy(F.date_trunc("hour", F.col(ts)).alias("_h")).agg(F.max(ts).alias(ts)).select(ts)


def multi_grain_totals(utb: DataFrame, ts: str = "b_datetime", vol: str = "b_vol", more_than: int = 10
                       ) -> DataFrame:
    """Paint totals per year, month and day ('YYYY', 'YYYY-MM', 'YYYY-MM-DD')
    for periods with more than ``more_than`` distinct instants.

    Strokes are first summed per instant, then one rollup yields all three
    grains in a single aggregation.
    """
    per_instant = utb.groupBy(F.col(ts).alias("t")).agg(F.sum(vol).alias("v"))
    keyed = per_instant.select(
        F.date_format("t", "yyyy").alias("y"), F.date_format("t", "yyyy-MM").alias("m"),
        F.date_format("t", "yyyy-MM-dd").alias("d"), "v")
    agg = keyed.rollup("y", "m", "d").agg(F.count("*").alias("n"), F.sum("v").alias("total"),
                                          F.grouping_id().alias("_g"))
    return agg.where((F.col("_g") < 7) & (F.col("n") > more_than)).select(
        F.coalesce("d", "m", "y").alias("period"), F.col("total").cast("long").alias("total"))


def _distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()


def non_obtuse_triples(utb: DataFrame, col: str = "b_vol") -> DataFrame:
    """Every a < b < c of distinct values with a*a + b*b >= c*c.

    The output is all such triples, so the work is bounded by the number of
    distinct values cubed, not by the table size. For a pair (a, b) the valid
    c lie in (b, sqrt(a*a + b*b)], so the second join is a range join.
    """
    v = _distinct_values(utb, col)
    a, b, c = v.alias("a"), v.alias("b"), v.alias("c")
    pairs = a.join(b, F.col("a.v") < F.col("b.v")).select(F.col("a.v").alias("a"), F.col("b.v").alias("b"))
    bound = F.col("a").cast("long") * F.col("a") + F.col("b").cast("long") * F.col("b")
    triples = pairs.join(c, (F.col("c.v") > F.col("b")) & (F.col("c.v").cast("long") * F.col("c.v") <= bound))
    return triples.select("a", "b", F.col("c.v").alias("c"))


def midpoint_triples(utb: DataFrame, col: str = "b_vol") -> DataFrame:
    """Pairs up < down of distinct values whose mean is also a value, with
    that mean and sqrt(up * down) / 2 to 2 decimals (the inscribed-circle
    radius of the tangential trapezoid with bases up and down)."""
    v = _distinct_values(utb, col)
    lo, mid = v.alias("lo"), v.alias("mid")
    # For each lower value and midpoint, the upper value is determined.
    cand = lo.join(mid, F.col("lo.v") < F.col("mid.v")).select(
        F.col("lo.v").alias("up"), F.col("mid.v").alias("side"),
        (2 * F.col("mid.v") - F.col("lo.v")).alias("down"))
    found = cand.join(v.withColumnRenamed("v", "down"), "down", "left_semi")
    return found.select("up", "down", F.col("side").cast("double").alias("side"),
                        F.round(F.sqrt(F.col("up").cast("double") * F.col("down")) / 2, 2).alias("rad"))


def full_or_empty(utq: DataFrame, utb: DataFrame, full: int = WHITE) -> DataFrame:
    """White squares (total paint ``full``) and unpainted ones, each with the
    number of white and of unpainted squares."""
    totals = utb.groupBy(F.col("b_q_id").alias("q_id")).agg(F.sum("b_vol").alias("total"))
    squares = utq.join(totals, "q_id", "left").select("q_name", F.coalesce("total", F.lit(0)).alias("total"))
    picked = squares.where((F.col("total") == full) | (F.col("total") == 0))
    whites = squares.agg(F.count_if(F.col("total") == full)).scalar()
    blacks = squares.agg(F.count_if(F.col("total") == 0)).scalar()
    return picked.select("q_name", whites.alias("whites"), blacks.alias("blacks"))


def _cans(utv: DataFrame) -> DataFrame:
    """One row per can; a can listed twice holds its paint once."""
    return utv.groupBy("v_id").agg(F.min("v_color").alias("v_color"))


def _colour_paint(utv: DataFrame, utb: DataFrame) -> DataFrame:
    """Paint per (square, colour)."""
    return utb.join(_cans(utv), F.col("b_v_id") == F.col("v_id")).groupBy(
        F.col("b_q_id").alias("q_id"), "v_color").agg(F.sum("b_vol").alias("vol"))


def shortfall_by_component(utq: DataFrame, utv: DataFrame, utb: DataFrame, target: int = CAN,
                           colours: tuple[str, ...] = ("r", "g", "b")) -> DataFrame:
    """Paint of each colour still needed to bring every square to ``target``
    units of it: target * squares minus the paint already on them."""
    n_squares = utq.agg(F.count("*")).scalar()
    paint = _colour_paint(utv, utb).join(utq.select("q_id"), "q_id", "left_semi")
    used = paint.agg(*[F.coalesce(F.sum(F.when(F.col("v_color") == c, F.col("vol"))), F.lit(0)).alias(c)
                       for c in colours])
    names = {"r": "red", "g": "green", "b": "blue"}
    return used.select(*[(F.lit(target) * n_squares - F.col(c)).cast("long").alias(names.get(c, c))
                         for c in colours])


def alternating_product(utb: DataFrame, order: tuple[str, ...] = ("b_datetime", "b_q_id", "b_v_id"),
                        col: str = "b_vol", digits: int = 8) -> DataFrame:
    """Running v1 / v2 * v3 / v4 ... in ``order``: odd positions multiply and
    even positions divide. Computed as exp of a running sum of signed logs
    (``log_sv`` is returned too, as the product can leave double range)."""
    numbered = drop_internal(global_ordinal(utb, list(order), name="_rn"))
    signed = F.when(F.col("_rn") % 2 == 1, 1.0).otherwise(-1.0) * F.ln(F.col(col).cast("double"))
    run = drop_internal(global_ordinal(numbered, ["_rn"], name="_rn2", sums={"log_sv": signed}))
    return run.select(*utb.columns, F.round(F.exp("log_sv"), digits).alias("sv"), "log_sv")


def greedy_allocation(utq: DataFrame, utv: DataFrame, utb: DataFrame, can: int = CAN) -> DataFrame:
    """Squares left short after the remaining paint is spent, colour by colour.

    For each colour the squares are served smallest need first (ties by
    q_id); a square is short when the running need exceeds the paint left in
    all cans of that colour. A colour with no paint left counts as 0 stock.
    """
    colours = utv.agg(F.sort_array(F.collect_set("v_color")).alias("colours")).scalar()
    grid = utq.select("q_id", F.explode(colours).alias("v_color"))
    need = grid.join(_colour_paint(utv, utb), ["q_id", "v_color"], "left").select(
        "q_id", "v_color", (F.lit(can) - F.coalesce("vol", F.lit(0))).alias("need"))
    running = running_sum_within(need, ["v_color"], ["need", "q_id"], "need", name="vol_need")
    per_can = _cans(utv).join(utb.groupBy("b_v_id").agg(F.sum("b_vol").alias("used")),
                              F.col("v_id") == F.col("b_v_id"), "left").select(
        "v_color", (F.lit(can) - F.coalesce("used", F.lit(0))).alias("left"))
    stock = per_can.where(F.col("left") > 0).groupBy("v_color").agg(F.sum("left").alias("vol_left"))
    short = running.join(stock, "v_color", "left").where(
        F.col("vol_need") > F.coalesce("vol_left", F.lit(0)))
    return short.select("q_id").distinct()


def equal_components(utq: DataFrame, utv: DataFrame, utb: DataFrame, full: int = WHITE) -> DataFrame:
    """Squares painted with all three colours in equal amounts and not white:
    q_name and the amount of one colour."""
    paint = _colour_paint(utv, utb).groupBy("q_id").agg(
        *[F.sum(F.when(F.col("v_color") == c, F.col("vol"))).alias(c) for c in ("r", "g", "b")])
    equal = paint.where(F.col("r").isNotNull() & (F.col("r") == F.col("g")) & (F.col("g") == F.col("b"))
                        & (F.col("r") + F.col("g") + F.col("b") < full))
    return equal.join(utq, "q_id").select("q_name", F.col("r").cast("long").alias("Qty"))


def complete_sets_left(utv: DataFrame, utb: DataFrame, can: int = CAN,
                       colours: tuple[str, ...] = ("r", "g", "b")) -> DataFrame:
    """How many more squares the paint left in the cans could turn white:
    the floor of the scarcest colour's remainder over ``can``, or 0 when a
    colour has nothing left."""
    used = utb.groupBy("b_v_id").agg(F.sum("b_vol").alias("used"))
    left = _cans(utv).join(used, F.col("v_id") == F.col("b_v_id"), "left").select(
        "v_color", (F.lit(can) - F.coalesce("used", F.lit(0))).alias("left")).where(F.col("left") > 0)
    per_colour = left.where(F.col("v_color").isin(*colours)).groupBy("v_color").agg(
        (F.sum("left") / can).alias("sets"))
    return per_colour.agg(F.when(F.count("*") == len(colours), F.floor(F.min("sets"))).otherwise(F.lit(0))
                          .cast("long").alias("Qty"))
