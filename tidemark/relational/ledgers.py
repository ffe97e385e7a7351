"""Cash ledgers of collection points.

Tables: ``income`` and ``outcome`` (code, point, date, inc / out) allow many
rows per point and day; ``income_o`` and ``outcome_o`` (point, date, inc /
out) hold at most one row per point and day. Amounts are decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_forward
from tidemark.operators.ordered import ordinal_within

SUNDAY = 1  # Spark's dayofweek: 1 = Sunday .. 7 = Saturday


def zip_ledgers(income: DataFrame, outcome: DataFrame, by: str = "date", order: str = "code") -> DataFrame:
    """Pair each day's n-th receipt with its n-th payout (both numbered by
    code), padding the shorter side with nulls."""
    inc = ordinal_within(income, [by], [order], name="pos").select(
        by, "pos", F.col("point").alias("inc_point"), "inc")
    out = ordinal_within(outcome, [by], [order], name="pos").select(
        by, "pos", F.col("point").alias("out_point"), "out")
    return inc.join(out, [by, "pos"], "full").select(
        by, F.col("pos").cast("int").alias("pos"), "inc_point", "inc", "out_point", "out")


def compare_ledgers(outcome: DataFrame, outcome_o: DataFrame) -> DataFrame:
    """For points present in both payout ledgers, per point and day, which
    ledger paid more: 'once a day', 'more than once a day' or 'both' (equal).
    A missing side counts as 0."""
    many = outcome.groupBy("point", "date").agg(F.sum("out").alias("b"))
    once = outcome_o.groupBy("point", "date").agg(F.sum("out").alias("a"))
    both_points = outcome.select("point").distinct().join(outcome_o.select("point").distinct(), "point")
    days = once.join(many, ["point", "date"], "full").join(both_points, "point", "left_semi")
    a, b = F.coalesce("a", F.lit(0)), F.coalesce("b", F.lit(0))
    leader = F.when(a > b, "once a day").when(b > a, "more than once a day").otherwise("both")
    return days.select("point", "date", leader.alias("leader"))


def next_free_day(income_o: DataFrame, outcome_o: DataFrame) -> DataFrame:
    """For each receipt (point, date): the collection day DI. It is the
    receipt day itself when the point paid nothing that day, otherwise the
    first later day that is neither a Sunday nor a payout day of the point.

    The first free day after a payout day d is always d + 1, d + 2 or one or
    two days after some later payout, so the candidates are those days that
    are free; the nearest later candidate is found by a forward as-of join.
    """
    receipts = income_o.select("point", "date").distinct()
    payouts = outcome_o.select("point", "date").distinct()
    free_today = receipts.join(payouts, ["point", "date"], "left_anti").select(
        "point", F.col("date").alias("DP"), F.col("date").alias("DI"))
    blocked = receipts.join(payouts, ["point", "date"], "left_semi")
    candidates = payouts.select("point", F.explode(F.array(F.date_add("date", 1), F.date_add("date", 2)))
                                .alias("date")).distinct()
    candidates = candidates.where(F.dayofweek("date") != SUNDAY).join(payouts, ["point", "date"], "left_anti")
    later = asof_forward(blocked, candidates, ["point"], "date", ["date"], strict=True, prefix="free_")
    return free_today.unionByName(later.select("point", F.col("date").alias("DP"), F.col("free_date").alias("DI")))
