"""Naval fleet: ship classes, ships, battles and battle outcomes.

Tables: ``classes`` (class, type, country, numguns, bore, displacement),
``ships`` (name, class, launched), ``battles`` (name, date) and ``outcomes``
(ship, battle, result). A ship named after a class belongs to that class even
when it appears only in ``outcomes``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import drop_internal, global_ordinal, with_previous


def class_members(classes: DataFrame, ships: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct (country, ship): ships of a country's classes plus ships in
    outcomes whose name is one of its classes."""
    listed = ships.join(classes.select("class", "country"), "class").select("country", "name")
    heads = outcomes.join(classes.select("class", "country"), outcomes["ship"] == classes["class"]).select(
        "country", F.col("ship").alias("name"))
    return listed.unionByName(heads).distinct()


def groups_where_all(classes: DataFrame, ships: DataFrame, outcomes: DataFrame, result: str = "sunk"
                     ) -> DataFrame:
    """Countries with at least one ship, all of whose ships have ``result``."""
    hit = outcomes.where(F.col("result") == result).select(F.col("ship").alias("name")).distinct() \
        .withColumn("_hit", F.lit(True))
    members = class_members(classes, ships, outcomes).join(hit, "name", "left")
    return members.groupBy("country").agg(F.bool_and(F.col("_hit").isNotNull()).alias("_all")) \
        .where("_all").select("country")


def groups_where_none(classes: DataFrame, ships: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Countries none of whose listed ships appears in any outcome, including
    countries without ships."""
    fought = ships.join(outcomes.select(F.col("ship").alias("name")), "name", "left_semi") \
        .join(classes.select("class", "country"), "class").select("country")
    return classes.select("country").distinct().join(fought, "country", "left_anti")


def expand_by_count(classes: DataFrame, type_value: str = "bc", n_col: str = "numguns") -> DataFrame:
    """One row per gun of each class of ``type_value``: num = 'bc-1' .. 'bc-N'.
    Classes with a null or non-positive count give no rows."""
    picked = classes.where((F.col("type") == type_value) & (F.col(n_col) >= 1))
    return picked.select("class", F.explode(F.sequence(F.lit(1), F.col(n_col).cast("int"))).alias("_i")).select(
        "class", F.concat(F.lit(f"{type_value}-"), F.col("_i").cast("string")).alias("num"))


def argmax_measure(classes: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Per country the largest of the weighted measures over its classes,
    with every class reaching it (ties kept)."""
    weights = weights or {"numguns": 5000.0, "bore": 3000.0, "displacement": 1.0}
    measure = F.greatest(*[F.col(c).cast("double") * w for c, w in weights.items()])
    per_class = classes.select("country", F.col("class").alias("name"), measure.alias("m"))
    top = per_class.groupBy("country").agg(F.max("m").alias("max_val"))
    return per_class.join(top, "country").where(F.col("m") == F.col("max_val")).select("country", "max_val", "name")


def next_leap_election(battles: DataFrame, years_ahead: int = 8) -> DataFrame:
    """For each battle, the first election day strictly after it: the
    Tuesday after the first Monday of April, held in leap years only.
    Candidate years are the battle's year and the following ``years_ahead``."""
    year = F.year("date")

    def leap(y):
        return (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))

    def election(y):
        return F.date_add(F.next_day(F.make_date(y, F.lit(3), F.lit(31)), "MON"), 1)

    days = F.transform(F.filter(F.sequence(year, year + years_ahead), leap), election)
    return battles.select("name", F.col("date").alias("battle_dt"),
                          F.array_min(F.filter(days, lambda d: d > F.col("date"))).alias("election_dt"))


def known_before(ships: DataFrame, outcomes: DataFrame, battles: DataFrame, year: int = 1941) -> DataFrame:
    """Ships certainly afloat before ``year``: launched before it, in a
    battle before it, or the lead ship (named after its class) of a class with
    such a ship, whether the lead ship is listed in ships or only in outcomes."""
    early_battle = outcomes.join(battles.where(F.year("date") < year).select(F.col("name").alias("battle")),
                                 "battle", "left_semi").select(F.col("ship").alias("name"))
    launched = ships.where(F.col("launched") < year).select("name")
    fought_listed = ships.join(early_battle, "name", "left_semi")
    early_classes = launched.join(ships, "name").select("class").unionByName(
        fought_listed.select("class")).distinct()
    lead_listed = ships.join(early_classes, ships["name"] == early_classes["class"], "left_semi").select("name")
    lead_outcome = outcomes.join(early_classes, outcomes["ship"] == early_classes["class"], "left_semi") \
        .select(F.col("ship").alias("name"))
    return launched.unionByName(early_battle).unionByName(lead_listed).unionByName(lead_outcome).distinct()


def fold_into_columns(battles: DataFrame, order: tuple[str, ...] = ("date", "name")) -> DataFrame:
    """Number rows 1..N by ``order``; row k of the first ceil(N/2) sits beside
    row k + ceil(N/2)."""
    numbered = drop_internal(global_ordinal(battles, list(order), name="rn"))
    half = numbered.agg(F.ceil(F.count("*") / 2)).scalar()
    first = numbered.where(F.col("rn") <= half).select(
        F.col("rn").cast("int").alias("rn1"), F.col("name").alias("name1"), F.col("date").alias("date1"))
    second = numbered.where(F.col("rn") > half).select(
        (F.col("rn") - half).cast("int").alias("rn1"), F.col("rn").cast("int").alias("rn2"),
        F.col("name").alias("name2"), F.col("date").alias("date2"))
    return first.join(second, "rn1", "left").select("rn1", "name1", "date1", "rn2", "name2", "date2")


def elapsed_until_next(battles: DataFrame, as_of: dt.date) -> DataFrame:
    """For each battle date, whole years and months until the next later
    battle date (or ``as_of`` for the last), as 'Y y., M m.' with zero parts
    left out ('' under a month). A month is complete once adding it to the
    start date does not pass the end date."""
    dates = battles.select(F.col("date").alias("date1")).distinct() \
        .withColumn("_neg", -F.unix_date("date1").cast("long"))
    nxt = with_previous(dates, [("_neg", True)], ["date1"], prefix="next_")
    date2 = F.coalesce(F.col("next_date1"), F.lit(as_of))
    approx = F.floor(F.months_between(date2, F.col("date1")))
    months = (F.when(F.add_months("date1", approx.cast("int")) > date2, approx - 1)
              .when(F.add_months("date1", (approx + 1).cast("int")) <= date2, approx + 1)
              .otherwise(approx).cast("int"))
    y, m = F.floor(months / 12).cast("int"), (months % 12).cast("int")
    age = F.concat_ws(", ", F.when(y > 0, F.concat(y.cast("string"), F.lit(" y."))),
                      F.when(m > 0, F.concat(m.cast("string"), F.lit(" m."))))
    return nxt.select(age.alias("age"), "date1", date2.alias("date2"))


def dense_period_counts(battles: DataFrame, years: int = 10) -> DataFrame:
    """Distinct battle dates per decade from the earliest decade to the
    latest, empty decades as 0; decades labelled like '1940s'."""
    decade = (F.floor(F.year("date") / years) * years).cast("int")
    counts = battles.select(decade.alias("d"), "date").distinct().groupBy("d").agg(F.count("*").alias("n_battles"))
    lo, hi = counts.agg(F.min("d")).scalar(), counts.agg(F.max("d")).scalar()
    spine = battles.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, F.lit(years))).alias("d"))
    return spine.join(counts, "d", "left").select(
        F.concat(F.col("d").cast("string"), F.lit("s")).alias("decade"),
        F.coalesce("n_battles", F.lit(0)).cast("long").alias("n_battles"))


def first_invalid_character(ships: DataFrame, col: str = "name", pattern: str = "[^A-Za-z]") -> DataFrame:
    """Position (1-based) and value of the first character matching
    ``pattern`` in each value; values without one are left out."""
    pos = F.regexp_instr(F.col(col), F.lit(pattern))
    return ships.select(col, pos.cast("int").alias("pos")).where(F.col("pos") > 0).select(
        col, "pos", F.substring(F.col(col), F.col("pos"), F.lit(1)).alias("pat"))


def last_weekday_of_month(battles: DataFrame, day: str = "FRI") -> DataFrame:
    """The last given weekday of each date's month."""
    return battles.select("name", "date",
                          F.next_day(F.date_sub(F.last_day("date"), 7), day).alias("last_friday"))
