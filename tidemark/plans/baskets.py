"""Repeat-purchase features for next-basket prediction.

Input is an order log of (user_id, order_completed_at, cart) lines, where an
order is a distinct (user, time). Each buyer's last order is held out as the
label; every feature block reads only the earlier orders (the history) and is
keyed by (user_id, cart).

Scale notes: one buyer can hold a large share of all lines, so nothing here
runs a window over a buyer's orders or lines. Orders are numbered with the
range-bucketed ordinal (tidemark.operators.ordered), and all other per-buyer
facts are aggregations, which Spark combines map-side. Windows are only used
over (user, cart) pair tables, whose size per buyer is bounded by the number
of distinct items.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.times import seconds_between
from tidemark.operators.ordered import ordinal_within
from tidemark.session import ensure_checkpoint_dir, materialize
from tidemark.sources.tables import read_table

USER, TS, ITEM = "user_id", "order_completed_at", "cart"
PAIR = [USER, ITEM]
# Parts that each buyer's lines are dealt into, by item, when they meet the buyer's facts.
BUYER_PARTS = 8
# Values of purchase histories that a task returns at once.
BITS_AT_ONCE = 4_000_000
WEEKDAYS = ["Mo", "Tu", "We", "Th", "Fr", "Sa", "Su"]
HOURS = [f"hr{h}" for h in range(24)]


# Ingest ----------------------------------------------------------------------------------------

def clean_log(log: DataFrame) -> DataFrame:
    """Exact repeated lines collapse to one; nothing else changes."""
    return log.select(USER, TS, ITEM).distinct()


def write_clean_log(log: DataFrame, path: str) -> None:
    clean_log(log).write.mode("errorifexists").parquet(path)


def ingest_basket_log(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Read the raw log with its declared schema, collapse repeats, write the
    cleaned log as Parquet and return the written table."""
    if out_path is None:
        out_path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/basket_log_clean-{uuid.uuid4().hex}"
    write_clean_log(read_table(spark, root, "basket_log"), out_path)
    return spark.read.parquet(out_path)


# Heavy buyers ---------------------------------------------------------------------------------

def trim_heavy_users(log: DataFrame, q_items: float = 0.95, q_rows: float = 0.9) -> DataFrame:
    """Two rounds: keep buyers strictly below the ``q_items`` quantile of
    distinct items, then, among those, strictly below the ``q_rows`` quantile
    of raw lines. Quantiles interpolate linearly between order statistics."""
    buyers = materialize(log.groupBy(USER, ITEM).agg(F.count("*").alias("_n")).groupBy(USER).agg(
        F.count(ITEM).alias("_items"), F.sum("_n").alias("_rows")))
    kept = buyers.where(F.col("_items") < buyers.agg(F.percentile("_items", q_items)).scalar())
    kept = kept.where(F.col("_rows") < kept.agg(F.percentile("_rows", q_rows)).scalar())
    return log.join(kept.select(USER), USER, "left_semi")


# Label and history ----------------------------------------------------------------------------

class Holdout:
    """Last order of every buyer with two or more orders, and the history before it."""

    def __init__(self, log: DataFrame):
        # Buyers with two different times have two orders or more.
        ends = log.groupBy(USER).agg(F.min(TS).alias("_first"), F.max(TS).alias("_last")).where("_first < _last")
        # Facts are repeated per part, so that the busiest buyer's lines spread over many tasks.
        ends = ends.select(USER, "_last", F.explode(F.sequence(F.lit(0), F.lit(BUYER_PARTS - 1))).alias("_part"))
        lines = log.select(USER, TS, ITEM, F.pmod(F.xxhash64(ITEM), F.lit(BUYER_PARTS)).cast("int").alias("_part"))
        # The part stays a key of what follows, which then needs no further shuffle.
        self._lines = lines.join(ends, [USER, "_part"]).select(
            USER, "_part", TS, ITEM, (F.col(TS) == F.col("_last")).alias("_is_last"))
        self.history = self._lines.where(~F.col("_is_last")).distinct().select(USER, TS, ITEM)

    def labels(self) -> DataFrame:
        pairs = self._lines.where(F.col("_is_last").isNotNull()).groupBy(USER, "_part", ITEM).agg(
            F.bool_or("_is_last").alias("_again"), F.bool_and("_is_last").alias("_new"))
        return pairs.where(~F.col("_new")).select(*PAIR, F.col("_again").cast("int").alias("target"))


def history_of(log: DataFrame) -> DataFrame:
    return Holdout(log).history


def numbered_orders(history: DataFrame) -> DataFrame:
    """Every order of the history with its number of items, ``size``, and ``order_no`` 1, 2, ... per buyer by time."""
    # Numbering reads the orders several times.
    orders = materialize(history.groupBy(USER, TS).agg(F.count(ITEM).alias("size")))
    return ordinal_within(orders, [USER], [(TS, True)], name="order_no")


def number_orders(history: DataFrame) -> DataFrame:
    """History lines with ``order_no`` 1, 2, ... per buyer by time."""
    return history.join(numbered_orders(history).drop("size"), [USER, TS])


# Feature blocks -------------------------------------------------------------------------------
# A block sums up lines per pair and then compares the pairs of a buyer. The table of all blocks takes the
# same two steps, each once for all of them.

def _order_ranks(pairs: DataFrame) -> DataFrame:
    """Adds the dense rank of ``orders``, ascending within the buyer."""
    w = Window.partitionBy(USER).orderBy("orders")
    return pairs.withColumn("orders_rank", F.dense_rank().over(w).cast("int"))


def _reorder_ranks(pairs: DataFrame) -> DataFrame:
    """Adds the dense rank of ``reorders``, ascending among the buyer's reordered items; 0 when never reordered."""
    w = Window.partitionBy(USER, F.col("reorders") > 0).orderBy("reorders")
    return pairs.withColumn(
        "reorders_rank",
        F.when(F.col("reorders") > 0, F.dense_rank().over(w)).otherwise(F.lit(0)).cast("int"))


def _follows() -> Column:
    """Whether a numbered line's item is also in the buyer's order before."""
    # A pair has at most one line per order of its buyer.
    return F.lag("order_no").over(Window.partitionBy(*PAIR).orderBy("order_no")) == F.col("order_no") - 1


def item_order_counts(history: DataFrame) -> DataFrame:
    """Orders per pair (lines are distinct, so lines = orders) and their dense
    rank ascending within the buyer."""
    return _order_ranks(history.groupBy(*PAIR).agg(F.count("*").alias("orders")))


def consecutive_reorders(history: DataFrame) -> DataFrame:
    """Times the item is in both order n and n + 1 of the buyer; dense rank
    ascending among the buyer's reordered items, 0 when never reordered."""
    lines = number_orders(history).select(*PAIR, _follows().alias("_hit"))
    return _reorder_ranks(lines.groupBy(*PAIR).agg(F.count_if("_hit").alias("reorders")))


def _size_stats(orders: DataFrame) -> DataFrame:
    return orders.groupBy(USER).agg(
        F.mode("size", deterministic=True).alias("size_mode"),
        F.min("size").alias("size_min"),
        F.max("size").alias("size_max"),
        F.floor(F.avg("size")).cast("bigint").alias("size_mean"),
    )


def basket_size_stats(history: DataFrame) -> DataFrame:
    """Per buyer: most common basket size (smallest on ties), min, max and
    floor of the mean."""
    return _size_stats(history.groupBy(USER, TS).agg(F.count(ITEM).alias("size")))


def _top_flags(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds the flags of ``offer_flags`` to pairs with ``reorders`` and ``orders``."""
    w = Window.partitionBy(USER).orderBy(F.col(ITEM).isNull(), F.col("reorders").desc(), F.col("orders").desc(), F.col(ITEM).asc())
    return pairs.withColumn("_pos", F.row_number().over(w)).join(sizes, USER).select(*pairs.columns, *[
        (F.col("_pos") <= F.col(f"size_{s}")).cast("int").alias(f"top_{s}") for s in ("mode", "min", "max", "mean")])


def offer_flags(history: DataFrame) -> DataFrame:
    """Flag items within the buyer's top k by reorders, then orders, then
    item, for k = each basket-size statistic."""
    orders = materialize(numbered_orders(history))
    lines = history.join(orders.drop("size"), [USER, TS]).select(*PAIR, _follows().alias("_hit"))
    pairs = lines.groupBy(*PAIR).agg(F.count_if("_hit").alias("reorders"), F.count("*").alias("orders"))
    return _top_flags(pairs.where(F.col(ITEM).isNotNull()), _size_stats(orders)).drop("reorders", "orders")


def purchase_history_bits(history: DataFrame) -> DataFrame:
    """0/1 per history order, oldest first, repeated cyclically up to the
    longest history of any buyer: bit j is order ``j mod n``.

    The output holds W values per pair by definition (W = the longest
    history). Pairs are dealt to all tasks before they grow, and are returned
    in batches that hold a bounded number of values."""
    numbered = materialize(number_orders(history))
    n_orders = numbered.groupBy(USER).agg(F.max("order_no").alias("_n"))
    width = int(n_orders.agg(F.max("_n")).first()[0] or 0)
    positions = numbered.groupBy(*PAIR).agg(F.collect_list(F.col("order_no") - 1).alias("_pos"))
    tasks = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark would drop a shuffle by the keys that the pairs were grouped by, in that order.
    dealt = positions.join(n_orders, USER).select(*PAIR, "_n", "_pos").repartition(tasks, ITEM, USER)

    def repeated(batches):
        at_once = max(1, BITS_AT_ONCE // max(width, 1))
        for batch in batches:
            for start in range(0, len(batch), at_once):
                user, item, sizes, places = batch.slice(start, at_once).columns
                ends = np.cumsum(places.value_lengths().to_numpy())[:-1]
                bits = np.empty((len(user), width), np.int32)
                for row, n, own in zip(bits, sizes.to_numpy(), np.split(places.flatten().to_numpy(), ends), strict=True):
                    once = np.zeros(n, np.int32)
                    once[own] = 1
                    row[:] = np.resize(once, width)
                offsets = pa.array(np.arange(len(user) + 1) * width, pa.int32())
                yield pa.RecordBatch.from_arrays([user, item, pa.ListArray.from_arrays(offsets, pa.array(bits.ravel()))],
                                                 [USER, ITEM, "bits"])

    return dealt.mapInArrow(repeated, f"{USER} long, {ITEM} long, bits array<int>")


def _days_since(history: DataFrame, last: str) -> Column:
    """Whole days from a time to the latest one in the history."""
    return F.floor(seconds_between(history.agg(F.max(TS)).scalar(), F.col(last)) / 86400).cast("bigint").alias("days_since")


def item_recency(history: DataFrame) -> DataFrame:
    """Whole days from the pair's last purchase to the latest history time."""
    return history.groupBy(*PAIR).agg(F.max(TS).alias("_l")).select(*PAIR, _days_since(history, "_l"))


def _bucket_counts(bucket: Column, labels: list[str], suffix: str) -> list[Column]:
    return [F.count_if(bucket == i).alias(f"{label}_{suffix}") for i, label in enumerate(labels)]


def _profile(history: DataFrame, bucket: Column, labels: list[str]) -> DataFrame:
    pair = history.groupBy(*PAIR).agg(*_bucket_counts(bucket, labels, "x"))
    item = history.groupBy(ITEM).agg(*_bucket_counts(bucket, labels, "y"))
    return pair.join(item, ITEM).select(*PAIR, *[f"{lab}_x" for lab in labels], *[f"{lab}_y" for lab in labels])


def weekday_profile(history: DataFrame) -> DataFrame:
    """Purchases per weekday (Monday first) per pair (_x) and per item over all buyers (_y)."""
    return _profile(history, F.weekday(TS), WEEKDAYS)


def hour_profile(history: DataFrame) -> DataFrame:
    """Purchases per hour of day per pair (_x) and per item over all buyers (_y)."""
    return _profile(history, F.hour(TS), HOURS)


def period_frequency_stats(history: DataFrame) -> DataFrame:
    """Min, max and floor of the median of the pair's purchases per active
    month and per active year."""
    months = history.groupBy(*PAIR, F.year(TS).alias("_year"), F.month(TS).alias("_month")).agg(F.count("*").alias("_n"))
    years = months.groupBy(*PAIR, "_year").agg(F.sum("_n").alias("_n"), F.collect_list("_n").alias("_months"))
    # A pair has no more counts than the history has months.
    counts = years.groupBy(*PAIR).agg(F.sort_array(F.flatten(F.collect_list("_months"))).alias("month"),
                                      F.sort_array(F.collect_list("_n")).alias("year"))

    def stats(period: str) -> list[Column]:
        n, size = F.col(period), F.size(period)
        middle = n[F.floor((size - 1) / 2).cast("int")] + n[F.floor(size / 2).cast("int")]
        return [n[0].alias(f"{period}_min"), n[size - 1].alias(f"{period}_max"), F.floor(middle / 2).cast("bigint").alias(f"{period}_median")]

    return counts.select(*PAIR, *stats("month"), *stats("year"))


PERIOD_STATS = [f"{period}_{stat}" for period in ("month", "year") for stat in ("min", "max", "median")]


def _run_stats(pair: np.ndarray, period: np.ndarray) -> list[np.ndarray]:
    """Each pair's min, max and floor of the median of its lines per period. Lines are sorted by pair and time."""
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (period[1:] != period[:-1])))
    n, owner = np.diff(np.append(first, len(pair))), pair[first]
    n = n[np.lexsort((n, owner))]
    ends = np.cumsum(np.bincount(owner))
    starts = np.append(0, ends[:-1])
    return [n[starts], n[ends - 1], (n[(starts + ends - 1) // 2] + n[(starts + ends) // 2]) // 2]


def _pair_sums(lines: DataFrame) -> DataFrame:
    """What each pair's numbered lines add up to: ``orders``, ``reorders``, the last time ``_l``, period statistics
    and purchases per weekday and hour.

    Lines are dealt and sorted by pair, then read once."""
    sorted_lines = lines.select(*PAIR, TS, "order_no", F.year(TS).alias("year"), F.month(TS).alias("month"),
                                F.weekday(TS).alias("weekday"), F.hour(TS).alias("hour")) \
        .repartition(*PAIR).sortWithinPartitions(*PAIR, "order_no")
    names = [*PAIR, "_l", "orders", "reorders", *PERIOD_STATS, *[f"{label}_x" for label in WEEKDAYS + HOURS]]

    def first_lines(table: pa.Table) -> np.ndarray:
        """Where pairs begin."""
        new = np.zeros(len(table), bool)
        new[:1] = True
        for name in PAIR:
            key = table.column(name)
            for part in (key.fill_null(0).to_numpy(), key.is_null().to_numpy()):
                new[1:] |= part[1:] != part[:-1]
        return np.flatnonzero(new)

    def summed(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(table)))
        pair = np.repeat(np.arange(len(starts)), sizes)
        number, year, month, weekday, hour = (table.column(c).to_numpy() for c in ("order_no", "year", "month", "weekday", "hour"))
        # A pair has at most one line per order of its buyer.
        again = np.append(False, (number[1:] == number[:-1] + 1) & (pair[1:] == pair[:-1]))
        counts = [np.bincount(pair * n + at, minlength=len(starts) * n).reshape(-1, n).T for at, n in ((weekday, 7), (hour, 24))]
        sums = [sizes, np.bincount(pair[again], minlength=len(starts)), *_run_stats(pair, year * 12 + month), *_run_stats(pair, year),
                *counts[0], *counts[1]]
        last = table.select([*PAIR, TS]).take(pa.array(starts + sizes - 1)).combine_chunks()
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in last.columns] + [pa.array(x, pa.int64()) for x in sums], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last pair of a batch may go on in the next one.
        open_lines = []
        for batch in batches:
            table = pa.Table.from_batches([*open_lines, batch])
            starts = first_lines(table)
            if len(starts) > 1:
                yield summed(table.slice(0, starts[-1]), starts[:-1])
                open_lines = table.slice(starts[-1]).to_batches()
            else:
                open_lines.append(batch)
        if open_lines:
            table = pa.Table.from_batches(open_lines)
            if len(table):
                yield summed(table, first_lines(table))

    kinds = {f.name: f.dataType.simpleString() for f in lines.schema} | {"_l": lines.schema[TS].dataType.simpleString()}
    return sorted_lines.mapInArrow(rows, ", ".join(f"{name} {kinds.get(name, 'long')}" for name in names))


def pair_features(history: DataFrame, profiles: bool = True, materialized: bool = False) -> DataFrame:
    """Every pair feature block side by side, keyed by (user_id, cart); without
    ``profiles``, only counts, ranks, recency and period statistics.

    The history is materialized once (unless the caller already did). All
    blocks come from one table of sums per pair, so lines are shuffled twice in
    all: to number the orders, and to bring each pair's lines together."""
    if not materialized:
        history = materialize(history)
    orders = materialize(numbered_orders(history))
    pairs = _pair_sums(history.join(orders.drop("size"), [USER, TS]))
    ranked = _reorder_ranks(_order_ranks(pairs.select(*PAIR, "orders", "reorders")))
    names = ["orders", "orders_rank", "reorders", "reorders_rank", "days_since", *PERIOD_STATS]
    if profiles:
        ranked = _top_flags(ranked, _size_stats(orders))
    out = pairs.drop("orders", "reorders").join(ranked, PAIR)
    if profiles:
        out = out.join(history.groupBy(ITEM).agg(*_bucket_counts(F.weekday(TS), WEEKDAYS, "y"), *_bucket_counts(F.hour(TS), HOURS, "y")), ITEM)
        names += [f"{label}_{suffix}" for labels in (WEEKDAYS, HOURS) for suffix in "xy" for label in labels]
        names += ["top_mode", "top_min", "top_max", "top_mean"]
    return out.withColumn("days_since", _days_since(history, "_l")).select(*PAIR, *names)


def reorder_feature_table(log: DataFrame) -> DataFrame:
    """Label and all feature blocks in one training table."""
    holdout = Holdout(log)
    holdout.history = materialize(holdout.history)
    return holdout.labels().join(pair_features(holdout.history, materialized=True), PAIR)


def column_roles(table: DataFrame, features: list[str]) -> DataFrame:
    """Role of each feature column: 'binary' when it holds exactly two
    distinct non-null values, 'item' for item-level columns (suffix '_y'),
    else 'other'. The table is read once: tasks keep only distinct values
    before they are shuffled."""
    values = table.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("_at", "v")) \
        .where(F.col("v").isNotNull()).distinct().groupBy("_at").agg(F.count("*").alias("_values"))
    every = table.sparkSession.createDataFrame(list(enumerate(features)), "_at int, column string")
    role = F.when(F.col("_values") == 2, "binary").when(F.col("column").endswith("_y"), "item").otherwise("other")
    return every.join(values, "_at", "left").select("column", role.alias("role"))


def items_bought_together(log: DataFrame) -> DataFrame:
    """Pairs of items found in one order, and how much more often than chance (``lift``).

    An order is a distinct buyer and time. Rare pairs are kept; repeated lines
    count once. Pairs are counted before they are shuffled.
    """
    lines = materialize(clean_log(log))
    total = F.lit(lines.select(USER, TS).distinct().count())
    other = lines.withColumnRenamed(ITEM, "item_b")
    pairs = lines.withColumnRenamed(ITEM, "item_a").join(other, [USER, TS]).where("item_a < item_b") \
        .groupBy("item_a", "item_b").agg(F.count("*").alias("orders"))
    uses = lambda item, n: lines.groupBy(F.col(ITEM).alias(item)).agg(F.count("*").alias(n))
    n, a, b = F.col("orders"), F.col("_a"), F.col("_b")
    return pairs.join(uses("item_a", "_a"), "item_a").join(uses("item_b", "_b"), "item_b").select(
        "item_a", "item_b", "orders", (n / total).alias("support"), (n / a).alias("confidence_ab"),
        (n / b).alias("confidence_ba"), (n.cast("double") * total / (a.cast("double") * b)).alias("lift"))


# Selection and transforms ---------------------------------------------------------------------

def mutual_information(table: DataFrame, features: list[str], label: str = "target", bins: int = 10) -> DataFrame:
    """Mutual information of each feature, cut into ``bins`` equal-width bins
    over its range (the maximum in the last bin, nulls in their own bin),
    with the label.

    The table is read twice: for the ranges, two numbers per feature, and to
    count labels per bin. Tasks do both on whole columns."""
    read = table.select(F.col(label).alias("_y"), *[F.col(f).cast("double").alias(f"_{i}") for i, f in enumerate(features)])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.drop_null().to_numpy() for c in batch.columns[1:]]
            at = [i for i, c in enumerate(columns) if len(c)]
            # Not-a-number counts as the greatest value.
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array([np.fmin.reduce(columns[i]) for i in at], pa.float64()),
                                              pa.array([columns[i].max() for i in at], pa.float64())], ["at", "lo", "hi"])

    ranges = {r.at: (r.lo, r.hi) for r in read.mapInArrow(ends, "at int, lo double, hi double")
              .groupBy("at").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode(null_encoding="encode")
            y, labels = coded.indices.to_numpy(), len(coded.dictionary)
            for i, column in enumerate(batch.columns[1:]):
                lo, hi = ranges.get(i, (0.0, 0.0))
                with np.errstate(all="ignore"):
                    place = np.floor((column.to_numpy(zero_copy_only=False) - lo) / ((hi - lo) / bins)) + 1
                # A constant feature has one bin.
                place = np.minimum(np.where(np.isnan(place), 1, place), bins).astype(np.int64)
                place[column.is_null().to_numpy(zero_copy_only=False)] = 0
                n = np.bincount(place * labels + y, minlength=(bins + 1) * labels)
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), i, np.int32)), pa.array((found // labels).astype(np.int32)),
                     coded.dictionary.take(pa.array(found % labels)), pa.array(n[found])], ["_at", "_b", label, "_n"])

    kind = table.schema[label].dataType.simpleString()
    names = table.sparkSession.createDataFrame(list(enumerate(features)), "_at int, feature string")
    joint = read.mapInArrow(counted, f"_at int, _b int, `{label}` {kind}, _n long").groupBy("_at", "_b", label).agg(F.sum("_n").alias("_n")) \
        .join(F.broadcast(names), "_at")
    w_f = Window.partitionBy("feature")
    w_b = Window.partitionBy("feature", "_b")
    w_y = Window.partitionBy("feature", label)
    # Tables here are features x bins x labels rows: windows over them are cheap.
    terms = (joint.withColumn("_total", F.sum("_n").over(w_f)).withColumn("_nb", F.sum("_n").over(w_b))
             .withColumn("_ny", F.sum("_n").over(w_y)))
    term = (F.col("_n") / F.col("_total")) * F.ln(F.col("_n") * F.col("_total") / (F.col("_nb") * F.col("_ny")))
    return terms.groupBy("feature").agg(F.sum(term).alias("mi"))


MI_FEATURES = ["orders", "orders_rank", "reorders", "reorders_rank", "days_since",
               "month_min", "month_max", "month_median", "year_min", "year_max", "year_median"]


def select_by_mutual_info(log: DataFrame, threshold: float = 0.001) -> DataFrame:
    holdout = Holdout(log)
    holdout.history = materialize(holdout.history)
    table = holdout.labels().join(pair_features(holdout.history, profiles=False, materialized=True), PAIR)
    mi = mutual_information(materialize(table), MI_FEATURES)
    return mi.select("feature", "mi", (F.col("mi") > threshold).alias("keep"))


def _yeo_johnson(x, lam):
    """Yeo-Johnson transform as a column expression; ``lam`` is a column or number."""
    lam = lam if not isinstance(lam, (int, float)) else F.lit(float(lam))
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    l2 = F.lit(2.0) - lam
    neg = F.when(F.abs(l2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, l2) - 1) / l2)
    return F.when(x >= 0, pos).otherwise(neg)


def value_counts(table: DataFrame, features: list[str]) -> DataFrame:
    """How often each feature has each value: ``feature``, ``x``, ``n``; nulls are left out."""
    return table.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("_f")
    ).select("_f.*").where(F.col("x").isNotNull()).groupBy("feature", "x").agg(F.count("*").alias("n"))


def yeo_johnson_lambdas(values: DataFrame, points: int = 41, precision: float = 1e-3) -> DataFrame:
    """Maximum-likelihood lambda per feature of a table of counted values.

    Each pass evaluates the profile log-likelihood on a grid around the best
    lambda so far, [-5, 5] at first. The grid moves and widens while its best
    point lies on its edge and narrows otherwise. Lambdas whose values double
    precision cannot tell apart take no part. A constant feature gets 1.
    """
    spark = values.sparkSession
    totals = values.groupBy("feature").agg(
        F.sum("n").alias("_n"), F.sum(F.col("n") * F.signum("x") * F.log1p(F.abs("x"))).alias("_s"),
        (F.min("x") == F.max("x")).alias("constant")).collect()
    found = {r.feature: 1.0 for r in totals if r.constant}
    grids = {r.feature: (0.0, 5.0) for r in totals if not r.constant}
    sums = spark.createDataFrame([(r.feature, r._n, r._s) for r in totals], "feature string, _n long, _s double")
    while grids:
        grid = spark.createDataFrame(
            [(f, i, centre - half + 2 * half * i / (points - 1)) for f, (centre, half) in grids.items()
             for i in range(points)], "feature string, _i int, lam double")
        y = _yeo_johnson(F.col("x"), F.col("lam"))
        moments = values.join(F.broadcast(grid), "feature").groupBy("feature", "_i", "lam").agg(
            (F.sum(F.col("n") * y) / F.sum("n")).alias("_m"), (F.sum(F.col("n") * y * y) / F.sum("n")).alias("_m2"))
        variance = F.col("_m2") - F.col("_m") * F.col("_m")
        told_apart = (F.col("_m2") < float("inf")) & (variance > 1e-11 * F.col("_m2"))
        likelihood = F.when(told_apart, (F.col("lam") - 1) * F.col("_s") - F.col("_n") / 2 * F.ln(variance))
        best = moments.join(F.broadcast(sums), "feature").groupBy("feature").agg(
            F.max_by(F.struct("_i", "lam"), likelihood).alias("best")).collect()
        for feature, at in best:
            centre, half = grids.pop(feature)
            if at is None:
                found[feature] = centre
                continue
            half = 2 * half if at._i in (0, points - 1) else 2 * half / (points - 1)
            if half < precision:
                found[feature] = at.lam
            else:
                grids[feature] = (at.lam, half)
    return spark.createDataFrame(list(found.items()), "feature string, lambda double")


def fit_power_transform(table: DataFrame, features: list[str]) -> DataFrame:
    """``feature``, ``lambda``, and ``mean`` and population ``deviation`` of the transformed values.

    Values are counted first, so the search costs as much as there are
    different values, however many rows repeat them.
    """
    values = materialize(value_counts(table, features))
    y = values.join(F.broadcast(yeo_johnson_lambdas(values)), "feature") \
        .select("feature", "lambda", "n", _yeo_johnson(F.col("x"), F.col("lambda")).alias("_y"))
    means = y.groupBy("feature").agg((F.sum(F.col("n") * F.col("_y")) / F.sum("n")).alias("mean"))
    apart = F.col("_y") - F.col("mean")
    return y.join(F.broadcast(means), "feature").groupBy("feature", "lambda", "mean") \
        .agg(F.sqrt(F.sum(F.col("n") * apart * apart) / F.sum("n")).alias("deviation"))


def scaled_power(x: Column, lam: Column | float, mean: Column | float, deviation: Column | float) -> Column:
    """A value under a fitted transform; 0 where the feature was constant."""
    lam, mean, deviation = (v if isinstance(v, Column) else F.lit(float(v)) for v in (lam, mean, deviation))
    return F.when(deviation > 0, (_yeo_johnson(x, lam) - mean) / deviation).otherwise(F.lit(0.0))


def power_transform(table: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Yeo-Johnson with maximum-likelihood lambda per feature, then
    standardised by the mean and population deviation; long output."""
    table = materialize(table.select(*keys, *features))
    fitted = fit_power_transform(table, features)
    long = table.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("_f")
    ).select(*keys, "_f.feature", "_f.x").where(F.col("x").isNotNull())
    value = scaled_power(F.col("x"), F.col("lambda"), F.col("mean"), F.col("deviation"))
    return long.join(F.broadcast(fitted), "feature").select(*keys, "feature", "lambda", value.alias("value"))


def target_encoding(labels: DataFrame, category: str = ITEM, folds: int = 5, smoothing: float = 10.0) -> DataFrame:
    """Out-of-fold smoothed target mean of ``category``: fold = user_id mod
    ``folds``; each row sees only the other folds' rows."""
    rows = labels.withColumn("fold", F.pmod(F.col(USER), F.lit(folds)).cast("int"))
    # All sums come from this small table, so the rows are read twice in all.
    per_cat_fold = materialize(rows.groupBy(category, "fold").agg(F.sum("target").alias("_s"), F.count("*").alias("_c")))
    per_cat = per_cat_fold.groupBy(category).agg(F.sum("_s").alias("_cat_s"), F.sum("_c").alias("_cat_c"))
    per_fold = per_cat_fold.groupBy("fold").agg(F.sum("_s").alias("_fs"), F.sum("_c").alias("_fc"))
    total = per_cat_fold.agg(F.struct(F.sum("_s").alias("s"), F.sum("_c").alias("c"))).scalar()
    prior = per_fold.select("fold", ((total["s"] - F.col("_fs")) / (total["c"] - F.col("_fc"))).alias("_prior"))
    stats = per_cat.join(per_cat_fold, category)
    enc = rows.join(stats, [category, "fold"], "left").join(F.broadcast(prior), "fold")
    other_s = F.col("_cat_s") - F.col("_s")
    other_c = F.col("_cat_c") - F.col("_c")
    return enc.select(USER, category, "fold",
                      ((other_s + smoothing * F.col("_prior")) / (other_c + smoothing)).alias("enc"))


# Jobs over a folder of raw tables ---------------------------------------------------------------

def _log(spark, root):
    return read_table(spark, root, "basket_log")


def _history(spark, root):
    return history_of(_log(spark, root))


def basket_log_ingest_job(spark, root):
    return ingest_basket_log(spark, root)


def heavy_user_trim_job(spark, root):
    return trim_heavy_users(_log(spark, root))


def last_order_labels_job(spark, root):
    return Holdout(_log(spark, root)).labels()


def item_order_counts_job(spark, root):
    return item_order_counts(_history(spark, root))


def consecutive_reorders_job(spark, root):
    return consecutive_reorders(_history(spark, root))


def basket_size_stats_job(spark, root):
    return basket_size_stats(_history(spark, root))


def offer_flags_job(spark, root):
    return offer_flags(materialize(_history(spark, root)))


def purchase_history_bits_job(spark, root):
    return purchase_history_bits(_history(spark, root))


def item_recency_job(spark, root):
    return item_recency(_history(spark, root))


def weekday_profile_job(spark, root):
    return weekday_profile(_history(spark, root))


def hour_profile_job(spark, root):
    return hour_profile(_history(spark, root))


def period_frequency_stats_job(spark, root):
    return period_frequency_stats(_history(spark, root))


def reorder_feature_table_job(spark, root):
    return reorder_feature_table(_log(spark, root))


def mutual_info_selection_job(spark, root):
    return select_by_mutual_info(_log(spark, root))


def power_transform_job(spark, root):
    history = materialize(_history(spark, root))
    table = item_order_counts(history).join(item_recency(history), PAIR)
    return power_transform(table, PAIR, ["orders", "days_since"])


def target_encoding_job(spark, root):
    return target_encoding(Holdout(_log(spark, root)).labels())


def items_bought_together_job(spark, root):
    return items_bought_together(_log(spark, root))


def column_roles_job(spark, root):
    table = reorder_feature_table(_log(spark, root))
    features = [c for c in table.columns if c not in (USER, ITEM, "target")]
    return column_roles(table, features)
