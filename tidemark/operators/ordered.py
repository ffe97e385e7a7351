"""Whole-table order without a single-task window.

An unpartitioned window (``Window.orderBy(...)`` with no ``partitionBy``) makes
Spark move every row into one task. These helpers give the same answers, row
numbers, running sums and neighbours in a total order, while the work stays
spread over many tasks:

1. The sort key is packed into one struct whose ascending order is the
   requested order.
2. Range boundaries are keys picked by their hash, so their number follows the
   table and a rerun picks the same.
3. Each row gets its bucket from a binary search over the array of boundaries,
   so equal keys always share a bucket and re-evaluation after a lost executor
   gives the same bucket.
4. Windows run inside each bucket; the per-bucket totals (one row per bucket)
   are turned into offsets and broadcast back.

Group-relative ordinals (``ordinal_within``) use the same buckets, so a group
holding a large share of the rows is still split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OrderSpec = str | tuple[str, bool]

_KEY = "_tm_key"
_BUCKET = "_tm_bucket"
_LOCAL = "_tm_local"
# Name of the range-bucket column that ``bucketize`` and ``global_ordinal`` add.
BUCKET = _BUCKET

# Mean distinct keys of a bucket; the largest bucket of many is about ten times the mean.
# Rows are drawn as boundaries with this seed. Where buckets end does not change a result.
BOUNDARY_SEED = 5
ROWS_PER_BUCKET = 200_000


def _normalise(order: Sequence[OrderSpec]) -> list[tuple[str, bool]]:
    out = []
    for spec in order:
        if isinstance(spec, tuple):
            out.append((spec[0], bool(spec[1])))
        else:
            out.append((spec, True))
    return out


def sort_key(df: DataFrame, order: Sequence[OrderSpec]) -> Column:
    """One struct whose ascending order is ``order``.

    Ascending keys sort nulls first and descending keys nulls last, as Spark's
    ``orderBy`` does. Descending keys must be numeric (they are negated).
    """
    fields = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, (name, ascending) in enumerate(_normalise(order)):
        col = F.col(name)
        if ascending:
            fields.append(col.isNotNull().cast("int").alias(f"n{i}"))
            fields.append(col.alias(f"v{i}"))
        else:
            if not isinstance(types[name], T.NumericType):
                raise TypeError(f"descending order needs a numeric column, got {name}: {types[name]}")
            fields.append(col.isNull().cast("int").alias(f"n{i}"))
            fields.append((-col).alias(f"v{i}"))
    return F.struct(*fields)


def _bucket_expr(key: Column, bounds: list[str]) -> Column:
    """Number of boundaries <= key, by binary search over one array of sorted ``bounds`` (SQL literals)."""
    if not bounds:
        return F.lit(0)
    steps = F.expr(f"array({', '.join(str(1 << i) for i in reversed(range(len(bounds).bit_length())))})")
    # One expression for the whole array: building it column by column would take seconds per thousand.
    places = F.expr(f"array({', '.join(bounds)})")
    # A step beyond the array reads null, which is no boundary below the key.
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(places, at + step - 1) <= key, at + step).otherwise(at))


def _literal(row, fields: list[T.StructField]) -> str:
    """A key struct as SQL, from its fields' text."""
    def text(value: str | None) -> str:
        return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "named_struct(" + ", ".join(
        f"'{f.name}', CAST({text(v)} AS {f.dataType.simpleString()})" for f, v in zip(fields, row, strict=True)) + ")"


def bucketize(df: DataFrame, order: Sequence[OrderSpec], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the packed sort key and a range bucket; buckets follow the order.

    The key of one in ``rows_per_bucket`` rows is a boundary, so the number of
    buckets follows the table without a bound, and so it does where few keys
    have many rows each.
    """
    return _bucketed(df, order, rows_per_bucket)[0]


def _bucketed(df: DataFrame, order: Sequence[OrderSpec], rows_per_bucket: int) -> tuple[DataFrame, list[str]]:
    """The table with key and bucket, and the sorted boundaries as SQL."""
    keyed = df.withColumn(_KEY, sort_key(df, order))
    fields = keyed.schema[_KEY].dataType.fields
    picked = keyed.where(F.rand(BOUNDARY_SEED) * rows_per_bucket < 1).select(_KEY).distinct().orderBy(_KEY) \
        .select([F.col(_KEY)[f.name].cast("string") for f in fields]).collect()
    bounds = [_literal(row, fields) for row in picked]
    return keyed.withColumn(_BUCKET, _bucket_expr(F.col(_KEY), bounds)), bounds


def global_ordinal(df: DataFrame, order: Sequence[OrderSpec], name: str = "ordinal",
                   sums: dict[str, Column | str] | None = None,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Row number 1..N in ``order`` (ties broken arbitrarily unless the order
    is total) plus inclusive running sums in the same order.

    ``sums`` maps output names to the expressions to accumulate.
    """
    sums = {k: (F.col(v) if isinstance(v, str) else v) for k, v in (sums or {}).items()}
    keyed = bucketize(df, order, rows_per_bucket)
    for out, expr in sums.items():
        keyed = keyed.withColumn(f"_tm_v_{out}", expr)
    w = Window.partitionBy(_BUCKET).orderBy(_KEY)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn(_LOCAL, F.row_number().over(w))
    for out in sums:
        local = local.withColumn(f"_tm_r_{out}", F.sum(f"_tm_v_{out}").over(w_run))
    stats = local.groupBy(_BUCKET).agg(
        F.max(_LOCAL).alias("_tm_cnt"),
        *[F.sum(f"_tm_v_{out}").alias(f"_tm_t_{out}") for out in sums],
    )
    # One row per bucket: an unpartitioned window over it is cheap.
    wb = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _BUCKET,
        F.coalesce(F.sum("_tm_cnt").over(wb), F.lit(0)).alias("_tm_off"),
        *[F.coalesce(F.sum(f"_tm_t_{out}").over(wb), F.lit(0)).alias(f"_tm_o_{out}") for out in sums],
    )
    out_df = local.join(F.broadcast(offsets), _BUCKET).withColumn(name, F.col("_tm_off") + F.col(_LOCAL))
    for out in sums:
        out_df = out_df.withColumn(out, F.col(f"_tm_o_{out}") + F.col(f"_tm_r_{out}"))
    keep = {_KEY, _BUCKET, name, *sums}
    drop = [c for c in out_df.columns if c.startswith("_tm_") and c not in keep]
    return out_df.drop(*drop)


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_tm_")])


def with_previous(df: DataFrame, order: Sequence[OrderSpec], cols: Sequence[str],
                  prefix: str = "prev_", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the previous row's ``cols`` in the whole-table ``order`` (null on
    the first row), as ``lag`` over an unpartitioned window would."""
    keyed = bucketize(df, order, rows_per_bucket)
    w = Window.partitionBy(_BUCKET).orderBy(_KEY)
    local = keyed
    for c in cols:
        local = local.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    local = local.withColumn(_LOCAL, F.row_number().over(w))
    # Last row of each non-empty bucket, carried to the next non-empty bucket.
    last = local.groupBy(_BUCKET).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(_LOCAL)).alias("_tm_last"))
    wb = Window.orderBy(_BUCKET)
    carry = last.select(F.col(_BUCKET), F.lag("_tm_last").over(wb).alias("_tm_carry"))
    joined = local.join(F.broadcast(carry), _BUCKET, "left")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col(_LOCAL) == 1, F.col("_tm_carry")[c]).otherwise(F.col(f"{prefix}{c}")))
    return drop_internal(joined.drop("_tm_carry"))


def ordinal_within(df: DataFrame, group: Sequence[str], order: Sequence[OrderSpec], name: str = "ordinal",
                   dense_of: Sequence[str] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Row number within each group, computed without a per-group window.

    Rows are numbered within each (bucket, group), so a group that holds a
    third of the table still spans many tasks. A group that lies in several
    buckets has a boundary among its own rows. Only such groups are counted
    by bucket, and their counts are added to the numbers of later buckets.
    Rows whose group holds a null are left out.

    When ``dense_of`` is given, ``name`` is instead the dense rank of those
    columns within the group (they must lead ``order``).
    """
    full_order = [(g, True) for g in group] + _normalise(order)
    if dense_of:
        # First row of each distinct (group, dense_of) value marks a step.
        ranked = global_ordinal(df, full_order, name="_tm_g", rows_per_bucket=rows_per_bucket)
        firsts = (ranked.groupBy(_BUCKET, *group, *dense_of).agg(F.min("_tm_g").alias("_tm_first_v")))
        steps = firsts.groupBy(*group, *dense_of).agg(F.min("_tm_first_v").alias("_tm_first_v"))
        steps = ordinal_within(steps, group, [("_tm_first_v", True)], name=name,
                               rows_per_bucket=rows_per_bucket)
        return drop_internal(ranked.join(steps.drop("_tm_first_v"), [*group, *dense_of]))
    keyed, bounds = _bucketed(df.dropna(subset=list(group)), full_order, rows_per_bucket)
    w = Window.partitionBy(_BUCKET, *group).orderBy(_KEY)
    out = keyed.withColumn(_LOCAL, F.row_number().over(w).cast("long"))
    number = F.col(_LOCAL)
    if bounds:
        places = F.expr(f"array({', '.join(bounds)})")
        beside = [F.get(places, F.col(_BUCKET) + side) for side in (-1, 0)]
        split = reduce(Column.__or__, [
            reduce(Column.__and__, [bound[f"v{i}"] == F.col(g) for i, g in enumerate(group)]) for bound in beside])
        # One row per bucket of a split group: fewer than two for each boundary.
        sizes = keyed.where(split).groupBy(_BUCKET, *group).agg(F.count("*").alias("_tm_size"))
        earlier = Window.partitionBy(*group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        before = sizes.select(_BUCKET, *group, F.sum("_tm_size").over(earlier).alias("_tm_before"))
        out = out.join(F.broadcast(before), [_BUCKET, *group], "left")
        number = number + F.coalesce("_tm_before", F.lit(0))
    others = [c for c in df.columns if c not in group]
    return drop_internal(out.select(*group, *others, number.alias(name)))


def running_sum_within(df: DataFrame, group: Sequence[str], order: Sequence[OrderSpec], value: Column | str,
                       name: str = "running", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Inclusive running sum of ``value`` within each group in ``order``.

    Computed as the whole-table running sum over (group, order) minus the sum
    of all earlier groups, so a group holding most of the rows is still spread
    over many buckets instead of one window task.
    """
    v = F.col(value) if isinstance(value, str) else value
    full_order = [(g, True) for g in group] + _normalise(order)
    ranked = global_ordinal(df.withColumn("_rsw_val", v), full_order, name="_tm_g",
                            sums={"_tm_run": "_rsw_val"}, rows_per_bucket=rows_per_bucket)
    before = F.col("_tm_run") - F.coalesce(F.col("_rsw_val"), F.lit(0))
    per_bucket = ranked.groupBy(_BUCKET, *group).agg(
        F.min("_tm_g").alias("_tm_bmin"), F.min_by(before, F.col("_tm_g")).alias("_tm_bbase"))
    per_group = per_bucket.groupBy(*group).agg(F.min_by("_tm_bbase", "_tm_bmin").alias("_tm_base"))
    bases = per_bucket.join(per_group, list(group)).select(_BUCKET, *group, "_tm_base")
    out = ranked.join(bases, [_BUCKET, *group]).withColumn(name, F.col("_tm_run") - F.col("_tm_base"))
    return drop_internal(out.drop("_tm_g", "_rsw_val"))
