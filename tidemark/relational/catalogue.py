"""Product catalogue: makers, models and the PC, laptop and printer lines.

Tables: ``product`` (maker, model, type), ``pc`` (code, model, cd, price),
``laptop`` (code, model, speed, ram, price, screen) and ``printer`` (code,
model, color, type, price). Prices are decimal(18,2).

Whole-table numbering uses ``global_ordinal`` (range buckets, local windows,
broadcast offsets), never an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import drop_internal, global_ordinal

PRICE = "decimal(18,2)"


def geometric_chain_rows(df: DataFrame, cols: Sequence[str] = ("speed", "ram", "price", "screen"),
                         ratio: float = 2.0, keep: Sequence[str] = ("code", "speed", "ram", "price", "screen")
                         ) -> DataFrame:
    """Rows whose values, once sorted ascending, each reach at least ``ratio``
    times the previous one; a null in any of them fails. A row-local test."""
    values = F.array_sort(F.array(*[F.col(c).cast("double") for c in cols]))
    n = len(cols)
    steps = F.zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), lambda a, b: b >= a * ratio)
    no_null = F.forall(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull())
    return df.where(no_null & F.forall(steps, lambda ok: ok)).select(*keep)


def four_rankings(product: DataFrame, group: str = "maker", order: str = "model") -> DataFrame:
    """A = row number over all rows by (maker, model); B = dense rank of the
    maker; C and D = A of the maker's first and last row.

    A comes from a whole-table ordinal; C and D are a per-maker min and max
    (partially aggregated, so a large maker is not one task); B numbers the
    distinct makers.
    """
    numbered = drop_internal(global_ordinal(product, [group, order], name="A"))
    bounds = numbered.groupBy(group).agg(F.min("A").alias("C"), F.max("A").alias("D"))
    dense = drop_internal(global_ordinal(bounds, ["C"], name="B"))
    return numbered.join(dense, group).select(group, order, "A", "B", "C", "D")


def model_prices(*lines: DataFrame) -> DataFrame:
    """(model, price) rows of every product line."""
    out = None
    for line in lines:
        part = line.select("model", F.col("price").cast(PRICE).alias("price"))
        out = part if out is None else out.unionByName(part)
    return out


def every_nth_summary(product: DataFrame, pc: DataFrame, laptop: DataFrame, printer: DataFrame,
                      n: int = 5) -> DataFrame:
    """Every n-th product row by model number, with its type and mean price
    over all product lines (null when the model has no priced row)."""
    numbered = drop_internal(global_ordinal(product, ["model"], name="_rn"))
    picked = numbered.where(F.col("_rn") % n == 0).select("model", "type")
    prices = model_prices(pc, laptop, printer).groupBy("model").agg(F.avg("price").alias("avg_price"))
    return picked.join(prices, "model", "left").select(
        "model", "type", F.col("avg_price").cast(PRICE).alias("avg_price"))


def marker_segments(printer: DataFrame, order: str = "code", marker: str = "color", marker_value: str = "n"
                    ) -> DataFrame:
    """Rows in ``order`` form groups; each row whose ``marker`` equals
    ``marker_value`` opens a new group. Every row gets its group's largest
    model, number of distinct types and mean price.

    The group id is a whole-table running count of markers; group statistics
    are aggregates joined back on the id.
    """
    opens = F.when(F.col(marker) == marker_value, 1).otherwise(0)
    grouped = drop_internal(global_ordinal(printer, [order], name="_rn", sums={"segment": opens}))
    stats = grouped.groupBy("segment").agg(
        F.max("model").alias("max_model"), F.count_distinct("type").alias("distinct_types"),
        F.avg(F.col("price").cast(PRICE)).cast(PRICE).alias("avg_price"))
    cols = [c for c in printer.columns]
    return grouped.join(stats, "segment").select(*cols, "segment", "max_model", "distinct_types", "avg_price")


def _maker_prices(product: DataFrame, *lines: DataFrame) -> DataFrame:
    return model_prices(*lines).join(product.select("maker", "model"), "model")


def duplicate_value_counts(product: DataFrame, pc: DataFrame, laptop: DataFrame, printer: DataFrame
                           ) -> DataFrame:
    """Per maker: q1 = products whose non-null price is shared by another of
    the maker's products, q2 = number of such prices; makers without any
    get zeros."""
    per_price = _maker_prices(product, pc, laptop, printer).where(F.col("price").isNotNull()) \
        .groupBy("maker", "price").agg(F.count("*").alias("cnt")).where(F.col("cnt") > 1)
    per_maker = per_price.groupBy("maker").agg(F.sum("cnt").alias("q1"), F.count("*").alias("q2"))
    return product.select("maker").distinct().join(per_maker, "maker", "left").select(
        "maker", F.coalesce("q1", F.lit(0)).cast("long").alias("q1"), F.coalesce("q2", F.lit(0)).cast("long").alias("q2"))


def interleave_ends(pc: DataFrame, laptop: DataFrame, printer: DataFrame) -> DataFrame:
    """Number all priced models first, last, second, second-last, ... of each
    line (by code), cycling through the line types: id orders by position
    from the nearer end, then the half, then the type. Positions come from
    per-type ordinals and counts, never from a per-type window."""
    from tidemark.operators.ordered import ordinal_within
    rows = None
    for name, line in (("Laptop", laptop), ("PC", pc), ("Printer", printer)):
        part = line.select("code", F.lit(name).alias("type"), "model", F.col("price").cast(PRICE).alias("price"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.distinct()
    numbered = ordinal_within(rows, ["type"], ["code", "model"], name="_p")
    sizes = rows.groupBy("type").agg(F.count("*").alias("_n"))
    half = F.when(F.col("_p") <= F.ceil(F.col("_n") / 2), 1).otherwise(2)
    staged = numbered.join(sizes, "type").withColumn("_g", half).withColumn(
        "_f", F.when(F.col("_g") == 1, F.col("_p")).otherwise(F.col("_n") - F.col("_p") + 1))
    out = drop_internal(global_ordinal(staged, ["_f", "_g", "type"], name="id"))
    return out.select("id", "type", "model", "price")


def chained_extremes_mean(product: DataFrame, pc: DataFrame, laptop: DataFrame, printer: DataFrame
                          ) -> DataFrame:
    """Mean (2 decimals) of three prices, each null-skipping: the cheapest
    laptop of makers of the lowest-cd PCs, the dearest PC of makers of the
    cheapest printers, and the dearest printer of makers of the highest-RAM
    laptops. Each branch contributes one price."""
    makers = product.select("maker", "model")

    def makers_of(line: DataFrame, cond) -> DataFrame:
        return line.where(cond).join(makers, "model").select("maker").distinct()

    def price_of(line: DataFrame, of: DataFrame, agg) -> object:
        return line.join(makers, "model").join(of, "maker", "left_semi").agg(agg(F.col("price").cast(PRICE))).scalar()

    b1 = price_of(laptop, makers_of(pc, F.col("cd") == pc.agg(F.min("cd")).scalar()), F.min)
    b2 = price_of(pc, makers_of(printer, F.col("price") == printer.agg(F.min("price")).scalar()), F.max)
    b3 = price_of(printer, makers_of(laptop, F.col("ram") == laptop.agg(F.max("ram")).scalar()), F.max)
    spark = product.sparkSession
    branches = spark.range(1).select(F.explode(F.array(b1, b2, b3)).alias("p"))
    return branches.agg(F.round(F.avg("p"), 2).cast(PRICE).alias("avg_price"))
