"""Random groups of exact size, the same on every run.

Rows are ordered by a hash of (seed, id) and then by id. The cut after the nth
row is found from counts: first of the hash's upper half, then of the lower
half within one value of it, and at last among the few rows of a single hash.
So the table is never sorted, and rows are drawn where they lie.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.random import md5_order

_HALF = 1 << 16


def _step(rows: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """The value that the nth row has in the order of ``value`` (below 65,536), and the number of rows before that value."""
    before = 0
    for row in rows.groupBy(value.alias("value")).count().orderBy("value").collect():
        if before + row["count"] >= n:
            return row["value"], before
        before += row["count"]
    raise ValueError(f"there are only {before} rows")


def random_groups(df: DataFrame, sizes: dict[str, int], seed: int = 42, id_col: str = "id", name: str = "arm") -> DataFrame:
    """Draw a group of exactly the given size for each name, without overlap: the drawn rows with a column ``name``.

    Ids must be unique and not null. No other column influences the draw.
    Raises ``ValueError`` if there are fewer rows than the groups need.
    """
    order = md5_order(seed, id_col)
    keyed = df.select(order.alias("order"), F.col(id_col).alias("id"))
    group = F.lit(None).cast("string")
    for arm, end in reversed([(arm, end) for arm, end in zip(sizes, accumulate(sizes.values()), strict=True) if sizes[arm]]):
        upper, before = _step(keyed, F.floor(F.col("order") / _HALF), end)
        inside = keyed.where(F.floor(F.col("order") / _HALF) == upper)
        lower, more = _step(inside, F.col("order") % _HALF, end - before)
        last = upper * _HALF + lower
        # Rows with the same 32-bit hash are few, one in four billion of the table.
        ids = inside.where(F.col("order") == last).orderBy("id").limit(end - before - more).select("id").collect()
        inside_cut = (order < last) | ((order == last) & (F.col(id_col) <= ids[-1]["id"]))
        group = F.when(inside_cut, F.lit(arm)).otherwise(group)
    return df.withColumn(name, group).where(F.col(name).isNotNull())
