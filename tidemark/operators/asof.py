"""Forward as-of join: for each left row, the first right row after it.

For every left row the right row with the same ``by`` key and the smallest
time strictly later (or equal, when ``strict`` is off) is attached. Both
sides are put in one whole-table order (key ascending, time descending) and a
running count of right rows is taken with ``global_ordinal``; a left row's
match is the right row whose count equals the left row's running count, if it
belongs to the same key. The final step is an equi-join on (key, count), which
is unique on the right side, so a key holding a large share of the rows
neither lands in one task nor multiplies rows. Left rows travel through the
ordering as a struct, so no row id has to survive re-evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordered import drop_internal, global_ordinal


def time_as_number(df: DataFrame, ts: str) -> Column:
    """Days for dates, microseconds for timestamps, the value otherwise."""
    dtype = df.schema[ts].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(ts)).cast("long")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(ts).cast("timestamp"))
    return F.col(ts)


def asof_forward(left: DataFrame, right: DataFrame, by: Sequence[str], ts: str,
                 right_cols: Sequence[str], strict: bool = True, prefix: str = "next_",
                 rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Left rows plus ``prefix + c`` for each ``c`` in ``right_cols`` taken from
    the nearest later right row with the same ``by`` values (null if none)."""
    by = list(by)
    l_side, r_side = (0, 1) if strict else (1, 0)
    l_struct = F.struct(*[F.col(c) for c in left.columns])
    r_struct = F.struct(*[F.col(c).alias(f"{prefix}{c}") for c in right_cols])
    l_type = left.select(l_struct.alias("s")).schema["s"].dataType
    r_type = right.select(r_struct.alias("s")).schema["s"].dataType
    lpart = left.select(*by, time_as_number(left, ts).alias("_af_t"), F.lit(l_side).alias("_af_side"),
                        l_struct.alias("_af_l"), F.lit(None).cast(r_type).alias("_af_r"))
    rpart = right.select(*by, time_as_number(right, ts).alias("_af_t"), F.lit(r_side).alias("_af_side"),
                         F.lit(None).cast(l_type).alias("_af_l"), r_struct.alias("_af_r"))
    is_right = F.col("_af_side") == F.lit(r_side)
    ordered = drop_internal(global_ordinal(
        lpart.unionByName(rpart), [*[(b, True) for b in by], ("_af_t", False), ("_af_side", True)],
        name="_af_ord", sums={"_af_cnt": F.when(is_right, 1).otherwise(0)}, rows_per_bucket=rows_per_bucket))
    lrows = ordered.where(~is_right).select(*by, "_af_cnt", "_af_l")
    rrows = ordered.where(is_right).select(*by, "_af_cnt", "_af_r")
    joined = lrows.join(rrows, [*by, "_af_cnt"], "left")
    return joined.select("_af_l.*", *[F.col(f"_af_r.{prefix}{c}") for c in right_cols])
