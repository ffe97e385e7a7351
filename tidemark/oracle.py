"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables.

Used by the test suite: each query that can be stated in SQL has its SQL text
beside its code, and this module runs that text with every ``<name>.parquet``
of a folder registered as a view ``<name>``.
"""

from __future__ import annotations

import decimal
import glob
import math
import os
from importlib import resources


def load_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text()


def duckdb_rows(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, root: str, digits: int = 6, allow_empty: bool = False):
    """Same columns (by position), same multiset of rows after rounding floats."""
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(sql, root)
    assert len(spark_df.columns) == len(cols), (spark_df.columns, cols)
    if not allow_empty:
        assert len(want) > 0, "oracle returned no rows"
    a, b = normalise(got, digits + 2), normalise(want, digits + 2)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not _row_close(x, y, 10.0 ** -digits)][:5]
    if diff:
        raise AssertionError(f"rows differ, first: {diff}")


def _close(x, y, tol) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(u, v, tol) for u, v in zip(x, y))
    return x == y


def _row_close(a, b, tol) -> bool:
    return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
