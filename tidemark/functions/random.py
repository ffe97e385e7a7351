"""Repeatable randomness from hashes of keys.

Splits, folds and bootstrap weights are pure functions of (seed, key), so a
retried task after a lost executor draws exactly the same values, and an
outside SQL engine can reproduce the split order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def md5_order(seed: int, key: Column | str) -> Column:
    """First eight hex digits of md5('<seed>:<key>') read as an integer."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def uniform(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) determined by the seed and the given columns."""
    args = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(F.lit(seed), *args), F.lit(2 ** 53)).cast("double") / _TWO_53


def _poisson_cdf(lam: float, k_max: int) -> list[float]:
    term, total, out = math.exp(-lam), 0.0, []
    for k in range(k_max + 1):
        total += term
        out.append(total)
        term *= lam / (k + 1)
    return out


def poisson1(u: Column) -> Column:
    """Poisson(1) draw by inverting its distribution function at ``u``."""
    cdf = _poisson_cdf(1.0, 12)
    expr = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        expr = F.when(u < cdf[k], F.lit(k)).otherwise(expr)
    return expr.cast("int")


def poisson1_counts(u: np.ndarray) -> np.ndarray:
    """The draws of ``poisson1``, one byte each, for an array of values."""
    return np.searchsorted(_poisson_cdf(1.0, 12), u, side="right").astype(np.uint8)
