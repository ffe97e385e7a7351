"""Differences of naive times, which no session time zone may change."""

from __future__ import annotations

from pyspark.sql import Column


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, both ``timestamp_ntz``, to the microsecond."""
    return (later - earlier).cast("interval second").cast("decimal(24,6)")
