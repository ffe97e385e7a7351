"""Tables whose rows belong together only by their place in the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def with_position(rows: DataFrame) -> DataFrame:
    """Rows as read from files, packed as ``row``, with their ``position`` from 0.

    Files count in the order of their paths, as a job that writes sorted
    output names them. Rows are numbered within the part of a file that one
    task reads; only the sizes of these parts are added up in order, so the
    table isn't sorted. ``rows`` must come straight from a reader.
    """
    part = ["file", "start"]
    read = materialize(rows.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id")))
    parts = read.groupBy(*part).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(*part, (before - F.col("first")).alias("shift"))
    return read.join(parts, part).select("row", (F.col("id") + F.col("shift")).alias("position"))


def attach_by_position(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The nth row of one set of files beside the nth of another, however many files each has.

    Fails when the two differ in their number of rows.
    """
    left, right = materialize(with_position(rows)), materialize(with_position(others))
    sizes = left.count(), right.count()
    if sizes[0] != sizes[1]:
        raise ValueError(f"{sizes[0]} rows cannot be matched by position with {sizes[1]}")
    return left.join(right.withColumnRenamed("row", "other"), "position").select("row.*", "other.*")
