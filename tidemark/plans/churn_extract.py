"""Intake of the churn extract: a features file, and a labels file that is matched by row position."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.positional import attach_by_position
from tidemark.sources.tables import CHURN_NUMERIC, CHURN_TEXT, SCHEMAS, read_csv, write_table


def take_in(spark: SparkSession, features_path: str, labels_path: str, table_path: str) -> DataFrame:
    """Write the extract as one labelled table and return it.

    ``label`` is 1 for subscribers who left (also 1 in the file) and 0 for
    those who stayed (-1). Fails when the files have different numbers of rows.
    """
    features = read_csv(spark, features_path, SCHEMAS["churn_records"], line_breaks=True)
    labels = spark.read.text(labels_path)
    table = attach_by_position(features, labels)
    write_table(table.withColumn("label", (F.trim("value").cast("int") == 1).cast("int")).drop("value"),
                table_path, mode="errorifexists")
    return spark.read.parquet(table_path)


def filled_cells(table: DataFrame) -> DataFrame:
    """What each record holds: counts of its numbers and texts, the sum of absolute numbers, and characters of text.

    Null, NaN and the empty text are missing; white space and words like "null" are texts.
    """
    numbers = [F.nanvl(c, F.lit(None).cast("double")) for c in CHURN_NUMERIC]
    texts = [F.nullif(F.col(c), F.lit("")) for c in CHURN_TEXT]
    added = lambda columns: reduce(Column.__add__, columns)
    return table.select(
        "record_id", "label", added([c.isNotNull().cast("int") for c in numbers]).alias("numbers"),
        added([c.isNotNull().cast("int") for c in texts]).alias("texts"),
        added([F.coalesce(F.abs(c), F.lit(0.0)) for c in numbers]).alias("total"),
        added([F.coalesce(F.length(c), F.lit(0)).cast("long") for c in texts]).alias("characters"))
