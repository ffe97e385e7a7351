"""Helpers shared by the corpus operations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir, ship_package

# ASCII white space; every other character belongs to a word.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read_parquet(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the session's checkpoint folder and read it back.

    Later steps scan the written columns they need, and a lost executor costs
    no recomputation from the raw input.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package made available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(rows, schema)


def bucket_of(doc_id: Column, buckets: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``buckets`` (null ids: fold of the empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and 0/1 labels of at most ``limit`` labelled documents: ``text``, ``label``.

    The rows with the smallest hash of their id are taken, so a rerun takes the
    same. Their ids are broadcast, which ``limit`` bounds, and the texts are
    picked in the scan. An id labelled twice counts once, with its higher label.
    """
    picked = labels.where(learn_from & F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).alias("_label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).withColumnRenamed("doc_id", "_id")
    texts = docs.select(F.col(id_col).alias("_own"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), F.col("_own") == F.col("_id")).select("text", F.col("_label").cast("int").alias("label"))


def matched_rows(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row of ``docs``, packed as ``row`` so that no name clashes, with what ``found`` has for its id and text.

    ``found`` has ``doc_id``, ``text_hash`` and further columns, which are null for rows that it does not name.
    """
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row")[id_col].eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.col("row")[text_col]) == F.col("text_hash"))
    return rows.join(found, same, "left")


def with_text(rows: DataFrame, docs: DataFrame, text_col: str, text: Column) -> DataFrame:
    """The packed rows with the columns of ``docs`` again, and another text."""
    return rows.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
