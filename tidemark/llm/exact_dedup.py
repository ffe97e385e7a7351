"""Exact duplicates by polynomial fingerprints that compose.

The fingerprint of a text is its UTF-8 bytes read as one number in base 256,
modulo a prime. Fingerprints compose: that of ``a + b`` follows from those of
``a`` and ``b`` and the length of ``b``. A long text is therefore hashed chunk
by chunk, in any grouping, in bounded memory.

Texts whose fingerprints and lengths agree are then compared byte for byte,
one chunk at a time: chunks of each text meet the same chunks of the group's
representative in a join, so no task ever holds a whole group or two whole
texts. A text that turns out to differ (a collision) leaves the group and is
grouped by its SHA-256 digest.
"""

from __future__ import annotations

import hashlib
import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import SPACE_RUN, map_arrow, read_parquet, written

# A prime near 2^122 of no special form, so that powers of 256 do not repeat early.
MODULUS = 5316911983139663491615228241121378799
CHUNK_BYTES = 1 << 16
# Members of a group that share one copy of the representative's chunks in the comparison.
MEMBERS_PER_SALT = 5_000

_SPACES = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


def combine(left: tuple[int, int], right: tuple[int, int], modulus: int = MODULUS) -> tuple[int, int]:
    """(fingerprint, length) of a concatenation from those of its two parts."""
    return (left[0] * pow(256, right[1], modulus) + right[0]) % modulus, left[1] + right[1]


def fingerprint(data: bytes, modulus: int = MODULUS, chunk_bytes: int = CHUNK_BYTES) -> tuple[int, int]:
    """(fingerprint, length) of ``data``, chunk by chunk."""
    view = memoryview(data)
    parts = ((int.from_bytes(view[i:i + chunk_bytes]) % modulus, len(view[i:i + chunk_bytes]))
             for i in range(0, len(data), chunk_bytes))
    return reduce(lambda a, b: combine(a, b, modulus), parts, (0, 0))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 modulus: int = MODULUS) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (hex), ``n_bytes`` and ``text_sha256`` of the normalised text."""
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            prints, lengths, digests = [], [], []
            for value in batch.column(1):
                data = _SPACES.sub(" ", value.as_py() or "").encode()
                number, length = fingerprint(data, modulus)
                prints.append(f"{number:x}")
                lengths.append(length)
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.string()), pa.array(lengths, pa.int64()),
                 pa.array(digests, pa.string())], ["doc_id", "fingerprint", "n_bytes", "text_sha256"])

    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), rows,
                     f"doc_id {kind}, fingerprint string, n_bytes long, text_sha256 string")


def _differing(docs: DataFrame, members: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> DataFrame:
    """The members whose text differs from their representative's: ``doc_id``, ``text_sha256``.

    ``members`` has each row of a group of two or more: doc_id, text_sha256,
    fingerprint, n_bytes, keep_id, keep_sha256, group_size.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_RUN, " ")
    texts = docs.select(F.col(id_col).alias("_id"), F.encode(text, "UTF-8").alias("_bytes")) \
        .withColumn("_sha", F.sha2("_bytes", 256))
    # Rows that repeat an id and a text need one comparison.
    wanted = members.groupBy("doc_id", "text_sha256").agg(
        *[F.first(c).alias(c) for c in ("fingerprint", "n_bytes", "keep_id", "keep_sha256", "group_size")])
    found = texts.join(wanted, texts["_id"].eqNullSafe(wanted["doc_id"]) & (F.col("_sha") == F.col("text_sha256")))
    chunks = found.withColumn("chunk", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.ceil(F.length("_bytes") / chunk_bytes).cast("int") - 1)))) \
        .withColumn("_bytes", F.substring("_bytes", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))) \
        .withColumn("salts", F.ceil(F.col("group_size") / MEMBERS_PER_SALT).cast("int"))
    key = ["fingerprint", "n_bytes", "chunk", "salt"]
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_sha256") == F.col("keep_sha256"))
    models = chunks.where(kept).groupBy("fingerprint", "n_bytes", "chunk", "salts") \
        .agg(F.first("_bytes").alias("model")) \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).drop("salts")
    others = chunks.where(~kept).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("salts")).cast("int"))
    return others.join(models, key).where(F.col("_bytes") != F.col("model")) \
        .select("doc_id", "text_sha256").distinct()


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", modulus: int = MODULUS,
                      chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Group rows with equal texts, white-space runs counting as one space.

    Returns a row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size`` (its rows), ``kept``, ``text_sha256``.

    A null text counts as empty; all empty texts form one group. Null ids come
    after all others: such a row stays only if its whole group has none. Rows
    that repeat an id and its text are all returned and share one ``kept``.
    Other columns are ignored; an empty table gives an empty result.
    """
    marks = written(fingerprints(docs, id_col, text_col, modulus))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256")
    groups = marks.groupBy("fingerprint", "n_bytes").agg(
        F.min(order).alias("keep"), F.count("*").alias("group_size")).where("group_size > 1") \
        .select("fingerprint", "n_bytes", "group_size", F.col("keep.doc_id").alias("keep_id"),
                F.col("keep.text_sha256").alias("keep_sha256"))
    members = marks.join(groups, ["fingerprint", "n_bytes"])
    differing = written(_differing(docs, members, id_col, text_col, chunk_bytes)).select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), F.lit(True).alias("differs"))
    marks = marks.join(differing, marks["doc_id"].eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha")),
                       "left")
    # A text that collided is told apart by its digest, all others by the fingerprint alone.
    marks = marks.withColumn("part", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    key = ["fingerprint", "n_bytes", "part"]
    sizes = marks.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return marks.join(sizes, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts over all of ``documents``."""
    return group_equal_texts(read_parquet(spark, root, "documents"))
