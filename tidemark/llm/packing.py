"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full sequences and a rest. The
rests and all shorter documents are packed by the sum-of-squares rule: among
the open sequences that a piece fits into, it goes where the squared counts of
open sequences per remaining gap add up to least. This keeps gaps of every
length at hand, so that later pieces fill them exactly. Pieces are taken from
long to short, and a new sequence is opened only when none has room.

Pieces are dealt by hash into groups of about ``pieces_per_group``; each group
is packed by itself in one task. A group leaves at most a few sequences partly
filled, a share that does not grow with the table.
"""

from __future__ import annotations

import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_parquet, written

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 1024
PIECES_PER_GROUP = 10_000

# The split of a byte-level BPE tokenizer, with possessive runs: they match the same and never step back.
_SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
_LOADED: dict[int, tiktoken.Encoding] = {}


def load_encoding(tokenizer_json: bytes) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE ``tokenizer.json``, made once per Python worker.

    Such a vocabulary numbers its tokens in the order of their merges, so ids
    serve as merge ranks and both encoders give the same ids.
    """
    key = hash(tokenizer_json)
    if key not in _LOADED:
        spec = json.loads(tokenizer_json)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        # In the file, printable bytes stand for themselves and the others for characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        _LOADED[key] = tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _LOADED[key]


def cut(n_tokens: int, length: int = SEQUENCE_LENGTH) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document; only the first may be shorter than ``length``."""
    first = n_tokens % length or min(n_tokens, length)
    return [(0, first), *[(at, length) for at in range(first, n_tokens, length)]]


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps, rest = counts[size:], counts[:capacity + 1 - size]
        # Change of the sum of squares when one sequence moves from its gap to the gap less the piece.
        change = 2 * (rest - gaps) + 2
        change[0] = 1 - 2 * gaps[0]
        fits = np.flatnonzero(gaps)
        if len(fits):
            gap = size + int(fits[change[fits].argmin()])
            counts[gap] -= 1
            at = open_at[gap].pop()
        else:
            gap, at = capacity, made
            made += 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_at[gap - size].append(at)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """Tokenise every whole text, add the end id and cut it: doc_id, piece, start, length, ids_crc32 and perhaps ids."""
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batches):
        encoding = load_encoding(spec.value)
        for batch in batches:
            row, piece, start, size, crc, tokens = [], [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.array([*encoding.encode(value.as_py() or "", allowed_special="all"), end_id], "<u4")
                for k, (at, n) in enumerate(cut(len(ids), length)):
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    size.append(n)
                    crc.append(zlib.crc32(ids[at:at + n].tobytes()))
                    if with_ids:
                        tokens.append(ids[at:at + n].astype(np.int32))
            columns = [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(tokens, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), rows,
                     f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                     + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT,
                   pieces_per_group: int = PIECES_PER_GROUP, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    its document before it), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` (its place there; places have no gaps) and, if asked for,
    ``ids``. Ordering a sequence's pieces by offset gives its tokens.

    A null or empty text is a piece of the end id alone. Ids may be null or
    repeat: every input row is packed. Other columns are ignored; an empty
    table gives an empty result.
    """
    pieces = written(token_pieces(docs, tokenizer_path, id_col, text_col, length, end_id, with_ids))
    names = [c for c in pieces.columns if c != "ids"]
    full = pieces.where(F.col("length") == length)
    rest = pieces.where(F.col("length") < length)
    groups = max(1, round(rest.count() / pieces_per_group))

    def rows(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sequence, offset = pack(table.column("length").to_numpy(), length)
        ids = sequence * groups + key[0].as_py()
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(ids, pa.int64())) \
            .append_column("offset", pa.array(offset, pa.int64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    packed = rest.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)).cast("int")) \
        .groupBy("_group").applyInArrow(rows, f"{schema}, sequence_id long, offset long")
    # Full pieces are sequences of their own, numbered below zero.
    return packed.unionByName(full.withColumn("sequence_id", -1 - F.monotonically_increasing_id())
                              .withColumn("offset", F.lit(0).cast("long")))


def packing_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the tokens of all ``documents`` into sequences of at most 1,024."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_parquet(spark, root, "documents"), os.path.join(folder, TOKENIZER_FILE))
