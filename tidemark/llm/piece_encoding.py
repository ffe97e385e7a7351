"""SentencePiece encoding that keeps each piece's place in the original text.

A SentencePiece model first rewrites the text: at each position the longest
prefix found in the model's compiled character map is replaced. The rewrite
records, for every character it writes, the character it came from. Pieces
cut the rewritten text without gaps, so this record carries the bounds of each
piece back to bytes of the original text.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_parquet

MODEL_FILE = "piece_bpe_32k.model"
_LOADED: dict[int, sentencepiece.SentencePieceProcessor] = {}


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The processor of a serialised model, made once per Python worker."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED[key] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _LOADED[key]


@lru_cache(maxsize=4)
def _piece_sizes(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Bytes of the rewritten text that each id covers; an unknown piece covers one character, whatever stands here."""
    return np.array([1 if processor.is_byte(i) else len(processor.id_to_piece(i).encode()) for i in range(processor.get_piece_size())])


def _characters(text: str) -> np.ndarray:
    """Byte offset of each character, and the text's length."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def piece_spans(processor: sentencepiece.SentencePieceProcessor, text: str, ids: list[int]) -> np.ndarray:
    """Byte offset in ``text`` at which each piece of ``ids`` starts, and the text's length.

    ``ids`` has no begin or end id. A piece that stands for one byte of a
    character starts at that byte.
    """
    norm, source = processor.normalize(text, with_offsets=True)
    written, original = _characters(norm), _characters(text)
    sizes = _piece_sizes(processor)[np.asarray(ids, np.int64)]
    if processor.unk_id() in ids:
        done = 0
        for place, i in enumerate(ids):
            if i == processor.unk_id():
                char = np.searchsorted(written, done, "right")
                sizes[place] = written[min(char, len(written) - 1)] - done
            done += sizes[place]
    # First byte of each piece in the rewritten text, the character it lies in, and where that one came from.
    first = np.minimum(np.cumsum(sizes) - sizes, written[-1])
    char = np.searchsorted(written, first, "right") - 1
    origin = np.minimum(np.asarray(source, np.int64)[char], len(original) - 1)
    width, size = (np.append(np.diff(bounds), 0)[at] for bounds, at in ((original, origin), (written, char)))
    inside = np.where(width == size, first - written[char], 0)
    return np.append(np.where(char == len(written) - 1, original[-1], original[origin] + inside), original[-1])


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  columns: tuple[str, ...] = ("ids", "starts", "decoded")) -> DataFrame:
    """Encode every whole text, with begin and end ids, and decode it again.

    Returns ``doc_id`` and the chosen ``columns``:
    ``ids`` (array<int>), ``starts`` (array<long>: the byte of the original
    text at which each id's piece starts; the end id stands at the text's
    length), ``decoded`` (text of the ids), ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers), ``starts_sha256`` (of
    the starts as little-endian unsigned 64-bit integers), ``decoded_sha256``.

    A null text counts as empty and gives the begin and end ids alone. Ids may
    be null or repeat: every input row gives one row. Other columns are ignored.
    """
    kinds = {"ids": pa.list_(pa.int32()), "starts": pa.list_(pa.int64()), "decoded": pa.string(),
             "n_tokens": pa.int64(), "ids_sha256": pa.string(), "starts_sha256": pa.string(), "decoded_sha256": pa.string()}
    names = {"ids": "array<int>", "starts": "array<long>", "decoded": "string", "n_tokens": "long",
             "ids_sha256": "string", "starts_sha256": "string", "decoded_sha256": "string"}
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def one(text: str) -> dict:
        processor = load_model(model.value)
        ids = processor.encode(text, add_bos=True, add_eos=True)
        out: dict = {"ids": ids, "n_tokens": len(ids)}
        if "starts" in columns or "starts_sha256" in columns:
            out["starts"] = np.append(0, piece_spans(processor, text, ids[1:-1]))
            out["starts_sha256"] = hashlib.sha256(out["starts"].astype("<u8").tobytes()).hexdigest()
        if "ids_sha256" in columns:
            out["ids_sha256"] = hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest()
        if "decoded" in columns or "decoded_sha256" in columns:
            out["decoded"] = processor.decode(ids)
            out["decoded_sha256"] = hashlib.sha256(out["decoded"].encode()).hexdigest()
        return out

    def rows(batches):
        for batch in batches:
            found = [one(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([x[c] for x in found], kinds[c]) for c in columns]],
                ["doc_id", *columns])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), rows,
                     ", ".join([f"doc_id {kind}", *[f"{c} {names[c]}" for c in columns]]))


def piece_encoding_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids, the decoded text and the pieces' places in the text, for all ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(read_parquet(spark, root, "documents"), os.path.join(folder, MODEL_FILE),
                         columns=("n_tokens", "ids_sha256", "decoded_sha256", "starts_sha256"))
