import hashlib
import os

import numpy as np
import pytest
import sentencepiece

from tidemark.llm.piece_encoding import MODEL_FILE, encode_pieces, piece_encoding_job

# Texts made up for these tests.
ODD = ["", None, " ", "  a  b ", "日本\t語\n", "é é ﬁ Ａ", "\U0001f600 ok", "word " * 20_000, "\x00\x1c", "<s> </s>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_ids_spans_and_round_trip(spark, path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = encode_pieces(docs, path).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r.doc_id] or ""
        data = text.encode()
        assert r.ids == processor.encode(text, add_bos=True, add_eos=True)
        assert r.decoded == processor.decode(r.ids)
        assert len(r.starts) == len(r.ids) and r.starts == sorted(r.starts) and r.starts[-1] == len(data)
        # The bytes between two starts are the piece, but for the space put before the text.
        for i, a, b in zip(r.ids[1:-1], r.starts[1:], r.starts[2:], strict=False):
            piece = processor.id_to_piece(i)
            want = bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
            assert data[a:b] in (want, want[1:])
    assert encode_pieces(docs.limit(0), path).count() == 0


def test_digests_of_whole_table(spark, path, small):
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    documents = spark.read.parquet(f"{small}/documents.parquet")
    starts = {r.doc_id: hashlib.sha256(np.array(r.starts, "<u8").tobytes()).hexdigest()
              for r in encode_pieces(documents, path, columns=("starts",)).collect()}
    want = set()
    for r in documents.collect():
        ids = processor.encode(r.text or "", add_bos=True, add_eos=True)
        want.add((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                  hashlib.sha256(processor.decode(ids).encode()).hexdigest(), starts[r.doc_id]))
    assert {tuple(r) for r in piece_encoding_job(spark, small).collect()} == want
