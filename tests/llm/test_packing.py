import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import TOKENIZER_FILE, cut, pack, pack_documents

# Texts made up for these tests.
ODD = ["", None, "a", "  two  spaces \n\n\t x ", "it's we'll I'D ½ ²３ 日本語 é é", "<|endoftext|> stays special",
       "word " * 30_000, "x" * 3_000, "\x1c   .", "!" * 1023]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def check_places(rows, length):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    return len(by_sequence)


def test_same_ids_as_the_tokenizer_and_gapless(spark, path):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD)], "doc_id long, text string, length long")
    rows = pack_documents(docs, path, with_ids=True).collect()
    check_places(rows, 1024)
    whole = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id] += r.ids
    tokenizer = Tokenizer.from_file(path)
    assert dict(whole) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(ODD)}
    assert pack_documents(docs.limit(0), path).count() == 0


def test_table_has_the_tokenizers_ids_and_few_sequences(spark, path, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = pack_documents(docs, path).collect()
    tokens = sum(r.length for r in rows)
    assert check_places(rows, 1024) <= 1.03 * tokens / 1024 + 1
    tokenizer = Tokenizer.from_file(path)
    want = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert tokens == want


def test_cut():
    assert cut(1) == [(0, 1)]
    assert cut(1024) == [(0, 1024)]
    assert cut(2050) == [(0, 2), (2, 1024), (1026, 1024)]


def test_pack_comes_near_the_bound():
    lengths = np.random.default_rng(1).integers(1, 1024, 5_000)
    sequence, _ = pack(lengths)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024
