import base64
import hashlib
import os

import pytest
import tiktoken

from tidemark.llm.byte_encoding import (
    PATTERN,
    RANKS_FILE,
    Vocabulary,
    byte_encoding_job,
    decode_bytes,
    encode_bytes,
    replay_merges,
)

# Texts made up for these tests; some hold letters of recent Unicode versions.
ODD = ["", None, " ", "  a  b ", "it's we'll 'street \n's", "日本\t語\n\n x", "é ﬁ Ａ²½", "\U0001f600 ok ﷐", "word " * 20_000,
       "\x00\x1c\x85 a", "<|endoftext|>", "aaaaaaaaaaaaaaa", "x" * 30_000, "a\U000323b0b ࢏1", "=" * 99, "repeat", "repeat"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        return tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=Vocabulary(file.read()).ranks, special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(spark, path, library):
    docs = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    rows = decode_bytes(encode_bytes(docs, path), path).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[3 if r.doc_id is None else r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert r.decoded == text.encode()
    assert encode_bytes(docs.limit(0), path).count() == 0


def test_a_merge_that_makes_a_lower_pair_lets_it_go_first():
    # Joining b and c (rank 5) makes a pair with a lower rank (4), which the next b c must wait for.
    tokens = [b"a", b"b", b"c", b"abcb", b"abc", b"bc"]
    lines = b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(tokens))
    ids, sizes = replay_merges([b"abcbc", b"bcbc", b"", b"cab"], Vocabulary(lines))
    assert (ids.tolist(), sizes.tolist()) == ([3, 2, 5, 5, 2, 0, 1], [2, 2, 0, 3])


def test_digests_of_whole_table(spark, path, library, small):
    want = set()
    for r in spark.read.parquet(f"{small}/documents.parquet").collect():
        ids = library.encode_ordinary(r.text or "")
        want.add((r.doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                  hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert {tuple(r) for r in byte_encoding_job(spark, small).collect()} == want
