import hashlib
import re
from collections import defaultdict

from tidemark.llm.exact_dedup import combine, exact_duplicates_job, fingerprint, group_equal_texts

# Rows made up for these tests: repeated, empty, null and very long texts.
ROWS = [(3, "a  b", "x"), (1, "a\tb", "y"), (2, "a b ", None), (4, None, "x"), (5, "", "x"), (None, "a b", "x"),
        (6, "long " * 40_000, "x"), (7, "long\n" * 40_000, "x"), (8, "long " * 39_999 + "lone ", "x"),
        (1, "a b", "z"), (9, "é b", "x"), (10, "é b", "x")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_fingerprints_compose():
    data = bytes(range(256)) * 999
    for cut in (0, 1, 5000, len(data)):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:], chunk_bytes=77)) == fingerprint(data)


def test_groups_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")
    assert sorted(map(tuple, group_equal_texts(docs).collect()), key=str) == expected(ROWS)
    assert group_equal_texts(docs.limit(0)).count() == 0


def test_collisions_are_told_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    # Modulo 3 many different texts of one length share a fingerprint.
    rows = [(i, f"text {i % 40:02d}", "s") for i in range(200)]
    many = spark.createDataFrame(rows, docs.schema)
    got = group_equal_texts(many, modulus=3, chunk_bytes=4).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_whole_table(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang").collect()]
    assert sorted(map(tuple, exact_duplicates_job(spark, small).collect()), key=str) == expected(rows)
