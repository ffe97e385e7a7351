import random
import re

from tidemark.llm.components import connected
from tidemark.llm.near_dedup import drop_near_duplicates, group_near_duplicates, near_duplicates_job


def sets_of(rows):
    out = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return out


def brute_force(rows):
    """Every pair of texts compared on full sets."""
    sets, parent = sets_of(rows), list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                parent[root(i)] = root(j)
    ids = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            ids[root(i)] = min(ids.get(root(i), r[0]), r[0])
    return sorted(((r[0], len(s), c := ids.get(root(i)), r[0] == c)
                   for i, (r, s) in enumerate(zip(rows, sets, strict=True))), key=str)


def test_chains_and_odd_rows(spark):
    # Texts made up for this test: one text of 120 words whose copies drift further with every step.
    rng = random.Random(5)
    words = [f"w{rng.randrange(999)}" for _ in range(120)]
    rows = []
    for i in range(60):
        if i % 3:
            words[rng.randrange(120)] = f"new{i}"
        rows.append((1000 - i, " ".join(words).upper() if i % 2 else "\t".join(words), "x"))
    rows += [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "a b", "x"), (5, "A  b", "x"), (None, "a b", "x"),
             (None, "only here once", "x"), (6, "É b", "x"), (7, "é b", "x"), (8, "long " * 50_000, None),
             (9, "long " * 60_000, None), (4, "another text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted(map(tuple, group_near_duplicates(docs).collect()), key=str) == brute_force(rows)
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_looser_copies_are_dropped(spark):
    # Texts made up for this test: 104 words each, of which the second has another in the middle twice, so 90 of 110 shingles are common.
    words = [f"w{i}" for i in range(104)]
    other = ["x" if i in (30, 70) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, "a text of its own")], "doc_id long, text string")
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {1, 3}
    assert group_near_duplicates(docs).where("kept").count() == 3


def test_whole_table(spark, medium):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_duplicates_job(spark, medium).collect()), key=str) == brute_force(rows)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(400, 401), (500, 500), (None, 7)], "a int, b int")
    got = {r.node: r.component for r in connected(links).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {401: 400}
