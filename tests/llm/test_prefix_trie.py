import hashlib
from collections import defaultdict

from tidemark.llm import prefix_trie as trie


def plain_trie(conversations):
    """Nodes of {conversation: [(role, text), ...]} from all prefixes of all conversations."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        found.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                      sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
                      sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                      hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(found, key=str)


def found_trie(table):
    nodes, ends = trie.prefix_trie(trie.turn_lists(table))
    none = hashlib.sha256(b"").hexdigest()
    rows = nodes.join(trie.id_digests(ends), "node", "left").collect()
    return sorted([(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.sha256 or none)
                   for r in rows], key=str)


def grouped(rows):
    found = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, role or "", hashlib.sha256(
                f"{len((role or '').encode())}:{role or ''}{text or ''}".encode()).digest(), text or ""))
    return {c: [(role, text) for *_, role, _, text in sorted(turns)] for c, turns in found.items()}


SCHEMA = "conv_id long, turn long, role string, text string, node string"


def test_made_up_turns_of_all_lengths(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE_IDS", 3)
    # Made-up turns: a few letters, so that conversations share prefixes of every length, copies among them.
    rows = [(c, t, "user" if t % 2 else None, "aé" if (c >> t) % 3 else None) for c in range(90) for t in range(c % 14)]
    rows += [(c, None, "ab", "c") for c in (3, 5, 8)] + [(9, 4, "a", "bc"), (9, 4, "a", "bc"), (9, 4, "ab", "c"), (None, 1, "a", "b")]
    rows += [(1000 + c, t, "user", "same") for c in range(40) for t in range(3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert found_trie(table) == plain_trie(grouped(rows))
    assert found_trie(table.limit(0)) == []
    assert found_trie(table.where("conv_id = 1")) == plain_trie({1: grouped(rows)[1]})


def test_conversations_without_turns_end_at_the_root(spark):
    turns = "array<struct<digest: binary, n_bytes: long>>"
    table = spark.createDataFrame([(4, []), (2, None)], f"conv_id long, turns {turns}")
    nodes, ends = trie.prefix_trie(table)
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_bytes) for r in nodes.collect()] == [(2, 0, 2, 1, 0)]
    assert [r.sha256 for r in trie.id_digests(ends).collect()] == [hashlib.sha256(b"2,4").hexdigest()]
