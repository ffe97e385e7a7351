"""The trie of conversations that start alike, with totals of every subtree.

A node is a distinct sequence of first turns. It is named by a digest of the
whole sequence, so that equal prefixes of different conversations meet.

The trie is built by halving depths. All sequences that are longer than half
the trie are cut there. The parts above the cuts, most of them equal, are
merged into the upper trie; those below form one lower forest per cut prefix.
All tries of one size are halved together in one step, so the steps grow with
the logarithm of the longest conversation, and turns that many conversations
share are carried on once.

Totals travel back over the cuts. Every node adds its own share to the cut
prefixes above it, one per halving at most; each cut prefix then grafts the
total of its lower forest onto the upper trie's nodes above it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, written

ROOT = b""
# Ids of one node that are joined to one piece of text before its digest is taken.
PIECE_IDS = 100_000


def turn_lists(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (digest of role and text, UTF-8 bytes of text).

    Turns are in the order of ``turn``, null first; ties go by role, then by
    digest. Null roles and texts count as empty, rows without a conversation's
    id are left out. Texts are replaced by digests before rows are moved.
    """
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    # The role's length keeps ("ab", "c") and ("a", "bc") apart.
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    return turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), digest.alias("digest"),
                 F.octet_length(text).cast("long").alias("n_bytes")).alias("t")) \
        .groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(
            t["digest"].alias("digest"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: the name of every prefix, with the bytes of its last turn."""
    kind = pa.list_(pa.struct({"name": pa.binary(), "n_bytes": pa.int64()}))

    def rows(batches):
        for batch in batches:
            paths = []
            for turns in batch.column(1):
                prefix, path = hashlib.sha256(), []
                for turn in turns.as_py() or []:
                    prefix.update(turn["digest"])
                    path.append({"name": prefix.digest()[:16], "n_bytes": turn["n_bytes"]})
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, kind)], ["conv_id", "path"])

    return map_arrow(conversations.select("conv_id", "turns"), rows, "conv_id long, path array<struct<name: binary, n_bytes: long>>")


def _halved(parts: DataFrame, half: int) -> DataFrame:
    """Cut every part that is longer than ``half``, and merge equal ones: the name at a part's end stands for all above it."""
    def part(path: Column, cuts: Column, depth: Column, is_cut: bool) -> Column:
        return F.struct(path.alias("path"), cuts.alias("cuts"), depth.alias("depth"), F.lit(is_cut).alias("is_cut"))

    path, cuts, depth = F.col("path"), F.col("cuts"), F.col("depth")
    upper, lower = F.slice(path, 1, half), F.slice(path, half + 1, F.greatest(F.size(path) - half, F.lit(0)))
    at = F.get(path, F.lit(half - 1))["name"]
    pieces = F.when(F.size(path) > half, F.array(
        part(upper, cuts, depth, True), part(lower, F.concat(cuts, F.array(at)), depth + half, False))) \
        .otherwise(F.array(part(path, cuts, depth, False)))
    cut = parts.select("n_convs", "conv_id", F.explode(pieces).alias("p")).select("n_convs", "conv_id", "p.*") \
        .withColumn("end", F.element_at("path", -1)["name"])
    # A part that ends where others are cut is the same prefix.
    return cut.groupBy("end").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("is_cut").alias("is_cut"),
        *[F.first(c).alias(c) for c in ("path", "cuts", "depth")])


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the node at which each conversation ends (``conv_id``, ``node``).

    ``conversations`` has a row per conversation, as ``turn_lists`` returns. A
    node has ``node`` (its name), ``conv_id`` (the smallest conversation that
    starts with it), ``depth``, ``parent`` and ``parent_conv_id`` (null at the
    root), ``n_convs``, ``n_children``, and over its subtree ``n_leaves`` and
    ``saved_bytes``: the bytes of texts that need no second storing, as a
    node's last text serves all its conversations.

    Conversations without turns, or with null ones, end at the root. An empty
    table has no nodes. The digests of one conversation, 48 bytes a turn, are
    kept in one row. Other columns are ignored.
    """
    paths = written(_paths(conversations))
    end = F.coalesce(F.try_element_at("path", F.lit(-1))["name"], F.lit(ROOT))
    ends = paths.select("conv_id", end.alias("node"))
    longest = paths.agg(F.max(F.size("path"))).first()[0] or 0
    parts = written(paths.where(F.size("path") > 0).groupBy(end.alias("end")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"))
        .select("end", "n_convs", "conv_id", "path", F.array(F.lit(ROOT)).alias("cuts"), F.lit(1).alias("depth")))
    half, uppers = 1 << max(longest - 1, 0).bit_length() >> 1, []
    while half:
        parts = written(_halved(parts, half))
        uppers.append(parts.where("is_cut").select(F.col("end").alias("cut"), F.transform("path", lambda p: p["name"]).alias("above")))
        half //= 2
    own = parts.select(F.col("end").alias("node"), "conv_id", "depth", F.element_at("cuts", -1).alias("parent"), "n_convs", "cuts",
                       F.element_at("path", -1)["n_bytes"].alias("n_bytes"))
    top = paths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("binary").alias("parent"), "n_convs",
        F.array().cast("array<binary>").alias("cuts"), F.lit(0).cast("long").alias("n_bytes"))
    children = own.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(own.unionByName(top).join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
                    .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
                    .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")))
    # The root is its own upper trie.
    uppers.append(top.select(F.lit(ROOT).alias("cut"), F.array(F.lit(ROOT)).alias("above")))
    forests = nodes.select(F.explode("cuts").alias("cut"), "leaf", "saved").groupBy("cut").agg(
        F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    grafts = reduce(DataFrame.unionByName, uppers).join(written(forests), "cut").select(F.explode("above").alias("node"), "leaf", "saved") \
        .groupBy("node").agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    totals = nodes.join(grafts, "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", "n_children",
        (F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_bytes"))
    # Both sides are written, so that a parent with very many children can be split.
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return written(totals).join(written(parents), "parent", "left"), ends


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas: ``node``, ``sha256``.

    A node's ids are first joined to pieces wherever they lie in the sorted
    table; then only the pieces, few and in order, meet to be digested.
    """
    def pieces(batches):
        node, first, ids = None, None, []
        out = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([first], pa.int64()),
                                                  pa.array([",".join(map(str, ids))])], ["node", "first", "ids"])
        for batch in batches:
            for name, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if ids and (name != node or len(ids) == PIECE_IDS):
                    yield out()
                    ids = []
                if not ids:
                    node, first = name, conv_id
                ids.append(conv_id)
        if ids:
            yield out()

    def digests(batches):
        node, total = None, None
        out = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([total.hexdigest()])], ["node", "sha256"])
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if total is not None and name == node:
                    total.update(b"," + ids.encode())
                    continue
                if total is not None:
                    yield out()
                node, total = name, hashlib.sha256(ids.encode())
        if total is not None:
            yield out()

    placed = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = written(map_arrow(placed, pieces, "node binary, first long, ids string"))
    return map_arrow(joined.repartition("node").sortWithinPartitions("node", "first"), digests, "node binary, sha256 string")
