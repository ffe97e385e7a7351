"""Exact nearest vectors by inner product, with KD-trees over shards.

Vectors are dealt into shards of bounded size. A shard's rows are split at the
median of their widest dimension until the leaves are small; each leaf has a
tight bounding box, which bounds the inner product of a query with any vector
in it. A query visits leaves from the highest bound down and stops when the
next bound is below its kth best score. That kth score starts from a small
sample of all vectors, so that every shard prunes from its first leaf on, and
the result stays exact: a sample can only hold true candidates.

Queries come in blocks. Every block meets every shard once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_parquet, written
from tidemark.session import ship_package

SCALE = 256
SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 50_000, 10_000, 256
# Vectors of the sample that gives each query its first bound; they are sent to every task.
SAMPLE_ROWS = 2_000


def leaves(x: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each leaf of a KD-tree."""
    out, open_nodes = [], [np.arange(len(x))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf_rows:
            out.append(rows)
            continue
        widest = np.ptp(x[rows], axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(x[rows, widest], half)
        open_nodes += [rows[order[:half]], rows[order[half:]]]
    return out


class Best:
    """The k best (score, id) of each query; ties go to the smaller id."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.bounds, self.k = bounds.copy(), k
        self.scores, self.ids = [np.zeros(0)] * len(bounds), [np.zeros(0, np.int64)] * len(bounds)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take scores (queries x ids) that reach a query's bound, and raise the bound to its kth score."""
        enough = scores >= self.bounds[queries, None]
        for i in np.flatnonzero(enough.any(1)):
            q = queries[i]
            all_scores = np.concatenate([self.scores[q], scores[i, enough[i]]])
            all_ids = np.concatenate([self.ids[q], ids[enough[i]]])
            order = np.lexsort((all_ids, -all_scores))[:self.k]
            self.scores[q], self.ids[q] = all_scores[order], all_ids[order]
            if len(order) == self.k:
                self.bounds[q] = max(self.bounds[q], self.scores[q][-1])


def search(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray,
           k: int, leaf_rows: int = LEAF_ROWS) -> Best:
    """The k best of ``x`` for each query, its own id left out, among those that reach its bound."""
    tree = leaves(x, leaf_rows)
    low, high = np.array([x[rows].min(0) for rows in tree]), np.array([x[rows].max(0) for rows in tree])
    best = Best(bounds, k)
    for at in range(0, len(queries), 512):
        part = np.arange(at, min(at + 512, len(queries)))
        limit = np.maximum(queries[part], 0) @ high.T + np.minimum(queries[part], 0) @ low.T
        order = np.argsort(-limit, axis=1)
        for turn in range(len(tree)):
            leaf = order[:, turn]
            open_queries = np.flatnonzero(limit[np.arange(len(part)), leaf] >= best.bounds[part])
            if not len(open_queries):
                break
            # Queries whose next leaf is the same one are scored together.
            for n in np.unique(leaf[open_queries]):
                own = part[open_queries[leaf[open_queries] == n]]
                scores = queries[own] @ x[tree[n]].T
                scores[query_ids[own, None] == ids[tree[n]]] = np.nan  # reaches no bound
                best.offer(own, scores, ids[tree[n]])
    return best


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as floor(256 * x). Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows without an id. Only
    vectors of the same length are compared. An id that repeats among the
    queries is asked once; rows with the query's id are never its answers.
    Fewer than k answers are returned if there are no more. Other columns are
    ignored.
    """
    ship_package(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), F.when(sound, F.transform(
            x, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))).alias("x")) \
            .where("id IS NOT NULL AND size(x) > 0").withColumn("width", F.size("x"))

    data = written(whole(vectors))
    asked = whole(queries).groupBy("id").agg(F.min("x").alias("x")).withColumn("width", F.size("x"))
    sample = data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    widths = {r["width"] for r in sample}
    first = {w: (np.array([r["x"] for r in sample if r["width"] == w]),
                 np.array([r["id"] for r in sample if r["width"] == w])) for w in widths}

    def bounded(batches):
        for batch in batches:
            ids, width = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            bounds = np.full(len(ids), -np.inf)
            for w in set(width) & set(first):
                rows = np.flatnonzero(width == w)
                scores = _matrix(batch.column(1).take(pa.array(rows))) @ first[w][0].T
                scores[ids[rows, None] == first[w][1]] = -np.inf
                if scores.shape[1] >= k:
                    bounds[rows] = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds)], ["id", "x", "width", "bound"])

    asked = written(map_arrow(asked, bounded, "id long, x array<double>, width int, bound double"))
    shards = max(1, -(-data.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = data.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", numbers(blocks))
    blocked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", numbers(shards))

    def rows(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            names = right.column("id").to_numpy()
            best = search(_matrix(left.column("x")), left.column("id").to_numpy(), _matrix(right.column("x")), names,
                          right.column("bound").to_numpy(), k)
            out = [np.repeat(names, [len(i) for i in best.ids]), np.concatenate(best.ids),
                   np.concatenate(best.scores).astype(np.int64)]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), out, strict=True)})

    key = ["width", "shard", "block"]
    found = dealt.groupBy(*key).cogroup(blocked.groupBy(*key)).applyInArrow(rows, "query_id long, vec_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth id."""
    vectors = read_parquet(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
