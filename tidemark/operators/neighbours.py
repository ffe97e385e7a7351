"""Exact nearest rows by Euclidean distance.

Rows are packed into blocks, and every block of queries meets every block of
candidates once. A meeting returns at most k rows per query, so neither pairs
nor distances of all rows ever exist. The work grows with queries times
candidates, as an exact search must in many dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize, ship_package

# A meeting of two blocks is one row of a table, so a task holds two blocks of this many rows at a time.
BLOCK_ROWS = 16_384
# Rows of a block that are ruled out together, and pairs whose exact distances are taken together.
GROUP_ROWS, PAIRS_AT_ONCE = 32, 4_096
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def closest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of each query, its own id left out: places of queries and of rows, and squared distances.

    Ties go to the smaller id. A fast product in single precision gives a bound
    that no distance falls below. The rows with the least bounds of k groups
    tell how far the kth nearest row can be; exact distances are taken only of
    rows whose bound is within that, so that equal rows tie.
    """
    # Values of at most one cannot overflow in single precision.
    scale = max(np.abs(queries).max(initial=0), np.abs(rows).max(initial=0)) or 1.0
    groups = max(1, math.ceil(len(rows) / GROUP_ROWS))
    sizes, own_sizes = ((rows / scale) ** 2).sum(1), ((queries / scale) ** 2).sum(1)
    # No product is further off than this share of the sizes of both rows.
    error = (rows.shape[1] + 8) * 2.0 ** -23
    # One product gives each squared distance less the query's own size, which is the same for all rows.
    left = np.hstack([-2 * queries / scale, np.ones((len(queries), 1))]).astype(np.float32)
    right = np.zeros((rows.shape[1] + 1, groups * GROUP_ROWS), np.float32)
    right[:-1, :len(rows)], right[-1, :len(rows)], right[-1, len(rows):] = rows.T / scale, sizes * (1 - error), np.inf
    _, own, same = np.intersect1d(query_ids, ids, return_indices=True)
    order = np.argsort(own)
    own, same = own[order], same[order]

    def distances(of: np.ndarray, to: np.ndarray) -> np.ndarray:
        parts = [((rows[to[i:i + PAIRS_AT_ONCE]] - queries[of[i:i + PAIRS_AT_ONCE]]) ** 2).sum(1) for i in range(0, len(of), PAIRS_AT_ONCE)]
        return np.concatenate([np.zeros(0), *parts])

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for at in range(0, len(queries), 256):
        rough = left[at:at + 256] @ right
        lo, hi = np.searchsorted(own, [at, at + 256])
        rough[own[lo:hi] - at, same[lo:hi]] = np.inf
        # Row j belongs to group j modulo the number of groups.
        rough = rough.reshape(len(rough), GROUP_ROWS, groups)
        least, limit = rough.min(1), np.full(len(rough), np.inf)
        if k <= groups:
            best = np.argpartition(least, k - 1, axis=1)[:, :k]
            query = np.arange(len(rough))[:, None]
            first = rough[query, :, best].argmin(2) * groups + best
            full = (least[query, best] < np.inf).all(1)
            far = distances(at + np.repeat(np.flatnonzero(full), k), first[full].ravel()).reshape(-1, k).max(1, initial=0)
            mine = own_sizes[at:at + 256][full]
            limit[full] = far / scale ** 2 * (1 + error) - mine * (1 - error) + 1e-30
        query, group = np.nonzero((least <= limit[:, None]) & (least < np.inf))
        bounds = rough[query, :, group]
        near, member = np.nonzero((bounds <= limit[query, None]) & (bounds < np.inf))
        of, to = at + query[near], member * groups + group[near]
        distance = distances(of, to)
        order = np.lexsort((ids[to], distance, of))
        of, to, distance = of[order], to[order], distance[order]
        nearest = np.arange(len(of)) - np.searchsorted(of, of) < k
        found.append((of[nearest], to[nearest], distance[nearest]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _packed(rows: DataFrame, name: str) -> DataFrame:
    """Blocks of about as many rows each: their number from 0, ids and vectors as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy().astype(np.int64))
            x.append(batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        if sum(map(len, ids)):
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(ids).tobytes()]), pa.array([np.concatenate(x).tobytes()])],
                                             [f"{name}_ids", f"{name}_x"])

    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    dealt = rows.select(F.col("id").cast("long").alias("id"), "x").repartition(blocks, "id")
    packed = dealt.mapInArrow(pack, f"{name}_ids binary, {name}_x binary")
    return materialize(packed.withColumn(f"{name}_block", F.spark_partition_id()))


def nearest_rows(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k nearest candidates of each query: ``query_id``, ``rank`` (from 1), ``id``, ``distance`` (squared).

    Both tables have ``id`` (long, unique) and ``x`` (array of doubles, all of
    one length, without nulls). A row with the query's own id is no candidate.
    Fewer than k rows are returned if there are no more.
    """
    spark = queries.sparkSession
    ship_package(spark)
    asked, known = _packed(queries, "query"), _packed(candidates, "row")
    # Each query block goes to a few tasks, and every candidate block meets it in one of them.
    deals = max(1, asked.rdd.getNumPartitions())
    shares = min(max(1, known.rdd.getNumPartitions()), math.ceil(2 * spark.sparkContext.defaultParallelism / deals))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("share", every(shares))
    known = known.withColumn("share", F.col("row_block") % shares).withColumn("query_block", every(deals))
    meetings = known.join(asked.hint("shuffle_hash"), ["query_block", "share"]).select("query_ids", "query_x", "row_ids", "row_x")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for meeting in zip(*batch.columns, strict=True):
                query_ids, x, ids, rows = (np.frombuffer(value.as_buffer(), kind) for value, kind in zip(
                    meeting, (np.int64, np.float64) * 2, strict=True))
                of, to, distance = closest(x.reshape(len(query_ids), -1), query_ids, rows.reshape(len(ids), -1), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[of]), pa.array(ids[to]), pa.array(distance)], ["query_id", "id", "distance"])

    # Meetings are large rows: a batch of the usual number of them would not fit into memory.
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1")
    try:
        best = materialize(meetings.mapInArrow(search, "query_id long, id long, distance double"))
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    place = Window.partitionBy("query_id").orderBy("distance", "id")
    return best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
