"""Exact k-means that rescans only vectors whose cluster may have changed.

A vector's gap is the distance to its second nearest centroid less that to its
nearest. While the centroids have drifted by less than the gap, the vector
cannot change its cluster. Each cluster keeps a heap of its vectors' gaps, each
raised by the drift up to the time it was measured; a round pops the entries
that the drift has caught up with and compares just those vectors with all
centroids.

Vectors lie in blocks, each with its own heaps. Blocks never exchange rows: a
round sends only the changes of each cluster's sum and count to the driver, so
a lost block is computed again from its own vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_parquet, written
from tidemark.session import ship_package

SCALE, BLOCK_ROWS = 1024, 8_192
# Scaled components up to this size keep every squared distance inside a long; float arithmetic is exact up to the other.
LARGEST, EXACT = 2 ** 26, 2 ** 20
# Gaps are floats: an entry counts as caught up a little early, which costs a comparison but changes no result.
MARGIN = 1e-6
STATE = "ids array<long>, x binary, gaps array<double>, rows array<int>, ends array<int>, " \
        "changes array<struct<cluster: int, n: long, sums: array<long>>>"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) to centroids (columns)."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT:
        a, b = x.astype(np.float64), centroids.astype(np.float64)
        return ((a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1)).astype(np.int64)
    return np.stack([((x - centroid) ** 2).sum(1) for centroid in centroids], 1)


def reassign(x: np.ndarray, heaps: list[list[tuple[float, int]]], centroids: np.ndarray, drift: np.ndarray) -> list[tuple[int, int, int]]:
    """Pop the vectors whose gap has run out and push them to their nearest centroid's heap.

    ``heaps`` holds (gap + drift, row) by cluster. A last heap may hold rows
    without a cluster, which are always popped. Returns (row, from, to) of
    every row that changed its cluster. Ties go to the smaller cluster number.
    """
    due: list[tuple[int, int]] = []
    for cluster, heap in enumerate(heaps):
        caught_up = drift[cluster] + MARGIN * (1 + drift[cluster]) if cluster < len(drift) else np.inf
        while heap and heap[0][0] <= caught_up:
            due.append((heapq.heappop(heap)[1], cluster))
    if not due:
        return []
    distance = squared_distances(x[[row for row, _ in due]], centroids)
    nearest = distance.argmin(1)
    root = np.sqrt(distance.astype(np.float64))
    own = root[np.arange(len(due)), nearest]
    root[np.arange(len(due)), nearest] = np.inf
    for (row, _), cluster, gap in zip(due, nearest.tolist(), (root.min(1) - own).tolist(), strict=True):
        heapq.heappush(heaps[cluster], (gap + drift[cluster], row))
    return [(row, old, new) for (row, old), new in zip(due, nearest.tolist(), strict=True) if old != new]


def _vectors(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(rows, -1).astype(np.int64)


def _state(ids: pa.Scalar, data: pa.Scalar, heaps: list, changes: list) -> pa.RecordBatch:
    entries = [entry for heap in heaps for entry in heap]
    row = {"ids": ids, "x": data, "gaps": [gap for gap, _ in entries], "rows": [i for _, i in entries],
           "ends": np.cumsum([len(heap) for heap in heaps]).tolist(), "changes": changes}
    kinds = {"ids": pa.list_(pa.int64()), "x": pa.binary(), "gaps": pa.list_(pa.float64()), "rows": pa.list_(pa.int32()),
             "ends": pa.list_(pa.int32()), "changes": pa.list_(pa.struct({"cluster": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))}
    return pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in kinds.items()], list(kinds))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of vectors, all of them without a cluster yet."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            data = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int32).tobytes()
            yield _state(part.column(0).to_pylist(), data, [[(0.0, row) for row in range(len(part))]], [])


def _round(centroids: np.ndarray, drift: np.ndarray):
    """A function that reassigns the vectors of every block and notes what changed in each cluster."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.select(["ids", "x", "gaps", "rows", "ends"]).to_pylist():
                x = _vectors(block["x"], len(block["ids"]))
                entries = list(zip(block["gaps"], block["rows"], strict=True))
                heaps = [entries[a:b] for a, b in zip([0, *block["ends"]], block["ends"], strict=False)]
                # Before the first round a block has a single heap, of rows without a cluster.
                heaps = heaps if len(heaps) > len(drift) else [[] for _ in drift] + heaps
                moved = np.array(reassign(x, heaps, centroids, drift), np.int64).reshape(-1, 3)
                changes = []
                for cluster in range(len(drift)):
                    came, left = moved[moved[:, 2] == cluster, 0], moved[moved[:, 1] == cluster, 0]
                    if len(came) or len(left):
                        changes.append({"cluster": cluster, "n": len(came) - len(left),
                                        "sums": (x[came].sum(0) - x[left].sum(0)).tolist()})
                yield _state(block["ids"], block["x"], heaps, changes)
    return rows


def _assigned(centroids: np.ndarray):
    """A function that lists every vector of a block with its cluster and squared distance."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.select(["ids", "x", "rows", "ends"]).to_pylist():
                x = _vectors(block["x"], len(block["ids"]))
                cluster = np.empty(len(x), np.int32)
                cluster[block["rows"]] = np.repeat(np.arange(len(block["ends"])), np.diff([0, *block["ends"]]))
                distance = ((x - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(block["ids"], pa.int64()), pa.array(cluster), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
    return rows


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Clusters by k-means in integer arithmetic: (``vec_id``, ``cluster``, ``distance``) and the centroids.

    A component x counts as floor(1024 * x). Vectors take part if they have
    ``width`` components, none null, non-finite or beyond 65,536 in size. The
    first centroids are the vectors whose SHA-256 of "seed:vec_id" is smallest
    (ties, which only repeated ids have: smaller vector). Each round assigns
    every vector to the nearest centroid, ties to the smaller number, and moves
    each centroid to the floor of its vectors' mean; one without vectors stays.
    A last assignment follows. ``distance`` is squared.

    With fewer than k vectors there are fewer centroids, with none an empty
    result. Ids may be null or repeat: each row is a vector. Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x, limit = F.col(vector_col), LARGEST / SCALE
    # A comparison with null or NaN fails too: NaN is larger than any number.
    sound = (F.size(x) == width) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < limit, F.lit(False)))
    data = written(vectors.where(sound).select(F.col(id_col).cast("long").alias("id"), F.transform(
        x, lambda v: F.floor(v.cast("double") * SCALE).cast("int")).alias("x")))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = data.orderBy(mark, "x").limit(k).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(len(first), width)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], result), []
    counts, sums = [0] * len(centroids), [[0] * width for _ in centroids]
    drift = np.zeros(len(centroids))
    # Cached state has a narrow lineage: a lost partition runs its own blocks' rounds again from the written vectors.
    state = map_arrow(data, _blocks, STATE)
    for turn in range(rounds + 1):
        before, state = state, map_arrow(state, _round(centroids, drift), STATE).persist()
        change = state.select(F.explode("changes").alias("c")).groupBy("c.cluster").agg(
            F.sum("c.n").alias("n"), F.array(*[F.sum(F.col("c.sums")[i]) for i in range(width)]).alias("sums")).collect()
        before.unpersist()
        if turn == rounds:
            break
        for row in change:
            counts[row["cluster"]] += row["n"]
            sums[row["cluster"]] = [a + b for a, b in zip(sums[row["cluster"]], row["sums"], strict=True)]
        moved = np.array([[s // n for s in total] if n else old.tolist()
                          for old, total, n in zip(centroids, sums, counts, strict=True)], np.int64)
        steps = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1))
        # A gap shrinks by the step of the vector's own centroid and at most the largest step of another one.
        drift = drift + steps + [max(np.delete(steps, i), default=0.0) for i in range(len(steps))]
        centroids = moved
    found = written(map_arrow(state, _assigned(centroids), result))
    state.unpersist()
    return found, centroids.tolist()


def clustering_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all ``embeddings``, with the inertia of each cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(read_parquet(spark, root, "embeddings"))
    # One row per cluster.
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    texts = [",".join(map(str, centroid)) for centroid in centroids]
    known = spark.createDataFrame([(r["cluster"], r["cluster_inertia"], sum(t["cluster_inertia"] for t in totals), texts[r["cluster"]])
                                   for r in totals], "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
