"""Near duplicates by HyperMinHash sketches and exact verification.

A document is the set of its distinct five-word shingles. Its sketch has one
register per hash function: of the smallest hash it keeps the count of leading
zeros and the first mantissa bits, 16 bits instead of 64. Groups of registers
(bands) bring documents together that are likely alike.

1. Documents with equal sets form one class; only classes go on.
2. Classes that share a band are gathered into candidate clusters.
3. A cluster is dealt into blocks of bounded size by set size and hash. Any two
   classes that may be linked meet in some pair of blocks. There the sketches
   give an estimate of the similarity, corrected for registers that agree by
   chance; what may reach the limit is verified on the full sets. A pair of
   blocks returns links that hold its components together, never all pairs.
4. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_parquet, written
from tidemark.llm.components import connected

SHINGLE_WORDS = 5
# Links need 100 * (size of intersection) >= LIMIT * (size of union).
LIMIT = 85
# Of near copies above this similarity a corpus keeps one.
DROP_LIMIT = 80
# A pair at the limit misses all bands with a chance of (1 - 0.85 ** 6) ** 36, about 4 in 100 million.
BANDS, ROWS = 36, 6
MANTISSA_BITS = 10
# Estimates have a standard error of about 0.025 at the limit; pairs this far below it are not verified.
MARGIN = 0.15
BLOCK_ROWS, BLOCK_SHINGLES = 500, 400_000

_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; of all words if there are fewer than five."""
    words = text.encode().lower().split()  # on bytes, both treat ASCII alone
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    size = len(words) - width + 1
    out = np.full(size, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + size]
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(out ^ (out >> np.uint64(31)))


def registers(found: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set: exponent and leading mantissa bits of each function's smallest hash."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 1024):
        part = found[at:at + 1024, None] * _FACTORS[0] + _FACTORS[1]
        low = np.minimum(low, part.min(0))
    # A float's bits are its exponent, which counts the leading zeros, and then its mantissa.
    bits = np.maximum(low, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every set of ``a`` to every one of ``b``, from their registers, less chance agreement.

    Registers of two different minima agree with a chance of about
    1 / 2 ** (mantissa bits + 1): the same exponent and the same mantissa.
    """
    same = np.zeros((len(a), len(b)), np.int32)
    for k in range(a.shape[1]):
        same += a[:, k, None] == b[None, :, k]
    chance = 0.5 ** (MANTISSA_BITS + 1)
    return (same / a.shape[1] - chance) / (1 - chance)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text hash, set size, set key, band keys and registers of every row; sets without words have no keys."""
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            sizes, keys, bands, sketch = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py() or "")
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_hexdigest(found.tobytes()))
                own = registers(found)
                sketch.append(own.tobytes())
                bands.append([np.int64(np.uint64(xxhash.xxh3_64_intdigest(part.tobytes(), seed=i)).astype(np.int64))
                              for i, part in enumerate(own.reshape(BANDS, ROWS))] if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "set_key", "bands", "registers"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))
    return map_arrow(picked, rows, f"doc_id {kind}, text_hash long, n_shingles long, set_key string, "
                                   "bands array<long>, registers binary")


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def block_links(left: list[int], right: list[int], sets: list[np.ndarray], sketch: np.ndarray,
                limit: int = LIMIT) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` that connect what all links between them would."""
    likely = estimate(sketch[left], sketch[right]) >= limit / 100 - MARGIN
    likely &= np.array(left)[:, None] != np.array(right)
    left, right = [i for i, x in zip(left, likely.any(1), strict=True) if x], \
        [i for i, x in zip(right, likely.any(0), strict=True) if x]
    if not left:
        return []
    both = sorted({*left, *right})
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(both)), sizes[both])
    values, inverse, counts = np.unique(np.concatenate([sets[i] for i in both]), return_inverse=True, return_counts=True)
    # Only shingles of two sets or more can be in an intersection.
    shared = np.cumsum(counts > 1) - 1
    kept = counts[inverse] > 1
    rows, columns = rows[kept], shared[inverse[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    place = {x: i for i, x in enumerate(both)}
    a, b = [place[i] for i in left], [place[i] for i in right]
    common = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        lo, hi = np.searchsorted(columns, [at, at + 4096])
        member = np.zeros((len(both), 4096), np.float32)
        member[rows[lo:hi], columns[lo:hi] - at] = 1
        common += member[a] @ member[b].T
    union = sizes[left][:, None] + sizes[right] - common
    linked = (100 * common.astype(np.float64) >= limit * union) & (np.array(left)[:, None] != np.array(right))
    parent, out = list(range(len(both))), []
    for i, j in zip(*np.nonzero(linked), strict=True):
        x, y = _root(parent, a[i]), _root(parent, b[j])
        if x != y:
            parent[x] = y
            out.append((left[i], right[j]))
    return out


def _links(members: DataFrame, texts: DataFrame, limit: int) -> DataFrame:
    """Links ``a``, ``b`` between set keys. ``members``: cluster, set_key, doc_id, text_hash, n_shingles, registers."""
    # Linked sets differ in size by a factor of at most 100 / limit: they are in the same or in neighbouring steps.
    step = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / limit)) + 1e-9).cast("int")
    members = members.withColumn("step", step)
    parts = members.groupBy("cluster", "step").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    near = parts.select("cluster", F.explode(F.array(*[F.struct(
        (F.col("step") + d).alias("step"), F.lit(-d).alias("side"), F.col("parts").alias("n")) for d in (-1, 0, 1)])).alias("x")) \
        .select("cluster", "x.*").groupBy("cluster", "step").agg(
            *[F.coalesce(F.max(F.when(F.col("side") == d, F.col("n"))), F.lit(0)).alias(name)
              for d, name in ((-1, "below"), (0, "own"), (1, "above"))]).where("own > 0")
    part = F.pmod(F.xxhash64("set_key"), F.col("own")).cast("int").alias("part")
    met = members.join(written(near), ["cluster", "step"]).withColumn("part", part)
    # Meetings of a member: (lower step, its part, upper step, its part). Inside a step the smaller part comes first.
    number = lambda n, f: F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), f)).otherwise(F.array())
    meeting = lambda s, p, t, q: F.struct(s.alias("s"), p.alias("p"), t.alias("t"), q.alias("q"))
    s, p = F.col("step"), F.col("part")
    met = met.withColumn("meeting", F.explode(F.concat(
        number(F.col("own"), lambda i: meeting(s, F.least(p, i), s, F.greatest(p, i))),
        number(F.col("below"), lambda i: meeting(s - 1, i, s, p)),
        number(F.col("above"), lambda i: meeting(s, p, s + 1, i)))))
    sized = texts.join(met, texts["_id"].eqNullSafe(met["doc_id"]) & (F.col("_hash") == F.col("text_hash")))

    def rows(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        names = table.column("set_key").to_pylist()
        if len(names) < 2:
            return pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string())})
        meets = key[1].as_py()
        sets = [shingles(t.as_py() or "") for t in table.column("text")]
        sketch = np.array([np.frombuffer(x.as_py(), np.uint16) for x in table.column("registers")])
        at = list(zip(table.column("step").to_pylist(), table.column("part").to_pylist(), strict=True))
        left = [i for i, x in enumerate(at) if x == (meets["s"], meets["p"])]
        right = [i for i, x in enumerate(at) if x == (meets["t"], meets["q"])]
        found = block_links(left, right, sets, sketch, limit) if left and right else []
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.string()),
                         "b": pa.array([names[j] for _, j in found], pa.string())})

    return sized.select("cluster", "meeting", "set_key", "step", "part", "text", "registers") \
        .groupBy("cluster", "meeting").applyInArrow(rows, "a string, b string")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          limit: int = LIMIT) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id of its group), ``kept`` (whether that is its own id).

    A text without words, null ones included, has no shingles and is linked
    with nothing. A null id never becomes the smallest while its group has
    another. Rows that repeat an id share one ``kept``. Other columns are
    ignored; an empty table gives an empty result.
    """
    marks = written(sketches(docs, id_col, text_col))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    classes = written(marks.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min(order).alias("first"), F.min_by("bands", order).alias("bands"), F.min_by("registers", order).alias("registers")))
    banded = classes.select("set_key", F.explode("bands").alias("band"))
    heads = written(banded.groupBy("band").agg(F.min("set_key").alias("head"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"))
    clusters = connected(banded.join(heads, "band").where("set_key != head").select("set_key", "head").distinct(),
                         "set_key", "head")
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    members = classes.join(clusters, F.col("set_key") == F.col("node")).select(
        F.col("component").alias("cluster"), "set_key", "n_shingles", "registers",
        F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_hash"))
    groups = connected(_links(written(members), texts, limit))
    # Rows without words are groups of their own and stay out of the joins.
    named = classes.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "set_key").alias("component"), F.col("first.doc_id").alias("doc_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = written(named.drop("doc_id").join(smallest, "component").select("set_key", "component_id"))
    return marks.where("n_shingles > 0").join(found, "set_key").select("doc_id", "n_shingles", "component_id") \
        .unionByName(marks.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Documents without words stay. Rows that repeat an id share its fate.
    """
    groups = group_near_duplicates(docs, limit=DROP_LIMIT)
    gone = written(groups.where("NOT kept AND n_shingles > 0").select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]), "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates over all ``documents``."""
    return group_near_duplicates(read_parquet(spark, root, "documents"))
