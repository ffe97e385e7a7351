"""Lines that repeat across a corpus, exactly or with small changes.

Lines are compared in lower case with white-space runs as one space, as sets
of eight-character shingles. Equal lines are counted first, by digest, and only
distinct lines go on. A line's signature is its smallest shingle hash under
each of 36 hash functions; every four of them form a band. Two lines at the
limit of 80 % similarity share a band with a chance of 99.1 %, at 90 % with one
of nearly 100 %.

Each line of a band is first verified against the band's first line, on full
shingle sets. That links the copies of one line, however many there are. Bands
that still hold lines of different components come from common wording. Their
lines are gathered into clusters and dealt into blocks, any two of which meet
once. There each line has a short bitmap, and the bits in which two bitmaps
differ bound the shingles that only one of the lines has. Few pairs are left to
verify on full sets. Blocks return the links that join components, never all
pairs. Of every connected component of similar lines the first one in the
corpus stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.common import map_arrow, matched_rows, read_parquet, with_text, written
from tidemark.llm.components import connected
from tidemark.session import ship_package

SHINGLE_CHARS = 8
BANDS, ROWS = 9, 4
# Percent of the shingles of two lines that both must have.
SIMILARITY = 80
# Lines and characters of a block. Lines of larger clusters meet in pairs of blocks.
BLOCK_LINES, BLOCK_CHARS = 2_000, 2_000_000
# Characters that are hashed at once: few enough for their arrays to stay in a core's cache.
CHUNK_CHARS = 250_000
# Bits of a line's bitmap, a multiple of 64, and lines whose bitmaps are made at once.
BITMAP_BITS, BITMAP_LINES = 2_048, 256
# Shorter lines are often ordinary phrases, headings or list marks: they are reported, but stay in texts.
MIN_CHARS = 30

_SPACES = re.compile(r"[\x20\x09\x0B-\x0D]+")
# Most texts have none of these, which a plain search tells much faster than a pattern.
_UNEVEN = ("  ", "\t", "\x0b", "\x0c", "\r")
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, (2, BANDS * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def plain_lines(text: str | None) -> list[str]:
    """The lines of a text as they are compared; null counts as empty."""
    text = (text or "").lower()
    if any(x in text for x in _UNEVEN):
        text = _SPACES.sub(" ", text)
    return [line.strip(" ") for line in text.split("\n")]


def shingles(line: str) -> set[str]:
    """All shingles of a line; a line shorter than a shingle is one itself."""
    return {line[i:i + SHINGLE_CHARS] for i in range(max(1, len(line) - SHINGLE_CHARS + 1))}


def _hashed(lines: list[str], bits: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """A hash of 32 or 64 bits of every shingle of all lines, one line after another, and each line's number of shingles."""
    # Short lines are filled up with a character that no line has; the same character keeps lines apart.
    lines = [line.ljust(SHINGLE_CHARS, "\n") for line in lines]
    chars = np.frombuffer(("\n".join(lines) + "\n" * SHINGLE_CHARS).encode("utf-32-le"), np.uint32).astype(np.uint64)
    for width in (1, 2, 4):
        chars = chars[:-width] * np.uint64(0x9E3779B97F4A7C15) + (chars[width:] ^ (chars[width:] >> np.uint64(31)))
    sizes = np.array([len(line) for line in lines])
    hashes = ((chars ^ (chars >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(f"u{bits // 8}")
    # Shingles that reach into the next line are left out.
    inside = np.ones(len(hashes), bool)
    inside[np.cumsum(sizes + 1)[:, None] - 1 - np.arange(SHINGLE_CHARS)] = False
    return hashes[:int(sizes.sum()) + len(lines)][inside[:int(sizes.sum()) + len(lines)]], sizes - SHINGLE_CHARS + 1


def signatures(lines: list[str]) -> np.ndarray:
    """A number for each band (column) of each line (row)."""
    hashes, counts = _hashed(lines)
    firsts = np.cumsum(counts) - counts
    bands = np.zeros((BANDS, len(lines)), np.uint64)
    for i, (factor, addend) in enumerate(_FACTORS.T):
        low = np.minimum.reduceat(hashes * factor + addend, firsts)
        bands[i // ROWS] = (bands[i // ROWS] ^ (bands[i // ROWS] >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + low + np.uint64(1)
    return (bands * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32).view(np.int32).T


def bitmaps(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each line's bitmap (row) and number of distinct shingles.

    Every distinct shingle flips one bit, so two bitmaps never differ in more
    bits than there are shingles that only one of the lines has.
    """
    maps, sizes = [np.zeros((0, BITMAP_BITS // 64), np.uint64)], [np.zeros(0, np.int64)]
    for at in range(0, len(lines), BITMAP_LINES):
        hashes, counts = _hashed(lines[at:at + BITMAP_LINES])
        distinct = np.sort(np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(32), counts) | hashes)
        distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])]
        owner = (distinct >> np.uint64(32)).astype(np.int64)
        flips = np.bincount(owner * BITMAP_BITS + (distinct % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=len(counts) * BITMAP_BITS)
        maps.append(np.packbits((flips & 1).astype(bool)).view(np.uint64).reshape(len(counts), -1))
        sizes.append(np.bincount(owner, minlength=len(counts)))
    return np.concatenate(maps), np.concatenate(sizes)


def _marks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines that are not blank: key (digest), place (null ids last, doc_id, text_hash, line from 0), size, bands."""
    def marked(places: list[tuple], lines: list[str]) -> pa.RecordBatch:
        number: dict[str, int] = {}
        which = [number.setdefault(line, len(number)) for line in lines]
        found = signatures(list(number))[which]
        keys = [xxhash.xxh3_128_digest(line.encode()) for line in number]
        ids, hashes, at = zip(*places, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[i] for i in which], pa.binary()), pa.array(ids, kind), pa.array(hashes, pa.int64()), pa.array(at, pa.int32()),
             pa.array([len(line) for line in lines], pa.int32()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * BANDS, pa.int32()), pa.array(found.ravel()))],
            ["key", "doc_id", "text_hash", "line", "size", "bands"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lines, size = [], [], 0
            for doc_id, text, text_hash in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for at, line in enumerate(plain_lines(text)):
                    if line:
                        places.append((doc_id, text_hash, at))
                        lines.append(line)
                        size += len(line)
                if size > CHUNK_CHARS:
                    yield marked(places, lines)
                    places, lines, size = [], [], 0
            if lines:
                yield marked(places, lines)

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    kind = to_arrow_type(picked.schema["doc_id"].dataType)
    name = picked.schema["doc_id"].dataType.simpleString()
    return map_arrow(picked, rows, f"key binary, doc_id {name}, text_hash long, line int, size int, bands array<int>").select(
        "key", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "line").alias("place"), "size", "bands")


def _texts(places: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``norm`` of the lines at the given places (id, place)."""
    wanted = written(places.groupBy(F.col("place.doc_id").alias("_id"), F.col("place.text_hash").alias("_hash"))
                     .agg(F.collect_list(F.struct("id", "place.line")).alias("wanted")))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_own"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lines in zip(batch.column(0), batch.column(1), strict=True):
                plain, picked = plain_lines(text.as_py()), lines.as_py()
                yield pa.RecordBatch.from_arrays([pa.array([x["id"] for x in picked], pa.int64()),
                                                  pa.array([plain[x["line"]] for x in picked])], ["id", "norm"])

    # Rows that repeat an id and its text hold the same line.
    found = texts.join(wanted, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_hash"))).select("_text", "wanted")
    return written(map_arrow(found, rows, "id long, norm string").dropDuplicates(["id"]))


def _alike(a: set[str], b: set[str]) -> bool:
    common = len(a & b)
    return 100 * common >= SIMILARITY * (len(a) + len(b) - common)


def similar_pairs(left: list[str], right: list[str]) -> list[bool]:
    """Whether each line on the left is similar to the one beside it, by the 64-bit hashes of all their shingles."""
    keep: list[bool] = []
    while len(keep) < len(left):
        # As many pairs as are hashed at once, each different line once.
        start, number, size = len(keep), {}, 0
        for end in range(start, len(left)):
            for line in (left[end], right[end]):
                size += len(line) if number.setdefault(line, len(number)) == len(number) - 1 else 0
            if size > CHUNK_CHARS:
                break
        hashes, counts = _hashed(list(number), 64)
        sets = [_distinct(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
        for a, b in zip(left[start:end + 1], right[start:end + 1], strict=True):
            a, b = sets[number[a]], sets[number[b]]
            # Sets that differ more in size cannot be similar.
            if 100 * min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate([a, b]))
            common = np.count_nonzero(both[1:] == both[:-1])
            keep.append(bool(100 * common >= SIMILARITY * (len(both) - common)))
    return keep


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = similar_pairs(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    text = lambda c: texts.select(F.col("id").alias(c), F.col("norm").alias(f"{c}_norm"))
    both = pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "a_norm", "b_norm")
    return map_arrow(both, rows, "a long, b long")


def joining_links(ids: list[int], components: list[int], lines: list[str]) -> list[tuple[int, int]]:
    """Links between similar lines of different components, as many as join them."""
    maps, sizes = bitmaps(lines)
    order = np.argsort(sizes, kind="stable")
    sizes, own = sizes[order], np.unique(components, return_inverse=True)[1][order]
    # One row per word of the bitmaps, so that a line meets all others in long runs.
    maps = np.ascontiguousarray(maps[order].T)
    # Sets that differ more in size cannot be similar.
    starts = np.searchsorted(100 * sizes, SIMILARITY * sizes)
    found = []
    for i, start in enumerate(starts.tolist()):
        apart = np.bitwise_count(maps[:, start:i] ^ maps[:, i, None]).sum(0, dtype=np.uint16)
        near = start + np.flatnonzero(((100 + SIMILARITY) * apart.astype(np.int64) <= (100 - SIMILARITY) * (sizes[start:i] + sizes[i]))
                                      & (own[start:i] != own[i]))
        mine = shingles(lines[order[i]]) if len(near) else set()
        for j in near.tolist():
            if own[i] != own[j] and _alike(mine, shingles(lines[order[j]])):
                found.append((ids[order[i]], ids[order[j]]))
                own[own == own[j]] = own[i]
    return found


def _joined(open_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join components inside clusters. ``open_lines``: id, cluster, component, size."""
    ship_package(texts.sparkSession)
    parts = written(open_lines.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_LINES, F.sum("size") / BLOCK_CHARS)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # A line of part p meets part q in the block (smaller, larger).
    met = open_lines.join(parts, "cluster").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("id", "cluster", "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def rows(table: pa.Table) -> pa.Table:
        found = joining_links(*(table.column(c).to_pylist() for c in ("id", "component", "norm")))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    # Blocks are few bytes but much work, so they are dealt to as many tasks as a shuffle has.
    tasks, block = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["cluster", "low", "high"]
    return met.join(texts, "id").repartition(tasks, *block).groupBy(*block).applyInArrow(rows, "a long, b long")


def similar_lines(lines: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Components (``node``, ``component``) of similar lines. ``lines``: id, place, size, bands."""
    band = F.posexplode("bands").alias("at", "value")
    # Both uses of the bands share this one exchange.
    banded = lines.select("id", band).select("id", (F.col("at") * F.lit(1 << 32) + F.col("value")).alias("band")).repartition("band")
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    members = written(banded.join(heads, "band").where("id != head"))
    pairs = written(members.select(F.col("id").alias("a"), F.col("head").alias("b")).distinct())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = _texts(lines.select("id", "place").join(ends, "id"), docs, id_col, text_col)
    links = written(_verified(pairs, texts))
    found = written(connected(links))
    # In a band of two lines their one pair was verified. In a larger one, lines apart from the head may still be similar.
    component = lambda c: F.coalesce(F.col("component"), F.col(c))
    larger = members.where("n > 2").join(found, F.col("id") == F.col("node"), "left").select("id", "head", "band", component("id").alias("own")) \
        .join(found, F.col("head") == F.col("node"), "left").select("id", "head", "band", "own", component("head").alias("main"))
    apart = larger.where("own != main").select("band").distinct()
    hanging = written(larger.join(apart, "band").select("id", "head").distinct())
    if hanging.isEmpty():
        return found
    clusters = written(connected(hanging, "id", "head"))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct()) \
        .select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    open_lines = written(clusters.join(lines.select("id", "size"), "id").join(found, F.col("id") == F.col("node"), "left")
                         .select("id", "cluster", "size", component("id").alias("component")))
    return connected(links.unionByName(_joined(open_lines, texts)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id``, ``text_hash``, ``line``, ``keep_id``, ``keep_line``.

    ``line`` counts from 0. The line that stays is the first of its component
    by document id and line; null ids come last. Lines of every length count but
    blank ones. Null and empty texts have none. Rows that repeat an id and
    its text count as one document. Other columns are ignored.
    """
    places = written(_marks(docs, id_col, text_col))
    distinct = places.groupBy("key").agg(F.min("place").alias("place"), F.count("*").alias("uses"),
                                         F.first("size").alias("size"), F.first("bands").alias("bands"))
    lines = written(distinct.withColumn("id", F.monotonically_increasing_id()))
    found = similar_lines(lines, docs, id_col, text_col)
    known = lines.select("id", "key", "place", "uses").join(found, F.col("id") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "id"))
    # Lines that occur once and resemble no other have no group.
    known = written(known.where("uses > 1 OR node IS NOT NULL").select("id", "key", "place", "component").unionByName(
        lines.join(found.select(F.col("component").alias("id")).distinct(), "id").where("uses = 1")
        .select("id", "key", "place", F.col("id").alias("component"))))
    groups = known.groupBy("component").agg(F.min("place").alias("keep"))
    kept = written(known.select("key", "component").join(written(groups), "component").select("key", "keep"))
    return places.select("key", "place").join(kept, "key").where(F.col("place") != F.col("keep")).select(
        "place.doc_id", "place.text_hash", "place.line", F.col("keep.doc_id").alias("keep_id"),
        F.col("keep.line").alias("keep_line"))


def _plain(text: Column) -> Column:
    """Lower case, with white-space runs inside lines as one space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    runs = reduce(Column.__or__, [text.contains(x) for x in _UNEVEN])
    return F.lower(F.when(runs, F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")).otherwise(text))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines of 30 characters or more, with all their columns.

    A document that keeps no line but white space, though it had text, is
    dropped; one that was null or empty before stays as it is.
    """
    gone = repeated_lines(docs, id_col, text_col).groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("gone"))
    rows, text = matched_rows(docs, written(gone), id_col, text_col), F.col("row")[text_col]
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("gone", i)
                                 | (F.length(F.trim(_plain(line))) < MIN_CHARS)), "\n")
    rows = rows.withColumn("left", F.when(F.col("gone").isNull(), text).otherwise(left))
    return with_text(rows.where(F.col("gone").isNull() | F.col("left").rlike(r"\S")), docs, text_col, F.col("left"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lines of all ``documents``."""
    return repeated_lines(read_parquet(spark, root, "documents")).drop("text_hash")
