"""Byte-level BPE encoding by replaying merges over many words at once.

Texts are split into words by the vocabulary's pattern, and each distinct word
is encoded once per task. All new words of a block of texts are laid out as one
row of tokens, and an inverted index lists the places of every pair of
neighbours that the vocabulary can join. The merges are then applied to the
whole row in the order of their ranks: a merge visits only its own places, and
only the pairs beside them change and enter the index anew.

Words never reach across texts, so blocks can be encoded apart.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, read_parquet

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters of texts whose new words share one index, and words that a task remembers. They bound its memory, not its results.
BLOCK_CHARS, KNOWN_WORDS = 4_000_000, 250_000
# A code point that is no character in any Unicode version, so neither letter, number nor space.
NEUTRAL = "\ufdd0"


@lru_cache(1)
def _newer_characters() -> re.Pattern:
    """Letters and numbers that ``regex`` knows from a newer Unicode version than the tokenizer library."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    unsure = "".join(c for run in regex.findall(r"[\p{L}\p{N}]+", every) for c in run if unicodedata.category(c) == "Cn")
    single = {bytes([i]): i for i in range(256)}
    library = tiktoken.Encoding("classes", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks=single, special_tokens={})
    # Characters that the pattern doesn't match leave no ids.
    newer = sorted(map(ord, set(unsure) - set(bytes(library.encode_ordinary(unsure)).decode())))
    starts = [c for i, c in enumerate(newer) if i == 0 or newer[i - 1] != c - 1]
    ends = [c for i, c in enumerate(newer) if i + 1 == len(newer) or newer[i + 1] != c + 1]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True)) + "]" if newer else r"(?!)")


def split_words(text: str) -> list[str]:
    """The matches of the vocabulary's pattern, which cover the text without gaps."""
    if text.isascii() or not _newer_characters().search(text):
        return PATTERN.findall(text)
    plain = _newer_characters().sub(NEUTRAL, text)
    return [text[m.start():m.end()] for m in PATTERN.finditer(plain)]


class Vocabulary:
    """Token bytes with their ids, and the pairs of tokens that make another one. An id is a merge's rank."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        pairs = np.array([(left, right, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                          if (left := self.ranks.get(token[:i])) is not None
                          and (right := self.ranks.get(token[i:])) is not None], np.int64).reshape(-1, 3)
        self.width = max(self.tokens, default=0) + 1
        keys = pairs[:, 0] * self.width + pairs[:, 1]
        order = np.argsort(keys)
        # The last key is larger than any other, so that every search ends inside the table.
        self.keys, self.made = np.append(keys[order], self.width ** 2), np.append(pairs[order, 2], -1)
        # Tokens that can join a neighbour to a token with a lower rank than their own.
        self.early = set(pairs[pairs[:, 0] > pairs[:, 2], 0].tolist()) | set(pairs[pairs[:, 1] > pairs[:, 2], 1].tolist())
        self.single = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)])

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1. A token of -1 joins nothing."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.made[at], -1)


@lru_cache(2)
def load_vocabulary(lines: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, made once per Python worker."""
    return Vocabulary(lines)


def _distinct(places: np.ndarray) -> np.ndarray:
    """Places in their order, each once. They come nearly sorted, which a stable sort uses."""
    places = np.sort(places, kind="stable")
    return places[np.append(True, places[1:] != places[:-1])[:len(places)]]


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after another, and each word's number of ids. Merges are applied in rank order to all words."""
    # A token of -1 before each word and at the end keeps pairs inside their word.
    sizes = np.array([len(word) for word in words], np.int64)
    firsts = np.cumsum(sizes + 1) - sizes
    tokens = np.full(int(sizes.sum()) + len(words) + 1, -1, np.int64)
    inside = np.ones(len(tokens), bool)
    inside[firsts - 1] = inside[-1] = False
    tokens[inside] = vocabulary.single[np.frombuffer(b"".join(words), np.uint8)]
    before, after = np.arange(len(tokens)) - 1, np.arange(len(tokens)) + 1
    pair = np.append(vocabulary.joined(tokens[:-1], tokens[1:]), -1)
    places: dict[int, list[np.ndarray]] = {}
    order: list[int] = []

    def enter(at: np.ndarray) -> None:
        """List the pairs that start at these places in the index."""
        at = at[pair[at] >= 0]
        at = at[np.argsort(pair[at], kind="stable")]
        cuts = np.flatnonzero(np.diff(pair[at])) + 1
        for rank, part in zip(pair[at[np.append(0, cuts)]].tolist() if len(at) else (), np.split(at, cuts), strict=False):
            if rank not in places:
                places[rank] = []
                heapq.heappush(order, rank)
            places[rank].append(part)

    enter(np.arange(len(tokens)))
    while order:
        rank = heapq.heappop(order)
        at = _distinct(np.concatenate(places.pop(rank)))
        at = at[pair[at] == rank]
        if rank in vocabulary.early:
            # Such a merge may open an earlier one in its word, so each word gets one at a time, the leftmost first.
            first = np.unique(np.searchsorted(firsts, at, "right"), return_index=True)[1]
            later = np.delete(at, first)
            at = at[first]
        else:
            # Of overlapping pairs every second one is left out, from the left.
            turn = np.arange(len(at))
            new_run = np.append(True, after[at[:-1]] != at[1:])[:len(at)]
            at = at[(turn - np.maximum.accumulate(np.where(new_run, turn, 0))) % 2 == 0]
            later = at[:0]
        gone = after[at]
        tokens[at], tokens[gone], pair[gone] = rank, -1, -1
        after[at] = after[gone]
        before[after[at]] = at
        changed = _distinct(np.concatenate([at, before[at]]))
        pair[changed] = np.where(tokens[changed] >= 0, vocabulary.joined(tokens[changed], tokens[after[changed] % len(tokens)]), -1)
        enter(np.concatenate([changed, later]))
    left = np.flatnonzero(tokens >= 0)
    return tokens[left], np.bincount(np.searchsorted(firsts, left, "right") - 1, minlength=len(words))


class Encoder:
    """Encodes blocks of texts and remembers the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        # A new word gets the next number.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        data = [word.encode() for word in words]
        # A word that is a token itself needs no merge.
        whole = np.array([self.vocabulary.ranks.get(word, -1) for word in data], np.int64)
        merged, sizes = replay_merges([word for word, rank in zip(data, whole, strict=True) if rank < 0], self.vocabulary)
        counts = np.ones(len(data), np.int64)
        counts[whole < 0] = sizes
        ids = np.repeat(whole, counts)
        ids[ids < 0] = merged
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the end of each text's ids, after a first 0."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        known = len(self.numbers)
        found = [np.fromiter(map(self.numbers.__getitem__, split_words(text)), np.int64) for text in texts]
        self._learn(list(islice(self.numbers, known, None)))
        words = np.concatenate([np.zeros(0, np.int64), *found])
        sizes = self.ends[words + 1] - self.ends[words]
        done = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[words] - done + sizes, sizes) + np.arange(int(sizes.sum()))]
        return ids, np.append(0, done)[np.cumsum([0, *map(len, found)])]


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts with a bounded number of characters; a longer text is a run itself."""
    start = size = 0
    for i, n in enumerate(pa.compute.utf8_length(texts).to_pylist()):
        if i > start and size + (n or 0) > BLOCK_CHARS:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    yield texts.slice(start)


def encode_bytes(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids`` (array<int>).

    ``ranks_path`` names a vocabulary file with a base64 token and its rank per
    line. Strings of special tokens count as ordinary text. A null or empty
    text gives an empty array. Ids may be null or repeat: every input row gives
    one row. Other columns are ignored.
    """
    data = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def rows(batches):
        encoder = Encoder(load_vocabulary(data.value))
        for batch in batches:
            done = 0
            for texts in _blocks(batch.column(1)):
                ids, ends = encoder.encode([text or "" for text in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "ids"])
                done += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), rows,
                     f"doc_id {kind}, ids array<int>")


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``. Null ids give null."""
    data = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def rows(batches):
        tokens = load_vocabulary(data.value).tokens
        for batch in batches:
            texts = [None if ids is None else b"".join(map(tokens.__getitem__, ids.to_numpy().tolist()))
                     for ids in (value.values for value in batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_arrow(encoded.select("doc_id", "ids"), rows, f"doc_id {kind}, ids array<int>, decoded binary")


def byte_encoding_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, with digests of their ids and of the bytes decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    found = decode_bytes(encode_bytes(read_parquet(spark, root, "documents"), path), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
