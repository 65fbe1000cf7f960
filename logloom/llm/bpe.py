"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

A text is cut into pre-tokens by the vocabulary's split pattern.  A pre-token that is
itself in the vocabulary is one id, found by a minimal perfect hash: 50,000 entries need
one array of as many slots and a small array of displacements.  Any other pre-token is
merged from its bytes: a heap holds the neighbouring pairs by rank over a linked list of
parts, so a long run without blanks costs n log n steps and not n squared.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as hashed

#: How the rank files' vocabulary cuts a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text whose ids a worker remembers, and the longest that it does.
REMEMBERED, LONGEST = 400_000, 64
#: A blank that is followed by white space or the end, where a text can't simply be cut at blanks.
LOOSE_BLANK = re.compile(r" (?=\s|$)")


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class PerfectHash:
    """A minimal perfect hash over distinct byte strings: ``find`` gives a string's position, or -1.

    A first hash puts the keys into small groups.  Each group stores the seed with which a second
    hash sends all its keys to free slots; a group of one key stores its slot, as -1 - slot.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, n = keys, len(keys)
        groups: list[list[int]] = [[] for _ in range(max(1, n // 2))]
        for i, key in enumerate(keys):
            groups[hashed(key) % len(groups)].append(i)
        self.seeds, self.slots = [0] * len(groups), [-1] * n
        order = sorted(range(len(groups)), key=lambda g: -len(groups[g]))
        for g in (g for g in order if len(groups[g]) > 1):
            seed, at = 0, [0]
            while len(set(at)) < len(groups[g]) or any(self.slots[s] >= 0 for s in at):
                seed += 1
                at = [hashed(keys[i], seed) % n for i in groups[g]]
            self.seeds[g] = seed
            for s, i in zip(at, groups[g], strict=True):
                self.slots[s] = i
        free = (s for s in range(n) if self.slots[s] < 0)
        for g, s in zip([g for g in order if len(groups[g]) == 1], [*free], strict=True):
            self.seeds[g], self.slots[s] = -1 - s, groups[g][0]

    def find(self, key: bytes) -> int:
        if not self.keys:
            return -1
        seed = self.seeds[hashed(key) % len(self.seeds)]
        i = self.slots[hashed(key, seed) % len(self.slots) if seed >= 0 else -1 - seed]
        return i if self.keys[i] == key else -1


class ByteBpe:
    """Encodes texts to ids and back; ids are the ranks of the vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.hash = tokens, PerfectHash(tokens)
        self.ranks = {t: r for r, t in enumerate(tokens)}
        self.split = regex.compile(pattern)
        self.by_blanks = pattern == SPLIT_PATTERN
        self.pieces, self.parts = Memory(self.encode_piece), Memory(self.encode_part)

    def encode_part(self, part: str) -> bytes:
        """The ids of one pre-token, as little-endian unsigned 32-bit integers."""
        raw = part.encode()
        rank = self.hash.find(raw)
        return np.array([rank] if rank >= 0 else self.merge(raw), "<u4").tobytes()

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split.findall(piece)))

    def merge(self, raw: bytes) -> list[int]:
        """Join the lowest-ranked neighbours, the leftmost first, until no pair is in the vocabulary."""
        ranks, end = self.ranks, len(raw)
        parts: list = [raw[i : i + 1] for i in range(end)]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, 2) for i in range(end - 1) if (r := ranks.get(raw[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            rank, i, size = heappop(heap)
            left = parts[i]
            j = after[i]
            if left is None or j == end or len(left) + len(parts[j]) != size:
                continue
            parts[i], parts[j] = left + parts[j], None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                joined = parts[i] + parts[k]
                if (r := ranks.get(joined)) is not None:
                    heappush(heap, (r, i, len(joined)))
            if (h := before[i]) >= 0:
                joined = parts[h] + parts[i]
                if (r := ranks.get(joined)) is not None:
                    heappush(heap, (r, h, len(joined)))
        return [ranks[p] for p in parts if p is not None]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; pieces seen before need no pattern."""
        pieces = cut_at_blanks(text) if self.by_blanks else [text]
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def cut_at_blanks(text: str) -> list[str]:
    """Cut a text before its single blanks, where the split pattern always cuts.

    A text with blanks before other white space or at its end stays whole, since the
    pattern takes such runs together.
    """
    if LOOSE_BLANK.search(text):
        return [text]
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class Memory(dict):
    """Results of a function by its argument; forgets all when full and never keeps long arguments."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def encode_and_decode(spark: SparkSession, tokens: list[bytes], text: Column) -> Column:
    """Encode a text column and decode the ids again.

    Returns a struct of ``ids array<int>`` and ``decoded binary``, the bytes that the ids stand
    for.  A null text is encoded as the empty text.  Strings of special tokens are ordinary text.
    The vocabulary must hold all 256 single bytes.
    """
    shared = spark.sparkContext.broadcast(ByteBpe(tokens))  # a worker keeps what it remembers from task to task

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared.value
        for texts in batches:
            ids = [bpe.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.StructArray.from_arrays([lists, pa.array(map(bpe.decode, ids), pa.binary())], ["ids", "decoded"])

    return both(text)
