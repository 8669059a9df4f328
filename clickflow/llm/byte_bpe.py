"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .byte_pieces import byte_pieces

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SHORT = 100  # bytes of a word whose pairs are scanned at each merge
_NONE = 1 << 62  # rank of a pair that doesn't merge
REMEMBERED = 800_000  # distinct words whose ids a task keeps; beyond that it starts over


def parse_ranks(content: str) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of base64 text and number."""
    return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in content.splitlines() if line)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: its bytes, after merging the adjacent pair of lowest rank again and again.

    Among pairs of equal rank the leftmost goes first.
    """
    if (whole := ranks.get(word)) is not None:
        return [whole]
    if len(word) > _SHORT:
        return _merge_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i:i + 2], _NONE) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < _NONE:
        i = pairs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], _NONE)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NONE)
    return [ranks[p] for p in parts]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of pairs, which keeps the time near linear in the length."""
    parts: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    pairs = [(r, i) for i in range(len(parts) - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        rank, i = heapq.heappop(pairs)
        j = after[i] if parts[i] is not None else len(parts)
        if j == len(parts) or ranks.get(parts[i] + parts[j]) != rank:
            continue  # one of both has been merged meanwhile
        parts[i] += parts[j]
        parts[j] = None
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
            if (r := ranks.get(parts[i] + parts[after[i]])) is not None:
                heapq.heappush(pairs, (r, i))
        if before[i] >= 0 and (r := ranks.get(parts[before[i]] + parts[i])) is not None:
            heapq.heappush(pairs, (r, before[i]))
    return [ranks[p] for p in parts if p is not None]


class Codec(dict):
    """Ids, as little-endian 32-bit integers, by part of a text; computed when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.bytes_of = {rank: piece for piece, rank in ranks.items()}
        self.words = regex.compile(PATTERN)

    def __missing__(self, part: str) -> bytes:
        ids = [i for word in self.words.findall(part) for i in merge_word(word.encode(), self.ranks)]
        packed = np.array(ids, dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(part) <= 64:
            self[part] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, byte_pieces(text or ""))), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def encode_texts(spark, text: Column, rank_file: str) -> Column:
    """The token ids of each text; a null text has none.  ``rank_file`` is the file's content."""
    ranks = spark.sparkContext.broadcast(parse_ranks(rank_file))

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks.value)
        for batch in texts:
            yield pd.Series([codec.encode(t).astype(np.int32) for t in batch], dtype=object)

    return encode(text)


def decode_ids(spark, ids: Column, rank_file: str) -> Column:
    """The bytes of each array of ids; a null array gives null, an unknown id fails."""
    ranks = spark.sparkContext.broadcast(parse_ranks(rank_file))

    @F.pandas_udf("binary")
    def decode(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks.value)
        for batch in arrays:
            yield pd.Series([None if x is None else codec.decode(np.asarray(x)) for x in batch], dtype=object)

    return decode(ids)


def round_trip_digests(spark, text: Column, rank_file: str) -> Column:
    """Encode each text, decode its ids, and keep only ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The ids count as little-endian unsigned 32-bit integers.  A null text counts as empty.
    """
    ranks = spark.sparkContext.broadcast(parse_ranks(rank_file))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)
        for batch in texts:
            rows = []
            for t in batch:
                ids = codec.encode(t)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
