"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Lengths are small integers, so the whole packing follows from how many pieces
there are of each length: a plan over those counts, at most one for each token
of capacity, says which places the pieces of a length take.  Pieces are then
numbered within their length and find their place by that number.  Neither the
driver nor any task sees all documents.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .byte_bpe import PATTERN
from .frames import stage

_LONG_GAP = re.compile(r"\s{5000}")  # more white space than the faster encoder takes
_NUMBERED = 500_000  # pieces that one task numbers


def merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE tokenizer whose merges come in the order of their ids."""
    model = json.loads(tokenizer_json)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's merges do not follow its ids")
    # Such files write visible Latin-1 characters as they are and the other bytes as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
    return {bytes(byte_of[c] for c in word): i for word, i in model["vocab"].items() if word not in special}


class _Encoder:
    """Token ids of texts, as the tokenizer gives them without added tokens."""

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int]):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.merges = Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if any(s in text for s in self.special) or _LONG_GAP.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.merges.encode_ordinary(text)  # the same ids in a third of the time


def cut_documents(df: DataFrame, text: str, tokenizer_json: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece: the columns of ``df`` without ``text``, and ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file.
    ``end_id`` follows the ids of each document.  Documents above ``capacity``
    are cut from their end, so that only the first piece can be shorter.  A null
    text counts as empty.  ``with_ids`` adds the token ids themselves.
    """
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json, merge_ranks(tokenizer_json)))
    kind = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    @F.pandas_udf(f"array<struct<{kind.replace(' ', ':').replace(',:', ',')}>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _Encoder(*shared.value)
        for batch in texts:
            rows = []
            for t in batch:
                ids = np.array([*encoder.encode(t), end_id], dtype="<u4").tobytes()
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                             | ({"ids": np.frombuffer(ids[4 * a:4 * b], dtype="<i4").tolist()} if with_ids else {})
                             for k, (a, b) in enumerate(zip(edges, edges[1:]))])
            yield pd.Series(rows, dtype=object)

    own = {"piece", "start", "length", "ids_crc32", "ids"}
    return (df.withColumn("_pieces", F.explode(pieces(F.col(text))))
            .select(*[c for c in df.columns if c != text and c not in own], "_pieces.*"))


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each entry (length, first, count, sequence, offset, stacked) takes the pieces
    numbered from ``first`` on: ``stacked`` of them one after the other, from
    ``offset`` on, in each sequence from ``sequence`` on.

    Pieces above a third of the capacity fit at most twice into a sequence.  They
    are matched greedily: the longest one with the longest that still fits
    beside it.  Smaller ones, longest first, go to the fullest sequence with
    enough room.
    """
    left = {length: n for length, n in counts.items() if n}
    numbered: dict[int, int] = defaultdict(int)
    places, gaps, room = [], [], defaultdict(list)  # room: runs of sequences (first, number) by free tokens
    sequences = 0

    def put(length: int, n: int, sequence: int, free: int, stacked: int) -> None:
        places.append((length, numbered[length], n, sequence, capacity - free, stacked))
        numbered[length] += n
        left[length] -= n

    def leave(first: int, n: int, free: int) -> None:
        if n and free:
            if not room[free]:
                bisect.insort(gaps, free)
            room[free].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        at = bisect.bisect_right(large, capacity - longest) - 1
        while at >= 0 and left[large[at]] < 1 + (large[at] == longest):
            at -= 1
        if at < 0:
            n = left[longest]
            put(longest, n, sequences, capacity, 1)
            leave(sequences, n, capacity - longest)
        elif large[at] == longest:
            n = left[longest] // 2
            put(longest, 2 * n, sequences, capacity, 2)
            leave(sequences, n, capacity - 2 * longest)
        else:
            n = min(left[longest], left[large[at]])
            put(longest, n, sequences, capacity, 1)
            put(large[at], n, sequences, capacity - longest, 1)
            leave(sequences, n, capacity - longest - large[at])
        sequences += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while n := left[length]:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                opened = -(-n // (capacity // length))
                leave(sequences, opened, capacity)
                sequences += opened
                continue
            free = gaps[at]
            first, runs = room[free].pop()
            if not room[free]:
                gaps.pop(at)
            stacked = min(free // length, n)
            taken = min(runs, n // stacked)
            put(length, taken * stacked, first, free, stacked)
            leave(first, taken, free - stacked * length)
            leave(first + taken, runs - taken, free)
    return places


def pack(pieces: DataFrame, order: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, by its ``length`` (1 to ``capacity``).

    ``order`` names columns that number pieces of equal length; rows that are
    equal in them take different places.  Existing columns of the new names are
    replaced.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per token of capacity
    places = pieces.sparkSession.createDataFrame(
        [(length, first, first + n, sequence, offset, stacked) for length, first, n, sequence, offset, stacked in plan_places(counts, capacity)],
        "_length long, _first long, _end long, _sequence long, _offset long, _stacked long")

    # Numbers within a length, dealt over hashed shares so that a frequent length is not numbered by one task.
    shares = 1 + sum(counts.values()) // _NUMBERED
    rows = pieces.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    before = (rows.groupBy("length", "_share").count()
              .withColumn("_before", F.sum("count").over(W.partitionBy("length").orderBy("_share")) - F.col("count")).drop("count"))
    within = F.row_number().over(W.partitionBy("length", "_share").orderBy(*order)) - 1
    rows = (rows.withColumn("_number", within).join(before, ["length", "_share"])
            .withColumn("_number", F.col("_number") + F.col("_before")))
    here = (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end"))
    step = F.col("_number") - F.col("_first")
    return (rows.join(F.broadcast(places), here)  # the plan's size depends on the capacity alone
            .select(*pieces.columns, (F.col("_sequence") + F.floor(step / F.col("_stacked"))).alias("sequence_id"),
                    (F.col("_offset") + step % F.col("_stacked") * F.col("length")).alias("offset")))
