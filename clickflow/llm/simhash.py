"""Near-duplicate texts by SimHash: fingerprints joined with themselves through binary tries.

The bits of a fingerprint are cut into blocks, more of them than bits may
differ.  Fingerprints within that distance then agree on at least two blocks,
so each pair of blocks names a bucket in which near fingerprints meet.  Inside
a bucket the fingerprints form a binary trie, and the trie is joined with
itself: pairs of nodes go down together, count the bits in which they differ,
and end where the count exceeds the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import connected_components, split_hot_buckets, stage, whole_buckets

BITS = 64
HOT_BUCKET = 50_000  # fingerprints of a bucket that one task joins
_FRONTIER = 2_000_000  # node pairs held at once


def simhash(text: str | None, words: int) -> int:
    """Fingerprint over the text's ``words``-word shingles as a signed 64-bit integer."""
    parts = text.encode().lower().split() if text else []
    if not parts:
        return 0
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(parts)) - 1
    joined = b" ".join(parts)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())]
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 100_000):
        some = np.array(hashes[k:k + 100_000], dtype="<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return fingerprint(text)


def _blocks(n: int) -> list[tuple[int, int]]:
    """Lowest bit and width of ``n`` blocks of nearly equal width."""
    edges = [round(i * BITS / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def join_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Unite the groups of ``left[i]`` and ``right[i]``; a group's label is its smallest position."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (up := label[label])).any():
            label = up
    return label


def trie_components(leaves: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """For each leaf the first leaf of its bucket that links reach; links are leaves ``max_bits`` or fewer bits apart.

    ``leaves`` holds unsigned fingerprints, sorted and different within each
    bucket.  The allowed distance is widened bit by bit: near copies unite
    early, and node pairs whose leaves are all united already are skipped.
    """
    n = len(leaves)
    label = np.arange(n)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    last = np.concatenate([first[1:], [n]])
    first, last = first[last - first > 1], last[last - first > 1]
    ones: dict[int, np.ndarray] = {}
    for budget in range(1, max_bits + 1):
        colour = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])]) if n else label
        found = []
        todo = [(BITS - 1, np.stack([first, last, first, last, np.zeros_like(first)]))]
        while todo:
            bit, pairs = todo.pop()
            if pairs.shape[1] > _FRONTIER:
                half = pairs.shape[1] // 2
                todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
                continue
            if not pairs.shape[1]:
                continue
            if bit not in ones:
                ones[bit] = np.concatenate([[0], np.cumsum((leaves >> np.uint64(bit)) & np.uint64(1), dtype=np.int32)])
            pairs = _children(pairs, ones[bit], budget)
            united = ((colour[pairs[0]] == colour[pairs[1] - 1]) & (colour[pairs[2]] == colour[pairs[3] - 1])
                      & (label[pairs[0]] == label[pairs[2]]))
            pairs = pairs[:, ~united]
            single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            a, b = pairs[0, single], pairs[2, single]
            near = np.bitwise_count(leaves[a] ^ leaves[b]) <= budget
            found.append((a[near], b[near]))
            todo.append((bit - 1, pairs[:, ~single]))
        if found:
            label = join_labels(label, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
    return label


def _children(pairs: np.ndarray, ones: np.ndarray, budget: int) -> np.ndarray:
    """Pairs of child nodes, one bit further down, whose differing bits are within ``budget``."""
    a, a_end, b, b_end, bits = pairs
    a_mid = a_end - (ones[a_end] - ones[a])
    b_mid = b_end - (ones[b_end] - ones[b])
    itself = a == b
    down = [(a, a_mid, b, b_mid, bits), (a_mid, a_end, b_mid, b_end, bits), (a, a_mid, b_mid, b_end, bits + 1),
            tuple(x[~itself] for x in (a_mid, a_end, b, b_mid, bits + 1))]
    pairs = np.concatenate([np.stack(x) for x in down], axis=1)
    lone = (pairs[0] == pairs[2]) & (pairs[1] - pairs[0] == 1)
    return pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget) & ~lone]


def near_fingerprints(leaves: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of ``node`` ids that connect all fingerprints ``max_bits`` or fewer bits apart.

    ``leaves`` has one row per different fingerprint: ``fingerprint``, ``node``.
    The pairs span the same components as all links would.
    """
    blocks = _blocks(max_bits + 2)
    part_of = lambda block: F.shiftrightunsigned("fingerprint", block[0]).bitwiseAND((1 << block[1]) - 1)
    keys = [F.xxhash64(F.lit(i), part_of(a), part_of(b)) for i, (a, b) in enumerate(combinations(blocks, 2))]
    rows = leaves.select("fingerprint", "node", F.explode(F.array(*keys)).alias("bucket"))
    rows = split_hot_buckets(rows, "bucket", "fingerprint", HOT_BUCKET)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, ["bucket", "part"]):
            leaf = table["fingerprint"].to_numpy().view(np.uint64)
            key = table["bucket"].to_numpy() * 31 + table["part"].to_numpy()
            order = np.lexsort((leaf, key))
            leaf, key, node = leaf[order], key[order], table["node"].to_numpy()[order]
            label = trie_components(leaf, key, max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_pydict({"a": node[linked], "b": node[label[linked]]})

    return rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(join, "a long, b long")


def simhash_components(df: DataFrame, key: str, text: str, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (signed 64-bit) and ``component_id`` for every row of ``df``.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key that links reach, the own one included.
    Texts without a word, and null texts, have fingerprint 0 and are linked like
    any other; repeated rows stay repeated.  A row with a null key takes part
    with its fingerprint but names no component.
    """
    rows = stage(df.select(F.col(key).cast("long").alias("key"), simhash_column(F.col(text), words).alias("fingerprint")), "simhash")
    leaves = stage(rows.groupBy("fingerprint").agg(F.min("key").alias("node")), "fingerprints")
    near = connected_components(near_fingerprints(leaves.where("node is not null"), max_bits))
    named = leaves.join(near, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
