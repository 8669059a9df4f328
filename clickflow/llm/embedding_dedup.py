"""Near-duplicate embeddings by Euclidean hashing and exact cosine checks.

Vectors are brought to length 1.  A table projects them onto random directions
and cuts each projection into steps; vectors that fall into the same steps share
a bucket.  Near vectors do so in at least one of several tables, with a chance
that follows from their distance, and each pair that meets is checked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import connected_components, split_hot_buckets, stage, whole_buckets
from .simhash import join_labels
from .vectors import common_size, matrix, usable

MISSED = 0.002  # chance to miss a pair whose cosine is just the threshold; far smaller above it
HOT_BUCKET = 4_096
_STEP = 8.0  # width of a step, in distances at the threshold
_SEED = 20_240_602


def same_step(distance: float, width: float) -> float:
    """Chance that two vectors at ``distance`` fall into the same step of ``width`` on a random direction."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


class StepHashes:
    """Random directions and offsets for all tables; their number follows from the rows to compare."""

    def __init__(self, size: int, rows: int, threshold: float):
        near = math.sqrt(2 - 2 * threshold)
        self.width = _STEP * near
        # Enough directions that unrelated vectors share a bucket about once in a table, then enough tables.
        self.directions = max(4, math.ceil(math.log(max(2, rows)) / -math.log(same_step(math.sqrt(2), self.width))))
        self.tables = math.ceil(math.log(MISSED) / math.log(1 - same_step(near, self.width) ** self.directions))
        rng = np.random.default_rng(_SEED)
        self.axes = rng.standard_normal((size, self.tables * self.directions))
        self.offsets = rng.uniform(0, self.width, self.tables * self.directions)
        self.mix = rng.integers(-(1 << 62), 1 << 62, self.directions) | 1

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """A 64-bit bucket for each vector and table."""
        steps = np.floor((unit @ self.axes + self.offsets) / self.width).astype(np.int64)
        mixed = (steps.reshape(len(unit), self.tables, self.directions) * self.mix).sum(axis=2)
        return (mixed ^ mixed >> 31) * np.int64(0x1E3779B97F4A7C15) + np.arange(self.tables)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(unit: np.ndarray, bucket: np.ndarray, part: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, both ways, that share a bucket and are near; ``bucket`` is sorted."""
    first = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])]))
    sizes = np.diff(np.append(first, len(bucket)))
    group = np.repeat(np.arange(len(first)), sizes)
    small = sizes[group] <= 32
    for apart in range(1, int(sizes[sizes <= 32].max(initial=1))):
        a = np.flatnonzero(small[:-apart] & (group[apart:] == group[:-apart]))
        for some in np.array_split(a, 1 + len(a) // 20_000):
            near = some[np.einsum("ij,ij->i", unit[some], unit[some + apart]) >= threshold]
            yield np.concatenate([near, near + apart]), np.concatenate([near + apart, near])
    for a, n in zip(first[sizes > 32].tolist(), sizes[sizes > 32].tolist()):
        for k in range(a, a + n, 256):
            left, right = np.nonzero(unit[k:min(k + 256, a + n)] @ unit[a:a + n].T >= threshold)
            left, right = left + k, right + a
            yield left[left != right], right[left != right]


def near_vectors(df: DataFrame, key: str, vector: str, threshold: float = 0.95) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row of ``df``.

    Two rows are linked if their cosine is at least ``threshold``.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest key
    that links reach, and ``kept`` marks the row that bears it.  Vectors that are
    null, zero, or have a null or non-finite component or an unusual length link
    with nothing; so do rows with a null key, whose component is null.

    Equal vectors are compared as one row with a count, so large groups of
    copies cost no more than one vector.
    """
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    able = rows.where(F.col("key").isNotNull() & usable(F.col("vector")))
    size = common_size(able, "vector")
    able = able.where(F.size("vector") == size)
    single = stage(able.groupBy("vector").agg(F.min("key").alias("node"), F.count_distinct("key").alias("copies")), "vectors")
    hashes = df.sparkSession.sparkContext.broadcast(StepHashes(size, single.count(), threshold))

    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(hashes.value.buckets(_unit(np.stack(vectors).astype(np.float64)))), dtype=object)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, ["bucket", "part"], 20_000):
            node, copies, bucket, part, slot = (table[c].to_numpy() for c in ("node", "copies", "bucket", "part", "slot"))
            side = table["side"].to_numpy()
            unit = _unit(matrix(table["vector"]))
            n_links, label = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
            hashed, codes = np.zeros(len(node), dtype=bool), np.zeros((len(node), hashes.value.tables), dtype=np.int64)
            for left, right in _links(unit, bucket, part, threshold):
                new = (side[left] < 0) | (side[left] != side[right])
                left, right = left[new], right[new]
                if not len(left):
                    continue
                label = join_labels(label, left, right)
                fresh = np.unique(np.concatenate([left, right]))
                fresh = fresh[~hashed[fresh]]
                if len(fresh):
                    codes[fresh], hashed[fresh] = hashes.value.buckets(unit[fresh]), True
                met = np.zeros(len(left), dtype=bool)  # in an earlier table, where the pair has been counted
                for t in range(int(slot[left].max())):
                    met |= (codes[left, t] == codes[right, t]) & (slot[left] > t)
                np.add.at(n_links, left[~met], copies[right[~met]])
            hit = np.flatnonzero((n_links > 0) | (label != np.arange(len(node))))
            yield pa.RecordBatch.from_pydict({"node": node[hit], "links": n_links[hit], "other": node[label[hit]]})

    dealt = single.select("node", "copies", "vector", F.posexplode(buckets("vector")).alias("slot", "bucket"))
    dealt = split_hot_buckets(dealt, "bucket", "node", HOT_BUCKET)
    found = stage(dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
                  .mapInArrow(compare, "node long, links long, other long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select("node", "other"))
    groups = (single.join(links, "node", "left").join(reached, "node", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    named = able.join(groups, "vector").select("key", "links", "component").dropDuplicates(["key"])
    return (rows.select("key").join(named, "key", "left")
            .select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))
