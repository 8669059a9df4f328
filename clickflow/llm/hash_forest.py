"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of hash bits, one for each random
hyperplane, and keeps the strings sorted.  A query goes down every tree to the
longest prefix it shares with any vector, then up again in all trees at once,
one bit at a time, until their vectors make up the wanted share of the rows.
Those candidates are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .frames import stage
from .vectors import common_size, matrix, usable

TREES = 48
DEPTH = 32  # hash bits of a string
CANDIDATES = 0.9  # of a block's rows, each counted once per tree that offers it
BLOCK, QUERIES = 8_192, 4_096  # rows and queries that one task compares
_SEED = 20_240_601


class HashForest:
    """Sorted hash strings of one block of vectors, for search by largest inner product."""

    def __init__(self, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        longest = norms.max()
        # One more component makes all vectors equally long, so the angle to a query orders by inner product.
        raised = np.hstack([vectors / longest, np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))[:, None]])
        self.vectors = vectors
        self.planes = np.random.default_rng(_SEED).standard_normal((raised.shape[1], TREES * DEPTH))
        strings = self._strings(raised)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, raised: np.ndarray) -> np.ndarray:
        """Hash strings by tree and vector."""
        found = []
        for k in range(0, len(raised), 1_024):
            bits = (raised[k:k + 1_024] @ self.planes > 0).reshape(-1, TREES, DEPTH)
            found.append(np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.uint64))
        return np.concatenate(found).T

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query the rows below the deepest common level with enough candidates."""
        strings = self._strings(np.hstack([queries, np.zeros((len(queries), 1))]))
        low, high = np.zeros(strings.shape, dtype=np.int64), np.full(strings.shape, self.sorted.shape[1])
        open_ = np.arange(len(queries))
        for level in range(DEPTH, 0, -1):
            rest = np.uint64((1 << DEPTH - level) - 1)
            below = strings[:, open_] & ~rest
            a = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, below)])
            b = np.stack([np.searchsorted(s, x, "right") for s, x in zip(self.sorted, below | rest)])
            enough = (b - a).sum(axis=0) >= CANDIDATES * self.sorted.shape[1]
            low[:, open_[enough]], high[:, open_[enough]] = a[:, enough], b[:, enough]
            open_ = open_[~enough]
            if not len(open_):
                break
        return low, high

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int):
        """For each query its number, and ids and inner products of its best ``k`` candidates but ``own``."""
        low, high = self.ranges(queries)
        for i, query in enumerate(queries):
            offered = np.zeros(len(ids), dtype=bool)
            for order, a, b in zip(self.order, low[:, i], high[:, i]):
                offered[order[a:b]] = True
            offered &= ids != own[i]
            if offered.sum() < k:  # too few below this level: up to the root
                offered = ids != own[i]
            rows = np.flatnonzero(offered)
            if len(rows) > k:
                near = self.vectors[rows] @ query
                rows = rows[near >= np.partition(near, len(near) - k)[len(near) - k] - 1e-9 * max(1.0, np.abs(near).max())]
            scores = (self.vectors[rows] * query).sum(axis=1)  # the same sum for equal vectors, whatever their place
            best = np.lexsort((ids[rows], -scores))[:k]
            yield i, ids[rows[best]], scores[best]


def nearest_neighbours(df: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` (inner product) of each query's ``k`` nearest rows found.

    A query's own row, by key, is no candidate; equal scores go to the smaller
    key.  Rows and queries take no part if their key is null, or their vector is
    null, zero, has a null or non-finite component or an unusual length.

    Rows and queries are dealt into blocks of bounded size, and each block of
    rows is one forest that meets each block of queries.
    """
    rows, asked = (x.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
                   .where(F.col("id").isNotNull() & usable(F.col("vector"))) for x in (df, queries))
    size = common_size(rows, "vector")
    rows, asked = (x.where(F.size("vector") == size) for x in (rows, asked))
    blocks, groups = max(1, math.ceil(rows.count() / BLOCK)), max(1, math.ceil(asked.count() / QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    rows = rows.withColumn("block", own(blocks)).withColumn("group", every(groups))
    asked = asked.withColumn("group", own(groups)).withColumn("block", every(blocks))

    def search(some: pa.Table, wanted: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if some.num_rows and wanted.num_rows:
            forest, asking = HashForest(matrix(some["vector"])), wanted["id"].to_numpy()
            for i, ids, scores in forest.search(matrix(wanted["vector"]), asking, some["id"].to_numpy(), k):
                found["query_id"].append(np.full(len(ids), asking[i]))
                found["id"].append(ids)
                found["score"].append(scores)
        kinds = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in found.items()})

    near = (rows.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
            .applyInArrow(search, "query_id long, id long, score double").distinct())
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
