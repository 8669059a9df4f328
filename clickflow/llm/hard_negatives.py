"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

Anchors are clustered by direction.  The angle between a row and a cluster's
centre, less the widest angle of a member, bounds the inner product of that row
with every member.  The rows are sorted by this bound once for a cluster, and
each member walks the shared list until the bound certifies that nothing better
can follow.  Lists are dealt over many tasks, and rows that no member of a
cluster can want are not sent to it.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .frames import stage
from .vectors import common_size, matrix

MEMBERS = 256  # anchors a cluster should have
CENTRES = 1_024  # most centres, which bounds what is broadcast
MOST_MEMBERS = 4_096  # anchors that walk a list together; larger clusters are split
LISTED = 50_000  # rows of a list in one task
SAMPLE = 20_000  # anchors that the centres are fitted on
_SLAB = 1_024  # rows of a list that are scored at a time


def _finite(vector: Column) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def _directions(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _angles(directions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centres.T, -1, 1))


def fit_centres(vectors: np.ndarray, number: int, rounds: int = 5) -> np.ndarray:
    """Unit centres of ``number`` groups of directions (spherical k-means from the first rows)."""
    directions = _directions(vectors)
    centres = directions[:number]
    for _ in range(rounds):
        nearest = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        moved = np.linalg.norm(sums, axis=1) > 0
        centres = np.where(moved[:, None], _directions(sums), centres)
    return centres


def _with_cluster(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cluster``, ``angle`` to its centre and ``share``, which splits clusters of many members."""
    shared = anchors.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("cluster int, angle double")
    def nearest(vectors: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in vectors:
            angles = _angles(_directions(np.stack(batch.to_numpy())), shared.value)
            found = angles.argmin(axis=1)
            yield pd.DataFrame({"cluster": found.astype("int32"), "angle": angles[np.arange(len(found)), found]})

    found = stage(anchors.withColumn("_near", nearest("vector")).select(*anchors.columns, "_near.*"), "anchors")
    sizes = found.groupBy("cluster").agg(F.ceil(F.count("*") / MOST_MEMBERS).cast("int").alias("shares"))  # a row per centre
    return found.join(F.broadcast(sizes), "cluster").withColumn("share", F.pmod(F.xxhash64("row"), "shares").cast("int"))


def _lists(rows: DataFrame, members: DataFrame, centres: np.ndarray) -> DataFrame:
    """For each cluster the rows whose bound reaches what some member still wants, with that ``bound``."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    wanted = F.when(norm > 0, F.array_min("low") / 100 / norm).otherwise(float("-inf"))
    clusters = members.groupBy("cluster").agg(F.max("angle").alias("angle"), F.min(wanted).alias("wanted"), F.first("shares").alias("shares")).collect()
    shared = rows.sparkSession.sparkContext.broadcast((centres, [tuple(c) for c in clusters]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, clusters = shared.value
        for batch in batches:
            vectors = matrix(batch["vector"])
            norms, directions = np.linalg.norm(vectors, axis=1), _directions(vectors)
            for cluster, widest, wanted, shares in clusters:
                apart = _angles(directions, centres[cluster:cluster + 1])[:, 0] - widest
                bound = norms * (np.cos(np.maximum(apart, 0)) + 1e-6)  # more than rounding can take away
                near = np.flatnonzero(bound >= wanted)
                sent = batch.take(pa.array(near))
                yield pa.RecordBatch.from_arrays(
                    [*sent.columns, pa.array(np.full(len(near), cluster, "int32")), pa.array(np.full(len(near), shares, "int32")),
                     pa.array(bound[near])], names=[*sent.schema.names, "cluster", "shares", "bound"])

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.mapInArrow(run, f"{kind}, cluster int, shares int, bound double")
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))))


def _walk(most: int, same_label: bool):
    """Walk of all members through one part of their list; see ``_best``."""

    def run(members: pa.Table, listed: pa.Table) -> pa.Table:
        own, high, low = (matrix(members[c]) for c in ("vector", "high", "low"))
        labels, numbers, norms = members["label"].to_numpy(), members["row"].to_numpy(), np.linalg.norm(own, axis=1)
        listed = listed.sort_by([("id", "ascending"), ("row", "ascending")])  # ties go to the earlier one
        vectors, their_labels, their_numbers = matrix(listed["vector"]), listed["label"].to_numpy(), listed["row"].to_numpy()
        bound = listed["bound"].to_numpy()
        order = np.argsort(-bound, kind="stable")
        n, goals = high.shape
        score = np.full((n, goals, most), -np.inf)
        place = np.full((n, goals, most), len(order))
        for first in range(0, len(order) if n else 0, _SLAB):
            needed = np.where(high > -np.inf, np.maximum(low / 100, score[:, :, -1]), np.inf).min(axis=1)
            live = np.flatnonzero(norms * bound[order[first]] >= needed)
            if not len(live):
                break
            slab = np.sort(order[first:first + _SLAB])
            found = own[live] @ vectors[slab].T
            found[((labels[live, None] == their_labels[slab]) != same_label) | (numbers[live, None] == their_numbers[slab])] = -np.inf
            ranked = np.argsort(-found, axis=1, kind="stable")
            found = np.take_along_axis(found, ranked, axis=1)
            for goal in range(goals):
                at = (found > high[live, goal, None]).sum(axis=1)[:, None] + np.arange(most)
                inside = np.minimum(at, len(slab) - 1)
                new = np.take_along_axis(found, inside, axis=1)
                new = np.where((at < len(slab)) & (100 * new >= low[live, goal, None]), new, -np.inf)
                both = np.hstack([score[live, goal], new])
                places = np.hstack([place[live, goal], slab[np.take_along_axis(ranked, inside, axis=1)]])
                best = np.lexsort((places, -both), axis=1)[:, :most]
                score[live, goal], place[live, goal] = np.take_along_axis(both, best, axis=1), np.take_along_axis(places, best, axis=1)
        member, goal, rank = np.nonzero(score > -np.inf)
        found = listed.take(pa.array(place[member, goal, rank]))
        return pa.table({"anchor": members["id"].take(pa.array(member)), "anchor_row": numbers[member], "goal": goal.astype("int32"),
                         "id": found["id"], "row": found["row"], "score": score[member, goal, rank]})

    return run


def _best(rows: DataFrame, members: DataFrame, centres: np.ndarray, parts: int, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best rows, with ``rank``, for each member and each of its goals.

    ``high`` and ``low`` hold a member's goals: scores of at most ``high`` that,
    times 100, reach ``low``.
    """
    kind = dict(rows.dtypes)["id"]
    keys = ["cluster", "share", "part"]
    lists = _lists(rows, members, centres).withColumn("part", (F.col("row") % parts).cast("int"))
    members = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = members.groupBy(keys).cogroup(lists.groupBy(keys)).applyInArrow(
        _walk(most, same_label), f"anchor {kind}, anchor_row long, goal int, id {kind}, row long, score double")
    order = W.partitionBy("anchor_row", "goal").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(df: DataFrame, key: str, vector: str, label: str, anchors: Column, positives: int = 5, negatives: int = 5,
                        least: int = 80) -> DataFrame:
    """Hard negatives of every row that the condition ``anchors`` selects.

    A score is the inner product with the anchor, in double precision; ties go to
    the smaller key.  The positives of an anchor are its ``positives`` best other
    rows of the same label.  For each of them the result holds the ``negatives``
    best rows of another label that score at least ``least`` percent of the
    positive's score and no more than it: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null key, label or vector, with a null or non-finite component,
    or with another number of components than most rows take no part.  Rows that
    repeat a key count as rows of their own.  Without anchors the result is empty.
    """
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"),
                     F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & _finite(F.col("vector")))
    rows = stage(rows.withColumn("number", F.monotonically_increasing_id()), "vectors")
    rows = rows.where(F.size("vector") == common_size(rows, "vector"))
    total, n = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(1, math.ceil(total / LISTED))
    rows = rows.select("id", "label", "vector", F.col("number").alias("row"), "anchor")
    members = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    sample = members.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toArrow()["vector"]
    centres = fit_centres(matrix(sample), min(CENTRES, math.ceil(n / MEMBERS))) if n else np.zeros((1, 0))
    members = _with_cluster(members, centres)

    open_goal = members.withColumns({"high": F.array(F.lit(float("inf"))), "low": F.array(F.lit(float("-inf")))})
    if parts > 1:  # scores found in one part of the rows bound what the others must reach
        some = _best(rows.where(F.col("row") % parts == 0), open_goal, centres, 1, positives, same_label=True)
        reached = some.where(F.col("rank") == positives).select(F.col("anchor_row").alias("row"), F.array(F.col("score") * 100).alias("_low"))
        open_goal = open_goal.join(reached, "row", "left").withColumn("low", F.coalesce("_low", "low")).drop("_low")
    nearest = stage(_best(rows, open_goal, centres, parts, positives, same_label=True), "positives")

    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"])  # at most ``positives``
    goals = nearest.groupBy(F.col("anchor_row").alias("row")).agg(scores.alias("high"))
    padding = F.array_repeat(F.lit(float("-inf")), F.lit(positives) - F.size("high"))
    goals = goals.withColumns({"high": F.concat("high", padding), "low": F.concat(F.transform("high", lambda x: x * least), F.transform(padding, lambda x: -x))})
    found = _best(rows, members.join(goals, "row"), centres, parts, negatives, same_label=False)
    positive = nearest.select("anchor_row", (F.col("rank") - 1).alias("goal"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_row", "goal"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
