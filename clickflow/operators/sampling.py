"""Class balancing, fold assignment, shards, batches and row weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import keyed_hash, keyed_uniform
from ..runtime import work_path
from .ranking import numbered_table


def balance_classes(df: DataFrame, label: str = "label", key: str = "row_id", seed: int = 1024) -> DataFrame:
    """Keep every positive and each negative with probability ``min(1, P / N)``.

    The draw depends only on the row key and the seed; one filter, no union.
    """
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    rate = 1.0 if not counts["n"] else min(1.0, counts["p"] / counts["n"])
    keep = (F.col(label) == 1) | ((F.col(label) == 0) & (keyed_uniform(seed, key, salt="balance") < F.lit(rate)))
    return df.filter(keep)


def random_folds(df: DataFrame, key: str = "row_id", k: int = 10, seed: int = 1024, name: str = "fold") -> DataFrame:
    """Fold in ``0..k-1`` from a keyed hash: copies of a key share a fold, reruns agree."""
    return df.withColumn(name, F.pmod(keyed_hash(seed, key, salt="fold"), F.lit(k)).cast("int"))


def part_fold_plan(df: DataFrame, part: str = "part_id", k: int = 10) -> DataFrame:
    """Shards sorted ascending go to folds round-robin: the j-th shard gets ``j mod k``.

    Built from the per-shard row counts, one small row per shard.
    """
    per = df.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    # One row per shard: ranking this table is cheap.
    w = Window.orderBy(part)
    return per.select(part, F.pmod(F.row_number().over(w) - 1, F.lit(k)).cast("int").alias("fold"),
                      F.col("rows").cast("long").alias("rows"))


def with_part_folds(df: DataFrame, part: str = "part_id", k: int = 10) -> DataFrame:
    """Attach the fold of each row's shard (broadcast of the shard-sized plan)."""
    plan = part_fold_plan(df, part, k).select(part, "fold")
    return df.join(F.broadcast(plan), part)


def fold_split(df: DataFrame, i: int, fold: str = "fold") -> DataFrame:
    """Side ``test`` for fold ``i`` and ``train`` for the others."""
    return df.withColumn("side", F.when(F.col(fold) == i, F.lit("test")).otherwise(F.lit("train")))


def shard_rows(df: DataFrame, rows_per_shard: int, ts: str = "ts", tie: str = "row_id") -> DataFrame:
    """Consecutive shards of ``rows_per_shard`` rows in ``(ts, tie)`` order, from 0."""
    pos = numbered_table(df, [ts, tie], work_path(df.sparkSession, "ordered-rows"))
    return pos.withColumn("shard", F.floor(F.col("position") / F.lit(rows_per_shard)).cast("int"))


def make_batches(df: DataFrame, batch_size: int = 128, epochs: int = 1, drop_remainder: bool = False,
                 ts: str = "ts", tie: str = "row_id") -> DataFrame:
    """Repeat then batch: row at position p of n yields ``g = e * n + p`` per epoch e,
    ``batch = g div batch_size`` and ``slot = g mod batch_size``.  With
    ``drop_remainder`` only the last incomplete batch is dropped."""
    pos = numbered_table(df, [ts, tie], work_path(df.sparkSession, "ordered-rows"), with_total="_n")
    rep = pos.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    g = F.col("epoch").cast("long") * F.col("_n") + F.col("position")
    out = rep.withColumn("_g", g).withColumn("batch", F.floor(F.col("_g") / F.lit(batch_size)).cast("long")) \
             .withColumn("slot", F.pmod(F.col("_g"), F.lit(batch_size)).cast("int"))
    if drop_remainder:
        full = F.floor(F.lit(epochs) * F.col("_n") / F.lit(batch_size))
        out = out.filter(F.col("batch") < full)
    return out.drop("_g", "_n", "position")


def shuffle_epochs(df: DataFrame, epochs: int, seed: int, path: str, rows_per_bucket: int = 100_000,
                   max_buckets: int = 10_000) -> DataFrame:
    """Every row once in each epoch, at a ``position`` drawn anew; epochs follow one another without gaps.

    A row's place follows from a hash of the seed, the epoch, its content and its
    number among equal rows, so neither the storage order nor the cluster matters.
    The hash spreads evenly: its value ranges serve as buckets that are sorted in
    parallel, and only their sizes are summed up in order.  The result comes in
    position order, partition by partition.  ``path`` takes the counted rows.
    """
    spark = df.sparkSession
    # Equal rows are counted before the shuffle; NULL flags keep (NULL, x) and (x, NULL) apart in the hash.
    content = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_content", content)
       .write.parquet(path))
    stored = spark.read.parquet(path)
    total = stored.agg(F.coalesce(F.sum("_copies"), F.lit(0))).first()[0]
    buckets = max(1, min(max_buckets, -(-total // rows_per_bucket)))

    def drawn(rows: DataFrame) -> DataFrame:
        # Rows with very many copies are cut into runs first, which are then dealt out to all tasks.
        many = F.col("_copies") > rows_per_bucket
        runs = (rows.filter(many)
                .withColumn("_first", F.explode(F.expr(f"sequence(0L, _copies - 1, {rows_per_bucket}L)")))
                .withColumn("_last", F.least(F.col("_first") + rows_per_bucket, F.col("_copies")) - 1)
                .repartition("_content", "_first"))
        few = rows.filter(~many).withColumn("_first", F.lit(0).cast("long")).withColumn("_last", F.col("_copies") - 1)
        each = (few.unionByName(runs).withColumn("_copy", F.explode(F.sequence("_first", "_last")))
                .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))))
        key = F.xxhash64(F.lit(seed).cast("long"), "epoch", "_content", "_copy")
        share = key.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
        return (each.withColumn("_key", key)
                .withColumn("_bucket", F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("int"))
                .drop("_copies", "_first", "_last"))

    in_order = Window.orderBy("epoch", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = drawn(stored.select("_content", "_copies")).groupBy("epoch", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("epoch", "_bucket", F.coalesce(F.sum("_size").over(in_order), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("epoch", "_bucket").orderBy("_key", "_content", "_copy")
    placed = drawn(stored).repartitionByRange("epoch", "_bucket").withColumn("_place", F.row_number().over(within) - 1)
    return (placed.join(F.broadcast(offsets), ["epoch", "_bucket"])
            .withColumn("position", F.col("_offset") + F.col("_place"))
            .drop("_bucket", "_key", "_content", "_copy", "_offset", "_place"))


def class_weights(df: DataFrame, label: str = "label", weights: dict | None = None, name: str = "weight") -> DataFrame:
    """Per-row loss weight looked up by label; other or NULL labels get NULL."""
    weights = weights or {0: 0.25, 1: 0.75}
    expr = None
    for value, w in weights.items():
        cond = F.col(label) == F.lit(value)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return df.withColumn(name, expr.cast("double"))
