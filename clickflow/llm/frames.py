"""Helpers shared by the operators: staged tables, whole buckets in a task, hot buckets, components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import work_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and a table
    used several times is computed once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_hot_buckets(df: DataFrame, bucket: str, member: str, most: int) -> DataFrame:
    """Add ``part`` and ``side`` so that no (bucket, part) holds much more than ``2 * most`` rows.

    Rows of a bucket above ``most`` are dealt into chunks by a hash of
    ``member``, and each pair of chunks becomes one part; any two rows of a
    bucket therefore still meet.  Where two chunks meet, ``side`` is a row's
    chunk: rows of equal side have a part of their own.  Everywhere else it is
    -1.  Other buckets have the single part 0.
    """
    hot = stage(df.groupBy(bucket).count().where(F.col("count") > most)
                .select(bucket, F.ceil(F.col("count") / most).cast("int").alias("chunks")), "hot-buckets")
    if hot.isEmpty():
        return df.withColumns({"part": F.lit(0), "side": F.lit(-1)})
    chunk = F.pmod(F.xxhash64(member), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.struct((F.least(other, chunk) * F.col("chunks") + F.greatest(other, chunk)).alias("part"),
                                               F.when(other == chunk, -1).otherwise(chunk).alias("side")))
    whole = F.array(F.struct(F.lit(0).alias("part"), F.lit(-1).alias("side")))
    return (df.join(hot, bucket, "left").withColumn("_part", F.explode(F.when(F.col("chunks").isNull(), whole).otherwise(pairs)))
            .select(*df.columns, "_part.*"))


def whole_buckets(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` into tables of about ``rows`` rows that cut no bucket."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(held)
        last = tuple(table[k][n - 1].as_py() for k in keys)
        cut = _first_of(table, keys, last)
        if cut:
            yield table.slice(0, cut)
            rest = table.slice(cut)
            held, n = rest.to_batches(), rest.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _first_of(table: pa.Table, keys: list[str], value: tuple) -> int:
    """First row of the sorted ``table`` that holds ``value``, by bisection."""
    low, high = 0, table.num_rows - 1
    while low < high:
        mid = (low + high) // 2
        if tuple(table[k][mid].as_py() for k in keys) == value:
            high = mid
        else:
            low = mid + 1
    return low


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as two id columns.

    Returns ``node`` and ``component``, the smallest node reachable, for every
    node that has an edge to another one.  Nodes point to ever smaller
    neighbours (alternating stars), so the number of steps grows with the
    logarithm of the component size.  Rows with a null end are ignored.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = stage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stage(small.select("e.u", "e.v").where("u <> v").distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
