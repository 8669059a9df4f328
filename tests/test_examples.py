"""Worked examples and edge cases on small tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from clickflow.functions.hashing import keyed_hash
from clickflow.operators import  profile, sampling
from clickflow.operators.counts import continuous_stats
from clickflow.operators.profile import feature_drift
from clickflow.sources import records


def column_table(spark, values):
    return spark.createDataFrame([(0, v) for v in values], "part_id int, x int")


@pytest.mark.parametrize("values,rule,fill", [
    ([1, 1, 1, 2, 3, 4, 5, 6, None, None], "nonzero_mode", 0.0),
    ([0, 0, 0, 4, 5, 6, 7, 8, 9, None], "median", 5.0),
    ([0, 0, 3, 9, None, None, None, None, None, None], "median", 0.0),
    ([0, 0, 8, None, None, None, None, None, None, None], "mean", 2.67),
    ([None] * 4, "nonzero_mode", 0.0),
    ([0, 0, 1, 5, 6, 7, 8, 9, 3, 4, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, None], "nonzero_mode", 0.0),
])
def test_fill_rules(spark, values, rule, fill):
    df = column_table(spark, values).withColumn("label", F.lit(0))
    plan = profile.fill_plan(profile.shard_stats(df, ["x"])).first()
    assert plan["rule"] == rule
    assert plan["fill_value"] == pytest.approx(fill)


def test_fill_rule_few_nulls(spark):
    values = [0] * 10 + [1] * 5 + [None]
    df = column_table(spark, values).withColumn("label", F.lit(1))
    plan = profile.fill_plan(profile.shard_stats(df, ["x"])).first()
    assert plan["rule"] == "few_nulls" and plan["fill_value"] == 0.0


@pytest.mark.parametrize("nulls,action,pct", [(4000, "fill", 40.0), (4001, "flag", 40.01), (7000, "flag", 70.0),
                                              (7001, "drop", 70.01), (5700, "flag", 57.0)])
def test_triage_boundaries(spark, nulls, action, pct):
    df = spark.range(10000).select(F.when(F.col("id") < nulls, None).otherwise(F.lit("t")).alias("c"))
    row = profile.null_triage(df, ["c"]).first()
    assert row["action"] == action and row["null_pct"] == pct


def test_null_profile_empty_table(spark):
    df = spark.createDataFrame([], "c string")
    row = profile.null_profile(df, ["c"]).first()
    assert row["nulls"] == 0 and row["null_pct"] is None


def test_all_null_column_statistics(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    f = profile.quartile_fences(df, ["x"]).first()
    assert f["count"] == 0 and f["q2"] is None and f["mean"] is None


def test_part_folds_round_robin(spark):
    df = spark.createDataFrame([(p,) for p in (4, 2, 0, 1, 3, 3)], "part_id int")
    got = [r["fold"] for r in sampling.part_fold_plan(df, "part_id", 2).orderBy("part_id").collect()]
    assert got == [0, 1, 0, 1, 0]


def test_more_folds_than_parts(spark):
    df = spark.createDataFrame([(p,) for p in (7, 3)], "part_id int")
    got = [r["fold"] for r in sampling.part_fold_plan(df, "part_id", 10).orderBy("part_id").collect()]
    assert got == [0, 1]


def test_batches_span_epochs(spark):
    import datetime

    t0 = datetime.datetime(2026, 5, 4)
    df = spark.createDataFrame([(i, t0 + datetime.timedelta(minutes=i)) for i in range(5)], "row_id long, ts timestamp")
    out = sampling.make_batches(df, batch_size=4, epochs=2, drop_remainder=True).collect()
    batches = {}
    for r in out:
        batches.setdefault(r["batch"], []).append((r["slot"], r["row_id"]))
    assert {b: [rid for _, rid in sorted(v)] for b, v in batches.items()} == {0: [0, 1, 2, 3], 1: [4, 0, 1, 2]}


def test_epochs_are_shuffled_alike_however_rows_are_stored(spark, tmp_path):
    rows = [(i, i % 2, None if i % 3 else "x", "x" if i % 3 else None) for i in range(300)] + [(7, 1, "hot", None)] * 150
    df = spark.createDataFrame(rows, "row_id long, label int, a string, b string")

    def order(rows, name, seed=5):
        found = sampling.shuffle_epochs(rows, 3, seed, str(tmp_path / name), rows_per_bucket=20)
        return [tuple(r) for r in found.select("position", "epoch", "row_id", "a", "b").collect()]

    first = order(df, "first")
    assert [p for p, *_ in first] == list(range(3 * 450))  # the partitions come in position order
    epochs = [[r[2:] for r in first if r[1] == e] for e in range(3)]
    assert all(r[1] == r[0] // 450 for r in first)
    assert all(sorted(map(str, e)) == sorted(str((i, a, b)) for i, _, a, b in rows) for e in epochs)
    assert epochs[0] != epochs[1] != epochs[2]
    assert order(df.orderBy(F.desc("row_id")).repartition(5), "stored-otherwise") == first
    assert order(df, "other-seed", seed=6) != first
    hot = [i for i, r in enumerate(epochs[0]) if r[1] == "hot"]
    assert 150 < sum(hot) / len(hot) < 300  # copies are placed independently, so their mean lies near the middle


def test_median_between_repeated_and_missing_values(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, None, 0.5), (1.0, nan, None), (2.0, None, None), (9.0, nan, None)], "a double, b double, c double")
    found = {r["column"]: r for r in continuous_stats(df, ["a", "b", "c"]).collect()}
    assert (found["a"]["median"], found["a"]["count"]) == (1.0, 4)
    assert (found["b"]["median"], found["b"]["nulls"], found["b"]["nans"], found["b"]["count"]) == (None, 2, 2, 0)
    assert (found["c"]["median"], found["c"]["stddev"]) == (0.5, None)


def test_drift_of_a_token_share(spark):
    rows = [(0, None, "a"), (0, 1, "b"), (1, 3, "a"), (1, None, "a"), (1, 1, "b"), (1, None, "c"), (2, None, None)]
    df = spark.createDataFrame(rows, "part_id int, i int, c string")
    found = {(r["part_id"], r["feature"]): tuple(r)[2:] for r in feature_drift(df, ["i"], ["c"]).collect()}
    assert found == {(1, "c"): (0.0, 0.0, 0.25), (1, "i"): (0.5, 0.5, 0.5), (2, "c"): (1.0, 0.0, None), (2, "i"): (1.0, 0.5, None)}


def test_keyed_hash_value(spark):
    v = spark.range(1).select(keyed_hash(42, F.lit(7)).alias("h")).first()["h"]
    assert v == 1409445407


def test_random_folds_stable_and_balanced(spark):
    df = spark.range(10000).withColumnRenamed("id", "row_id")
    a = sampling.random_folds(df, "row_id", 10, 1024)
    b = sampling.random_folds(df.repartition(7), "row_id", 10, 1024)
    assert a.exceptAll(b).count() == 0
    sizes = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert len(sizes) == 10 and all(abs(s - 1000) <= 150 for s in sizes)


def test_balance_keeps_every_positive(spark):
    df = spark.range(20000).select(F.col("id").alias("row_id"), (F.col("id") % 4 == 0).cast("int").alias("label"))
    out = sampling.balance_classes(df, "label", "row_id", 7)
    pos = out.filter("label = 1").count()
    neg = out.filter("label = 0").count()
    assert pos == 5000 and abs(neg - 5000) <= 250


def test_balance_more_positives_than_negatives(spark):
    df = spark.range(100).select(F.col("id").alias("row_id"), (F.col("id") % 4 != 0).cast("int").alias("label"))
    assert sampling.balance_classes(df, "label", "row_id").count() == 100


SCORES = [(0, 0.1), (0, 0.3), (1, 0.35), (0, 0.6), (1, 0.7), (1, 0.9)]


def test_crc32c_check_value():
    assert int(records.crc32c_many([b"123456789"])[0]) == 0xE3069283


def test_records_reject_corruption():
    payload = records.encode_example([("c1", "bytes", ["x"])])
    data = bytearray(records.frame([payload]))
    data[14] ^= 0xFF
    with pytest.raises(ValueError):
        records.unframe(bytes(data))


def test_merge_moments_equal_direct(spark):
    import random

    rng = random.Random(11)
    rows = [(rng.randint(0, 4), rng.choice([None, rng.randint(-3, 1000)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "part_id int, x int")
    merged = profile.merge_moments(profile.shard_moments(df, ["x"])).first()
    xs = [v for _, v in rows if v is not None]
    mean = sum(xs) / len(xs)
    sd = math.sqrt(sum((v - mean) ** 2 for v in xs) / (len(xs) - 1))
    assert merged["mean"] == pytest.approx(mean) and merged["stddev"] == pytest.approx(sd)
    assert merged["nulls"] == len(rows) - len(xs)
