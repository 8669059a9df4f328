"""The interaction model: gradients, a planted interaction, resumable training."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.functions.hashing import xxhash64_np


def planted(n, seed):
    # Made-up data: the click rate depends only on whether two tokens agree (XOR-like).
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 2, n), rng.integers(0, 2, n)
    y = (rng.random(n) < np.where(a == b, 0.45, 0.1)).astype(float)
    return np.zeros((n, 0)), np.stack([a + 1, 3 + b + 1], axis=1), y


def small_training_set(spark, n=600, models=(0,)):
    # Made-up rows: the click depends on the token of the first field.
    rng = np.random.default_rng(4)
    rows = [(m, i, float(rng.normal()), f"t{rng.integers(0, 3)}", f"u{rng.integers(0, 40)}") for m in models for i in range(n)]
    df = spark.createDataFrame(rows, "model int, row_id long, i1 double, c1 string, c2 string")
    return df.withColumns({"label": (F.pmod(F.hash("row_id"), F.lit(10)) < F.when(F.col("c1") == "t1", 7).otherwise(2)).cast("int"),
                           "weight": F.lit(1.0), "_key": F.xxhash64("row_id")})


def test_task_hashes_equal_column_hashes(spark):
    keys = [0, 1, -1, 2**63 - 1, -2**63, 123456789]
    want = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k long").select(F.xxhash64("k", F.lit(1024), F.lit(-3))).collect()]
    assert xxhash64_np(np.array(keys), 1024, -3).tolist() == want
