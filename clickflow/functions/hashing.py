"""Repeatable pseudo-random numbers derived from row keys.

Each value depends only on a seed, a salt naming the operator, and the row's
key, so reruns and repartitioning give the same draws, and two operators with
different salts draw independently.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(seed, *keys, salt: str = "") -> Column:
    """First 8 hex digits of ``md5('<salt><seed>:<key>')`` as a non-negative bigint."""
    parts = [F.lit(f"{salt}{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")))
    text = F.concat(*parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed, *keys, salt: str = "") -> Column:
    """A draw in ``[0, 1)`` from :func:`keyed_hash`."""
    return keyed_hash(seed, *keys, salt=salt) / F.lit(float(16**8))


def text_bucket(text: Column, size: int) -> Column:
    """Bucket in ``[0, size)`` of a text; equal texts always share a bucket."""
    return F.pmod(F.xxhash64(text), F.lit(size)).cast("int")


_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def xxhash64_np(keys: np.ndarray, *numbers: int) -> np.ndarray:
    """``F.xxhash64(keys, lit(number), ...)`` of 64-bit keys and small integers, for rows that a task already holds."""
    turn = lambda x, by: (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    def mixed(x):
        x = (x ^ (x >> np.uint64(33))) * _P2
        x = (x ^ (x >> np.uint64(29))) * _P3
        return x ^ (x >> np.uint64(32))

    with np.errstate(over="ignore"):
        start = np.uint64(42) + _P5 + np.uint64(8)
        value = mixed(turn(start ^ (turn(keys.astype(np.int64).view(np.uint64) * _P2, 31) * _P1), 27) * _P1 + _P4)
        for number in numbers:
            value = mixed(turn((value + _P5 + np.uint64(4)) ^ (np.uint64(number & 0xFFFFFFFF) * _P1), 23) * _P2 + _P3)
    return value.view(np.int64)
