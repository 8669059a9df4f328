"""Properties of jobs whose exact output is open (sketches, random draws, hashing, shards)."""

import math

import pytest

from clickflow.plans import  profiling
from clickflow.spec import CATEGORICAL, NUMERIC
from compare import duck


def test_cardinality_within_five_percent(spark, sf001):
    got = {(r["field"], r["part_id"]): (r["rows"], r["approx_distinct"])
           for r in profiling.run_approx_token_cardinality(spark, sf001).collect()}
    con = duck(sf001)
    for c in CATEGORICAL:
        exact = con.execute(f"SELECT part_id, count({c}), count(DISTINCT {c}) FROM impression_log GROUP BY ROLLUP (part_id)").fetchall()
        for part, rows, distinct in exact:
            g_rows, g_distinct = got[(c, part)]
            assert g_rows == rows
            assert abs(g_distinct - distinct) <= 0.05 * distinct


def test_quantile_rank_error(spark, sf001):
    con = duck(sf001)
    out = profiling.run_approx_numeric_quantiles(spark, sf001).collect()
    assert len(out) == 8 * len(NUMERIC)
    for r in out:
        values = sorted(v for (v,) in con.execute(
            f"SELECT {r['column']} FROM impression_log WHERE part_id = {r['part_id']} AND {r['column']} IS NOT NULL").fetchall())
        assert r["n"] == len(values)
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            if not values:
                assert got is None
                continue
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1
