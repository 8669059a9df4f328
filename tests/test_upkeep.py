"""Saved profiles, calibration, and jobs that keep a click model in use."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.plans import calibration, raw_feed, saved_profile
from compare import assert_same_rows, duck


def test_profile_grows_shard_by_shard(spark, sf0001, tmp_path):
    folder = str(tmp_path / "profile")
    assert_same_rows(saved_profile.run_update_saved_profile(spark, sf0001, folder), duck(sf0001), saved_profile.UPDATE_SAVED_PROFILE_SQL)
    before = saved_profile.load_profile(spark, folder)
    again = saved_profile.run_update_saved_profile(spark, sf0001, folder)
    assert saved_profile.load_profile(spark, folder) == before and again.count() == 39 * len(before["shards"])


def isotonic_by_brute_force(p, y):
    """Least-squares non-decreasing fit by its minimax formula, for each different ``p``."""
    xs = np.unique(p)
    mean = lambda a, b: y[(p >= a) & (p <= b)].mean()
    return {x: max(min(mean(a, b) for b in xs[xs >= x]) for a in xs[xs <= x]) for x in xs}


def test_calibration_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    runs = {"big": rng.integers(0, 60, 600) / 60, "small": rng.integers(0, 20, 30) / 20, "one": np.array([0.5])}
    rows = [(run, float(p), int(rng.random() < p ** 2)) for run, ps in runs.items() for p in ps]
    fitting = spark.createDataFrame(rows, "run_id string, p double, label int")
    scored = calibration.calibrate(fitting.select("run_id", "p").distinct(), calibration.isotonic_blocks(fitting.repartition(7))).collect()
    for run in runs:
        own = [(p, y) for r, p, y in rows if r == run]
        want = isotonic_by_brute_force(*map(np.array, zip(*own)))
        assert {r.p: r.calibrated for r in scored if r.run_id == run} == pytest.approx(want)


def test_calibration_between_and_beyond_fitted_values(spark):
    rows = [("r", p, y) for p, y in zip([0.1, 0.3, 0.35, 0.6, 0.7, 0.9], [0, 0, 1, 0, 1, 1])]
    blocks = calibration.isotonic_blocks(spark.createDataFrame(rows, "run_id string, p double, label int"))
    asked = [0.325, 0.35, 0.65, 0.0, 1.0, None, float("nan"), 1.5, -0.1]
    scored = spark.createDataFrame([(i, "r", p) for i, p in enumerate(asked)] + [(99, "unknown", 0.5)], "i int, run_id string, p double")
    found = [r.calibrated for r in calibration.calibrate(scored, blocks).orderBy("i").collect()]
    assert found == [pytest.approx(0.25), 0.5, pytest.approx(0.75), 0.0, 1.0, None, None, None, None, None]


@pytest.fixture(scope="module")
def three_days(spark, sf0001, tmp_path_factory):
    """The first three days and the open one, and a folder that ends a day earlier."""
    root = tmp_path_factory.mktemp("days")
    log = spark.read.parquet(f"{sf0001}/impression_log.parquet")
    for name, last in (("two", 1), ("three", 2)):
        log.where((F.col("part_id") <= last) | (F.col("part_id") == 7)).write.parquet(str(root / name / "impression_log.parquet"))
    return str(root / "two"), str(root / "three")


def test_raw_feed_becomes_a_submission(spark, tmp_path):
    # Made-up feed lines: clicks follow the first token.
    line = lambda i, label: "\t".join([*label, *[str(i % 4)] * 13, "ab"[i % 2], *["t"] * 25])
    rows = [(f"train/day{i % 3}/a.tsv", i, line(i, [str(i % 2)])) for i in range(6_000)]
    rows += [("test/b.tsv", i, line(i, [])) for i in range(8)] + [("test/b.tsv", 8, line(0, []).replace("a", "never seen"))]
    rows += [("train/day0/a.tsv", 9_000, "1\tshort"), ("train/day0/a.tsv", 9_001, ""), ("notes.txt", 1, ""), ("notes.txt", 2, line(1, ["1"]))]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "feed" / "feed_lines.parquet"))
    run = lambda out: raw_feed.run_submit_from_raw_feed(spark, str(tmp_path / "feed"), "train/day2/", 4, model_dir=str(tmp_path / "kept"),
                                                        out_dir=str(tmp_path / out)).orderBy("file_name", "line_no").collect()
    found = run("first")
    assert len(found) == 2_000 + 9 and all(0 <= r.p <= 1 for r in found)
    held = {r.line_no: r for r in found if r.file_name.startswith("train/")}
    assert all(r.label == i % 2 and i % 3 == 2 for i, r in held.items())
    assert len({r.p for i, r in held.items() if i % 4 == 1}) == 1  # equal lines get equal results
    assert held[5].p > held[2].p
    bad = spark.read.parquet(str(tmp_path / "first" / "quarantine")).collect()
    assert {(r.file_name, r.line_no) for r in bad} == {("train/day0/a.tsv", 9_000), ("notes.txt", 1), ("notes.txt", 2)}
    sent = spark.read.option("header", True).csv(str(tmp_path / "first" / "submission"))
    assert sent.columns == ["file_name", "line_no", "Predicted"] and sent.count() == 9
    assert run("again") == found  # from the saved model
