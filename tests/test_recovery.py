"""Jobs that go on after a crash, tables stored as folders, and models reloaded from checkpoints."""

import math
import os

import pytest
from pyspark.sql import functions as F

from clickflow.functions.expressions import parse_int32
from clickflow.operators import profile
from clickflow.plans import ingest, models
from clickflow.streaming import jobs


@pytest.fixture()
def table_folder(spark, sf0001, tmp_path):
    """The impression log as a folder of three files."""
    log = spark.read.parquet(f"{sf0001}/impression_log.parquet")
    log.repartition(3, "part_id").write.parquet(str(tmp_path / "data" / "impression_log.parquet"))
    return str(tmp_path / "data")


def crashed(path):
    """What a write that never finished leaves behind."""
    os.makedirs(f"{path}/_temporary/0/task")


def test_merge_goes_on_after_a_crashed_first_write(spark, sf0001, tmp_path):
    target = str(tmp_path / "dedup")
    crashed(target)
    first = ingest.run_dedupe_impressions(spark, sf0001, target).count()
    assert first == spark.read.parquet(f"{sf0001}/impression_log.parquet").select("row_id").distinct().count()
    assert ingest.run_dedupe_impressions(spark, sf0001, target).count() == first


def test_streams_read_folders_and_survive_a_crashed_batch(spark, sf0001, table_folder, tmp_path):
    crashed(str(tmp_path / "tokens" / "seen" / "batch=0"))
    streamed = jobs.run_stream_new_tokens(spark, table_folder, str(tmp_path / "tokens"))
    log = spark.read.parquet(f"{sf0001}/impression_log.parquet")
    known = {r["field"]: r["n"] for r in streamed.groupBy("field").agg(F.max("known_total").alias("n")).collect()}
    assert known["c1"] == log.agg(F.count_distinct("c1")).first()[0]
    counts = jobs.run_stream_label_counts(spark, table_folder, str(tmp_path / "counts"))
    assert counts.agg(F.sum("total")).first()[0] == log.count()


def test_click_model_beats_the_click_rate_on_every_fold(spark, sf001, tmp_path):
    from clickflow.plans.evaluation import run_cross_validate_base_rate

    base = {r.fold: r.log_loss for r in run_cross_validate_base_rate(spark, sf001).where("fold is not null").collect()}
    rows = models.run_kfold_train_validate(spark, sf001, out_dir=str(tmp_path)).collect()
    assert {r.fold for r in rows} == set(base) and all(r.log_loss < base[r.fold] for r in rows)
    assert sum(r.auc_interpolated for r in rows) > 0.55 * len(rows)


def test_baselines_beat_the_base_rate_on_most_folds(spark, sf001):
    from clickflow.plans.evaluation import run_cross_validate_base_rate

    base = {r.fold: r.log_loss for r in run_cross_validate_base_rate(spark, sf001).collect()}
    rows = models.run_hashed_logistic(spark, sf001).collect()
    assert sum(r.log_loss < base[r.fold] for r in rows) >= len(rows) - 1


def test_integers_end_with_their_last_digit(spark):
    texts = ["5", "-7", "5\r", "5\n", "", "1.5", "2147483648"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_int32(F.col("t"))).collect()] == [5, -7, None, None, None, None, None]


def test_empty_tokens_count_as_distinct(spark):
    df = spark.createDataFrame([(0, ""), (0, "a"), (0, "b"), (0, None)], "part_id int, c string")
    assert {r.approx_distinct for r in profile.approx_cardinality(df, ["c"]).collect()} == {3}
