"""From raw feed files alone to a trained click model and a submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import work_path
from ..sources.tables import read_table
from .ingest import accept_feed
from .models import fit_or_resume, score_impressions
from .profiling import labelled
from .saved_profile import fold_in, load_profile, with_lookups


def run_submit_from_raw_feed(spark: SparkSession, data_dir: str, held_out: str = "train/day6/", epochs: int = 12, seed: int = 1024,
                             model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Click probabilities of the test files and of the training files whose name starts with ``held_out``.

    Everything is fitted on the labelled lines of the other training files.
    ``model_dir`` keeps what later jobs load: the ``profile`` of the training lines with
    its vocabulary, and the ``model`` with its checkpoints; a stopped run goes on from
    there.  The new folder ``out_dir`` gets the ``quarantine`` of rejected lines, the
    ``scored`` lines, and the ``submission``: the predictions for the test files as
    headed CSV.
    """
    model_dir, out_dir = model_dir or work_path(spark, "feed-model"), out_dir or work_path(spark, "feed-submission")
    records = accept_feed(read_table(spark, data_dir, "feed_lines"), f"{out_dir}/quarantine")
    scored_files = F.col("file_name").startswith("test/") | F.col("file_name").startswith(held_out)
    training = labelled(records.where(~scored_files)).withColumn("row_id", F.xxhash64("file_name", "line_no"))
    if training.isEmpty():
        raise ValueError("the feed holds no labelled training lines")
    if load_profile(spark, f"{model_dir}/profile") is None:
        fold_in(training, f"{model_dir}/profile", "training")
        with_lookups(spark, f"{model_dir}/profile")
    state = fit_or_resume(training, f"{model_dir}/model", run_id="feed", epochs=epochs, seed=seed)
    (score_impressions(records.where(scored_files), state, ["file_name", "line_no", "label"])
     .select("file_name", "line_no", "label", "p").write.parquet(f"{out_dir}/scored"))
    scored = spark.read.parquet(f"{out_dir}/scored")
    (scored.where(F.col("file_name").startswith("test/")).select("file_name", "line_no", F.col("p").alias("Predicted"))
     .orderBy("file_name", "line_no").write.option("header", True).csv(f"{out_dir}/submission"))
    return scored
