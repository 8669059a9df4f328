"""Streaming ingestion and running profiles.

Each job reads new files of a folder as a stream, keeps its progress in a
checkpoint folder, and publishes results from ``foreachBatch``: every micro
batch writes under its own ``batch=<id>`` folder with overwrite, so replaying
a batch after a failure rewrites the same output instead of adding to it, and
a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.counts import long_format
from ..runtime import path_exists, ship_package, work_path
from ..sources import delimited
from ..sources.tables import table_path
from ..spec import CATEGORICAL, LABEL


FILES_PER_BATCH = 1_000


def table_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New files of a Parquet table as a stream; the table is a folder of files or a single file."""
    ship_package(spark)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    if status.isDirectory():
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(stream_writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch")).first()[0]
    return df.filter(F.col("batch") == last).drop("batch")


def stream_label_counts(spark: SparkSession, table: str, out_dir: str) -> DataFrame:
    """Running clicked, non-clicked and total counts per shard.

    The aggregation state lives in the checkpoint; each batch publishes the full
    table of counts, and readers take the latest published batch.
    """
    rows = table_stream(spark, table)
    counts = rows.groupBy("part_id").agg(F.count_if(F.col(LABEL) == 1).alias("clicked"),
                                         F.count_if(F.col(LABEL) == 0).alias("non_clicked"),
                                         F.count(F.lit(1)).alias("total"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish)
                        .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return latest_batch(spark, f"{out_dir}/counts").select("part_id", "clicked", "non_clicked", "total")


def stream_new_tokens(spark: SparkSession, table: str, out_dir: str, cols=CATEGORICAL) -> DataFrame:
    """Per shard and field: distinct tokens, tokens never seen in earlier shards, and
    the running vocabulary size, with shards arriving in order.

    The seen vocabulary is a table of ``(field, token, first_part)`` kept across
    batches and restarts; a batch adds only tokens absent from it.
    """
    rows = table_stream(spark, table)
    seen_path, shard_path = f"{out_dir}/seen", f"{out_dir}/shard_tokens"

    def absorb(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        tokens = (long_format(batch, cols, ["part_id"], "field", "token", "string")
                  .filter(F.col("token").isNotNull()).distinct())
        tokens.write.mode("overwrite").parquet(f"{shard_path}/batch={batch_id}")
        first = tokens.groupBy("field", "token").agg(F.min("part_id").alias("first_part"))
        if path_exists(s, seen_path):  # perhaps without a finished batch
            known = s.read.schema("field string, token string, batch long").parquet(seen_path)
            first = first.join(known.filter(F.col("batch") < batch_id).select("field", "token"), ["field", "token"], "left_anti")
        first.write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")

    run_until_caught_up(rows.writeStream.foreachBatch(absorb).option("checkpointLocation", f"{out_dir}/checkpoint"))
    shard_tokens = spark.read.parquet(shard_path).select("part_id", "field", "token").distinct()
    distinct = shard_tokens.groupBy("part_id", "field").agg(F.count(F.lit(1)).alias("distinct"))
    new = (spark.read.parquet(seen_path).groupBy(F.col("first_part").alias("part_id"), "field")
                .agg(F.count(F.lit(1)).alias("new_tokens")))
    out = distinct.join(new, ["part_id", "field"], "left").fillna(0, ["new_tokens"])
    # One row per shard and field: the running total is over a small table.
    running = Window.partitionBy("field").orderBy("part_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select("part_id", "field", F.col("distinct").cast("long").alias("distinct"),
                      F.col("new_tokens").cast("long").alias("new_tokens"),
                      F.sum("new_tokens").over(running).cast("long").alias("known_total"))


def ingest_feed(spark: SparkSession, table: str, out_dir: str) -> DataFrame:
    """Feed lines to a typed record table and a quarantine table as they arrive."""
    lines = table_stream(spark, table)

    def absorb(batch: DataFrame, batch_id: int) -> None:
        classified = delimited.classify_lines(batch).cache()
        delimited.typed_records(classified).write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        (classified.filter(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
                   .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        (classified.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("lines"))
                   .write.mode("overwrite").parquet(f"{out_dir}/report/batch={batch_id}"))
        classified.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(absorb).option("checkpointLocation", f"{out_dir}/checkpoint"))
    return spark.read.parquet(f"{out_dir}/records").drop("batch")


def run_stream_label_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-shard click counts kept up to date while impressions stream in."""
    return stream_label_counts(spark, table_path(data_dir, "impression_log"), out_dir or work_path(spark, "stream-counts"))


def run_stream_new_tokens(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vocabulary growth per shard and field as shards stream in."""
    return stream_new_tokens(spark, table_path(data_dir, "impression_log"), out_dir or work_path(spark, "stream-tokens"))


def run_ingest_feed_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming feed ingestion into typed records with quarantine; restart-safe."""
    return ingest_feed(spark, table_path(data_dir, "feed_lines"), out_dir or work_path(spark, "stream-feed"))
