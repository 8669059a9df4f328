"""A profile of the impression log that is saved once, kept current shard by shard, and used by later jobs.

The state is what can be merged: how often each value of each column occurs.
Statistics, fill values and the numbered vocabulary follow from these counts
exactly, so neither a new shard nor a later job reads earlier shards again.

A profile is a folder of Parquet tables and numbered manifests.  A manifest
names the tables that belong together and appears only when they are complete; a
job that stops part-way leaves the manifest before it in force.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encode
from ..operators import profile as prof
from ..operators.counts import summarize_counts, token_counts, value_counts
from ..runtime import open_store, qualified_path, work_path, write_bytes
from ..sources.tables import read_table
from ..spec import CATEGORICAL, LABEL, MISSING_TOKEN, NUMERIC
from .ingest import accept_feed
from .profiling import impressions

FORMAT = 1


def load_profile(spark: SparkSession, folder: str) -> dict | None:
    """The newest manifest in ``folder``: totals, shards and table paths; ``None`` without one."""
    import pyarrow.fs as pafs

    store, root = open_store(qualified_path(spark, folder))
    found = sorted(i.path for i in store.get_file_info(pafs.FileSelector(root, allow_not_found=True))
                   if i.base_name.startswith("manifest-") and i.base_name.endswith(".json"))
    if not found:
        return None
    with store.open_input_stream(found[-1]) as file:
        profile = json.loads(file.read())
    if profile["format"] != FORMAT:
        raise ValueError(f"profile format {profile['format']}, expected {FORMAT}")
    return profile


def save_profile(spark: SparkSession, folder: str, profile: dict) -> dict:
    """Make ``profile`` the newest manifest of ``folder``."""
    profile = profile | {"format": FORMAT, "number": profile.get("number", 0) + 1}
    path = f"{qualified_path(spark, folder)}/manifest-{profile['number']:06d}.json"
    write_bytes(f"{path}.tmp", json.dumps(profile).encode())
    store, target = open_store(path)
    store.move(f"{target}.tmp", target)
    return profile


def _write(df: DataFrame, folder: str, name: str) -> str:
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def fold_in(df: DataFrame, folder: str, shard) -> dict:
    """Add the rows of one shard to the profile in ``folder``; a shard that is part of it changes nothing.

    Also saves the statistics of all rows so far, tagged with ``shard``.
    """
    spark = df.sparkSession
    profile = load_profile(spark, folder) or {"total": 0, "clicked": 0, "shards": [], "statistics": []}
    if shard in profile["shards"]:
        return profile
    numbers = value_counts(df, NUMERIC, name="feature")
    tokens = token_counts(df, CATEGORICAL)
    if profile["shards"]:
        numbers = numbers.unionByName(spark.read.parquet(profile["numbers"])).groupBy("feature", "value").agg(F.sum("n").alias("n"))
        tokens = tokens.unionByName(spark.read.parquet(profile["tokens"])).groupBy("field", "token").agg(F.sum("n").alias("n"))
    size = df.agg(F.count("*").alias("total"), F.count_if(F.col(LABEL) == 1).alias("clicked")).first()
    profile = {k: v for k, v in profile.items() if k not in ("vocabulary", "fills")} | {
        "numbers": _write(numbers, folder, "numbers"), "tokens": _write(tokens, folder, "tokens"), "shards": [*profile["shards"], shard],
        "total": profile["total"] + size["total"], "clicked": profile["clicked"] + size["clicked"]}
    saved = _write(statistics(spark, profile).withColumn("shard", F.lit(shard)), folder, "statistics")
    return save_profile(spark, folder, profile | {"statistics": [*profile["statistics"], saved]})


def statistics(spark: SparkSession, profile: dict) -> DataFrame:
    """One row per feature: ``total``, ``clicked``, ``nulls``, ``distinct`` and, for numbers, range, rounded moments, median and mode."""
    size = [F.lit(profile[c]).cast("long").alias(c) for c in ("total", "clicked")]
    found = summarize_counts(spark.read.parquet(profile["numbers"]), ["feature"], quantiles=(0.5,))
    numbers = found.select("feature", *size, F.col("nulls").cast("long").alias("nulls"), F.col("distinct").cast("long").alias("distinct"), "min", "max",
                           F.round("mean", 2).alias("avg"), F.col("q50").alias("median"), "mode", F.round("stddev", 2).alias("stddev"))
    tokens = spark.read.parquet(profile["tokens"]).groupBy(F.col("field").alias("feature")).agg(
        F.sum(F.when(F.col("token").isNull(), F.col("n")).otherwise(0)).alias("nulls"), F.count("token").alias("distinct"))
    none = [F.lit(None).cast("double").alias(c) for c in ("min", "max", "avg", "median", "mode", "stddev")]
    return numbers.unionByName(tokens.select("feature", *size, "nulls", "distinct", *none))


def with_lookups(spark: SparkSession, folder: str) -> dict:
    """The saved profile with its fill values and numbered vocabulary, which are made when first asked for."""
    profile = load_profile(spark, folder)
    if "vocabulary" in profile:
        return profile
    plan = prof.fill_plan(statistics(spark, profile).where(F.col("feature").isin(*NUMERIC))).select("feature", "fill_value")
    counts = spark.read.parquet(profile["tokens"])
    missing = counts.groupBy("field").agg(F.sum(F.when(F.col("token").isNull(), F.col("n")).otherwise(0)).alias("n")).withColumn("token", F.lit(MISSING_TOKEN))
    vocabulary = encode.merge_vocab(encode.guard_missing_token(counts.where("token is not null")).unionByName(missing))
    return save_profile(spark, folder, profile | {"vocabulary": _write(vocabulary, folder, "vocabulary"),
                                                  "fills": {r["feature"]: r["fill_value"] for r in plan.collect()}})  # a number per column


def encode_rows(df: DataFrame, profile: dict, keys: list[str]) -> DataFrame:
    """Rows of the log's columns as model inputs: numbers filled, tokens as vocabulary indices (0: unknown), a missing label as 0.

    ``keys`` name a row; of rows that are equal in them one stays.  A row's result
    depends on that row and the profile alone.
    """
    df = df.dropDuplicates(keys)
    vocabulary = df.sparkSession.read.parquet(profile["vocabulary"])
    found = encode.token_indices(df, vocabulary, CATEGORICAL, keys)
    index = found.groupBy(keys).agg(*[F.max(F.when(F.col("field") == c, F.col("idx"))).alias(c) for c in CATEGORICAL])
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(profile["fills"][c])).cast("float").alias(c) for c in NUMERIC]
    return (df.select(*keys, F.coalesce(F.col(LABEL).cast("long"), F.lit(0)).alias(LABEL), *numbers)
            .join(index, keys).select(*keys, LABEL, *NUMERIC, *CATEGORICAL))


def run_prepare_feed_with_saved_profile(spark: SparkSession, data_dir: str, profile_dir: str | None = None,
                                        out_dir: str | None = None) -> DataFrame:
    """New feed lines as model inputs, by the profile of the impression log in ``profile_dir``.

    The log is profiled only if that folder holds no profile yet.  Rejected lines
    go to ``quarantine``, prepared rows to ``prepared`` below ``out_dir``.
    """
    profile_dir, out_dir = profile_dir or work_path(spark, "profile"), out_dir or work_path(spark, "feed-inputs")
    if load_profile(spark, profile_dir) is None:
        fold_in(impressions(spark, data_dir), profile_dir, "all")
    records = accept_feed(read_table(spark, data_dir, "feed_lines"), f"{out_dir}/quarantine")
    encode_rows(records, with_lookups(spark, profile_dir), ["file_name", "line_no"]).write.parquet(f"{out_dir}/prepared")
    return spark.read.parquet(f"{out_dir}/prepared")


def run_update_saved_profile(spark: SparkSession, data_dir: str, profile_dir: str | None = None) -> DataFrame:
    """Fold each shard into the saved profile in turn; the statistics of all rows up to and including each shard."""
    profile_dir = profile_dir or work_path(spark, "profile")
    log = impressions(spark, data_dir)
    shards = sorted(r["part_id"] for r in log.select("part_id").distinct().collect())
    for shard in shards:
        fold_in(log.where(F.col("part_id") == shard), profile_dir, shard)
    if not shards:
        return spark.createDataFrame([], "part_id int, feature string, total bigint, clicked bigint, nulls bigint, distinct bigint, min double, "
                                         "max double, avg double, median double, mode double, stddev double")
    saved = spark.read.parquet(*load_profile(spark, profile_dir)["statistics"])
    return saved.select(F.col("shard").cast("int").alias("part_id"), *[c for c in saved.columns if c != "shard"])


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return.

_LONG = "UNPIVOT INCLUDE NULLS (v FOR feature IN ({}))"

UPDATE_SAVED_PROFILE_SQL = f"""
WITH parts AS (SELECT DISTINCT part_id FROM impression_log),
sizes AS (SELECT p.part_id, count(*) AS total, count(*) FILTER (WHERE l.label = 1) AS clicked
          FROM parts p JOIN impression_log l ON l.part_id <= p.part_id GROUP BY p.part_id),
num AS (SELECT part_id, feature, CAST(v AS DOUBLE) AS v FROM (SELECT part_id, {", ".join(NUMERIC)} FROM impression_log) {_LONG.format(", ".join(NUMERIC))}),
cat AS (SELECT part_id, feature, v FROM (SELECT part_id, {", ".join(CATEGORICAL)} FROM impression_log) {_LONG.format(", ".join(CATEGORICAL))}),
modes AS (SELECT part_id, feature, v AS mode FROM (
            SELECT p.part_id, feature, v, row_number() OVER (PARTITION BY p.part_id, feature ORDER BY count(*) DESC, v) AS r
            FROM parts p JOIN num ON num.part_id <= p.part_id WHERE v IS NOT NULL GROUP BY p.part_id, feature, v) WHERE r = 1),
stats AS (SELECT p.part_id, feature, count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS distinct_, min(v) AS min, max(v) AS max,
                 round(avg(v), 2) AS avg, quantile_disc(v, 0.5) AS median, round(stddev_samp(v), 2) AS stddev
          FROM parts p JOIN num ON num.part_id <= p.part_id GROUP BY p.part_id, feature),
texts AS (SELECT p.part_id, feature, count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS distinct_
          FROM parts p JOIN cat ON cat.part_id <= p.part_id GROUP BY p.part_id, feature)
SELECT part_id, feature, total, clicked, nulls, distinct_ AS "distinct", min, max, avg, median, mode, stddev
FROM stats LEFT JOIN modes USING (part_id, feature) JOIN sizes USING (part_id)
UNION ALL
SELECT part_id, feature, total, clicked, nulls, distinct_, NULL, NULL, NULL, NULL, NULL, NULL FROM texts JOIN sizes USING (part_id)
"""
