"""Cleaning and model-ready projections of the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..operators import profile as prof
from ..spec import CATEGORICAL, LABEL, MISSING_TOKEN, NUMERIC
from .profiling import impressions

# Declared display-ad record layout: label int64 default 0, numerics float32
# default 0.0, categoricals string default "" (each one value per record).
RECORD_FIELDS = ([(LABEL, "bigint", 0)] + [(c, "float", 0.0) for c in NUMERIC] +
                 [(c, "string", "") for c in CATEGORICAL])


def run_repair_outliers(spark: SparkSession, data_dir: str, whisker: float = 1.5) -> DataFrame:
    """Median fill, negatives to zero, then values outside the quartile fences to the median."""
    df = impressions(spark, data_dir, ["row_id", *NUMERIC])
    fences = clean.quartile_stats_wide(prof.quartile_fences(df, NUMERIC, whisker), NUMERIC)
    return clean.repair_outliers(df, fences, NUMERIC).select("row_id", *[F.col(c).cast("double") for c in NUMERIC])


def run_impute_class_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing categorical values filled with the most frequent token of the row's label."""
    df = impressions(spark, data_dir, ["row_id", LABEL, *CATEGORICAL])
    return clean.impute_class_mode(df, CATEGORICAL, LABEL).select("row_id", LABEL, *CATEGORICAL)


def shard_statistics(df: DataFrame) -> DataFrame:
    return prof.shard_stats(df, NUMERIC)


def run_scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling per shard with statistics from before filling."""
    df = impressions(spark, data_dir, ["row_id", "part_id", LABEL, *NUMERIC])
    out = clean.scale_minmax(df, shard_statistics(df), NUMERIC)
    return out.select("row_id", "part_id", *NUMERIC)


def run_scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard scaling per shard with rounded mean and sample deviation."""
    df = impressions(spark, data_dir, ["row_id", "part_id", LABEL, *NUMERIC])
    out = clean.scale_standard(df, shard_statistics(df), NUMERIC)
    return out.select("row_id", "part_id", *NUMERIC)


def run_log_square_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features as squared-log bin tokens."""
    df = impressions(spark, data_dir, ["row_id", *NUMERIC])
    return clean.log_square_bins(df, NUMERIC).select("row_id", *NUMERIC)


def run_bucket_rare(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Frequent tokens kept per field, the rest pooled into one shared token."""
    df = impressions(spark, data_dir, ["row_id", *CATEGORICAL])
    kept = prof.top_categories(df, CATEGORICAL, k).select("field", "token")
    return clean.bucket_rare(df, CATEGORICAL, kept).select("row_id", *CATEGORICAL)


def run_conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected features cast to their declared record types with declared defaults."""
    df = impressions(spark, data_dir, ["row_id", LABEL, *NUMERIC, *CATEGORICAL])
    return clean.conform(df, RECORD_FIELDS).select("row_id", LABEL, *NUMERIC, *CATEGORICAL)


def run_apply_null_triage(spark: SparkSession, data_dir: str, drop: float = 70.0, flag: float = 40.0) -> DataFrame:
    """Features missing above 70% dropped, those above 40% turned into presence flags."""
    cols = [*NUMERIC, *CATEGORICAL]
    df = impressions(spark, data_dir)
    # One action per column at most: the triage table has one row per feature.
    actions = {r["column"]: r["action"] for r in prof.null_triage(df, cols, drop, flag).collect()}
    out = clean.presence_flags(df, [c for c in cols if actions.get(c) == "flag"])
    return clean.drop_columns(out, [c for c in cols if actions.get(c) == "drop"])


def filled_records(df: DataFrame, low: float = 0.1, high: float = 0.6, stats: DataFrame | None = None) -> DataFrame:
    """Numerics filled by each shard's fill plan (as float), NULL tokens as the
    missing token, NULL label as 0 (bigint).  Fails if a real token is the missing token."""
    stats = stats if stats is not None else prof.shard_stats(df, NUMERIC)
    plan = prof.fill_plan(stats, low, high)
    out = clean.impute_numeric(df, plan, NUMERIC, by=["part_id"], out_type="float")
    bad = F.lit(False)
    for c in CATEGORICAL:
        bad = bad | (F.col(c) == F.lit(MISSING_TOKEN))
    out = out.withColumn(LABEL, F.when(bad, F.raise_error(F.lit(f"a real token equals {MISSING_TOKEN}")))
                                 .otherwise(F.coalesce(F.col(LABEL).cast("bigint"), F.lit(0).cast("bigint"))))
    return clean.impute_categorical(out, CATEGORICAL)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return.

def _per_column(template: str, cols) -> str:
    return ",\n       ".join(template.format(c=c, k=c[1:]) for c in cols)


SCALE_MINMAX_SQL = f"""
SELECT row_id, part_id,
       {_per_column("CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER w = min({c}) OVER w THEN 0.0 "
                    "ELSE ({c} - min({c}) OVER w) / (max({c}) OVER w - min({c}) OVER w) END AS {c}", NUMERIC)}
FROM impression_log WINDOW w AS (PARTITION BY part_id)
"""

SCALE_STANDARD_SQL = f"""
SELECT row_id, part_id,
       {_per_column("CASE WHEN {c} IS NULL THEN NULL "
                    "WHEN coalesce(round(stddev_samp({c}) OVER w, 2), 1.0) = 0 THEN 0.0 "
                    "ELSE ({c} - coalesce(round(avg({c}) OVER w, 2), 0.0)) / coalesce(round(stddev_samp({c}) OVER w, 2), 1.0) END AS {c}",
                    NUMERIC)}
FROM impression_log WINDOW w AS (PARTITION BY part_id)
"""

LOG_SQUARE_BINS_SQL = f"""
SELECT row_id,
       {_per_column("CASE WHEN {c} IS NULL THEN 'I{k}-' WHEN CAST(trunc({c}) AS BIGINT) <= 2 "
                    "THEN 'I{k}-SP' || CAST(CAST(trunc({c}) AS BIGINT) AS VARCHAR) "
                    "ELSE 'I{k}-' || CAST(CAST(floor(pow(ln(CAST(trunc({c}) AS BIGINT)), 2)) AS BIGINT) AS VARCHAR) END AS {c}",
                    NUMERIC)}
FROM impression_log
"""

CONFORM_RECORDS_SQL = f"""
SELECT row_id, coalesce(CAST(label AS BIGINT), 0) AS label,
       {_per_column("coalesce(CAST({c} AS FLOAT), 0.0) AS {c}", NUMERIC)},
       {_per_column("coalesce({c}, '') AS {c}", CATEGORICAL)}
FROM impression_log
"""

REPAIR_OUTLIERS_SQL = f"""
WITH q AS (
  SELECT {_per_column("CAST(quantile_disc({c}, 0.25) AS DOUBLE) AS q1_{c}, CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS q2_{c}, "
                      "CAST(quantile_disc({c}, 0.75) AS DOUBLE) AS q3_{c}", NUMERIC)}
  FROM impression_log),
f AS (
  SELECT t.row_id,
         {_per_column("CASE WHEN t.{c} IS NULL THEN q2_{c} WHEN t.{c} < 0 THEN 0.0 ELSE CAST(t.{c} AS DOUBLE) END AS {c}", NUMERIC)},
         q.*
  FROM impression_log t, q)
SELECT row_id,
       {_per_column("CASE WHEN {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) OR {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) "
                    "THEN q2_{c} ELSE {c} END AS {c}", NUMERIC)}
FROM f
"""

_CAT_LIST = ", ".join(CATEGORICAL)

IMPUTE_CLASS_MODE_SQL = f"""
WITH long AS (UNPIVOT (SELECT label, {_CAT_LIST} FROM impression_log WHERE label IN (0, 1))
              ON {_CAT_LIST} INTO NAME field VALUE token),
c AS (SELECT label, field, token, count(*) AS n FROM long GROUP BY ALL),
m AS (SELECT label, field, first(token ORDER BY n DESC, token ASC) AS mode FROM c GROUP BY ALL)
SELECT t.row_id, t.label,
       {_per_column("coalesce(t.{c}, (SELECT mode FROM m WHERE m.label = t.label AND m.field = '{c}')) AS {c}", CATEGORICAL)}
FROM impression_log t
"""

BUCKET_RARE_SQL = f"""
WITH long AS (UNPIVOT (SELECT {_CAT_LIST} FROM impression_log) ON {_CAT_LIST} INTO NAME field VALUE token),
c AS (SELECT field, token, count(*) AS n FROM long GROUP BY ALL),
kept AS (SELECT field, token FROM c QUALIFY row_number() OVER (PARTITION BY field ORDER BY n DESC, token ASC) <= 20)
SELECT t.row_id,
       {_per_column("CASE WHEN t.{c} IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM kept WHERE kept.field = '{c}' "
                    "AND kept.token = t.{c}) THEN t.{c} ELSE '__other__' END AS {c}", CATEGORICAL)}
FROM impression_log t
"""
