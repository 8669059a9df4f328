"""Scoring-run evaluation, baselines and training-curve reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import log_loss_term
from ..functions.hashing import keyed_hash
from ..operators import metrics, sampling
from ..operators.ranking import ordered_index, range_bucket
from ..runtime import cut_lineage, work_path
from ..sources.tables import read_table
from ..spec import LABEL
from .profiling import impressions, labelled


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (run_id, row_id) predictions with a non-NULL p joined to labels 0/1.

    Copies of a prediction or an impression are identical, so both sides are
    reduced to one row per key before the shuffle join on row_id.
    """
    preds = read_table(spark, data_dir, "predictions", ["run_id", "row_id", "p"]).dropDuplicates(["run_id", "row_id"])
    labels = labelled(impressions(spark, data_dir, ["row_id", LABEL])).dropDuplicates(["row_id"])
    return preds.filter(F.col("p").isNotNull()).join(labels, "row_id")


def run_log_loss_by_run(spark: SparkSession, data_dir: str, eps: float = 1e-7) -> DataFrame:
    """Log loss of each scoring run against the clicks it predicted."""
    return metrics.log_loss(scored_rows(spark, data_dir), LABEL, "p", eps, by=["run_id"]) \
        .select("run_id", F.col("rows").cast("long").alias("rows"), F.col("positives").cast("long").alias("positives"),
                "log_loss")


def run_binned_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold-binned ROC areas of each run for 5, 10 and 200 thresholds."""
    return metrics.binned_auc(scored_rows(spark, data_dir), LABEL, "p", by=["run_id"], sizes=(5, 10, 200))


def run_trivial_baselines(spark: SparkSession, data_dir: str, eps: float = 1e-15, seed: int = 1024) -> DataFrame:
    """Log loss of always-click, never-click, base-rate and random predictors."""
    df = labelled(impressions(spark, data_dir, ["row_id", LABEL]))
    y = F.col(LABEL).cast("double")
    coin = F.pmod(keyed_hash(seed, "row_id", salt="coin"), F.lit(2)).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"),
                 F.avg(log_loss_term(y, F.lit(1.0), eps)).alias("ll_one"),
                 F.avg(log_loss_term(y, F.lit(0.0), eps)).alias("ll_zero"),
                 F.avg(log_loss_term(y, coin, eps)).alias("ll_random"))
    # The base rate only needs the two counts: loss = -(P ln p + N ln(1-p)) / n.
    p = F.least(F.greatest(F.try_divide(F.col("positives"), F.col("rows")), F.lit(eps)), F.lit(1 - eps))
    base = -(F.col("positives") * F.log(p) + (F.col("rows") - F.col("positives")) * F.log(1 - p)) / F.col("rows")
    return agg.select(F.col("rows").cast("long"), F.col("positives").cast("long"), "ll_one", "ll_zero",
                      base.alias("ll_base"), "ll_random")


def run_cross_validate_base_rate(spark: SparkSession, data_dir: str, k: int = 10, eps: float = 1e-7) -> DataFrame:
    """Base-rate predictor cross-validated over shard folds.

    Every quantity follows from per-fold (rows, positives), a fold-sized table.
    """
    df = sampling.with_part_folds(labelled(impressions(spark, data_dir, ["part_id", LABEL])), "part_id", k)
    per = df.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos"))
    rows = per.collect()
    total_n, total_pos = sum(r["n"] for r in rows), sum(r["pos"] for r in rows)
    out = []
    for r in sorted(rows, key=lambda r: r["fold"]):
        train_n, train_pos = total_n - r["n"], total_pos - r["pos"]
        if train_n == 0 or r["n"] == 0:
            continue
        p = min(max(train_pos / train_n, eps), 1 - eps)
        loss = -(r["pos"] * math.log(p) + (r["n"] - r["pos"]) * math.log(1 - p)) / r["n"]
        out.append((r["fold"], train_n, r["n"], train_pos / train_n, loss))
    if out:
        out.append((None, sum(o[1] for o in out), sum(o[2] for o in out), None, sum(o[4] for o in out) / len(out)))
    return spark.createDataFrame(out, "fold int, train_rows bigint, test_rows bigint, base_rate double, log_loss double")


def run_history_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training curves per run and fold in numeric step order."""
    return metrics.history_curves(read_table(spark, data_dir, "metric_log"))


def run_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best loss and AUC, their steps, and the divergence point per run and fold."""
    return metrics.history_report(read_table(spark, data_dir, "metric_log"))


def run_evaluate_chunks(spark: SparkSession, data_dir: str, chunk_rows: int = 128 * 100, eps: float = 1e-7) -> DataFrame:
    """Log loss and binned AUC per run over consecutive chunks of held-out rows by row_id."""
    rows = scored_rows(spark, data_dir)
    bounds = rows.groupBy("run_id").agg(F.min("row_id").alias("_lo"), F.max("row_id").alias("_hi"))
    staged = rows.join(F.broadcast(bounds), "run_id").withColumn(
        "_b", range_bucket("row_id", F.col("_lo"), F.col("_hi")))
    pos = ordered_index(staged, ["run_id"], ["_b"], ["row_id"], name="position")
    chunked = pos.withColumn("chunk", F.floor(F.col("position") / F.lit(chunk_rows)).cast("int"))
    loss = metrics.log_loss(chunked, LABEL, "p", eps, by=["run_id", "chunk"])
    auc = metrics.binned_auc(chunked, LABEL, "p", by=["run_id", "chunk"], sizes=(5,))
    return loss.join(auc, ["run_id", "chunk"]).select(
        "run_id", "chunk", F.col("rows").cast("long").alias("rows"), "log_loss", "auc_majoring",
        F.col("auc_interpolation").alias("auc_interpolated"))


def run_export_submission(spark: SparkSession, data_dir: str, run_id: str | None = None, test_part: int = 7,
                          out_dir: str | None = None) -> DataFrame:
    """A run's test-day predictions as ``Id,Predicted``, written as one headed CSV file.

    Without ``run_id`` the first run in name order is exported.
    """
    preds = read_table(spark, data_dir, "predictions", ["run_id", "row_id", "p"])
    if run_id is None:
        run_id = preds.agg(F.min("run_id")).first()[0]
    test_ids = impressions(spark, data_dir, ["row_id", "part_id"]).filter(F.col("part_id") == test_part) \
        .select("row_id").distinct()
    chosen = preds.filter(F.col("run_id") == run_id).dropDuplicates(["row_id"]).join(test_ids, "row_id", "left_semi")
    out = chosen.select(F.col("row_id").alias("Id"), F.col("p").alias("Predicted"))
    out_dir = out_dir or work_path(spark, "submission")
    # A single file needs a single writer.  The cut keeps the sort in parallel tasks before it.
    cut_lineage(out.orderBy("Id")).coalesce(1).write.option("header", True).csv(out_dir)
    return spark.read.schema("Id bigint, Predicted double").option("header", True).csv(out_dir)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return.

_SCORED_SQL = """
scored AS (
  SELECT p.run_id, p.row_id, p.p, l.label
  FROM (SELECT DISTINCT ON (run_id, row_id) run_id, row_id, p FROM predictions) p
  JOIN (SELECT DISTINCT ON (row_id) row_id, label FROM impression_log WHERE label IN (0, 1)) l USING (row_id)
  WHERE p.p IS NOT NULL)
"""

LOG_LOSS_BY_RUN_SQL = f"""
WITH {_SCORED_SQL}
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       avg(-(label * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))))
         AS log_loss
FROM scored GROUP BY run_id
"""

BINNED_AUC_BY_RUN_SQL = f"""
WITH {_SCORED_SQL},
sizes AS (SELECT unnest([5, 10, 200]) AS n),
th AS (SELECT n, j, CASE WHEN j = 0 THEN -1e-7 WHEN j = n - 1 THEN 1 + 1e-7 ELSE j / (n - 1) END AS t
       FROM (SELECT n, unnest(range(0, n)) AS j FROM sizes)),
tot AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
        FROM scored GROUP BY run_id),
pts AS (SELECT s.run_id, th.n, th.j,
               count(*) FILTER (WHERE s.label = 1 AND s.p > th.t) AS tp,
               count(*) FILTER (WHERE s.label = 0 AND s.p > th.t) AS fp
        FROM scored s, th GROUP BY ALL),
curve AS (SELECT pts.run_id, pts.n, j, tp / n_pos AS tpr, fp / n_neg AS fpr, n_pos, n_neg FROM pts JOIN tot USING (run_id)),
seg AS (SELECT run_id, n, n_pos, n_neg, fpr - lead(fpr) OVER w AS width, tpr, lead(tpr) OVER w AS tpr2
        FROM curve WINDOW w AS (PARTITION BY run_id, n ORDER BY j))
SELECT run_id, CAST(n AS INTEGER) AS thresholds,
       CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0 THEN sum(width * least(tpr, tpr2)) END AS auc_minoring,
       CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0 THEN sum(width * (tpr + tpr2) / 2) END AS auc_interpolation,
       CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0 THEN sum(width * greatest(tpr, tpr2)) END AS auc_majoring
FROM seg WHERE tpr2 IS NOT NULL GROUP BY run_id, n
"""

CROSS_VALIDATE_BASE_RATE_SQL = """
WITH l AS (SELECT part_id, label FROM impression_log WHERE label IN (0, 1)),
p AS (SELECT part_id, (row_number() OVER (ORDER BY part_id) - 1) % 10 AS fold FROM (SELECT DISTINCT part_id FROM l)),
f AS (SELECT fold, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos FROM l JOIN p USING (part_id) GROUP BY fold),
t AS (SELECT sum(n) AS tn, sum(pos) AS tp FROM f),
r AS (SELECT fold, tn - n AS train_rows, n AS test_rows, (tp - pos) / (tn - n) AS base_rate, pos, n FROM f, t
      WHERE tn - n > 0 AND n > 0),
x AS (SELECT fold, train_rows, test_rows, base_rate,
             -(pos * ln(least(greatest(base_rate, 1e-7), 1 - 1e-7))
               + (n - pos) * ln(1 - least(greatest(base_rate, 1e-7), 1 - 1e-7))) / n AS log_loss FROM r)
SELECT CAST(fold AS INTEGER) AS fold, train_rows, test_rows, base_rate, log_loss FROM x
UNION ALL
SELECT NULL, sum(train_rows), sum(test_rows), NULL, avg(log_loss) FROM x
"""

HISTORY_CURVES_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, fold, step) run_id, fold, step, loss, auc FROM metric_log)
SELECT run_id, fold, step, CAST(row_number() OVER (PARTITION BY run_id, fold ORDER BY step) AS INTEGER) AS rank, loss, auc
FROM d WHERE loss IS NOT NULL
"""

# NaN is tested through its text form, which stays reliable for NaNs read from Parquet.
HISTORY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, fold, step) run_id, fold, step, loss, auc FROM metric_log)
SELECT run_id, fold, count(DISTINCT step) AS steps_logged,
       min(loss) FILTER (WHERE loss IS NOT NULL AND lower(CAST(loss AS VARCHAR)) <> 'nan') AS min_loss,
       first(step ORDER BY loss ASC, step ASC) FILTER (WHERE loss IS NOT NULL AND lower(CAST(loss AS VARCHAR)) <> 'nan') AS min_loss_step,
       max(auc) FILTER (WHERE auc IS NOT NULL AND lower(CAST(auc AS VARCHAR)) <> 'nan') AS max_auc,
       first(step ORDER BY auc DESC, step ASC) FILTER (WHERE auc IS NOT NULL AND lower(CAST(auc AS VARCHAR)) <> 'nan') AS max_auc_step,
       min(step) FILTER (WHERE lower(CAST(loss AS VARCHAR)) = 'nan' OR lower(CAST(auc AS VARCHAR)) = 'nan') AS first_nan_step,
       max(step) AS last_step
FROM d GROUP BY run_id, fold
"""

EVALUATE_CHUNKS_SQL = f"""
WITH {_SCORED_SQL},
c AS (SELECT *, CAST((row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1) // 12800 AS INTEGER) AS chunk FROM scored),
th AS (SELECT j, CASE WHEN j = 0 THEN -1e-7 WHEN j = 4 THEN 1 + 1e-7 ELSE j / 4 END AS t FROM (SELECT unnest(range(0, 5)) AS j)),
tot AS (SELECT run_id, chunk, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg,
               avg(-(label * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))))
                 AS log_loss
        FROM c GROUP BY ALL),
pts AS (SELECT run_id, chunk, j, count(*) FILTER (WHERE label = 1 AND p > t) AS tp,
               count(*) FILTER (WHERE label = 0 AND p > t) AS fp FROM c, th GROUP BY ALL),
curve AS (SELECT pts.run_id, pts.chunk, j, tp / n_pos AS tpr, fp / n_neg AS fpr FROM pts JOIN tot USING (run_id, chunk)),
seg AS (SELECT run_id, chunk, fpr - lead(fpr) OVER w AS width, tpr, lead(tpr) OVER w AS tpr2
        FROM curve WINDOW w AS (PARTITION BY run_id, chunk ORDER BY j)),
a AS (SELECT run_id, chunk, sum(width * greatest(tpr, tpr2)) AS auc_majoring,
             sum(width * (tpr + tpr2) / 2) AS auc_interpolated FROM seg WHERE tpr2 IS NOT NULL GROUP BY ALL)
SELECT run_id, chunk, rows, log_loss,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN auc_majoring END AS auc_majoring,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN auc_interpolated END AS auc_interpolated
FROM tot JOIN a USING (run_id, chunk)
"""

EXPORT_SUBMISSION_SQL = """
WITH r AS (SELECT min(run_id) AS run_id FROM predictions)
SELECT DISTINCT ON (p.row_id) p.row_id AS Id, p.p AS Predicted
FROM predictions p JOIN r USING (run_id)
WHERE p.row_id IN (SELECT row_id FROM impression_log WHERE part_id = 7)
"""
