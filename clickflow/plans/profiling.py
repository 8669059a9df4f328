"""Profiling jobs over the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import MICROS_PER_DAY, MICROS_PER_HOUR, day0_micros, days_since_epoch
from ..operators import profile as prof
from ..sources.tables import read_table
from ..spec import CATEGORICAL, LABEL, NUMERIC

IMPRESSIONS = "impression_log"


def impressions(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, IMPRESSIONS, columns)


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.filter(F.col(label).isin(0, 1))


def run_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked, non-clicked and all impressions per shard, with each class's share."""
    return prof.label_counts(impressions(spark, data_dir, ["part_id", LABEL]))


def run_numeric_fill_plan(spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 0.6) -> DataFrame:
    """Per shard and numeric feature: which fill rule applies, its value and rows repaired."""
    df = impressions(spark, data_dir, ["part_id", LABEL, *NUMERIC])
    plan = prof.fill_plan(prof.shard_stats(df, NUMERIC), low, high)
    return plan.select("part_id", F.col("feature").alias("column"), "total", "nulls", "rule", "fill_value",
                       F.col("nulls").alias("repaired"))


def run_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value and NULL count of every feature column."""
    return prof.column_modes(impressions(spark, data_dir, [*NUMERIC, *CATEGORICAL]), NUMERIC, CATEGORICAL)


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated NULL percentage per column, largest first."""
    cols = [LABEL, *NUMERIC, *CATEGORICAL]
    return prof.null_profile(impressions(spark, data_dir, cols), cols)


def run_null_triage(spark: SparkSession, data_dir: str, drop: float = 70.0, flag: float = 40.0) -> DataFrame:
    """Feature triage by missing share: drop, presence flag, or fill."""
    cols = [*NUMERIC, *CATEGORICAL]
    return prof.null_triage(impressions(spark, data_dir, cols), cols, drop, flag)


def run_quartile_fences(spark: SparkSession, data_dir: str, whisker: float = 1.5) -> DataFrame:
    """Exact discrete quartiles and outlier fences per numeric feature."""
    return prof.quartile_fences(impressions(spark, data_dir, NUMERIC), NUMERIC, whisker)


def run_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each numeric feature."""
    return prof.histogram(impressions(spark, data_dir, NUMERIC), NUMERIC, bins)


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric features."""
    return prof.correlation_matrix(impressions(spark, data_dir, NUMERIC), NUMERIC)


def run_pair_density(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """2-D binned counts for every pair of numeric features."""
    return prof.pair_density(impressions(spark, data_dir, NUMERIC), NUMERIC, bins)


def run_top_categories(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens per categorical field with share and coverage."""
    return prof.top_categories(impressions(spark, data_dir, CATEGORICAL), CATEGORICAL, k)


def run_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row-per-column profile of the impression log."""
    num = [LABEL, *NUMERIC]
    return prof.profile_report(impressions(spark, data_dir, [*num, *CATEGORICAL]), num, CATEGORICAL)


def run_approx_numeric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles per shard and numeric feature."""
    out = prof.approx_quantiles(impressions(spark, data_dir, ["part_id", *NUMERIC]), NUMERIC, ("part_id",),
                                (0.25, 0.5, 0.75), accuracy)
    return out.select("part_id", "column", "n", F.col("q25"), F.col("q50"), F.col("q75"))


def run_approx_token_cardinality(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Sketch-based distinct token counts per field, per shard and overall."""
    return prof.approx_cardinality(impressions(spark, data_dir, ["part_id", *CATEGORICAL]), CATEGORICAL, "part_id", lg_k)


def run_merge_shard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global moments per numeric feature merged from per-shard moments."""
    moments = prof.shard_moments(impressions(spark, data_dir, ["part_id", *NUMERIC]), NUMERIC)
    return prof.merge_moments(moments)


def run_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each day's feature distributions from those of all earlier days."""
    return prof.feature_drift(impressions(spark, data_dir, ["part_id", *NUMERIC, *CATEGORICAL]), NUMERIC, CATEGORICAL)


def run_late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored in a shard other than their serving day, per shard."""
    df = impressions(spark, data_dir, ["part_id", "ts"])
    day = days_since_epoch(F.col("ts"))
    shard_start = day0_micros() + F.col("part_id").cast("long") * F.lit(MICROS_PER_DAY)
    late = day < F.col("part_id")
    lateness = (shard_start - F.unix_micros("ts")) / F.lit(float(MICROS_PER_HOUR))
    return df.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day == F.col("part_id")).alias("on_time"),
        F.count_if(late).alias("late"),
        F.count_if(day > F.col("part_id")).alias("early"),
        F.max(F.when(late, lateness)).alias("max_lateness_hours"))


def run_click_rate_by_token(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Click rate and lift of every categorical token with at least ``min_rows`` labelled rows."""
    df = labelled(impressions(spark, data_dir, [LABEL, *CATEGORICAL]))
    long = (df.select(LABEL, *CATEGORICAL).unpivot([LABEL], list(CATEGORICAL), "field", "token")
              .groupBy("field", "token").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("clicks")))
    # Every labelled row holds one token (or NULL) per field, so per-field sums give the overall rate.
    overall = long.groupBy("field").agg((F.sum("clicks") / F.sum("rows")).alias("_rate"))
    return (long.filter(F.col("token").isNotNull() & (F.col("rows") >= min_rows))
                .join(F.broadcast(overall), "field")
                .select("field", "token", "rows", "clicks", (F.col("clicks") / F.col("rows")).alias("ctr"),
                        F.try_divide(F.col("clicks") / F.col("rows"), F.col("_rate")).alias("lift")))


def run_pair_click_rates(spark: SparkSession, data_dir: str, field_a: str = "c9", field_b: str = "c17",
                         min_rows: int = 30) -> DataFrame:
    """Click rate per token pair of two fields and its gap from an additive model."""
    df = labelled(impressions(spark, data_dir, [LABEL, field_a, field_b]))
    pairs = df.groupBy(F.col(field_a).alias("token_a"), F.col(field_b).alias("token_b")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("clicks"))
    # Single-token and overall rates come from the compact pair table; NULL is a value of its own.
    rate_a = pairs.groupBy("token_a").agg((F.sum("clicks") / F.sum("rows")).alias("_ra"))
    rate_b = pairs.groupBy("token_b").agg((F.sum("clicks") / F.sum("rows")).alias("_rb"))
    # The overall rate is one number; it is read once and inlined.
    overall = pairs.agg(F.try_divide(F.sum("clicks"), F.sum("rows")).alias("r")).first()["r"]
    kept = pairs.filter(F.col("rows") >= min_rows)
    out = (kept.join(rate_a, kept.token_a.eqNullSafe(rate_a.token_a), "left").drop(rate_a.token_a)
               .join(rate_b, kept.token_b.eqNullSafe(rate_b.token_b), "left").drop(rate_b.token_b))
    ctr = F.col("clicks") / F.col("rows")
    return out.select("token_a", "token_b", "rows", "clicks", ctr.alias("ctr"),
                      (ctr - (F.col("_ra") + F.col("_rb") - F.lit(overall))).alias("additive_gap"))


def run_shard_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard files behind the impression log: shard, row counts and time range."""
    df = impressions(spark, data_dir, ["source_file", "part_id", "row_id", LABEL, "ts"])
    first_seg = F.substring_index(F.col("source_file"), "/", 1)
    path_shard = F.when(first_seg.rlike(r"^part[0-9]+$"), F.regexp_extract(first_seg, r"^part([0-9]+)$", 1).try_cast("int"))
    per_file = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_id").alias("distinct_ids"),
        F.count_if(F.col(LABEL).isin(0, 1)).alias("labelled"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("part_id") != path_shard).alias("shard_mismatch"))
    return per_file.select("source_file", path_shard.alias("path_shard"), "rows", "distinct_ids", "labelled",
                           "first_ts", "last_ts", "shard_mismatch")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# each job returns; the tests compare the jobs with these.

_NUM = ", ".join(NUMERIC)
_CAT = ", ".join(CATEGORICAL)

LABEL_COUNTS_SQL = """
SELECT part_id,
       count(*) FILTER (WHERE label = 1) AS clicked,
       count(*) FILTER (WHERE label = 0) AS non_clicked,
       count(*) AS total,
       count(*) FILTER (WHERE label = 1) / count(*) AS clicked_share,
       count(*) FILTER (WHERE label = 0) / count(*) AS non_clicked_share
FROM impression_log GROUP BY part_id
"""

NUMERIC_FILL_PLAN_SQL = f"""
WITH long AS (
  SELECT * FROM (SELECT part_id, {_NUM} FROM impression_log) UNPIVOT INCLUDE NULLS (v FOR col IN ({_NUM}))),
vc AS (SELECT part_id, col, v, count(*) AS n FROM long GROUP BY ALL),
st AS (
  SELECT part_id, col, sum(n) AS total, sum(n) FILTER (WHERE v IS NULL) AS nulls,
         first(v ORDER BY n DESC, v ASC) FILTER (WHERE v IS NOT NULL) AS mode
  FROM vc GROUP BY ALL),
mom AS (
  SELECT part_id, col, round(avg(v), 2) AS avg, quantile_disc(v, 0.5) AS median
  FROM long WHERE v IS NOT NULL GROUP BY ALL),
plan AS (
  SELECT st.part_id, st.col AS "column", st.total, coalesce(st.nulls, 0) AS nulls,
         CASE WHEN st.mode IS NULL OR st.mode <> 0 THEN 'nonzero_mode'
              WHEN coalesce(st.nulls, 0) / st.total < 0.1 THEN 'few_nulls'
              WHEN coalesce(st.nulls, 0) / st.total > 0.6 THEN 'mean'
              ELSE 'median' END AS rule,
         mom.avg, mom.median
  FROM st LEFT JOIN mom USING (part_id, col))
SELECT part_id, "column", total, nulls, rule,
       CAST(CASE rule WHEN 'mean' THEN avg WHEN 'median' THEN median ELSE 0 END AS DOUBLE) AS fill_value,
       nulls AS repaired
FROM plan
"""

COLUMN_MODES_SQL = f"""
WITH num AS (SELECT * FROM (SELECT {_NUM} FROM impression_log) UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_NUM}))),
cat AS (SELECT * FROM (SELECT {_CAT} FROM impression_log) UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_CAT}))),
nvc AS (SELECT "column", v, count(*) AS n FROM num GROUP BY ALL),
cvc AS (SELECT "column", v, count(*) AS n FROM cat GROUP BY ALL)
SELECT "column", CAST(first(v ORDER BY n DESC, v ASC) FILTER (WHERE v IS NOT NULL) AS VARCHAR) AS mode,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS mode_count,
       coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS nulls
FROM nvc GROUP BY "column"
UNION ALL
SELECT "column", first(v ORDER BY n DESC, v ASC) FILTER (WHERE v IS NOT NULL) AS mode,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS mode_count,
       coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS nulls
FROM cvc GROUP BY "column"
"""

NULL_PROFILE_SQL = f"""
WITH long AS (
  SELECT * FROM (SELECT CAST(label AS VARCHAR) AS label, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in NUMERIC)}, {_CAT}
                         FROM impression_log) UNPIVOT INCLUDE NULLS (v FOR "column" IN (label, {_NUM}, {_CAT})))
SELECT "column", count(*) FILTER (WHERE v IS NULL) AS nulls,
       ((count(*) FILTER (WHERE v IS NULL)) * 10000 // count(*)) / 100 AS null_pct
FROM long GROUP BY "column"
"""

NULL_TRIAGE_SQL = f"""
WITH long AS (
  SELECT * FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in NUMERIC)}, {_CAT}
                         FROM impression_log) UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_NUM}, {_CAT}))),
p AS (SELECT "column", ((count(*) FILTER (WHERE v IS NULL)) * 10000 // count(*)) / 100 AS null_pct
      FROM long GROUP BY "column")
SELECT "column", null_pct,
       CASE WHEN null_pct > 70 THEN 'drop' WHEN null_pct > 40 THEN 'flag' ELSE 'fill' END AS action
FROM p
"""

QUARTILE_FENCES_SQL = f"""
WITH long AS (SELECT * FROM (SELECT {_NUM} FROM impression_log) UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_NUM}))),
q AS (
  SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
         CAST(min(v) AS DOUBLE) AS min, CAST(max(v) AS DOUBLE) AS max,
         CAST(quantile_disc(v, 0.25) AS DOUBLE) AS q1, CAST(quantile_disc(v, 0.5) AS DOUBLE) AS q2,
         CAST(quantile_disc(v, 0.75) AS DOUBLE) AS q3
  FROM long GROUP BY "column")
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""

HISTOGRAM_SQL = f"""
WITH long AS (UNPIVOT (SELECT {_NUM} FROM impression_log) ON {_NUM} INTO NAME "column" VALUE v),
b AS (SELECT "column", CAST(min(v) AS DOUBLE) AS lo, CAST(max(v) AS DOUBLE) AS hi FROM long GROUP BY "column"),
binned AS (
  SELECT long."column",
         CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 10.0)) AS INTEGER) + 1, 10) END AS bin
  FROM long JOIN b USING ("column")),
c AS (SELECT "column", bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT "column", lo, hi, unnest(range(1, 11)) AS bin FROM b)
SELECT grid."column", CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * ((hi - lo) / 10.0) AS lower,
       lo + grid.bin * ((hi - lo) / 10.0) AS upper, coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c ON grid."column" = c."column" AND grid.bin = c.bin
"""


def _correlation_sql() -> str:
    parts = []
    for i, a in enumerate(NUMERIC):
        for b in NUMERIC[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr "
                f"FROM impression_log")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()

TOP_CATEGORIES_SQL = f"""
WITH long AS (UNPIVOT (SELECT {_CAT} FROM impression_log) ON {_CAT} INTO NAME field VALUE token),
c AS (SELECT field, token, count(*) AS n FROM long GROUP BY ALL),
r AS (SELECT field, token, n, row_number() OVER (PARTITION BY field ORDER BY n DESC, token ASC) AS rank,
             n / sum(n) OVER (PARTITION BY field) AS share FROM c)
SELECT field, CAST(rank AS INTEGER) AS rank, token, n, share,
       sum(share) OVER (PARTITION BY field ORDER BY rank ROWS UNBOUNDED PRECEDING) AS coverage
FROM r WHERE rank <= 20
"""

MERGE_SHARD_STATS_SQL = f"""
WITH long AS (SELECT * FROM (SELECT {_NUM} FROM impression_log) UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_NUM})))
SELECT "column", count(*) AS rows, count(*) - count(v) AS nulls, count(v) AS count,
       CAST(min(v) AS DOUBLE) AS min, CAST(max(v) AS DOUBLE) AS max, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev
FROM long GROUP BY "column"
"""

LATE_ARRIVAL_AUDIT_SQL = """
WITH d AS (
  SELECT part_id, ts, CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-05-04 00:00:00+00')) / 86400000000.0) AS INTEGER) AS day
  FROM impression_log)
SELECT part_id, count(*) AS rows, count(*) FILTER (WHERE day = part_id) AS on_time,
       count(*) FILTER (WHERE day < part_id) AS late, count(*) FILTER (WHERE day > part_id) AS early,
       max((epoch_us(TIMESTAMPTZ '2026-05-04 00:00:00+00') + part_id * 86400000000 - epoch_us(ts)) / 3600000000.0)
         FILTER (WHERE day < part_id) AS max_lateness_hours
FROM d GROUP BY part_id
"""

CLICK_RATE_BY_TOKEN_SQL = f"""
WITH l AS (SELECT * FROM impression_log WHERE label IN (0, 1)),
long AS (UNPIVOT (SELECT label, {_CAT} FROM l) ON {_CAT} INTO NAME field VALUE token),
rate AS (SELECT avg(label) AS r FROM l),
c AS (SELECT field, token, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS clicks FROM long GROUP BY ALL)
SELECT field, token, rows, clicks, clicks / rows AS ctr, (clicks / rows) / rate.r AS lift
FROM c, rate WHERE rows >= 100
"""

PAIR_CLICK_RATES_SQL = """
WITH l AS (SELECT c9 AS a, c17 AS b, label FROM impression_log WHERE label IN (0, 1)),
pa AS (SELECT a, avg(label) AS ra FROM l GROUP BY a),
pb AS (SELECT b, avg(label) AS rb FROM l GROUP BY b),
o AS (SELECT avg(label) AS ro FROM l),
p AS (SELECT a, b, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS clicks FROM l GROUP BY ALL)
SELECT p.a AS token_a, p.b AS token_b, rows, clicks, clicks / rows AS ctr,
       clicks / rows - (pa.ra + pb.rb - o.ro) AS additive_gap
FROM p JOIN pa ON p.a IS NOT DISTINCT FROM pa.a JOIN pb ON p.b IS NOT DISTINCT FROM pb.b, o
WHERE rows >= 30
"""

SHARD_FILE_INVENTORY_SQL = """
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(split_part(source_file, '/', 1), '^part[0-9]+$')
                 THEN CAST(regexp_extract(split_part(source_file, '/', 1), '^part([0-9]+)$', 1) AS INTEGER) END AS path_shard
  FROM impression_log)
SELECT source_file, path_shard, count(*) AS rows, count(DISTINCT row_id) AS distinct_ids,
       count(*) FILTER (WHERE label IN (0, 1)) AS labelled, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE part_id <> path_shard) AS shard_mismatch
FROM f GROUP BY source_file, path_shard
"""

FEATURE_DRIFT_SQL = f"""
WITH long AS (UNPIVOT (SELECT part_id, {", ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>') AS {c}" for c in [*NUMERIC, *CATEGORICAL])}
                       FROM impression_log)
              ON {", ".join([*NUMERIC, *CATEGORICAL])} INTO NAME feature VALUE v),
counts AS (SELECT part_id, feature, v, count(*) AS n FROM long GROUP BY ALL),
days AS (SELECT DISTINCT part_id AS day FROM impression_log WHERE part_id > (SELECT min(part_id) FROM impression_log)),
sides AS (SELECT day, feature, nullif(v, '<null>') AS v, coalesce(sum(n) FILTER (WHERE part_id = day), 0) AS a,
                 coalesce(sum(n) FILTER (WHERE part_id < day), 0) AS b
          FROM counts JOIN days ON part_id <= day GROUP BY ALL),
shares AS (SELECT day, feature, v, a / nullif(sum(a) OVER f, 0) AS a, b / nullif(sum(b) OVER f, 0) AS b
           FROM sides WHERE v IS NOT NULL WINDOW f AS (PARTITION BY day, feature)),
gaps AS (SELECT day, feature, a, b, sum(a - b) OVER (PARTITION BY day, feature ORDER BY TRY_CAST(v AS BIGINT)) AS gap
         FROM shares WHERE feature LIKE 'i%'),
distances AS (SELECT day, feature, max(abs(gap)) AS distance FROM gaps GROUP BY ALL
              UNION ALL SELECT day, feature, sum(abs(a - b)) / 2 FROM shares WHERE feature LIKE 'c%' GROUP BY ALL),
nulls AS (SELECT day, feature, coalesce(sum(a) FILTER (WHERE v IS NULL), 0) / sum(a) AS new_share,
                 coalesce(sum(b) FILTER (WHERE v IS NULL), 0) / sum(b) AS old_share FROM sides GROUP BY ALL)
SELECT day, feature, new_share, old_share, distance FROM nulls LEFT JOIN distances USING (day, feature)
"""
