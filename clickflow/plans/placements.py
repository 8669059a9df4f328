"""Jobs over the placement dataset (partner-channel impressions with rate features)."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import utc_date
from ..operators import profile as prof
from ..operators.counts import continuous_stats
from ..operators.lookup import lookup
from ..runtime import cut_lineage
from ..sources.tables import read_table
from ..spec import PLACEMENT_LABEL, PLACEMENT_NUMERIC, PLACEMENT_PREFIXES

PLACEMENTS = "placement_impressions"


def placements(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, PLACEMENTS, columns)


def distinct_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per key; repeated deliveries of a key are identical copies."""
    return df.dropDuplicates([key])


def run_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL-or-NaN count of every placement column, the check run after filling."""
    return prof.missing_audit(placements(spark, data_dir))


def run_placement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, missing and NaN values, range, mean, median and deviation per rate feature."""
    df = placements(spark, data_dir, [PLACEMENT_LABEL, *PLACEMENT_NUMERIC])
    st = continuous_stats(df, PLACEMENT_NUMERIC)
    clicks = df.agg(F.count_if(F.col(PLACEMENT_LABEL) == 1).alias("clicked_rows")).first()["clicked_rows"]
    return st.select("column", F.col("rows").alias("total_rows"), F.lit(clicks).cast("long").alias("clicked_rows"),
                     F.col("nulls").cast("long").alias("nulls"), F.col("nans").cast("long").alias("nans"),
                     F.col("count").cast("long").alias("count"), "min", "max", "mean",
                     "median", "stddev")


def run_placement_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency of each rate feature group with its click and impression counts."""
    cols = [f"{p}_{s}" for p in PLACEMENT_PREFIXES for s in ("imp", "clk", "ctr")]
    df = placements(spark, data_dir, cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for p in PLACEMENT_PREFIXES:
        imp, clk, ctr = F.col(f"{p}_imp"), F.col(f"{p}_clk"), F.col(f"{p}_ctr")
        ctr_ok = ctr.isNotNull() & ~F.isnan(ctr)
        aggs += [F.count_if(imp.isNull() | (imp == 0)).alias(f"{p}__zero_imp"),
                 F.count_if(~ctr_ok).alias(f"{p}__ctr_missing"),
                 F.count_if(clk > imp).alias(f"{p}__clk_over_imp"),
                 F.count_if((imp > 0) & ctr_ok & (F.abs(ctr - clk / imp) > 1e-9)).alias(f"{p}__ctr_mismatch")]
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(p).alias("prefix"), F.col("_rows").alias("rows"),
                     *[F.col(f"{p}__{m}").alias(m) for m in ("zero_imp", "ctr_missing", "clk_over_imp", "ctr_mismatch")])
            for p in PLACEMENT_PREFIXES]
    return agg.select(F.inline(F.array(*rows)))


@F.pandas_udf(T.StringType())
def nfc_trimmed(names: pd.Series) -> pd.Series:
    """Unicode NFC form with surrounding white space removed; empty becomes NULL."""
    def one(s):
        if s is None:
            return None
        t = unicodedata.normalize("NFC", s).strip()
        return t or None
    return names.map(one)


def run_placement_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate per business category, counting differently encoded spellings together.

    Rows are first reduced per raw spelling in Spark; the Unicode normalisation
    then runs on that small table only, and a second aggregation merges spellings.
    """
    df = distinct_rows(placements(spark, data_dir, ["row_id", "biz_ctgr_nm", PLACEMENT_LABEL]))
    raw = df.groupBy("biz_ctgr_nm").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col(PLACEMENT_LABEL) == 1).alias("clicks"))
    merged = (raw.withColumn("category", nfc_trimmed(F.col("biz_ctgr_nm")))
                 .groupBy("category").agg(F.sum("rows").alias("rows"), F.sum("clicks").alias("clicks")))
    return merged.select("category", F.substring_index(F.col("category"), ">", 1).alias("top"),
                         F.col("rows").cast("long").alias("rows"), F.col("clicks").cast("long").alias("clicks"),
                         (F.col("clicks") / F.col("rows")).alias("ctr"))


def run_channel_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate and impressions per channel and UTC day, with the channel's share of the day."""
    df = distinct_rows(placements(spark, data_dir, ["row_id", "channel_id", "served_at", PLACEMENT_LABEL]))
    per = (df.groupBy("channel_id", utc_date(F.col("served_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(PLACEMENT_LABEL) == 1).alias("clicks")))
    day_total = F.sum("rows").over(Window.partitionBy("day"))
    return per.select("channel_id", "day", "rows", "clicks", (F.col("clicks") / F.col("rows")).alias("ctr"),
                      (F.col("rows") / day_total).alias("share"))


def run_placement_history_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and rates of each placement's channel, business code and both, from earlier days only.

    Placements are reduced to one cell for each channel, code and day before
    anything is summed over time, so a busy channel costs no more than others.
    """
    columns = ["row_id", "served_at", PLACEMENT_LABEL, "channel_id", "biz_cd", "position_ctr"]
    # NULL is a value of its own, so keys are texts that are never NULL; A-Z alone lose their case.
    code = F.translate("biz_cd", string.ascii_uppercase, string.ascii_lowercase)
    own_text = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    rows = distinct_rows(placements(spark, data_dir, columns)).select(
        "row_id", PLACEMENT_LABEL, "position_ctr", utc_date(F.col("served_at")).alias("_day"),
        own_text(F.col("channel_id").cast("string")).alias("_chnl"), own_text(code).alias("_biz"))
    clicked, rate = F.col(PLACEMENT_LABEL) == 1, F.col("position_ctr")
    expected = rate.between(0, 1)
    cells = cut_lineage(rows.groupBy("_chnl", "_biz", "_day").agg(
        F.count(F.lit(1)).alias("imp"), F.count_if(clicked).alias("clk"),
        F.count_if(clicked & expected).alias("rated_clk"), F.sum(F.when(expected, rate)).alias("expected_clk")))
    history = cells.select("_chnl", "_biz", "_day", F.col("imp").alias("_rows"))
    sums = ("imp", "clk", "rated_clk", "expected_clk")
    groups = {"chnl": ["_chnl"], "biz": ["_biz"], "chnlxbiz": ["_chnl", "_biz"]}
    for group, keys in groups.items():
        earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        days = cells.groupBy(*keys, "_day").agg(*[F.sum(c).alias(c) for c in sums])
        past = days.select(*keys, "_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
        history = history.join(past, [*keys, "_day"]).select(
            *history.columns, F.col("_imp").alias(f"{group}_imp"), F.col("_clk").alias(f"{group}_clk"),
            F.try_divide("_clk", "_imp").alias(f"{group}_ctr"), F.try_divide("_rated_clk", "_expected_clk").alias(f"{group}_coec"))
    out = lookup(rows, history, ["_chnl", "_biz", "_day"], count_col="_rows", spread_by=["row_id"])
    return out.select("row_id", *[f"{g}_{c}" for g in groups for c in ("imp", "clk", "ctr", "coec")])


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return.

def _rate_audit_sql() -> str:
    parts = []
    for p in PLACEMENT_PREFIXES:
        parts.append(
            f"SELECT '{p}' AS prefix, count(*) AS rows, "
            f"count(*) FILTER (WHERE {p}_imp IS NULL OR {p}_imp = 0) AS zero_imp, "
            f"count(*) FILTER (WHERE {p}_ctr IS NULL OR isnan({p}_ctr)) AS ctr_missing, "
            f"count(*) FILTER (WHERE {p}_clk > {p}_imp) AS clk_over_imp, "
            f"count(*) FILTER (WHERE {p}_imp > 0 AND {p}_ctr IS NOT NULL AND NOT isnan({p}_ctr) "
            f"AND abs({p}_ctr - {p}_clk / {p}_imp) > 1e-9) AS ctr_mismatch FROM placement_impressions")
    return "\nUNION ALL\n".join(parts)


PLACEMENT_RATE_AUDIT_SQL = _rate_audit_sql()

CHANNEL_CLICK_RATES_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) row_id, channel_id, CAST(timezone('UTC', served_at) AS DATE) AS day, clicked
           FROM placement_impressions),
c AS (SELECT channel_id, day, count(*) AS rows, count(*) FILTER (WHERE clicked = 1) AS clicks FROM d GROUP BY ALL)
SELECT channel_id, day, rows, clicks, clicks / rows AS ctr, rows / sum(rows) OVER (PARTITION BY day) AS share FROM c
"""

PLACEMENT_CATEGORY_RATES_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) row_id, biz_ctgr_nm, clicked FROM placement_impressions),
k AS (SELECT CASE WHEN trim(nfc_normalize(biz_ctgr_nm)) = '' THEN NULL ELSE trim(nfc_normalize(biz_ctgr_nm)) END AS category,
             clicked FROM d)
SELECT category, split_part(category, '>', 1) AS top, count(*) AS rows,
       count(*) FILTER (WHERE clicked = 1) AS clicks, count(*) FILTER (WHERE clicked = 1) / count(*) AS ctr
FROM k GROUP BY category
"""


def _history_rates_sql() -> str:
    groups = {"chnl": "channel_id", "biz": "biz", "chnlxbiz": "channel_id, biz"}
    rated = "position_ctr BETWEEN 0 AND 1"
    columns = ", ".join(
        f"count(*) OVER {g} AS {g}_imp, count(*) FILTER (WHERE clicked = 1) OVER {g} AS {g}_clk, "
        f"count(*) FILTER (WHERE clicked = 1) OVER {g} / nullif(count(*) OVER {g}, 0) AS {g}_ctr, "
        f"count(*) FILTER (WHERE clicked = 1 AND {rated}) OVER {g} "
        f"/ nullif(sum(position_ctr) FILTER (WHERE {rated}) OVER {g}, 0) AS {g}_coec" for g in groups)
    windows = ", ".join(f"{g} AS (PARTITION BY {keys} ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
                        for g, keys in groups.items())
    return f"""
WITH d AS (SELECT DISTINCT ON (row_id) row_id, channel_id, clicked, position_ctr,
                  translate(biz_cd, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS biz,
                  CAST(timezone('UTC', served_at) AS DATE) - DATE '1970-01-01' AS day
           FROM placement_impressions)
SELECT row_id, {columns} FROM d WINDOW {windows}
"""


PLACEMENT_HISTORY_RATES_SQL = _history_rates_sql()

PLACEMENT_PROFILE_SQL = f"""
WITH long AS (UNPIVOT (SELECT clicked, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PLACEMENT_NUMERIC)} FROM placement_impressions)
              ON {", ".join(PLACEMENT_NUMERIC)} INTO NAME "column" VALUE v),
ok AS (SELECT "column", v FROM long WHERE NOT isnan(v)),
s AS (SELECT "column", count(*) AS n, min(v) AS lo, max(v) AS hi, avg(v) AS mean, quantile_disc(v, 0.5) AS median,
             CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS dev FROM ok GROUP BY ALL),
p AS (SELECT "column", count(*) AS present FROM long GROUP BY ALL),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE clicked = 1) AS clicks FROM placement_impressions)
SELECT "column", total, clicks, total - present AS nulls, present - n AS nans, n, lo, hi, mean, median, dev
FROM s JOIN p USING ("column") CROSS JOIN t
"""
