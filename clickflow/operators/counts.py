"""Compact count tables and the statistics derived from them.

Most profiles here start from one shuffle that turns fact rows into a compact
``(keys..., column, value, n)`` table.  Map-side partial aggregation collapses
repeated values before the shuffle, so a hot value costs nothing extra, and
every later statistic (moments, mode, exact quantiles, histograms) reads the
compact table instead of the fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import cut_lineage


def long_format(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "column",
                value: str = "value", cast: str | None = None) -> DataFrame:
    """Unpivot ``cols`` into ``(by..., name, value)``; NULL values are kept."""
    sel = [F.col(b) for b in by] + [(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols]
    return df.select(*sel).unpivot(list(by), list(cols), name, value)


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "column",
                 value: str = "value", cast: str | None = "double") -> DataFrame:
    """``(by..., name, value, n)`` with one row per distinct value, NULL included."""
    return (long_format(df, cols, by, name, value, cast)
            .groupBy(*by, name, value).agg(F.count(F.lit(1)).alias("n")))


def present(value: Column, nan_is_missing: bool) -> Column:
    return value.isNotNull() & ~F.isnan(value) if nan_is_missing else value.isNotNull()


def summarize_counts(vc: DataFrame, keys: Sequence[str], value: str = "value", n: str = "n",
                     quantiles: Sequence[float] = (0.25, 0.5, 0.75), nan_is_missing: bool = False) -> DataFrame:
    """Statistics per ``keys`` from a value-count table.

    Returns ``rows`` (all rows), ``nulls``, ``nans``, ``count`` (present values),
    ``distinct``, ``zeros``, ``min``, ``max``, ``mean``, ``stddev`` (sample),
    ``skewness`` (population moments), ``mode`` (ties to the smaller value),
    ``mode_count`` and one ``q<pct>`` column per quantile: the smallest observed
    value whose running count in ascending order reaches ``q * count``.
    """
    v, cnt = F.col(value), F.col(n)
    ok = present(v, nan_is_missing)
    whole = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pn = F.when(ok, cnt).otherwise(F.lit(0))
    staged = (vc.withColumn("_N", F.sum(pn).over(whole))
                .withColumn("_S", F.sum(F.when(ok, cnt * v)).over(whole))
                .withColumn("_run", F.sum(pn).over(running)))
    mean = F.col("_S") / F.col("_N")
    dev = v - mean
    aggs = [
        F.sum(cnt).alias("rows"),
        F.sum(F.when(v.isNull(), cnt).otherwise(0)).alias("nulls"),
        F.sum(F.when(v.isNotNull() & F.isnan(v), cnt).otherwise(0)).alias("nans"),
        F.sum(pn).alias("count"),
        F.count(F.when(ok, F.lit(1))).alias("distinct"),
        F.sum(F.when(ok & (v == 0), cnt).otherwise(0)).alias("zeros"),
        F.min(F.when(ok, v)).alias("min"),
        F.max(F.when(ok, v)).alias("max"),
        F.try_divide(F.sum(F.when(ok, cnt * v)), F.sum(pn)).alias("mean"),
        F.sum(F.when(ok, cnt * dev * dev)).alias("_m2"),
        F.sum(F.when(ok, cnt * dev * dev * dev)).alias("_m3"),
        F.min(F.when(ok, F.struct((-cnt).alias("neg_n"), v.alias("v")))).alias("_mode"),
    ]
    for q in quantiles:
        aggs.append(F.min(F.when(ok & (F.col("_run") >= F.lit(q) * F.col("_N")), v)).alias(quantile_name(q)))
    out = staged.groupBy(*keys).agg(*aggs)
    c, m2, m3 = F.col("count"), F.col("_m2"), F.col("_m3")
    return (out
            .withColumn("stddev", F.when(c >= 2, F.sqrt(m2 / (c - 1))))
            .withColumn("skewness", F.when(m2 > 0, (m3 / c) / F.pow(m2 / c, 1.5)))
            .withColumn("mode", F.col("_mode.v"))
            .withColumn("mode_count", F.coalesce(-F.col("_mode.neg_n"), F.lit(0)).cast("long"))
            .drop("_mode", "_m2", "_m3"))


def continuous_stats(df: DataFrame, cols: Sequence[str], name: str = "column", margin: float = 0.0025) -> DataFrame:
    """Statistics of numeric ``cols`` whose values hardly repeat, NaN counting as missing.

    Returns ``rows``, ``nulls``, ``nans``, ``count``, ``min``, ``max``, ``mean``,
    ``stddev`` (sample) and the exact ``median``: the smallest value whose running
    count reaches half the count.  A first pass sketches a narrow range around the
    median; a second one counts what lies below and ranks only values inside.  The
    sketch errs by at most a ten-thousandth of the rows, far less than ``margin``.
    """
    v = F.col("value")
    ok = F.when(present(v, True), v)
    near = F.percentile_approx(ok, [0.5 - margin, 0.5 + margin], 10_000)
    rows = long_format(df, cols, name=name, cast="double")
    stats = rows.groupBy(name).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.isNotNull() & F.isnan(v)).alias("nans"), F.count(ok).alias("count"), F.min(ok).alias("min"),
        F.max(ok).alias("max"), F.avg(ok).alias("mean"), F.stddev_samp(ok).alias("stddev"), near.alias("_near"))
    stats = cut_lineage(stats)  # one row for each column, read three times
    bounds = stats.select(name, F.col("_near")[0].alias("_low"), F.col("_near")[1].alias("_high"), "count")
    # All values below the range share the NULL group, which sorts first.
    upper = (rows.join(F.broadcast(bounds), name).filter(present(v, True) & (v <= F.col("_high")))
             .groupBy(name, "count", F.when(v >= F.col("_low"), v).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    running = F.sum("n").over(Window.partitionBy(name).orderBy(F.col("value").asc_nulls_first())
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    median = (upper.withColumn("_run", running).filter(F.col("_run") * 2 >= F.col("count"))
              .groupBy(name).agg(F.min("value").alias("median")))
    return stats.drop("_near").join(F.broadcast(median), name, "left")


def quantile_name(q: float) -> str:
    return "q" + f"{q * 100:g}".replace(".", "_")


def token_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "field",
                 token: str = "token") -> DataFrame:
    """``(by..., field, token, n)`` for string columns; the NULL token is kept."""
    return (long_format(df, cols, by, name, token, "string")
            .groupBy(*by, name, token).agg(F.count(F.lit(1)).alias("n")))


def mode_of(df: DataFrame, keys: Sequence[str], value: str, n: str = "n") -> DataFrame:
    """Most frequent non-NULL ``value`` per ``keys`` (ties to the smaller) with its count."""
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(n)).alias("neg_n"), F.col(value).alias("v"))))
    return (df.groupBy(*keys).agg(best.alias("_m"))
              .select(*keys, F.col("_m.v").alias("mode"), (-F.col("_m.neg_n")).alias("mode_count")))
