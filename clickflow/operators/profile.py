"""Profiling: label counts, statistics, modes, missing shares, distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import is_missing, truncated_pct
from ..runtime import cut_lineage
from .counts import summarize_counts, token_counts, value_counts


def label_counts(df: DataFrame, label: str = "label", by: Sequence[str] = ("part_id",)) -> DataFrame:
    """Clicked (label 1), non-clicked (label 0) and all rows per group, with shares.

    An absent class counts 0; rows with another or NULL label count only in ``total``.
    """
    y = F.col(label)
    out = df.groupBy(*by).agg(
        F.count_if(y == 1).alias("clicked"),
        F.count_if(y == 0).alias("non_clicked"),
        F.count(F.lit(1)).alias("total"),
    )
    return (out.withColumn("clicked_share", F.col("clicked") / F.col("total"))
               .withColumn("non_clicked_share", F.col("non_clicked") / F.col("total")))


def numeric_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "feature",
                  quantiles: Sequence[float] = (0.25, 0.5, 0.75), nan_is_missing: bool = False) -> DataFrame:
    """Exact per-group statistics of numeric columns from one compact count table."""
    vc = value_counts(df, cols, by, name=name, cast="double")
    return summarize_counts(vc, [*by, name], quantiles=quantiles, nan_is_missing=nan_is_missing)


def shard_stats(df: DataFrame, cols: Sequence[str], label: str = "label", by: Sequence[str] = ("part_id",)) -> DataFrame:
    """Per shard and numeric feature: label counts, range, rounded mean and deviation,
    exact median, mode and NULL count, as the profile job saves them."""
    st = numeric_stats(df, cols, by, name="feature", quantiles=(0.5,))
    counts = label_counts(df, label, by).select(*by, "total", "clicked", "non_clicked")
    return (st.join(F.broadcast(counts), list(by))
              .select(*by, "feature", "total", "clicked", "non_clicked", "min", "max",
                      F.round("mean", 2).alias("avg"), F.col("q50").alias("median"), "mode", "nulls",
                      F.round("stddev", 2).alias("stddev")))


def fill_plan(stats: DataFrame, low: float = 0.1, high: float = 0.6) -> DataFrame:
    """Which fill rule applies to each (group, feature) of ``shard_stats`` output.

    With ``r = nulls / total`` the first match wins: mode not 0 (or NULL) fills 0;
    ``r < low`` fills 0; ``r > high`` fills the rounded mean; otherwise the median.
    """
    r = F.col("nulls") / F.col("total")
    rule = (F.when(F.col("mode").isNull() | (F.col("mode") != 0), F.lit("nonzero_mode"))
             .when(r < low, F.lit("few_nulls"))
             .when(r > high, F.lit("mean"))
             .otherwise(F.lit("median")))
    fill = (F.when(F.col("rule").isin("nonzero_mode", "few_nulls"), F.lit(0.0))
             .when(F.col("rule") == "mean", F.col("avg"))
             .otherwise(F.col("median")))
    return stats.withColumn("rule", rule).withColumn("fill_value", F.coalesce(fill, F.lit(0.0)).cast("double"))


def column_modes(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value (as text), its count and the NULL count per column."""
    def summarize(vc):
        best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0)))
        return (vc.groupBy("column").agg(best.alias("_m"), nulls.alias("nulls"))
                  .select("column", F.col("_m.v").cast("string").alias("mode"),
                          F.coalesce(-F.col("_m.neg_n"), F.lit(0)).cast("long").alias("mode_count"),
                          F.col("nulls").cast("long").alias("nulls")))
    parts = []
    if numeric:
        parts.append(summarize(value_counts(df, numeric, cast="long")))
    if text:
        parts.append(summarize(value_counts(df, text, cast="string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count and truncated percentage per column, largest first."""
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["_total"], list(cols), "column", "nulls")
    return (long.select("column", F.col("nulls").cast("long").alias("nulls"),
                        truncated_pct(F.col("nulls"), F.col("_total")).alias("null_pct"))
                .orderBy(F.col("null_pct").desc(), F.col("column").asc()))


def null_triage(df: DataFrame, cols: Sequence[str], drop: float = 70.0, flag: float = 40.0) -> DataFrame:
    """``drop`` above ``drop`` percent missing, ``flag`` above ``flag``, otherwise ``fill``."""
    prof = null_profile(df, cols)
    pct = F.col("null_pct")
    action = F.when(pct > drop, F.lit("drop")).when(pct > flag, F.lit("flag")).otherwise(F.lit("fill"))
    return prof.select("column", "null_pct", action.alias("action"))


def missing_audit(df: DataFrame) -> DataFrame:
    """Per column: rows that are NULL, or NaN for floating columns; and all rows."""
    floating = (T.FloatType, T.DoubleType)
    aggs = [F.count_if(is_missing(f.name, isinstance(f.dataType, floating))).alias(f.name) for f in df.schema.fields]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return (agg.unpivot(["_rows"], df.columns, "column", "missing")
               .select("column", F.col("missing").cast("long").alias("missing"), F.col("_rows").alias("rows")))


def quartile_fences(df: DataFrame, cols: Sequence[str], whisker: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Moments, exact discrete quartiles and outlier fences per column."""
    st = numeric_stats(df, cols, by, name="column")
    iqr = F.col("q75") - F.col("q25")
    return st.select(*by, "column", "count", "mean", "stddev", "min", "max",
                     F.col("q25").alias("q1"), F.col("q50").alias("q2"), F.col("q75").alias("q3"),
                     (F.col("q25") - F.lit(whisker) * iqr).alias("lower_fence"),
                     (F.col("q75") + F.lit(whisker) * iqr).alias("upper_fence"))


def bin_of(x, lo, hi, bins: int):
    """Equal-width bin in 1..bins over [lo, hi], last bin closed; 1 when lo = hi."""
    width = (hi - lo) / F.lit(float(bins))
    return F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((x - lo) / width) + F.lit(1), F.lit(bins))).cast("int")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width counts per column between its minimum and maximum, empty bins included."""
    vc = value_counts(df, cols, cast="double").filter(F.col("value").isNotNull())
    bounds = vc.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    counted = (vc.join(F.broadcast(bounds), "column")
                 .withColumn("bin", bin_of(F.col("value"), F.col("_lo"), F.col("_hi"), bins))
                 .groupBy("column", "bin").agg(F.sum("n").alias("n")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (grid.join(counted, ["column", "bin"], "left")
                .select("column", "bin",
                        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                        (F.col("_lo") + F.col("bin") * width).alias("upper"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def column_pairs(cols: Sequence[str]):
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of each unordered pair over rows where both are present.

    Each row emits one ``(pair, x, y)`` cell per pair with both values; the
    co-moments are aggregated per pair with map-side partial aggregation, so only
    one small row per pair and task is shuffled.
    """
    cells = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                    F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")))
             for a, b in column_pairs(cols)]
    pairs = df.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).select("c.*")
    agg = pairs.groupBy("col_a", "col_b").agg(F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                                              F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    grid = df.sparkSession.createDataFrame(column_pairs(cols), "col_a string, col_b string")
    out = grid.join(agg, ["col_a", "col_b"], "left")
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    corr = F.when((F.col("n") >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return out.select("col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), corr.alias("corr"))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D binned counts for each unordered pair over rows where both are present.

    Column bounds (two numbers per column) are read first; each row then emits
    one cell per pair, and map-side aggregation compacts cells before the shuffle.
    """
    agg = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    binned = {}
    for c in cols:
        lo, hi = agg[f"lo_{c}"], agg[f"hi_{c}"]
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        else:
            binned[c] = bin_of(F.col(c).cast("double"), F.lit(lo), F.lit(hi), bins)
    staged = df.select(*[binned[c].alias(c) for c in cols])
    cells = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                    F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(a).alias("bin_a"), F.col(b).alias("bin_b")))
             for a, b in column_pairs(cols)]
    exploded = staged.select(F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("cell"))
    return (exploded.groupBy("cell.col_a", "cell.col_b", "cell.bin_a", "cell.bin_b")
                    .agg(F.count(F.lit(1)).alias("n")))


def top_categories(df: DataFrame, cols: Sequence[str], k: int = 20) -> DataFrame:
    """The k most frequent non-NULL tokens per field, with share and running coverage.

    The rank filter lets Spark keep only k rows per field in each task before
    the final shuffle (window group limit).
    """
    tc = token_counts(df, cols).filter(F.col("token").isNotNull())
    totals = tc.groupBy("field").agg(F.sum("n").alias("_nonnull"))
    w = Window.partitionBy("field").orderBy(F.col("n").desc(), F.col("token").asc())
    top = tc.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    run = Window.partitionBy("field").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (top.join(F.broadcast(totals), "field")
               .withColumn("share", F.col("n") / F.col("_nonnull"))
               .withColumn("coverage", F.sum("share").over(run))
               .select("field", F.col("rank").cast("int").alias("rank"), "token", F.col("n").cast("long").alias("n"),
                       "share", "coverage"))


def profile_report(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row per column: type, missing, distinct and zero shares, moments and range."""
    num = numeric_stats(df, numeric, name="column", quantiles=())
    num = num.select("column", F.lit("numeric").alias("dtype"),
                     (F.col("nulls") / F.col("rows")).alias("missing_share"),
                     F.col("distinct").cast("long").alias("distinct"),
                     (F.col("distinct") / F.col("rows")).alias("distinct_share"),
                     (F.col("zeros") / F.col("rows")).alias("zero_share"),
                     "mean", "stddev", "min", "max", "skewness")
    tc = token_counts(df, text, name="column")
    txt = (tc.groupBy("column").agg(F.sum("n").alias("rows"),
                                     F.sum(F.when(F.col("token").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                                     F.count("token").alias("distinct"))
             .select("column", F.lit("string").alias("dtype"),
                     (F.col("nulls") / F.col("rows")).alias("missing_share"),
                     F.col("distinct").cast("long").alias("distinct"),
                     (F.col("distinct") / F.col("rows")).alias("distinct_share"),
                     *[F.lit(None).cast("double").alias(c) for c in
                       ("zero_share", "mean", "stddev", "min", "max", "skewness")]))
    return num.unionByName(txt)


def approx_quantiles(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("part_id",),
                     probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (observed values, rank error about n / accuracy) per group.

    One wide aggregation of mergeable sketches; no unpivot of the fact rows.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"),
                 F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q_{c}")]
    agg = df.groupBy(*by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").cast("long").alias("n"),
                     *[F.col(f"q_{c}")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)])
            for c in cols]
    return agg.select(*by, F.inline(F.array(*rows)))


def _sketched(column: str):
    """The sketch leaves empty strings out, so they count under a text that no token has."""
    return F.when(F.col(column) == "", F.lit("\x00")).otherwise(F.col(column))


def approx_cardinality(df: DataFrame, cols: Sequence[str], by: str = "part_id", lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL tokens per field and group, plus a whole-table row
    (``by`` NULL).

    One scan builds a mergeable HLL sketch per group and field (about 0.8%
    relative error at ``lg_k`` 14); the whole-table estimate is the union of the
    group sketches, so the fact rows are read once.
    """
    per = df.groupBy(by).agg(*[F.count(c).alias(f"n_{c}") for c in cols],
                             *[F.hll_sketch_agg(_sketched(c), lg_k).alias(f"s_{c}") for c in cols])

    def rows(frame, key):
        return frame.select(key, F.inline(F.array(*[
            F.struct(F.lit(c).alias("field"), F.col(f"n_{c}").cast("long").alias("rows"),
                     F.hll_sketch_estimate(f"s_{c}").cast("long").alias("approx_distinct")) for c in cols])))

    groups = rows(per, F.col(by))
    total = per.agg(*[F.sum(f"n_{c}").alias(f"n_{c}") for c in cols],
                    *[F.hll_union_agg(f"s_{c}").alias(f"s_{c}") for c in cols])
    whole = rows(total, F.lit(None).cast(df.schema[by].dataType).alias(by))
    return groups.unionByName(whole).select("field", by, "rows", "approx_distinct")


def shard_moments(df: DataFrame, cols: Sequence[str], by: str = "part_id") -> DataFrame:
    """Mergeable unrounded moments per shard: rows, count, min, max, mean, M2."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}"),
                 F.avg(x).alias(f"mu_{c}"), (F.var_pop(x) * F.count(x)).alias(f"m2_{c}")]
    agg = df.groupBy(by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"), F.col(f"n_{c}").alias("count"),
                     F.col(f"lo_{c}").alias("min"), F.col(f"hi_{c}").alias("max"), F.col(f"mu_{c}").alias("mean"),
                     F.coalesce(F.col(f"m2_{c}"), F.lit(0.0)).alias("m2")) for c in cols]
    return agg.select(by, F.inline(F.array(*rows)))


def merge_moments(moments: DataFrame) -> DataFrame:
    """Combine per-shard moments into global ones (pooled-variance formula)."""
    w = Window.partitionBy("column")
    total = F.sum("count").over(w)
    staged = moments.withColumn("_gmean", F.try_divide(F.sum(F.col("count") * F.coalesce(F.col("mean"), F.lit(0.0))).over(w), total))
    dev = F.coalesce(F.col("mean") - F.col("_gmean"), F.lit(0.0))
    out = staged.groupBy("column").agg(
        F.sum("rows").alias("rows"), F.sum("count").alias("count"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.first("_gmean").alias("mean"),
        F.sum(F.col("m2") + F.col("count") * dev * dev).alias("_m2"))
    return out.select("column", F.col("rows").cast("long").alias("rows"),
                      (F.col("rows") - F.col("count")).cast("long").alias("nulls"),
                      F.col("count").cast("long").alias("count"), "min", "max", "mean",
                      F.when(F.col("count") >= 2, F.sqrt(F.col("_m2") / (F.col("count") - 1))).alias("stddev"))


def feature_drift(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], part: str = "part_id") -> DataFrame:
    """How far each shard's features lie from those of all earlier shards, the lowest shard left out.

    ``distance`` is the largest gap between the cumulative shares of a numeric
    feature, and half the summed differences of the token shares of a categorical
    one; NULL if either side has no value.  Everything follows from the
    counts of distinct values, read once for each kind of feature.
    """
    numbers = cut_lineage(value_counts(df, numeric, by=[part], name="feature"))
    tokens = cut_lineage(token_counts(df, categorical, by=[part], name="feature"))

    def totals(counts: DataFrame, value: str) -> DataFrame:
        per = counts.groupBy(part, "feature").agg(F.sum("n").alias("_rows"), F.sum(F.when(F.col(value).isNotNull(), F.col("n"))
                                                                             .otherwise(0)).alias("_new"))
        before = Window.partitionBy("feature").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        return per.select("*", F.sum("_rows").over(before).alias("_old_rows"), F.sum("_new").over(before).alias("_old"))

    # One row for each shard and feature.
    shards = cut_lineage(totals(numbers, "value").unionByName(totals(tokens, "token")).filter(F.col("_old_rows").isNotNull()))
    sizes = F.broadcast(shards.select(part, "feature", "_new", "_old").filter("_new > 0 AND _old > 0"))

    # Both sides' shares sum to 1, so half of all differences is the sum of those where the new share is larger.
    earlier = Window.partitionBy("feature", "token").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    seen = tokens.filter(F.col("token").isNotNull()).withColumn("_seen", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    gain = F.greatest(F.col("n") / F.col("_new") - F.col("_seen") / F.col("_old"), F.lit(0.0))
    by_token = (seen.join(sizes, [part, "feature"]).groupBy(part, "feature")
                .agg(F.least(F.sum(gain), F.lit(1.0)).alias("distance")))

    # A value count serves its own shard as new and every later shard as old.
    later = numbers.filter(F.col("value").isNotNull()).withColumnRenamed(part, "_from").join(sizes, "feature").filter(F.col("_from") <= F.col(part))
    own = F.col("_from") == F.col(part)
    merged = later.groupBy(part, "feature", "_new", "_old", "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("_n"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("_m"))
    upto = Window.partitionBy(part, "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.abs(F.sum("_n").over(upto) / F.col("_new") - F.sum("_m").over(upto) / F.col("_old"))
    by_value = merged.select(part, "feature", gap.alias("_gap")).groupBy(part, "feature").agg(F.max("_gap").alias("distance"))

    return shards.join(F.broadcast(by_token.unionByName(by_value)), [part, "feature"], "left").select(
        part, "feature", (1 - F.col("_new") / F.col("_rows")).alias("null_share"),
        (1 - F.col("_old") / F.col("_old_rows")).alias("old_null_share"), "distance")
