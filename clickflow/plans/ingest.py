"""Feed conversion, de-duplicating merge and placement record conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import cut_lineage, path_exists, work_path
from ..sources import delimited
from ..sources.tables import read_table
from ..spec import PLACEMENT_LABEL
from .placements import placements

FEED = "feed_lines"


def run_parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient, plain-scan parsing of raw feed lines with the declared schema."""
    return delimited.parse_lines_lenient(read_table(spark, data_dir, FEED))


def accept_feed(lines: DataFrame, quarantine: str) -> DataFrame:
    """Typed records of the well-formed lines; the others go to ``quarantine`` with the reason.

    Files of an unknown kind are rejected whole, their blank lines and headers included.
    """
    known = F.col("file_name").startswith("train/") | F.col("file_name").startswith("test/")
    found = delimited.classify_lines(lines).withColumns({
        "status": F.when(known, F.col("status")).otherwise("rejected"),
        "reason": F.when(known, F.col("reason")).otherwise("unknown file kind")})
    found = cut_lineage(found)
    found.where("status = 'rejected'").select("file_name", "line_no", "line", "reason").write.parquet(quarantine)
    return delimited.typed_records(found)


def convert_feed(lines: DataFrame, out_dir: str, rows_per_file: int = 200_000) -> dict:
    """Write accepted lines as typed records, rejected lines to a quarantine table
    and per-status counts to a report; return the report as a dict.

    The classified lines are checkpointed once so the three outputs agree.
    """
    spark = lines.sparkSession
    classified = cut_lineage(delimited.classify_lines(lines))
    delimited.typed_records(classified).write.option("maxRecordsPerFile", rows_per_file) \
        .parquet(f"{out_dir}/records")
    (classified.filter(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
               .write.parquet(f"{out_dir}/quarantine"))
    report = classified.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("lines"))
    report.write.parquet(f"{out_dir}/report")
    return {(r["status"], r["reason"]): r["lines"] for r in spark.read.parquet(f"{out_dir}/report").collect()}


def run_convert_feed_to_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                rows_per_file: int = 200_000) -> DataFrame:
    """Raw feed files to typed records, headers and blank lines skipped, bad lines quarantined."""
    out_dir = out_dir or work_path(spark, "feed-records")
    convert_feed(read_table(spark, data_dir, FEED), out_dir, rows_per_file)
    return spark.read.parquet(f"{out_dir}/records")


def merge_distinct(df: DataFrame, target: str, key: str = "row_id") -> dict:
    """Insert rows whose key is not yet in the Parquet table at ``target``.

    Copies of a key are identical, so one row per key is kept.  Existing keys
    are never rewritten, so rerunning (also after a stop part-way) changes nothing.
    Returns counts: incoming rows, distinct keys, dropped copies, inserted rows.
    """
    spark = df.sparkSession
    incoming = df.dropDuplicates([key])
    before = 0
    if path_exists(spark, target):  # perhaps without a finished write
        existing = spark.read.schema(df.schema).parquet(target)
        before = existing.count()
        incoming = incoming.join(existing.select(key), key, "left_anti")
    fresh = incoming
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
    fresh.write.mode("append").parquet(target)
    after = spark.read.schema(df.schema).parquet(target).count()
    return {"rows": stats["rows"], "distinct_keys": stats["keys"], "dropped_copies": stats["rows"] - stats["keys"],
            "inserted": after - before}


def run_dedupe_impressions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Re-delivered impressions removed and clean rows upserted into a deduplicated table."""
    from ..plans.profiling import impressions

    target = target or work_path(spark, "impressions-dedup")
    df = impressions(spark, data_dir)
    report = merge_distinct(df, target)
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} bigint" for k in report)) \
        .write.mode("append").parquet(f"{target}-merge-log")
    return spark.read.parquet(target).select(*df.columns)


def placement_record_spec(specs: DataFrame, dataset: str = "placements") -> list:
    """Declared label, numeric and embedded fields of a dataset (one small row per field)."""
    rows = (specs.filter((F.col("dataset") == dataset) & F.col("role").isin("label", "numeric", "embedded"))
                 .groupBy("name").agg(F.min(F.struct("ordinal", "role", "len", "dtype", "default_value")).alias("s"))
                 .select("name", "s.*").collect())
    rank = {"label": 0, "numeric": 1, "embedded": 2}
    rows = sorted(rows, key=lambda r: (rank[r["role"]], r["ordinal"]))
    return [(r["name"], r["role"], r["len"], r["dtype"], r["default_value"]) for r in rows]


def conform_placements(df: DataFrame, spec: list) -> DataFrame:
    """Cast to the record spec: numerics to float (NULL/NaN to the default), label to
    bigint, NULL embeddings to ``len`` copies of the default.  Adds ``reject_reason``
    for embeddings of another length."""
    outs, reason = {}, F.lit(None).cast("string")
    for name, role, length, dtype, default in spec:
        if role == "label":
            outs[name] = F.coalesce(F.col(name).cast("bigint"), F.lit(int(float(default or 0))).cast("bigint"))
        elif role == "numeric":
            x = F.col(name).cast("double")
            outs[name] = F.coalesce(F.when(~F.isnan(x), x), F.lit(float(default or 0))).cast("float")
        else:
            arr = F.col(name)
            reason = F.when(reason.isNull() & arr.isNotNull() & (F.size(arr) != length),
                            F.concat(F.lit(f"{name} has "), F.size(arr).cast("string"),
                                     F.lit(f" values, expected {length}"))).otherwise(reason)
            outs[name] = F.coalesce(arr.cast("array<float>"),
                                    F.array_repeat(F.lit(float(default or 0)).cast("float"), length))
    return df.withColumns(outs).withColumn("reject_reason", reason)


def run_conform_placement_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model-ready placement rows by the declared spec; wrong-length embeddings quarantined."""
    spec = placement_record_spec(read_table(spark, data_dir, "feature_specs"))
    conformed = conform_placements(placements(spark, data_dir), spec)
    out_dir = out_dir or work_path(spark, "placement-records")
    rows = placements(spark, data_dir)
    (conform_placements(rows.withColumn("_row", F.struct(*rows.columns)), spec).filter(F.col("reject_reason").isNotNull())
              .select("_row.*", "reject_reason")
              .write.parquet(f"{out_dir}/quarantine"))
    names = ["row_id"] + [n for n, *_ in spec]
    label_first = ["row_id", PLACEMENT_LABEL] + [n for n in names[1:] if n != PLACEMENT_LABEL]
    return conformed.filter(F.col("reject_reason").isNull()).select(*label_first)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return.

def _typed_feed_columns() -> str:
    from ..spec import CATEGORICAL, NUMERIC

    base = "CASE WHEN starts_with(file_name, 'test/') THEN 0 ELSE 1 END"
    num = ", ".join(
        f"CASE WHEN regexp_full_match(f[{base} + {i + 1}], '-?[0-9]+') THEN TRY_CAST(f[{base} + {i + 1}] AS INTEGER) END AS {c}"
        for i, c in enumerate(NUMERIC))
    cat = ", ".join(f"nullif(f[{base} + {len(NUMERIC) + i + 1}], '') AS {c}" for i, c in enumerate(CATEGORICAL))
    label = ("CASE WHEN NOT starts_with(file_name, 'test/') AND regexp_full_match(f[1], '-?[0-9]+') "
             "THEN TRY_CAST(f[1] AS INTEGER) END AS label")
    return f"{label}, {num}, {cat}"


PARSE_FEED_LINES_SQL = f"""
WITH s AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM feed_lines),
f AS (SELECT file_name, line_no, string_split(text, chr(9)) AS f FROM s WHERE text <> '')
SELECT file_name, line_no, {_typed_feed_columns()} FROM f
"""

CONVERT_FEED_TO_RECORDS_SQL = f"""
WITH s AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM feed_lines),
f AS (SELECT file_name, line_no, string_split(text, chr(9)) AS f FROM s
      WHERE text <> '' AND string_split(text, chr(9))[1] NOT IN ('label', 'i1')),
k AS (SELECT *, CASE WHEN starts_with(file_name, 'train/') THEN 40 WHEN starts_with(file_name, 'test/') THEN 39 END AS want,
             CASE WHEN starts_with(file_name, 'train/') THEN 14 ELSE 13 END AS ints FROM f),
ok AS (SELECT * FROM k WHERE want IS NOT NULL AND len(f) = want
       AND len(list_filter(f[1:ints], lambda x: x <> '' AND (NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS INTEGER) IS NULL))) = 0)
SELECT file_name, line_no, {_typed_feed_columns()} FROM ok
"""

DEDUPE_IMPRESSIONS_SQL = "SELECT DISTINCT ON (row_id) * FROM impression_log"
