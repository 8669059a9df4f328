"""Tab-separated impression feeds: schema-driven scans and line parsing.

Raw shard files are headerless, tab-separated, with an empty field meaning
missing.  Training files carry 40 fields (label, 13 integers, 26 tokens);
test files carry 39 (no label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import parse_int32
from ..spec import CATEGORICAL, LABEL, NUMERIC

TRAIN_FIELDS = (LABEL, *NUMERIC, *CATEGORICAL)
TEST_FIELDS = (*NUMERIC, *CATEGORICAL)
INTEGER_FIELDS = (LABEL, *NUMERIC)


def impression_schema(labelled: bool = True) -> T.StructType:
    """Declared schema of a raw shard file: all columns nullable."""
    names = TRAIN_FIELDS if labelled else TEST_FIELDS
    return T.StructType([T.StructField(n, T.IntegerType() if n in INTEGER_FIELDS else T.StringType(), True)
                         for n in names])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = "\t") -> DataFrame:
    """Headerless scan with a declared schema; an empty field is NULL."""
    schema = schema or impression_schema(True)
    return spark.read.schema(schema).option("sep", sep).option("header", False).csv(path)


def read_parts(spark: SparkSession, root: str, schema: T.StructType | None = None, sep: str = "\t") -> DataFrame:
    """Every ``part*/raw/*.txt`` file under ``root`` in one scan, each row tagged
    with ``part_id`` (from its directory) and ``source_file`` (relative path)."""
    df = read_delimited(spark, f"{root.rstrip('/')}/part*/raw/*.txt", schema, sep)
    path = F.col("_metadata.file_path")
    rel = F.regexp_extract(path, r"(part[0-9]+/raw/[^/]+)$", 1)
    return df.select("*", F.regexp_extract(rel, r"^part([0-9]+)/", 1).cast("int").alias("part_id"),
                     rel.alias("source_file"))


def _typed_columns(fields: Column, is_test: Column) -> list[Column]:
    base = F.when(is_test, F.lit(0)).otherwise(F.lit(1))
    at = lambda i: F.try_element_at(fields, (base + F.lit(i + 1)).cast("int"))
    out = [F.when(~is_test, parse_int32(F.try_element_at(fields, F.lit(1)))).alias(LABEL)]
    for i, c in enumerate(NUMERIC):
        out.append(parse_int32(at(i)).alias(c))
    for i, c in enumerate(CATEGORICAL):
        v = at(len(NUMERIC) + i)
        out.append(F.when(v != "", v).alias(c))
    return out


def _staged(lines: DataFrame) -> DataFrame:
    # Split once into a column; later expressions refer to it instead of re-splitting.
    return (lines.withColumn("_text", F.regexp_replace(F.col("line"), r"\r\z", ""))
                 .withColumn("_fields", F.split(F.col("_text"), "\t", -1))
                 .withColumn("_test", F.col("file_name").startswith("test/")))


def parse_lines_lenient(lines: DataFrame) -> DataFrame:
    """Plain-scan reading: every non-blank line becomes a row, headers included.

    Missing trailing fields are NULL, extra fields are ignored, and an integer
    field that is not an optional ``-`` and ASCII digits within 32-bit range is NULL.
    """
    staged = _staged(lines).filter(F.col("_text") != "")
    return staged.select("file_name", "line_no", *_typed_columns(F.col("_fields"), F.col("_test")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each raw line with ``status`` (accepted, rejected, skipped) and a ``reason``.

    Skipped: empty lines and headers (first field ``label`` or ``i1``).  Train
    files need exactly 40 fields, test files 39; each label and integer field
    must be empty or an optional ``-`` with ASCII digits that fits 32 bits.
    """
    staged = _staged(lines)
    text, fields = F.col("_text"), F.col("_fields")
    first = F.try_element_at(fields, F.lit(1))
    is_train = F.col("file_name").startswith("train/")
    is_test = F.col("_test")
    expected = F.when(is_train, F.lit(len(TRAIN_FIELDS))).when(is_test, F.lit(len(TEST_FIELDS)))
    n_ints = F.when(is_train, F.lit(1 + len(NUMERIC))).otherwise(F.lit(len(NUMERIC)))
    int_fields = F.slice(fields, F.lit(1), n_ints)
    any_bad = F.exists(int_fields, lambda v: (v != "") & parse_int32(v).isNull())
    count_msg = F.concat(F.lit("expected "), expected.cast("string"), F.lit(" fields, found "),
                         F.size(fields).cast("string"))
    checked = (F.when(text == "", F.struct(F.lit("skipped").alias("s"), F.lit("blank").alias("r")))
                .when(first.isin("label", "i1"), F.struct(F.lit("skipped").alias("s"), F.lit("header").alias("r")))
                .when(expected.isNull(), F.struct(F.lit("rejected").alias("s"), F.lit("unknown file kind").alias("r")))
                .when(F.size(fields) != expected, F.struct(F.lit("rejected").alias("s"), count_msg.alias("r")))
                .when(any_bad, F.struct(F.lit("rejected").alias("s"),
                                        F.lit("integer field is not a 32-bit integer").alias("r")))
                .otherwise(F.struct(F.lit("accepted").alias("s"), F.lit(None).cast("string").alias("r"))))
    return (staged.withColumn("_check", checked)
                  .withColumn("status", F.col("_check.s")).withColumn("reason", F.col("_check.r"))
                  .drop("_check"))


def typed_records(classified: DataFrame) -> DataFrame:
    """Typed rows of accepted lines: file_name, line_no, label, i1..i13, c1..c26."""
    acc = classified.filter(F.col("status") == "accepted")
    if "_fields" not in acc.columns:
        acc = _staged(acc)
    return acc.select("file_name", "line_no", *_typed_columns(F.col("_fields"), F.col("_test")))
