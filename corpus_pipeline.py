"""From raw documents to training sequences: language, near duplicates, repeated passages, packing.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import language_id, simhash, suffix_dedup
from clickflow.llm.frames import stage
from clickflow.llm.queries import pack_texts
from clickflow.sources.tables import read_table

LEAST_SCORE = 0.2  # of likeness to the nearest language; prose scores 0.4 and more


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language; set ``lang`` where it is null."""
    profiles = language_id.learn_profiles(documents, "text", "lang")
    found = documents.withColumn("_found", language_id.predict_language(documents, "text", profiles))
    known = found.where((F.col("_found.language") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "_found.language")).select(documents.columns)


def numbered(documents: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_document``.

    It is the id if ids are unique.  Where any is null or repeated, all rows get a
    new number, written once so that it stays the same.
    """
    if documents.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return documents.withColumn("_document", F.col("doc_id").cast("long"))
    return stage(documents.withColumn("_document", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of smallest id; null ids come last."""
    rows = numbered(documents)
    groups = simhash.simhash_components(rows, "_document", "text", words=4, max_bits=4).select("_document", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_document")
    kept = rows.select("_document", "doc_id").join(groups, "_document").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select("first._document"), "_document", "left_semi").select(documents.columns)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur in an earlier document out of the texts; every document stays."""
    rows = numbered(documents)
    rest = suffix_dedup.remove_repeats(rows, "_document", "text").select("_document", F.col("kept_text").alias("text"))
    return (rows.drop("text").join(rest, "_document")
            .withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns))


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return pack_texts(documents)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next one starts."""
    documents = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        documents = stage(apply(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
