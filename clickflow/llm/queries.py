"""The operators applied to whole tables; each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import work_path
from ..sources.tables import read_table
from . import (byte_bpe, embedding_dedup, fill_in_middle, first_fit, hard_negatives, hash_forest, language_id, packing, simhash,
               suffix_dedup, token_counts, url_filter, warc)

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return url_filter.filter_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and in tokens of the lower-casing word tokenizer."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return token_counts.count_tokens(documents, "text", tokenizer_file("word_bpe_49k.json")).drop("text")


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one document in four takes no part in learning."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    documents = documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    profiles = language_id.learn_profiles(documents.where("not held_out"), "text", "lang")
    found = language_id.predict_language(documents, "text", profiles)
    return (documents.select("doc_id", "held_out", found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = simhash.simhash_components(documents, "doc_id", "text", words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archive_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every page as a WARC record and read the archives back: type, size and digest of each record."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    archives = warc.write_archives(warc.record_table(pages, "page_id", "url", "html"), out_dir or work_path(spark, "archives"))
    return (warc.read_archives(archives, with_data=False).where("last")
            .select(F.col("key").alias("page_id"), F.col("n_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                    "record_type", "refers_to"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return suffix_dedup.remove_repeats(documents, "doc_id", "text", with_text=False)


def pack_documents(spark: SparkSession, data_dir: str, capacity: int = 2048) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of ``capacity`` tokens."""
    return pack_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), capacity)


def pack_texts(documents: DataFrame, capacity: int = 2048) -> DataFrame:
    """As ``pack_documents``, for the columns ``doc_id`` and ``text`` of any table."""
    pieces = packing.cut_documents(documents.select("doc_id", "text"), "text", tokenizer_file("byte_bpe_50k.json"), capacity)
    return packing.pack(pieces, ["doc_id", "piece"], capacity)


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return hash_forest.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), "vec_id", "embedding", k=20)


def group_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding that has near duplicates, by a cosine of 0.95."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding", 0.95)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document by byte-level BPE, and the text they decode to, as digests."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    digests = byte_bpe.round_trip_digests(spark, F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return documents.select("doc_id", digests.alias("found")).select("doc_id", "found.*")


def mine_label_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of another label that come close to the positives of every hundredth embedding.

    One label in seven is moved to the next class, so that similar vectors of
    different labels occur; components are counted in steps of 1/256, which
    makes all scores whole numbers.
    """
    embeddings = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    embeddings = embeddings.withColumns({
        "label": F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")),
        "embedding": F.transform("embedding", lambda x: _whole_steps(x.cast("double")))})
    found = hard_negatives.mine_hard_negatives(embeddings, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})


def _whole_steps(x: Column) -> Column:
    """``floor(256 * x)`` as a double; null, NaN and infinity stay as they are."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(256 * x).cast("double"))


def move_document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, and digests of the result and of the text restored from it."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    moved = fill_in_middle.move_middles(documents, "doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                        digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def pack_documents_first_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of one, in sequences of at most 4,096 tokens of the lower-casing word tokenizer."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return first_fit.pack_first_fit(documents, "text", tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)
