"""Record round trips, idempotent merges and restartable streams."""

import io
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.plans import ingest
from clickflow.sources import records
from clickflow.streaming import jobs


def fresh_dir():
    return tempfile.mkdtemp(prefix="clickflow-io-")


def test_merge_distinct_is_idempotent(spark):
    target = os.path.join(fresh_dir(), "table")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "row_id long, v string")
    r1 = ingest.merge_distinct(first, target)
    assert r1["dropped_copies"] == 1 and r1["inserted"] == 2
    r2 = ingest.merge_distinct(first, target)
    assert r2["inserted"] == 0
    more = spark.createDataFrame([(2, "b"), (3, "c")], "row_id long, v string")
    assert ingest.merge_distinct(more, target)["inserted"] == 1
    assert spark.read.parquet(target).count() == 3


def test_feed_classification_rules(spark):
    # Made-up feed lines covering each acceptance rule.
    good = "\t".join(["1"] + ["5"] * 13 + ["tok"] * 26)
    lines = [("train/a.tsv", 1, "label\ti1"), ("train/a.tsv", 2, ""), ("train/a.tsv", 3, good + "\r"),
             ("train/a.tsv", 4, good.replace("\t5\t", "\t1.5\t", 1)), ("train/a.tsv", 5, good + "\textra"),
             ("test/b.tsv", 1, "\t".join(["-3"] + [""] * 12 + [" t "] * 26)),
             ("train/a.tsv", 6, good.replace("\t5\t", "\t５\t", 1)),
             ("train/a.tsv", 7, good.replace("\t5\t", "\t99999999999\t", 1))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    out = {(r["file_name"], r["line_no"]): r["status"] for r in
           __import__("clickflow.sources.delimited", fromlist=["x"]).classify_lines(df).collect()}
    assert out == {("train/a.tsv", 1): "skipped", ("train/a.tsv", 2): "skipped", ("train/a.tsv", 3): "accepted",
                   ("train/a.tsv", 4): "rejected", ("train/a.tsv", 5): "rejected", ("test/b.tsv", 1): "accepted",
                   ("train/a.tsv", 6): "rejected", ("train/a.tsv", 7): "rejected"}


def test_stream_label_counts_restart(spark, sf0001):
    out = fresh_dir()
    first = {tuple(r) for r in jobs.run_stream_label_counts(spark, sf0001, out).collect()}
    again = {tuple(r) for r in jobs.run_stream_label_counts(spark, sf0001, out).collect()}
    assert first == again
    direct = spark.read.parquet(f"{sf0001}/impression_log.parquet").groupBy("part_id").agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), F.count(F.lit(1)))
    assert first == {tuple(r) for r in direct.collect()}


def test_ingest_stream_equals_batch_conversion(spark, sf0001):
    out = fresh_dir()
    streamed = jobs.run_ingest_feed_stream(spark, sf0001, out)
    again = jobs.run_ingest_feed_stream(spark, sf0001, out)
    batch = ingest.run_convert_feed_to_records(spark, sf0001, fresh_dir())
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert again.count() == batch.count()


def test_read_parts_tags_shards(spark):
    from clickflow.sources.delimited import read_parts

    root = fresh_dir()
    # Made-up shard files: a full row, a row with empty (missing) fields, a short row.
    full = "\t".join(["1"] + [str(i) for i in range(13)] + [f"t{i}" for i in range(26)])
    sparse = "\t".join(["0"] + [""] * 13 + [""] * 26)
    for part, lines in ((0, [full, sparse]), (3, [full, "1\t5"])):
        d = os.path.join(root, f"part{part:02d}", "raw")
        os.makedirs(d)
        with open(os.path.join(d, f"part{part:02d}-0000.txt"), "w") as f:
            f.write("\n".join(lines) + "\n")
    df = read_parts(spark, root)
    rows = df.select("part_id", "source_file", "label", "i1", "c1", "c26").collect()
    assert sorted((r["part_id"], r["source_file"]) for r in rows) == [
        (0, "part00/raw/part00-0000.txt"), (0, "part00/raw/part00-0000.txt"),
        (3, "part03/raw/part03-0000.txt"), (3, "part03/raw/part03-0000.txt")]
    sparse_row = [r for r in rows if r["part_id"] == 0 and r["label"] == 0][0]
    assert sparse_row["i1"] is None and sparse_row["c1"] is None
    short = [r for r in rows if r["part_id"] == 3 and r["i1"] == 5][0]
    assert short["c26"] is None


def test_records_are_read_in_bounded_pieces():
    # Made-up payloads, some longer than a piece.
    payloads = [bytes([i % 251]) * (i * 37 % 900) for i in range(500)] + [b"long" * 5_000]
    asked = []

    class File(io.BytesIO):
        def read(self, size=-1):
            asked.append(size)
            return super().read(size)

    pieces = list(records.read_payloads(File(records.frame(payloads)), size=4_096))
    assert [p for piece in pieces for p in piece] == payloads
    assert len(pieces) > 20 and all(0 < size <= 20_016 for size in asked)
    with pytest.raises(ValueError, match="truncated"):
        list(records.read_payloads(io.BytesIO(records.frame(payloads)[:-1]), size=4_096))


def test_columns_are_encoded_like_single_examples():
    columns = [("row_id", "int64", [1, -1, 2**40, None]), ("i1", "float", [0.0, -0.0, None, 1.5]), ("c1", "bytes", ["", "naïve", "x" * 300, None])]
    types = [pa.int64(), pa.float32(), pa.string()]
    together = records.encode_examples([(name, kind, pa.array(values, t)) for (name, kind, values), t in zip(columns, types)])
    assert together == [records.encode_example([(name, kind, None if values[i] is None else [values[i]]) for name, kind, values in columns])
                        for i in range(4)]
