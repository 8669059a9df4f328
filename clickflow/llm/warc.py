"""WARC archives written and read as tables of record chunks.

A payload travels as rows of record id and chunk number, so no task holds more
than a chunk of it besides the row it came from.  Reading gives such rows again,
each with the digest of the payload up to its end.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import open_store, qualified_path
from .frames import stage

CHUNK = 1 << 18  # bytes of payload in a row
ARCHIVE = 1 << 30  # uncompressed bytes after which a task begins a new file
SAME_FROM = 100  # bytes from which equal payloads are stored once
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:record:"


def record_table(df: DataFrame, key: str, url: str, payload: str) -> DataFrame:
    """``key``, ``url``, ``payload`` (binary), ``n_bytes``, ``digest`` and ``refers_to`` of every row with a key.

    Of records with equal payloads of SAME_FROM bytes or more, the one of
    smallest key holds the payload and the others refer to it.  A null payload
    counts as empty.  Rows that repeat a key are records of their own, each with
    its own payload.
    """
    rows = (df.where(F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                    F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
            .withColumns({"n_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)}))
    marks = stage(rows.where(F.col("n_bytes") >= SAME_FROM).select("key", "digest"), "payload-digests")
    first = marks.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = marks.join(first, "digest").where("key > refers_to").select("key", "digest", "refers_to").distinct()
    return rows.join(revisits, ["key", "digest"], "left").select(*rows.columns, "refers_to")


def _chunks(payload: Column) -> Column:
    """Structs ``number`` (from 0) and ``data``; an empty payload has one empty chunk."""
    last = F.greatest(F.ceil(F.octet_length(payload) / CHUNK) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0).cast("long"), last),
                       lambda i: F.struct(i.alias("number"), F.substring(payload, (i * CHUNK + 1).cast("int"), F.lit(CHUNK)).alias("data")))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``record_table`` as compressed WARC files into ``folder``; returns ``path`` and ``records`` of each.

    Each attempt of a task writes files of its own, and only those of finished
    tasks are listed: a lost executor leaves no half record behind.
    """
    folder = qualified_path(records.sparkSession, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    rows = records.select("key", "url", "n_bytes", "digest", "refers_to", F.explode(_chunks(payload)).alias("chunk")).select(
        "key", "url", "n_bytes", "digest", "refers_to", "chunk.*")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        files: list[tuple[str, int]] = []
        out, size, n = None, 0, 0
        for batch in batches:
            for r in batch.to_pylist():
                if r["number"] == 0:
                    if out and size >= ARCHIVE:
                        _close(out)
                        files.append((path, n))
                        out = None
                    if not out:
                        path, size, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = gzip.GzipFile(fileobj=store.open_output_stream(path), mode="wb", compresslevel=3)
                    out.write(_head(r, date))
                    n += 1
                out.write(r["data"])
                size += len(r["data"])
                if r["refers_to"] is not None or (r["number"] + 1) * CHUNK >= r["n_bytes"]:
                    out.write(b"\r\n\r\n")
        if out:
            _close(out)
            files.append((path, n))
        yield pa.RecordBatch.from_pydict({"path": pa.array([p for p, _ in files], pa.string()), "records": pa.array([k for _, k in files], pa.int64())})

    listed = stage(rows.mapInArrow(write, "path string, records long"), "archive-list")
    return listed.withColumn("store", F.lit(folder))


def _close(out: gzip.GzipFile) -> None:
    below = out.fileobj
    out.close()
    below.close()


def _head(r: dict, date: str) -> bytes:
    """Everything of a record before its payload."""
    revisit = r["refers_to"] is not None
    url = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in r["url"] or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{r['key']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or f"{_ID}{r['key']}",
        "WARC-Payload-Digest": f"sha256:{r['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(_HTTP) + (0 if revisit else r["n_bytes"])),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{_ID}{r['refers_to']}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "X-Payload-Length": str(r["n_bytes"])}  # of the payload that is stored elsewhere
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + _HTTP


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """Chunk rows of all records in the files listed by ``write_archives``.

    ``key``, ``record_type``, ``refers_to``, ``number``, ``last``, ``n_bytes`` and
    ``digest`` (SHA-256) of the payload up to the end of the chunk, and ``data``.
    A revisit has one row, with size and digest of the payload it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                rows, held = [], 0
                with open_store(r["store"])[0].open_input_stream(r["path"]) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for row in _records(file):
                        held += len(row["data"]) + 200
                        rows.append(row if with_data else row | {"data": None})
                        if held > 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, _CHUNK_ROWS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_ROWS)

    spread = archives.repartition(max(1, archives.count()))  # a task for each file
    return spread.mapInArrow(read, "key long, record_type string, refers_to long, number long, last boolean, n_bytes long, digest string, data binary")


_CHUNK_ROWS = pa.schema([("key", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("number", pa.int64()),
                         ("last", pa.bool_()), ("n_bytes", pa.int64()), ("digest", pa.string()), ("data", pa.binary())])


def _fields(file) -> dict[str, str]:
    fields = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _records(file) -> Iterator[dict]:
    while (version := file.readline()):
        if not version.strip():
            continue  # between two records
        fields = _fields(file)
        left = int(fields["content-length"])
        http = 0
        while (line := file.readline()) != b"\r\n":  # the header of the captured response
            http += len(line)
        left -= http + len(b"\r\n")
        number_of = lambda field: int(fields[field].strip("<>").removeprefix(_ID)) if field in fields else None
        row = {"key": number_of("warc-record-id"), "record_type": fields["warc-type"], "refers_to": number_of("warc-refers-to"), "number": 0}
        if row["refers_to"] is not None:
            yield row | {"last": True, "n_bytes": int(fields["x-payload-length"]), "digest": fields["warc-payload-digest"].partition(":")[2], "data": b""}
            continue
        digest, size = hashlib.sha256(), 0
        while True:
            data = file.read(min(CHUNK, left))
            if len(data) < min(CHUNK, left):
                raise EOFError(f"record {row['key']} ends early")
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield row | {"last": not left, "n_bytes": size, "digest": digest.hexdigest(), "data": data}
            if not left:
                break
            row["number"] += 1
