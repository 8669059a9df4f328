"""Spark data source for checksummed ``Example`` record files.

Writing: one file per task (and per value of an optional ``partitionBy``
column, as ``<col>=<value>/`` folders).  Files are written under a hidden
staging folder and only published by the job commit on the driver, so a
failed or retried task never leaves a partial file behind.

Reading: one input partition per file (record files do not split).  Every
length and payload checksum is verified; a field whose number of values
differs from the spec is an error; an absent field takes its default
repeated ``len`` times.  The ``fields`` option narrows decoding to a subset.

Usage::

    register(spark)
    df.write.format("records").mode("append").option("partitionBy", "fold").save(path)
    spark.read.format("records").option("spec", spec_json(spec)).load(path)
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

from . import records

SUFFIX = ".records"

# Record field type names and their Spark types.
SPARK_TYPES = {"int64": LongType(), "float32": FloatType(), "string": StringType()}


def spec_json(spec: list[tuple[str, str, int, object]]) -> str:
    """Serialise ``[(name, dtype, len, default)]`` for the ``spec`` read option."""
    return json.dumps([list(s) for s in spec])


def spec_schema(spec) -> StructType:
    fields = []
    for name, dtype, length, _ in spec:
        t = SPARK_TYPES[dtype]
        fields.append(StructField(name, t if int(length) == 1 else ArrayType(t), True))
    return StructType(fields)


def _filesystem(path: str):
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return pafs.LocalFileSystem(), path


@dataclass
class FileCommit(WriterCommitMessage):
    staged: list
    final: list


def _kind(arrow_type) -> str:
    if pa.types.is_integer(arrow_type):
        return "int64"
    if pa.types.is_floating(arrow_type):
        return "float"
    return "bytes"


class RecordWriter(DataSourceArrowWriter):
    def __init__(self, options, schema):
        self.path = options["path"].rstrip("/")
        self.part_col = options.get("partitionBy")
        self.job = options.get("job_id") or uuid.uuid4().hex

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        tag = f"{ctx.partitionId():05d}-{ctx.attemptNumber()}" if ctx else uuid.uuid4().hex
        fs, root = _filesystem(self.path)
        staging = f"{root}/_staging/{self.job}"
        fs.create_dir(staging, recursive=True)
        streams, staged, final = {}, [], []
        try:
            for batch in iterator:
                columns = [(c, _kind(batch.schema.field(c).type), batch[c]) for c in batch.schema.names if c != self.part_col]
                parts = batch[self.part_col].to_pylist() if self.part_col else [None] * batch.num_rows
                by_part = {}
                for part, payload in zip(parts, records.encode_examples(columns)):
                    by_part.setdefault(part, []).append(payload)
                for part, payloads in by_part.items():
                    if part not in streams:
                        name = f"part-{tag}{SUFFIX}"
                        sub = f"{self.part_col}={part}/" if self.part_col else ""
                        s_path = f"{staging}/{sub.replace('/', '__')}{name}"
                        streams[part] = fs.open_output_stream(s_path)
                        staged.append(s_path)
                        final.append(f"{root}/{sub}{name}")
                    streams[part].write(records.frame(payloads))
        finally:
            for s in streams.values():
                s.close()
        return FileCommit(staged=staged, final=final)

    def commit(self, messages):
        fs, root = _filesystem(self.path)
        for m in messages:
            if m is None:
                continue
            for s, f in zip(m.staged, m.final):
                fs.create_dir(f.rsplit("/", 1)[0], recursive=True)
                fs.move(s, f)
        self._drop_staging(fs, root)

    def _drop_staging(self, fs, root):
        # The staging folders were made by this job; the shared parent goes once it is empty.
        fs.delete_dir(f"{root}/_staging/{self.job}")
        if not fs.get_file_info(_selector(f"{root}/_staging")):
            fs.delete_dir(f"{root}/_staging")

    def abort(self, messages):
        fs, root = _filesystem(self.path)
        try:
            self._drop_staging(fs, root)
        except OSError:
            pass


def _selector(root):
    import pyarrow.fs as pafs

    return pafs.FileSelector(root, recursive=True, allow_not_found=True)


class FilePartition(InputPartition):
    def __init__(self, path):
        self.path = path


class RecordReader(DataSourceReader):
    def __init__(self, options, schema):
        self.path = options["path"].rstrip("/")
        self.spec = [tuple(s) for s in json.loads(options["spec"])]
        wanted = options.get("fields")
        if wanted:
            keep = set(json.loads(wanted))
            self.spec = [s for s in self.spec if s[0] in keep]
        self.verify = options.get("verify", "true").lower() != "false"
        self.batch_rows = int(options.get("batchRows", "4096"))
        self.memo = {}

    def partitions(self):
        fs, root = _filesystem(self.path)
        files = sorted(i.path for i in fs.get_file_info(_selector(root))
                       if i.path.endswith(SUFFIX) and "/_staging/" not in i.path)
        return [FilePartition(f) for f in files]

    def read(self, partition):
        fs, _ = _filesystem(self.path)
        with fs.open_input_stream(partition.path) as f:
            for payloads in records.read_payloads(f, self.verify):
                yield from self._batches(partition, payloads)

    def _batches(self, partition, payloads):
        wanted = {s[0] for s in self.spec}
        arrow_schema = pa.schema([pa.field(n, _arrow_type(t, int(ln))) for n, t, ln, _ in self.spec])
        for start in range(0, len(payloads), self.batch_rows):
            cols = {s[0]: [] for s in self.spec}
            for p in payloads[start:start + self.batch_rows]:
                ex = records.decode_example(p, wanted, self.memo)
                for name, dtype, length, default in self.spec:
                    length = int(length)
                    got = ex.get(name)
                    if got is None or got[0] is None:
                        values = [_default(dtype, default)] * length
                    else:
                        values = got[1]
                        if len(values) != length:
                            raise ValueError(f"{partition.path}: field {name} has {len(values)} values, "
                                             f"expected {length}")
                        if dtype == "string":
                            values = [v.decode("utf-8") for v in values]
                    cols[name].append(values[0] if length == 1 else values)
            yield pa.RecordBatch.from_arrays([pa.array(cols[n], type=f.type) for n, f in
                                              zip(cols, arrow_schema)], schema=arrow_schema)


def _arrow_type(dtype: str, length: int):
    t = {"int64": pa.int64(), "float32": pa.float32(), "string": pa.string()}[dtype]
    return t if length == 1 else pa.list_(t)


def _default(dtype: str, default):
    if dtype == "string":
        return "" if default is None else str(default)
    if dtype == "int64":
        return int(float(default or 0))
    return float(default or 0)


class RecordDataSource(DataSource):
    """Checksummed ``Example`` record files (``format("records")``)."""

    @classmethod
    def name(cls):
        return "records"

    def schema(self):
        if "spec" not in self.options:
            raise ValueError("reading records needs the 'spec' option")
        spec = [tuple(s) for s in json.loads(self.options["spec"])]
        wanted = self.options.get("fields")
        if wanted:
            keep = set(json.loads(wanted))
            spec = [s for s in spec if s[0] in keep]
        return spec_schema(spec)

    def reader(self, schema):
        return RecordReader(self.options, schema)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("record files are only added, never replaced: use mode append and a new folder")
        return RecordWriter(self.options, schema)


def register(spark: SparkSession) -> None:
    from ..runtime import ship_package

    ship_package(spark)
    spark.dataSource.register(RecordDataSource)
