"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage.  Where it is unset, the
    folder given to ``setCheckpointDir`` counts; local mode (tests, notebooks)
    falls back to a new temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="clickflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/clickflow/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open local paths."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def bounded_rows(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it has at most ``limit`` rows, else ``None``.

    Stops reading after ``limit + 1`` rows, so the check stays cheap.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is checked to be small."""
    return F.broadcast(df) if bounded_rows(df, max_rows) is not None else df


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (UDFs, data sources, training).

    Installed deployments already have it on every executor; otherwise the
    package is zipped once per Spark context and shipped with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    import importlib.util
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    spec = importlib.util.find_spec("clickflow")
    if spec is None or "site-packages" in (spec.origin or ""):
        return
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    # The archive goes to the shared folder, from where Spark serves it to executors.
    archive = f"{qualified_path(spark, work_path(spark, 'package'))}/clickflow.zip"
    write_bytes(archive, buf.getvalue())
    sc.addPyFile(archive)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark resolves it against."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", files.makeQualified(target).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def open_store(path: str):
    """File system and path within it for a qualified path; works in tasks, too."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), local_path(path))


def write_bytes(path: str, data: bytes) -> None:
    """Write a small file to a qualified path."""
    fs, p = open_store(path)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(p) as f:
        f.write(data)


def estimated_bytes(df: DataFrame) -> int | None:
    """Optimizer's size estimate of ``df`` (no job runs)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def spread(df: DataFrame, factor: int = 2, source: DataFrame | None = None) -> DataFrame:
    """Round-robin ``df`` over ``factor`` tasks per core before Python-heavy work when
    its input arrives in fewer splits than cores (a few large files).

    ``source`` is the plain scan ``df`` derives from; its split count is cheap to
    read.  Without it the optimizer's size estimate decides.  Inputs that already
    come in many splits are left as they are, so large data gets no extra shuffle.
    """
    sc = df.sparkSession.sparkContext
    if source is not None:
        few = source.rdd.getNumPartitions() < sc.defaultParallelism
    else:
        split = int(str(df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes", "134217728")).rstrip("b"))
        size = estimated_bytes(df)
        few = size is not None and size < split * sc.defaultParallelism
    return df.repartition(sc.defaultParallelism * factor) if few else df
