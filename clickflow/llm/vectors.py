"""Helpers for columns of embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is non-null, non-zero and has finite components only."""
    value = lambda x: x.cast("double")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(value(x)) | (F.abs(value(x)) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_size(df: DataFrame, vector: str) -> int:
    """The most frequent number of components (ties: the smaller); 0 without rows."""
    first = df.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
