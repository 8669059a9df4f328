"""Access to the input tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..runtime import ship_package


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; ``columns`` narrows the scan."""
    ship_package(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df
