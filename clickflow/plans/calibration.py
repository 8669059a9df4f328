"""Calibration of click probabilities: isotonic regression on observed clicks, in mergeable blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..spec import LABEL
from .profiling import impressions, labelled

_BLOCK = "run_id string, low double, high double, n double, clicks double"


def pool(low: np.ndarray, high: np.ndarray, n: np.ndarray, clicks: np.ndarray) -> list[tuple]:
    """Join neighbouring blocks, sorted by ``low``, until the click rate rises from each to the next."""
    pooled: list[tuple] = []
    for block in zip(low.tolist(), high.tolist(), n.tolist(), clicks.tolist()):
        while pooled and pooled[-1][3] * block[2] >= block[3] * pooled[-1][2]:
            a, _, m, c = pooled.pop()
            block = (a, block[1], m + block[2], c + block[3])
        pooled.append(block)
    return pooled


def _pool_runs(table: pa.Table | pa.RecordBatch) -> pa.Table:
    """Pool the sorted blocks of each run in ``table``."""
    frame = table.to_pandas()
    rows = [(run, *block) for run, g in frame.groupby("run_id", sort=False)
            for block in pool(*(g[c].to_numpy() for c in ("low", "high", "n", "clicks")))]
    columns = list(zip(*rows)) if rows else [[]] * 5
    return pa.table(dict(zip(("run_id", "low", "high", "n", "clicks"), columns)),
                    schema=pa.schema([("run_id", pa.string()), *[(c, pa.float64()) for c in ("low", "high", "n", "clicks")]]))


def isotonic_blocks(fitting: DataFrame) -> DataFrame:
    """Blocks of equal fitted value, by ``run_id``, of rows ``(run_id, p, label)``: the least-squares non-decreasing fit.

    Pooling neighbours inside a part of the sorted rows never spoils the whole fit.
    So every part is pooled by itself, however many rows one run has, and a run's
    last step sees only what is left: strictly rising click rates, of which ``N``
    rows can have no more than about ``N ** (2 / 3)``.
    """
    counts = fitting.groupBy("run_id", "p").agg(F.count("*").cast("double").alias("n"), F.sum(F.col("label").cast("double")).alias("clicks"))
    parts = counts.select("run_id", F.col("p").alias("low"), F.col("p").alias("high"), "n", "clicks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pool_runs(batch).to_batches()

    parts = parts.repartitionByRange("run_id", "low").sortWithinPartitions("run_id", "low").mapInArrow(run, _BLOCK)
    return parts.groupBy("run_id").applyInArrow(lambda table: _pool_runs(table.sort_by("low")), _BLOCK)


def calibrate(scored: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``calibrated``: the fitted value at ``p``, linear between fitted probabilities and constant beyond them.

    It is null where ``p`` is null, NaN or outside [0, 1], and for runs without a fit.
    """
    runs: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    frame = blocks.orderBy("run_id", "low").toPandas()  # see isotonic_blocks for its bounded size
    for run, g in frame.groupby("run_id"):
        runs[run] = g[["low", "high"]].to_numpy().ravel(), np.repeat(g["clicks"].to_numpy() / g["n"].to_numpy(), 2)
    shared = scored.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("double")
    def value(run_ids: pd.Series, ps: pd.Series) -> pd.Series:
        p = ps.to_numpy(dtype=float, na_value=np.nan)
        out = np.full(len(p), np.nan)
        for run in run_ids.unique():
            if run in shared.value:
                at = (run_ids == run).to_numpy() & (p >= 0) & (p <= 1)
                out[at] = np.interp(p[at], *shared.value[run])
        return pd.Series(out)

    return scored.withColumn("calibrated", value("run_id", "p"))


def run_calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's predictions with their probabilities corrected to the click rates observed."""
    scored = read_table(spark, data_dir, "predictions", ["run_id", "row_id", "p"]).dropDuplicates(["run_id", "row_id"])
    clicks = labelled(impressions(spark, data_dir, ["row_id", LABEL])).dropDuplicates(["row_id"])
    fitting = scored.where(F.col("p").between(0, 1) & ~F.isnan("p")).join(clicks, "row_id").select("run_id", "p", F.col(LABEL).alias("label"))
    return calibrate(scored, isotonic_blocks(fitting)).select("run_id", "row_id", "p", "calibrated")
