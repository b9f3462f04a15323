"""Pairwise Pearson correlation of many keyed series over their shared time points.

The time axis is split into chunks. Each chunk computes, with one matrix product per statistic, the partial
sums every pair needs (count, Σx, Σy, Σx², Σy², Σxy over the points both series have); the partial sums are then
added per pair. No row is ever emitted per (pair, time point), so the cost is K² per chunk rather than per
time point, and each task only holds its chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Variances below this fraction of the raw second moment are rounding noise of a constant series.
_CONSTANT_TOLERANCE = 1e-12


def _partial_sums(key: str, time: str, value: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot(index=time, columns=key, values=value)
        codes = wide.columns.to_numpy()
        x = wide.to_numpy(dtype="float64")
        present = ~np.isnan(x)
        x0 = np.where(present, x, 0.0)
        m = present.astype("float64")
        n = m.T @ m
        sx = x0.T @ m
        sxx = (x0 * x0).T @ m
        sxy = x0.T @ x0
        ia, ib = np.triu_indices(len(codes))
        keep = n[ia, ib] > 0
        ia, ib = ia[keep], ib[keep]
        return pd.DataFrame(
            {
                "a": codes[ia],
                "b": codes[ib],
                "n": n[ia, ib].astype("int64"),
                "sx": sx[ia, ib],
                "sy": sx[ib, ia],
                "sxx": sxx[ia, ib],
                "syy": sxx[ib, ia],
                "sxy": sxy[ia, ib],
            }
        )

    return run


def pairwise_correlation(
    df: DataFrame, key: str, time: str, value: str, chunks: int | None = None
) -> DataFrame:
    """Correlation of every ordered pair of series ``(a, b, n, correlation)``, diagonal included.

    ``df`` holds one row per key and time point with a non-null value. ``correlation`` is null when a pair
    shares fewer than two points or either series is constant over them.
    """
    key_type = df.schema[key].dataType.simpleString()
    n_chunks = chunks or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    chunked = df.select(key, time, value).withColumn("_chunk", F.pmod(F.hash(time), F.lit(n_chunks)))
    schema = f"a {key_type}, b {key_type}, n long, sx double, sy double, sxx double, syy double, sxy double"
    partial = chunked.groupBy("_chunk").applyInPandas(_partial_sums(key, time, value), schema)
    totals = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    n = F.col("n").cast("double")
    var_a = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_b = F.col("syy") - F.col("sy") * F.col("sy") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    flat_a = var_a <= F.lit(_CONSTANT_TOLERANCE) * F.col("sxx")
    flat_b = var_b <= F.lit(_CONSTANT_TOLERANCE) * F.col("syy")
    corr = F.when((F.col("n") >= 2) & ~flat_a & ~flat_b, cov / F.sqrt(var_a * var_b))
    # Clamp rounding overshoot to the valid range.
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))
    upper = totals.select("a", "b", "n", corr.alias("correlation"))
    lower = upper.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "n", "correlation"
    )
    return upper.unionByName(lower)
