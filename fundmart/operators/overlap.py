"""Pairwise overlap of weighted item sets: for every pair of keys sharing an item within a group, the number of
shared items and the sum over shared items of the smaller of the two weights.

A self-join on the item would emit one row per (pair, item) and put every pair of a popular item into one task.
Instead the keys are hashed into ``blocks`` blocks and each row is sent to the ``blocks`` block pairs its key
takes part in. One task then holds two blocks of one group and computes all their pairs with numpy, emitting
only one row per overlapping pair. Work per task is bounded by the block size, not by the popularity of an item.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Keys per block: a task compares at most two blocks, so at most this many squared pairs.
DEFAULT_KEYS_PER_BLOCK = 512


def _pair_kernel(group_cols: list[str], key: str, item: str, weight: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
        group_values = {c: pdf[c].iloc[0] for c in group_cols}
        side_a = pdf[pdf["_blk"] == bi]
        side_b = side_a if bi == bj else pdf[pdf["_blk"] == bj]
        keys_a = np.sort(side_a[key].unique())
        keys_b = np.sort(side_b[key].unique())
        pos_a = pd.Series(np.arange(len(keys_a)), index=keys_a)
        pos_b = pd.Series(np.arange(len(keys_b)), index=keys_b)
        common = np.zeros((len(keys_a), len(keys_b)), dtype="int64")
        overlap = np.zeros((len(keys_a), len(keys_b)), dtype="float64")
        grouped_b = {k: g for k, g in side_b.groupby(item, sort=False)}
        for it, ga in side_a.groupby(item, sort=False):
            gb = grouped_b.get(it)
            if gb is None:
                continue
            ia = pos_a[ga[key].to_numpy()].to_numpy()
            ib = pos_b[gb[key].to_numpy()].to_numpy()
            wa = ga[weight].to_numpy(dtype="float64")
            wb = gb[weight].to_numpy(dtype="float64")
            common[np.ix_(ia, ib)] += 1
            overlap[np.ix_(ia, ib)] += np.minimum.outer(wa, wb)
        ra, rb = np.nonzero(common)
        code_a, code_b = keys_a[ra], keys_b[rb]
        keep = code_a < code_b if bi == bj else np.ones(len(ra), dtype=bool)
        lo = np.minimum(code_a, code_b)[keep]
        hi = np.maximum(code_a, code_b)[keep]
        out = pd.DataFrame(
            {
                **{c: pd.Series([v] * len(lo), dtype="object") for c, v in group_values.items()},
                "code_a": lo,
                "code_b": hi,
                "common": common[ra, rb][keep],
                "overlap": overlap[ra, rb][keep],
            }
        )
        return out

    return run


def pairwise_overlap(
    df: DataFrame,
    group: list[str],
    key: str,
    item: str,
    weight: str,
    blocks: int | None = None,
    keys_per_block: int = DEFAULT_KEYS_PER_BLOCK,
) -> DataFrame:
    """``(*group, code_a, code_b, common, overlap)`` for every pair ``code_a < code_b`` sharing an item.

    ``df`` holds one row per (group, key, item) with a non-null ``weight``. ``blocks`` defaults to the number of
    distinct keys divided by ``keys_per_block`` (one driver-side count of distinct keys).
    """
    if blocks is None:
        n_keys = df.select(key).distinct().count()
        blocks = max(1, math.ceil(n_keys / keys_per_block))
    blk = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    rows = df.select(*group, key, item, weight, blk.alias("_blk"))
    paired = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_j"))
    spread = paired.select(
        *group,
        key,
        item,
        weight,
        "_blk",
        F.least("_blk", "_j").alias("_bi"),
        F.greatest("_blk", "_j").alias("_bj"),
    )
    key_type = df.schema[key].dataType.simpleString()
    group_ddl = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in group)
    schema = f"{group_ddl}, code_a {key_type}, code_b {key_type}, common long, overlap double"
    return spread.groupBy(*group, "_bi", "_bj").applyInPandas(_pair_kernel(group, key, item, weight), schema)
