"""Relational building blocks used across the jobs: fund lookups, key filters, stacking and top-k.

All are plain DataFrame operations; Spark chooses the join strategy from the sizes it sees (a small fund
dimension is broadcast, a large one shuffled), and adaptive execution revisits that choice at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_fund(fact: DataFrame, funds: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach fund-dimension ``columns`` to ``fact`` by ``amfi_code``; with ``inner`` facts without a fund drop
    out. Columns of ``fact`` with the same names are replaced by the fund's."""
    attrs = funds.select("amfi_code", *columns)
    return fact.drop(*[c for c in columns if c in fact.columns]).join(attrs, "amfi_code", how)


def select_by_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi-join: no columns added, no rows repeated)."""
    return df.join(keys, on, "left_semi")


def drop_by_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys`` (an anti-join)."""
    return df.join(keys, on, "left_anti")


def key_difference(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``left`` that ``right`` lacks."""
    lk = left.select(key).where(F.col(key).isNotNull()).distinct()
    return lk.join(right.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping repeated rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (include a unique key last to break ties). Spark plans this as a
    distributed top-k: each task keeps its own k best rows and only those meet."""
    return df.orderBy(*order).limit(k)
