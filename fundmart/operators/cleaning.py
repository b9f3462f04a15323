"""Counting rows that a cleaning step rejects or defaults, while the data passes by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_counts(df: DataFrame, observation: Observation | None, **conditions: Column) -> DataFrame:
    """Count rows meeting each condition while the data passes by, without an extra scan.

    The counts are available from ``observation.get`` once an action has run on the returned frame.
    """
    if observation is None:
        return df
    return df.observe(observation, *[F.count_if(cond).alias(name) for name, cond in conditions.items()])
