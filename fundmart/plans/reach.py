"""How many investors each scheme reaches over any span of months, from stored sketches instead of transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions.dates import month_start

# Each sketch has two to the power of this many registers: at most 4 KB, with a standard error of 1.6 %.
LOG_REGISTERS = 12


def investor_sketches(valid_tx: DataFrame) -> DataFrame:
    """A sketch of the investors of every scheme and month: (amfi_code, month, sketch).

    Sketches are small and can be merged, so a table of them answers for any span without reading transactions again.
    """
    sketch = F.hll_sketch_agg("investor_id", F.lit(LOG_REGISTERS)).alias("sketch")
    return valid_tx.groupBy("amfi_code", month_start("transaction_date").alias("month")).agg(sketch)


def investors_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Approximate distinct investors per scheme over the months from ``first`` to ``last``, both included."""
    own = sketches.where(F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last)))
    return own.groupBy("amfi_code").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("investors"))


def trailing_investors(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Approximate distinct investors of each month, and of the ``months`` months that end with it.

    A scheme has a row for every month up to the latest of the table in whose span anyone transacted. Each sketch is sent to all
    spans that it belongs to, so the work grows with schemes and months only.
    """
    latest = sketches.agg(F.max("month")).scalar()
    ends = F.sequence("month", F.least(F.add_months("month", months - 1), latest), F.expr("INTERVAL 1 MONTH"))
    spread = sketches.select("amfi_code", F.explode(ends).alias("end"), "month", "sketch")
    own = F.max(F.when(F.col("month") == F.col("end"), F.hll_sketch_estimate("sketch")))
    return spread.groupBy("amfi_code", F.col("end").alias("month")).agg(
        F.coalesce(own, F.lit(0)).alias("investors"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_investors")
    )
