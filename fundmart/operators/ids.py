"""Consecutive surrogate ids 1..N in a declared order, without numbering all rows in one task.

A global ``row_number()`` moves every row into one partition. Instead the rows are range-partitioned and sorted
on the full order (sampled range bounds split even a heavily repeated leading column, since the bounds cover all
columns), each row's partition and position within it are stored with it in the shared folder so that both
passes below see the very same positions, each partition's row count is taken, and a row's id is the number of
rows in earlier partitions plus its position in its own. The offsets table has one row per partition, a proven bound for its broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.storage import materialize


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with a leading ``name`` column numbering the rows 1..N in ``order_by`` order (nulls first).

    Rows equal in every ``order_by`` column get ids in an arbitrary order among themselves; include all columns
    in ``order_by`` to make that apply only to exact repeats.
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartitionByRange(int(n), *cols).sortWithinPartitions(*cols)
    # The position holds the sort partition in its upper bits; it is stored, so the numbering below does not
    # depend on how the stored rows are split when read back.
    stable = materialize(ordered.withColumn("_pos", F.monotonically_increasing_id()), "ids")
    pid = F.shiftright(F.col("_pos"), 33)
    sizes = stable.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total of earlier partitions is the partition's first id minus one.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid"), 33)
    numbered = stable.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return numbered.select((F.col("_start") + local + F.lit(1)).cast("long").alias(name), *df.columns)
