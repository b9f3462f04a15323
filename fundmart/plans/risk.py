"""What each investor could lose in one day: today's holdings replayed over every past trading day."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions.dates import parse_date
from fundmart.functions.numeric import is_valid_price
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

#: Share of the trading days, in percent, on which losses may exceed the value at risk.
TAIL_PCT = 5
#: Positions that one task replays, and those it replays at once.
POSITIONS_PER_BLOCK, POSITIONS_AT_ONCE = 5_000_000, 4_000
LOSSES = "investor_id string, value_inr double, var_95_inr double, shortfall_inr double, worst_loss_inr double, worst_day int"


def _losses(positions: pd.DataFrame, growth: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Figures of the investors of ``positions``, whose rows stand together; ``scheme`` is their row in ``growth``."""
    n_days = growth.shape[1]
    first = np.flatnonzero(positions["investor_id"].ne(positions["investor_id"].shift()).to_numpy())
    for own in np.split(first, np.flatnonzero(np.diff(first // POSITIONS_AT_ONCE)) + 1):
        if not len(own):
            continue
        following = np.searchsorted(first, own[-1], side="right")
        part = positions[own[0] : first[following] if following < len(first) else len(positions)]
        value = part["value_inr"].to_numpy()
        starts = own - own[0]
        loss = np.add.reduceat(-value[:, None] * growth[part["scheme"]], starts, axis=0)
        limit = -np.sort(-loss, axis=1)[:, n_days * TAIL_PCT // 100]
        tail = loss >= limit[:, None]
        rows = {"investor_id": part["investor_id"].to_numpy()[starts], "value_inr": np.add.reduceat(value, starts), "var_95_inr": limit}
        rows |= {"shortfall_inr": (loss * tail).sum(axis=1) / tail.sum(axis=1), "worst_loss_inr": loss.max(axis=1)}
        rows["worst_day"] = loss.argmax(axis=1).astype("int32")
        yield pa.RecordBatch.from_pydict({name: pa.array(values, from_pandas=True) for name, values in rows.items()})


def _replay(n_days: int, n_schemes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replays one block: first come the returns of all schemes in order of their codes, then the positions by investor.

    Returns are held once, as one number per scheme and day; positions pass through in batches.
    """

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Schemes without any return use the last row, which holds none.
        growth, codes, known = np.zeros((n_schemes + 1, n_days)), np.full(n_schemes + 1, np.iinfo("int64").max), 0
        waiting = None
        for batch in batches:
            is_move = batch.column("days").is_valid()
            moves = batch.filter(is_move)
            if len(moves):
                days = moves.column("days")
                rows = np.repeat(np.arange(known, known + len(moves)), np.diff(days.offsets.to_numpy()))
                growth[rows, days.flatten().to_numpy()] = moves.column("growth").flatten().to_numpy(zero_copy_only=False)
                codes[known : known + len(moves)] = moves.column("amfi_code").to_numpy()
                known += len(moves)
            if len(moves) == len(batch):
                continue
            positions = batch.select(["investor_id", "amfi_code", "value_inr"]).filter(pc.invert(is_move)).to_pandas()
            at = np.searchsorted(codes, positions["amfi_code"].to_numpy())
            positions["scheme"] = np.where(codes[at] == positions["amfi_code"].to_numpy(), at, n_schemes)
            if waiting is not None:
                positions = pd.concat([waiting, positions], ignore_index=True)
            # The last investor's positions may go on in the next batch.
            last = np.flatnonzero(positions["investor_id"].ne(positions["investor_id"].shift()).to_numpy())[-1]
            yield from _losses(positions[:last], growth)
            waiting = positions[last:].reset_index(drop=True)
        if waiting is not None:
            yield from _losses(waiting, growth)

    return replay


def investor_value_at_risk(portfolio: DataFrame, raw_nav: DataFrame, nav_daily: DataFrame) -> DataFrame:
    """Value at risk, expected shortfall and worst day of every investor with holdings.

    Investors are dealt over blocks, and each block gets the returns of all schemes, one list per scheme. These lists grow with
    the calendar and the number of schemes, not with transactions, and only they are held in memory. Without two trading days there is nothing to replay, and no row.
    """
    spark = portfolio.sparkSession
    dates = raw_nav.where(is_valid_price("nav")).select(parse_date("nav_date").alias("date")).distinct().orderBy("date").collect()
    if len(dates) < 2:
        dates = []
    days = [(row.date, before.date, n) for n, (before, row) in enumerate(zip(dates, dates[1:], strict=False))]
    trading = spark.createDataFrame(days, "date date, before date, day int")
    earlier = nav_daily.select("amfi_code", F.col("date").alias("before"), F.col("nav").alias("nav_before"))
    moved = nav_daily.join(trading, "date").join(earlier, ["amfi_code", "before"])
    moves = moved.groupBy("amfi_code").agg(F.sort_array(F.collect_list(F.struct("day", (F.col("nav") / F.col("nav_before") - 1).alias("growth")))).alias("all"))

    if not days:
        return spark.createDataFrame([], LOSSES.replace("worst_day int", "worst_date date"))

    moves = materialize(moves.select("amfi_code", F.col("all.day").alias("days"), F.col("all.growth").alias("growth")), "scheme_returns")
    held = materialize(portfolio.where("value_inr > 0").select("investor_id", "amfi_code", "value_inr"), "positions")
    blocks = max(spark.sparkContext.defaultParallelism, 1 + held.count() // POSITIONS_PER_BLOCK)
    positions = held.withColumn("block", F.pmod(F.xxhash64("investor_id"), F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = moves.withColumn("block", every_block).unionByName(positions, allowMissingColumns=True)
    dealt = rows.repartitionById(blocks, "block").sortWithinPartitions(F.col("days").isNull(), "investor_id", "amfi_code")
    losses = dealt.drop("block").mapInArrow(_replay(len(days), moves.count()), LOSSES)
    return losses.join(trading.select(F.col("day").alias("worst_day"), F.col("date").alias("worst_date")), "worst_day").drop("worst_day")
