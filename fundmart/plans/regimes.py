"""Calm and restless times of schemes: where the volatility of weekly returns breaks, found by dynamic programming."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fundmart.plans.style import WEEKS_A_YEAR, weekly_returns
from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Weeks that a time of equal volatility lasts at least.
LEAST_WEEKS = 13
#: Each time has a mean, a variance and a beginning of its own; every one of them must pay for itself by ln(weeks).
FREE_VALUES = 3
#: Smaller variances of weekly returns count as this one, so that prices which don't move have a likelihood.
LEAST_VARIANCE = 1e-10


def best_breaks(returns: np.ndarray, least: int) -> list[int]:
    """Where the parts begin that explain normally distributed returns best, each of at least ``least`` values.

    Minimises the sum of ``size * ln(variance)`` over all parts, plus the price of each part. The best split of the first n returns
    ends with some last part, before which lies the best split of fewer returns.
    """
    n = len(returns)
    if n < 2 * least:
        return [0]
    centred = returns - returns.mean()
    sums, squares = (np.r_[0.0, np.cumsum(values)] for values in (centred, centred * centred))
    price = FREE_VALUES * np.log(n)
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    cost[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        size = end - start
        variance = (squares[end] - squares[start]) / size - ((sums[end] - sums[start]) / size) ** 2
        total = cost[start] + size * np.log(np.maximum(variance, LEAST_VARIANCE)) + price
        begin[end] = np.argmin(total)
        cost[end] = total[begin[end]]
    breaks = [int(begin[n])]
    while breaks[-1]:
        breaks.append(int(begin[breaks[-1]]))
    return breaks[::-1]


def _split(least: int):
    def split(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("friday", ignore_index=True)
        returns = weeks["growth"].to_numpy()
        begin = best_breaks(returns, least)
        end = [*begin[1:], len(returns)]
        rows = {
            "amfi_code": weeks["amfi_code"].iloc[0],
            "regime": np.arange(1, len(begin) + 1),
            "start_date": weeks["friday"].iloc[begin].to_numpy(),
            "end_date": weeks["friday"].iloc[[day - 1 for day in end]].to_numpy(),
            "n_weeks": np.subtract(end, begin),
            "volatility_pct": [returns[a:b].std(ddof=1) * np.sqrt(WEEKS_A_YEAR) * 100 if b - a > 1 else None for a, b in zip(begin, end, strict=True)],
        }
        return pd.DataFrame(rows)

    return split


def volatility_regimes(nav_daily: DataFrame, least_weeks: int = LEAST_WEEKS) -> DataFrame:
    """Times of equal volatility of each scheme, numbered from 1: first and last Friday, weeks and annualised volatility.

    Returns run from Friday to Friday and belong to the later one. A scheme with fewer than twice ``least_weeks`` returns has one time, one
    without returns has none. A scheme's weeks meet in one task; they are bounded by the calendar.
    """
    schema = "amfi_code long, regime int, start_date date, end_date date, n_weeks long, volatility_pct double"
    return weekly_returns(nav_daily, "amfi_code", "nav").groupBy("amfi_code").applyInPandas(_split(least_weeks), schema)
