"""What schemes really invest like: the mix of market indices whose weekly returns follow a scheme's best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.numeric import is_valid_price
from fundmart.operators.timeseries import fill_daily
from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

LEAST_WEEKS = 52
WEEKS_A_YEAR = 52
FRIDAY = 4


def nearest_mix(distances: np.ndarray) -> np.ndarray:
    """Shares, none negative and 1 in sum, that make the weighted sum of the columns of ``distances`` shortest.

    Wolfe's method: solve for the columns in use as if shares could be negative, step back to where the first one would
    become so and drop it, and take in the column that shortens the sum most, until none does.
    """
    gram = distances.T @ distances
    scale = max(float(np.trace(gram)), 1e-300)
    gram = gram / scale
    n = len(gram)
    shares = np.zeros(n)
    used = [int(np.argmin(np.diag(gram)))]
    shares[used] = 1.0
    for _ in range(20 * n):
        slope = gram @ shares
        best = int(np.argmin(slope))
        if slope[best] >= shares @ slope - 1e-13 or best in used:
            break
        used.append(best)
        while True:
            k = len(used)
            system = np.ones((k + 1, k + 1))
            system[:k, :k], system[k, k] = gram[np.ix_(used, used)], 0
            wanted = np.linalg.lstsq(system, np.r_[np.zeros(k), 1.0], rcond=None)[0][:k]
            if (wanted > 0).all():
                shares[used] = wanted
                break
            now = shares[used]
            low = np.flatnonzero(wanted <= 0)
            steps = now[low] / np.maximum(now[low] - wanted[low], 1e-300)
            shares[used] = now + steps.min() * (wanted - now)
            gone = used.pop(int(low[np.argmin(steps)]))
            shares[gone] = 0.0
    return shares / shares.sum()


def _mix(weeks: pd.DataFrame) -> pd.DataFrame:
    gaps = weeks["growth"].to_numpy()[:, None] - np.stack(weeks["returns"])
    gaps -= gaps.mean(axis=0)
    shares = nearest_mix(gaps)
    error = float(np.std(gaps @ shares, ddof=1)) * np.sqrt(WEEKS_A_YEAR) * 100
    found = {"index_name": list(weeks["names"].iloc[0]), "weight_pct": 100 * shares, "tracking_error_pct": error, "n_weeks": len(weeks)}
    return pd.DataFrame({"amfi_code": weeks["amfi_code"].iloc[0], **found})


def weekly_returns(daily: DataFrame, key: str, value: str) -> DataFrame:
    """Return from one Friday to the next: (key, friday, growth)."""
    order = Window.partitionBy(key).orderBy("date")
    fridays = daily.where(F.weekday("date") == FRIDAY)
    return fridays.select(key, F.col("date").alias("friday"), (F.col(value) / F.lag(value).over(order) - 1).alias("growth")).where("growth IS NOT NULL")


def scheme_style_mix(nav_daily: DataFrame, benchmarks: DataFrame, least_weeks: int = LEAST_WEEKS) -> DataFrame:
    """Share of every index in each scheme's mix, with the tracking error that remains.

    ``benchmarks`` has date, index_name and close_value. Only weeks that all indices have count. A scheme's weeks meet in one
    task; they are bounded by the calendar.
    """
    closes = benchmarks.where(is_valid_price("close_value")).select("index_name", "date", "close_value")
    returns = weekly_returns(fill_daily(closes, "index_name", "date", ["close_value"]), "index_name", "close_value")
    pairs = F.array_sort(F.collect_list(F.struct("index_name", "growth")))
    weeks = returns.groupBy("friday").agg(pairs.alias("all")).where(F.size("all") == closes.agg(F.count_distinct("index_name")).scalar())
    weeks = weeks.select("friday", F.col("all.index_name").alias("names"), F.col("all.growth").alias("returns"))
    known = weekly_returns(nav_daily, "amfi_code", "nav").join(weeks, "friday")
    known = known.withColumn("n_weeks", F.count(F.lit(1)).over(Window.partitionBy("amfi_code"))).where(F.col("n_weeks") >= least_weeks)
    schema = "amfi_code long, index_name string, weight_pct double, tracking_error_pct double, n_weeks long"
    return known.groupBy("amfi_code").applyInPandas(_mix, schema)
