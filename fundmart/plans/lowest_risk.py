"""The calmest mix of the schemes of one kind: shares that would have made its weekly returns vary least."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.plans.style import WEEKS_A_YEAR, nearest_mix, weekly_returns
from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Weeks that are looked back on, and days by which a scheme's last price may trail the latest one of all.
WEEKS, GRACE_DAYS = 104, 5


def _calmest(schemes: pd.DataFrame) -> pd.DataFrame:
    schemes = schemes.sort_values("amfi_code", ignore_index=True)
    returns = np.stack(schemes["returns"], axis=1)
    returns = returns - returns.mean(axis=0)
    shares = nearest_mix(returns)
    yearly = np.sqrt(WEEKS_A_YEAR) * 100
    figures = {"weight_pct": 100 * shares, "volatility_pct": returns.std(axis=0, ddof=1) * yearly}
    return schemes[["sub_category", "amfi_code"]].assign(**figures, mix_volatility_pct=float((returns @ shares).std(ddof=1) * yearly))


def lowest_risk_mix(nav_daily: DataFrame, funds: DataFrame, weeks: int = WEEKS, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per sub-category the share of each scheme in the mix with the smallest standard deviation of weekly returns.

    Shares are 0 or more, sum to 100 and are kept constant. Returns run from Friday to Friday. A scheme takes part if it has a return in each of
    the last ``weeks`` weeks, which end ``grace_days`` before the latest price of all schemes. Schemes without a sub-category are
    left out; a scheme that is alone in its own has all of it. Volatilities are annualised.

    Each scheme's returns become one row of fixed length, so what meets in a task grows with the schemes of a sub-category only.
    """
    latest = F.date_sub(nav_daily.agg(F.max("date")).scalar(), grace_days)
    recent = nav_daily.where((F.col("date") <= latest) & (F.col("date") > F.date_sub(latest, 7 * (weeks + 1))))
    growth = F.sort_array(F.collect_list(F.struct("friday", "growth")))["growth"]
    schemes = weekly_returns(recent, "amfi_code", "nav").groupBy("amfi_code").agg(growth.alias("returns")).where(F.size("returns") == weeks)
    kinds = funds.where("sub_category IS NOT NULL").select("amfi_code", "sub_category").distinct()
    schema = "sub_category string, amfi_code long, weight_pct double, volatility_pct double, mix_volatility_pct double"
    return schemes.join(kinds, "amfi_code").groupBy("sub_category").applyInPandas(_calmest, schema)
