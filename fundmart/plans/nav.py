"""Price-history analytics: coverage gaps, stale schemes, jumps, trailing returns, risk and benchmark fit.

"Valid prices" are the raw prices that are not null, not NaN and greater than 0, one per scheme and day.
Every per-scheme window is partitioned by scheme and spans at most the scheme's own days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.numeric import is_valid_price, lenient_double

TRADING_DAYS_PER_YEAR = 252


def nav_gap_report(valid: DataFrame) -> DataFrame:
    """Per scheme: first and last valid day, valid days, days the filled series carries, longest gap."""
    w = Window.partitionBy("amfi_code").orderBy("date")
    gaps = valid.select("amfi_code", "date", (F.datediff("date", F.lag("date").over(w)) - 1).alias("_gap"))
    agg = gaps.groupBy("amfi_code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("valid_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    filled = (F.datediff("last_date", "first_date") + 1 - F.col("valid_days")).cast("long")
    return agg.select(
        "amfi_code", "first_date", "last_date", "valid_days", filled.alias("filled_days"), "longest_gap_days"
    )


def stale_schemes(valid: DataFrame, funds: DataFrame, grace_days: int = 5) -> DataFrame:
    """Fund-master schemes whose last valid price is more than ``grace_days`` before the latest price day of
    all schemes, or that have no valid price at all."""
    last = valid.groupBy("amfi_code").agg(F.max("date").alias("last_nav_date"))
    as_of = valid.agg(F.max("date")).scalar()
    joined = funds.select("amfi_code", "scheme_name").join(last, "amfi_code", "left")
    stale = joined.where(
        F.col("last_nav_date").isNull() | (F.col("last_nav_date") < F.date_sub(as_of, grace_days))
    )
    return stale.select(
        "amfi_code",
        "scheme_name",
        "last_nav_date",
        F.datediff(as_of, F.col("last_nav_date")).cast("int").alias("days_stale"),
    )


def nav_jump_alerts(valid: DataFrame, limit_pct: float = 10.0) -> DataFrame:
    """Consecutive valid prices of a scheme that differ by more than ``limit_pct`` percent."""
    w = Window.partitionBy("amfi_code").orderBy("date")
    pairs = valid.select(
        "amfi_code",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("nav").over(w).alias("prev_nav"),
        "nav",
    ).where(F.col("prev_date").isNotNull())
    change = (F.col("nav") / F.col("prev_nav") - 1.0) * 100.0
    return pairs.withColumn("change_pct", change).where(F.abs(F.col("change_pct")) > limit_pct)


def scheme_trailing_returns(nav_daily: DataFrame, years: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """Trailing returns as of each scheme's last price day: plain for one year, annualised for longer spans.

    The start day is the same calendar day ``Y`` years earlier (29 February becomes 28 February); a span the
    series does not cover gives null. Start prices are fetched with one equi-join on (scheme, day).
    """
    ends = nav_daily.groupBy("amfi_code").agg(
        F.max("date").alias("as_of"), F.max_by("nav", "date").alias("_nav_end")
    )
    starts = ends.select(
        "amfi_code",
        "as_of",
        "_nav_end",
        F.explode(F.array(*[F.struct(F.lit(y).alias("y"), F.add_months("as_of", -12 * y).alias("d")) for y in years])).alias("_s"),
    ).select("amfi_code", "as_of", "_nav_end", F.col("_s.y").alias("_y"), F.col("_s.d").alias("date"))
    priced = starts.join(nav_daily.select("amfi_code", "date", F.col("nav").alias("_p")), ["amfi_code", "date"], "left")
    ret = (F.pow(F.col("_nav_end") / F.col("_p"), 1.0 / F.col("_y")) - 1.0) * 100.0
    return priced.groupBy("amfi_code", "as_of").agg(
        *[F.max(F.when(F.col("_y") == y, ret)).alias(f"return_{y}yr_pct") for y in years]
    )


def _consecutive_returns(valid: DataFrame, key: str, date: str, value: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(date)
    return valid.select(
        key,
        F.lag(date).over(w).alias("start_date"),
        F.col(date).alias("end_date"),
        (F.col(value) / F.lag(value).over(w) - 1.0).alias("ret"),
    ).where(F.col("start_date").isNotNull())


def scheme_risk_metrics(valid: DataFrame) -> DataFrame:
    """Annualised volatility of returns between consecutive valid prices and the maximum drawdown."""
    w = Window.partitionBy("amfi_code").orderBy("date")
    running_peak = F.max("nav").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    path = valid.select(
        "amfi_code",
        (F.col("nav") / F.lag("nav").over(w) - 1.0).alias("_ret"),
        (F.col("nav") / running_peak - 1.0).alias("_dd"),
    )
    return path.groupBy("amfi_code").agg(
        F.count("_ret").alias("n_returns"),
        (F.stddev_samp("_ret") * math.sqrt(TRADING_DAYS_PER_YEAR) * 100.0).alias("ann_volatility_pct"),
        (F.min("_dd") * 100.0).alias("max_drawdown_pct"),
    )


def valid_index_closes(benchmarks: DataFrame) -> DataFrame:
    """Index closes that are usable: not null and not NaN, one per index and day."""
    close = F.col("close_value")
    return benchmarks.where(close.isNotNull() & ~F.isnan(close)).select("index_name", "date", "close_value")


def scheme_benchmark_fit(valid: DataFrame, funds: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Beta, correlation and tracking error of each scheme against the index named as its benchmark.

    Scheme and index returns pair up when both span the same two days. The index return table is joined on
    (index, start, end), so a popular benchmark spreads over all its days rather than one key.
    """
    scheme = _consecutive_returns(valid, "amfi_code", "date", "nav").join(
        funds.select("amfi_code", F.col("benchmark")).where(F.col("benchmark").isNotNull()), "amfi_code"
    )
    index = _consecutive_returns(valid_index_closes(benchmarks), "index_name", "date", "close_value").select(
        F.col("index_name").alias("benchmark"), "start_date", "end_date", F.col("ret").alias("_iret")
    )
    pairs = scheme.join(index, ["benchmark", "start_date", "end_date"])
    agg = pairs.groupBy("amfi_code", "benchmark").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("ret", "_iret").alias("_cov"),
        F.var_samp("_iret").alias("_vi"),
        F.var_samp("ret").alias("_vs"),
        F.stddev_samp(F.col("ret") - F.col("_iret")).alias("_te"),
    ).where(F.col("n_pairs") >= 2)
    index_flat = F.col("_vi") == 0
    return agg.select(
        "amfi_code",
        "benchmark",
        "n_pairs",
        F.when(~index_flat, F.try_divide(F.col("_cov"), F.col("_vi"))).alias("beta"),
        F.when(~index_flat, F.try_divide(F.col("_cov"), F.sqrt(F.col("_vs") * F.col("_vi")))).alias("correlation"),
        (F.col("_te") * math.sqrt(TRADING_DAYS_PER_YEAR) * 100.0).alias("tracking_error_pct"),
    )


def is_valid_nav(df: DataFrame) -> DataFrame:
    return df.where(is_valid_price("nav"))


def nav_rolling_returns(nav_daily: DataFrame, months: int = 12) -> DataFrame:
    """Rolling return over ``months`` calendar months for every scheme and day of the gap-filled series whose
    start day (same day ``months`` earlier; a missing day of month becomes the month's last) lies in the series:
    ``(amfi_code, date, start_date, return_pct)``, unannualised.

    An equi-join of the series with itself on (scheme, start day), so a long series spreads over its days.
    """
    ends = nav_daily.select("amfi_code", "date", "nav", F.add_months("date", -months).alias("start_date"))
    starts = nav_daily.select("amfi_code", F.col("date").alias("start_date"), F.col("nav").alias("_start_nav"))
    joined = ends.join(starts, ["amfi_code", "start_date"])
    return joined.select(
        "amfi_code", "date", "start_date", ((F.col("nav") / F.col("_start_nav") - 1.0) * 100.0).alias("return_pct")
    )


def scheme_peer_ranks(trailing: DataFrame, funds: DataFrame) -> DataFrame:
    """Each fund-master scheme against the peers of its sub-category: its trailing one- and three-year returns,
    the number of peers, its rank by one-year return (1 = best; ties share a rank; schemes without a figure
    rank last), the quartile of that rank (1 = top quarter, null without a figure), and its rank by expense
    ratio (1 = cheapest, missing ratios last). Schemes without a sub-category are left out.

    Windows are partitioned by sub-category, a group bounded by the number of schemes, not by data volume.
    """
    peers = funds.where(F.col("sub_category").isNotNull()).select(
        "amfi_code", "scheme_name", "sub_category", "expense_ratio_pct"
    ).join(trailing.select("amfi_code", "return_1yr_pct", "return_3yr_pct"), "amfi_code", "left")
    group = Window.partitionBy("sub_category")
    by_return = group.orderBy(F.col("return_1yr_pct").desc_nulls_last())
    by_cost = group.orderBy(F.col("expense_ratio_pct").asc_nulls_last())
    rank_1yr = F.rank().over(by_return)
    ranked_count = F.count("return_1yr_pct").over(group)
    return peers.select(
        "amfi_code",
        "scheme_name",
        "sub_category",
        "return_1yr_pct",
        "return_3yr_pct",
        F.count(F.lit(1)).over(group).alias("peers"),
        rank_1yr.cast("int").alias("rank_1yr"),
        F.when(F.col("return_1yr_pct").isNotNull(), F.ceil(rank_1yr * 4.0 / ranked_count)).cast("int").alias("quartile_1yr"),
        "expense_ratio_pct",
        F.rank().over(by_cost).cast("int").alias("expense_rank"),
    )


def closes_on(benchmarks: DataFrame, days: DataFrame) -> DataFrame:
    """For each distinct (index_name, date) of ``days`` the latest usable close on or before it, null without one.

    Closes and wanted days of an index are put in one order and the last close is carried along, which takes one row
    per index and day however many schemes ask for it.
    """
    closes = benchmarks.where(is_valid_price("close_value")).select("index_name", "date", "close_value")
    wanted = days.select("index_name", "date").distinct().withColumn("wanted", F.lit(True))
    rows = closes.withColumn("wanted", F.lit(False)).unionByName(wanted, allowMissingColumns=True)
    so_far = Window.partitionBy("index_name").orderBy("date", "wanted").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("close", F.last("close_value", ignorenulls=True).over(so_far)).where("wanted").select("index_name", "date", "close")


def benchmark_returns(trailing: DataFrame, funds: DataFrame, benchmarks: DataFrame, years: int = 3) -> DataFrame:
    """Annualised return of each scheme's benchmark index over ``years`` years up to the scheme's last price day."""
    spans = trailing.join(funds.select("amfi_code", F.col("benchmark").alias("index_name")), "amfi_code").select(
        "amfi_code", "index_name", F.col("as_of").alias("end"), F.add_months("as_of", -12 * years).alias("start")
    )
    days = spans.select("amfi_code", "index_name", F.explode(F.array("start", "end")).alias("date"), "end")
    priced = days.join(closes_on(benchmarks, days), ["index_name", "date"])
    at_end = F.col("date") == F.col("end")
    growth = F.max(F.when(at_end, F.col("close"))) / F.max(F.when(~at_end, F.col("close")))
    return priced.groupBy("amfi_code").agg(((F.pow(growth, 1.0 / years) - 1.0) * 100.0).alias(f"benchmark_{years}yr_pct"))


# Supplied performance figures and the columns that recompute them.
COMPUTED_FIGURES = {
    "return_1yr_pct": "return_1yr_pct",
    "return_3yr_pct": "return_3yr_pct",
    "return_5yr_pct": "return_5yr_pct",
    "benchmark_3yr_pct": "benchmark_3yr_pct",
    "beta": "beta",
    "std_dev_ann_pct": "ann_volatility_pct",
    "max_drawdown_pct": "max_drawdown_pct",
}


def check_supplied_performance(performance: DataFrame, computed: list[DataFrame]) -> DataFrame:
    """Every supplied figure of every scheme beside the one computed from prices, and their difference.

    ``performance`` holds the figures as supplied; text that is not a number counts as missing. The frames of
    ``computed`` have one row per amfi_code and together the columns that COMPUTED_FIGURES names.
    """
    supplied = performance.select("amfi_code", *[lenient_double(c).alias(f"supplied_{c}") for c in COMPUTED_FIGURES])
    for figures in computed:
        names = [c for c in figures.columns if c in COMPUTED_FIGURES.values()]
        supplied = supplied.join(figures.select("amfi_code", *names), "amfi_code", "left")
    pairs = [
        F.struct(F.lit(metric).alias("metric"), F.col(f"supplied_{metric}").alias("supplied"), F.col(column).alias("computed"))
        for metric, column in COMPUTED_FIGURES.items()
    ]
    compared = supplied.select("amfi_code", F.inline(F.array(*pairs)))
    return compared.withColumn("difference", F.col("supplied") - F.col("computed"))
