"""Exploratory analyses: the tables behind the industry, investor and portfolio charts.

Peaks, highlights and milestones are computed or passed as parameters rather than typed in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.numeric import exact_decimal
from fundmart.functions.text import first_chars
from fundmart.operators.aggregates import (
    box_stats,
    cross_counts,
    full_grid,
    latest_non_null,
    share_of_total,
    top_n_with_others,
    value_shares,
)
from fundmart.operators.correlation import pairwise_correlation
from fundmart.operators.relational import join_fund, select_by_keys, top_k

# Market periods highlighted on price charts: (label, first day, last day).
DEFAULT_PERIODS = (
    ("2023 Bull Run", "2023-04-01", "2023-12-31"),
    ("2024 Correction", "2024-05-15", "2024-06-15"),
)

# Months whose industry folio totals are called out.
DEFAULT_MILESTONES = ("2022-01", "2023-10", "2025-12")

# Risk grades compared in the Sharpe ratio box plot.
DEFAULT_RISK_GRADES = ("Low", "Moderate", "High")


def year_end_aum(aum: DataFrame) -> DataFrame:
    """Each fund house's AUM at its latest snapshot of every calendar year, measure by measure (the latest
    non-null value of each)."""
    measures = ["aum_lakh_crore", "aum_crore", "num_schemes"]
    return latest_non_null(aum, ["fund_house", F.year("date").alias("year")], "date", measures)


def sip_trend(sip: DataFrame) -> DataFrame:
    """Monthly SIP inflows with every month equal to the all-time high flagged."""
    peak = sip.agg(F.max("sip_inflow_crore")).scalar()
    return sip.select(
        "month",
        "sip_inflow_crore",
        F.coalesce(F.col("sip_inflow_crore") == peak, F.lit(False)).alias("is_peak"),
    )


def nav_trend(nav_daily: DataFrame, funds: DataFrame, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Filled daily prices of fund-master schemes with their name and a market-period label (or null)."""
    label = F.lit(None).cast("string")
    for name, start, end in reversed(list(periods)):
        label = F.when(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))), F.lit(name)).otherwise(label)
    named = join_fund(nav_daily, funds, ["scheme_name"])
    return named.select("amfi_code", "scheme_name", "date", "nav", label.alias("period"))


def category_inflow_matrix(inflows: DataFrame) -> DataFrame:
    """Net inflow for every (category, month) pair of the grid; absent cells null."""
    return full_grid(inflows, "category", "month", "net_inflow_crore").select("category", "month", "net_inflow_crore")


def age_distribution(tx: DataFrame) -> DataFrame:
    """Transactions and their share per age group, in label order."""
    return value_shares(tx, "age_group").orderBy("age_group")


def sip_amount_by_age(tx: DataFrame) -> DataFrame:
    """Box statistics of SIP amounts per age group."""
    sips = tx.where(F.col("transaction_type") == "SIP")
    return box_stats(sips, "age_group", "amount_inr")


def gender_distribution(tx: DataFrame) -> DataFrame:
    """Transactions and their share per gender, most frequent first."""
    return value_shares(tx, "gender").orderBy(F.col("txn_count").desc(), "gender")


def age_gender_counts(tx: DataFrame) -> DataFrame:
    """Transactions per (age group, gender) pair."""
    return cross_counts(tx, "age_group", "gender")


def payment_mode_counts(tx: DataFrame) -> DataFrame:
    """Transactions and their share per payment mode, most frequent first."""
    return value_shares(tx, "payment_mode").orderBy(F.col("txn_count").desc(), "payment_mode")


def sip_by_state(tx: DataFrame) -> DataFrame:
    """Total SIP amount and count per state, largest first. The sum is exact, then shown as a double."""
    sips = tx.where((F.col("transaction_type") == "SIP") & F.col("state").isNotNull())
    agg = sips.groupBy("state").agg(
        F.sum(exact_decimal("amount_inr")).cast("double").alias("sip_amount_inr"),
        F.count(F.lit(1)).alias("sip_count"),
    )
    return agg.orderBy(F.col("sip_amount_inr").desc(), "state")


def city_tier_distribution(tx: DataFrame) -> DataFrame:
    """Transactions and their share per city tier (top-30 cities against the rest)."""
    return value_shares(tx, "city_tier")


def folio_growth(folios: DataFrame, milestones: Sequence[str] = DEFAULT_MILESTONES) -> DataFrame:
    """Industry folio totals by month with milestone months flagged."""
    months = [F.to_date(F.lit(m), "yyyy-MM") for m in milestones]
    return folios.select(
        "month", "total_folios_crore", F.col("month").isin(months).alias("is_milestone")
    ).orderBy("month")


def daily_returns(nav_daily: DataFrame) -> DataFrame:
    """Daily return nav(d) / nav(d − 1) − 1 over each gap-filled series; carried days give 0."""
    w = Window.partitionBy("amfi_code").orderBy("date")
    prev = F.lag("nav").over(w)
    prev_date = F.lag("date").over(w)
    out = nav_daily.select(
        "amfi_code",
        "date",
        F.when(prev_date == F.date_sub(F.col("date"), 1), F.col("nav") / prev - F.lit(1.0)).alias("daily_return"),
        prev_date.alias("_pd"),
    )
    return out.where(F.col("_pd").isNotNull()).drop("_pd")


def nav_return_correlation(nav_daily: DataFrame, funds: DataFrame, n: int = 10, name_chars: int = 30) -> DataFrame:
    """Correlation of daily returns for the ``n`` schemes with the lowest codes, with names cut short.

    The n codes are a bounded top-n, so the restriction is a broadcast semi-join; the correlation itself is
    computed from per-chunk partial sums (``pairwise_correlation``).
    """
    codes = top_k(nav_daily.select("amfi_code").distinct(), [F.col("amfi_code")], n)
    picked = select_by_keys(nav_daily, F.broadcast(codes), "amfi_code")
    returns = daily_returns(picked)
    corr = pairwise_correlation(returns, "amfi_code", "date", "daily_return").select("a", "b", "correlation")
    # All n x n pairs come from the list of the n chosen codes, so pairs without a shared day keep their row.
    names = codes.join(funds, "amfi_code", "left").select("amfi_code", first_chars("scheme_name", name_chars).alias("name"))
    chosen = names.agg(F.collect_list(F.struct("amfi_code", "name")).alias("x")).withColumn("y", F.col("x"))
    firsts = chosen.select("y", F.inline("x").alias("a", "name_a"))
    pairs = firsts.select("a", "name_a", F.inline("y").alias("b", "name_b"))
    return pairs.join(corr, ["a", "b"], "left").select(
        F.col("a").alias("code_a"), F.col("b").alias("code_b"), "correlation", "name_a", "name_b"
    )


def equity_sector_allocation(holdings: DataFrame, funds: DataFrame, n: int = 8) -> DataFrame:
    """Share of summed holding weight per sector across Equity schemes: the ``n`` largest and the rest as
    Others. Weights, not market values, drive the shares."""
    equity = funds.where(F.col("category") == "Equity").select("amfi_code")
    rows = select_by_keys(holdings, equity, "amfi_code").where(F.col("sector").isNotNull())
    sums = rows.groupBy("sector").agg(F.coalesce(F.sum("weight_pct"), F.lit(0.0)).alias("_w"))
    shares = share_of_total(sums, "_w").select("sector", "share_pct")
    return top_n_with_others(shares, "sector", "share_pct", n)


def expense_vs_return(performance: DataFrame) -> DataFrame:
    """Expense ratio beside three-year return and (sub-)category per scheme."""
    return performance.select("amfi_code", "expense_ratio_pct", "return_3yr_pct", "category")


def sharpe_by_risk(performance: DataFrame, grades: Sequence[str] = DEFAULT_RISK_GRADES) -> DataFrame:
    """Box statistics of the Sharpe ratio for the listed risk grades."""
    return box_stats(performance, "risk_grade", "sharpe_ratio", groups=list(grades))


def fund_house_aum_share(aum: DataFrame) -> DataFrame:
    """Each fund house's share of the summed AUM at every snapshot date, with its rank (1 = largest; ties share a
    rank and the next rank skips). Snapshots without an AUM figure are left out."""
    known = aum.where(F.col("aum_crore").isNotNull())
    per_date = Window.partitionBy("date")
    return known.select(
        "date",
        "fund_house",
        "aum_crore",
        F.try_divide(F.col("aum_crore") * 100.0, F.sum("aum_crore").over(per_date)).alias("share_pct"),
        F.rank().over(per_date.orderBy(F.col("aum_crore").desc())).alias("rank"),
    )


def category_inflow_ranks(inflows: DataFrame) -> DataFrame:
    """Rank of every category by net inflow within each month (1 = largest; ties share a rank and the next
    rank skips), with net outflows flagged. Cells without a figure are left out."""
    known = inflows.where(F.col("net_inflow_crore").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("net_inflow_crore").desc())
    return known.select(
        "month",
        "category",
        "net_inflow_crore",
        F.rank().over(w).alias("rank"),
        (F.col("net_inflow_crore") < 0).alias("is_outflow"),
    )
