"""The warehouse's standard reports: fund rankings, monthly prices, SIP growth and transaction breakdowns.

Each report takes cleaned tables. Amount totals and means are exact decimal sums rounded half away from zero.
Names are joined after aggregating, so only one row per group meets the (small) fund dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.dates import year_month_text
from fundmart.functions.numeric import exact_decimal, round_mean, round_ratio, round_sum
from fundmart.operators.aggregates import group_summary
from fundmart.operators.relational import join_fund, top_k


def top_funds_by_aum(performance: DataFrame, funds: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` schemes with the largest AUM (ties by code, unknown AUM last) with name and fund house."""
    joined = join_fund(performance.select("amfi_code", "aum_crore"), funds, ["scheme_name", "fund_house"])
    ranked = top_k(joined, [F.col("aum_crore").desc_nulls_last(), F.col("amfi_code").asc()], k)
    return ranked.select("amfi_code", "scheme_name", "fund_house", "aum_crore")


def monthly_avg_nav(nav_daily: DataFrame, funds: DataFrame, digits: int = 4) -> DataFrame:
    """Mean daily price per scheme and calendar month over the gap-filled series (carried days count), rounded
    half away from zero on the exact decimal prices; only schemes in the fund master; ordered by name, month."""
    monthly = nav_daily.groupBy("amfi_code", year_month_text("date").alias("nav_month")).agg(
        F.sum(exact_decimal("nav")).alias("_sum"), F.count("nav").alias("_n")
    )
    named = join_fund(monthly, funds, ["scheme_name"])
    return named.select(
        "amfi_code", "scheme_name", "nav_month", round_mean(F.col("_sum"), F.col("_n"), digits).alias("avg_nav")
    ).orderBy("scheme_name", "nav_month", "amfi_code")


def sip_yoy_growth(sip: DataFrame, periods: int = 12) -> DataFrame:
    """Year-on-year growth of monthly SIP inflows recomputed beside the supplied figure.

    The base is the inflow ``periods`` rows earlier in month order, which is a year on a gapless monthly series.
    The window spans the whole (one row per month) table.
    """
    w = Window.orderBy("month")
    prev = F.lag("sip_inflow_crore", periods).over(w)
    with_prev = sip.select("month", "sip_inflow_crore", prev.alias("prev_year_inflow_crore"), "yoy_growth_pct")
    cur, base = exact_decimal("sip_inflow_crore"), exact_decimal("prev_year_inflow_crore")
    return with_prev.select(
        "month",
        "sip_inflow_crore",
        "prev_year_inflow_crore",
        round_ratio(cur - base, base, 2, 100).alias("calculated_yoy_growth_pct"),
        F.col("yoy_growth_pct").alias("source_yoy_growth_pct"),
    ).orderBy("month")


def transactions_by_state(valid_tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per investor state (null state is a group), largest total first."""
    out = group_summary(
        valid_tx, ["state"], "amount_inr", ("total_transactions", "total_amount_inr", "avg_amount_inr")
    )
    return out.orderBy(F.col("total_amount_inr").desc(), F.col("state").asc_nulls_first())


def low_expense_funds(funds: DataFrame, below: float = 1.0) -> DataFrame:
    """Schemes with an expense ratio strictly below ``below``, cheapest first (ties by code)."""
    return (
        funds.where(F.col("expense_ratio_pct") < below)
        .select("amfi_code", "scheme_name", "fund_house", "expense_ratio_pct")
        .orderBy("expense_ratio_pct", "amfi_code")
    )


def top_investors(valid_tx: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` investors with the largest total transacted amount (all types added), ties by id, with the
    profile (state, city, age group, gender) of one of their rows on their earliest transaction date, preferring
    rows with known values."""
    # The profile row: earliest date first, then rows with known values before rows with nulls.
    fields = ["state", "city", "age_group", "gender"]
    ordering = [F.col("transaction_date").alias("_d")]
    for f in fields:
        ordering += [F.col(f).isNull().alias(f"_{f}_null"), F.col(f)]
    per_investor = valid_tx.groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(exact_decimal("amount_inr")).alias("_sum"),
        F.min(F.struct(*ordering)).alias("_p"),
    )
    top = top_k(per_investor, [F.col("_sum").desc_nulls_last(), F.col("investor_id").asc()], k)
    return top.select(
        "investor_id",
        "transaction_count",
        round_sum(F.col("_sum"), 2).alias("total_invested_inr"),
        "_p.state",
        "_p.city",
        "_p.age_group",
        "_p.gender",
    )


def transactions_by_type(valid_tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per transaction type, largest mean first."""
    out = group_summary(
        valid_tx, ["transaction_type"], "amount_inr", ("total_transactions", "total_amount_inr", "avg_amount_inr")
    )
    return out.orderBy(F.col("avg_amount_inr").desc(), "transaction_type")


def holdings_by_sector(holdings: DataFrame) -> DataFrame:
    """Per sector (exact text, null is a group): distinct stocks, holding rows, mean weight and total market
    value, largest value first."""
    w, mv = exact_decimal("weight_pct"), exact_decimal("market_value_cr")
    agg = holdings.groupBy("sector").agg(
        F.count_distinct("stock_symbol").alias("unique_stocks_count"),
        F.count(F.lit(1)).alias("total_holdings_entries"),
        F.sum(w).alias("_wsum"),
        F.count(w).alias("_wn"),
        F.sum(mv).alias("_mv"),
    )
    return agg.select(
        "sector",
        "unique_stocks_count",
        "total_holdings_entries",
        round_mean(F.col("_wsum"), F.col("_wn"), 2).alias("avg_weight_pct"),
        round_sum(F.col("_mv"), 2).alias("total_market_value_cr"),
    ).orderBy(F.col("total_market_value_cr").desc_nulls_last(), F.col("sector").asc_nulls_first())


def transactions_by_demographic(valid_tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per (age group, gender); null is a value like any other."""
    out = group_summary(
        valid_tx, ["age_group", "gender"], "amount_inr", ("txn_count", "total_amount_inr", "avg_amount_inr")
    )
    return out.orderBy(F.col("age_group").asc_nulls_first(), F.col("gender").asc_nulls_first())


def high_alpha_low_beta(performance: DataFrame, funds: DataFrame, alpha: float = 1.0, beta: float = 1.0) -> DataFrame:
    """Schemes with alpha strictly above ``alpha`` and beta strictly below ``beta`` (nulls fail), highest alpha
    first, ties by code."""
    picked = performance.where((F.col("alpha") > alpha) & (F.col("beta") < beta))
    return (
        join_fund(picked, funds, ["scheme_name"])
        .select("amfi_code", "scheme_name", "alpha", "beta", "sharpe_ratio", "return_3yr_pct", "return_5yr_pct")
        .orderBy(F.col("alpha").desc(), "amfi_code")
    )
