"""Physical-plan checks: no row-at-a-time Python UDFs and no Cartesian products anywhere, and the large
scans read only the columns they need with their filters pushed into the Parquet reader."""

from __future__ import annotations

import re

import pytest

from fundmart import jobs
from fundmart.operators.constraints import Rules, offending_rows
from fundmart.plans import holdings, investors

# Jobs that only build a plan (jobs that write are exercised elsewhere).
LAZY = [
    "expense_ratio_outliers", "top_funds_by_aum", "monthly_avg_nav", "sip_yoy_growth", "transactions_by_state",
    "low_expense_funds", "top_investors", "transactions_by_type", "holdings_by_sector",
    "transactions_by_demographic", "high_alpha_low_beta", "year_end_aum", "sip_trend", "nav_trend",
    "category_inflow_matrix", "age_distribution", "sip_amount_by_age", "gender_distribution", "age_gender_counts",
    "payment_mode_counts", "sip_by_state", "city_tier_distribution", "folio_growth", "nav_return_correlation",
    "equity_sector_allocation", "expense_vs_return", "sharpe_by_risk", "daily_returns", "nav_gap_report",
    "stale_schemes", "nav_jump_alerts", "scheme_trailing_returns", "nav_rolling_returns", "scheme_risk_metrics",
    "scheme_benchmark_fit", "investor_units_ledger", "investor_portfolio_value", "investor_xirr",
    "scheme_monthly_net_flows", "sip_streaks", "sip_dropouts", "investor_cohort_retention",
    "duplicate_transactions", "kyc_pending_exposure", "approx_distinct_investors", "approx_amount_quantiles",
    "approx_top_schemes", "holdings_overlap", "fund_concentration", "most_held_stocks", "holdings_weight_check",
    "house_sector_exposure", "fund_house_aum_share", "category_inflow_ranks", "profile_shape", "profile_nulls",
    "profile_duplicates", "profile_non_numeric", "explore_master", "validate_amfi_codes", "name_mismatches",
    "data_quality_report", "parse_nav_payloads", "fetch_run_summary", "assign_transaction_ids",
    "date_functions", "string_functions", "numeric_functions", "json_functions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_row_udfs_or_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_transaction_scans_are_pruned_and_filtered(spark, sf0001):
    plan = jobs.transactions_by_state(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(amount_inr,0.0)" in plan
    assert "ReadSchema: struct<transaction_type:string,amount_inr:double,state:string>" in plan


@pytest.mark.parametrize("name", ["monthly_avg_nav", "sip_streaks", "sip_dropouts", "investor_cohort_retention"])
def test_repeats_collapse_before_the_first_shuffle(spark, sf0001, name):
    lines = _plan(getattr(jobs, name)(spark, sf0001)).splitlines()
    # Plans are printed from the result down to the scans, so the first shuffle is the last one printed.
    last = max(n for n, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert "HashAggregate" in lines[last + 1]


LEDGER = "investor_id string, amfi_code long, transaction_date date, transaction_type string, amount_inr double, nav double, units double"
HOLDINGS = "amfi_code long, portfolio_date date, stock_symbol string, stock_name string, sector string, weight_pct double, market_value_cr double, current_price_inr double"


def _rows(spark, schema):
    made = {"long": "id", "string": "string(id)", "double": "double(id)", "date": "date_add(date'2024-01-01', int(id))"}
    return spark.range(9).selectExpr(*[f"{made[kind]} AS {name}" for name, kind in (c.split() for c in schema.split(", "))])


def _dealt_by_scheme(spark, build) -> int:
    """Shuffles by scheme code alone in the plan of ``build``, given a ledger and prices, when tables are too large to be sent around.

    The given rows lie in order of their codes, so sums by scheme need no shuffle and only those of joins are counted.
    """
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(build(_rows(spark, LEDGER), _rows(spark, "amfi_code long, date date, nav double")))
        return len(re.findall(r"Exchange hashpartitioning\(amfi_code#\d+L?, \d+\)", plan))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_investors_of_a_popular_scheme_meet_its_sectors_in_many_tasks(spark):
    disclosed = _rows(spark, HOLDINGS)

    def exposure(ledger, prices):
        return holdings.investor_sector_exposure(investors.investor_portfolio_value(ledger, prices), disclosed)

    assert _dealt_by_scheme(spark, exposure) == _dealt_by_scheme(spark, lambda *_: holdings.scheme_sectors(disclosed))


def test_flows_of_a_popular_scheme_are_valued_in_many_tasks(spark):
    assert _dealt_by_scheme(spark, investors.investor_xirr) == 0


def test_references_of_a_popular_scheme_are_checked_in_many_tasks(spark):
    def broken(ledger, prices):
        return offending_rows("fact_transactions", ledger, Rules(fund_ref=True), prices)

    assert _dealt_by_scheme(spark, broken) == 0
