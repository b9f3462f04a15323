"""Cleaning jobs and standard reports against their reference SQL on the sample datasets."""

from __future__ import annotations

import pytest

from fundmart import jobs
from fundmart.plans.oracles import oracle_sql

CHECKED = [
    ("clean_nav_history", None),
    ("clean_transactions", None),
    ("clean_performance", None),
    ("clean_fund_master", None),
    ("clean_aum", None),
    ("clean_holdings", None),
    ("clean_benchmarks", None),
    ("clean_sip_inflows", None),
    ("clean_category_inflows", None),
    ("clean_folio_counts", None),
    ("expense_ratio_outliers", None),
    ("top_funds_by_aum", ["amfi_code"]),
    ("monthly_avg_nav", ["scheme_name", "nav_month"]),
    ("sip_yoy_growth", ["month"]),
    ("transactions_by_state", ["total_amount_inr"]),
    ("low_expense_funds", ["amfi_code"]),
    ("top_investors", ["investor_id"]),
    ("transactions_by_type", ["transaction_type"]),
    ("holdings_by_sector", ["total_market_value_cr"]),
    ("transactions_by_demographic", None),
    ("high_alpha_low_beta", ["amfi_code"]),
]


def test_cleaning_counts_rejected_and_defaulted_rows(spark, odd_dir):
    from pyspark.sql import Observation

    from fundmart.plans import clean
    from fundmart.sources.tables import read_raw
    from tests.compare import duckdb_rows

    raw = read_raw(spark, odd_dir, "investor_transactions")
    metrics = Observation("tx")
    clean.clean_transactions(raw, metrics).count()
    _, rows = duckdb_rows(
        """SELECT
            count(*) FILTER (WHERE lower(regexp_replace(transaction_type, '^\\s+|\\s+$', '', 'g'))
                NOT IN ('sip', 'lumpsum', 'redemption') OR transaction_type IS NULL),
            count(*) FILTER (WHERE amount_inr IS NULL OR isnan(amount_inr) OR amount_inr <= 0),
            count(*) FILTER (WHERE lower(regexp_replace(kyc_status, '^\\s+|\\s+$', '', 'g'))
                NOT IN ('verified', 'pending') OR kyc_status IS NULL)
        FROM investor_transactions""",
        odd_dir,
    )
    assert (metrics.get["unmapped_type"], metrics.get["dropped_amount"], metrics.get["kyc_defaulted"]) == rows[0]
