"""Holdings analytics and industry rankings against their reference SQL."""

from __future__ import annotations

import pytest
from fundmart.plans import clean, holdings
from fundmart.plans.oracles import oracle_sql
from fundmart.sources.tables import read_raw
from tests.compare import assert_same_rows

CHECKED = [
    "holdings_overlap",
    "fund_concentration",
    "most_held_stocks",
    "holdings_weight_check",
    "house_sector_exposure",
    "holdings_changes",
    "investor_sector_exposure",
    "fund_house_aum_share",
    "category_inflow_ranks",
]


@pytest.mark.parametrize("blocks", [2, 5])
def test_overlap_is_independent_of_blocking(spark, sf001, blocks):
    cleaned = clean.clean_holdings(read_raw(spark, sf001, "portfolio_holdings"))
    assert_same_rows(holdings.holdings_overlap(cleaned, blocks=blocks), oracle_sql("holdings_overlap"), sf001, rel=1e-7)


def test_overlap_on_hand_made_portfolios(spark):
    rows = [
        # scheme, stock, weight: 1 and 2 share A and B; 3 shares only B with 1 and 2; 4 shares nothing.
        (1, "A", 5.0), (1, "B", 2.0), (2, "A", 3.0), (2, "B", None), (2, "B", 4.0),
        (3, "B", 1.0), (4, "Z", 9.0),
    ]
    df = spark.createDataFrame(
        [(c, s, None, "X", w, None, None, "2024-01-31") for c, s, w in rows],
        "amfi_code long, stock_symbol string, stock_name string, sector string, weight_pct double, "
        "market_value_cr double, current_price_inr double, portfolio_date string",
    )
    out = {(r.code_a, r.code_b): (r.common_stocks, r.overlap_pct) for r in holdings.holdings_overlap(df, blocks=3).collect()}
    # Scheme 2 holds B twice (one null weight counting 0): its B weight is 4.
    assert out == {(1, 2): (2, 3.0 + 2.0), (1, 3): (1, 1.0), (2, 3): (1, 1.0)}
