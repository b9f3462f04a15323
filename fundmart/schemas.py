"""Declarative specs of the raw datasets and the warehouse tables.

One spec per table drives reading (names and types), validation (key, required columns, allowed values,
references to the fund dimension, calendar range) and loading (column order, surrogate id and its sort order).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw datasets as they land, in load order (dimensions first).
RAW_DATASETS = (
    "fund_master",
    "nav_history",
    "investor_transactions",
    "scheme_performance",
    "portfolio_holdings",
    "nav_fetches",
    "aum_by_fund_house",
    "monthly_sip_inflows",
    "category_inflows",
    "industry_folio_count",
    "benchmark_indices",
)

# Raw datasets that feed the warehouse (fetch results are kept apart).
WAREHOUSE_SOURCES = tuple(name for name in RAW_DATASETS if name != "nav_fetches")

# Canonical labels: transaction types and KYC states, keyed by their trimmed lower-case form.
TRANSACTION_TYPES = {"sip": "SIP", "lumpsum": "Lumpsum", "redemption": "Redemption"}
KYC_STATES = {"verified": "Verified", "pending": "Pending"}
KYC_DEFAULT = "Pending"

# Plausible range of a scheme's expense ratio, in percent.
EXPENSE_RATIO_RANGE = (0.1, 2.5)

# Calendar covered by the warehouse's date dimension.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2026-12-31"

# Raw column lists, in file order.
RAW_COLUMNS = {
    "fund_master": [
        "amfi_code", "fund_house", "scheme_name", "category", "sub_category", "plan", "launch_date", "benchmark",
        "expense_ratio_pct", "exit_load_pct", "min_sip_amount", "min_lumpsum_amount", "fund_manager",
        "risk_category", "sebi_category_code",
    ],
    "nav_history": ["amfi_code", "nav_date", "nav"],
    "investor_transactions": [
        "investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr", "state", "city",
        "city_tier", "age_group", "gender", "annual_income_lakh", "payment_mode", "kyc_status",
    ],
    "scheme_performance": [
        "amfi_code", "scheme_name", "fund_house", "category", "plan", "return_1yr_pct", "return_3yr_pct",
        "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta", "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct",
        "max_drawdown_pct", "aum_crore", "expense_ratio_pct", "morningstar_rating", "risk_grade",
    ],
    "portfolio_holdings": [
        "amfi_code", "stock_symbol", "stock_name", "sector", "weight_pct", "market_value_cr", "current_price_inr",
        "portfolio_date",
    ],
    "nav_fetches": ["fetch_id", "scheme_code", "fetched_at", "fetch_status", "attempts", "payload"],
    "aum_by_fund_house": ["date", "fund_house", "aum_lakh_crore", "aum_crore", "num_schemes"],
    "monthly_sip_inflows": [
        "month", "sip_inflow_crore", "active_sip_accounts_crore", "new_sip_accounts_lakh", "sip_aum_lakh_crore",
        "yoy_growth_pct",
    ],
    "category_inflows": ["month", "category", "net_inflow_crore"],
    "industry_folio_count": [
        "month", "total_folios_crore", "equity_folios_crore", "debt_folios_crore", "hybrid_folios_crore",
        "others_folios_crore",
    ],
    "benchmark_indices": ["date", "index_name", "close_value"],
}

# Types of the raw columns that are not text, for datasets that arrive as CSV.
RAW_TYPES = {
    "amfi_code": "bigint",
    **dict.fromkeys(["min_sip_amount", "min_lumpsum_amount", "morningstar_rating", "num_schemes"], "int"),
    **dict.fromkeys(
        [
            "nav", "expense_ratio_pct", "exit_load_pct", "amount_inr", "annual_income_lakh", "alpha", "beta",
            "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct", "aum_crore", "aum_lakh_crore",
            "weight_pct", "market_value_cr", "current_price_inr", "close_value", "net_inflow_crore",
            *RAW_COLUMNS["monthly_sip_inflows"][1:], *RAW_COLUMNS["industry_folio_count"][1:],
        ],
        "double",
    ),
}

# Supplied return figures that arrive as text.
PERFORMANCE_TEXT_RETURNS = ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct"]

# Descriptive columns of the performance file that the warehouse table does not keep.
PERFORMANCE_DESCRIPTIVE = ["scheme_name", "fund_house", "category", "plan"]


@dataclass(frozen=True)
class TableSpec:
    """Rules of one warehouse table.

    ``key``: columns that identify a row (empty when the table gets a surrogate id instead).
    ``required``: columns that must not be null. ``allowed``: column → permitted values (null passes).
    ``fund_ref``: whether ``amfi_code`` must exist in ``dim_fund``. ``date_column``: the column that must lie in
    the calendar. ``surrogate``: name of the consecutive id column, numbered in ``order_by`` order.
    """

    name: str
    source: str | None
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    fund_ref: bool = False
    date_column: str | None = None
    surrogate: str | None = None
    order_by: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()


WAREHOUSE = {
    "dim_fund": TableSpec("dim_fund", "fund_master", key=("amfi_code",), required=("fund_house", "scheme_name")),
    "dim_date": TableSpec("dim_date", None, key=("date",)),
    "fact_nav": TableSpec(
        "fact_nav", "nav_history", key=("amfi_code", "date"), required=("nav",), fund_ref=True, date_column="date"
    ),
    "fact_transactions": TableSpec(
        "fact_transactions",
        "investor_transactions",
        required=("investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr"),
        allowed={"transaction_type": ("SIP", "Lumpsum", "Redemption"), "kyc_status": ("Verified", "Pending")},
        fund_ref=True,
        date_column="transaction_date",
        surrogate="transaction_id",
        order_by=("transaction_date", "investor_id", "amfi_code", "transaction_type", "amount_inr"),
    ),
    "fact_performance": TableSpec(
        "fact_performance", "scheme_performance", key=("amfi_code",), fund_ref=True, drop=tuple(PERFORMANCE_DESCRIPTIVE)
    ),
    "fact_aum": TableSpec(
        "fact_aum", "aum_by_fund_house", date_column="date", surrogate="aum_id", order_by=("date", "fund_house")
    ),
    "monthly_sip_inflows": TableSpec("monthly_sip_inflows", "monthly_sip_inflows", key=("month",)),
    "category_inflows": TableSpec(
        "category_inflows", "category_inflows", surrogate="category_inflow_id", order_by=("month", "category")
    ),
    "industry_folio_count": TableSpec("industry_folio_count", "industry_folio_count", key=("month",)),
    "portfolio_holdings": TableSpec(
        "portfolio_holdings",
        "portfolio_holdings",
        required=("stock_symbol", "portfolio_date"),
        fund_ref=True,
        date_column="portfolio_date",
        surrogate="holding_id",
        order_by=("portfolio_date", "amfi_code", "stock_symbol"),
    ),
    "benchmark_indices": TableSpec(
        "benchmark_indices",
        "benchmark_indices",
        date_column="date",
        surrogate="benchmark_index_id",
        order_by=("date", "index_name"),
    ),
}
