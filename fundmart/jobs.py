"""Entry points: one function per job, each taking ``(spark, data_dir)`` plus optional parameters.

``data_dir`` is the folder holding the raw datasets as ``<name>.parquet``. Most functions return a lazy
DataFrame. Jobs that write (the price, transaction and performance cleaners, which also count and log the rows
they reject or default; the warehouse load; streams; exports) write below the session's shared checkpoint
folder, or a folder passed as ``out_dir``, and return what they wrote or a summary of it.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmart.operators import profiling
from fundmart.operators.relational import union_all
from fundmart.plans import (
    analyses,
    attributes,
    baskets,
    clean,
    clusters,
    deliveries,
    fetches,
    gains,
    holdings,
    investors,
    lowest_risk,
    names,
    nav,
    profiles,
    quality,
    reach,
    regimes,
    reports,
    risk,
    sip,
    statements,
    style,
    warehouse,
)
from fundmart.published import current_folders, write_and_publish
from fundmart.schemas import EXPENSE_RATIO_RANGE, RAW_DATASETS
from fundmart.sources import fetch
from fundmart.sources.sinks import describe_csv, write_csv
from fundmart.sources.tables import RawTables, load_datasets, profile_csv_datasets, read_raw
from fundmart.storage import job_folder, materialize, output_folder
from fundmart.streaming import ingest

log = logging.getLogger("fundmart")


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


# ---- cleaning -------------------------------------------------------------------------------------------------


def _write_processed(
    spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, observation: Observation
) -> DataFrame:
    """Write a cleaned dataset to ``<out>/<name>``, log the counts observed while writing, return the written
    table. The counts ride along with the write, so the data is read once."""
    path = f"{(out_dir or job_folder(spark, 'processed')).rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    counts = ", ".join(f"{k}={v}" for k, v in sorted(observation.get.items()))
    log.info("cleaned %s written to %s; %s", name, path, counts)
    return spark.read.parquet(path)


def clean_nav_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-free calendar-day price series per scheme, written as the fact_nav table; rows dropped for a missing
    or non-positive price are counted and logged."""
    metrics = Observation("clean_nav_history")
    filled = clean.clean_nav_history(_raw(spark, data_dir).nav_history, metrics)
    return _write_processed(spark, filled, "fact_nav", out_dir, metrics)


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised investor transactions, written as a processed dataset; unmapped types, dropped amounts and
    KYC values defaulted to Pending are counted and logged."""
    metrics = Observation("clean_transactions")
    cleaned = clean.clean_transactions(_raw(spark, data_dir).investor_transactions, metrics)
    return _write_processed(spark, cleaned, "investor_transactions", out_dir, metrics)


def clean_performance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scheme performance with numeric return figures, written as a processed dataset; schemes with an expense
    ratio outside the plausible range are counted and logged (and listed by ``expense_ratio_outliers``)."""
    metrics = Observation("clean_performance")
    lo, hi = EXPENSE_RATIO_RANGE
    e = F.col("expense_ratio_pct")
    cleaned = clean.clean_performance(_raw(spark, data_dir).scheme_performance)
    observed = cleaned.observe(metrics, F.count_if((e < lo) | (e > hi)).alias("expense_ratio_outliers"))
    return _write_processed(spark, observed, "scheme_performance", out_dir, metrics)


def clean_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund master with parsed launch dates."""
    return clean.clean_fund_master(_raw(spark, data_dir).fund_master)


def clean_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-house AUM with parsed snapshot dates."""
    return clean.clean_aum(_raw(spark, data_dir).aum_by_fund_house)


def clean_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheme holdings with parsed disclosure dates."""
    return clean.clean_holdings(_raw(spark, data_dir).portfolio_holdings)


def clean_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index closes with parsed dates."""
    return clean.clean_benchmarks(_raw(spark, data_dir).benchmark_indices)


def clean_sip_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry SIP inflows by month."""
    return clean.clean_sip_inflows(_raw(spark, data_dir).monthly_sip_inflows)


def clean_category_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category net inflows by month."""
    return clean.clean_category_inflows(_raw(spark, data_dir).category_inflows)


def clean_folio_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry folio counts by month."""
    return clean.clean_folio_counts(_raw(spark, data_dir).industry_folio_count)


def expense_ratio_outliers(spark: SparkSession, data_dir: str, lo: float = 0.1, hi: float = 2.5) -> DataFrame:
    """Schemes whose supplied expense ratio lies outside [lo, hi]."""
    return clean.expense_ratio_outliers(_raw(spark, data_dir).scheme_performance, lo, hi)


# ---- reports --------------------------------------------------------------------------------------------------


def _valid_tx(raw: RawTables) -> DataFrame:
    return clean.valid_transactions(clean.clean_transactions(raw.investor_transactions))


def top_funds_by_aum(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k schemes with the largest AUM."""
    raw = _raw(spark, data_dir)
    return reports.top_funds_by_aum(clean.clean_performance(raw.scheme_performance), raw.fund_master, k)


def monthly_avg_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily price per scheme and month over the gap-filled series."""
    raw = _raw(spark, data_dir)
    return reports.monthly_avg_nav(clean.clean_nav_history(raw.nav_history), raw.fund_master)


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed year-on-year SIP growth beside the supplied figure."""
    return reports.sip_yoy_growth(clean.clean_sip_inflows(_raw(spark, data_dir).monthly_sip_inflows))


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count, total and mean amount per state."""
    return reports.transactions_by_state(_valid_tx(_raw(spark, data_dir)))


def low_expense_funds(spark: SparkSession, data_dir: str, below: float = 1.0) -> DataFrame:
    """Schemes with an expense ratio below a limit."""
    return reports.low_expense_funds(_raw(spark, data_dir).fund_master, below)


def top_investors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k investors with the largest transacted amount."""
    return reports.top_investors(_valid_tx(_raw(spark, data_dir)), k)


def transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count, total and mean amount per type."""
    return reports.transactions_by_type(_valid_tx(_raw(spark, data_dir)))


def holdings_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings summary per sector."""
    return reports.holdings_by_sector(clean.clean_holdings(_raw(spark, data_dir).portfolio_holdings))


def transactions_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count, total and mean amount per age group and gender."""
    return reports.transactions_by_demographic(_valid_tx(_raw(spark, data_dir)))


def high_alpha_low_beta(spark: SparkSession, data_dir: str, alpha: float = 1.0, beta: float = 1.0) -> DataFrame:
    """Schemes with high alpha and low beta."""
    raw = _raw(spark, data_dir)
    return reports.high_alpha_low_beta(clean.clean_performance(raw.scheme_performance), raw.fund_master, alpha, beta)


# ---- exploratory analyses -------------------------------------------------------------------------------------


def _clean_tx(raw: RawTables) -> DataFrame:
    return clean.clean_transactions(raw.investor_transactions)


def year_end_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund house's AUM at its latest snapshot of every year."""
    return analyses.year_end_aum(clean.clean_aum(_raw(spark, data_dir).aum_by_fund_house))


def sip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly SIP inflows with the all-time high flagged."""
    return analyses.sip_trend(clean.clean_sip_inflows(_raw(spark, data_dir).monthly_sip_inflows))


def nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled daily prices with scheme names and market-period labels."""
    raw = _raw(spark, data_dir)
    return analyses.nav_trend(clean.clean_nav_history(raw.nav_history), raw.fund_master)


def category_inflow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net inflow on the full category-by-month grid."""
    return analyses.category_inflow_matrix(clean.clean_category_inflows(_raw(spark, data_dir).category_inflows))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and their share per age group."""
    return analyses.age_distribution(_clean_tx(_raw(spark, data_dir)))


def sip_amount_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of SIP amounts per age group."""
    return analyses.sip_amount_by_age(_clean_tx(_raw(spark, data_dir)))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and their share per gender."""
    return analyses.gender_distribution(_clean_tx(_raw(spark, data_dir)))


def age_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per age group and gender."""
    return analyses.age_gender_counts(_clean_tx(_raw(spark, data_dir)))


def payment_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and their share per payment mode."""
    return analyses.payment_mode_counts(_clean_tx(_raw(spark, data_dir)))


def sip_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total SIP amount per state."""
    return analyses.sip_by_state(_clean_tx(_raw(spark, data_dir)))


def city_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and their share per city tier."""
    return analyses.city_tier_distribution(_clean_tx(_raw(spark, data_dir)))


def folio_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry folio totals with milestone months flagged."""
    return analyses.folio_growth(clean.clean_folio_counts(_raw(spark, data_dir).industry_folio_count))


def nav_return_correlation(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Pairwise correlation of daily returns for the n lowest scheme codes."""
    raw = _raw(spark, data_dir)
    return analyses.nav_return_correlation(clean.clean_nav_history(raw.nav_history), raw.fund_master, n)


def equity_sector_allocation(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Sector shares of summed holding weight across Equity schemes."""
    raw = _raw(spark, data_dir)
    return analyses.equity_sector_allocation(clean.clean_holdings(raw.portfolio_holdings), raw.fund_master, n)


def expense_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense ratio beside three-year return per scheme."""
    return analyses.expense_vs_return(clean.clean_performance(_raw(spark, data_dir).scheme_performance))


def sharpe_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of the Sharpe ratio per risk grade."""
    return analyses.sharpe_by_risk(clean.clean_performance(_raw(spark, data_dir).scheme_performance))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of every scheme over its gap-filled series."""
    return analyses.daily_returns(clean.clean_nav_history(_raw(spark, data_dir).nav_history))


# ---- price-history analytics ----------------------------------------------------------------------------------


def _valid_prices(raw: RawTables) -> DataFrame:
    return clean.valid_prices(raw.nav_history)


def nav_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of each scheme's price history."""
    return nav.nav_gap_report(_valid_prices(_raw(spark, data_dir)))


def stale_schemes(spark: SparkSession, data_dir: str, grace_days: int = 5) -> DataFrame:
    """Schemes whose prices stopped early or never started."""
    raw = _raw(spark, data_dir)
    return nav.stale_schemes(_valid_prices(raw), raw.fund_master, grace_days)


def nav_jump_alerts(spark: SparkSession, data_dir: str, limit_pct: float = 10.0) -> DataFrame:
    """Suspicious jumps between consecutive valid prices."""
    return nav.nav_jump_alerts(_valid_prices(_raw(spark, data_dir)), limit_pct)


def scheme_trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1-, 3- and 5-year returns per scheme."""
    return nav.scheme_trailing_returns(clean.clean_nav_history(_raw(spark, data_dir).nav_history))


def nav_rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling one-year return per scheme and day over the gap-filled series."""
    return nav.nav_rolling_returns(clean.clean_nav_history(_raw(spark, data_dir).nav_history))


def scheme_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing returns and expense ratio of each scheme ranked within its sub-category."""
    raw = _raw(spark, data_dir)
    trailing = nav.scheme_trailing_returns(clean.clean_nav_history(raw.nav_history))
    return nav.scheme_peer_ranks(trailing, raw.fund_master)


def scheme_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised volatility and maximum drawdown per scheme."""
    return nav.scheme_risk_metrics(_valid_prices(_raw(spark, data_dir)))


def scheme_benchmark_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta, correlation and tracking error against each scheme's benchmark index."""
    raw = _raw(spark, data_dir)
    return nav.scheme_benchmark_fit(
        _valid_prices(raw), raw.fund_master, clean.clean_benchmarks(raw.benchmark_indices)
    )


# ---- investor analytics ---------------------------------------------------------------------------------------


def investor_units_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units bought or redeemed by each valid transaction."""
    raw = _raw(spark, data_dir)
    return investors.investor_units_ledger(_valid_tx(raw), clean.clean_nav_history(raw.nav_history))


def investor_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net units, money in and out, and current value per investor and scheme."""
    raw = _raw(spark, data_dir)
    nav_daily = clean.clean_nav_history(raw.nav_history)
    ledger = investors.investor_units_ledger(_valid_tx(raw), nav_daily)
    return investors.investor_portfolio_value(ledger, nav_daily)


def investor_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised money-weighted return per investor."""
    raw = _raw(spark, data_dir)
    nav_daily = clean.clean_nav_history(raw.nav_history)
    ledger = investors.investor_units_ledger(_valid_tx(raw), nav_daily)
    return investors.investor_xirr(ledger, nav_daily)


def scheme_monthly_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, redemptions and net flow per scheme and month."""
    return investors.scheme_monthly_net_flows(_valid_tx(_raw(spark, data_dir)))


def sip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive SIP months per investor and scheme."""
    return investors.sip_streaks(_clean_tx(_raw(spark, data_dir)))


def sip_dropouts(spark: SparkSession, data_dir: str, quiet_months: int = 3) -> DataFrame:
    """SIPs with no instalment in the latest months."""
    return investors.sip_dropouts(_clean_tx(_raw(spark, data_dir)), quiet_months)


def investor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of investors and their later activity."""
    return investors.investor_cohort_retention(_valid_tx(_raw(spark, data_dir)))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction rows submitted more than once."""
    return investors.duplicate_transactions(_raw(spark, data_dir).investor_transactions)


def kyc_pending_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money moved by investors with pending KYC per state."""
    return investors.kyc_pending_exposure(_valid_tx(_raw(spark, data_dir)))


def approx_distinct_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct investors per state and month."""
    return investors.approx_distinct_investors(_valid_tx(_raw(spark, data_dir)))


def scheme_investor_reach(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Approximate distinct investors per scheme and month, and over the year that ends with it, from stored monthly sketches."""
    sketches = materialize(reach.investor_sketches(_valid_tx(_raw(spark, data_dir))), "investor_sketches")
    return reach.trailing_investors(sketches, months)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per transaction type."""
    return investors.approx_amount_quantiles(_valid_tx(_raw(spark, data_dir)))


def approx_top_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemes with at least one percent of all transactions."""
    return investors.approx_top_schemes(_valid_tx(_raw(spark, data_dir)))


# ---- portfolio holdings ---------------------------------------------------------------------------------------


def _holdings(raw: RawTables) -> DataFrame:
    return clean.clean_holdings(raw.portfolio_holdings)


def holdings_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio overlap of scheme pairs sharing stocks on a disclosure date."""
    return holdings.holdings_overlap(_holdings(_raw(spark, data_dir)))


def fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks held, top-ten weight and concentration index per scheme and date."""
    return holdings.fund_concentration(_holdings(_raw(spark, data_dir)))


def most_held_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemes holding each stock and their combined market value per date."""
    return holdings.most_held_stocks(_holdings(_raw(spark, data_dir)))


def holdings_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total disclosed weight and missing weights per scheme and date."""
    return holdings.holdings_weight_check(_holdings(_raw(spark, data_dir)))


def house_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value per fund house, sector and disclosure date."""
    raw = _raw(spark, data_dir)
    return holdings.house_sector_exposure(_holdings(raw), raw.fund_master)


# ---- industry series ------------------------------------------------------------------------------------------


def fund_house_aum_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund house's share of industry AUM and rank at every snapshot."""
    return analyses.fund_house_aum_share(clean.clean_aum(_raw(spark, data_dir).aum_by_fund_house))


def category_inflow_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every category by net inflow within each month."""
    return analyses.category_inflow_ranks(clean.clean_category_inflows(_raw(spark, data_dir).category_inflows))


# ---- data quality ---------------------------------------------------------------------------------------------


def _datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every raw dataset; one that cannot be opened fails the job, so no profile leaves it out silently."""
    return {name: read_raw(spark, data_dir, name) for name in RAW_DATASETS}


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of every raw dataset."""
    return profiling.profile_shape(spark, _datasets(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every raw dataset (affected columns only)."""
    return profiling.profile_nulls(spark, _datasets(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, per raw dataset."""
    return profiling.profile_duplicates(spark, _datasets(spark, data_dir))


def profile_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied return figures that are missing or not numbers, per column."""
    return quality.performance_non_numeric(_raw(spark, data_dir).scheme_performance)


def explore_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, code lengths and code range of the fund master."""
    return quality.explore_master(_raw(spark, data_dir).fund_master)


def validate_amfi_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-master codes against price-history codes."""
    raw = _raw(spark, data_dir)
    return quality.validate_amfi_codes(raw.fund_master, raw.nav_history)


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched scheme names checked against the fund master."""
    raw = _raw(spark, data_dir)
    return quality.name_mismatches(raw.nav_fetches, raw.fund_master)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined quality report over all raw datasets."""
    frames, status = load_datasets(spark, data_dir, RAW_DATASETS)
    return quality.data_quality_report(spark, frames, status)


# ---- fetched price histories ----------------------------------------------------------------------------------


def parse_nav_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price-history answers flattened to one row per scheme and reported day."""
    return fetch.parse_nav_payloads(_raw(spark, data_dir).nav_fetches)


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the price-history requests."""
    return fetch.fetch_run_summary(_raw(spark, data_dir).nav_fetches)


def fetch_scheme_navs(
    spark: SparkSession, data_dir: str, url_template: str, out_dir: str | None = None, partitions: int = 6
) -> DataFrame:
    """Request every fund-master scheme's price history from ``url_template`` (with ``{code}`` for the scheme code),
    at most ``partitions`` at a time; the stored answers."""
    keys = _raw(spark, data_dir).fund_master.select("amfi_code").distinct()
    transport = partial(fetch.HttpTransport, url_template)
    return fetches.store_fetches(spark, keys, "amfi_code", transport, out_dir, partitions=partitions)


# ---- warehouse ------------------------------------------------------------------------------------------------


def check_constraints(spark: SparkSession, data_dir: str, review_dir: str | None = None) -> DataFrame:
    """Rule violations of the cleaned tables; the offending rows are written to ``review_dir`` for review."""
    tables = warehouse.cleaned_tables(spark, _raw(spark, data_dir))
    review = review_dir or f"{job_folder(spark, 'check_constraints')}/violations"
    return warehouse.check_constraints(spark, tables, review)


def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, check and load the eleven warehouse tables; rows loaded per table."""
    return warehouse.build_warehouse(spark, _raw(spark, data_dir), out_dir)


def add_delivery(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Add a later delivery of raw datasets to the warehouse in ``out_dir``; rows before, added and after per table."""
    return deliveries.add_delivery(spark, _raw(spark, data_dir), out_dir)


def reconcile_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned row counts against the rows a warehouse load wrote (loading first into ``out_dir``)."""
    raw = _raw(spark, data_dir)
    out_dir = output_folder(spark, "warehouse", out_dir)
    warehouse.build_warehouse(spark, raw, out_dir)
    return warehouse.reconcile_counts(spark, raw, out_dir)


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions with consecutive ids in the warehouse's declared order."""
    return warehouse.transaction_ids(_clean_tx(_raw(spark, data_dir)))


def delete_fund_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove the default set of schemes with all their rows from the warehouse, which is loaded first where it is
    empty; removed and remaining rows per table."""
    out_dir = output_folder(spark, "warehouse", out_dir)
    if not current_folders(spark, out_dir):
        warehouse.build_warehouse(spark, _raw(spark, data_dir), out_dir)
    return warehouse.delete_fund_cascade(spark, out_dir)


def refresh_nav_from_fetches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetched prices merged into the price history and the daily series rebuilt and written."""
    raw = _raw(spark, data_dir)
    refreshed = fetches.refresh_nav_from_fetches(raw.nav_history, raw.nav_fetches)
    return fetches.upsert_fact_nav(spark, refreshed, out_dir)


def write_nav_per_scheme(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each scheme's latest fetched history written to its own folder, plus a combined output."""
    return fetches.write_nav_per_scheme(spark, _raw(spark, data_dir).nav_fetches, out_dir)


# ---- streaming ------------------------------------------------------------------------------------------------


def stream_clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions cleaned as their files land, appended to the warehouse table."""
    return ingest.stream_clean_transactions(spark, data_dir, out_dir)


def stream_state_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running transaction totals per state over streamed transactions."""
    return ingest.stream_state_totals(spark, data_dir, out_dir)


def stream_nav_fetches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest fetched price per scheme and day, upserted as fetch results land."""
    return ingest.stream_nav_fetches(spark, data_dir, out_dir)


def stream_nav_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-free price series kept up to date while prices arrive."""
    return ingest.stream_nav_history(spark, data_dir, out_dir)


def stream_activity_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bursts of activity per investor, followed while transactions arrive."""
    return ingest.stream_activity_bursts(spark, data_dir, out_dir)


# ---- investors' plans, profiles and gains -------------------------------------------------------------------------


def _ledger(raw: RawTables, nav_daily: DataFrame) -> DataFrame:
    return investors.investor_units_ledger(_valid_tx(raw), nav_daily)


def redemption_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, proceeds and holding time of every redemption, first in, first out."""
    raw = _raw(spark, data_dir)
    return gains.redemption_cost_basis(_ledger(raw, clean.clean_nav_history(raw.nav_history)))


def sip_backtest(spark: SparkSession, data_dir: str, amount: float = sip.INSTALMENT_INR) -> DataFrame:
    """What a fixed monthly investment in each scheme would be worth, for every month it could have started."""
    return sip.sip_backtest(clean.clean_nav_history(_raw(spark, data_dir).nav_history), amount)


def sip_lapse_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each running SIP stops within three months."""
    return sip.sip_lapse_forecast(_clean_tx(_raw(spark, data_dir)))


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each investor's money sits in which sector."""
    raw = _raw(spark, data_dir)
    nav_daily = clean.clean_nav_history(raw.nav_history)
    portfolio = investors.investor_portfolio_value(_ledger(raw, nav_daily), nav_daily)
    return holdings.investor_sector_exposure(portfolio, _holdings(raw))


def holdings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every scheme bought and sold between disclosures."""
    return holdings.holdings_changes(_holdings(_raw(spark, data_dir)))


def build_investor_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One profile per investor, written to the warehouse as dim_investor."""
    out_dir = output_folder(spark, "warehouse", out_dir)
    profile = profiles.investor_dimension(_valid_tx(_raw(spark, data_dir)))
    write_and_publish(spark, out_dir, {"dim_investor": profile})
    return warehouse.read_table(spark, out_dir, "dim_investor")


def investor_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investor's profile as periods of validity."""
    return profiles.profile_history(_valid_tx(_raw(spark, data_dir)))


def investor_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value of all schemes of an investor, for every month with a transaction."""
    raw = _raw(spark, data_dir)
    nav_daily = clean.clean_nav_history(raw.nav_history)
    return statements.investor_statements(_ledger(raw, nav_daily), nav_daily)


def investor_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each investor could lose in one day, from today's holdings and all past trading days."""
    raw = _raw(spark, data_dir)
    nav_daily = clean.clean_nav_history(raw.nav_history)
    portfolio = investors.investor_portfolio_value(_ledger(raw, nav_daily), nav_daily)
    return risk.investor_value_at_risk(portfolio, raw.nav_history, nav_daily)


def nav_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions booked at prices that fetched answers have since restated, and the units to correct."""
    raw = _raw(spark, data_dir)
    restated = fetches.refresh_nav_from_fetches(raw.nav_history, raw.nav_fetches)
    return statements.nav_restatement_impact(_valid_tx(raw), clean.clean_nav_history(raw.nav_history), restated)


def match_returned_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheme that each fetched price history belongs to by its name."""
    raw = _raw(spark, data_dir)
    return names.match_returned_names(raw.nav_fetches, raw.fund_master)


def scheme_style_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of market indices that follows each scheme's weekly returns best."""
    raw = _raw(spark, data_dir)
    return style.scheme_style_mix(clean.clean_nav_history(raw.nav_history), clean.clean_benchmarks(raw.benchmark_indices))


def lowest_risk_mix(spark: SparkSession, data_dir: str, weeks: int = lowest_risk.WEEKS) -> DataFrame:
    """The mix of each sub-category's schemes whose weekly returns would have varied least."""
    raw = _raw(spark, data_dir)
    return lowest_risk.lowest_risk_mix(clean.clean_nav_history(raw.nav_history), clean.clean_fund_master(raw.fund_master), weeks)


def scheme_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calm and restless times of every scheme, split where the volatility of its weekly returns breaks."""
    return regimes.volatility_regimes(clean.clean_nav_history(_raw(spark, data_dir).nav_history))


def schemes_bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of schemes that many investors buy together."""
    return baskets.schemes_bought_together(_clean_tx(_raw(spark, data_dir)), min_share)


def check_supplied_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied performance figures beside those computed from prices and index levels."""
    raw = _raw(spark, data_dir)
    trailing = nav.scheme_trailing_returns(clean.clean_nav_history(raw.nav_history))
    index = nav.benchmark_returns(trailing, raw.fund_master, clean.clean_benchmarks(raw.benchmark_indices))
    fit, risk = scheme_benchmark_fit(spark, data_dir), scheme_risk_metrics(spark, data_dir)
    return nav.check_supplied_performance(raw.scheme_performance, [trailing, index, fit, risk])


# ---- CSV files ------------------------------------------------------------------------------------------------

# Warehouse table behind each file of the cleaned layer, in file order.
CSV_EXPORTS = {
    "01_fund_master": "dim_fund",
    "02_nav_history": "fact_nav",
    "03_aum_by_fund_house": "fact_aum",
    "04_monthly_sip_inflows": "monthly_sip_inflows",
    "05_category_inflows": "category_inflows",
    "06_industry_folio_count": "industry_folio_count",
    "07_scheme_performance": "fact_performance",
    "08_investor_transactions": "fact_transactions",
    "09_portfolio_holdings": "portfolio_holdings",
    "10_benchmark_indices": "benchmark_indices",
    "dim_date": "dim_date",
}


def export_processed_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cleaned dataset and the calendar as headed CSV folders, described as they read back."""
    folder = (out_dir or job_folder(spark, "csv")).rstrip("/")
    tables = warehouse.cleaned_tables(spark, _raw(spark, data_dir), materialize_prices=False)
    files = []
    for name, table in CSV_EXPORTS.items():
        write_csv(tables[table], f"{folder}/{name}.csv")
        files.append(describe_csv(spark, f"{folder}/{name}.csv").select(F.lit(f"{name}.csv").alias("file_name"), "*"))
    return union_all(files)


def load_csv_datasets(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Columns of the raw datasets in a folder of CSV files, read in full with their declared types.

    Whether each file loaded, is missing or failed, and why, is logged. Every other job takes such a folder too.
    """
    columns, status = profile_csv_datasets(spark, csv_dir)
    for row in status.collect():
        log.log(logging.INFO if row.status == "loaded" else logging.WARNING, "%s: %s %s", row.dataset, row.status, row.error or "")
    return columns


# ---- return clusters ------------------------------------------------------------------------------------------


def fund_return_clusters(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Schemes grouped by similar daily return behaviour."""
    raw = _raw(spark, data_dir)
    return clusters.fund_return_clusters(clean.clean_nav_history(raw.nav_history), raw.fund_master, k)


# ---- column functions -----------------------------------------------------------------------------------------


def date_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dates and calendar attributes of every distinct transaction-date text."""
    return attributes.date_functions(_raw(spark, data_dir).investor_transactions)


def string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, lower-cased, measured and shortened scheme names."""
    return attributes.string_functions(_raw(spark, data_dir).fund_master)


def numeric_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient parsing, exact rounding, safe division and null defaults over scheme performance."""
    return attributes.numeric_functions(_raw(spark, data_dir).scheme_performance)


def json_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored service answers written as JSON text and read back field by field."""
    return attributes.json_functions(_raw(spark, data_dir).nav_fetches)
