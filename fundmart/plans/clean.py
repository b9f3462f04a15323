"""Cleaning of each raw dataset into its warehouse shape.

Every cleaner is a narrow projection except ``clean_nav_history``, which shuffles once to collapse repeated
prices and once by scheme to fill the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fundmart.functions.dates import parse_date, parse_month
from fundmart.functions.numeric import is_valid_price, lenient_double
from fundmart.functions.text import lookup, normalize_label
from fundmart.operators.cleaning import observe_counts
from fundmart.operators.timeseries import fill_daily
from fundmart.schemas import (
    EXPENSE_RATIO_RANGE,
    KYC_DEFAULT,
    KYC_STATES,
    PERFORMANCE_TEXT_RETURNS,
    RAW_COLUMNS,
    TRANSACTION_TYPES,
)

# Forms in which transaction dates arrive; the time of day is dropped.
TRANSACTION_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss")


def valid_prices(raw_nav: DataFrame, on_conflict: str = "raise") -> DataFrame:
    """One usable price per scheme and day: ``(amfi_code, date, nav)``.

    Drops null, NaN, zero and negative prices and collapses repeated rows. Two different prices for one scheme
    and day fail the job (``on_conflict='raise'``) or resolve to the larger or smaller (``'max'``, ``'min'``).
    Copies collapse before the shuffle, so the per-scheme windows that follow (gap filling, returns) receive at most
    one row per scheme and day, however often a price was delivered.
    """
    priced = raw_nav.where(is_valid_price("nav")).select(
        "amfi_code", parse_date("nav_date").alias("date"), "nav"
    )
    grouped = priced.groupBy("amfi_code", "date").agg(F.min("nav").alias("_lo"), F.max("nav").alias("_hi"))
    if on_conflict == "max":
        nav = F.col("_hi")
    elif on_conflict == "min":
        nav = F.col("_lo")
    else:
        nav = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
            F.raise_error(F.concat(F.lit("two prices for scheme "), F.col("amfi_code").cast("string"))).cast("double")
        )
    return grouped.select("amfi_code", "date", nav.alias("nav"))


def clean_nav_history(
    raw_nav: DataFrame,
    metrics: Observation | None = None,
    on_conflict: str = "raise",
    max_span_days: int | None = None,
) -> DataFrame:
    """Gap-free calendar-day price series per scheme: ``(amfi_code, date, nav)``.

    Each scheme runs from its first to its last valid price; weekends, holidays and bad days carry the latest
    earlier valid price. ``metrics`` (optional) counts the rows dropped for a missing or non-positive price.
    """
    raw = observe_counts(raw_nav, metrics, dropped_nav=~is_valid_price("nav"))
    return fill_daily(valid_prices(raw, on_conflict), "amfi_code", "date", ["nav"], max_span_days=max_span_days)


def filled_row_count(raw_nav: DataFrame) -> DataFrame:
    """One-row frame ``rows``: how many rows ``clean_nav_history`` returns, without generating them.

    The filled series has one row per calendar day from each scheme's first to its last valid price, so its
    size is the sum of those spans, taken from one aggregate over the valid prices.
    """
    spans = valid_prices(raw_nav).groupBy("amfi_code").agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("_days")
    )
    return spans.agg(F.coalesce(F.sum("_days"), F.lit(0)).cast("long").alias("rows"))


def clean_transactions(raw: DataFrame, metrics: Observation | None = None) -> DataFrame:
    """Standardised transactions: canonical type (SIP, Lumpsum, Redemption or null) and KYC label (Verified or
    Pending), ISO dates, positive amounts only. Repeated rows stay; there is no transaction id to tell them
    apart. ``metrics`` counts unmapped types, dropped amounts and KYC values defaulted to Pending.

    The mapped labels and the amount test are computed once per row as columns; the counts read those columns.
    """
    amount = F.col("amount_inr")
    staged = raw.select(
        *RAW_COLUMNS["investor_transactions"],
        lookup(TRANSACTION_TYPES, normalize_label("transaction_type")).alias("_type"),
        lookup(KYC_STATES, normalize_label("kyc_status")).alias("_kyc"),
        (amount.isNotNull() & ~F.isnan(amount) & (amount > 0)).alias("_ok"),
    )
    observed = observe_counts(
        staged,
        metrics,
        unmapped_type=F.col("_type").isNull(),
        dropped_amount=~F.col("_ok"),
        kyc_defaulted=F.col("_kyc").isNull(),
    )
    cols = []
    for c in RAW_COLUMNS["investor_transactions"]:
        if c == "transaction_date":
            cols.append(parse_date(c, TRANSACTION_DATE_FORMATS).alias(c))
        elif c == "transaction_type":
            cols.append(F.col("_type").alias(c))
        elif c == "kyc_status":
            cols.append(F.coalesce(F.col("_kyc"), F.lit(KYC_DEFAULT)).alias(c))
        else:
            cols.append(F.col(c))
    return observed.where(F.col("_ok")).select(*cols)


def valid_transactions(clean: DataFrame) -> DataFrame:
    """Cleaned transactions with a known type: the rows the warehouse loads."""
    return clean.where(F.col("transaction_type").isNotNull())


def clean_performance(raw: DataFrame) -> DataFrame:
    """Supplied return figures as doubles, with missing or unparseable text as 0.0; all 19 columns kept."""
    return raw.select(
        *[
            lenient_double(c, 0.0).alias(c) if c in PERFORMANCE_TEXT_RETURNS else F.col(c)
            for c in RAW_COLUMNS["scheme_performance"]
        ]
    )


def expense_ratio_outliers(raw_performance: DataFrame, lo: float = EXPENSE_RATIO_RANGE[0], hi: float = EXPENSE_RATIO_RANGE[1]) -> DataFrame:
    """Schemes whose supplied expense ratio is below ``lo`` or above ``hi`` (bounds and nulls pass); the rows
    are reported for review and stay in the cleaned data."""
    e = F.col("expense_ratio_pct")
    return raw_performance.where((e < lo) | (e > hi)).select("amfi_code", "scheme_name", "expense_ratio_pct")


def _parse_columns(raw: DataFrame, dataset: str, parsers: dict) -> DataFrame:
    return raw.select(*[parsers[c](c).alias(c) if c in parsers else F.col(c) for c in RAW_COLUMNS[dataset]])


def clean_fund_master(raw: DataFrame) -> DataFrame:
    """Fund master with ``launch_date`` parsed; names keep their spacing, nulls stay."""
    return _parse_columns(raw, "fund_master", {"launch_date": parse_date})


def clean_aum(raw: DataFrame) -> DataFrame:
    """Fund-house AUM snapshots with the snapshot ``date`` parsed."""
    return _parse_columns(raw, "aum_by_fund_house", {"date": parse_date})


def clean_holdings(raw: DataFrame) -> DataFrame:
    """Scheme holdings with ``portfolio_date`` parsed; repeated rows and sector spelling are kept."""
    return _parse_columns(raw, "portfolio_holdings", {"portfolio_date": parse_date})


def clean_benchmarks(raw: DataFrame) -> DataFrame:
    """Index closes with ``date`` parsed; missing days are not filled."""
    return _parse_columns(raw, "benchmark_indices", {"date": parse_date})


def clean_sip_inflows(raw: DataFrame) -> DataFrame:
    """Industry SIP flows keyed by the first day of each month."""
    return _parse_columns(raw, "monthly_sip_inflows", {"month": parse_month})


def clean_category_inflows(raw: DataFrame) -> DataFrame:
    """Category net inflows keyed by the first day of each month."""
    return _parse_columns(raw, "category_inflows", {"month": parse_month})


def clean_folio_counts(raw: DataFrame) -> DataFrame:
    """Industry folio counts keyed by the first day of each month."""
    return _parse_columns(raw, "industry_folio_count", {"month": parse_month})
