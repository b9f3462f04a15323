"""Investor and scheme-flow analytics over cleaned transactions.

"Valid transactions" are cleaned rows with a known type. Aggregations are partially computed in each task
before shuffling, so a scheme or investor holding a large share of the rows is reduced map-side; windows are
partitioned by investor (and scheme) and span at most the months an investor is active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.dates import month_start
from fundmart.functions.numeric import exact_decimal
from fundmart.operators.xirr import signed_flow, xirr

PURCHASE_TYPES = ["SIP", "Lumpsum"]
REDEMPTION = "Redemption"


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def index_to_month(c) -> F.Column:
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def _exact_sum_as_double(c: F.Column) -> F.Column:
    return F.sum(exact_decimal(c)).cast("double")


def investor_units_ledger(valid_tx: DataFrame, nav_daily: DataFrame) -> DataFrame:
    """Units bought or redeemed by each transaction at the scheme's filled price of that day.

    An equi-join on (scheme, day): a popular scheme spreads over its days, and adaptive execution splits any
    remaining skewed partition.
    """
    prices = nav_daily.select("amfi_code", F.col("date").alias("transaction_date"), "nav")
    joined = valid_tx.select("investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr").join(
        prices, ["amfi_code", "transaction_date"], "left"
    )
    units = F.col("amount_inr") / F.col("nav")
    return joined.select(
        "investor_id",
        "amfi_code",
        "transaction_date",
        "transaction_type",
        "amount_inr",
        "nav",
        F.when(F.col("transaction_type") == REDEMPTION, -units).otherwise(units).alias("units"),
    )


def last_prices(nav_daily: DataFrame) -> DataFrame:
    """Each scheme's price on its last day: ``(amfi_code, last_nav)``."""
    return nav_daily.groupBy("amfi_code").agg(F.max_by("nav", "date").alias("last_nav"))


def with_last_price(rows: DataFrame, nav_daily: DataFrame) -> DataFrame:
    """``rows`` with ``last_nav`` of their scheme, null if it has none.

    The prices, two numbers per scheme, are sent to the rows: dealt out by scheme, all rows of a popular one would meet in one task.
    """
    return rows.join(F.broadcast(last_prices(nav_daily)), "amfi_code", "left")


def investor_portfolio_value(ledger: DataFrame, nav_daily: DataFrame) -> DataFrame:
    """Per investor and scheme: money in, money out, net units and their value at the scheme's last price."""
    amount = F.col("amount_inr")
    ttype = F.col("transaction_type")
    holdings = ledger.groupBy("investor_id", "amfi_code").agg(
        F.coalesce(_exact_sum_as_double(F.when(ttype.isin(PURCHASE_TYPES), amount)), F.lit(0.0)).alias("invested_inr"),
        F.coalesce(_exact_sum_as_double(F.when(ttype == REDEMPTION, amount)), F.lit(0.0)).alias("redeemed_inr"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("net_units"),
    )
    valued = with_last_price(holdings, nav_daily)
    return valued.select(
        "investor_id",
        "amfi_code",
        "invested_inr",
        "redeemed_inr",
        "net_units",
        "last_nav",
        (F.col("net_units") * F.col("last_nav")).alias("value_inr"),
    )


def investor_xirr(ledger: DataFrame, nav_daily: DataFrame) -> DataFrame:
    """Annualised money-weighted return of each investor across schemes.

    Flows: money paid in is negative, redemptions positive, plus one final flow on the latest price day equal
    to the investor's current holdings value. That value is the sum over the investor's ledger rows of units ×
    the scheme's last price, so every ledger row yields its dated flow and its share of the final flow, and the
    ledger is read once.
    """
    as_of = nav_daily.agg(F.max("date")).scalar()
    valued = with_last_price(ledger, nav_daily)
    flow = signed_flow(F.col("transaction_type"), F.col("amount_inr"), [REDEMPTION])
    held = F.coalesce(F.col("units") * F.col("last_nav"), F.lit(0.0))
    parts = F.array(
        F.struct(F.col("transaction_date").alias("day"), flow.alias("flow"), F.lit(1).alias("n")),
        F.struct(as_of.alias("day"), held.alias("flow"), F.lit(0).alias("n")),
    )
    rows = valued.select("investor_id", F.explode(parts).alias("_p")).select("investor_id", "_p.*")
    rates = xirr(rows, "investor_id", "day", "flow", weight="n")
    return rates.select("investor_id", (F.col("n_flows") + 1).alias("n_flows"), "xirr")


def scheme_monthly_net_flows(valid_tx: DataFrame) -> DataFrame:
    """Per scheme and month: purchases, redemptions, net flow, transactions and distinct investors."""
    amount, ttype = F.col("amount_inr"), F.col("transaction_type")
    agg = valid_tx.groupBy("amfi_code", month_start("transaction_date").alias("month")).agg(
        F.coalesce(_exact_sum_as_double(F.when(ttype.isin(PURCHASE_TYPES), amount)), F.lit(0.0)).alias("purchases_inr"),
        F.coalesce(_exact_sum_as_double(F.when(ttype == REDEMPTION, amount)), F.lit(0.0)).alias("redemptions_inr"),
        F.sum(exact_decimal(F.when(ttype.isin(PURCHASE_TYPES), amount).otherwise(-amount))).cast("double").alias("net_flow_inr"),
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("investor_id").alias("investors"),
    )
    return agg


def sip_months(clean_tx: DataFrame) -> DataFrame:
    """Distinct (investor, scheme, month index) with at least one SIP instalment.

    Repeated instalments of a month collapse before the shuffle, so the per-plan windows and aggregates that follow
    receive at most one row per month.
    """
    sips = clean_tx.where(F.col("transaction_type") == "SIP")
    months = sips.select("investor_id", "amfi_code", _month_index("transaction_date").alias("_m"))
    return months.distinct()


def sip_streaks(clean_tx: DataFrame) -> DataFrame:
    """Longest run of consecutive SIP months per investor and scheme (earliest run on ties)."""
    months = sip_months(clean_tx)
    w = Window.partitionBy("investor_id", "amfi_code").orderBy("_m")
    islands = months.withColumn("_island", F.col("_m") - F.row_number().over(w))
    runs = islands.groupBy("investor_id", "amfi_code", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("_m").alias("_start"), F.max("_m").alias("_end")
    )
    best = runs.groupBy("investor_id", "amfi_code").agg(
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"), F.col("_end").alias("end"))).alias("_b"),
        F.sum("_len").alias("_active"),
    )
    return best.select(
        "investor_id",
        "amfi_code",
        (-F.col("_b.neg_len")).cast("int").alias("longest_streak_months"),
        index_to_month(F.col("_b.start")).alias("streak_start"),
        index_to_month(F.col("_b.end")).alias("streak_end"),
        F.col("_active").cast("int").alias("active_months"),
    )


def sip_dropouts(clean_tx: DataFrame, quiet_months: int = 3) -> DataFrame:
    """Investor-scheme SIPs with no instalment in the last ``quiet_months`` months of the data."""
    months = sip_months(clean_tx)
    as_of = months.agg(F.max("_m")).scalar()
    per = months.groupBy("investor_id", "amfi_code").agg(
        F.max("_m").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    return per.where(F.col("_last") <= as_of - quiet_months).select(
        "investor_id",
        "amfi_code",
        index_to_month(F.col("_last")).alias("last_sip_month"),
        F.col("_n").cast("int").alias("sip_months"),
    )


def investor_cohort_retention(valid_tx: DataFrame) -> DataFrame:
    """Investors grouped by month of first transaction and how many transact again in each later month."""
    # A month's rows collapse before any shuffle, so the first-month window gets one row per investor and month.
    active = valid_tx.select("investor_id", _month_index("transaction_date").alias("_m")).distinct()
    with_cohort = active.withColumn("_c", F.min("_m").over(Window.partitionBy("investor_id")))
    counts = with_cohort.groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_investors")
    )
    sizes = counts.where(F.col("month_offset") == 0).select("_c", F.col("active_investors").alias("cohort_size"))
    return counts.join(sizes, "_c").select(
        index_to_month(F.col("_c")).alias("cohort_month"),
        F.col("month_offset").cast("int"),
        "cohort_size",
        "active_investors",
        (F.col("active_investors") * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )


def duplicate_transactions(raw_tx: DataFrame) -> DataFrame:
    """Raw rows that arrived more than once (all columns equal as stored), with their number of copies.

    Copies collapse in each task's partial aggregate before the shuffle, so even a row repeated millions of
    times costs one row per task.
    """
    counted = raw_tx.groupBy(*raw_tx.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        "investor_id", "transaction_date", "amfi_code", "amount_inr", "copies"
    )


def kyc_pending_exposure(valid_tx: DataFrame) -> DataFrame:
    """Per state: money moved by investors with pending KYC, the state's total, the share and how many."""
    pending = F.col("kyc_status") == "Pending"
    agg = valid_tx.groupBy("state").agg(
        F.coalesce(_exact_sum_as_double(F.when(pending, F.col("amount_inr"))), F.lit(0.0)).alias("pending_amount_inr"),
        _exact_sum_as_double(F.col("amount_inr")).alias("total_amount_inr"),
        F.count_distinct(F.when(pending, F.col("investor_id"))).alias("pending_investors"),
    )
    return agg.select(
        "state",
        "pending_amount_inr",
        "total_amount_inr",
        F.try_divide(F.col("pending_amount_inr") * 100.0, F.col("total_amount_inr")).alias("pending_share_pct"),
        "pending_investors",
    )


def approx_distinct_investors(valid_tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct investors per state and month (HyperLogLog++; fixed memory per group)."""
    return valid_tx.groupBy("state", month_start("transaction_date").alias("month")).agg(
        F.approx_count_distinct("investor_id", rsd).alias("investors")
    )


def approx_amount_quantiles(valid_tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per transaction type (rank error ≤ n/accuracy)."""
    q = F.percentile_approx("amount_inr", [0.5, 0.9, 0.99], accuracy)
    agg = valid_tx.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("transaction_type", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_schemes(valid_tx: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Schemes receiving at least ``min_share`` of all transactions, with their counts.

    Scheme counts are exact: the grouping is reduced to one row per scheme in every task before the shuffle, so
    counting is as cheap as a sketch here and has no error.
    """
    counts = valid_tx.groupBy("amfi_code").agg(F.count(F.lit(1)).alias("approx_count"))
    total = valid_tx.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total)
