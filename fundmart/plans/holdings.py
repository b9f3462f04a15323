"""Portfolio analytics over disclosed scheme holdings: overlap, concentration, popular stocks, weight checks and
fund-house sector exposure.

Holdings are disclosed at month ends; exact repeated rows are double submissions and are counted once. Every
aggregate is keyed by a disclosure date plus a scheme, stock or house, so work spreads over those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.numeric import exact_decimal, is_missing_number, is_valid_price
from fundmart.functions.text import strip_ws
from fundmart.operators.overlap import pairwise_overlap

# Largest holdings summed for the concentration figure.
TOP_HOLDINGS = 10

RUPEES_PER_CRORE = 10_000_000


def distinct_holdings(holdings: DataFrame) -> DataFrame:
    """Cleaned holdings with exact repeated rows counted once (copies collapse map-side)."""
    return holdings.dropDuplicates()


def _exact_sum(c) -> F.Column:
    return F.sum(exact_decimal(c)).cast("double")


def holdings_overlap(holdings: DataFrame, blocks: int | None = None) -> DataFrame:
    """For each disclosure date and pair of schemes ``code_a < code_b`` sharing a stock: the number of shared
    stocks and the sum over them of the smaller of the two weights (a null weight counts as 0)."""
    weights = distinct_holdings(holdings).groupBy("portfolio_date", "amfi_code", "stock_symbol").agg(
        F.sum(F.coalesce(F.col("weight_pct"), F.lit(0.0))).alias("w")
    )
    pairs = pairwise_overlap(weights, ["portfolio_date"], "amfi_code", "stock_symbol", "w", blocks=blocks)
    return pairs.select(
        "portfolio_date", "code_a", "code_b", F.col("common").alias("common_stocks"), F.col("overlap").alias("overlap_pct")
    )


def fund_concentration(holdings: DataFrame, top: int = TOP_HOLDINGS) -> DataFrame:
    """Per scheme and date: stocks held, weight of the ``top`` largest holdings and the Herfindahl index
    Σ (weight / 100)². Rows without a weight are left out."""
    per_stock = (
        distinct_holdings(holdings)
        .where(F.col("weight_pct").isNotNull())
        .groupBy("amfi_code", "portfolio_date", "stock_symbol")
        .agg(F.sum("weight_pct").alias("w"))
    )
    w = Window.partitionBy("amfi_code", "portfolio_date").orderBy(F.col("w").desc(), "stock_symbol")
    ranked = per_stock.withColumn("_r", F.row_number().over(w))
    return ranked.groupBy("amfi_code", "portfolio_date").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.sum(F.when(F.col("_r") <= top, F.col("w"))).alias("top10_weight_pct"),
        F.sum(F.pow(F.col("w") / 100.0, 2)).alias("hhi"),
    )


def most_held_stocks(holdings: DataFrame) -> DataFrame:
    """Per stock and disclosure date: schemes holding it and their combined market value."""
    return distinct_holdings(holdings).groupBy("stock_symbol", "portfolio_date").agg(
        F.count_distinct("amfi_code").alias("n_schemes"),
        _exact_sum("market_value_cr").alias("total_market_value_cr"),
    )


def holdings_weight_check(holdings: DataFrame) -> DataFrame:
    """Per scheme and date: total disclosed weight, rows without a weight and whether the total passes 100."""
    agg = distinct_holdings(holdings).groupBy("amfi_code", "portfolio_date").agg(
        F.coalesce(_exact_sum("weight_pct"), F.lit(0.0)).alias("total_weight_pct"),
        F.count_if(F.col("weight_pct").isNull()).alias("null_weights"),
    )
    return agg.withColumn("over_100", F.col("total_weight_pct") > 100.0)


def house_sector_exposure(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Market value each fund house holds per sector and disclosure date, with the schemes contributing.

    Holdings are reduced to (scheme, sector, date) before meeting the fund dimension, so the join sees one row
    per scheme and sector rather than one per stock.
    """
    per_scheme = (
        distinct_holdings(holdings)
        .where(F.col("sector").isNotNull())
        .groupBy("amfi_code", "sector", "portfolio_date")
        .agg(F.sum(exact_decimal("market_value_cr")).alias("_mv"))
    )
    houses = funds.select("amfi_code", "fund_house")
    joined = per_scheme.join(houses, "amfi_code")
    return joined.groupBy("fund_house", "sector", "portfolio_date").agg(
        F.sum("_mv").cast("double").alias("market_value_cr"),
        F.count_distinct("amfi_code").alias("n_schemes"),
    )


def holdings_changes(holdings: DataFrame) -> DataFrame:
    """What each scheme bought and sold between two disclosures that follow each other.

    Per scheme, later date and stock held on either date: whether the stock entered, left or was held, its weight and
    number of shares before and after (0 where not held, null where not disclosed) and the change in shares. Every
    holding counts once for its own date and once for the scheme's next one, so one aggregate pairs the two.
    """
    rows = distinct_holdings(holdings)
    dates = rows.select("amfi_code", "portfolio_date").distinct()
    timeline = Window.partitionBy("amfi_code").orderBy("portfolio_date")
    dates = dates.select(
        "amfi_code",
        "portfolio_date",
        F.lag("portfolio_date").over(timeline).alias("previous_date"),
        F.lead("portfolio_date").over(timeline).alias("next_date"),
    )
    price = F.when(is_valid_price("current_price_inr"), F.col("current_price_inr"))
    position = F.struct(F.col("weight_pct").alias("weight"), (F.col("market_value_cr") * RUPEES_PER_CRORE / price).alias("shares"))
    held = rows.select("amfi_code", "portfolio_date", "stock_symbol", position.alias("position")).join(
        dates, ["amfi_code", "portfolio_date"]
    )
    nothing = F.lit(None).cast("struct<weight: double, shares: double>")
    sides = F.array(
        F.struct(F.col("portfolio_date").alias("day"), F.col("previous_date").alias("previous"), nothing.alias("before"), F.col("position").alias("after")),
        F.struct(F.col("next_date").alias("day"), F.col("portfolio_date").alias("previous"), F.col("position").alias("before"), nothing.alias("after")),
    )
    both = held.select("amfi_code", "stock_symbol", F.explode(sides).alias("s")).where("s.day IS NOT NULL AND s.previous IS NOT NULL")
    paired = both.groupBy("amfi_code", F.col("s.day").alias("portfolio_date"), "stock_symbol").agg(
        F.max("s.previous").alias("previous_date"), F.max("s.before").alias("b"), F.max("s.after").alias("a")
    )
    change = F.when(F.col("b").isNull(), "entered").when(F.col("a").isNull(), "left").otherwise("held")
    figures = [
        F.when(F.col(side).isNull(), 0.0).otherwise(F.col(side)[figure]).alias(f"{figure}_{name}")
        for figure in ("weight", "shares")
        for side, name in (("b", "before"), ("a", "after"))
    ]
    changed = paired.select("amfi_code", "portfolio_date", "stock_symbol", "previous_date", change.alias("change"), *figures)
    return changed.withColumn("shares_change", F.col("shares_after") - F.col("shares_before"))


def scheme_sectors(holdings: DataFrame) -> DataFrame:
    """Per scheme the share of its assets in each sector on its latest disclosure date: ``(amfi_code, sectors)``.

    ``sectors`` ends with a null sector that holds what is not disclosed, so that its weights add up to 100.
    """
    latest = holdings.groupBy("amfi_code").agg(F.max("portfolio_date").alias("portfolio_date"))
    sector = F.upper(strip_ws("sector"))
    weights = (
        distinct_holdings(holdings.join(latest, ["amfi_code", "portfolio_date"]))
        .select("amfi_code", sector.alias("sector"), "weight_pct")
        .where((F.col("sector") != "") & ~is_missing_number("weight_pct"))
        .groupBy("amfi_code", "sector")
        .agg(F.sum("weight_pct").alias("weight"))
    )
    listed = weights.groupBy("amfi_code").agg(
        F.collect_list(F.struct("sector", "weight")).alias("sectors"), F.sum("weight").alias("disclosed")
    )
    rest = F.struct(F.lit(None).cast("string").alias("sector"), (100.0 - F.col("disclosed")).alias("weight"))
    return listed.select("amfi_code", F.array_append("sectors", rest).alias("sectors"))


# Parts in which the investors of one scheme meet its sectors, so that a popular scheme does not end up in one task.
INVESTOR_PARTS = 16


def investor_sector_exposure(portfolio: DataFrame, holdings: DataFrame) -> DataFrame:
    """How much of each investor's money sits in which sector, looking through the schemes to their stocks.

    The null sector is money in cash, debt and anything not disclosed. Schemes are reduced to one row with their
    sector weights before they meet the investors, so the join adds no rows. Each investor's sectors are then added up where
    all of them are: sums by scheme would hardly be fewer than the rows.
    """
    part = F.pmod(F.xxhash64("investor_id"), F.lit(INVESTOR_PARTS)).cast("int")
    owned = portfolio.where(F.col("value_inr") > 0).select("investor_id", "amfi_code", "value_inr", part.alias("part"))
    sectors = scheme_sectors(holdings).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(INVESTOR_PARTS - 1))))
    undisclosed = F.array(F.struct(F.lit(None).cast("string").alias("sector"), F.lit(100.0).alias("weight")))
    through = owned.join(sectors, ["amfi_code", "part"], "left").select(
        "investor_id", "value_inr", F.inline(F.coalesce("sectors", undisclosed))
    ).repartition("investor_id")
    exposure = through.groupBy("investor_id", "sector").agg(F.sum(F.col("value_inr") * F.col("weight") / 100.0).alias("exposure_inr"))
    total = F.sum("exposure_inr").over(Window.partitionBy("investor_id"))
    return exposure.withColumn("share_pct", F.col("exposure_inr") / total * 100.0)
