"""Capital gains: which purchases a redemption uses up, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fewer matched units than this are rounding, not a sale.
LEAST_UNITS = 1e-6


def redemption_cost_basis(ledger: DataFrame) -> DataFrame:
    """Cost, proceeds and holding time of each investor's redemptions per scheme and day, first in, first out.

    Think of all units an investor ever bought of a scheme as one line, oldest first. A day's purchases cover the
    stretch up to the sum bought by then, and a day's redemptions the stretch up to the sum matched by then. The ends
    of all stretches cut the line into pieces that belong to one purchase and one redemption each, so running windows
    over the ends replace any pairing of purchases with redemptions.

    Units that no earlier purchase covers stay unmatched: the sum matched by day t is the sum redeemed by t less the
    largest excess of redemptions over purchases on any day up to t.
    """
    key = ["investor_id", "amfi_code"]
    units = F.col("units")
    days = ledger.where(units.isNotNull()).groupBy(*key, F.col("transaction_date").alias("day")).agg(
        F.sum(F.when(units > 0, units).otherwise(0.0)).alias("bought"),
        F.sum(F.when(units < 0, -units).otherwise(0.0)).alias("redeemed"),
        F.max("nav").alias("nav"),
    )
    past = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = days.withColumn("bought_to", F.sum("bought").over(past)).withColumn("redeemed_to", F.sum("redeemed").over(past))
    excess = F.greatest(F.max(F.col("redeemed_to") - F.col("bought_to")).over(past), F.lit(0.0))
    # The sum matched never falls. Rounding can make it do so by a hair, which would move units to another redemption.
    summed = summed.withColumn("matched_to", F.col("redeemed_to") - excess).withColumn("matched_to", F.max("matched_to").over(past))

    purchase = F.struct("day", "nav")
    redemption = F.struct("day", "nav", "redeemed")
    no_purchase, no_redemption = F.lit(None).cast("struct<day: date, nav: double>"), F.lit(None).cast("struct<day: date, nav: double, redeemed: double>")
    ends = F.array(
        F.when(F.col("bought") > 0, F.struct(F.col("bought_to").alias("end"), purchase.alias("purchase"), no_redemption.alias("redemption"))),
        F.when(F.col("redeemed") > 0, F.struct(F.col("matched_to").alias("end"), no_purchase.alias("purchase"), redemption.alias("redemption"))),
    )
    ends = summed.select(*key, "day", F.inline(F.array_compact(ends)))
    # From the far end backwards, the last purchase and redemption seen are the ones that cover the piece below an end.
    back = Window.partitionBy(*key).orderBy(F.desc("end"), F.desc("day"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        *key,
        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0.0))).alias("units"),
        F.last("purchase", ignorenulls=True).over(seen).alias("p"),
        F.last("redemption", ignorenulls=True).over(seen).alias("r"),
    ).where("r IS NOT NULL")
    matched = F.when(F.col("p").isNotNull(), units).otherwise(0.0)
    sums = pieces.groupBy(*key, F.col("r.day").alias("redemption_date")).agg(
        F.max("r.redeemed").alias("redeemed_units"),
        F.sum(matched).alias("matched_units"),
        F.sum(matched * F.col("p.nav")).alias("cost_inr"),
        F.sum(matched * F.col("r.nav")).alias("proceeds_inr"),
        F.sum(matched * F.datediff("r.day", "p.day")).alias("unit_days"),
    )
    real = F.col("matched_units") >= LEAST_UNITS
    return sums.select(
        *key,
        "redemption_date",
        "redeemed_units",
        *[F.when(real, F.col(c)).otherwise(0.0).alias(c) for c in ("matched_units", "cost_inr", "proceeds_inr")],
        F.when(real, F.col("unit_days") / F.col("matched_units")).alias("avg_days_held"),
    )
