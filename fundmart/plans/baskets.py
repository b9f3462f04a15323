"""Schemes that many investors buy together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.plans.investors import PURCHASE_TYPES
from fundmart.storage import materialize


def schemes_bought_together(clean_tx: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more schemes that at least ``min_share`` of all buyers hold purchases of, with their lift.

    The sets are grown by parallel FP-growth, which shares out the search by scheme and never lists pairs of investors.
    """
    bought = clean_tx.where(F.col("transaction_type").isin(PURCHASE_TYPES)).select("investor_id", "amfi_code")
    baskets = materialize(bought.groupBy("investor_id").agg(F.collect_set("amfi_code").alias("items")), "baskets")
    total = baskets.count()
    # Half an investor less than the least number, so that rounding can't move it.
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1)).fit(baskets).freqItemsets
    sets = materialize(sets.select(F.array_sort("items").alias("items"), "freq"), "scheme_sets")
    share = F.col("freq") / F.lit(float(total))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("amfi_code"), share.alias("share"))
    larger = sets.where(F.size("items") > 1).select(F.array_join("items", ",").alias("schemes"), "items", "freq")
    chance = larger.select("schemes", F.explode("items").alias("amfi_code")).join(single, "amfi_code").groupBy("schemes").agg(F.product("share").alias("chance"))
    return larger.join(chance, "schemes").select(
        "schemes", F.size("items").alias("n_schemes"), F.col("freq").alias("investors"), (share * 100).alias("support_pct"), (share / F.col("chance")).alias("lift")
    )
