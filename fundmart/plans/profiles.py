"""Investor profiles, consolidated and over time, from the descriptive columns that every transaction repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.text import composed

PROFILE_TEXTS = ("state", "city", "city_tier", "age_group", "gender")
PROFILE_COLUMNS = (*PROFILE_TEXTS, "annual_income_lakh")


def investor_dimension(valid_tx: DataFrame) -> DataFrame:
    """Per investor the latest known value of every descriptive column, and the columns that contradict themselves.

    Each column is settled by itself: its value on the latest day that has one, the smallest if that day has several.
    Transactions with equal descriptions collapse first, so an investor with very many of them is no burden.
    """
    income = F.col("annual_income_lakh")
    described = valid_tx.withColumn("annual_income_lakh", F.when(~F.isnan(income), income))
    described = described.groupBy("investor_id", *PROFILE_COLUMNS).agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")
    )
    described = described.withColumns({c: composed(c) for c in PROFILE_TEXTS})
    age = -F.unix_date("last")
    settled = described.groupBy("investor_id").agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(age.alias("age"), F.col(c).alias("value")))).alias(c) for c in PROFILE_COLUMNS],
        *[(F.min(c) != F.max(c)).alias(f"{c}_differs") for c in PROFILE_COLUMNS],
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    conflicting = F.array_compact(F.array(*[F.when(F.col(f"{c}_differs"), F.lit(c)) for c in PROFILE_COLUMNS]))
    return settled.select(
        "investor_id", *[F.col(c)["value"].alias(c) for c in PROFILE_COLUMNS], "first_date", "last_date", conflicting.alias("conflicting_columns")
    )


def profile_history(valid_tx: DataFrame) -> DataFrame:
    """Each investor's profile as periods of validity, with the number of transactions in each.

    A column's value on a day is the one given that day (the smallest of several), else the latest earlier one, else the
    first later one. A period lasts until the day before any column changes; the latest one has no end. Transactions of a day
    collapse before the shuffle, so the windows get at most one row per investor and day.
    """
    columns = [*PROFILE_COLUMNS, "kyc_status"]
    income = F.col("annual_income_lakh")
    given = valid_tx.withColumns({"annual_income_lakh": F.when(~F.isnan(income), income), "city": composed("city")})
    days = given.groupBy("investor_id", F.col("transaction_date").alias("valid_from")).agg(
        *[F.min(c).alias(c) for c in columns], F.count(F.lit(1)).alias("n_transactions")
    )
    order = Window.partitionBy("investor_id").orderBy("valid_from")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = days.withColumns({c: F.coalesce(F.last(c, True).over(until), F.first(c, True).over(onwards)) for c in columns})
    profile = F.struct(*columns)
    changed = filled.withColumn("changed", (~profile.eqNullSafe(F.lag(profile).over(order))).cast("int"))
    periods = changed.withColumn("period", F.sum("changed").over(until)).groupBy("investor_id", "period").agg(
        F.min("valid_from").alias("valid_from"), *[F.min(c).alias(c) for c in columns], F.sum("n_transactions").alias("n_transactions")
    )
    return periods.select(
        "investor_id", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), *columns, "n_transactions"
    )
