"""Finds the scheme that a fetched price history belongs to by the name that came with it, despite misspelling and rewording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.functions.text import composed
from fundmart.operators.nearest import nearest_texts
from fundmart.sources.fetch import requested_code
from fundmart.storage import materialize

# Largest distance of two names in hundredths of the longer one's length.
MOST_DISTANCE_PCT = 20


def plain_name(name: str) -> Column:
    """Lower-case words of letters and digits, with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(composed(name)), r"[^\p{L}\p{Nd}]+", " "))


def match_returned_names(fetches: DataFrame, funds: DataFrame) -> DataFrame:
    """For every answer with a name the scheme whose name is nearest, and whether that is the one asked for.

    Names are compared in plain form, and each different one once. Equal names are joined directly; the others are looked up letter
    by letter.
    """
    answers = fetches.where((F.col("fetch_status") == "ok") & F.col("payload.meta.scheme_name").isNotNull()).select(
        "fetch_id", requested_code().alias("requested_code"), F.col("payload.meta.scheme_name").alias("returned_name")
    )
    answers = materialize(answers.withColumn("plain", plain_name("returned_name")), "returned_names")
    schemes = funds.withColumn("plain", plain_name("scheme_name")).groupBy("plain").agg(F.min("amfi_code").alias("amfi_code")).where("plain != ''")
    schemes = materialize(schemes, "scheme_names")
    names = answers.select("plain").where("plain != ''").distinct()
    equal = names.join(schemes, "plain").select("plain", F.col("amfi_code").alias("matched_code"), F.lit(0).alias("distance"))

    others = names.join(schemes, "plain", "left_anti").select(F.col("plain").alias("text"))
    near = nearest_texts(others, schemes.select(F.col("plain").alias("choice"), F.col("amfi_code").alias("code")), MOST_DISTANCE_PCT)
    matched = equal.unionByName(near.select(F.col("text").alias("plain"), F.col("code").alias("matched_code"), "distance"))
    return answers.join(matched, "plain", "left").select(
        "fetch_id", "requested_code", "returned_name", "matched_code", "distance",
        F.coalesce(F.col("matched_code") == F.col("requested_code"), F.lit(False)).alias("is_requested"),
    )
