"""Data-quality profiling of the raw datasets and the combined quality report.

The report is one long table ``(section, dataset, metric, value)`` built by unioning the individual profiles;
sections whose input is absent are left out. Values are text so that counts, names and samples share a column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.text import words
from fundmart.operators.aggregates import distinct_values
from fundmart.operators.profiling import key_comparison, missing, profile_duplicates, profile_non_numeric
from fundmart.schemas import PERFORMANCE_TEXT_RETURNS
from fundmart.sources.fetch import requested_code

# Descriptive columns of the fund master summarised by their distinct values.
MASTER_FACETS = ("fund_house", "category", "sub_category", "risk_category")


def explore_master(funds: DataFrame) -> DataFrame:
    """``(facet, value)``: distinct houses, categories, sub-categories and risk grades; the digit counts of the
    scheme codes; the smallest and largest code."""
    facets = [c for c in MASTER_FACETS if c in funds.columns]
    values = distinct_values(funds, facets) if facets else None
    code = F.col("amfi_code")
    lengths = (
        funds.where(code.isNotNull())
        .select(F.lit("code_length").alias("facet"), F.length(F.abs(code).cast("string")).cast("string").alias("value"))
        .distinct()
    )
    bounds = funds.agg(F.min(code).alias("code_min"), F.max(code).alias("code_max")).unpivot(
        [], ["code_min", "code_max"], "facet", "value"
    ).select("facet", F.col("value").cast("string").alias("value")).where(F.col("value").isNotNull())
    out = lengths.unionByName(bounds)
    return values.unionByName(out) if values is not None else out


def validate_amfi_codes(funds: DataFrame, nav_history: DataFrame, sample: int = 10) -> DataFrame:
    """Scheme codes of the fund master against those of the price history (whatever the price)."""
    cmp = key_comparison(funds, nav_history, "amfi_code", sample)
    return cmp.select(
        F.col("left_keys").alias("master_codes"),
        F.col("right_keys").alias("history_codes"),
        F.col("missing").alias("missing_in_history"),
        F.col("extra").alias("extra_in_history"),
        "missing_sample",
        "extra_sample",
    )


def name_mismatches(fetches: DataFrame, funds: DataFrame) -> DataFrame:
    """Successful answers for fund-master schemes, flagging those whose returned name lacks a word of the
    master's name (words compared ignoring case; order and repeats do not matter)."""
    ok = fetches.where((F.col("fetch_status") == "ok") & F.col("payload.meta").isNotNull()).select(
        "fetch_id", requested_code().alias("amfi_code"), F.col("payload.meta.scheme_name").alias("fetched_name")
    )
    joined = ok.join(funds.select("amfi_code", F.col("scheme_name").alias("expected_name")), "amfi_code")
    fetched_words = F.coalesce(words("fetched_name"), F.array().cast("array<string>"))
    missing_words = F.array_except(words("expected_name"), fetched_words)
    return joined.select(
        "fetch_id",
        "amfi_code",
        "expected_name",
        "fetched_name",
        F.coalesce(F.size(missing_words) == 0, F.lit(False)).alias("is_match"),
    )


def performance_non_numeric(performance: DataFrame) -> DataFrame:
    """Supplied return figures that are missing or not numbers, per return column."""
    return profile_non_numeric(performance, PERFORMANCE_TEXT_RETURNS)


def _rows(df: DataFrame, section: str, dataset, metric, value) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (F.lit(dataset) if isinstance(dataset, str) else dataset).alias("dataset"),
        (F.lit(metric) if isinstance(metric, str) else metric).alias("metric"),
        value.cast("string").alias("value"),
    )


def _fan_out(df: DataFrame, section: str, dataset, metrics: dict) -> DataFrame:
    """Several metrics of each row of ``df`` as report rows, from a single pass over ``df``."""
    cells = F.array(
        *[F.struct(F.lit(name).alias("metric"), value.cast("string").alias("value")) for name, value in metrics.items()]
    )
    ds = F.lit(dataset) if isinstance(dataset, str) else dataset
    return df.select(F.lit(section).alias("section"), ds.alias("dataset"), F.explode(cells).alias("_m")).select(
        "section", "dataset", "_m.metric", "_m.value"
    )


def _table_profile(name: str, df: DataFrame) -> DataFrame:
    """Shape and missing values of one table as report rows, from one aggregate over the table."""
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(df, c)).alias(f"_null_{i}") for i, c in enumerate(df.columns)]
    )
    cells = [
        F.struct(F.lit("shape").alias("section"), F.lit("row_count").alias("metric"), F.col("_rows").cast("string").alias("value")),
        F.struct(F.lit("shape").alias("section"), F.lit("column_count").alias("metric"), F.lit(str(len(df.columns))).alias("value")),
        F.struct(F.lit("shape").alias("section"), F.lit("columns").alias("metric"), F.lit(", ".join(df.columns)).alias("value")),
    ]
    cells += [
        F.struct(
            F.lit("nulls").alias("section"),
            F.lit(c).alias("metric"),
            F.when(F.col(f"_null_{i}") > 0, F.col(f"_null_{i}").cast("string")).alias("value"),
        )
        for i, c in enumerate(df.columns)
    ]
    rows = stats.select(F.explode(F.array(*cells)).alias("_m")).select("_m.*").where(F.col("value").isNotNull())
    return rows.select("section", F.lit(name).alias("dataset"), "metric", "value")


def data_quality_report(spark: SparkSession, tables: Mapping[str, DataFrame], status: DataFrame) -> DataFrame:
    """The combined report: load status, shapes, missing values, repeated rows, the master summary, the code
    check against the price history, and fetched-name mismatches.

    Each profile is computed once and fanned out into report rows, so every table is scanned once for its shape
    and missing values and once (shuffled) for repeated rows.
    """
    parts = [_rows(status, "load", F.col("dataset"), F.col("status"), F.coalesce(F.col("error"), F.lit("")))]
    parts += [_table_profile(name, df) for name, df in tables.items()]
    dups = profile_duplicates(spark, tables)
    parts.append(_rows(dups, "duplicates", F.col("dataset"), "duplicate_rows", F.col("duplicate_rows")))
    if "scheme_performance" in tables:
        bad = performance_non_numeric(tables["scheme_performance"])
        parts.append(_rows(bad, "non_numeric", "scheme_performance", F.col("column_name"), F.col("bad_values")))
    if "fund_master" in tables:
        master = explore_master(tables["fund_master"])
        parts.append(_rows(master, "master", "fund_master", F.col("facet"), F.col("value")))
    if "fund_master" in tables and "nav_history" in tables:
        codes = validate_amfi_codes(tables["fund_master"], tables["nav_history"])
        metrics = {m: F.col(m) for m in ["master_codes", "history_codes", "missing_in_history", "extra_in_history"]}
        metrics.update({m: F.array_join(F.col(m).cast("array<string>"), ", ") for m in ["missing_sample", "extra_sample"]})
        parts.append(_fan_out(codes, "codes", "nav_history", metrics))
    if "fund_master" in tables and "nav_fetches" in tables:
        names = name_mismatches(tables["nav_fetches"], tables["fund_master"])
        counts = names.agg(F.count(F.lit(1)).alias("checked"), F.count_if(~F.col("is_match")).alias("mismatched"))
        parts.append(_fan_out(counts, "names", "nav_fetches", {"checked": F.col("checked"), "mismatched": F.col("mismatched")}))
        wrong = names.where(~F.col("is_match"))
        parts.append(
            _rows(
                wrong,
                "names",
                "nav_fetches",
                F.concat(F.lit("mismatch:"), F.col("fetch_id").cast("string")),
                F.concat_ws(" | ", F.col("expected_name"), F.col("fetched_name")),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
