"""Column-function jobs: the library's date, text, number and JSON expressions applied to the raw tables.

Each job shows one family of expressions on real data, one output row per input value, so that a change in an
expression shows up as a changed row:

* ``date_functions``: every distinct transaction-date text with its parsed date and calendar attributes;
* ``string_functions``: every fund-master scheme name trimmed, lower-cased, measured, shortened and labelled;
* ``numeric_functions``: supplied return figures parsed leniently, ratios rounded half away from zero, safe
  division and null defaults;
* ``json_functions``: stored service answers written as JSON text and read back field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions.dates import calendar_columns, month_start, parse_date, year_month_text
from fundmart.functions.numeric import exact_decimal, is_missing_number, lenient_double, safe_ratio
from fundmart.functions.text import first_chars, normalize_label, strip_ws, words
from fundmart.plans.clean import TRANSACTION_DATE_FORMATS

# Characters of a scheme name kept in short labels.
SHORT_NAME_CHARS = 30


def date_functions(raw_tx: DataFrame) -> DataFrame:
    """One row per distinct transaction-date text: the parsed day, its ISO text, month start, ``yyyy-MM``
    text and calendar attributes (weekday with Monday = 0, full day and month names, weekend flag)."""
    texts = raw_tx.select(F.col("transaction_date").alias("raw_date")).where(F.col("raw_date").isNotNull()).distinct()
    parsed = texts.select("raw_date", parse_date("raw_date", TRANSACTION_DATE_FORMATS).alias("date"))
    return parsed.select(
        "raw_date",
        "date",
        F.date_format("date", "yyyy-MM-dd").alias("iso_day"),
        month_start("date").alias("month_start"),
        year_month_text("date").alias("year_month"),
        *calendar_columns("date"),
    )


def string_functions(funds: DataFrame) -> DataFrame:
    """Per scheme: its name trimmed of edge white space, the lower-cased key, the length of the name as stored,
    the first 30 characters, a ``code - short name`` label and the number of words."""
    name = F.col("scheme_name")
    return funds.select(
        "amfi_code",
        "scheme_name",
        strip_ws(name).alias("trimmed_name"),
        normalize_label(name).alias("name_key"),
        F.length(name).alias("name_length"),
        first_chars(name, SHORT_NAME_CHARS).alias("short_name"),
        F.concat(F.col("amfi_code").cast("string"), F.lit(" - "), first_chars(name, SHORT_NAME_CHARS)).alias("label"),
        F.size(words(name)).alias("n_words"),
    )


def numeric_functions(performance: DataFrame) -> DataFrame:
    """Per scheme: the three-year return text read leniently (null, and 0.0 by default, when not a number), the
    digits of its code, alpha to 2 and Sharpe ratio to 4 decimals half away from zero, alpha per unit of beta
    (null for a zero or missing beta), and whether alpha is missing."""
    return performance.select(
        "amfi_code",
        lenient_double("return_3yr_pct").alias("return_3yr_value"),
        lenient_double("return_3yr_pct", 0.0).alias("return_3yr_or_zero"),
        F.length(F.col("amfi_code").cast("string")).alias("code_digits"),
        F.round(exact_decimal("alpha"), 2).cast("double").alias("alpha_2dp"),
        F.round(exact_decimal("sharpe_ratio"), 4).cast("double").alias("sharpe_4dp"),
        safe_ratio(F.col("alpha"), F.col("beta")).alias("alpha_per_beta"),
        is_missing_number("alpha").alias("alpha_missing"),
        F.coalesce(F.col("aum_crore"), F.lit(0.0)).alias("aum_or_zero"),
    )


def json_functions(fetches: DataFrame) -> DataFrame:
    """Per stored answer: the answer written as JSON text, then read back: the scheme name with an empty
    default, the number of price points (0 without an answer), and the newest reported day."""
    as_text = fetches.select("fetch_id", F.to_json("payload").alias("_json"))
    return as_text.select(
        "fetch_id",
        F.coalesce(F.get_json_object("_json", "$.meta.scheme_name"), F.lit("")).alias("scheme_name"),
        F.coalesce(F.json_array_length(F.get_json_object("_json", "$.data")), F.lit(0)).alias("n_points"),
        F.get_json_object("_json", "$.data[0].date").alias("newest_date"),
    )
