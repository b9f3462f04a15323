"""Fetched price histories in use: merging them into the price history, and per-scheme exports.

Fetched answers are newest-first lists of (dd-MM-yyyy, price text). They are flattened by
``parse_nav_payloads``; everything below is keyed by scheme and day, so a scheme fetched many times spreads
over its days.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.dates import parse_date
from fundmart.functions.numeric import is_valid_price
from fundmart.operators.timeseries import fill_daily
from fundmart.published import current_folders, write_and_publish
from fundmart.sources.fetch import fetch_payloads, parse_nav_payloads, requested_code
from fundmart.sources.sinks import write_per_key
from fundmart.storage import job_folder, output_folder

# Date form of fetched answers.
FETCH_DATE_FORMAT = "dd-MM-yyyy"

HISTORY, FETCH, FILLED = "history", "fetch", "filled"


def fetched_prices(fetches: DataFrame) -> DataFrame:
    """Valid fetched prices ``(amfi_code, date, nav, fetched_at, fetch_id)``: successful answers only, the day
    parsed from dd-MM-yyyy (days that do not parse are left out), prices that are numbers above 0."""
    rows = parse_nav_payloads(fetches).select(
        F.col("scheme_code").alias("amfi_code"),
        parse_date("date", (FETCH_DATE_FORMAT,), strict=False).alias("date"),
        "nav",
        "fetched_at",
        "fetch_id",
    )
    return rows.where(F.col("amfi_code").isNotNull() & F.col("date").isNotNull() & is_valid_price("nav"))


def merged_prices(raw_nav: DataFrame, fetches: DataFrame) -> DataFrame:
    """One price per scheme and day from both sources: a fetched price beats the history; among fetches the
    latest ``fetched_at`` wins, then the larger ``fetch_id``. ``source`` says which side won."""
    history = raw_nav.where(is_valid_price("nav")).select(
        "amfi_code",
        parse_date("nav_date").alias("date"),
        "nav",
        F.lit(0).alias("_fetched"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("long").alias("fetch_id"),
    )
    fetched = fetched_prices(fetches).select(
        "amfi_code", "date", "nav", F.lit(1).alias("_fetched"), "fetched_at", "fetch_id"
    )
    rank = F.struct("_fetched", "fetched_at", "fetch_id")
    best = history.unionByName(fetched).groupBy("amfi_code", "date").agg(
        F.max_by(F.struct("nav", "_fetched"), rank).alias("_b")
    )
    return best.select(
        "amfi_code",
        "date",
        F.col("_b.nav").alias("nav"),
        F.when(F.col("_b._fetched") == 1, F.lit(FETCH)).otherwise(F.lit(HISTORY)).alias("source"),
    )


def refresh_nav_from_fetches(raw_nav: DataFrame, fetches: DataFrame) -> DataFrame:
    """The gap-free daily price series rebuilt from the merged prices: ``(amfi_code, date, nav, source)`` with
    source history, fetch, or filled for carried days."""
    filled = fill_daily(merged_prices(raw_nav, fetches), "amfi_code", "date", ["nav", "source"], marker="_seen")
    return filled.select(
        "amfi_code", "date", "nav", F.when(F.col("_seen"), F.col("source")).otherwise(F.lit(FILLED)).alias("source")
    )


def upsert_fact_nav(spark: SparkSession, refreshed: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Publish the refreshed series as the warehouse's price table (replacing it as a whole, so a rerun with the
    same fetches leaves the same table) and return the written rows."""
    out = output_folder(spark, "refresh_nav", out_dir)
    write_and_publish(spark, out, {"fact_nav": refreshed})
    return spark.read.parquet(current_folders(spark, out)["fact_nav"])


def store_fetches(
    spark: SparkSession,
    keys: DataFrame,
    code: str,
    transport_factory: Callable[[], Callable[[dict, float], tuple[int, str]]],
    out_dir: str | None = None,
    **options,
) -> DataFrame:
    """Request every code of ``keys`` once, store each answer with its status and attempts in a new folder below
    ``<out>/nav_fetches``, and return the stored rows. ``options`` go to ``fetch_payloads``."""
    path = f"{output_folder(spark, 'fetch_navs', out_dir)}/nav_fetches/{uuid.uuid4().hex}"
    fetch_payloads(keys, code, transport_factory, **options).write.parquet(path)
    return spark.read.parquet(path)


def latest_fetch_rows(fetches: DataFrame) -> DataFrame:
    """Per requested scheme, the parsed rows of its latest successful non-empty answer (latest ``fetched_at``,
    then larger ``fetch_id``): ``(scheme_code, scheme_name, date, nav)``."""
    answered = fetches.where(
        (F.col("fetch_status") == "ok") & F.col("payload").isNotNull() & (F.size("payload.data") > 0)
    ).select(requested_code().alias("scheme_code"), "fetched_at", "fetch_id")
    latest = answered.where(F.col("scheme_code").isNotNull()).groupBy("scheme_code").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )
    rows = parse_nav_payloads(fetches).join(latest.select("fetch_id"), "fetch_id", "left_semi")
    return rows.select("scheme_code", "scheme_name", "date", "nav")


def write_nav_per_scheme(spark: SparkSession, fetches: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write each scheme's latest fetched history to ``<out>/by_scheme/scheme_code=<code>`` (folders of schemes
    without a new answer keep their contents) and all written rows to ``<out>/combined``; returns the rows."""
    out = (out_dir or job_folder(spark, "nav_per_scheme")).rstrip("/")
    rows = latest_fetch_rows(fetches)
    write_per_key(rows, "scheme_code", f"{out}/by_scheme")
    combined = f"{out}/combined"
    rows.write.mode("overwrite").parquet(combined)
    return spark.read.parquet(combined)
