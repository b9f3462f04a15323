"""Later deliveries of raw data, added to a loaded warehouse without rebuilding it.

A delivery is cleaned like a full load, reduced to the rows that the warehouse lacks, and checked as a whole before
anything is written. Only new rows are written, and those of all tables are published together, so a delivery that stops
halfway leaves the tables as they were. Since rows already loaded are left out, it can simply be added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.operators.ids import assign_ids
from fundmart.operators.relational import select_by_keys
from fundmart.operators.timeseries import fill_daily
from fundmart.plans import clean
from fundmart.plans.warehouse import BLOCKING, QUARANTINE, check_constraints
from fundmart.published import add_and_publish, current_folders
from fundmart.schemas import WAREHOUSE
from fundmart.sources.tables import RawTables
from fundmart.storage import job_folder, materialize

# Tables that later deliveries add to, and the day or month by which they grow.
GROWING = {
    "fact_nav": "date",
    "fact_transactions": "transaction_date",
    "fact_aum": "date",
    "monthly_sip_inflows": "month",
    "category_inflows": "month",
    "industry_folio_count": "month",
    "portfolio_holdings": "portfolio_date",
    "benchmark_indices": "date",
}


def missing_rows(delivered: DataFrame, stored: DataFrame, day: str) -> DataFrame:
    """Rows of ``delivered`` that ``stored`` lacks, copies counted; only stored rows of the delivered days are read."""
    first = delivered.agg(F.min(day)).first()[0]
    recent = stored.where(F.col(day) >= F.lit(first)) if first is not None else stored.limit(0)
    return delivered.exceptAll(recent.select(*delivered.columns))


def new_prices(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Daily prices that continue each scheme's stored series, days without a price carrying the last one."""
    fresh = materialize(missing_rows(delivered, stored, "date"), "new_prices")
    last = select_by_keys(stored, fresh.select("amfi_code").distinct(), "amfi_code").groupBy("amfi_code").agg(
        F.max("date").alias("date"), F.max_by("nav", "date").alias("nav")
    )
    last = materialize(last, "last_prices")
    ends = last.select("amfi_code", F.col("date").alias("last_date"))
    late = fresh.join(ends, "amfi_code").where("date <= last_date").count()
    if late:
        raise ValueError(f"delivery not added; {late} prices differ from those loaded for their day, or precede them")
    filled = fill_daily(last.unionByName(fresh), "amfi_code", "date", ["nav"])
    return filled.join(ends, "amfi_code", "left").where("last_date IS NULL OR date > last_date").drop("last_date")


def add_delivery(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Add the datasets of ``raw`` to the warehouse in ``out_dir``; ``(table_name, rows_before, rows_added, rows_after)``.

    Loaded rows keep their ids and new ones continue from the largest. Transactions of unknown type are set aside. A
    key that is already loaded with other values, or any other broken blocking rule, stops the delivery before a row is
    written.
    """
    folders = current_folders(spark, out_dir)
    stored = {table: spark.read.parquet(folders[table]) for table in GROWING}
    transactions = materialize(clean.clean_transactions(raw.investor_transactions), "delivered_transactions")
    delivered = {
        "fact_transactions": clean.valid_transactions(transactions),
        "fact_aum": clean.clean_aum(raw.aum_by_fund_house),
        "monthly_sip_inflows": clean.clean_sip_inflows(raw.monthly_sip_inflows),
        "category_inflows": clean.clean_category_inflows(raw.category_inflows),
        "industry_folio_count": clean.clean_folio_counts(raw.industry_folio_count),
        "portfolio_holdings": clean.clean_holdings(raw.portfolio_holdings),
        "benchmark_indices": clean.clean_benchmarks(raw.benchmark_indices),
    }
    new = {"fact_nav": materialize(new_prices(clean.valid_prices(raw.nav_history), stored["fact_nav"]), "delivered_nav")}
    for table, rows in delivered.items():
        new[table] = materialize(missing_rows(rows, stored[table], GROWING[table]), f"delivered_{table}")

    broken = check_constraints(
        spark, {"dim_fund": spark.read.parquet(folders["dim_fund"]), **new}, job_folder(spark, "delivery_review"), tuple(GROWING)
    )
    stops = [f"{r.table_name} {r.rule}: {r.violations}" for r in broken.where("violations > 0").collect() if r.rule.startswith(BLOCKING)]
    for table, rows in new.items():
        key = list(WAREHOUSE[table].key)
        known = select_by_keys(rows, stored[table].select(*key), key).count() if key else 0
        if known:
            stops.append(f"{table} keys already loaded: {known}")
    if stops:
        raise ValueError(f"delivery not added; {', '.join(stops)}")

    unknown = transactions.where(F.col("transaction_type").isNull())
    set_aside = f"{out_dir.rstrip('/')}/{QUARANTINE}/fact_transactions"
    materialize(missing_rows(unknown, spark.read.parquet(set_aside), "transaction_date"), "unknown_types").write.mode("append").parquet(set_aside)
    counts, additions = [], {}
    for table in GROWING:
        before, added = stored[table].count(), new[table].count()
        if added:
            additions[table] = _numbered(table, new[table], stored[table])
        counts.append((table, before, added, before + added))
    if additions:
        add_and_publish(spark, out_dir, additions)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def _numbered(table: str, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` in the stored table's columns, with surrogate ids after its largest."""
    spec = WAREHOUSE[table]
    if spec.surrogate:
        largest = stored.agg(F.coalesce(F.max(spec.surrogate), F.lit(0))).first()[0]
        rest = [c for c in rows.columns if c not in spec.order_by]
        rows = assign_ids(rows, [*spec.order_by, *rest], spec.surrogate)
        rows = rows.withColumn(spec.surrogate, F.col(spec.surrogate) + F.lit(int(largest)))
    return rows.select(*stored.columns)
