"""The warehouse load: clean every raw dataset, check the table rules, number the surrogate keys and write the
eleven Parquet tables of the star schema.

Every table is checked before any is written. Key, required-value and allowed-value rules block the load;
reference rules (scheme codes missing from the fund dimension, dates outside the calendar) are reported and
block only on request, as a warehouse that does not enforce its foreign keys would. Transactions with an
unknown type are set aside in a quarantine table instead of being loaded. The offending rows of every rule are
written next to the tables for review. The tables are published together once all are written and their row counts
agree with the cleaned data; a load that stops earlier leaves the tables of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.operators.constraints import Rules, count_violations, offending_rows, rule_list
from fundmart.operators.ids import assign_ids
from fundmart.operators.relational import drop_by_keys, select_by_keys, union_all
from fundmart.operators.timeseries import calendar_dim
from fundmart.plans import clean
from fundmart.published import add_and_publish, current_folders, new_folder, publish, write_and_publish
from fundmart.schemas import CALENDAR_END, CALENDAR_START, WAREHOUSE, TableSpec
from fundmart.sources.sinks import write_csv
from fundmart.sources.tables import RawTables
from fundmart.storage import materialize, output_folder

# Warehouse tables in load order (dimensions first).
TABLES = tuple(WAREHOUSE)

# Tables whose rules are reported by default; a load checks every table.
CHECKED_TABLES = (
    "dim_fund",
    "fact_nav",
    "fact_transactions",
    "fact_performance",
    "portfolio_holdings",
    "fact_aum",
    "benchmark_indices",
)

# Rules that stop a load; the others are reported.
BLOCKING = ("key", "not_null:", "allowed:")

QUARANTINE = "_quarantine"
REVIEW = "_review"


def rules_of(spec: TableSpec) -> Rules:
    return Rules(
        key=spec.key,
        required=spec.required,
        allowed=spec.allowed,
        fund_ref=spec.fund_ref,
        date_column=spec.date_column,
    )


def read_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The loaded contents of one warehouse table."""
    return spark.read.parquet(current_folders(spark, out_dir)[table])


def cleaned_tables(spark: SparkSession, raw: RawTables, materialize_prices: bool = True) -> dict[str, DataFrame]:
    """Each warehouse table's cleaned rows before loading (transactions with null types included).

    With ``materialize_prices`` the two large cleaned tables, the gap-filled price series and the transactions,
    are written once to the shared folder: the rule checks, the quarantine and the numbered load all read them,
    and a check over a lazy cleaner would re-evaluate the cleaning expressions inside every rule's condition.
    """
    prices = clean.clean_nav_history(raw.nav_history)
    transactions = clean.clean_transactions(raw.investor_transactions)
    if materialize_prices:
        prices = materialize(prices, "fact_nav")
        transactions = materialize(transactions, "fact_transactions")
    return {
        "dim_fund": clean.clean_fund_master(raw.fund_master),
        "dim_date": calendar_dim(spark, CALENDAR_START, CALENDAR_END),
        "fact_nav": prices,
        "fact_transactions": transactions,
        "fact_performance": clean.clean_performance(raw.scheme_performance),
        "fact_aum": clean.clean_aum(raw.aum_by_fund_house),
        "monthly_sip_inflows": clean.clean_sip_inflows(raw.monthly_sip_inflows),
        "category_inflows": clean.clean_category_inflows(raw.category_inflows),
        "industry_folio_count": clean.clean_folio_counts(raw.industry_folio_count),
        "portfolio_holdings": clean.clean_holdings(raw.portfolio_holdings),
        "benchmark_indices": clean.clean_benchmarks(raw.benchmark_indices),
    }


def constraint_violations(tables: dict[str, DataFrame], names=CHECKED_TABLES) -> DataFrame:
    """Offending rows of every rule of the named tables, in long form ``(table_name, rule, row, n)``."""
    funds = tables["dim_fund"]
    rules = {t: rules_of(WAREHOUSE[t]) for t in names}
    return union_all(
        [offending_rows(t, tables[t], r, funds, (CALENDAR_START, CALENDAR_END)) for t, r in rules.items() if r.names()]
    )


def check_constraints(
    spark: SparkSession, tables: dict[str, DataFrame], review_dir: str | None = None, names=CHECKED_TABLES
) -> DataFrame:
    """Violation counts ``(table_name, rule, violations)`` of the named tables, 0 for rules nobody broke.

    With ``review_dir`` the offending rows are written there first and counted from the written copy, so the
    rules are evaluated once.
    """
    violations = constraint_violations(tables, names)
    if review_dir:
        violations.write.mode("overwrite").parquet(review_dir)
        violations = spark.read.parquet(review_dir)
    checked = rule_list(spark, {t: rules_of(WAREHOUSE[t]) for t in names})
    return count_violations(violations, checked)


def _with_ids(table: str, df: DataFrame) -> DataFrame:
    spec = WAREHOUSE[table]
    df = df.drop(*spec.drop)
    if not spec.surrogate:
        return df
    rest = [c for c in df.columns if c not in spec.order_by]
    return assign_ids(df, [*spec.order_by, *rest], spec.surrogate)


def build_warehouse(
    spark: SparkSession, raw: RawTables, out_dir: str | None = None, block_on_references: bool = False
) -> DataFrame:
    """Load the star schema into ``out_dir`` (default: the session's warehouse folder) and return
    ``(table_name, row_count)`` of the loaded tables, counted from the written files."""
    out_dir = output_folder(spark, "warehouse", out_dir)
    tables = cleaned_tables(spark, raw)
    cleaned_tx = tables["fact_transactions"]
    tables["fact_transactions"] = clean.valid_transactions(cleaned_tx)
    quarantined = cleaned_tx.where(F.col("transaction_type").isNull())

    counts = check_constraints(spark, tables, f"{out_dir}/{REVIEW}/violations", TABLES)
    broken = counts.where(F.col("violations") > 0).collect()
    blocking = [r for r in broken if r.rule.startswith(BLOCKING) or block_on_references]
    if blocking:
        listed = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in blocking)
        raise ValueError(f"warehouse load stopped before writing any table; rule violations: {listed}")

    folders = {table: new_folder(table) for table in TABLES}
    for table, folder in folders.items():
        _with_ids(table, tables[table]).write.parquet(f"{out_dir}/{folder}")
    loaded = row_counts({table: spark.read.parquet(f"{out_dir}/{folder}") for table, folder in folders.items()})
    cleaned = row_counts(tables).withColumnRenamed("row_count", "cleaned_rows")
    differing = loaded.join(cleaned, "table_name").where(F.col("row_count") != F.col("cleaned_rows")).collect()
    if differing:
        listed = ", ".join(f"{r.table_name}: {r.cleaned_rows} cleaned, {r.row_count} written" for r in differing)
        raise ValueError(f"warehouse load not published; row counts differ: {listed}")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/{QUARANTINE}/fact_transactions")
    publish(spark, out_dir, folders)
    return loaded


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of each table."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in tables.items()
        ]
    )


def loaded_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(table_name, row_count)`` of the warehouse tables in ``out_dir``, read from the written files."""
    folders = current_folders(spark, out_dir)
    return row_counts({t: spark.read.parquet(folders[t]) for t in TABLES})


# Cleaned dataset behind each loaded table (the calendar has none).
SOURCES = {t: spec.source for t, spec in WAREHOUSE.items() if spec.source}


def reconcile_counts(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Row count of each cleaned dataset against the rows loaded into its table in ``out_dir``.

    The cleaned counts are recomputed from the raw data, independently of the load. The gap-filled price
    series is counted from its definition (the sum of every scheme's span of days) rather than regenerated.
    """
    tables = cleaned_tables(spark, raw, materialize_prices=False)
    processed = []
    for t, src in SOURCES.items():
        if t == "fact_nav":
            count = clean.filled_row_count(raw.nav_history).select(F.col("rows").alias("processed_rows"))
        else:
            count = tables[t].agg(F.count(F.lit(1)).alias("processed_rows"))
        processed.append(count.select(F.lit(src).alias("dataset"), F.lit(t).alias("table_name"), "processed_rows"))
    out = processed[0]
    for p in processed[1:]:
        out = out.unionByName(p)
    loaded = loaded_counts(spark, out_dir).withColumnRenamed("row_count", "loaded_rows")
    return out.join(loaded, "table_name").select(
        "dataset", "processed_rows", "loaded_rows", (F.col("processed_rows") == F.col("loaded_rows")).alias("is_match")
    )


def transaction_ids(clean_tx: DataFrame) -> DataFrame:
    """Valid transactions numbered 1..N by date, investor, scheme, type, amount, then the other columns."""
    return _with_ids("fact_transactions", clean.valid_transactions(clean_tx))


# Tables that reference a scheme, in the order they are reported.
FUND_TABLES = ("dim_fund", "fact_nav", "fact_transactions", "fact_performance", "portfolio_holdings")

# Schemes removed by default: every fund-master scheme of this sub-category.
DEFAULT_REMOVED_SUB_CATEGORY = "Sectoral - Technology"


def delete_fund_cascade(spark: SparkSession, out_dir: str, removed: DataFrame | None = None) -> DataFrame:
    """Remove schemes from the loaded fund dimension and, with them, their prices, transactions, performance and
    holdings; returns ``(table_name, rows_removed, rows_remaining)``.

    ``removed`` holds the codes in ``amfi_code``; it defaults to the schemes of the default sub-category. Rows whose
    code is not in the fund dimension are never removed. Tables that lose rows are written anew, with their ids and
    columns, and published together; the others stay as they are.
    """
    folders = current_folders(spark, out_dir)
    funds = spark.read.parquet(folders["dim_fund"])
    if removed is None:
        removed = funds.where(F.col("sub_category") == DEFAULT_REMOVED_SUB_CATEGORY)
    # The codes are sent to the tables, so that rows of a popular scheme are not gathered in one task.
    doomed = F.broadcast(select_by_keys(removed.select("amfi_code"), funds.select("amfi_code"), "amfi_code").distinct())
    remaining, rows = {}, []
    for name in FUND_TABLES:
        table = spark.read.parquet(folders[name])
        lost = select_by_keys(table, doomed, "amfi_code").count()
        rows.append((name, lost, table.count() - lost))
        if lost:
            remaining[name] = drop_by_keys(table, doomed, "amfi_code").select(*table.columns)
    if remaining:
        write_and_publish(spark, out_dir, remaining)
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_remaining bigint")


def register_views(spark: SparkSession, out_dir: str, tables=TABLES) -> list[str]:
    """Register the warehouse tables in ``out_dir`` as temporary views under their table names, so reports can
    be written in SQL (``spark.sql("SELECT ... FROM fact_nav JOIN dim_fund ...")``). Returns the view names."""
    folders = current_folders(spark, out_dir)
    for table in tables:
        spark.read.parquet(folders[table]).createOrReplaceTempView(table)
    return list(tables)


def export_csv(spark: SparkSession, out_dir: str, csv_dir: str, tables=TABLES) -> None:
    """Write the warehouse tables in ``out_dir`` as headed CSV folders ``<csv_dir>/<table>``."""
    for table, folder in current_folders(spark, out_dir).items():
        if table in tables:
            write_csv(spark.read.parquet(folder), f"{csv_dir.rstrip('/')}/{table}")


def load_table(spark: SparkSession, df: DataFrame, table: str, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Load one cleaned dataset into its warehouse table and register the table as a view.

    The frame is conformed to the table (columns the table does not keep are dropped, the surrogate key is
    numbered in the table's declared order), its blocking rules (key, required and allowed values) are checked
    before anything is written, and it is written with ``mode`` ``overwrite`` (a rerun replaces the contents)
    or ``append`` (keys must be new to the table; surrogate ids continue after the largest one already loaded). Either
    way readers see all of the new rows or none.
    """
    spec = WAREHOUSE[table]
    folder = current_folders(spark, out_dir).get(table) if mode == "append" else None
    keys = df.select(*spec.key)
    if folder:
        keys = keys.unionByName(spark.read.parquet(folder).select(*spec.key))
    checks = [(df, Rules(required=spec.required, allowed=spec.allowed)), (keys, Rules(key=spec.key))]
    violations = [offending_rows(table, checked, rules) for checked, rules in checks if rules.names()]
    if violations:
        broken = union_all(violations).groupBy("rule").agg(F.sum("n").alias("violations")).collect()
        if broken:
            listed = ", ".join(f"{r.rule}: {r.violations}" for r in broken)
            raise ValueError(f"{table} not loaded; rule violations: {listed}")
    rows = _with_ids(table, df)
    if folder:
        if spec.surrogate:
            start = spark.read.parquet(folder).agg(F.coalesce(F.max(spec.surrogate), F.lit(0))).first()[0]
            rows = rows.withColumn(spec.surrogate, F.col(spec.surrogate) + F.lit(int(start)))
        add_and_publish(spark, out_dir, {table: rows})
    else:
        write_and_publish(spark, out_dir, {table: rows})
    loaded = read_table(spark, out_dir, table)
    loaded.createOrReplaceTempView(table)
    return loaded
