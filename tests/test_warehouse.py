"""Warehouse load: rule checks, surrogate ids, table counts, reruns, reconciliation and cascading deletes."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fundmart import jobs
from fundmart.plans import warehouse
from fundmart.plans.oracles import oracle_sql
from fundmart.published import current_folders
from fundmart.schemas import RAW_DATASETS, WAREHOUSE_SOURCES
from fundmart.sources.sinks import write_csv
from fundmart.sources.tables import RawTables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["check_constraints", "assign_transaction_ids", "delete_fund_cascade"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), oracle_sql(name), data_dir)


def test_ids_are_one_to_n(spark, sf001):
    ids = jobs.assign_transaction_ids(spark, sf001).agg(
        F.count(F.lit(1)).alias("n"), F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi"),
        F.count_distinct("transaction_id").alias("d"),
    ).first()
    assert (ids.lo, ids.hi, ids.d) == (1, ids.n, ids.n)


def test_ids_with_many_partitions_follow_the_order(spark):
    from fundmart.operators.ids import assign_ids

    # Keys with heavy repetition of the leading column; numbering must still follow the full order.
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    out = assign_ids(df, ["a", "b"], "rid", partitions=13).orderBy("rid").collect()
    assert [r.rid for r in out] == list(range(1, 5001))
    keys = [(r.a, r.b) for r in out]
    assert keys == sorted(keys)


def test_key_violation_stops_the_load_before_any_write(spark, odd_dir, tmp_path):
    # A copy of the odd-rows tables whose fund master repeats one scheme code with another name.
    raw = str(tmp_path / "raw")
    os.makedirs(raw)
    for name in set(RAW_DATASETS) - {"fund_master"}:
        shutil.copyfile(f"{odd_dir}/{name}.parquet", f"{raw}/{name}.parquet")
    master = spark.read.parquet(os.path.join(odd_dir, "fund_master.parquet"))
    clash = master.limit(1).withColumn("scheme_name", F.lit("Another name"))
    master.unionByName(clash).write.parquet(os.path.join(raw, "fund_master.parquet"))
    out = str(tmp_path / "wh")
    with pytest.raises(ValueError, match="dim_fund key"):
        warehouse.build_warehouse(spark, RawTables(spark, raw), out)
    assert current_folders(spark, out) == {}


def test_repeated_month_stops_the_load_and_leaves_the_old_tables(spark, odd_dir, tmp_path):
    out, raw = str(tmp_path / "wh"), str(tmp_path / "raw")
    jobs.build_warehouse(spark, odd_dir, out)
    before = current_folders(spark, out)
    os.makedirs(raw)
    for name in set(RAW_DATASETS) - {"monthly_sip_inflows"}:
        shutil.copyfile(f"{odd_dir}/{name}.parquet", f"{raw}/{name}.parquet")
    months = spark.read.parquet(f"{odd_dir}/monthly_sip_inflows.parquet")
    months.unionByName(months.limit(1)).write.parquet(f"{raw}/monthly_sip_inflows.parquet")
    with pytest.raises(ValueError, match="monthly_sip_inflows key: 1"):
        jobs.build_warehouse(spark, raw, out)
    assert current_folders(spark, out) == before
    assert warehouse.read_table(spark, out, "monthly_sip_inflows").count() == months.count()


def test_warehouse_loads_the_same_rows_from_csv(spark, odd_dir, tmp_path):
    raw, out = str(tmp_path / "csv"), str(tmp_path / "wh")
    for name in WAREHOUSE_SOURCES:
        write_csv(spark.read.parquet(f"{odd_dir}/{name}.parquet"), f"{raw}/{name}.csv")
    assert_same_rows(jobs.build_warehouse(spark, raw, out), oracle_sql("build_warehouse"), odd_dir)
    warehouse.export_csv(spark, out, str(tmp_path / "export"), ["fact_aum"])
    exported = spark.read.option("header", True).csv(str(tmp_path / "export" / "fact_aum"))
    assert exported.count() == jobs.clean_aum(spark, odd_dir).count()


def test_cascade_removes_every_row_of_the_removed_schemes(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    removed = raw.fund_master.where(F.col("sub_category") == "Sectoral - Banking").select("amfi_code")
    codes = {r.amfi_code for r in removed.collect()}
    assert codes
    out = str(tmp_path / "cascade")
    jobs.build_warehouse(spark, odd_dir, out)
    columns = {t: warehouse.read_table(spark, out, t).columns for t in warehouse.FUND_TABLES}
    report = {r.table_name: r for r in warehouse.delete_fund_cascade(spark, out, removed).collect()}
    assert {t: warehouse.read_table(spark, out, t).columns for t in warehouse.FUND_TABLES} == columns
    assert report["dim_fund"].rows_removed == len(codes)
    before = {
        "fact_nav": jobs.clean_nav_history(spark, odd_dir),
        "fact_transactions": jobs.clean_transactions(spark, odd_dir).where(F.col("transaction_type").isNotNull()),
        "portfolio_holdings": jobs.clean_holdings(spark, odd_dir),
    }
    for name, df in before.items():
        kept = warehouse.read_table(spark, out, name)
        assert kept.where(F.col("amfi_code").isin(list(codes))).count() == 0
        assert kept.count() == report[name].rows_remaining
        assert df.count() == report[name].rows_removed + report[name].rows_remaining
        assert report[name].rows_removed == df.where(F.col("amfi_code").isin(list(codes))).count()


def test_reports_in_sql_over_the_loaded_views(spark, odd_dir, tmp_path):
    out = str(tmp_path / "wh_views")
    warehouse.build_warehouse(spark, RawTables(spark, odd_dir), out)
    warehouse.register_views(spark, out)
    by_type = spark.sql(
        """SELECT transaction_type, count(*) AS total_transactions,
                  CAST(round(sum(CAST(amount_inr AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_amount_inr
           FROM fact_transactions GROUP BY transaction_type"""
    )
    expected = {
        r.transaction_type: (r.total_transactions, r.total_amount_inr)
        for r in jobs.transactions_by_type(spark, odd_dir).collect()
    }
    assert {r.transaction_type: (r.total_transactions, r.total_amount_inr) for r in by_type.collect()} == expected
    top = spark.sql(
        """SELECT p.amfi_code FROM fact_performance p JOIN dim_fund f ON p.amfi_code = f.amfi_code
           ORDER BY p.aum_crore DESC NULLS LAST, p.amfi_code LIMIT 5"""
    )
    assert [r.amfi_code for r in top.collect()] == [r.amfi_code for r in jobs.top_funds_by_aum(spark, odd_dir).collect()]


def test_load_table_numbers_appends_and_blocks(spark, odd_dir, tmp_path):
    out = str(tmp_path / "tables")
    aum = jobs.clean_aum(spark, odd_dir)
    n = aum.count()
    first = warehouse.load_table(spark, aum, "fact_aum", out)
    assert sorted(r.aum_id for r in first.select("aum_id").collect()) == list(range(1, n + 1))
    both = warehouse.load_table(spark, aum, "fact_aum", out, mode="append")
    assert sorted(r.aum_id for r in both.select("aum_id").collect()) == list(range(1, 2 * n + 1))
    assert spark.sql("SELECT count(*) AS c FROM fact_aum").first().c == 2 * n
    funds = jobs.clean_fund_master(spark, odd_dir)
    with pytest.raises(ValueError, match="key"):
        warehouse.load_table(spark, funds.unionByName(funds.limit(1)), "dim_fund", out)
    warehouse.load_table(spark, funds, "dim_fund", out)
    with pytest.raises(ValueError, match="key: 1"):
        warehouse.load_table(spark, funds.limit(1), "dim_fund", out, mode="append")
    assert warehouse.read_table(spark, out, "dim_fund").count() == funds.count()


def test_failed_append_leaves_the_old_rows(spark, odd_dir, tmp_path):
    out = str(tmp_path / "tables")
    aum = jobs.clean_aum(spark, odd_dir)
    warehouse.load_table(spark, aum, "fact_aum", out)
    # One partition of the new rows fails after others have been written.
    last = F.col("fund_house") == aum.agg(F.max("fund_house")).first()[0]
    broken = aum.withColumn("num_schemes", F.when(last, F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("num_schemes")))
    with pytest.raises(Exception, match="stopped"):
        warehouse.load_table(spark, broken, "fact_aum", out, mode="append")
    assert warehouse.read_table(spark, out, "fact_aum").count() == aum.count()
