"""Later deliveries added to a loaded warehouse end in the same tables as one full load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundmart import jobs, published
from fundmart.functions.dates import parse_date
from fundmart.plans.clean import TRANSACTION_DATE_FORMATS
from fundmart.plans.deliveries import GROWING
from fundmart.plans.warehouse import read_table
from fundmart.published import new_folder
from fundmart.schemas import RAW_COLUMNS, WAREHOUSE


def test_two_deliveries_equal_one_load(spark, odd_dir, tmp_path, monkeypatch):
    for table, spec in WAREHOUSE.items():
        if not spec.source:
            continue
        rows = spark.read.parquet(f"{odd_dir}/{spec.source}.parquet")
        day = next((c for c in RAW_COLUMNS[spec.source] if c == "month" or c.endswith("date") and table in GROWING), None)
        early = parse_date(day, (*TRANSACTION_DATE_FORMATS, "yyyy-MM")) <= F.lit("2025-10-31").cast("date") if day else F.lit(True)
        rows.where(early).write.parquet(f"{tmp_path}/first/{spec.source}.parquet")
        rows.where(~early).write.parquet(f"{tmp_path}/second/{spec.source}.parquet")
    whole, parts = f"{tmp_path}/whole", f"{tmp_path}/parts"
    expected = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, odd_dir, whole).collect()}
    before = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, f"{tmp_path}/first", parts).collect()}

    # A delivery that stops at its third table leaves every table as it was.
    written = []

    def stop_at_third(name):
        written.append(name)
        if len(written) == 3:
            raise KeyboardInterrupt
        return new_folder(name)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(published, "new_folder", stop_at_third)
        jobs.add_delivery(spark, f"{tmp_path}/second", parts)
    assert {t: read_table(spark, parts, t).count() for t in GROWING} == {t: before[t] for t in GROWING}

    counts = jobs.add_delivery(spark, f"{tmp_path}/second", parts).collect()
    assert {r.table_name: (r.rows_before, r.rows_after) for r in counts} == {t: (before[t], expected[t]) for t in GROWING}
    assert sum(r.rows_added for r in counts) > 0
    for table in GROWING:
        one, two = read_table(spark, whole, table), read_table(spark, parts, table)
        surrogate = WAREHOUSE[table].surrogate
        if surrogate and table != "fact_transactions":
            assert two.select(surrogate).distinct().count() == two.agg(F.max(surrogate)).first()[0] == expected[table]
            one, two = one.drop(surrogate), two.drop(surrogate)
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty(), table

    again = jobs.add_delivery(spark, f"{tmp_path}/second", parts).collect()
    assert {r.table_name: (r.rows_added, r.rows_after) for r in again} == {t: (0, expected[t]) for t in GROWING}

    # A month that is already loaded comes with other figures: nothing of the delivery may be written.
    flows = spark.read.parquet(f"{tmp_path}/second/monthly_sip_inflows.parquet").withColumn("sip_inflow_crore", F.lit(1.0))
    flows = spark.createDataFrame(flows.collect(), flows.schema)
    flows.write.mode("overwrite").parquet(f"{tmp_path}/second/monthly_sip_inflows.parquet")
    with pytest.raises(ValueError, match="monthly_sip_inflows keys already loaded"):
        jobs.add_delivery(spark, f"{tmp_path}/second", parts)
    assert read_table(spark, parts, "monthly_sip_inflows").count() == expected["monthly_sip_inflows"]
