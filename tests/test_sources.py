"""CSV landing files and sinks: read by header name with NA tokens, typed casts, and write/read round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundmart import jobs
from fundmart.sources.sinks import describe_csv, write_csv, write_per_key
from fundmart.sources.tables import load_datasets, profile_csv_datasets, read_csv


def test_csv_round_trip_of_a_cleaned_table(spark, odd_dir, tmp_path):
    cleaned = jobs.clean_fund_master(spark, odd_dir)
    path = str(tmp_path / "fund_master_csv")
    write_csv(cleaned, path)
    types = {f.name: f.dataType.simpleString() for f in cleaned.schema.fields}
    back = read_csv(spark, path, types, strict=True).select(*cleaned.columns)
    # Text columns that were empty strings come back as missing, like any NA token.
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in types.items()]
    assert sorted(back.collect()) == sorted(cleaned.select(*norm).collect())


def test_read_csv_binds_by_header_and_maps_na_tokens(spark, tmp_path):
    path = tmp_path / "landing.csv"
    # Made-up landing file: columns in an unexpected order, NA tokens and an unparseable number.
    path.write_text("nav,amfi_code,nav_date\n10.5,100001,2024-01-02\nNA,100001,2024-01-03\nabc,100002,n/a\n,100003,null\n")
    df = read_csv(spark, str(path), {"amfi_code": "bigint", "nav": "double"})
    rows = sorted(df.collect(), key=lambda r: (r.amfi_code, r.nav_date or ""))
    assert [(r.amfi_code, r.nav_date, r.nav) for r in rows] == [
        (100001, "2024-01-02", 10.5), (100001, "2024-01-03", None), (100002, None, None), (100003, None, None)
    ]
    with pytest.raises(Exception):
        read_csv(spark, str(path), {"nav": "double"}, strict=True).collect()


def test_write_per_key_replaces_only_written_keys(spark, tmp_path):
    out = str(tmp_path / "per_key")
    write_per_key(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "k", out)
    write_per_key(spark.createDataFrame([(2, "c")], "k int, v string"), "k", out)
    got = sorted((r.k, r.v) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a"), (2, "c")]
    assert {"k=1", "k=2"} <= set(os.listdir(out))


def test_csv_keeps_every_text(spark, tmp_path):
    # Made-up texts that CSV files tend to change.
    texts = ['a "quoted", word', " edges\t", "two\nlines", "back\\slash", 'end\\"', "cr\rhere", "é", "#x", "-", "NA ", None]
    rows = [(n, text, float("nan") if n == 0 else n / 3) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n int, text string, part double").repartition(2)
    write_csv(df, str(tmp_path / "texts"))
    back = read_csv(spark, str(tmp_path / "texts"), {"n": "int", "part": "double"}, strict=True, line_breaks=True)
    assert sorted(map(tuple, back.collect())) == [(n, text, part if n else None) for n, text, part in rows]
    found = describe_csv(spark, str(tmp_path / "texts")).first()
    assert tuple(found) == (len(texts), ["n", "text", "part"], 2)


def test_csv_datasets_load_or_say_why_not(spark, tmp_path):
    # Made-up landing files: one to load, one with an unreadable number, one absent.
    (tmp_path / "nav_history.csv").write_text('nav,nav_date,amfi_code\n1.5,"2024\n01",7\nNA,,7\n1.50, NA,8\n')
    (tmp_path / "category_inflows.csv").write_text("month,category,net_inflow_crore\n2024-01,Gilt,twelve\n")
    columns, status = profile_csv_datasets(spark, str(tmp_path), ["nav_history", "category_inflows", "fund_master"])
    assert {tuple(r)[1:] for r in columns.collect()} == {
        ("amfi_code", "bigint", 3, 3, 2), ("nav_date", "string", 3, 2, 2), ("nav", "double", 3, 2, 1)
    }
    assert {r.dataset: r.status for r in status.collect()} == {"nav_history": "loaded", "category_inflows": "failed", "fund_master": "missing"}
    assert "twelve" in {r.dataset: r.error for r in status.collect()}["category_inflows"]


def test_damaged_data_page_is_unreadable(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/monthly_sip_inflows.parquet").coalesce(1).write.parquet(str(tmp_path / "monthly_sip_inflows.parquet"))
    spark.read.parquet(f"{odd_dir}/category_inflows.parquet").write.parquet(str(tmp_path / "category_inflows.parquet"))
    (file,) = (tmp_path / "monthly_sip_inflows.parquet").glob("*.parquet")
    # Bytes deliberately corrupted for the test; the footer, which holds the schema, stays whole.
    content = bytearray(file.read_bytes())
    content[4:200] = b"\xff" * 196
    file.write_bytes(content)
    for checksum in file.parent.glob(f".{file.name}.crc"):
        checksum.unlink()
    frames, status = load_datasets(spark, str(tmp_path), ["monthly_sip_inflows", "category_inflows", "fund_master"])
    assert {r.dataset: r.status for r in status.collect()} == {"monthly_sip_inflows": "unreadable", "category_inflows": "loaded", "fund_master": "missing"}
    assert list(frames) == ["category_inflows"]
