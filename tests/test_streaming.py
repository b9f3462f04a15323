"""Streaming ingestion: files land in several steps, the job is stopped and restarted in between, and the final
tables must equal the batch results (no row lost or written twice)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundmart.plans import clean
from fundmart.plans.oracles import oracle_sql
from fundmart.published import current_folders
from fundmart.streaming import ingest


def _land(spark, odd_dir, landing, name, part, parts, order=None):
    raw = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
    key = order if order is not None else F.xxhash64(*raw.columns)
    raw.where(F.pmod(key, F.lit(parts)) == part).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def test_price_merge_stopped_before_publishing_loses_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "prices")
    ddl = "amfi_code long, date date, nav double, fetched_at timestamp, fetch_id long"

    def answers(*rows):
        return spark.createDataFrame([(c, dt.date(2024, 1, d), n, dt.datetime(2024, 2, f), f) for c, d, n, f in rows], ddl)

    def stored():
        rows = spark.read.parquet(*current_folders(spark, table).values()).collect()
        return sorted((r.amfi_code, r.date.day, r.nav) for r in rows)

    ingest.upsert_prices(spark, answers((1, 1, 10.0, 5), (2, 1, 20.0, 5)), table)
    before = current_folders(spark, table)
    update = answers((1, 1, 9.0, 4), (1, 2, 11.0, 6))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ingest, "publish", stop)
        ingest.upsert_prices(spark, update, table)
    assert stored() == [(1, 1, 10.0), (2, 1, 20.0)]
    for _ in range(2):  # the restarted stream repeats the batch; repeating it again changes nothing
        ingest.upsert_prices(spark, update, table)
        assert stored() == [(1, 1, 10.0), (1, 2, 11.0), (2, 1, 20.0)]
    after = current_folders(spark, table)
    assert after["bucket=2"] == before["bucket=2"] and after["bucket=1"] != before["bucket=1"]


def _restarted(spark, odd_dir, tmp_path, job, name):
    """The job's table after its input landed in three parts, in another order than its dates, with a stop after each."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in (2, 0, 1):
        _land(spark, odd_dir, landing, name, part, 3)
        found = job(spark, landing, out).collect()
    assert sorted(map(tuple, job(spark, landing, out).collect())) == sorted(map(tuple, found))
    return found


def test_streamed_price_series_equals_the_cleaned_one(spark, odd_dir, tmp_path):
    found = _restarted(spark, odd_dir, tmp_path, ingest.stream_nav_history, "nav_history")
    raw = spark.read.parquet(f"{odd_dir}/nav_history.parquet")
    own = {(row.amfi_code, row.date) for row in clean.valid_prices(raw).collect()}
    expected = {(row.amfi_code, row.date, row.nav, (row.amfi_code, row.date) not in own) for row in clean.clean_nav_history(raw).collect()}
    assert len(found) == len(expected) and {(row.amfi_code, row.date, row.nav, row.is_carried) for row in found} == expected


def test_bursts_do_not_depend_on_the_order_of_arrival(spark, odd_dir, tmp_path):
    found = _restarted(spark, odd_dir, tmp_path, ingest.stream_activity_bursts, "investor_transactions")
    rows = clean.valid_transactions(clean.clean_transactions(spark.read.parquet(f"{odd_dir}/investor_transactions.parquet"))).collect()
    bursts = []
    for row in sorted(rows, key=lambda row: (row.investor_id, row.transaction_date)):
        last = bursts[-1][-1] if bursts else None
        if last and last.investor_id == row.investor_id and (row.transaction_date - last.transaction_date).days <= 7:
            bursts[-1].append(row)
        else:
            bursts.append([row])
    expected = {}
    for own in bursts:
        sold = sum(row.amount_inr for row in own if row.transaction_type == "Redemption")
        figures = (len(own), len({row.amfi_code for row in own}), sum(row.amount_inr for row in own) - sold, sold)
        expected[own[0].investor_id, own[0].transaction_date, own[-1].transaction_date] = figures
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row)[3:] == pytest.approx(expected[tuple(row)[:3]], rel=1e-9, abs=1e-6)


def test_repeated_batch_replaces_what_it_left(spark, tmp_path):
    columns = "investor_id string, transaction_date date, amfi_code long, batch long, n long, bought double, redeemed double"

    def days(batch, *numbers):
        return spark.createDataFrame([("a", dt.date(2024, 1, day), 7, batch, 1, 5.0, 0.0) for day in numbers], columns)

    first = ingest._bursts_with(7, None, days(0, 1, 20))
    for _ in range(2):
        first = ingest._bursts_with(7, first, days(1, 8, 14))
    assert [(row.start_date.day, row.end_date.day, row.n_transactions, row.bought_inr) for row in first.collect()] == [(1, 20, 4, 20.0)]


def test_backlog_of_many_files_is_merged_at_once(spark, odd_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), tmp_path / "out"
    raw = spark.read.parquet(os.path.join(odd_dir, "investor_transactions.parquet")).limit(300)
    raw.repartition(70).write.parquet(os.path.join(landing, "investor_transactions.parquet"))
    ingest.stream_activity_bursts(spark, landing, str(out)).collect()
    # Each micro-batch writes the buckets that it touches to a folder of its own.
    assert len(list((out / "activity_bursts" / "contents").glob("*/rows"))) == 1
