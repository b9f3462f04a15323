"""Fetching with retries (made-up transports, no network), merging fetched prices and per-scheme exports."""

from __future__ import annotations

import http.client
import io
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from fundmart import jobs
from fundmart.plans import fetches
from fundmart.plans.oracles import oracle_sql
from fundmart.sources.fetch import HttpTransport, fetch_one, fetch_payloads, parse_nav_payloads
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_reference_sql(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = jobs.refresh_nav_from_fetches(spark, data_dir, str(tmp_path))
    assert_same_rows(out, oracle_sql("refresh_nav_from_fetches"), data_dir)


def test_refresh_is_idempotent_and_fetches_win(spark, odd_dir, tmp_path):
    first = jobs.refresh_nav_from_fetches(spark, odd_dir, str(tmp_path / "a")).collect()
    again = jobs.refresh_nav_from_fetches(spark, odd_dir, str(tmp_path / "a")).collect()
    assert sorted(first) == sorted(again)
    assert {r.source for r in first} == {"history", "fetch", "filled"}
    keys = [(r.amfi_code, r.date) for r in first]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_per_scheme_matches_reference_sql(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = jobs.write_nav_per_scheme(spark, data_dir, str(tmp_path))
    assert_same_rows(out, oracle_sql("write_nav_per_scheme"), data_dir)


def test_write_per_scheme_leaves_other_schemes_alone(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(odd_dir, "nav_fetches.parquet"))
    out = str(tmp_path / "per_scheme")
    fetches.write_nav_per_scheme(spark, raw, out)
    folders = sorted(os.listdir(os.path.join(out, "by_scheme")))
    codes = [f for f in folders if f.startswith("scheme_code=")]
    assert len(codes) >= 2
    # A second run that only holds the answers of one scheme rewrites that scheme's folder only.
    keep = codes[0].split("=", 1)[1]
    one = raw.where(F.trim("scheme_code") == keep)
    before = {c: sorted(os.listdir(os.path.join(out, "by_scheme", c))) for c in codes[1:]}
    fetches.write_nav_per_scheme(spark, one, out)
    after = {c: sorted(os.listdir(os.path.join(out, "by_scheme", c))) for c in codes[1:]}
    assert before == after
    combined = spark.read.parquet(os.path.join(out, "combined"))
    assert {r.scheme_code for r in combined.select("scheme_code").distinct().collect()} == {int(keep)}


def _answer(code, prices):
    # A made-up service answer for the tests.
    return json.dumps(
        {
            "meta": {"fund_house": "Test House", "scheme_type": "Open", "scheme_category": "Equity", "scheme_code": code,
                     "scheme_name": f"  Test Scheme {code} "},
            "data": [{"date": d, "nav": n} for d, n in prices],
            "status": "SUCCESS",
        }
    )


class FlakyTransport:
    """Made-up service: code 1 fails once then answers, 2 answers empty, 3 never answers, 4 sends junk."""

    def __init__(self):
        self.calls = {}

    def __call__(self, request, timeout):
        code = int(request["code"])
        self.calls[code] = self.calls.get(code, 0) + 1
        if code == 1:
            if self.calls[code] == 1:
                raise OSError("connection reset")
            return 200, _answer(1, [("02-01-2024", "10.5"), ("01-01-2024", "N.A.")])
        if code == 2:
            return 200, _answer(2, [])
        if code == 3:
            return 503, ""
        return 200, "not json"


def test_fetch_one_retries_and_classifies():
    transport = FlakyTransport()
    waits = []
    assert fetch_one({"code": 1}, transport, 3, 5.0, waits.append)[:2] == ("ok", 2)
    assert fetch_one({"code": 2}, transport, 3, 5.0, waits.append)[:2] == ("empty", 1)
    assert fetch_one({"code": 3}, transport, 3, 5.0, waits.append) == ("failed", 3, None)
    assert fetch_one({"code": 4}, transport, 3, 5.0, waits.append) == ("failed", 3, None)
    assert waits == [5.0] * 5


def test_fetch_payloads_in_tasks_then_parse(spark):
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,)], "amfi_code long")
    got = fetch_payloads(keys, "amfi_code", FlakyTransport, retries=3, delay=0.0, partitions=2)
    rows = {r.scheme_code: r for r in got.collect()}
    assert {k: (r.fetch_status, r.attempts) for k, r in rows.items()} == {
        "1": ("ok", 2), "2": ("empty", 1), "3": ("failed", 3), "4": ("failed", 3)
    }
    with_ids = got.withColumn("fetch_id", F.col("scheme_code").cast("long"))
    parsed = parse_nav_payloads(with_ids).collect()
    assert [(r.scheme_code, r.scheme_name, r.date, r.nav) for r in sorted(parsed, key=lambda r: r.date)] == [
        (1, "Test Scheme 1", "01-01-2024", None),
        (1, "Test Scheme 1", "02-01-2024", 10.5),
    ]


def test_fetch_job_requests_each_code_once(spark, tmp_path):
    log = tmp_path / "requests"
    log.mkdir()

    def transport():
        # Made-up service that notes every request in a file of its own.
        def answer(request, timeout):
            (log / uuid.uuid4().hex).write_text(str(request["code"]))
            return 200, _answer(request["code"], [("01-01-2024", "10.0")])

        return answer

    keys = spark.createDataFrame([(1,), (2,)], "amfi_code long")
    stored = fetches.store_fetches(spark, keys, "amfi_code", transport, str(tmp_path / "out"), partitions=2)
    assert stored.count() == 2
    assert {r.fetch_status for r in stored.collect()} == {"ok"}
    assert sorted(p.read_text() for p in log.iterdir()) == ["1", "2"]


def test_http_transport_fills_in_the_code_and_retries_broken_answers(monkeypatch):
    asked = []

    class Response(io.BytesIO):
        status = 200

    def urlopen(url, timeout):
        asked.append((url, timeout))
        if len(asked) == 1:
            raise http.client.IncompleteRead(b"")
        return Response(_answer(7, [("01-01-2024", "10.0")]).encode())

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    status, attempts, payload = fetch_one({"code": " 7"}, HttpTransport("http://prices.test/{code}"), delay=0.0)
    assert (status, attempts, payload["meta"]["scheme_code"]) == ("ok", 2, 7)
    assert asked == [("http://prices.test/7", 20), ("http://prices.test/7", 30)]
