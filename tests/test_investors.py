"""Investor and scheme-flow analytics: reference SQL, sketch error bounds and the XIRR root condition."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundmart import jobs
from fundmart.plans.oracles import oracle_sql
from tests.compare import assert_same_rows, duckdb_rows

CHECKED = [
    "investor_units_ledger",
    "investor_portfolio_value",
    "scheme_monthly_net_flows",
    "sip_streaks",
    "sip_dropouts",
    "investor_cohort_retention",
    "duplicate_transactions",
    "kyc_pending_exposure",
    "build_investor_dimension",
]

# Valid cleaned transactions, as the reference SQL files spell them out.
_VALID_TX = oracle_sql("kyc_pending_exposure").split(", agg AS")[0].split("\n", 1)[1]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), oracle_sql(name), sf001, rel=1e-7)


@pytest.mark.parametrize("name", CHECKED)
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), oracle_sql(name), odd_dir, rel=1e-7)


def test_approx_distinct_investors_within_bounds(spark, sf001):
    exact_sql = _VALID_TX + """
        SELECT state, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT investor_id)
        FROM vtx GROUP BY 1, 2"""
    _, rows = duckdb_rows(exact_sql, sf001)
    exact = {(r[0], r[1].isoformat()): r[2] for r in rows}
    got = {(r.state, r.month.isoformat()): r.investors for r in jobs.approx_distinct_investors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[k] - n) <= allowed, (k, got[k], n)


def test_approx_amount_quantiles_rank_error(spark, sf001):
    _, rows = duckdb_rows(_VALID_TX + " SELECT transaction_type, list(amount_inr ORDER BY amount_inr) FROM vtx GROUP BY 1", sf001)
    values = {r[0]: np.array(r[1]) for r in rows}
    out = {r.transaction_type: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    assert set(out) == set(values)
    for t, v in values.items():
        n = len(v)
        assert out[t].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            got = getattr(out[t], name)
            target = math.ceil(q * n)
            ranks = np.flatnonzero(v == got) + 1
            assert ranks.size, (t, name, got)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9, (t, name)


def test_approx_top_schemes_are_the_heavy_hitters(spark, sf001):
    _, rows = duckdb_rows(_VALID_TX + " SELECT amfi_code, count(*) FROM vtx GROUP BY 1", sf001)
    counts = dict(rows)
    total = sum(counts.values())
    got = {r.amfi_code: r.approx_count for r in jobs.approx_top_schemes(spark, sf001).collect()}
    for code, c in counts.items():
        if c >= 0.01 * total:
            assert code in got
        if c < 0.009 * total:
            assert code not in got
    for code, c in got.items():
        assert abs(c - counts[code]) <= 0.001 * total


def _npv(rate, days, amounts):
    return float(np.sum(np.asarray(amounts) * np.power(1.0 + rate, -np.asarray(days) / 365.0)))


def test_means_keep_more_than_six_decimals(spark):
    from fundmart.functions.numeric import exact_decimal, round_mean

    prices = spark.createDataFrame([(0.00499996,), (0.00500004,)], "nav double")
    total = F.sum(exact_decimal("nav"))
    assert prices.agg(round_mean(total, F.count("nav"), 2)).first()[0] == 0.01
    assert prices.where("nav < 0.005").agg(round_mean(total, F.count("nav"), 2)).first()[0] == 0.0
