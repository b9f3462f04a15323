"""Price-history analytics against their reference SQL."""

from __future__ import annotations

import pytest

from fundmart import jobs
from fundmart.plans import nav
from fundmart.plans.oracles import oracle_sql
from fundmart.sources.tables import read_raw

CHECKED = [
    "nav_gap_report",
    "stale_schemes",
    "nav_jump_alerts",
    "scheme_trailing_returns",
    "scheme_risk_metrics",
    "scheme_benchmark_fit",
    "nav_rolling_returns",
    "scheme_peer_ranks",
]


def test_supplied_figures_stand_beside_computed_ones(spark, sf001):
    got = {(r.amfi_code, r.metric): r for r in jobs.check_supplied_performance(spark, sf001).collect()}
    supplied = {r.amfi_code: r for r in read_raw(spark, sf001, "scheme_performance").collect()}
    assert set(got) == {(code, metric) for code in supplied for metric in nav.COMPUTED_FIGURES}
    returns = {r.amfi_code: r for r in jobs.scheme_trailing_returns(spark, sf001).collect()}
    benchmarks = {r.amfi_code: r.benchmark for r in read_raw(spark, sf001, "fund_master").collect()}
    closes = [r for r in read_raw(spark, sf001, "benchmark_indices").orderBy("date").collect() if r.close_value and r.close_value > 0]
    compared = 0
    for code in supplied:
        trailing = returns.get(code)
        assert got[code, "return_1yr_pct"].computed == (trailing and trailing.return_1yr_pct)
        levels = []
        for years in (0, 3) if trailing else ():
            day = str(trailing.as_of.replace(year=trailing.as_of.year - years))
            levels += [r.close_value for r in closes if r.index_name == benchmarks.get(code) and r.date <= day][-1:]
        expected = ((levels[0] / levels[1]) ** (1 / 3) - 1) * 100 if len(levels) == 2 else None
        row = got[code, "benchmark_3yr_pct"]
        assert row.computed == (expected and pytest.approx(expected))
        if row.difference is not None:
            compared += 1
            assert row.difference == row.supplied - row.computed
    assert compared
    assert got[next(c for c in supplied if not str(supplied[c].return_5yr_pct).strip("-").replace(".", "").isdigit()), "return_5yr_pct"].supplied is None
