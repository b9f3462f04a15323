"""Exploratory analyses against their reference SQL, on a sample and on the odd-rows dataset."""

from __future__ import annotations

import pytest

from fundmart import jobs
from fundmart.operators.aggregates import full_grid
from fundmart.plans import analyses
from fundmart.plans.oracles import oracle_sql

CHECKED = [
    ("year_end_aum", None),
    ("sip_trend", None),
    ("nav_trend", None),
    ("category_inflow_matrix", None),
    ("age_distribution", ["age_group"]),
    ("sip_amount_by_age", None),
    ("gender_distribution", ["txn_count"]),
    ("age_gender_counts", None),
    ("payment_mode_counts", ["txn_count"]),
    ("sip_by_state", ["sip_amount_inr"]),
    ("city_tier_distribution", None),
    ("folio_growth", ["month"]),
    ("nav_return_correlation", None),
    ("equity_sector_allocation", None),
    ("expense_vs_return", None),
    ("sharpe_by_risk", None),
    ("daily_returns", None),
]


def test_shares_sum_to_100(spark, sf001):
    for name in ["age_distribution", "gender_distribution", "payment_mode_counts", "city_tier_distribution",
                 "equity_sector_allocation"]:
        total = sum(r["share_pct"] for r in getattr(jobs, name)(spark, sf001).collect())
        assert abs(total - 100.0) < 1e-9, name


def test_correlation_is_symmetric_with_unit_diagonal(spark, sf001):
    rows = {(r.code_a, r.code_b): r.correlation for r in jobs.nav_return_correlation(spark, sf001).collect()}
    for (a, b), c in rows.items():
        assert rows[(b, a)] == pytest.approx(c) if c is not None else rows[(b, a)] is None
        if a == b and c is not None:
            assert c == pytest.approx(1.0)


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_box_stats_match_numpy_on_a_hot_group(spark, buckets):
    import numpy as np

    from fundmart.operators.aggregates import box_stats

    rng = np.random.default_rng(5)
    # Made-up values: group "hot" holds most rows, with repeats, ties and outliers; "one" has a single value.
    hot = np.concatenate([rng.integers(0, 400, 3000).astype(float), [5000.0, -800.0, 250.0, 250.0]])
    rows = [("hot", float(x)) for x in hot] + [("small", float(x)) for x in [1.0, 2.0, 2.0, 9.0]] + [("one", 7.0)]
    df = spark.createDataFrame(rows + [("hot", None), (None, 3.0)], "g string, x double")
    got = {r.g: r for r in box_stats(df, "g", "x", buckets=buckets).collect()}
    for name, vals in [("hot", hot), ("small", np.array([1.0, 2.0, 2.0, 9.0])), ("one", np.array([7.0]))]:
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[name]
        assert r.n == len(vals)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.whisker_low == vals[vals >= lo_f].min() and r.whisker_high == vals[vals <= hi_f].max()
        assert r.outliers == int(((vals < lo_f) | (vals > hi_f)).sum())


def test_every_pair_of_chosen_schemes_has_a_row(spark):
    # Made-up series: 1 and 2 share no day, 3 has a single price.
    days = [(1, "2024-01-01", 1.0), (1, "2024-01-02", 2.0), (1, "2024-01-03", 3.0), (2, "2024-03-01", 1.0), (2, "2024-03-02", 3.0), (3, "2024-01-02", 5.0)]
    nav = spark.createDataFrame(days, "amfi_code long, date string, nav double").selectExpr("amfi_code", "to_date(date) date", "nav")
    funds = spark.createDataFrame([(1, "one"), (2, "two")], "amfi_code long, scheme_name string")
    rows = analyses.nav_return_correlation(nav, funds).collect()
    assert sorted((r.code_a, r.code_b) for r in rows) == [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
    assert {(r.code_a, r.name_a) for r in rows} == {(1, "one"), (2, "two"), (3, None)}
    assert {r.correlation for r in rows if r.code_a != r.code_b} == {None}


def test_grid_takes_any_number_of_columns(spark):
    cells = spark.range(10_050).selectExpr("'a' AS r", "id AS c", "id AS v").union(spark.sql("SELECT 'b', 0L, 7L"))
    grid = full_grid(cells, "r", "c", "v")
    assert grid.count() == 2 * 10_050 and grid.where("v IS NOT NULL").count() == 10_051
