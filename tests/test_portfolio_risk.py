"""Mixes of least risk and breaks in volatility: planted ones are found, and no other split or mix does better."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from fundmart import jobs
from fundmart.plans.lowest_risk import lowest_risk_mix
from fundmart.plans.regimes import FREE_VALUES, LEAST_VARIANCE, best_breaks, volatility_regimes

FRIDAY = dt.date(2022, 1, 7)


def weekly_prices(spark, growth: dict[int, np.ndarray]):
    """Daily prices that move on Fridays only."""
    rows = []
    for code, own in growth.items():
        values = 10 * np.r_[1, np.cumprod(1 + own)]
        rows += [(code, FRIDAY + dt.timedelta(7 * week + day), float(value)) for week, value in enumerate(values) for day in range(7)]
    return spark.createDataFrame(rows, "amfi_code long, date date, nav double")


def test_calmest_mix_of_independent_schemes(spark):
    # Uncorrelated returns: shares go by the inverse of their variance.
    signs = np.array([[1, 1, -1, -1], [1, -1, 1, -1]])
    calm, wild = (np.tile(own, 10) * size for own, size in zip(signs, (0.01, 0.02), strict=True))
    growth = {1: calm, 2: wild, 3: 3 * calm, 4: wild, 5: calm[:20], 6: calm}
    funds = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "a"), (6, "c"), (1, "a")]
    funds = spark.createDataFrame(funds, "amfi_code long, sub_category string")
    found = {row.amfi_code: row for row in lowest_risk_mix(weekly_prices(spark, growth), funds, weeks=36).collect()}
    assert set(found) == {1, 2, 3, 6}
    assert (found[1].weight_pct, found[2].weight_pct) == (pytest.approx(80), pytest.approx(20))
    assert found[3].weight_pct == pytest.approx(100) and found[3].mix_volatility_pct == pytest.approx(found[3].volatility_pct)
    assert found[1].mix_volatility_pct == found[2].mix_volatility_pct < found[1].volatility_pct


def test_every_mix_is_whole(spark, odd_dir):
    total: dict[str, float] = {}
    for row in jobs.lowest_risk_mix(spark, odd_dir).collect():
        assert row.weight_pct >= 0 and row.mix_volatility_pct <= row.volatility_pct + 1e-9
        total[row.sub_category] = total.get(row.sub_category, 0) + row.weight_pct
    assert total and all(value == pytest.approx(100) for value in total.values())


def test_no_other_split_costs_less():
    draw = np.random.default_rng(8)

    def cost(returns: np.ndarray, begin: tuple[int, ...]) -> float:
        parts = np.split(returns, begin[1:])
        return sum(len(part) * np.log(max(part.var(), LEAST_VARIANCE)) + FREE_VALUES * np.log(len(returns)) for part in parts)

    for _ in range(30):
        returns = draw.normal(size=14) * np.repeat(draw.choice([0.001, 0.01, 0.1], 2), 7)
        splits = [(0, *rest) for k in range(5) for rest in combinations(range(3, 12), k) if all(b - a >= 3 for a, b in zip(rest, rest[1:], strict=False))]
        assert cost(returns, tuple(best_breaks(returns, 3))) == pytest.approx(min(cost(returns, split) for split in splits))


def test_planted_breaks_are_found(spark):
    draw = np.random.default_rng(9)
    growth = {1: draw.normal(size=150) * np.repeat([0.005, 0.05, 0.005], 50), 2: np.zeros(60), 3: draw.normal(size=20) * 0.01, 4: np.array([0.01])}
    found: dict[int, list] = {}
    for row in volatility_regimes(weekly_prices(spark, growth)).orderBy("amfi_code", "regime").collect():
        found.setdefault(row.amfi_code, []).append(row)
    assert {code: len(rows) for code, rows in found.items()} == {1: 3, 2: 1, 3: 1, 4: 1}
    first, second, third = found[1]
    assert abs(first.n_weeks - 50) <= 2 and abs(second.n_weeks - 50) <= 4 and first.n_weeks + second.n_weeks + third.n_weeks == 150
    assert first.start_date == FRIDAY + dt.timedelta(7) and second.start_date == first.end_date + dt.timedelta(7)
    assert second.volatility_pct > 5 * max(first.volatility_pct, third.volatility_pct)
    assert found[2][0].volatility_pct == 0 and found[4][0].volatility_pct is None
