"""Back-tests and lapse forecasts of SIPs, and the cost of redemptions, against step-by-step calculations."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from fundmart import jobs
from fundmart.plans.gains import redemption_cost_basis

LEDGER = "investor_id string, amfi_code bigint, transaction_date date, nav double, units double"


def first_in_first_out(rows):
    """Each day's redemptions served from the oldest lots left, by hand."""
    lots, out = [], {}
    for day in sorted({r[2] for r in rows}):
        today = [r for r in rows if r[2] == day]
        lots += [[day, nav, units] for *_, nav, units in today if units > 0]
        sold = -sum(r[4] for r in today if r[4] < 0)
        if not sold:
            continue
        left, cost, days = sold, 0.0, 0.0
        for lot in lots:
            part = min(left, lot[2])
            lot[2] -= part
            left -= part
            cost += part * lot[1]
            days += part * (day - lot[0]).days
        matched = sold - left
        out[day] = (sold, matched, cost, matched * today[0][3], days / matched if matched > 1e-6 else None)
    return out


def test_redemptions_use_the_oldest_units_left(spark):
    rng = random.Random(5)
    rows = []
    for investor in range(60):
        for _ in range(rng.randint(1, 25)):
            day = rng.randrange(40)
            units = rng.choice([1, 2, 3.5, 10]) * rng.choice([1, 1, -1])
            rows.append((str(investor), 7, dt.date(2024, 1, 1) + dt.timedelta(day), 10.0 + day, float(units)))
    got = redemption_cost_basis(spark.createDataFrame(rows, LEDGER)).collect()
    expected = {(i, day): v for i in {r[0] for r in rows} for day, v in first_in_first_out([r for r in rows if r[0] == i]).items()}
    assert {(r.investor_id, r.redemption_date) for r in got} == set(expected)
    for r in got:
        wanted = expected[r.investor_id, r.redemption_date]
        assert (r.redeemed_units, r.matched_units, r.cost_inr, r.proceeds_inr) == pytest.approx(wanted[:4], abs=1e-6)
        assert r.avg_days_held == (wanted[4] if wanted[4] is None else pytest.approx(wanted[4], abs=1e-6))


def test_redemptions_beyond_all_units_match_nothing(spark):
    # Amounts that prices don't divide evenly, and redemptions that go on after the units are used up.
    rng, rows = random.Random(9), []
    for investor in range(200):
        for day in sorted(rng.sample(range(300), 12)):
            price = 10 + day / 7
            rows.append((str(investor), 7, dt.date(2024, 1, 1) + dt.timedelta(day), price, rng.choice([500.0, -700.0, -900.0]) / price))
    got = redemption_cost_basis(spark.createDataFrame(rows, LEDGER)).collect()
    for investor in {r[0] for r in rows}:
        expected = first_in_first_out([r for r in rows if r[0] == investor])
        own = {r.redemption_date: r for r in got if r.investor_id == investor}
        assert own.keys() == expected.keys()
        for day, (redeemed, matched, cost, *_) in expected.items():
            assert own[day].matched_units <= redeemed + 1e-9
            assert (own[day].matched_units, own[day].cost_inr) == pytest.approx((matched, cost), abs=1e-6)


def auc(rows, score):
    """Chance that a lapsed row scores higher than another, ties counting half."""
    ranked = sorted((score(r), r.lapsed) for r in rows)
    below = wins = 0
    for _, tied in itertools.groupby(ranked, key=lambda pair: pair[0]):
        outcomes = [lapsed for _, lapsed in tied]
        wins += outcomes.count(True) * (below + outcomes.count(False) / 2)
        below += outcomes.count(False)
    return wins / (below * (len(rows) - below))


def test_forecast_ranks_lapsing_plans_above_others(spark, sf001):
    rows = [r for r in jobs.sip_lapse_forecast(spark, sf001).collect() if r.lapsed is not None]
    months = jobs.clean_transactions(spark, sf001).where("transaction_type = 'SIP'")
    months = months.selectExpr("investor_id", "amfi_code", "year(transaction_date) * 12 + month(transaction_date) m").distinct().collect()
    cutoff = rows[0].cutoff_month.year * 12 + rows[0].cutoff_month.month
    active = {}
    for r in months:
        if cutoff - 11 <= r.m <= cutoff:
            active[r.investor_id, r.amfi_code] = active.get((r.investor_id, r.amfi_code), 0) + 1
    assert len(rows) > 1000
    assert auc(rows, lambda r: r.p_lapse) >= auc(rows, lambda r: -active[r.investor_id, r.amfi_code]) - 0.02
