"""Statements, profile histories, restatements and baskets against plain loops over the same cleaned rows."""

from __future__ import annotations

import calendar
import datetime as dt
import itertools
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fundmart import jobs
from fundmart.plans import risk
from fundmart.plans.baskets import schemes_bought_together
from fundmart.plans.clean import valid_prices

PROFILE = ["state", "city", "city_tier", "age_group", "gender", "annual_income_lakh", "kyc_status"]


@pytest.fixture(scope="module")
def transactions(spark, odd_dir):
    return [row for row in jobs.clean_transactions(spark, odd_dir).collect() if row.transaction_type]


@pytest.fixture(scope="module")
def prices(spark, odd_dir):
    found = defaultdict(dict)
    for row in jobs.clean_nav_history(spark, odd_dir).collect():
        found[row.amfi_code][row.date] = row.nav
    return found


def test_profile_periods_cover_every_day(spark, odd_dir, transactions):
    def text(row, name):
        value = row[name]
        if value is None or value != value:
            return None
        return unicodedata.normalize("NFC", value) if name == "city" else value

    days = defaultdict(lambda: defaultdict(list))
    for row in transactions:
        days[row.investor_id][row.transaction_date].append(row)
    expected = set()
    for investor, own in days.items():
        order = sorted(own)
        values = []
        for name in PROFILE:
            given = [min((v for row in own[day] if (v := text(row, name)) is not None), default=None) for day in order]
            last = next((v for v in given if v is not None), None)
            values.append([last := v if v is not None else last for v in given])
        profile = list(zip(*values, strict=True))
        starts = [n for n in range(len(order)) if n == 0 or profile[n] != profile[n - 1]]
        for n, following in zip(starts, [*starts[1:], None], strict=True):
            until = order[following] - dt.timedelta(1) if following else None
            count = sum(len(own[day]) for day in order[n:following])
            expected.add((investor, order[n], until, *profile[n], count))
    found = jobs.investor_profile_history(spark, odd_dir).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_statements_carry_every_scheme_held(spark, odd_dir, prices):
    moves = defaultdict(lambda: defaultdict(list))
    for row in jobs.investor_units_ledger(spark, odd_dir).collect():
        if row.units is not None:
            moves[row.investor_id][row.transaction_date.replace(day=1)].append((row.amfi_code, row.units))
    found = {(row.investor_id, row.month, row.amfi_code): row[3:] for row in jobs.investor_statements(spark, odd_dir).collect()}
    expected = {}
    for investor, months in moves.items():
        held: dict[int, float] = {}
        for month in sorted(months):
            now = defaultdict(lambda: [0.0, 0.0])
            for scheme, units in months[month]:
                now[scheme][units < 0] += abs(units)
            for scheme in held.keys() | now.keys():
                opening, (bought, redeemed) = held.get(scheme, 0.0), now[scheme]
                held[scheme] = opening + bought - redeemed
                end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
                nav = prices[scheme][min(end, max(prices[scheme]))]
                expected[investor, month, scheme] = (opening, bought, redeemed, held[scheme], nav, held[scheme] * nav)
    assert found.keys() == expected.keys()
    for key, wanted in expected.items():
        assert found[key] == pytest.approx(wanted, rel=1e-7, abs=1e-6), key


def test_losses_of_today_s_holdings_on_past_days(spark, odd_dir, prices, monkeypatch):
    monkeypatch.setattr(risk, "POSITIONS_AT_ONCE", 50)
    raw = spark.read.parquet(f"{odd_dir}/nav_history.parquet")
    days = sorted({row.date for row in valid_prices(raw).select("date").distinct().collect()})
    holdings = defaultdict(dict)
    for row in jobs.investor_portfolio_value(spark, odd_dir).collect():
        if row.value_inr and row.value_inr > 0:
            holdings[row.investor_id][row.amfi_code] = row.value_inr
    found = {row.investor_id: row for row in jobs.investor_value_at_risk(spark, odd_dir).collect()}
    assert found.keys() == holdings.keys()
    for investor in sorted(holdings)[::25]:
        own, row = holdings[investor], found[investor]
        losses = []
        for before, day in itertools.pairwise(days):
            known = [(value, prices[code][day] / prices[code][before]) for code, value in own.items() if day in prices[code] and before in prices[code]]
            losses.append(sum(-value * (growth - 1) for value, growth in known))
        limit = min(loss for loss in losses if sum(other > loss for other in losses) <= 0.05 * len(losses))
        tail = [loss for loss in losses if loss >= limit]
        wanted = (sum(own.values()), limit, sum(tail) / len(tail), max(losses))
        assert tuple(row)[1:5] == pytest.approx(wanted, rel=1e-6, abs=1e-6)
        assert losses[days.index(row.worst_date) - 1] == pytest.approx(max(losses))


def test_restated_days_correct_units(spark, odd_dir, transactions, prices):
    restated = {(row.amfi_code, row.date): row.nav for row in jobs.refresh_nav_from_fetches(spark, odd_dir).collect()}
    net: dict[tuple, float] = defaultdict(float)
    for row in transactions:
        booked, new = prices[row.amfi_code].get(row.transaction_date), restated.get((row.amfi_code, row.transaction_date))
        if booked and new and abs(booked - new) > 0.00005:
            sign = -1 if row.transaction_type == "Redemption" else 1
            net[row.investor_id, row.amfi_code, row.transaction_date, booked, new] += sign * row.amount_inr
    found = {tuple(row)[:5]: row for row in jobs.nav_restatement_impact(spark, odd_dir).collect()}
    assert found.keys() == net.keys() and found
    for (*key, booked, new), amount in net.items():
        row = found[*key, booked, new]
        assert (row.net_amount_inr, row.units_change) == pytest.approx((amount, amount / new - amount / booked), rel=1e-7, abs=1e-7)


def test_sets_of_schemes_equal_counting_all_subsets(spark):
    bought = {n: {k for k in range(1, 8) if (n * k + n // 3) % (k + 1) == 0} for n in range(100)}
    rows = [(f"i{n}", k, ("SIP", "Lumpsum")[k % 2]) for n, own in bought.items() for k in own] * 2
    rows += [(f"i{n}", 9, "Redemption") for n in range(90)] + [("other", 9, None)]
    counts = Counter(chosen for own in bought.values() for size in range(1, len(own) + 1) for chosen in itertools.combinations(sorted(own), size))
    total = sum(bool(own) for own in bought.values())
    tx = spark.createDataFrame(rows, "investor_id string, amfi_code long, transaction_type string")
    for share in (0.07, 0.3):
        expected = {}
        for chosen, n in counts.items():
            if len(chosen) > 1 and n >= round(share * 100) * total / 100:
                chance = 1.0
                for scheme in chosen:
                    chance *= counts[scheme,] / total
                expected[",".join(map(str, chosen))] = (len(chosen), n, 100 * n / total, n / total / chance)
        found = {row.schemes: tuple(row)[1:] for row in schemes_bought_together(tx, share).collect()}
        assert found.keys() == expected.keys() and found
        assert all(found[key] == pytest.approx(expected[key]) for key in found)
    assert schemes_bought_together(tx.limit(0)).count() == 0


def test_positions_are_replayed_before_all_are_read():
    columns = {"amfi_code": pa.int64(), "days": pa.list_(pa.int32()), "growth": pa.list_(pa.float64()), "investor_id": pa.string(), "value_inr": pa.float64()}
    returns = [(7, [0, 1], [-0.1, 0.2], None, None), (9, [1], [-0.5], None, None)]
    positions = [(7, None, None, "a", 100.0), (7, None, None, "b", 100.0), (9, None, None, "b", 10.0), (8, None, None, "c", 1.0)]
    left = [pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), columns.values(), strict=True)], list(columns))
            for rows in (returns, positions[:2], positions[2:3], positions[3:])]
    found = risk._replay(2, 2)(left.pop(0) for _ in range(4))
    first = next(found).to_pylist()
    assert left
    rows = {row["investor_id"]: (row["value_inr"], row["worst_loss_inr"], row["worst_day"]) for row in first + [row for batch in found for row in batch.to_pylist()]}
    assert rows == {"a": (100.0, pytest.approx(10.0), 0), "b": (110.0, pytest.approx(10.0), 0), "c": (1.0, 0.0, 0)}
