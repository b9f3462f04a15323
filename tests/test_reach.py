"""Distinct investors over spans of months against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from fundmart import jobs
from fundmart.plans import clean, reach
from fundmart.sources.tables import read_raw

SCHEMA = "investor_id string, amfi_code long, transaction_date date"


def _month(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def _exact(rows, months=12):
    seen = defaultdict(set)
    for investor, scheme, day in rows:
        seen[scheme, _month(day)].add(investor)
    latest = max(month for _, month in seen)
    found = {}
    for scheme, first in list(seen):
        for end in range(first, min(first + months - 1, latest) + 1):
            span = set().union(*(seen.get((scheme, month), set()) for month in range(end - months + 1, end + 1)))
            found[scheme, end] = len(seen.get((scheme, end), ())), len(span)
    return found


def test_spans_end_with_the_latest_month_and_skip_silent_years(spark):
    day = dt.date
    rows = [
        ("a", 1, day(2020, 1, 5)), ("a", 1, day(2020, 1, 5)), ("b", 1, day(2020, 1, 31)), ("a", 1, day(2020, 3, 1)), ("c", 1, day(2020, 3, 9)),
        ("A", 1, day(2022, 12, 31)), ("a", 2, day(2022, 11, 1)), ("a", 2, day(2022, 12, 1)),
    ]
    sketches = reach.investor_sketches(spark.createDataFrame(rows, SCHEMA))
    found = {(r.amfi_code, _month(r.month)): (r.investors, r.trailing_investors) for r in reach.trailing_investors(sketches).collect()}
    assert found == _exact(rows)
    assert found[1, _month(day(2020, 2, 1))] == (0, 2) and found[1, _month(day(2021, 2, 1))] == (0, 2) and (1, _month(day(2021, 3, 1))) not in found
    between = reach.investors_between(sketches, day(2020, 3, 20), day(2022, 11, 30)).collect()
    assert {tuple(r) for r in between} == {(1, 2), (2, 1)}


def test_no_transactions_reach_nobody(spark):
    sketches = reach.investor_sketches(spark.createDataFrame([], SCHEMA))
    assert reach.trailing_investors(sketches).collect() == []


def test_reach_is_near_the_exact_count(spark, sf001):
    valid = clean.valid_transactions(clean.clean_transactions(read_raw(spark, sf001, "investor_transactions")))
    exact = _exact([tuple(r) for r in valid.select("investor_id", "amfi_code", "transaction_date").collect()])
    found = {(r.amfi_code, _month(r.month)): (r.investors, r.trailing_investors) for r in jobs.scheme_investor_reach(spark, sf001).collect()}
    assert set(found) == set(exact)
    assert all(abs(a - b) <= 1 + 0.08 * b for key, own in exact.items() for a, b in zip(found[key], own, strict=True))
