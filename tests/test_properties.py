"""Laws of the operators on generated inputs: fused gap filling equals densify plus forward fill, cleaning is
idempotent, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundmart import jobs
from fundmart.operators.timeseries import densify_daily, fill_daily, forward_fill
from fundmart.plans import clean, reports
from fundmart.sources.tables import RawTables

DAY0 = dt.date(2024, 1, 1)

# Made-up price series: per scheme a set of day offsets (with gaps) and positive prices.
series = st.dictionaries(
    keys=st.integers(min_value=1, max_value=4),
    values=st.dictionaries(
        keys=st.integers(min_value=0, max_value=40),
        values=st.floats(min_value=0.5, max_value=500, allow_nan=False),
        min_size=1,
        max_size=12,
    ),
    min_size=1,
    max_size=4,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(data):
    return [(k, DAY0 + dt.timedelta(days=d), p) for k, days in data.items() for d, p in days.items()]


@SETTINGS
@given(series)
def test_fused_fill_equals_densify_then_forward_fill(spark, data):
    df = spark.createDataFrame(_rows(data), "amfi_code long, date date, nav double")
    fused = fill_daily(df, "amfi_code", "date", ["nav"]).collect()
    twostep = forward_fill(densify_daily(df, "amfi_code", "date"), "amfi_code", "date", ["nav"]).collect()
    assert sorted(fused) == sorted(twostep)
    spans = {k: max(d) - min(d) + 1 for k, d in data.items()}
    assert len(fused) == sum(spans.values())


@SETTINGS
@given(series)
def test_cleaning_prices_is_idempotent(spark, data):
    raw = spark.createDataFrame(
        [(k, d.isoformat(), p) for k, d, p in _rows(data)], "amfi_code long, nav_date string, nav double"
    )
    once = clean.clean_nav_history(raw)
    again = clean.clean_nav_history(once.select("amfi_code", F.date_format("date", "yyyy-MM-dd").alias("nav_date"), "nav"))
    assert sorted(once.collect()) == sorted(again.collect())


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    base = jobs.monthly_avg_nav(spark, odd_dir).collect()
    spread = reports.monthly_avg_nav(
        clean.clean_nav_history(raw.nav_history.repartition(7, "nav_date")), raw.fund_master.repartition(3)
    ).collect()
    assert base == spread
    tx = raw.investor_transactions

    def by_state(frame):
        rows = reports.transactions_by_state(clean.valid_transactions(clean.clean_transactions(frame))).collect()
        return sorted(rows, key=lambda r: (r.state is None, r.state or ""))

    assert by_state(tx) == by_state(tx.repartition(11))


def test_conflicting_prices_raise_unless_a_rule_is_chosen(spark):
    import pytest

    # Made-up history: scheme 1 has two different prices on one day, plus a bad price inside its span.
    raw = spark.createDataFrame(
        [(1, "2024-01-01", 10.0), (1, "2024-01-01", 12.0), (1, "2024-01-02", -1.0), (1, "2024-01-04", 11.0)],
        "amfi_code long, nav_date string, nav double",
    )
    with pytest.raises(Exception, match="two prices"):
        clean.clean_nav_history(raw).collect()
    high = {r.date.day: r.nav for r in clean.clean_nav_history(raw, on_conflict="max").collect()}
    low = {r.date.day: r.nav for r in clean.clean_nav_history(raw, on_conflict="min").collect()}
    assert high == {1: 12.0, 2: 12.0, 3: 12.0, 4: 11.0}
    assert low == {1: 10.0, 2: 10.0, 3: 10.0, 4: 11.0}


def test_gap_guard_stops_a_mistyped_year(spark):
    import pytest

    # Made-up series whose second price carries a year typed wrong (2042 for 2024).
    raw = spark.createDataFrame(
        [(1, "2024-01-01", 10.0), (1, "2042-01-02", 10.5)], "amfi_code long, nav_date string, nav double"
    )
    with pytest.raises(Exception, match="gap longer than"):
        clean.clean_nav_history(raw, max_span_days=366).collect()
    assert clean.clean_nav_history(raw).count() == (dt.date(2042, 1, 2) - dt.date(2024, 1, 1)).days + 1


@SETTINGS
@given(series)
def test_filled_row_count_equals_the_filled_rows(spark, data):
    raw = spark.createDataFrame(
        [(k, d.isoformat(), p) for k, d, p in _rows(data)], "amfi_code long, nav_date string, nav double"
    )
    assert clean.filled_row_count(raw).first().rows == clean.clean_nav_history(raw).count()
