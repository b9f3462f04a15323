"""Keyed time-series operators: gap filling, forward/backward fill, lags, returns, calendars.

Every window is partitioned by the series key, so a series is processed in one task; series are bounded by the
number of calendar days they span, not by the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmart.functions.dates import calendar_columns


def fill_daily(
    df: DataFrame,
    key: str,
    date: str,
    values: Sequence[str],
    max_span_days: int | None = None,
    marker: str | None = None,
) -> DataFrame:
    """One row per calendar day between each key's own first and last date, carrying the latest earlier row.

    ``df`` holds at most one row per key and date. Each row is repeated over the days up to (not including)
    the key's next date, using one window (``lead``) and a generated sequence, so the densify and the forward
    fill are a single pass after one shuffle by key. ``max_span_days`` fails the job when two consecutive dates
    lie further apart (a guard against mistyped years). ``marker`` names an optional boolean column that is
    true on the day a row was observed and false on carried days.
    """
    w = Window.partitionBy(key).orderBy(date)
    nxt = F.lead(date).over(w)
    last_day = F.coalesce(F.date_sub(nxt, 1), F.col(date))
    if max_span_days is not None:
        last_day = F.when(
            F.datediff(last_day, F.col(date)) < max_span_days, last_day
        ).otherwise(F.raise_error(F.lit(f"gap longer than {max_span_days} days")).cast("date"))
    spans = df.select(key, F.col(date).alias("_start"), last_day.alias("_end"), *values)
    out = spans.select(
        key, F.explode(F.sequence("_start", "_end")).alias(date), "_start", *values
    )
    cols = [key, date, *values]
    if marker:
        cols.append((F.col(date) == F.col("_start")).alias(marker))
    return out.select(*cols)


def densify_daily(df: DataFrame, key: str, date: str) -> DataFrame:
    """One row per calendar day between each key's own first and last date; days without a row hold nulls.

    The span of each key comes from one aggregate; the generated days meet the rows in an equi-join on
    (key, day), so a long series spreads over its days. ``df`` holds at most one row per key and date.
    """
    spans = df.groupBy(key).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = spans.select(key, F.explode(F.sequence("_lo", "_hi")).alias(date))
    return days.join(df, [key, date], "left")


def forward_fill(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Carry the last non-null value of each column forward within a key, without limit."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def backward_fill(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Fill remaining nulls from the next non-null value within a key.

    Implemented as a forward fill over descending order: an unbounded-following frame would be quadratic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def lag_value(value: str, order: str, periods: int = 1, keys: Sequence[str] = ()) -> Column:
    """The value ``periods`` rows earlier in ``order`` (rows, not calendar periods)."""
    return F.lag(value, periods).over(Window.partitionBy(*keys).orderBy(order))


def pct_change(value: str, key: str, order: str) -> Column:
    """Return v / previous v − 1 within a key, as a fraction; null on the first row or a zero base."""
    prev = F.lag(value).over(Window.partitionBy(key).orderBy(order))
    return F.try_divide(F.col(value), prev) - F.lit(1.0)


def with_previous(df: DataFrame, key: str, order: str, columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``order`` and ``columns`` within each key (null on a key's first row)."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in [order, *columns]})


def calendar_dim(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with its calendar attributes."""
    from datetime import date as _date

    n_days = (_date.fromisoformat(end) - _date.fromisoformat(start)).days + 1
    days = spark.range(0, max(n_days, 0)).select(F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int")).alias("date"))
    return days.select("date", *calendar_columns("date"))
