"""Date parsing and calendar attributes as built-in Spark expressions (all evaluated in the JVM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "yyyy-MM-dd"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: Sequence[str] = (ISO_DAY,), strict: bool = True) -> Column:
    """Parse text to a date trying ``formats`` in order; time of day is dropped.

    Null stays null. With ``strict`` any other text that fits no format fails the job with the offending
    value in the message; otherwise it becomes null.
    """
    c = _as_col(c)
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
    if not strict:
        return parsed
    # The failure branch is only reached when no format fits, so each format is tried once per row.
    failure = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit("unparseable date: "), c)).cast("date"))
    return F.coalesce(parsed, failure)


def parse_month(c: Column | str, strict: bool = True) -> Column:
    """``yyyy-MM`` text to the date of that month's first day."""
    return parse_date(c, ("yyyy-MM",), strict=strict)


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_as_col(c), "month")


def year_month_text(c: Column | str) -> Column:
    """A date as ``yyyy-MM`` text."""
    return F.date_format(_as_col(c), "yyyy-MM")


def weekday_monday0(c: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_as_col(c))


def calendar_columns(c: Column | str) -> list[Column]:
    """Calendar attributes of a date: year, month, quarter, day, weekday (Monday = 0), full day and month
    names, and a 0/1 weekend flag."""
    c = _as_col(c)
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.quarter(c).alias("quarter"),
        F.dayofmonth(c).alias("day"),
        weekday_monday0(c).alias("day_of_week"),
        F.date_format(c, "EEEE").alias("day_name"),
        F.date_format(c, "MMMM").alias("month_name"),
        F.when(weekday_monday0(c) >= 5, 1).otherwise(0).alias("is_weekend"),
    ]
