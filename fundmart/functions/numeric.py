"""Numeric expressions: lenient parsing, missing-value tests and exact decimal rounding.

Money and prices arrive as doubles. Sums and means that are reported rounded are computed on the exact decimal
value of each input (its shortest decimal form) and rounded half away from zero in decimal arithmetic, so the
result does not depend on the order in which partial sums are combined across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Decimal places kept by exact sums, and the type in which sums are multiplied: wider ones would lose places.
DEFAULT_SCALE = 10
SUM_TYPE = DecimalType(30, DEFAULT_SCALE)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_number(c: Column | str) -> Column:
    """True for null and NaN."""
    c = _as_col(c)
    return c.isNull() | F.isnan(c)


def is_valid_price(c: Column | str) -> Column:
    """True for a usable price: not null, not NaN and greater than 0."""
    c = _as_col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def lenient_double(c: Column | str, default: float | None = None) -> Column:
    """Text that reads as a decimal number after trimming becomes that number; anything else ``default``."""
    text = F.trim(_as_col(c).cast("string"))
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def exact_decimal(c: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """The decimal value of a double (its shortest decimal form, rounded half up to ``scale`` places).

    NaN and infinities have no decimal value and become null.
    """
    c = _as_col(c)
    finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return finite.cast(DecimalType(28, scale))


def round_sum(decimal_sum: Column, digits: int = 2) -> Column:
    """Round an exact decimal sum half away from zero and return it as a double."""
    return F.round(decimal_sum, digits).cast("double")


def round_mean(decimal_sum: Column, count: Column, digits: int = 2) -> Column:
    """Mean of an exact decimal sum over ``count`` values, rounded half away from zero, as a double.

    Computed as floor((2|S|·10^d + n) / 2n) with Spark's integral division ``div``, so no intermediate
    quotient is ever rounded. Null when ``count`` is 0 or the sum is null.
    """
    scale = 10**digits
    n = count.cast(DecimalType(19, 0))
    twice = F.abs(decimal_sum).cast(SUM_TYPE) * F.lit(2 * scale) + n
    units = F.when(n > 0, F.call_function("div", twice, n * F.lit(2)))
    signed = F.when(decimal_sum < 0, -units).otherwise(units)
    return signed.cast("double") / F.lit(float(scale))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null (never an error under ANSI mode)."""
    return F.try_divide(numerator, denominator)


def round_ratio(numerator: Column, denominator: Column, digits: int = 2, factor: int = 100) -> Column:
    """(numerator / denominator) × factor for exact decimals, rounded half away from zero, as a double.

    Null when the denominator is 0 or either side is null.
    """
    scale = 10**digits
    num, den = F.abs(numerator).cast(SUM_TYPE), F.abs(denominator).cast(SUM_TYPE)
    units = F.when(den > 0, F.call_function("div", num * F.lit(2 * factor * scale) + den, den * F.lit(2)))
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -units).otherwise(units)
    return signed.cast("double") / F.lit(float(scale))
