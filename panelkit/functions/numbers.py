"""Numeric expressions with NULL instead of errors for undefined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a plain non-negative decimal: digits, optionally a point and digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal(text: Column) -> Column:
    """True when the text is a plain decimal such as ``12`` or ``7.9``."""
    return text.rlike(PLAIN_DECIMAL)


def plain_decimal_value(text: Column) -> Column:
    """The value of a plain decimal text as DOUBLE, NULL for any other text."""
    return F.when(is_plain_decimal(text), text.cast("double"))


def truncated_thousands(text: Column) -> Column:
    """A plain decimal count in thousands as a whole number of units.

    The integer part is taken exactly from the text (``7.9`` gives 7000), so no
    floating-point rounding enters; other text gives NULL.
    """
    whole = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(is_plain_decimal(text), F.try_multiply(whole.try_cast("bigint"), F.lit(1000).cast("bigint")))


def to_integer(value: Column) -> Column:
    """Truncate toward zero to INT; text that is not a number gives NULL."""
    return value.try_cast("double").try_cast("int")


def percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def pct_change(base: Column, end: Column) -> Column:
    """Percentage change from ``base`` to ``end``; NULL for a zero or NULL base."""
    return F.try_divide((end - base).cast("double"), base.cast("double")) * F.lit(100.0)
