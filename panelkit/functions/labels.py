"""Numbers printed as chart labels: plain decimals, signed changes, thousands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(value: Column, decimals: int) -> Column:
    """``value`` rounded half-even to ``decimals`` places, printed plainly.

    No exponent, no thousands separator, no trailing zeros or trailing point,
    and never ``-0``: 100.0 prints ``100``, 125.50 ``125.5``, -0.001 ``0``.
    """
    rounded = F.bround(value.cast("double"), decimals)
    fixed = rounded.cast(f"decimal(38,{decimals})").cast("string")
    if decimals > 0:
        fixed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.when(fixed == "-0", F.lit("0")).otherwise(fixed)


def signed_points(change: Column, decimals: int = 1, unit: str = " pp") -> Column:
    """A change as ``+3 pp`` or ``-1.3 pp``.

    The sign is chosen before rounding, so 0.04 gives ``+0 pp`` and -0.04 gives
    ``0 pp``.
    """
    body = plain_number(change, decimals)
    return F.when(change >= 0, F.concat(F.lit("+"), body, F.lit(unit))).when(
        change < 0, F.concat(body, F.lit(unit))
    )


def thousands(value: Column) -> Column:
    """A whole number with ',' between groups of three digits: ``1,234,567``."""
    return F.format_number(value.cast("decimal(38,0)"), 0)
