"""Many short monthly time series in one DataFrame: regular grids and gaps.

A series is the rows of one key in a long table ``(key, period DATE, value)``
with periods on the first day of a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spans(df: DataFrame, key: str, period: str) -> DataFrame:
    """First and last period per key."""
    return df.groupBy(key).agg(F.min(period).alias("_first"), F.max(period).alias("_last"))


def month_grid(df: DataFrame, key: str, period: str) -> DataFrame:
    """Every month from each key's first to its last period, with a 1-based index ``t``.

    The grid of a key is bounded by its span, so ``explode`` stays per row.
    """
    bounds = spans(df, key, period)
    months = F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    grid = bounds.select(key, "_first", F.posexplode(months).alias("_pos", period))
    return grid.select(key, period, (F.col("_pos") + 1).cast("int").alias("t"))


def regular_series(df: DataFrame, key: str, period: str, value: str, fill: int = 0, season: int = 12) -> DataFrame:
    """Each key's months on a regular grid; missing months get ``fill`` and ``filled`` true."""
    grid = month_grid(df, key, period)
    joined = grid.join(df.select(key, period, value, F.lit(True).alias("_present")), [key, period], "left")
    missing = F.col("_present").isNull()
    return joined.select(
        key,
        period,
        "t",
        F.when(missing, F.lit(fill).cast("bigint")).otherwise(F.col(value)).alias(value),
        missing.alias("filled"),
        F.lit(season).alias("period"),
    )


def series_gaps(df: DataFrame, key: str, period: str) -> DataFrame:
    """Months inside each key's span that have no row."""
    grid = month_grid(df, key, period).select(key, period)
    return grid.join(df.select(key, period), [key, period], "left_anti")
