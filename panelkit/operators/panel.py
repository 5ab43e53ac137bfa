"""Panel operators: shares, changes, running totals, fill-down and trims.

Every order-dependent operator takes explicit ``order_by`` columns and a
``by`` partition: Spark rows have no inherent order, and an unpartitioned
window would pull a whole table into one task. All frames are stated as
``ROWS`` so that tied order values never share a running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numbers import pct_change, percent

Cols = Sequence[str | Column]


def _window(by: Cols, order_by: Cols | None = None):
    w = Window.partitionBy(*by)
    return w.orderBy(*order_by) if order_by else w


def _running(by: Cols, order_by: Cols):
    return _window(by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def share_of_group(df: DataFrame, value: str, by: Cols, name: str = "share") -> DataFrame:
    """Add ``name``: each row's ``value`` as a percentage of its group's sum.

    NULL when the group sum is 0 or NULL. The group sum is a partitioned window
    over already aggregated rows, so its partitions hold one group each.
    """
    return df.withColumn(name, percent(F.col(value), F.sum(value).over(_window(by))))


def group_total(df: DataFrame, value: Column, by: Cols, name: str) -> DataFrame:
    """Put the group's sum of ``value`` on every row."""
    return df.withColumn(name, F.sum(value).over(_window(by)))


def lag_difference(df: DataFrame, value: str, by: Cols, order_by: Cols, name: str, n: int = 1) -> DataFrame:
    """Add ``name = value - value of the n-th previous row``; NULL on the first rows."""
    return df.withColumn(name, F.col(value) - F.lag(value, n).over(_window(by, order_by)))


def growth_rate(df: DataFrame, value: str, by: Cols, order_by: Cols, name: str) -> DataFrame:
    """Add ``name``: percentage growth from the previous row in the group."""
    prev = F.lag(value, 1).over(_window(by, order_by))
    return df.withColumn(name, pct_change(prev, F.col(value)))


def running_total(df: DataFrame, value: str, by: Cols, order_by: Cols, name: str) -> DataFrame:
    """Add a cumulative sum; a NULL input gets NULL and the sum carries on past it."""
    total = F.sum(value).over(_running(by, order_by))
    return df.withColumn(name, F.when(F.col(value).isNotNull(), total))


def cumulative_sum(df: DataFrame, value: str, by: Cols, order_by: Cols, name: str) -> DataFrame:
    """Add the sum of ``value`` over this row and all earlier rows of the group."""
    return df.withColumn(name, F.sum(value).over(_running(by, order_by)))


def fill_down(df: DataFrame, column: str, by: Cols, order_by: Cols, name: str | None = None) -> DataFrame:
    """Carry the last non-NULL value of ``column`` forward; leading NULLs stay."""
    filled = F.last(column, ignorenulls=True).over(_running(by, order_by))
    return df.withColumn(name or column, filled)


def row_position(df: DataFrame, by: Cols, order_by: Cols, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order."""
    return df.withColumn(name, F.row_number().over(_window(by, order_by)))


def stack_extents(df: DataFrame, value: str, by: Cols, bottom_first: Cols) -> DataFrame:
    """Lower and upper bound of each stacked segment, and the stack total.

    Segments stack in ``bottom_first`` order: ``upper`` is the sum of this
    segment and every segment below it, ``lower = upper - value``.
    """
    upper = F.sum(value).over(_running(by, bottom_first))
    return (
        df.withColumn("upper", upper)
        .withColumn("lower", F.col("upper") - F.col(value))
        .withColumn("stack_total", F.sum(value).over(_window(by)))
    )


def common_start(df: DataFrame, entity: str, period: str) -> Column:
    """The latest first ``period`` of any ``entity``, as a scalar subquery column.

    Rows of every entity count, totals and blank groups included. Spark plans
    the scalar as a separate two-stage aggregate whose result is one value, so
    nothing is collected to the driver.
    """
    firsts = df.groupBy(entity).agg(F.min(period).alias("_first"))
    return firsts.agg(F.max("_first")).scalar()


def trim_to_common_start(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Drop rows before the common start; gaps and early endings stay."""
    return df.where(F.col(period) >= common_start(df, entity, period))


def keep_not_in(value: Column, excluded: Sequence[str]) -> Column:
    """Predicate that drops members of ``excluded`` and keeps NULL."""
    return ~F.coalesce(value.isin(list(excluded)), F.lit(False))


def stepped_range(value: Column, low: int, high: int, step: int) -> Column:
    """Predicate for every ``step``-th value of the closed range ``[low, high]``."""
    return value.between(low, high) & (((value - F.lit(low)) % F.lit(step)) == 0)


def dense_levels(df: DataFrame, ordinal: str, name: str = "level") -> DataFrame:
    """Renumber the ordinals present into dense levels 1..n.

    ``df`` must already hold one row per category (a handful of rows), so the
    global rank window is bounded by the number of distinct categories.
    """
    return df.withColumn(name, F.dense_rank().over(Window.orderBy(ordinal)))
