"""Order over a whole table: numbering, levels, fill-down and running sums without one task that sees every row.

A window without a partition key would gather the table in one task. Here rows
are handled range by range, and only one summary row per range is combined
across the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines handled by one task; ranges of a listing are cut at multiples of this.
LINES_PER_RANGE = 1_000_000


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the place of each row in the given order, from 1.

    Rows are range-partitioned and sorted in place. The result is checkpointed,
    since the ranges are drawn from a sample and must not change afterwards.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, F.col("_start") + place + 1).drop("_id", "_part", "_start")


def infer_levels(df: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of ``column`` in order, with their level ``name`` from 1 without gaps.

    Texts sort by code point. NULL is no level.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return number_rows(values, [F.col(column)], name).withColumn(name, F.col(name).cast("int"))


def carry_down(
    df: DataFrame, line: str, fill: Sequence[str] = (), totals: dict[str, str] | None = None, lines_per_range: int = LINES_PER_RANGE
) -> DataFrame:
    """Carry values from line to line of one long listing, numbered by ``line``.

    In the columns ``fill``, NULL takes the nearest value above. ``totals``
    maps number columns to new columns with the sum over this and all earlier
    lines; it is NULL where the number is, and carries on. A first pass takes
    the last value and the sum of each range of lines, a second one starts each range from them.
    """
    totals = totals or {}
    ranged = df.withColumn("_range", F.floor(F.col(line) / lines_per_range))
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(line))).alias(f"_last_{c}") for c in fill]
    sums = [F.sum(c).alias(f"_sum_{c}") for c in totals]
    summary = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_lines"), *last, *sums)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = summary.select(
        "_range",
        *(F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_last_{c}") for c in fill),
        *(F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_sum_{c}") for c in totals),
    )
    here = Window.partitionBy("_range").orderBy(line).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.join(F.broadcast(carried), "_range").select(
        *(c for c in df.columns if c not in fill),
        *(F.coalesce(F.last(c, ignorenulls=True).over(here), F.col(f"_last_{c}")).alias(c) for c in fill),
        *(F.when(F.col(c).isNotNull(), F.sum(c).over(here) + F.col(f"_sum_{c}")).alias(name) for c, name in totals.items()),
    )
    return filled.select(*df.columns, *totals.values())
