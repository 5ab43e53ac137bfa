"""Reshaping report sheets held as cell tables into long tables.

A sheet arrives as one row per non-empty cell: ``(file, sheet, row_idx,
col_idx, value)``. Headers, in-band section markers and body values are all
cells, so reshaping is filtering, conditional aggregation and windows that
are partitioned by ``(file, sheet)`` and ordered by the sheet's own
coordinates. A partition is therefore one sheet, whose size is bounded by the
sheet, however many files arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import unwrap_text
from panelkit.operators.panel import fill_down

SHEET = ["file", "sheet"]


def flatten_header(
    cells: DataFrame,
    parent_row: int,
    child_row: int,
    first_col: int,
    parent: str,
    child: str,
) -> DataFrame:
    """A parent/child dimension from two header rows whose parent cells are merged.

    One row per child-row cell at ``col_idx >= first_col``. The parent is the
    parent-row text at the same column or, where that cell is merged over
    (missing), at the nearest column to the left that has one. Both texts are
    unwrapped (hyphen-broken words rejoined, other breaks made spaces).
    """
    header = cells.where(F.col("row_idx").isin(parent_row, child_row) & (F.col("col_idx") >= first_col))
    by_col = header.groupBy(*SHEET, "col_idx").agg(
        F.max(F.when(F.col("row_idx") == parent_row, F.col("value"))).alias("_parent"),
        F.max(F.when(F.col("row_idx") == child_row, F.col("value"))).alias("_child"),
    )
    filled = fill_down(by_col, "_parent", SHEET, ["col_idx"])
    return filled.where(F.col("_child").isNotNull()).select(
        *SHEET,
        "col_idx",
        unwrap_text(F.col("_parent")).alias(parent),
        unwrap_text(F.col("_child")).alias(child),
    )


def sections_to_column(
    cells: DataFrame,
    label_col: int,
    markers: Sequence[str],
    section: str,
    label: str,
) -> DataFrame:
    """Turn in-band marker rows into a column and keep the labelled rows under them.

    A row's section is the nearest marker at or above it. Marker rows, rows
    above the first marker and rows without a label cell are not returned.
    """
    labels = cells.where(F.col("col_idx") == label_col).select(*SHEET, "row_idx", "value")
    marked = labels.withColumn("_marker", F.when(F.col("value").isin(list(markers)), F.col("value")))
    filled = fill_down(marked, "_marker", SHEET, ["row_idx"], "_section")
    body = filled.where(F.col("_section").isNotNull() & F.col("_marker").isNull())
    return body.select(*SHEET, "row_idx", F.col("_section").alias(section), F.col("value").alias(label))
