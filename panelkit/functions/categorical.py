"""Ordered categories as a label column plus an integer level column.

Spark has no factor type; an ordered category is carried as its display text
and a 1-based ``<name>_ord`` level, which ``groupBy`` and ``orderBy`` keep.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(value: Column, mapping: Mapping[str, str | None]) -> Column:
    """Exact-match dictionary lookup; values not in ``mapping`` become NULL.

    The dictionary becomes a literal map inside the expression, so the lookup
    runs in generated code with no join.
    """
    pairs = []
    for key, target in mapping.items():
        pairs.extend([F.lit(key), F.lit(target)])
    lookup = F.create_map(*pairs)
    return F.try_element_at(lookup, value)


def level_of(value: Column, levels: Sequence[str]) -> Column:
    """1-based position of ``value`` among ``levels``; NULL when not a level."""
    position = F.array_position(F.array(*[F.lit(v) for v in levels]), value).cast("int")
    return F.when(position > 0, position)


def label_of(value: Column, levels: Sequence[str], labels: Sequence[str]) -> Column:
    """Display label of ``value`` by level position; NULL when not a level."""
    return recode(value, dict(zip(levels, labels, strict=True)))
