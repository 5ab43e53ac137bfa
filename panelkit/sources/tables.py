"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: later ``select`` and
    ``where`` calls reach the scan's ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
