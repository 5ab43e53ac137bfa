"""A folder of report workbooks as one cell table.

``spark.read.format("binaryFile")`` lists the workbooks and reads each one as
a single record; the cells are parsed per file inside ``mapInPandas``, so the
work spreads over files, and every later step (headers, sections, long rows)
is ordinary DataFrame code on ``(file, sheet, row_idx, col_idx, value)``.
One workbook must fit in a task's memory; a folder may hold any number.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.sources import xlsx_cells

CELL_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

# Executors import the parser from the pickled function itself.
cloudpickle.register_pickle_by_value(xlsx_cells)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx", partitions: int | None = None) -> DataFrame:
    """One row per non-empty cell of every workbook below ``folder``.

    ``file`` is the workbook's path relative to ``folder``; positions are
    1-based. The listed files are spread over ``partitions`` tasks (default:
    twice the default parallelism) before parsing, so that a few large
    listing splits do not serialise the work.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "content")
    )
    spread = files.repartition(partitions or max(1, spark.sparkContext.defaultParallelism * 2))
    parse = functools.partial(xlsx_cells.cells_of_files, root=_qualified(spark, folder))
    return spread.mapInPandas(parse, CELL_SCHEMA)
