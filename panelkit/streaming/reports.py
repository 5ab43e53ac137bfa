"""Append report sheets to the employment table as their files arrive.

The stream reads a folder where each arriving file holds the cells of one
report workbook (``file, sheet, row_idx, col_idx, value``), one file per
micro-batch. Each batch is turned into long rows exactly as the batch job
does and appended once (see :mod:`panelkit.sources.sinks`). The cleaned history is the starting table.

Industry totals cover all files of a year, also those that arrive later, so
rows are stored without them; they are attached when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.plans.employment import EMPLOYMENT_COLUMNS, TOTAL_SECTION, report_long_frame
from panelkit.sources.csv import EMPLOYMENT_SCHEMA
from panelkit.sources.sinks import has_committed_version, read_batches, read_current, write_batch_once, write_version
from panelkit.sources.workbook import CELL_SCHEMA

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("industry", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
)
#: Appended rows, whose totals may still grow.
ROWS_SCHEMA = T.StructType([f for f in EMPLOYMENT_SCHEMA.fields if f.name != "industry_total"])
#: Reports appended so far, by the name that their cells carry.
REPORTS_SCHEMA = T.StructType([T.StructField("file", T.StringType())])


def _append_batch(totals_root: str, appended_root: str, reports_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_batches(spark, reports_root, REPORTS_SCHEMA, exclude=batch_id)
        long = report_long_frame(batch.join(known, "file", "left_anti"))
        mine = (
            long.where(F.col("race_gender") == TOTAL_SECTION)
            .groupBy("year", "industry")
            .agg(F.sum("employ_n").alias("total"))
        )
        kept = long.where(F.col("race_gender") != TOTAL_SECTION).select(*ROWS_SCHEMA.names)
        write_batch_once(kept, appended_root, batch_id)
        write_batch_once(mine, totals_root, batch_id)
        write_batch_once(batch.select("file").distinct(), reports_root, batch_id)

    return handle


def append_reports_stream(spark: SparkSession, cells_dir: str, history: DataFrame, work_dir: str) -> DataFrame:
    """Stream report files from ``cells_dir`` onto ``history``; return the combined table.

    The history (without its TOTAL slice) is stored once as the starting
    table; reruns with the same
    ``work_dir`` resume from the checkpoint and never append a file twice,
    nor a report whose cells arrive again in another file.
    """
    base_root = f"{work_dir}/history"
    if not has_committed_version(spark, base_root):
        start = history.where(F.col("race_gender") != TOTAL_SECTION).select(*EMPLOYMENT_COLUMNS)
        write_version(start, base_root)
    totals_root, appended_root = f"{work_dir}/totals", f"{work_dir}/appended"
    stream = spark.readStream.schema(CELL_SCHEMA).option("maxFilesPerTrigger", "1").parquet(cells_dir)
    query = (
        stream.writeStream.foreachBatch(_append_batch(totals_root, appended_root, f"{work_dir}/reports"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    like = spark.createDataFrame([], EMPLOYMENT_SCHEMA)
    base = read_current(spark, base_root, like=like)
    totals = read_batches(spark, totals_root, TOTALS_SCHEMA).groupBy("year", "industry").agg(F.sum("total").alias("industry_total"))
    appended = read_batches(spark, appended_root, ROWS_SCHEMA).join(totals, ["year", "industry"], "left")
    return base.unionByName(appended.select(*EMPLOYMENT_COLUMNS))
