"""Tables that a job writes part-way, and running totals over a sorted table."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from panelkit.session import new_run_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir``, a Parquet file or a folder of them."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


_shipped: set[str] = set()


def map_batches(
    df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """Run ``step`` over the Arrow batches of each partition.

    The first call of an application also sends this package to the executors,
    so it need not be installed there.
    """
    sc = df.sparkSession.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="panelkit-code-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as files:
            for path in package.rglob("*.py"):
                files.write(path, path.relative_to(package.parent))
        sc.addPyFile(str(archive))
        _shipped.add(sc.applicationId)
    return df.mapInArrow(step, schema)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps start from the files: nothing upstream runs again when an
    executor is lost or the table is used twice.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[Column], amount: str, before: str, job: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all rows that sort earlier.

    Rows are range-partitioned and summed in place; only one sum per partition
    is combined across the table. ``order`` should tell rows apart, so that
    many equal rows can still be spread. ``amount`` must not be NULL.
    """
    schema = StructType([*df.schema, StructField("shard", IntegerType()), StructField(before, LongType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            amounts = batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(amounts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - amounts)], names=schema.names)
            total = int(ends[-1]) if len(ends) else total

    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id())
    summed = store(map_batches(ranged, add_up, schema), job)
    return add_shard_offset(summed, summed.groupBy("shard").agg(F.sum(amount).alias("shard_amount")), before)


def add_shard_offset(df: DataFrame, shards: DataFrame, before: str) -> DataFrame:
    """Turn ``before`` from a place within its shard into a place in the whole table.

    ``shards`` has one row per shard with its ``shard_amount``; a shard is one
    partition of a finished shuffle, so the table is small at any data size.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_amount").over(earlier), F.lit(0)).alias("shard_start"))
    joined = df.join(F.broadcast(offsets), "shard")
    return joined.withColumn(before, F.col(before) + F.col("shard_start")).drop("shard", "shard_start")
