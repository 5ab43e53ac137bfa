"""Table sinks whose reruns replace earlier output without deleting anything.

A table lives in a root folder. Each write goes to a new version folder
``<root>/v-<UTC time>-<id>`` through Spark's normal committer, which leaves a
``_SUCCESS`` marker only when every task has committed. Readers take the
newest committed version, so a rerun replaces what readers see, a failed or
half-written run is never visible, and lost executors only cause task
retries. Old versions stay until an operator removes them.

Partition folders use the column's own name (``region=Europe``). Spark
escapes unusual characters in folder names and writes NULL and the empty
string to the same default folder, so the exact value is also kept in the
data files and restored on read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT = "__exact_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def new_version_name() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    gathered: bool = False,
) -> str:
    """Write ``df`` as the newest version of the table at ``root``; return its path.

    ``gathered`` says that the rows of a partition already meet in few tasks, so they are not shuffled again.
    """
    path = f"{root.rstrip('/')}/{new_version_name()}"
    # Rows of a partition meet in as few files as their size asks for; large partitions are split.
    out = df.hint("rebalance", *partition_by) if partition_by and not gathered else df
    for col in partition_by:
        out = out.withColumn(_EXACT + col, F.col(col))
    writer = out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(
    spark: SparkSession,
    root: str,
    like: DataFrame | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read the newest committed version of the table at ``root``.

    ``like`` supplies the column order and types (partition columns included,
    so that a folder value such as ``2019`` is not read back as a number);
    ``partition_by`` names the partition columns whose exact values were kept.
    """
    versions = _committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    path = f"{root.rstrip('/')}/{versions[-1]}"
    reader = spark.read.format(fmt)
    if like is not None:
        fields = list(like.schema.fields)
        extra = [T.StructField(_EXACT + f.name, f.dataType, True) for f in fields if f.name in partition_by]
        reader = reader.schema(T.StructType(fields + extra))
    raw = reader.load(path)
    for col in partition_by:
        if _EXACT + col in raw.columns:
            raw = raw.withColumn(col, F.col(_EXACT + col)).drop(_EXACT + col)
    if like is not None:
        raw = raw.select(*like.columns)
    return raw


def replace_table(
    df: DataFrame, root: str, partition_by: Sequence[str] = (), fmt: str = "parquet", gathered: bool = False
) -> DataFrame:
    """Write ``df`` as the new current version of ``root`` and return the table read back."""
    write_version(df, root, partition_by, fmt, gathered)
    return read_current(df.sparkSession, root, like=df, partition_by=partition_by, fmt=fmt)


def has_committed_version(spark: SparkSession, root: str) -> bool:
    """True when the table at ``root`` has at least one committed version."""
    return bool(_committed_versions(spark, root))


# ---------------------------------------------------------------- batch logs
#
# A batch log is an append-only table fed by a stream: each micro-batch
# writes its rows under ``<root>/batch-<id>/attempt-<uuid>``. A batch whose
# folder already holds a committed attempt is skipped, so replays after a
# restart add nothing; a half-written attempt (no ``_SUCCESS``) is ignored by
# readers and superseded by the retry.


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch-{batch_id:012d}"


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    fs, hfolder = _fs(spark, folder)
    if not fs.exists(hfolder):
        return []
    found = []
    for status in fs.listStatus(hfolder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("attempt-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(status.getPath().toString())
    return sorted(found)


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """True when micro-batch ``batch_id`` already has a committed attempt under ``root``."""
    return bool(_committed_attempts(spark, _batch_dir(root, batch_id)))


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = (), gathered: bool = False) -> bool:
    """Append ``df`` as micro-batch ``batch_id`` unless that batch is already committed.

    Partition columns give the folder layout; their exact values are also
    kept in the data files, which is what :func:`read_batches` reads. ``gathered`` is as in :func:`write_version`.
    """
    spark = df.sparkSession
    if batch_committed(spark, root, batch_id):
        return False
    path = f"{_batch_dir(root, batch_id)}/attempt-{uuid.uuid4().hex}"
    # Rows of a partition meet in as few files as their size asks for; large partitions are split.
    out = df.hint("rebalance", *partition_by) if partition_by and not gathered else df
    for col in partition_by:
        out = out.withColumn(_EXACT + col, F.col(col))
    writer = out.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def _committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of the committed attempt of each batch."""
    fs, hroot = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(hroot)] if fs.exists(hroot) else []
    found = {}
    for name in names:
        if name.startswith("batch-") and (attempts := _committed_attempts(spark, f"{root.rstrip('/')}/{name}")):
            found[int(name.removeprefix("batch-"))] = attempts[0]
    return found


def last_committed_batch(spark: SparkSession, root: str) -> int | None:
    """Number of the latest committed batch of the log at ``root``, or None."""
    return max(_committed_batches(spark, root), default=None)


def read_batches(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    exclude: int | None = None,
    partition_by: Sequence[str] = (),
    after: int | None = None,
    only: dict[str, list[str]] | None = None,
) -> DataFrame:
    """All committed micro-batches of the log at ``root`` (one attempt per batch).

    ``exclude`` leaves out one batch, so that a replayed batch can read what
    earlier batches wrote without seeing its own earlier attempt; ``after``
    leaves out that batch and all before it. Files are listed recursively,
    without partition inference across batches; the values of ``partition_by``
    columns come from their copies in the files. ``only`` maps the first
    partition column to the values wanted; folders of other values are not read.
    """
    batches = _committed_batches(spark, root)
    paths = [path for number, path in sorted(batches.items()) if number != exclude and (after is None or number > after)]
    for column, values in (only or {}).items():
        fs, _ = _fs(spark, root)
        wanted = {f"{column}={value}" for value in values}
        folders = [status.getPath() for path in paths for status in fs.listStatus(_fs(spark, path)[1])]
        paths = [folder.toString() for folder in folders if folder.getName() in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    stored = T.StructType(
        [T.StructField(_EXACT + f.name, f.dataType, True) if f.name in partition_by else f for f in schema.fields]
    )
    raw = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(*paths)
    for col in partition_by:
        raw = raw.withColumnRenamed(_EXACT + col, col)
    return raw
