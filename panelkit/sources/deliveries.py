"""CSV deliveries whose headers differ from file to file.

The headers of all files are read first, as a catalogue. It decides which
deliveries can be loaded, and how each one's columns are found.

In these files NULL is an empty field, the empty string a quoted one, and
``NA`` a text like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.csv import READ_OPTIONS, WRITE_OPTIONS

#: Stands for empty fields while they are read; no text consists of this control character.
EMPTY_FIELD = "\x01"
#: Files whose first lines are read at the same time.
FILES_AT_ONCE = 8
ALL_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
DELIVERY_OPTIONS = READ_OPTIONS | {"nullValue": EMPTY_FIELD, "emptyValue": ""}


def write_delivery(df: DataFrame, path: str) -> None:
    """Write ``df`` as a delivery: headed CSV files in the folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS | {"nullValue": ""}).csv(path)


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """Each CSV file below ``path`` with its first line. Only the start of a file is read."""
    files = spark.read.format("binaryFile").options(**ALL_FILES).load(path).select("path", "_metadata.file_path").collect()
    hadoop, java = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jvm.java.io
    new_path, new_stream, new_reader = hadoop.Path, java.InputStreamReader, java.BufferedReader
    fs = new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def first_line(file: str) -> str | None:
        text = new_reader(new_stream(fs.open(new_path(file)), "UTF-8"))
        try:
            return text.readLine()
        finally:
            text.close()

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        lines = pool.map(first_line, [file["path"] for file in files])
        return {file["file_path"]: line.removeprefix("\ufeff") for file, line in zip(files, lines) if line is not None}


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and its ``header``, a list of column names as they stand in the first line of each CSV file below ``path``."""
    lines = first_lines(spark, path)
    # An Arrow table needs no Python worker on the executors.
    first = spark.createDataFrame(pa.table({"file": pa.array(lines.keys(), pa.string()), "value": pa.array(lines.values(), pa.string())}))
    name = F.regexp_extract_all("value", F.lit(r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    plain = F.transform(name, lambda n: F.when(n.startswith('"'), F.replace(n.substr(F.lit(2), F.length(n) - 2), F.lit('""'), F.lit('"'))).otherwise(n))
    return first.select("file", plain.alias("header"))


def check_headers(headers: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Add ``reason``: why a delivery must be refused, or NULL if it can be loaded.

    Names are compared whatever their case, so two that differ only there cannot be told apart.
    """
    lower = F.transform("header", F.lower)
    missing = F.array_except(F.array(*map(F.lit, wanted)), lower)
    twice = F.array_distinct(F.filter(lower, lambda n: F.size(F.filter(lower, lambda other: other == n)) > 1))
    reason = F.when(F.size(twice) > 0, F.concat(F.lit("columns named twice: "), F.array_join(twice, ", "))).when(
        F.size(missing) > 0, F.concat(F.lit("columns missing: "), F.array_join(missing, ", "))
    )
    return headers.withColumn("reason", reason)


def read_layouts(spark: SparkSession, path: str, headers: DataFrame, refused: Sequence[str] = ()) -> DataFrame:
    """All rows of the files in ``headers`` with the other columns of ``headers`` and ``cells``, a list of texts in the header's order.

    Files of any width load in one job: cells are read by position, and a
    narrow file leaves the last ones empty. Files named in ``refused`` are not opened.
    """
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(width)])
    cells = spark.read.options(**DELIVERY_OPTIONS | ALL_FILES | {"mode": "PERMISSIVE"}).schema(schema).csv(path)
    file = F.col("_metadata.file_path")
    rows = cells.where(~file.isin(list(refused))).select(file.alias("file"), F.array(*cells.columns).alias("cells"))
    # One short row per file: the cells stay where they are read.
    return rows.join(F.broadcast(headers), "file").drop("file")


def load_deliveries(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Load the CSV deliveries below ``path`` into one table with the columns of ``schema``.

    Columns are found by name, whatever their case and order, and other
    columns are left out. A delivery that lacks a column, or names one twice,
    adds no rows. Returns the rows and the refused deliveries (``file``, ``reason``).
    """
    checked = check_headers(read_headers(spark, path), schema.names)
    refused = checked.where(F.col("reason").isNotNull()).select("file", "reason")
    # Where each wanted column stands is found once per file, not for every row.
    lower = F.transform("header", F.lower)
    places = F.array(*(F.array_position(lower, name).cast("int") - 1 for name in schema.names))
    accepted = checked.where(F.col("reason").isNull()).select("file", "header", places.alias("places"))
    rows = read_layouts(spark, path, accepted, [r["file"] for r in refused.collect()])
    cells = [F.get("cells", F.col("places")[k]).cast(field.dataType).alias(field.name) for k, field in enumerate(schema.fields)]
    return rows.select(*cells), refused


def load_wide(spark: SparkSession, path: str, keys: Sequence[str], name: str, value: str) -> DataFrame:
    """Load CSV files with one column per ``name`` (such as a year) into one long table.

    ``keys`` are columns of every file; each filled cell of the others gives a
    row with its header in ``name`` and its text in ``value``. The files may differ in all other columns.
    """
    checked = check_headers(read_headers(spark, path), keys)
    if faulty := checked.where(F.col("reason").isNotNull()).select("file", "reason").head():
        raise ValueError(f"{faulty['file']} cannot be loaded: {faulty['reason']}")
    rows = read_layouts(spark, path, checked.select("file", "header"))
    lower = F.transform("header", F.lower)
    found = [F.get("cells", F.array_position(lower, key).cast("int") - 1).alias(key) for key in keys]
    pairs = F.arrays_zip(F.col("header").alias(name), F.slice("cells", F.lit(1), F.size("header")).alias(value))
    filled = F.filter(pairs, lambda p: p[value].isNotNull() & ~F.lower(p[name]).isin(list(keys)))
    return rows.select(*found, F.inline(filled))
