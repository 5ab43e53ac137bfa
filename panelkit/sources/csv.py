"""Headed CSV files as they arrive from publishers.

Conventions of the files: a header row of column names, the bare text ``NA``
for a missing value, ``""`` (a quoted empty field) for the empty string,
fields quoted when they hold the delimiter, a quote or a line break, doubled
quotes inside quotes, and ISO timestamps. Quoted fields may span lines, so the
reader runs in multi-line mode; a CR LF inside quotes is kept as it is.

Readers take a declared schema when the layout is known: inference costs a
full extra pass over the files and guesses narrower types (``int`` for counts
that need ``bigint``). Without a schema the types are inferred.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

READ_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}

#: A file with line breaks inside quotes is read by one task, so none gets more rows than this.
ROWS_PER_FILE = 500_000

WRITE_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
    "nullValue": "NA",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

EMPLOYMENT_SCHEMA = T.StructType(
    [
        T.StructField("industry", T.StringType()),
        T.StructField("major_occupation", T.StringType()),
        T.StructField("minor_occupation", T.StringType()),
        T.StructField("race_gender", T.StringType()),
        T.StructField("industry_total", T.LongType()),
        T.StructField("employ_n", T.LongType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files at ``path`` with the publishers' conventions.

    Column names are lower-cased. With a ``schema`` (lower-case names) the columns are matched by
    name, in any order; a missing column is an error, and so is a file whose header differs from the others'.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        inferred = reader.option("inferSchema", "true").csv(path)
        return inferred.toDF(*[name.lower() for name in inferred.columns])
    header = [name.lower() for name in reader.csv(path).columns]
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    found = T.StructType([schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header])
    return spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(found).csv(path).select(*schema.names)


def read_csv_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Read only some columns of headed CSV files, as text, optionally renamed.

    ``columns`` maps source names to output names (or lists names to keep).
    The projection reaches the CSV scan, so other columns are not parsed.
    Empty fields stay empty strings; ``NA`` reads as NULL.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files with the same conventions."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
