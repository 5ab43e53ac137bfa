"""Workbook and CSV readers and the versioned table sink, on files built here."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import types as T

from panelkit.sources.csv import read_csv, read_csv_columns, write_csv
from panelkit.sources.sinks import read_current, replace_table
from panelkit.sources.workbook import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(path: str, sheet_name: str, sheet_xml: str, shared_xml: str | None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="x" Target="worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        if shared_xml is not None:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared_xml}</sst>')


def test_workbooks_become_one_cell_table(spark, scratch):
    shared = (
        "<si><t>Title</t></si>"
        "<si><r><t>Produc-</t></r><r><t>&#13;\ntion</t></r></si>"
        "<si><t>line_x000D_\nbreak</t></si>"
        "<si><t xml:space=\"preserve\"> Zürich, (Nord) </t></si>"
    )
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"/></row>'
        '<row r="5"><c r="C5" t="s"><v>1</v></c><c r="AA5" t="s"><v>2</v></c></row>'
        '<row r="8"><c r="A8" t="inlineStr"><is><t>Mining</t></is></c><c r="B8"><v>7.9</v></c>'
        '<c r="C8"><f>B8*2</f><v>15.8</v></c><c r="D8" t="str"><f>"x"</f><v>-</v></c><c r="E8" t="s"><v>3</v></c></row>'
    )
    _workbook(f"{scratch}/annual/2021/a.xlsx", "Employed", sheet, shared)
    _workbook(f"{scratch}/annual/2022/b.xlsx", "Other", '<row r="2"><c r="B2" t="inlineStr"><is><t>x</t></is></c></row>', None)
    got = sorted(tuple(r) for r in read_workbooks(spark, scratch).collect())
    assert got == sorted([
        ("annual/2021/a.xlsx", "Employed", 1, 1, "Title"),
        ("annual/2021/a.xlsx", "Employed", 5, 3, "Produc-\r\ntion"),
        ("annual/2021/a.xlsx", "Employed", 5, 27, "line\r\nbreak"),
        ("annual/2021/a.xlsx", "Employed", 8, 1, "Mining"),
        ("annual/2021/a.xlsx", "Employed", 8, 2, "7.9"),
        ("annual/2021/a.xlsx", "Employed", 8, 3, "15.8"),
        ("annual/2021/a.xlsx", "Employed", 8, 4, "-"),
        ("annual/2021/a.xlsx", "Employed", 8, 5, " Zürich, (Nord) "),
        ("annual/2022/b.xlsx", "Other", 2, 2, "x"),
    ])


SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)
ROWS = [
    ("Retail\r\ntrade", "", 1, dt.datetime(2020, 1, 2, 3, 4, 5, 678901)),
    ('Quote "q", comma', None, None, None),
    ("Køføbäøvø (Dera)", "Europe", 3_000_000_000, dt.datetime(2021, 6, 30)),
]


def test_csv_round_trip_keeps_empty_null_and_breaks(spark, scratch):
    write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), f"{scratch}/csv")
    back = [tuple(r) for r in read_csv(spark, f"{scratch}/csv", SCHEMA).collect()]
    assert sorted(back, key=str) == sorted(ROWS, key=str)
    picked = {r["who"]: r["where"] for r in read_csv_columns(spark, f"{scratch}/csv", {"name": "who", "region": "where"}).collect()}
    assert picked == {"Retail\r\ntrade": "", 'Quote "q", comma': None, "Køføbäøvø (Dera)": "Europe"}


def test_csv_columns_are_matched_by_name(spark, scratch):
    df = spark.createDataFrame([(" padded ", 1, "x")], "NAME string, n long, extra string")
    write_csv(df.select("extra", "n", "NAME"), f"{scratch}/csv")
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/csv", T.StructType.fromDDL("name string, n long")).collect()] == [(" padded ", 1)]
    assert read_csv(spark, f"{scratch}/csv").columns == ["extra", "n", "name"]
    with pytest.raises(ValueError, match="lacks the columns year"):
        read_csv(spark, f"{scratch}/csv", T.StructType.fromDDL("name string, year int"))


def test_inferred_csv_types(spark, scratch):
    write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), f"{scratch}/csv")
    inferred = read_csv(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["n"] == "bigint"


def test_versioned_sink_replaces_and_keeps_exact_partition_values(spark, scratch):
    names = ["A/B, C", "Zürich (Nord)", "2019", " padded ", ""]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, v int")
    root = f"{scratch}/table"
    first = replace_table(df, root, partition_by=["name"])
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in df.collect())
    second = replace_table(df.where("v < 2"), root, partition_by=["name"])
    assert sorted(r["v"] for r in second.collect()) == [0, 1]
    again = read_current(spark, root, like=df, partition_by=["name"])
    assert sorted(r["name"] for r in again.collect()) == ["A/B, C", "Zürich (Nord)"]


def test_long_tables_are_written_as_several_csv_files(spark, scratch):
    """One task reads a whole file, so a file must not grow with the table."""
    from panelkit.sources.csv import read_csv, write_csv

    write_csv(spark.range(0, 1_200_000, 1, 1), f"{scratch}/long")
    found = read_csv(spark, f"{scratch}/long")
    assert len(found.inputFiles()) == 3 and found.distinct().count() == 1_200_000
