"""CSV deliveries with differing headers, on small made-up files."""

from pathlib import Path

import pytest
from pyspark.sql import types as T

from panelkit.sources.deliveries import load_deliveries, load_wide, read_headers, write_delivery

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.LongType()), T.StructField("note", T.StringType())])


def write(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return folder


def test_columns_are_found_by_name_and_faulty_deliveries_refused(spark, scratch):
    path = write(scratch, {
        "a/1.csv": 'CODE,N,NOTE\nAA,1,"two\nlines"\nBB,,\nBB,,""\n',
        "b 1/2.csv": '"note",extra,n,Code\n NA ,x,7,NA\n NA ,x,7,NA\n',
        "c/3.csv": "code,note\nCC,lost\n",
        "c/4.csv": "code,n,note,NOTE\nDD,1,a,b\n",
        "d/5.csv": "code,n,note\n",
    })
    rows, refused = load_deliveries(spark, path, SCHEMA)
    found = sorted((tuple(r) for r in rows.collect()), key=str)
    assert found == sorted([("AA", 1, "two\nlines"), ("BB", None, None), ("BB", None, ""), *[("NA", 7, " NA ")] * 2], key=str)
    assert {r["file"][-5:]: r["reason"] for r in refused.collect()} == {"3.csv": "columns missing: n", "4.csv": "columns named twice: note"}


def test_files_of_different_widths_become_one_long_table(spark, scratch):
    path = write(scratch, {"1.csv": 'key,2001,2003\na,1.5,2\n"b,c",,""\n', "2.csv": "1999,2001,Key,2002,2003\n,4,a,5,\n"})
    rows = load_wide(spark, path, ["key"], "year", "value").collect()
    assert {tuple(r) for r in rows} == {("a", "2001", "1.5"), ("a", "2003", "2"), ("b,c", "2003", ""), ("a", "2001", "4"), ("a", "2002", "5")}
    with pytest.raises(ValueError, match="missing: name"):
        load_wide(spark, path, ["name"], "year", "value")


def test_cells_are_not_shuffled_to_find_their_header(spark, scratch, capsys):
    write_delivery(spark.range(5), f"{scratch}/one")
    rows, _ = load_deliveries(spark, scratch, spark.range(1).schema)
    rows.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(r["id"] for r in rows.collect()) == list(range(5))


def test_headers_are_found_without_reading_the_rows(spark, scratch, capsys):
    path = write(scratch, {"a b/1%20é[x].csv": '\ufeffid,"a ""b"""\r\n1,2\r\n', "empty.csv": "", "blank.csv": "\n1\n", "notes.txt": "id\n"})
    headers = read_headers(spark, path)
    headers.explain()
    assert "FileScan" not in capsys.readouterr().out
    assert sorted(r["header"] for r in headers.collect()) == [[""], ["id", 'a "b"']]


def test_files_of_refused_deliveries_are_not_opened(spark, scratch):
    """The refused file is no longer there when the rows are read."""
    path = write(scratch, {"good 1.csv": "note,N,code\n,5,AA\n", "faulty 1.csv": "code\nBB\n"})
    rows, refused = load_deliveries(spark, path, SCHEMA)
    (Path(path) / "faulty 1.csv").unlink()
    assert [tuple(r) for r in rows.collect()] == [("AA", 5, None)]
    assert [r["reason"] for r in refused.collect()] == ["columns missing: n, note"]
