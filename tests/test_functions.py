"""Edge cases of the column functions and panel operators on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelkit.functions.categorical import label_of, level_of, recode
from panelkit.functions.dates import parse_ymd
from panelkit.functions.labels import plain_number, signed_points, thousands
from panelkit.functions.numbers import percent, to_integer, truncated_thousands
from panelkit.functions.text import breaks_to_spaces, unwrap_text
from panelkit.operators.panel import fill_down, keep_not_in, running_total, stack_extents, trim_to_common_start


def _col(df, name):
    return [r[name] for r in df.collect()]


def test_keep_not_in_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    assert sorted(_col(df.where(keep_not_in(F.col("v"), ["a"])), "v"), key=str) == [None, "b"]


def test_dropna_keeps_empty_string(spark):
    df = spark.createDataFrame([("",), (None,)], "v string")
    assert _col(df.dropna(), "v") == [""]


def test_to_integer_truncates_and_rejects_text(spark):
    df = spark.createDataFrame([("12.7",), ("-2.7",), ("-",), ("1,234",), ("3e9",)], "v string")
    assert _col(df.select(to_integer(F.col("v")).alias("i")), "i") == [12, -2, None, None, None]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "v double")
    assert _col(df.select(F.bround("v", 0).alias("r")), "r") == [0.0, 2.0, 2.0]


def test_signed_points(spark):
    df = spark.createDataFrame([(3.0,), (0.04,), (-0.04,), (-1.26,), (None,)], "v double")
    out = _col(df.select(signed_points(F.col("v")).alias("s")), "s")
    assert out == ["+3 pp", "+0 pp", "0 pp", "-1.3 pp", None]


def test_plain_number_labels(spark):
    df = spark.createDataFrame([(100.0,), (125.5,), (1234.5678,), (-0.001,), (12345678.9,)], "v double")
    out = _col(df.select(plain_number(F.col("v"), 2).alias("s")), "s")
    assert out == ["100", "125.5", "1234.57", "0", "12345678.9"]


def test_thousands(spark):
    df = spark.createDataFrame([(1234567,), (950,), (None,)], "v bigint")
    assert _col(df.select(thousands(F.col("v")).alias("s")), "s") == ["1,234,567", "950", None]


def test_unwrap_text(spark):
    df = spark.createDataFrame([("occupa-\r\ntions",), ("non-farm\r\nwork",), ("a-\nb c\nd",)], "v string")
    assert _col(df.select(unwrap_text(F.col("v")).alias("s")), "s") == ["occupations", "non-farm work", "ab c d"]


def test_breaks_to_spaces(spark):
    df = spark.createDataFrame([("Retail\r\ntrade",), ("a\nb",)], "v string")
    assert _col(df.select(breaks_to_spaces(F.col("v")).alias("s")), "s") == ["Retail trade", "a b"]


def test_parse_ymd_forms(spark):
    texts = ["2016-01-05", "2016/01/05", "20160105", "2016-02-30", "05.01.2016", "", None, "2016-1-5", " 2016-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    day = dt.date(2016, 1, 5)
    assert _col(df.select(parse_ymd(F.col("v")).alias("d")), "d") == [day, day, day, None, None, None, None, day, None]


def test_parse_ymd_takes_no_other_text_that_casts_to_a_date(spark):
    texts = ["2016", "2016-01", "2016-01-05T", "2016-01-05 ", "2016-01-5 ", "2016-1-05\n", "+10000-01-01", "-999-01-01", "0999-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert _col(df.select(parse_ymd(F.col("v")).alias("d")), "d") == [None] * 8 + [dt.date(999, 1, 1)]


def test_truncated_thousands(spark):
    df = spark.createDataFrame([("7.9",), ("12",), ("-",), ("1,234.5",), ("0.4",)], "v string")
    assert _col(df.select(truncated_thousands(F.col("v")).alias("n")), "n") == [7000, 12000, None, None, 0]


def test_percent_of_zero_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "a int, b int")
    assert _col(df.select(percent(F.col("a"), F.col("b")).alias("p")), "p") == [None, None, 25.0]


def test_levels_and_recode(spark):
    df = spark.createDataFrame([("b",), ("z",), (None,)], "v string")
    out = df.select(
        level_of(F.col("v"), ["a", "b"]).alias("lvl"),
        label_of(F.col("v"), ["a", "b"], ["A", "B"]).alias("lab"),
        recode(F.col("v"), {"z": "Zed"}).alias("rec"),
    ).collect()
    assert [tuple(r) for r in out] == [(2, "B", None), (None, None, "Zed"), (None, None, None)]


def test_running_total_skips_null(spark):
    df = spark.createDataFrame([("k", 1, 1), ("k", 2, None), ("k", 3, 2)], "k string, t int, v int")
    out = running_total(df, "v", ["k"], ["t"], "run").orderBy("t")
    assert _col(out, "run") == [1, None, 3]


def test_fill_down_keeps_leading_null(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, "a"), ("k", 3, None), ("k", 4, "b")], "k string, t int, v string")
    out = fill_down(df, "v", ["k"], ["t"]).orderBy("t")
    assert _col(out, "v") == [None, "a", "a", "b"]


def test_fill_down_is_idempotent_and_partition_independent(spark):
    rows = [("k%d" % (i % 3), i, None if i % 4 else f"v{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    once = fill_down(df, "v", ["k"], ["t"])
    twice = fill_down(once, "v", ["k"], ["t"])
    shuffled = fill_down(df.repartition(7), "v", ["k"], ["t"])
    as_set = lambda d: sorted(tuple(r) for r in d.collect())
    assert as_set(once) == as_set(twice) == as_set(shuffled)


def test_stack_extents_top_equals_total(spark):
    df = spark.createDataFrame([("g", 8, 60.0), ("g", 5, 30.0), ("g", 1, 10.0)], "g string, ord int, v double")
    out = {r["ord"]: (r["lower"], r["upper"], r["stack_total"]) for r in stack_extents(df, "v", ["g"], [F.col("ord").desc()]).collect()}
    assert out == {8: (0.0, 60.0, 100.0), 5: (60.0, 90.0, 100.0), 1: (90.0, 100.0, 100.0)}


def test_common_start_counts_every_entity(spark):
    df = spark.createDataFrame([("a", 1990), ("a", 2000), ("b", 1995), ("b", 2000), ("c", 2000)], "e string, y int")
    assert sorted(_col(trim_to_common_start(df, "e", "y"), "y")) == [2000, 2000, 2000]
