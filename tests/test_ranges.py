"""Order over whole tables, in many ranges, against plain Python."""

from pyspark.sql import functions as F

from panelkit.operators.ranges import carry_down, infer_levels, number_rows


def test_levels_are_dense_and_in_code_point_order(spark):
    texts = [f"{chr(60 + k * 7 % 200)}{k % 13}" for k in range(900)] + ["", "é", "E", "z", None, "😀", "￮"]
    df = spark.createDataFrame([(t,) for t in texts], "name string").repartition(5)
    levels = {r["name"]: r["level"] for r in infer_levels(df, "name", "level").collect()}
    assert levels == {t: k for k, t in enumerate(sorted({t for t in texts if t is not None}), 1)}


def test_rows_are_numbered_across_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("x"))
    assert all(r["n"] == k for k, r in enumerate(number_rows(df, [F.col("x")], "n").orderBy("x").collect(), 1))
    assert number_rows(df.where("false"), [F.col("x")], "n").isEmpty()


def test_values_and_sums_carry_across_ranges(spark):
    """Ranges of ten lines, some of them without any value or line."""
    rows, at, total, expected = [], None, 0, []
    for line in (n for n in range(1, 400) if not 130 < n < 155):
        name = f"port {line}" if line in (3, 4, 60, 61, 300) else None
        flights = None if line % 11 == 0 else line % 7
        rows.append((line, name, flights))
        at, total = name or at, total + (flights or 0)
        expected.append((line, at, flights, None if flights is None else total))
    df = spark.createDataFrame(rows, "line long, name string, flights long").repartition(6)
    found = carry_down(df, "line", ["name"], {"flights": "carried"}, lines_per_range=10)
    assert [tuple(r) for r in found.orderBy("line").collect()] == expected
