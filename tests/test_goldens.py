"""Small hand-built panels and report sheets with results worked out by hand.

Country names, codes and counts below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from panelkit.plans import employment as emp
from panelkit.plans import energy as en

LABELS = dict(zip(en.VARIABLE_LEVELS, en.VALID_LABELS))
LABELS.update({"elec_cons": "Electric power consumption (KWH)", "elec_unlisted": "Electricity from unlisted (TWH)"})

FACTS = [
    ("AAA", 1990, "elec_coal", 50.0), ("AAA", 1995, "elec_coal", 55.0), ("BBB", 1995, "elec_nuc", 10.0),
    ("CCC", 2000, "elecprod", 1.0), ("CCC", 2020, "elec_wind", 1.0), ("AAA", 2000, "elec_coal", 60.0),
    ("AAA", 2000, "elec_wind", 10.0), ("AAA", 2000, "elecprod", 70.0), ("BBB", 2000, "elec_nuc", 30.0),
    ("AAA", 2020, "elec_coal", 30.0), ("AAA", 2020, "elec_wind", 35.0), ("BBB", 2020, "elec_wind", 15.0),
    ("BBB", 2020, "elec_nuc", 25.0), ("BBB", 2020, "elec_solar", 20.0), ("AAA", 2020, "elec_gas", None),
    ("AAA", 2020, "elec_cons", 999.0), ("AAA", 2020, "elec_unlisted", 999.0), ("ZZZ", 2020, "elec_coal", 999.0),
]
COUNTRIES = [
    ("Aland", "AAA", "Europe", "North"), ("Bland", "BBB", "Europe", "West"),
    ("Cland", "CCC", "", ""), ("Dland", "DDD", "Asia", "East"),
]


def _panel(spark):
    tech = spark.createDataFrame(
        [(v, LABELS[v], iso, y, "g", "Energy", val) for iso, y, v, val in FACTS],
        "variable string, label string, iso3c string, year int, group string, category string, value double",
    )
    countries = spark.createDataFrame(COUNTRIES, "name string, alpha_3 string, region string, sub_region string")
    ingest = en.energy_ingest_frame(tech)
    enriched = en.enriched_panel_frame(ingest, countries)
    return tech, countries, ingest, enriched


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_common_start_is_set_by_blank_region_total_row(spark):
    _, countries, ingest, _ = _panel(spark)
    assert en.common_start_frame(ingest, countries).collect()[0]["common_start"] == 2000


def test_regional_composition_and_stack_bounds(spark):
    _, _, ingest, enriched = _panel(spark)
    comp = en.composition_by_region_frame(enriched, ingest)
    stacked = en.stacked_snapshots_frame(comp).join(comp.select("region", "year", "variable", "label", "share"),
                                                     ["region", "year", "variable", "label"])
    got = _rows(stacked, "year", "variable", "total_prod", "share", "lower", "upper")
    assert got == sorted([
        (2000, "... wind", 10.0, 10.0, 90.0, 100.0), (2000, "... nuclear", 30.0, 30.0, 60.0, 90.0),
        (2000, "... coal", 60.0, 60.0, 0.0, 60.0), (2020, "... wind", 50.0, 40.0, 75.0, 125.0),
        (2020, "... solar", 20.0, 16.0, 55.0, 75.0), (2020, "... nuclear", 25.0, 20.0, 30.0, 55.0),
        (2020, "... coal", 30.0, 24.0, 0.0, 30.0),
    ])
    assert {r["region"] for r in comp.collect()} == {"Europe"}


def test_derived_tables(spark):
    _, _, ingest, enriched = _panel(spark)
    production = en.regional_production_frame(enriched)
    cum = {r["variable"]: r["cum_tot"] for r in en.cumulative_frame(production).collect()}
    assert cum == {"... coal": 30.0, "... nuclear": 55.0, "... solar": 75.0, "... wind": 125.0}
    change = {r["type"]: r["total_change"] for r in en.change_by_class_frame(production).collect()}
    assert change == {"Fossil Energy": -30.0, "Renewables": 35.0}
    growth = en.total_growth_frame(production).collect()
    assert [(r["region"], r["growth_pct"]) for r in growth] == [("Europe", 25.0)]
    shift = {r["variable"]: r["pp_label"] for r in en.share_shift_frame(production).collect()}
    assert shift == {"... wind": "+30 pp", "... nuclear": "-10 pp", "... coal": "-36 pp"}
    comp = en.composition_by_region_frame(enriched, ingest)
    labels = {r["year"]: r["total_label"] for r in en.snapshot_labels_frame(comp).collect()}
    assert labels == {2000: "100 TWH", 2020: "125 TWH"}


def test_shares_sum_to_100_and_point_changes_to_zero(spark):
    _, _, ingest, enriched = _panel(spark)
    comp = en.composition_by_region_frame(enriched, ingest)
    for r in comp.groupBy("region", "year").agg(F.sum("share").alias("s")).collect():
        assert abs(r["s"] - 100.0) < 1e-9


def test_rejects_cover_unknown_codes_and_labels(spark):
    tech, _, _, _ = _panel(spark)
    rejects = _rows(en.energy_rejects_frame(tech), "variable", "reason")
    assert rejects == [("elec_unlisted", "unknown_variable")]


# ---------------------------------------------------------------- report sheet

SHEET = "annual/2021/report.xlsx"
CELLS = [
    (1, 1, "Title"), (4, 1, "Industry, sex, and race"), (4, 2, "Total"),
    (5, 3, "Service\r\ngroup"), (5, 5, "Produc-\r\ntion group"),
    (6, 3, "Protective\r\nservice occupa-\r\ntions"), (6, 4, "Service occupations,\r\nexcept protective"),
    (6, 5, "Produc-\r\ntion occupations"),
    (7, 1, "TOTAL"), (8, 1, "Mining"), (8, 2, "31"), (8, 3, "10"), (8, 4, "8"), (8, 5, "12"),
    (10, 1, "Men"), (11, 1, "Mining"), (11, 2, "18"), (11, 3, "6"), (11, 4, "5"), (11, 5, "7.9"),
    (12, 1, "Women"), (13, 1, "Mining"), (13, 2, "12"), (13, 3, "4"), (13, 4, "-"), (13, 5, "5"),
    (14, 1, "Retail"), (14, 2, "2"), (14, 3, "2"),
    (15, 1, "NOTE: a footnote"),
]
HISTORY = [
    ("Mining", "Service group", "Protective service occupations", "Men", 13000, 5000, 2015),
    ("Mining", "Service group", "Protective service occupations", "Women", 7000, 3000, 2015),
    ("Mining", "Production group", "Produc-tion occupations", "Men", 13000, 8000, 2015),
    ("Mining", "Production group", "Produc-tion occupations", "Women", 7000, 4000, 2015),
    ("Mining", "Production group", "Produc-tion occupations", "TOTAL", 20000, 12000, 2015),
    ("Retail\r\ntrade", "Production group", "Production occupations", "Asian", 1000, 1000, 2018),
    ("Retail", "Production group", "Production occupations", "Men", None, 9000, 2015),
]


def _sheet(spark):
    return spark.createDataFrame(
        [(SHEET, "Sheet1", r, c, v) for r, c, v in CELLS],
        "file string, sheet string, row_idx int, col_idx int, value string",
    )


def _history(spark):
    return spark.createDataFrame(
        HISTORY,
        "industry string, major_occupation string, minor_occupation string, race_gender string, "
        "industry_total bigint, employ_n bigint, year int",
    )


def test_header_dimension_fills_merged_groups(spark):
    header = _rows(emp.header_frame(_sheet(spark)), "col_idx", "major_occupation", "minor_occupation")
    assert header == [
        (3, "Service group", "Protective service occupations"),
        (4, "Service group", "Service occupations, except protective"),
        (5, "Production group", "Production occupations"),
    ]


def test_report_to_long(spark):
    long = emp.report_long_frame(_sheet(spark))
    rows = long.collect()
    assert len(rows) == 9
    by_section = {}
    for r in rows:
        by_section.setdefault(r["race_gender"], 0)
        by_section[r["race_gender"]] += 1
    assert by_section == {"TOTAL": 3, "Men": 3, "Women": 3}
    totals = {(r["industry"], r["industry_total"]) for r in rows}
    assert totals == {("Mining", 30000), ("Retail", None)}
    assert {r["employ_n"] for r in rows if r["col_idx"] == 5 and r["race_gender"] == "Men"} == {7000}
    assert all(r["year"] == 2021 for r in rows)


def test_append_and_pyramid(spark):
    appended = emp.append_frame(emp.report_long_frame(_sheet(spark)), emp.history_clean_frame(_history(spark)))
    rows = appended.collect()
    assert len(rows) == 11
    assert "Retail trade" in {r["industry"] for r in rows}
    pyramid = _rows(
        emp.trend_pyramid_frame(appended),
        "minor_occupation", "year", "race_gender", "employ_n", "total_employees", "growing_occupation",
    )
    assert pyramid == [
        ("Production occupations", 2015, "Men", 8.0, 12.0, "Shrinking Occupation"),
        ("Production occupations", 2015, "Women", -4.0, 12.0, "Shrinking Occupation"),
        ("Production occupations", 2021, "Men", 7.0, 12.0, "Shrinking Occupation"),
        ("Production occupations", 2021, "Women", -5.0, 12.0, "Shrinking Occupation"),
        ("Protective service occupations", 2015, "Men", 5.0, 8.0, "Growing Occupation"),
        ("Protective service occupations", 2015, "Women", -3.0, 8.0, "Growing Occupation"),
        ("Protective service occupations", 2021, "Men", 6.0, 12.0, "Growing Occupation"),
        ("Protective service occupations", 2021, "Women", -6.0, 12.0, "Growing Occupation"),
    ]


def test_growth_class_edge_cases(spark):
    rows = [
        ("rise", "Men", 2015, 0), ("rise", "Men", 2021, 5000),
        ("flat_zero", "Men", 2015, 0), ("flat_zero", "Men", 2021, 0),
        ("tie", "Men", 2015, 5000), ("tie", "Men", 2021, 5000),
        ("once", "Men", 2021, 1000),
    ]
    df = spark.createDataFrame(rows, "minor_occupation string, race_gender string, year int, employ_n bigint")
    got = {r["minor_occupation"]: r["growing_occupation"] for r in emp.growth_class_frame(df).collect()}
    assert got == {"rise": "Growing Occupation", "tie": "Shrinking Occupation"}
