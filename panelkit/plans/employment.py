"""Employment by industry, occupation and group: report sheets plus history.

New periods arrive as yearly report workbooks, ingested as a cell table
(``report_cells``: file, sheet, row_idx, col_idx, value). Each sheet has a
title, a two-row wrapped header of occupation groups and occupations from
column 3 on, section marker rows (TOTAL, Men, Women, ...) in column 1, a
printed row total in column 2 and counts in thousands. The jobs here turn the
sheets into the long layout of the employment history, clean the history's
labels, append the two and derive shares, growth and the two-sided trend
table behind the occupation pyramid chart.

All per-sheet logic is partitioned by ``(file, sheet)``, so the work spreads
across files; the long rows are joined on sheet coordinates, and the new
period's industry totals are a map-side-combined aggregate joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.categorical import recode
from panelkit.functions.labels import signed_points
from panelkit.functions.numbers import is_plain_decimal, pct_change, percent, plain_decimal_value, truncated_thousands
from panelkit.functions.text import breaks_to_spaces, remove_all
from panelkit.operators.reshape import flatten_header, sections_to_column
from panelkit.session import work_root
from panelkit.sources.sinks import replace_table
from panelkit.sources.tables import read_table

# Section marker texts of column 1, exactly as printed.
SECTION_MARKERS = ["TOTAL", "Men", "Women", "White", "Black or African American", "Asian"]
GROUP_ROW, OCCUPATION_ROW, FIRST_VALUE_COL = 5, 6, 3
LABEL_COL, ROW_TOTAL_COL = 1, 2
TOTAL_SECTION = "TOTAL"

# Display labels for occupations, with hand-placed line breaks.
OCCUPATION_LABELS = {
    "Construction and extraction occupations": "Construction and extraction occupations",
    "Farming, fishing, and forestry occupations": "Farming, fishing, and\nforestry occupations",
    "Installation, maintenance, and repair occupations": "Installation, maintenance, and\nrepair occupations",
    "Management, business, and financial operations occupations": "Management, business, and financial\noperations occupations",
    "Office and administrative support occupations": "Office and administrative support\noccupations",
    "Production occupations": "Production occupations",
    "Professional and related occupations": "Professional and related occupations",
    "Protective service occupations": "Protective service occupations",
    "Sales and related occupations": "Sales and related occupations",
    "Service occupations, except protective": "Service occupations, except\nprotective",
    "Transportation and material moving occupations": "Transportation and material moving\noccupations",
}

EMPLOYMENT_COLUMNS = [
    "industry", "major_occupation", "minor_occupation", "race_gender", "industry_total", "employ_n", "year",
]

SHEET = ["file", "sheet"]


# ---------------------------------------------------------------- report sheets


def header_frame(cells: DataFrame) -> DataFrame:
    """Occupation dimension per sheet: group (merged cells filled) and occupation."""
    return flatten_header(cells, GROUP_ROW, OCCUPATION_ROW, FIRST_VALUE_COL, "major_occupation", "minor_occupation")


def sections_frame(cells: DataFrame) -> DataFrame:
    """Labelled rows of each sheet with the section marker above them."""
    return sections_to_column(cells, LABEL_COL, SECTION_MARKERS, "race_gender", "industry")


def report_year(file: F.Column) -> F.Column:
    """The four-digit year after ``annual/`` in a report's path."""
    return F.regexp_extract(file, r"annual/([0-9]{4})", 1).try_cast("int")


def _section_value_cells(cells: DataFrame, sections: DataFrame, header: DataFrame) -> DataFrame:
    body = cells.where(F.col("col_idx") >= FIRST_VALUE_COL).select(*SHEET, "row_idx", "col_idx", "value")
    in_rows = body.join(sections, SHEET + ["row_idx"], "inner")
    return in_rows.join(header, SHEET + ["col_idx"], "inner")


def report_long_frame(cells: DataFrame) -> DataFrame:
    """Long employment rows of the report sheets with the industry total attached."""
    values = _section_value_cells(cells, sections_frame(cells), header_frame(cells))
    numeric = values.where(is_plain_decimal(F.col("value"))).select(
        "file",
        "row_idx",
        "col_idx",
        "industry",
        "major_occupation",
        "minor_occupation",
        "race_gender",
        truncated_thousands(F.col("value")).alias("employ_n"),
        report_year(F.col("file")).alias("year"),
    )
    # Totals are reduced (map-side partial sums) to one row per year and
    # industry before the join, so a hot industry-year never lands in one
    # task; the small totals side is broadcast once measured below the
    # threshold. A window over (year, industry) would read the cells once
    # but hold a whole industry-year in one partition.
    totals = (
        numeric.where(F.col("race_gender") == TOTAL_SECTION)
        .groupBy("year", "industry")
        .agg(F.sum("employ_n").alias("industry_total"))
    )
    joined = numeric.join(totals, ["year", "industry"], "left")
    return joined.select(
        "file", "row_idx", "col_idx", "industry", "major_occupation", "minor_occupation",
        "race_gender", "industry_total", "employ_n", "year",
    )


def value_rejects_frame(cells: DataFrame) -> DataFrame:
    """Value cells of section rows and header columns that are not plain numbers."""
    values = _section_value_cells(cells, sections_frame(cells), header_frame(cells))
    bad = values.where(~is_plain_decimal(F.col("value")))
    reason = F.when(F.col("value") == "-", F.lit("suppressed")).otherwise(F.lit("not_numeric"))
    return bad.select("file", "row_idx", "col_idx", "value", reason.alias("reason"))


def row_total_check_frame(cells: DataFrame) -> DataFrame:
    """Printed row totals against the sum of the row's occupation cells."""
    sections = sections_frame(cells)
    row_cells = cells.where(F.col("col_idx") >= ROW_TOTAL_COL).select(*SHEET, "row_idx", "col_idx", "value")
    joined = row_cells.join(sections, SHEET + ["row_idx"], "inner")
    number = plain_decimal_value(F.col("value"))
    is_cell = F.col("col_idx") >= FIRST_VALUE_COL
    per_row = joined.groupBy(*SHEET, "row_idx", "race_gender", "industry").agg(
        F.max(F.when(F.col("col_idx") == ROW_TOTAL_COL, number)).alias("row_total"),
        F.count(F.when(is_cell, number)).alias("cells"),
        F.coalesce(F.sum(F.when(is_cell, number)), F.lit(0.0)).alias("cell_sum"),
    )
    checked = per_row.where(F.col("row_total").isNotNull()).withColumn("diff", F.col("row_total") - F.col("cell_sum"))
    flagged = F.abs(F.col("diff")) > F.lit(0.05) * (F.col("cells") + F.lit(1))
    return checked.select(
        *SHEET, "row_idx", "race_gender", "industry", "row_total", "cells", "cell_sum", "diff", flagged.alias("flagged")
    )


# ---------------------------------------------------------------- intake of new reports


def cell_fingerprints(cells: DataFrame) -> DataFrame:
    """Per file a ``fingerprint`` of its set of cells; neither order nor repeats change it.

    Cells are reduced by combining two hashes each, so no file is gathered in one place.
    """
    cell = [*SHEET[1:], "row_idx", "col_idx", "value"]
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *cell)) for seed in (1, 2)]
    return cells.dropDuplicates(["file", *cell]).groupBy("file").agg(F.struct(F.count(F.lit(1)), *hashes).alias("fingerprint"))


def intake_check_frame(cells: DataFrame, long: DataFrame, rejects: DataFrame, history_clean: DataFrame) -> DataFrame:
    """One row per report file: whether it can be appended, and what speaks against it.

    A file is held back if it gives no long rows, brings industries or
    occupations that the history lacks (a new spelling would split a series),
    or has the same cells as a file before it (``copy_of``).
    """
    def unknown(column: str, name: str) -> DataFrame:
        known = history_clean.select(column).distinct()
        new = long.select("file", column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
        return new.groupBy("file").agg(F.count(F.lit(1)).alias(name))

    prints = cell_fingerprints(cells)
    firsts = prints.groupBy("fingerprint").agg(F.min("file").alias("first"))
    checked = prints.join(firsts, "fingerprint").select("file", F.when(F.col("first") < F.col("file"), F.col("first")).alias("copy_of"))
    for part in (
        long.groupBy("file").agg(F.count(F.lit(1)).alias("long_rows")),
        rejects.groupBy("file").agg(F.count(F.lit(1)).alias("rejected_cells")),
        unknown("industry", "new_industries"),
        unknown("minor_occupation", "new_occupations"),
    ):
        checked = checked.join(part, "file", "left").fillna(0, part.columns[1:])
    fine = (F.col("long_rows") > 0) & (F.col("new_industries") == 0) & (F.col("new_occupations") == 0) & F.col("copy_of").isNull()
    return checked.select("file", "long_rows", "rejected_cells", "new_industries", "new_occupations", "copy_of", fine.alias("accepted"))


def held_back_frame(checked: DataFrame) -> DataFrame:
    """The files that were not accepted, with all ``reasons``."""
    reasons = {
        "no rows": F.col("long_rows") == 0, "new industries": F.col("new_industries") > 0,
        "new occupations": F.col("new_occupations") > 0, "copy": F.col("copy_of").isNotNull(),
    }
    listed = F.array_compact(F.array(*(F.when(found, F.lit(reason)) for reason, found in reasons.items())))
    return checked.where(~F.col("accepted")).select("file", listed.alias("reasons"), "copy_of")


# ---------------------------------------------------------------- history and append


def history_clean_frame(employment: DataFrame) -> DataFrame:
    """History with line breaks in industry names made spaces and hyphens removed
    from occupations; records with any NULL are dropped, repeats kept."""
    cleaned = employment.select(
        breaks_to_spaces(F.col("industry")).alias("industry"),
        "major_occupation",
        remove_all(F.col("minor_occupation"), "-").alias("minor_occupation"),
        "race_gender",
        "industry_total",
        "employ_n",
        "year",
    )
    return cleaned.dropna(how="any")


def append_frame(report_long: DataFrame, history_clean: DataFrame) -> DataFrame:
    """New periods stacked on the cleaned history by name, without the TOTAL slice."""
    stacked = report_long.select(*EMPLOYMENT_COLUMNS).unionByName(history_clean.select(*EMPLOYMENT_COLUMNS))
    return stacked.where(F.col("race_gender") != TOTAL_SECTION)


def _men_women(df: DataFrame) -> DataFrame:
    return df.where(F.col("race_gender").isin("Men", "Women"))


def display_labels_frame(appended: DataFrame) -> DataFrame:
    """Each distinct occupation name and its display label (NULL when unlisted)."""
    names = appended.select("minor_occupation").distinct()
    return names.withColumn("occupation_label", recode(F.col("minor_occupation"), OCCUPATION_LABELS))


def gender_share_frame(appended: DataFrame, by: str = "minor_occupation") -> DataFrame:
    """Share of women among men and women per ``by`` (occupation by default) and year."""
    sides = _men_women(appended).groupBy(by, "year").agg(
        F.sum(F.when(F.col("race_gender") == "Men", F.col("employ_n"))).alias("men"),
        F.sum(F.when(F.col("race_gender") == "Women", F.col("employ_n"))).alias("women"),
    )
    return sides.withColumn("women_share", percent(F.col("women"), F.col("men") + F.col("women")))


def women_share_shift_frame(appended: DataFrame, base: int = 2015, end: int = 2021) -> DataFrame:
    """Change of the women's share per occupation between two years, in percentage points.

    Occupations need a share in both years; the change carries a signed
    ``+1.2 pp`` label like the electricity share shifts.
    """
    shares = gender_share_frame(appended.where(F.col("year").isin(base, end)))
    both = shares.groupBy("minor_occupation").agg(
        F.max(F.when(F.col("year") == base, F.col("women_share"))).alias("share_base"),
        F.max(F.when(F.col("year") == end, F.col("women_share"))).alias("share_end"),
    ).where(F.col("share_base").isNotNull() & F.col("share_end").isNotNull())
    shift = F.col("share_end") - F.col("share_base")
    return both.select(
        "minor_occupation", "share_base", "share_end", shift.alias("pp_change"), signed_points(shift).alias("pp_label")
    )


def _two_year_sums(appended: DataFrame, base: int, end: int) -> DataFrame:
    """Men and women employed per occupation, year and group in the two years."""
    years = _men_women(appended).where(F.col("year").isin(base, end))
    return years.groupBy("minor_occupation", "year", "race_gender").agg(F.sum("employ_n").alias("_n"))


def _classes_from_sums(sums: DataFrame, base: int, end: int) -> DataFrame:
    totals = sums.groupBy("minor_occupation").agg(
        (F.sum(F.when(F.col("year") == base, F.col("_n"))) / 1000.0).alias("total_base"),
        (F.sum(F.when(F.col("year") == end, F.col("_n"))) / 1000.0).alias("total_end"),
        F.max(F.col("year") == base).alias("_has_base"),
        F.max(F.col("year") == end).alias("_has_end"),
    )
    kept = totals.where(
        F.col("_has_base") & F.col("_has_end") & ~((F.col("total_base") == 0) & (F.col("total_end") == 0))
    )
    growing = F.when(F.col("total_end") > F.col("total_base"), F.lit("Growing Occupation")).when(
        F.col("total_end") <= F.col("total_base"), F.lit("Shrinking Occupation")
    )
    return kept.select("minor_occupation", "total_base", "total_end", growing.alias("growing_occupation")).where(
        F.col("growing_occupation").isNotNull()
    )


def growth_class_frame(appended: DataFrame, base: int = 2015, end: int = 2021) -> DataFrame:
    """Growing or shrinking occupations by men and women employed in two years."""
    return _classes_from_sums(_two_year_sums(appended, base, end), base, end)


def trend_pyramid_frame(appended: DataFrame, base: int = 2015, end: int = 2021) -> DataFrame:
    """Men positive and women negative per occupation and year, with the class.

    The class is derived from the same per-group sums, so the employment
    table is read and reduced once.
    """
    sums = _two_year_sums(appended, base, end)
    signed = sums.withColumn(
        "employ_n",
        F.when(F.col("race_gender") == "Men", F.col("_n") / 1000.0).when(
            F.col("race_gender") == "Women", -F.col("_n") / 1000.0
        ),
    )
    per_year = Window.partitionBy("minor_occupation", "year")
    totals = signed.withColumn("total_employees", F.sum(F.abs(F.col("employ_n"))).over(per_year))
    classes = _classes_from_sums(sums, base, end).select("minor_occupation", "growing_occupation")
    joined = totals.join(classes, "minor_occupation", "inner")
    return joined.select(
        "minor_occupation",
        "year",
        "race_gender",
        "employ_n",
        "total_employees",
        "growing_occupation",
        recode(F.col("minor_occupation"), OCCUPATION_LABELS).alias("occupation_label"),
    )


def industry_growth_frame(appended: DataFrame, base: int = 2015, end: int = 2021) -> DataFrame:
    """Percentage change in people employed per industry between two years."""
    years = _men_women(appended).where(F.col("year").isin(base, end))
    sums = years.groupBy("industry").agg(
        F.sum(F.when(F.col("year") == base, F.col("employ_n"))).alias("employed_base"),
        F.sum(F.when(F.col("year") == end, F.col("employ_n"))).alias("employed_end"),
        F.max(F.col("year") == base).alias("_has_base"),
        F.max(F.col("year") == end).alias("_has_end"),
    )
    kept = sums.where(F.col("_has_base") & F.col("_has_end") & (F.col("employed_base") != 0))
    return kept.select(
        "industry", "employed_base", "employed_end",
        pct_change(F.col("employed_base"), F.col("employed_end")).alias("growth_pct"),
    )


def shift_share_frame(appended: DataFrame, base: int = 2015, end: int = 2021) -> DataFrame:
    """Why each occupation grew or shrank between two years.

    ``expected`` is what it would employ had every industry kept its mix of
    occupations while changing size as it did. So ``industry_effect`` is the
    part due to the industries' size, and ``mix_effect`` the rest. Occupations
    new to an industry, and industries without people in the first year, expect none.
    """
    def employed(year: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("employ_n"))), F.lit(0)).cast("bigint")

    years = _men_women(appended).where(F.col("year").isin(base, end))
    cells = years.groupBy("industry", "minor_occupation").agg(employed(base).alias("cell_base"), employed(end).alias("cell_end"))
    sizes = cells.groupBy("industry").agg(F.sum("cell_base").alias("size_base"), F.sum("cell_end").alias("size_end"))
    same = cells["industry"].eqNullSafe(sizes["industry"])
    grown = F.when(F.col("size_base") != 0, F.col("cell_base") * F.col("size_end") / F.col("size_base")).otherwise(F.lit(0.0))
    sums = cells.join(sizes, same).groupBy("minor_occupation").agg(
        F.sum("cell_base").alias("employed_base"), F.sum("cell_end").alias("employed_end"), F.sum(grown).alias("expected")
    )
    return sums.select(
        "*", (F.col("expected") - F.col("employed_base")).alias("industry_effect"), (F.col("employed_end") - F.col("expected")).alias("mix_effect")
    )


def industry_count_frame(appended: DataFrame) -> DataFrame:
    """Distinct industry texts and rows per year of the combined table."""
    return appended.groupBy("year").agg(
        F.countDistinct("industry").alias("industries"), F.count(F.lit(1)).alias("rows")
    )


def group_share_frame(history_clean: DataFrame) -> DataFrame:
    """Share of each demographic group against the TOTAL slice per industry,
    occupation and year."""
    keys = ["industry", "minor_occupation", "year"]
    sums = history_clean.groupBy(*keys, "race_gender").agg(F.sum("employ_n").alias("n"))
    total = F.max(F.when(F.col("race_gender") == TOTAL_SECTION, F.col("n"))).over(Window.partitionBy(*keys))
    with_total = sums.withColumn("total", total).where(F.col("race_gender") != TOTAL_SECTION)
    return with_total.select(*keys, "race_gender", "n", "total", percent(F.col("n"), F.col("total")).alias("share"))


def name_reconcile_frame(employment: DataFrame, sections: DataFrame) -> DataFrame:
    """Raw industry spellings of both sources with their cleaned name."""
    history = employment.where(F.col("industry").isNotNull()).groupBy("industry").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("source", F.lit("history"))
    report = sections.groupBy("industry").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("report"))
    both = history.unionByName(report).withColumn("clean", breaks_to_spaces(F.col("industry")))
    spellings = F.size(F.collect_set("industry").over(Window.partitionBy("clean"))).cast("bigint")
    return both.select("source", "industry", "clean", "rows", spellings.alias("spellings"))


# ---------------------------------------------------------------- jobs


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_cells")


def _appended(spark: SparkSession, base_dir: str) -> DataFrame:
    report = report_long_frame(_cells(spark, base_dir))
    history = history_clean_frame(read_table(spark, base_dir, "employment"))
    return append_frame(report, history)


def report_header_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation group and occupation per sheet column."""
    return header_frame(_cells(spark, base_dir))


def report_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Section (group) of every labelled sheet row."""
    return sections_frame(_cells(spark, base_dir))


def report_to_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long employment rows of the report sheets."""
    return report_long_frame(_cells(spark, base_dir))


def report_value_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value cells that cannot be read as numbers."""
    return value_rejects_frame(_cells(spark, base_dir))


def report_row_total_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printed row totals checked against their cells."""
    return row_total_check_frame(_cells(spark, base_dir))


def employment_history_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employment history with harmonised labels and complete records."""
    return history_clean_frame(read_table(spark, base_dir, "employment"))


def employment_append(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Append the report periods to the history and store it partitioned by year.

    The combined table is written as a new version of ``table_root`` (by
    default a folder under the session's checkpoint location); a rerun
    replaces the visible version instead of adding rows twice. Returns the
    table as read back.
    """
    root = table_root or f"{work_root(spark)}/tables/employment_append"
    return replace_table(_appended(spark, base_dir), root, partition_by=["year"])


def occupation_display_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display label of every occupation name of the combined table."""
    return display_labels_frame(_appended(spark, base_dir))


def occupation_women_share_shift(spark: SparkSession, base_dir: str, base: int = 2015, end: int = 2021) -> DataFrame:
    """Percentage-point change in the women's share of each occupation between two years."""
    return women_share_shift_frame(_appended(spark, base_dir), base, end)


def industry_women_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of women among men and women employed per industry and year."""
    return gender_share_frame(_appended(spark, base_dir), by="industry")


def occupation_gender_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of women per occupation and year."""
    return gender_share_frame(_appended(spark, base_dir))


def occupation_growth_class(spark: SparkSession, base_dir: str, base: int = 2015, end: int = 2021) -> DataFrame:
    """Growing and shrinking occupations between two years."""
    return growth_class_frame(_appended(spark, base_dir), base, end)


def occupation_trend_pyramid(spark: SparkSession, base_dir: str, base: int = 2015, end: int = 2021) -> DataFrame:
    """The table behind the two-sided occupation pyramid chart."""
    return trend_pyramid_frame(_appended(spark, base_dir), base, end)


def industry_growth_between_years(spark: SparkSession, base_dir: str, base: int = 2015, end: int = 2021) -> DataFrame:
    """Growth of employment per industry between a history and a report year."""
    return industry_growth_frame(_appended(spark, base_dir), base, end)


def industry_count_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct industries and rows per year after the append."""
    return industry_count_frame(_appended(spark, base_dir))


def employment_group_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographic group shares against the TOTAL slice."""
    return group_share_frame(history_clean_frame(read_table(spark, base_dir, "employment")))


def industry_name_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw industry spellings of history and reports mapped to their clean name."""
    return name_reconcile_frame(read_table(spark, base_dir, "employment"), sections_frame(_cells(spark, base_dir)))


def occupation_shift_share(spark: SparkSession, base_dir: str, base: int = 2015, end: int = 2021) -> DataFrame:
    """Growth of each occupation, split into the size of its industries and their mix of occupations."""
    return shift_share_frame(_appended(spark, base_dir), base, end)


def report_intake_check(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Check every report file before it is appended.

    Stores the long rows of accepted files under ``report_rows`` and the files
    held back, with reasons, under ``held_back`` (by default below the session's checkpoint location).
    """
    root = table_root or f"{work_root(spark)}/tables/report_intake"
    cells, employment = _cells(spark, base_dir), read_table(spark, base_dir, "employment")
    long = report_long_frame(cells).checkpoint(eager=True)
    checked = intake_check_frame(cells, long, value_rejects_frame(cells), history_clean_frame(employment)).checkpoint(eager=True)
    replace_table(long.join(checked.where("accepted").select("file"), "file", "left_semi"), f"{root}/report_rows")
    replace_table(held_back_frame(checked), f"{root}/held_back")
    return checked
