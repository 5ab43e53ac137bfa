"""Electricity mix analyses on the technology panel and the country dimension.

The panel is long: one row per entity, year and indicator. Electricity
indicators are encoded as ordered levels, matched to countries, trimmed to the
common start year and rolled up to regional (or per-country) composition, from
which changes, growth, stacked snapshots and labels are derived.

Each ``*_frame`` function takes DataFrames and returns a lazy DataFrame; each
public job function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and calls the frame functions. Regions are never fixed: every job
computes all regions (or countries) in one pass.

Scale: facts are reduced by hash aggregation with map-side partial sums before
any window runs, so windows only see aggregated rows (regions x years x
sources). The country dimension and the level list are small and reach the
join as a broadcast when adaptive execution measures them below the broadcast
threshold; above it Spark falls back to a sort-merge join on the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.categorical import label_of, level_of
from panelkit.functions.labels import plain_number, signed_points
from panelkit.functions.numbers import pct_change, percent
from panelkit.functions.text import is_blank
from panelkit.operators.panel import (
    common_start,
    cumulative_sum,
    keep_not_in,
    row_position,
    share_of_group,
    stack_extents,
    stepped_range,
)
from panelkit.session import work_root
from panelkit.sources.deliveries import load_wide
from panelkit.sources.sinks import replace_table
from panelkit.sources.tables import read_table

# Electricity indicator codes in level order 1..9 (the last is the total).
VARIABLE_LEVELS = [
    "elec_wind", "elec_solar", "elec_hydro", "elec_renew_other", "elec_nuc",
    "elec_oil", "elec_gas", "elec_coal", "elecprod",
]
# Display names of those levels, in the same order.
VARIABLE_NAMES = [
    "... wind", "... solar", "... hydro", "... other renewables", "... nuclear",
    "... oil", "... gas", "... coal", "... total",
]
# Valid indicator labels, in the same level order.
VALID_LABELS = [
    "Electricity from wind (TWH)", "Electricity from solar (TWH)", "Electricity from hydro (TWH)",
    "Electricity from other renewables (TWH)", "Electricity from nuclear (TWH)",
    "Electricity from oil (TWH)", "Electricity from gas (TWH)", "Electricity from coal (TWH)",
    "Gross output of electric energy (TWH)",
]
TOTAL_LEVEL = 9
# Energy indicators that are not electricity production.
EXCLUDED_VARIABLES = ["electric_gen_capacity", "elec_cons"]
# Class rules on display names, tested in this order.
FOSSIL_PATTERN = "coal|gas|oil"
RENEWABLE_PATTERN = "hydro|renewables|solar|wind|nuclear"

SNAPSHOT_FIRST, SNAPSHOT_LAST, SNAPSHOT_STEP = 2000, 2020, 5


# ---------------------------------------------------------------- ingest


def energy_candidates(technology: DataFrame) -> DataFrame:
    """Energy rows that are candidates for the electricity levels (NULL variable kept)."""
    return technology.where(
        (F.col("category") == "Energy") & keep_not_in(F.col("variable"), EXCLUDED_VARIABLES)
    )


def _validity(df: DataFrame) -> DataFrame:
    return df.withColumn("_ord", level_of(F.col("variable"), VARIABLE_LEVELS)).withColumn(
        "_label_ok", F.coalesce(F.col("label").isin(VALID_LABELS), F.lit(False))
    )


def energy_ingest_frame(technology: DataFrame) -> DataFrame:
    """Electricity facts with ``variable`` as display name and ``variable_ord`` its level."""
    valid = _validity(energy_candidates(technology)).where(F.col("_ord").isNotNull() & F.col("_label_ok"))
    return valid.select(
        "iso3c",
        "year",
        label_of(F.col("variable"), VARIABLE_LEVELS, VARIABLE_NAMES).alias("variable"),
        F.col("_ord").alias("variable_ord"),
        "label",
        "value",
    )


def energy_rejects_frame(technology: DataFrame) -> DataFrame:
    """Candidate rows whose code or label is outside the declared levels, with a reason."""
    checked = _validity(energy_candidates(technology))
    bad = checked.where(F.col("_ord").isNull() | ~F.col("_label_ok"))
    return bad.select(
        "variable",
        "label",
        "iso3c",
        "year",
        "value",
        F.when(F.col("_ord").isNull(), F.lit("unknown_variable")).otherwise(F.lit("unknown_label")).alias("reason"),
    )


def enrich_frame(ingest: DataFrame, countries: DataFrame) -> DataFrame:
    """Facts matched to countries on code, complete rows only, before the start trim."""
    dim = countries.select(
        F.col("name").alias("country"), "region", "sub_region", F.col("alpha_3").alias("_code")
    )
    joined = ingest.join(dim, ingest["iso3c"] == dim["_code"], "inner")
    cols = ["country", "region", "sub_region", "iso3c", "year", "variable", "variable_ord", "label", "value"]
    return joined.select(*cols).dropna(how="any")


def enriched_panel_frame(ingest: DataFrame, countries: DataFrame) -> DataFrame:
    """Enriched facts trimmed to the common start year over all countries."""
    complete = enrich_frame(ingest, countries)
    return complete.where(F.col("year") >= common_start(complete, "country", "year"))


def common_start_frame(ingest: DataFrame, countries: DataFrame) -> DataFrame:
    """One row: the latest first year of any country among complete matched facts."""
    complete = enrich_frame(ingest, countries)
    firsts = complete.groupBy("country").agg(F.min("year").alias("_first"))
    return firsts.agg(F.max("_first").cast("int").alias("common_start"))


# ---------------------------------------------------------------- composition


def regional_production_frame(enriched: DataFrame) -> DataFrame:
    """Production per region, year and source with its share; blank regions dropped.

    Shares are NULL where the region-year sum is 0; labels are not attached.
    """
    parts = enriched.where(F.col("variable_ord") != TOTAL_LEVEL)
    summed = parts.groupBy("region", "year", "variable", "variable_ord").agg(F.sum("value").alias("total_prod"))
    shared = share_of_group(summed, "total_prod", ["region", "year"])
    return shared.where(F.col("region") != "")


def variable_labels_frame(ingest: DataFrame) -> DataFrame:
    """Distinct (variable, label) pairs of the ingest: at most a few per level."""
    return ingest.select("variable", "label").distinct()


def composition_by_region_frame(enriched: DataFrame, ingest: DataFrame) -> DataFrame:
    """The flagship: production and share per region, year, source and label."""
    production = regional_production_frame(enriched)
    labelled = production.join(variable_labels_frame(ingest), "variable", "inner")
    return labelled.where(F.col("share").isNotNull()).select(
        "region", "year", "variable", "variable_ord", "label", "total_prod", "share"
    )


def composition_by_country_frame(enriched: DataFrame) -> DataFrame:
    """Production and share per country, year and source; blank regions included."""
    parts = enriched.where(F.col("variable_ord") != TOTAL_LEVEL)
    summed = parts.groupBy("iso3c", "country", "year", "variable", "variable_ord").agg(
        F.sum("value").alias("total_prod")
    )
    shared = share_of_group(summed, "total_prod", ["iso3c", "year"])
    return shared.where(F.col("share").isNotNull()).select(
        "iso3c", "country", "year", "variable", "variable_ord", "total_prod", "share"
    )


def composition_by_sub_region_frame(enriched: DataFrame, ingest: DataFrame) -> DataFrame:
    """Production and share per sub-region, year and source; blank sub-regions dropped.

    Sub-regions nest in regions, so the region is carried along as a grouping
    column without widening the groups.
    """
    parts = enriched.where(F.col("variable_ord") != TOTAL_LEVEL)
    summed = parts.groupBy("region", "sub_region", "year", "variable", "variable_ord").agg(
        F.sum("value").alias("total_prod")
    )
    shared = share_of_group(summed, "total_prod", ["region", "sub_region", "year"])
    kept = shared.where((F.col("sub_region") != "") & F.col("share").isNotNull())
    labelled = kept.join(variable_labels_frame(ingest), "variable", "inner")
    return labelled.select("region", "sub_region", "year", "variable", "variable_ord", "label", "total_prod", "share")


def cumulative_frame(production: DataFrame, year: int = 2020) -> DataFrame:
    """One year's production per source, accumulated from the last level to the first."""
    one_year = production.where(F.col("year") == year).select(
        "region", "variable", "variable_ord", F.col("total_prod").alias("total")
    )
    order = [F.col("variable_ord").desc(), F.col("variable")]
    accumulated = cumulative_sum(one_year, "total", ["region"], order, "cum_tot")
    return row_position(accumulated, ["region"], order).select(
        "region", "variable", "variable_ord", "total", "cum_tot", "position"
    )


def _two_year_pivot(production: DataFrame, base: int, end: int, value: str) -> DataFrame:
    """Per region and source, ``value`` in the base and end year (conditional aggregate)."""
    return production.where(F.col("year").isin(base, end)).groupBy("region", "variable", "variable_ord").agg(
        F.max(F.when(F.col("year") == base, F.col(value))).alias("_base"),
        F.max(F.when(F.col("year") == end, F.col(value))).alias("_end"),
        F.max(F.col("year") == base).alias("_has_base"),
        F.max(F.col("year") == end).alias("_has_end"),
    )


def source_class(name: F.Column) -> F.Column:
    """Class of a source by its display name: fossil first, then renewables, else NULL."""
    return F.when(name.rlike(FOSSIL_PATTERN), F.lit("Fossil Energy")).when(
        name.rlike(RENEWABLE_PATTERN), F.lit("Renewables")
    )


def change_by_class_frame(production: DataFrame, base: int = 2000, end: int = 2020) -> DataFrame:
    """Absolute production change between two years per region and class of source."""
    pivot = _two_year_pivot(production, base, end, "total_prod").where(F.col("_has_end"))
    classed = pivot.withColumn("type", source_class(F.col("variable"))).withColumn(
        "change", F.col("_end") - F.col("_base")
    )
    return classed.groupBy("region", "type").agg(F.sum("change").alias("total_change"))


def class_share_by_year_frame(production: DataFrame) -> DataFrame:
    """Production and percentage share of each class of source per region and year.

    The yearly series behind the two-year class change: the per-source rollup
    is reduced again by class, and shares are taken within region and year
    (NULL where the year's production is 0).
    """
    classed = production.groupBy("region", "year", source_class(F.col("variable")).alias("type")).agg(
        F.sum("total_prod").alias("total_prod")
    )
    return share_of_group(classed, "total_prod", ["region", "year"]).select("region", "year", "type", "total_prod", "share")


def total_growth_frame(production: DataFrame, base: int = 2000, end: int = 2020) -> DataFrame:
    """Percentage growth of the regional total between two years."""
    years = production.where(F.col("year").isin(base, end))
    totals = years.groupBy("region").agg(
        F.sum(F.when(F.col("year") == base, F.col("total_prod"))).alias("total_base"),
        F.sum(F.when(F.col("year") == end, F.col("total_prod"))).alias("total_end"),
        F.max(F.col("year") == base).alias("_has_base"),
        F.max(F.col("year") == end).alias("_has_end"),
    )
    kept = totals.where(F.col("_has_base") & F.col("_has_end") & (F.col("total_base") != 0))
    return kept.select("region", "total_base", "total_end", pct_change(F.col("total_base"), F.col("total_end")).alias("growth_pct"))


def share_shift_frame(production: DataFrame, base: int = 2000, end: int = 2020) -> DataFrame:
    """Percentage-point change of each source's share, with end-year totals and a label."""
    years = production.where(F.col("year").isin(base, end))
    shared = share_of_group(years.drop("share"), "total_prod", ["region", "year"], "share")
    pivot = _two_year_pivot(shared, base, end, "share").where(F.col("_has_base") & F.col("_has_end"))
    changes = pivot.withColumn("pp_chng", F.col("_end") - F.col("_base")).where(F.col("pp_chng").isNotNull())
    cumulative = cumulative_frame(production, end).select("region", "variable", "total", "cum_tot")
    joined = changes.join(cumulative, ["region", "variable"], "inner")
    ordered = row_position(joined, ["region"], [F.col("variable_ord").desc(), F.col("variable")])
    return ordered.select(
        "region",
        "variable",
        "variable_ord",
        F.col("_end").alias("share"),
        "pp_chng",
        signed_points(F.col("pp_chng")).alias("pp_label"),
        "total",
        "cum_tot",
        "position",
    )


def share_shift_drivers_frame(panel: DataFrame, base: int = 2000, end: int = 2020) -> DataFrame:
    """What each country adds to the change of its region's mix between two years.

    ``own_effect`` comes from a country changing its own mix, ``size_effect``
    from its gaining or losing weight in the region; both in percentage points.
    Summed over a region's countries they give the change of each source's
    share. A country without production in one year has no weight there and
    the mix of the other year; regions without production in one of the years are left out.
    """
    years = [("base", base), ("end", end)]
    parts = panel.where(F.col("year").isin(base, end) & (F.col("variable_ord") != TOTAL_LEVEL) & (F.col("region") != ""))
    made = parts.groupBy("region", "country", "variable").agg(
        *(F.coalesce(F.sum(F.when(F.col("year") == year, F.col("value"))), F.lit(0.0)).alias(name) for name, year in years)
    )
    countries = made.groupBy("region", "country").agg(*(F.sum(name).alias(f"country_{name}") for name, _ in years))
    regions = countries.groupBy("region").agg(*(F.sum(f"country_{name}").alias(f"region_{name}") for name, _ in years))
    joined = made.join(countries, ["region", "country"]).join(regions, "region")
    joined = joined.where((F.col("region_base") != 0) & (F.col("region_end") != 0) & ((F.col("country_base") != 0) | (F.col("country_end") != 0)))
    mixes = [percent(F.col(name), F.col(f"country_{name}")) for name, _ in years]
    mix, later = F.coalesce(*mixes), F.coalesce(*reversed(mixes))
    weight, grown = (F.col(f"country_{name}") / F.col(f"region_{name}") for name, _ in years)
    return joined.select(
        "region", "country", "variable",
        ((later - mix) * (weight + grown) / 2).alias("own_effect"),
        ((grown - weight) * (mix + later) / 2).alias("size_effect"),
    )


def load_wide_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator files with one column per year, each file with its own years, as one long panel."""
    long = load_wide(spark, folder, ["category", "variable", "iso3c"], "year", "value")
    return long.withColumns({"year": F.col("year").cast("int"), "value": F.col("value").cast("double")})


def _snapshot_years(df: DataFrame) -> DataFrame:
    return df.where(stepped_range(F.col("year"), SNAPSHOT_FIRST, SNAPSHOT_LAST, SNAPSHOT_STEP))


def stacked_snapshots_frame(composition: DataFrame) -> DataFrame:
    """Stacked segments every fifth year: coal at the bottom, wind on top."""
    snaps = _snapshot_years(composition)
    stacked = stack_extents(
        snaps, "total_prod", ["region", "year"], [F.col("variable_ord").desc(), F.col("label")]
    )
    return stacked.select(
        "region", "year", "variable", "variable_ord", "label", "total_prod", "lower", "upper", "stack_total"
    )


def snapshot_labels_frame(composition: DataFrame) -> DataFrame:
    """Total per region and snapshot year with its printed ``<total> TWH`` label."""
    totals = _snapshot_years(composition).groupBy("region", "year").agg(F.sum("total_prod").alias("total"))
    return totals.withColumn("total_label", F.concat(plain_number(F.col("total"), 2), F.lit(" TWH")))


def display_positions_frame(composition: DataFrame) -> DataFrame:
    """Dense levels of the sources present and their reversed display position.

    The input is first reduced to one row per source (at most the declared
    levels), so the global ranking windows see a handful of rows.
    """
    present = composition.groupBy("variable", "variable_ord").agg(F.lit(1).alias("_one"))
    everything = Window.partitionBy(F.lit(1))
    ranked = present.withColumn(
        "level", F.dense_rank().over(Window.partitionBy(F.lit(1)).orderBy("variable_ord", "variable"))
    ).withColumn("_n", F.count(F.lit(1)).over(everything))
    return ranked.select(
        "variable", "variable_ord", "level", (F.col("_n") + 1 - F.col("level")).cast("int").alias("display_pos")
    )


def leading_source_frame(composition: DataFrame) -> DataFrame:
    """Largest source per region and year by share, and its lead over the next one."""
    order = Window.partitionBy("region", "year").orderBy(
        F.col("share").desc(), F.col("variable_ord"), F.col("label")
    )
    top = composition.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= 2)
    best = top.groupBy("region", "year").agg(
        F.max(F.when(F.col("_rn") == 1, F.struct("variable", "label", "share"))).alias("_best"),
        F.max(F.when(F.col("_rn") == 2, F.col("share"))).alias("_second"),
    )
    return best.select(
        "region",
        "year",
        F.col("_best.variable").alias("variable"),
        F.col("_best.label").alias("label"),
        F.col("_best.share").alias("share"),
        (F.col("_best.share") - F.col("_second")).alias("lead"),
    )


# ---------------------------------------------------------------- checks


def orphan_entities_frame(ingest: DataFrame, countries: DataFrame) -> DataFrame:
    """Codes of electricity facts with no country, with row counts and year span."""
    codes = countries.select(F.col("alpha_3").alias("iso3c"))
    orphans = ingest.join(codes, "iso3c", "left_anti")
    return orphans.groupBy("iso3c").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def missing_region_frame(countries: DataFrame, ingest: DataFrame) -> DataFrame:
    """Countries without a region and whether electricity facts exist for them."""
    blank = countries.where(is_blank(F.col("region"))).select("alpha_3", "name")
    counts = ingest.groupBy(F.col("iso3c").alias("alpha_3")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = blank.join(counts, "alpha_3", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return joined.select("alpha_3", "name", (rows > 0).alias("has_energy"), rows.alias("energy_rows"))


def first_year_frame(technology: DataFrame) -> DataFrame:
    """First and last year with a value, count of such years and inner gaps."""
    valued = technology.where(F.col("value").isNotNull())
    spans = valued.groupBy("iso3c", "variable").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.countDistinct("year").alias("n_years"),
    )
    gaps = (F.col("last_year") - F.col("first_year") + 1).cast("bigint") - F.col("n_years")
    return spans.withColumn("gaps", gaps)


def indicator_growth_frame(technology: DataFrame, base: int = 2000, end: int = 2020) -> DataFrame:
    """Percentage growth of every indicator per entity between two years."""
    years = technology.where(F.col("year").isin(base, end))
    sums = years.groupBy("iso3c", "variable").agg(
        F.min("category").alias("category"),
        F.sum(F.when(F.col("year") == base, F.col("value"))).alias("value_base"),
        F.sum(F.when(F.col("year") == end, F.col("value"))).alias("value_end"),
        F.max(F.col("year") == base).alias("_has_base"),
        F.max(F.col("year") == end).alias("_has_end"),
    )
    both = sums.where(F.col("_has_base") & F.col("_has_end"))
    return both.select(
        "iso3c", "variable", "category", "value_base", "value_end",
        pct_change(F.col("value_base"), F.col("value_end")).alias("growth_pct"),
    )


def label_drift_frame(technology: DataFrame) -> DataFrame:
    """Indicator codes reported under two or more labels, with per-label row counts."""
    pairs = technology.groupBy("variable", "label").agg(F.count(F.lit(1)).alias("rows"))
    per_variable = Window.partitionBy("variable")
    ranked = pairs.withColumn("_labels", F.count(F.lit(1)).over(per_variable)).withColumn(
        "label_rank",
        F.row_number().over(per_variable.orderBy(F.col("rows").desc(), F.col("label"))),
    )
    return ranked.where(F.col("_labels") >= 2).select("variable", "label", "rows", "label_rank")


def mix_peers_frame(by_country: DataFrame, year: int = 2020, peers: int = 5, blocks: int = 16) -> DataFrame:
    """The ``peers`` countries whose electricity mix of ``year`` is nearest to each country's own.

    ``distance`` is the part of production, in percentage points, that would
    have to change source to turn one mix into the other. Countries that ask
    are dealt into ``blocks``, each of which meets every country, so the
    comparisons spread over tasks and only the nearest leave them.
    """
    levels = [F.coalesce(F.sum(F.when(F.col("variable_ord") == k, F.col("share"))), F.lit(0.0)) for k in range(1, TOTAL_LEVEL)]
    mixes = by_country.where(F.col("year") == year).groupBy("iso3c").agg(F.array(*levels).alias("mix"))
    asking = mixes.withColumn("block", F.pmod(F.hash("iso3c"), F.lit(blocks)))
    asked = mixes.select(
        F.col("iso3c").alias("peer"), F.col("mix").alias("peer_mix"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    moved = F.zip_with("mix", "peer_mix", lambda own, other: F.abs(own - other))
    distance = F.round(F.aggregate(moved, F.lit(0.0), lambda total, part: total + part) / 2, 6)
    pairs = asking.join(asked, "block").where("iso3c <> peer").select("iso3c", "peer", distance.alias("distance"))
    nearest = Window.partitionBy("iso3c").orderBy("distance", "peer")
    return pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= peers).select("iso3c", "rank", "peer", "distance")


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "technology"), read_table(spark, base_dir, "countries")


def _ingest_and_enriched(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    technology, countries = _tables(spark, base_dir)
    ingest = energy_ingest_frame(technology)
    return ingest, enriched_panel_frame(ingest, countries)


def technology_energy_ingest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Electricity facts encoded as ordered levels with display names.

    Rows outside the declared levels are stored as the table
    ``energy_level_rejects`` under ``table_root`` (default: the session's
    checkpoint location).
    """
    technology = read_table(spark, base_dir, "technology")
    replace_table(energy_rejects_frame(technology), f"{table_root or f'{work_root(spark)}/tables'}/energy_level_rejects")
    return energy_ingest_frame(technology)


def energy_level_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of electricity rows outside the declared levels."""
    return energy_rejects_frame(read_table(spark, base_dir, "technology"))


def energy_enriched_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with country name and region, complete rows, from the common start year."""
    return _ingest_and_enriched(spark, base_dir)[1]


def energy_common_start_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first year from which every matched country has data."""
    technology, countries = _tables(spark, base_dir)
    return common_start_frame(energy_ingest_frame(technology), countries)


def _composition(spark: SparkSession, base_dir: str) -> DataFrame:
    ingest, enriched = _ingest_and_enriched(spark, base_dir)
    return composition_by_region_frame(enriched, ingest)


def energy_composition_by_region(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Flagship composition table: production and share per region, year, source.

    Stored partitioned by region as a new version of ``table_root`` (default:
    under the session's checkpoint location) and returned as read back.
    """
    root = table_root or f"{work_root(spark)}/tables/energy_composition_by_region"
    return replace_table(_composition(spark, base_dir), root, partition_by=["region"])


def composition_sink(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Store the regional composition as one folder per region and read it back.

    A rerun writes a new version that replaces the visible one; region texts
    keep their exact values whatever characters they hold.
    """
    root = table_root or f"{work_root(spark)}/tables/composition_sink"
    return replace_table(_composition(spark, base_dir), root, partition_by=["region"])


def energy_composition_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composition per country instead of per region."""
    return composition_by_country_frame(_ingest_and_enriched(spark, base_dir)[1])


def energy_composition_by_sub_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composition per sub-region, the level below region, for the same sources and years."""
    ingest, enriched = _ingest_and_enriched(spark, base_dir)
    return composition_by_sub_region_frame(enriched, ingest)


def _production(spark: SparkSession, base_dir: str) -> DataFrame:
    return regional_production_frame(_ingest_and_enriched(spark, base_dir)[1])


def cumulative_composition(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """One year's production per region and source, accumulated coal first."""
    return cumulative_frame(_production(spark, base_dir), year)


def change_by_class(spark: SparkSession, base_dir: str, base: int = 2000, end: int = 2020) -> DataFrame:
    """Production change between two years per region and class of source."""
    return change_by_class_frame(_production(spark, base_dir), base, end)


def energy_class_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fossil and renewable shares of production per region and year."""
    return class_share_by_year_frame(_production(spark, base_dir))


def total_growth(spark: SparkSession, base_dir: str, base: int = 2000, end: int = 2020) -> DataFrame:
    """Growth of the regional total between two years."""
    return total_growth_frame(_production(spark, base_dir), base, end)


def share_shift(spark: SparkSession, base_dir: str, base: int = 2000, end: int = 2020) -> DataFrame:
    """Share change in percentage points per region and source, with a label."""
    return share_shift_frame(_production(spark, base_dir), base, end)


def stacked_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked segments per region every fifth year from 2000 to 2020."""
    return stacked_snapshots_frame(_composition(spark, base_dir))


def snapshot_total_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printed totals above each stacked bar."""
    return snapshot_labels_frame(_composition(spark, base_dir))


def energy_display_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense levels and reversed display positions of the sources present."""
    return display_positions_frame(_composition(spark, base_dir))


def region_leading_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading source per region and year and its lead over the runner-up."""
    return leading_source_frame(_composition(spark, base_dir))


def energy_orphan_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact codes that match no country (aggregates and typos)."""
    technology, countries = _tables(spark, base_dir)
    return orphan_entities_frame(energy_ingest_frame(technology), countries)


def countries_missing_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with no region and whether they have electricity facts."""
    technology, countries = _tables(spark, base_dir)
    return missing_region_frame(countries, energy_ingest_frame(technology))


def technology_first_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage span of every entity and indicator."""
    return first_year_frame(read_table(spark, base_dir, "technology"))


def technology_growth_between_years(spark: SparkSession, base_dir: str, base: int = 2000, end: int = 2020) -> DataFrame:
    """Growth of every indicator per entity between two years."""
    return indicator_growth_frame(read_table(spark, base_dir, "technology"), base, end)


def indicator_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator codes that carry more than one label."""
    return label_drift_frame(read_table(spark, base_dir, "technology"))


def energy_share_shift_drivers(spark: SparkSession, base_dir: str, base: int = 2000, end: int = 2020) -> DataFrame:
    """Countries behind the change of each region's electricity mix between two years."""
    return share_shift_drivers_frame(_ingest_and_enriched(spark, base_dir)[1], base, end)


def energy_mix_peers(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """Five peers of each country: those with the electricity mix most like its own."""
    return mix_peers_frame(energy_composition_by_country(spark, base_dir), year)
