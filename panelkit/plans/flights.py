"""Daily airport traffic: ingest, current rows and traffic rollups.

The feed has one row per airport, flight day and delivery. Rows can repeat
exactly, arrive late, carry a day in several text forms or none, and be
corrected by later deliveries. The jobs here

* parse the day, drop exact repeats and quarantine rows without a valid day
  (``ingest``), writing the clean table partitioned by month;
* pick the current row per airport and day -- the latest publication, ties
  broken by the larger counts -- which every traffic rollup starts from;
* roll current rows up by airport, name, state, month and year.

Scale: the current-row choice is a hash aggregate of ``max`` over an ordering
struct, so it combines map-side and never sorts; a state that holds a large
share of all rows is harmless because nothing is keyed by state before the
per-airport reduction. Windows run on reduced rows partitioned by airport
(bounded by the days of the span) or by state and month (bounded by the
airports of a state).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.dates import month_start, parse_ymd
from panelkit.functions.labels import thousands
from panelkit.functions.numbers import pct_change, percent
from panelkit.functions.text import is_blank
from panelkit.operators.panel import running_total
from panelkit.operators.ranges import carry_down, infer_levels
from panelkit.session import work_root
from panelkit.sources.deliveries import load_deliveries
from panelkit.sources.sinks import replace_table

# Declared layout of the raw daily feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("month_mon", T.StringType()),
        T.StructField("flt_date", T.StringType()),
        T.StructField("apt_icao", T.StringType()),
        T.StructField("apt_name", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("flt_dep_1", T.LongType()),
        T.StructField("flt_arr_1", T.LongType()),
        T.StructField("flt_tot_1", T.LongType()),
        T.StructField("flt_dep_ifr_2", T.LongType()),
        T.StructField("flt_arr_ifr_2", T.LongType()),
        T.StructField("flt_tot_ifr_2", T.LongType()),
        T.StructField("pivot_label", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Columns of the clean table, in order.
CLEAN_COLUMNS = [
    "apt_icao", "apt_name", "state_name", "flt_date", "flt_dep_1", "flt_arr_1", "flt_tot_1",
    "flt_dep_ifr_2", "flt_arr_ifr_2", "flt_tot_ifr_2", "reported_at",
]
COUNT_COLUMNS = ["flt_dep_1", "flt_arr_1", "flt_tot_1", "flt_dep_ifr_2", "flt_arr_ifr_2", "flt_tot_ifr_2"]
#: What tells rows apart that may replace each other, and their publications.
AIRPORT_DAY = ("apt_icao", "flt_date")
PUBLICATION = (*AIRPORT_DAY, "reported_at")
REJECT_COLUMNS = ["apt_icao", "flt_date_text", "year", "month_num", "reported_at", "reason"]


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed table ``flight_counts`` read with the declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{base_dir.rstrip('/')}/flight_counts.parquet")


# ---------------------------------------------------------------- ingest


def with_day(feed: DataFrame) -> DataFrame:
    """Add ``_day``: the parsed flight day, NULL when the text is not a valid date."""
    return feed.withColumn("_day", parse_ymd(F.col("flt_date")))


def row_digest(columns: Sequence[str]) -> Column:
    """A 128-bit digest of the values of ``columns``, NULLs and all digits of times included."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))))


def distinct_by_month(valid: DataFrame) -> DataFrame:
    """Distinct rows with their ``month``, in one shuffle that gathers a month's rows in at most eight tasks."""
    keyed = valid.withColumn("month", month_start(F.col("flt_date"))).withColumn("_part", F.pmod(F.hash("apt_icao"), F.lit(8)))
    return keyed.repartition("month", "_part").distinct().drop("_part")


def clean_frame(feed: DataFrame) -> DataFrame:
    """Distinct valid feed rows in the clean layout (``flt_date`` a DATE), gathered by month.

    The columns that the layout leaves out still tell rows apart; a digest stands for them.
    """
    left_out = [c for c in FEED_COLUMNS if c not in CLEAN_COLUMNS or c == "flt_date"]
    valid = valid_rows_frame(feed.withColumn("_rest", row_digest(left_out)), "_rest")
    return distinct_by_month(valid).select(*CLEAN_COLUMNS)


def valid_rows_frame(feed: DataFrame, *more: str) -> DataFrame:
    """Valid feed rows in the clean layout and the columns ``more``, repeats not removed."""
    valid = with_day(feed).where(F.col("_day").isNotNull())
    return valid.select(*[F.col("_day").alias("flt_date") if c == "flt_date" else F.col(c) for c in CLEAN_COLUMNS], *more)


def rejects_frame(feed: DataFrame) -> DataFrame:
    """Feed rows without a valid flight day, with the reason; repeats kept."""
    bad = with_day(feed).where(F.col("_day").isNull())
    reason = F.when(is_blank(F.col("flt_date")), F.lit("missing_date")).otherwise(F.lit("bad_date"))
    return bad.select(
        "apt_icao", F.col("flt_date").alias("flt_date_text"), "year", "month_num", "reported_at", reason.alias("reason")
    )


# ---------------------------------------------------------------- current rows


def _preference() -> list[Column]:
    """Tie-break on counts: larger first, NULL lowest (made explicit with flags)."""
    keys = []
    for c in ["flt_tot_1", "flt_dep_1", "flt_arr_1"]:
        keys.extend([F.col(c).isNotNull(), F.col(c)])
    return keys


def current_order() -> list[Column]:
    """Preference among rows of one airport and day, best first.

    Latest ``reported_at``, then the largest ``flt_tot_1``, ``flt_dep_1`` and
    ``flt_arr_1`` with NULL lowest; the remaining columns only make the choice
    deterministic when rows tie on all of these.
    """
    keys = [F.col("reported_at").desc()]
    keys += [F.col(c).desc_nulls_last() for c in ["flt_tot_1", "flt_dep_1", "flt_arr_1"]]
    keys += [F.col(c).desc_nulls_last() for c in ["apt_name", "state_name", "flt_dep_ifr_2", "flt_arr_ifr_2", "flt_tot_ifr_2"]]
    return keys


def current_rows_frame(valid: DataFrame, keys: Sequence[str] = AIRPORT_DAY) -> DataFrame:
    """One current row per airport and day (or other ``keys``), chosen by :func:`current_order`.

    A window partitioned by airport and day holds the few deliveries of one
    day, so it is bounded whatever the skew of states or airports; the choice
    depends only on the rows, not on their arrival order or batching.
    """
    w = Window.partitionBy(*keys).orderBy(*current_order())
    ranked = valid.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(*CLEAN_COLUMNS)


def versions_frame(published: DataFrame) -> DataFrame:
    """Every version of each airport day's counts with the time span in which it was current.

    ``published`` has one row per :data:`PUBLICATION`. A publication that
    repeats the counts before it is no version of its own.
    """
    counts = ["flt_dep_1", "flt_arr_1", "flt_tot_1"]
    in_order = Window.partitionBy(*AIRPORT_DAY).orderBy("reported_at")
    held = F.struct(*counts)
    changed = published.withColumn("_new", ~F.lag(held).over(in_order).eqNullSafe(held)).where("_new")
    return changed.select(
        *AIRPORT_DAY, F.row_number().over(in_order).alias("version"), *counts,
        F.col("reported_at").alias("valid_from"), F.lead("reported_at").over(in_order).alias("valid_to"),
    )


def first_and_current_frame(clean: DataFrame) -> DataFrame:
    """Per airport and day, ``flt_tot_1`` of the first and of the current row."""
    first_key = [F.col("reported_at")]
    for c in ["flt_tot_1", "flt_dep_1", "flt_arr_1"]:
        first_key.extend([F.col(c).isNull(), -F.col(c)])
    first = F.min(F.struct(*first_key, F.col("flt_tot_1").alias("_tot")))
    current = F.max(F.struct(F.col("reported_at"), *_preference(), F.col("flt_tot_1").alias("_tot")))
    return clean.groupBy("apt_icao", "flt_date").agg(
        first.getField("_tot").alias("first_tot"), current.getField("_tot").alias("current_tot")
    )


# ---------------------------------------------------------------- rollups


def monthly_by_name_frame(current: DataFrame) -> DataFrame:
    """Monthly total flights per airport name (the forecast series)."""
    return current.groupBy("apt_name", month_start(F.col("flt_date")).alias("flt_date")).agg(
        F.sum("flt_tot_1").alias("tot")
    )


def _monthly_by_code(current: DataFrame) -> DataFrame:
    return current.groupBy("apt_icao", month_start(F.col("flt_date")).alias("month")).agg(
        F.sum("flt_tot_1").alias("flights")
    )


def common_start_panel_frame(current: DataFrame, materialise: bool = True) -> DataFrame:
    """Monthly airport panel from the latest first month of any airport.

    The panel is read twice, by the scalar start and by the trim; with
    ``materialise`` the rollup (airports x months) is checkpointed once so the
    feed behind it is read once.
    """
    monthly = _monthly_by_code(current)
    if materialise:
        monthly = monthly.checkpoint(eager=True)
    start = monthly.groupBy("apt_icao").agg(F.min("month").alias("_first")).agg(F.max("_first")).scalar()
    return monthly.where(F.col("month") >= start).withColumn("common_start", start)


def name_history_frame(clean: DataFrame) -> DataFrame:
    """Every name an airport code was reported under, with its validity span."""
    spans = clean.groupBy("apt_icao", "apt_name").agg(
        F.min("flt_date").alias("valid_from"),
        F.max("flt_date").alias("valid_to"),
        F.countDistinct("flt_date").alias("days"),
    )
    seq = F.row_number().over(Window.partitionBy("apt_icao").orderBy("valid_from", "apt_name"))
    return spans.select("apt_icao", "apt_name", seq.alias("name_seq"), "valid_from", "valid_to", "days")


def feed_quality_frame(feed: DataFrame, late_days: int = 30) -> DataFrame:
    """Rows, repeats, invalid days, late rows and corrections per publication month.

    Rows are shuffled once, by airport and day, with a digest in place of all other columns.
    """
    keys = ["apt_icao", "_day", "reported_at", "_row"]
    rows = with_day(feed).withColumn("_row", row_digest(FEED_COLUMNS)).select(*keys)
    groups = rows.repartition("apt_icao", "_day").groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    valid = F.col("_day").isNotNull()
    earliest = F.min(F.when(valid, F.col("reported_at"))).over(Window.partitionBy("apt_icao", "_day"))
    flagged = groups.withColumn(
        "_late", valid & (F.datediff(F.to_date("reported_at"), F.col("_day")) > late_days)
    ).withColumn("_correction", valid & (F.col("reported_at") > earliest))
    return flagged.groupBy(month_start(F.col("reported_at")).alias("report_month")).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("repeats"),
        F.sum(F.when(~valid, F.col("_n")).otherwise(0)).alias("bad_date"),
        F.count(F.when(F.col("_late"), True)).alias("late"),
        F.count(F.when(F.col("_correction"), True)).alias("corrections"),
    )


def _against_base_year(monthly: DataFrame, key: str, base_year: int, from_year: int) -> DataFrame:
    """Monthly ``tot`` per ``key`` from ``from_year`` on beside the same calendar month of ``base_year``.

    The base value comes from a window over the rollup partitioned by key and
    calendar month (one row per year in each partition), so the feed behind
    the rollup is read once rather than once per side of a self-join.
    """
    same_month = Window.partitionBy(key, F.month("month"))
    in_base = (F.year("month") == base_year) & F.col(key).isNotNull()
    with_base = monthly.withColumn("base", F.max(F.when(in_base, F.col("tot"))).over(same_month))
    recent = with_base.where(F.year("month") >= from_year)
    return recent.select(key, "month", "tot", "base", percent(F.col("tot"), F.col("base")).alias("recovery"))


def recovery_frame(current: DataFrame, base_year: int = 2019, from_year: int = 2020) -> DataFrame:
    """Monthly flights per airport from ``from_year`` on against the same month of ``base_year``."""
    monthly = _monthly_by_code(current).withColumnRenamed("flights", "tot")
    return _against_base_year(monthly, "apt_icao", base_year, from_year)


def state_recovery_frame(current: DataFrame, base_year: int = 2019, from_year: int = 2020) -> DataFrame:
    """Monthly flights per state from ``from_year`` on against the same month of ``base_year``.

    A state's month sums the current rows of all its airports, so airports
    that stopped or started reporting move the state figure as they do traffic.
    """
    monthly = current.groupBy("state_name", month_start(F.col("flt_date")).alias("month")).agg(
        F.sum("flt_tot_1").alias("tot")
    )
    return _against_base_year(monthly, "state_name", base_year, from_year)


def ifr_share_frame(current: DataFrame) -> DataFrame:
    """Monthly instrument-flight share over days reporting both counts."""
    both = current.where(F.col("flt_tot_ifr_2").isNotNull() & F.col("flt_tot_1").isNotNull())
    monthly = both.groupBy("apt_icao", month_start(F.col("flt_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("flt_tot_ifr_2").alias("ifr"),
        F.sum("flt_tot_1").alias("tot"),
    )
    return monthly.withColumn("ifr_share", percent(F.col("ifr"), F.col("tot")))


def top_airports_frame(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest airports per state and year (a top-k report)."""
    yearly = current.groupBy("state_name", F.year("flt_date").alias("year"), "apt_icao").agg(
        F.sum("flt_tot_1").alias("tot")
    ).where(F.col("tot").isNotNull())
    rank = F.row_number().over(Window.partitionBy("state_name", "year").orderBy(F.col("tot").desc(), "apt_icao"))
    return yearly.withColumn("rank", rank).where(F.col("rank") <= k).select("state_name", "year", "rank", "apt_icao", "tot")


def airport_count_approx_frame(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct airports per state and month (HyperLogLog++ sketch)."""
    return clean.groupBy("state_name", month_start(F.col("flt_date")).alias("month")).agg(
        F.approx_count_distinct("apt_icao", rsd).alias("airports")
    )


def daily_quantiles_approx_frame(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of airport daily flights per state and year."""
    values = current.where(F.col("flt_tot_1").isNotNull())
    q = F.percentile_approx("flt_tot_1", [0.5, 0.9], accuracy)
    agg = values.groupBy("state_name", F.year("flt_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "state_name", "year", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def restatements_frame(clean: DataFrame) -> DataFrame:
    """Monthly totals as first published against current totals, where they differ."""
    days = first_and_current_frame(clean)
    changed = ~F.col("first_tot").eqNullSafe(F.col("current_tot"))
    monthly = days.groupBy("apt_icao", month_start(F.col("flt_date")).alias("month")).agg(
        F.sum("first_tot").alias("first_tot"),
        F.sum("current_tot").alias("current_tot"),
        F.count(F.when(changed, True)).alias("changed_days"),
    )
    differ = ~F.col("first_tot").eqNullSafe(F.col("current_tot"))
    return monthly.where(differ).select(
        "apt_icao", "month", "first_tot", "current_tot",
        (F.col("current_tot") - F.col("first_tot")).alias("diff"), "changed_days",
    )


def state_monthly_frame(current: DataFrame) -> DataFrame:
    """Monthly flights per state with distinct airports and a thousands label."""
    monthly = current.groupBy("state_name", month_start(F.col("flt_date")).alias("month")).agg(
        F.sum("flt_tot_1").alias("flights"), F.countDistinct("apt_icao").alias("airports")
    )
    return monthly.withColumn("flights_label", thousands(F.col("flights")))


def share_of_state_frame(current: DataFrame) -> DataFrame:
    """Each airport's percentage of its state's monthly flights."""
    monthly = current.groupBy("apt_icao", "state_name", month_start(F.col("flt_date")).alias("month")).agg(
        F.sum("flt_tot_1").alias("flights")
    )
    state_sum = F.sum("flights").over(Window.partitionBy("state_name", "month"))
    return monthly.withColumn("share", percent(F.col("flights"), state_sum))


def growth_between_years_frame(current: DataFrame, base: int = 2019, end: int = 2021) -> DataFrame:
    """Percentage change of yearly flights per airport between two years."""
    years = current.where(F.year("flt_date").isin(base, end))
    sums = years.groupBy("apt_icao").agg(
        F.sum(F.when(F.year("flt_date") == base, F.col("flt_tot_1"))).alias("flights_base"),
        F.sum(F.when(F.year("flt_date") == end, F.col("flt_tot_1"))).alias("flights_end"),
    )
    kept = sums.where(F.col("flights_end").isNotNull() & F.col("flights_base").isNotNull() & (F.col("flights_base") != 0))
    return kept.withColumn("growth_pct", pct_change(F.col("flights_base"), F.col("flights_end")))


def running_total_frame(current: DataFrame) -> DataFrame:
    """Year-to-date cumulative flights per airport, day by day."""
    rows = current.select("apt_icao", "flt_date", "flt_tot_1").withColumn("_year", F.year("flt_date"))
    return running_total(rows, "flt_tot_1", ["apt_icao", "_year"], ["flt_date"], "running_total").drop("_year")


def daily_change_frame(current: DataFrame) -> DataFrame:
    """Change in flights from each airport's previous reported day."""
    w = Window.partitionBy("apt_icao").orderBy("flt_date")
    rows = current.select("apt_icao", "flt_date", "flt_tot_1")
    return rows.select(
        "apt_icao",
        "flt_date",
        "flt_tot_1",
        (F.col("flt_tot_1") - F.lag("flt_tot_1").over(w)).alias("change"),
        F.datediff(F.col("flt_date"), F.lag("flt_date").over(w)).alias("days_since"),
    )


# ---------------------------------------------------------------- jobs


def unusual_days_frame(current: DataFrame, weeks: int = 8, least_weeks: int = 5) -> DataFrame:
    """Days whose total lies outside the same weekday of the last ``weeks`` by more than their range.

    ``state_airports`` counts the airports of the state that break the same
    way that day: one points to a local fault, many to a wider event.
    """
    day = F.datediff("flt_date", F.lit("1970-01-01").cast("date"))
    known = current.where(F.col("flt_tot_1").isNotNull()).withColumn("_day", day)
    before = Window.partitionBy("apt_icao", F.pmod("_day", F.lit(7))).orderBy("_day").rangeBetween(-7 * weeks, -7)
    judged = known.select(
        "apt_icao", "flt_date", "state_name", "flt_tot_1", F.count("flt_tot_1").over(before).alias("_weeks"),
        F.min("flt_tot_1").over(before).alias("usual_low"), F.max("flt_tot_1").over(before).alias("usual_high"),
    ).where(F.col("_weeks") >= least_weeks)
    low, high, total = (F.col(c) for c in ("usual_low", "usual_high", "flt_tot_1"))
    kind = F.when(total - high > high - low, F.lit("high")).when(low - total > high - low, F.lit("low"))
    found = judged.drop("_weeks").withColumn("kind", kind).where(F.col("kind").isNotNull())
    return found.withColumn("state_airports", F.count(F.lit(1)).over(Window.partitionBy("state_name", "flt_date", "kind")))


def encode_levels_frame(clean: DataFrame, levels: dict[str, DataFrame]) -> DataFrame:
    """Feed rows with the texts of each column of ``levels`` replaced by their level."""
    for column, table in levels.items():
        clean = clean.join(table, column)
    return clean.select(*(f"{column}_ord" for column in levels), "flt_date", "flt_tot_1", "reported_at")


def restore_listing_frame(lines: DataFrame) -> DataFrame:
    """A printed listing as a table again, with the flights ``carried`` from line to line.

    ``lines`` has ``line``, ``day`` and ``flt_tot_1``, and ``apt_icao`` and ``month`` only where they change.
    """
    filled = carry_down(lines, "line", ["apt_icao", "month"], {"flt_tot_1": "carried"})
    return filled.select("line", "apt_icao", F.date_add("month", F.col("day") - 1).alias("flt_date"), "flt_tot_1", "carried")


def load_flight_deliveries(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Load CSV deliveries of the feed, whatever the case and order of their columns.

    Deliveries with faulty headers add no rows; they are stored with the
    reason (by default below the session's checkpoint location).
    """
    rows, refused = load_deliveries(spark, folder, FEED_SCHEMA)
    replace_table(refused, table_root or f"{work_root(spark)}/tables/refused_deliveries")
    return rows


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_rows_frame(valid_rows_frame(read_feed(spark, base_dir)))


def flight_ingest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Parse, deduplicate and store the feed partitioned by month; quarantine bad days.

    Writes the clean table and the quarantine as new versions under
    ``table_root`` (default: the session's checkpoint location) and returns
    the clean table read back. A rerun replaces the visible versions, so the
    table is unchanged by rerunning on the same input.
    """
    root = table_root or f"{work_root(spark)}/tables"
    feed = read_feed(spark, base_dir)
    replace_table(rejects_frame(feed), f"{root}/flight_rejects")
    clean = clean_frame(feed).withColumn("month", month_start(F.col("flt_date")))
    stored = replace_table(clean, f"{root}/flight_clean", partition_by=["month"], gathered=True)
    return stored.drop("month")


def flight_rejects(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the quarantine of rows without a valid day and return it read back."""
    root = table_root or f"{work_root(spark)}/tables"
    return replace_table(rejects_frame(read_feed(spark, base_dir)), f"{root}/flight_rejects")


def airport_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flights per airport name from the current rows."""
    return monthly_by_name_frame(_current(spark, base_dir))


def monthly_totals_sink(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Write monthly airport totals as Parquet, one folder per airport name, and read back.

    Each run writes a new version that replaces the job's earlier output;
    names with spaces, accents, commas or slashes come back exactly.
    """
    root = table_root or f"{work_root(spark)}/tables/monthly_totals_sink"
    return replace_table(monthly_by_name_frame(_current(spark, base_dir)), root, partition_by=["apt_name"])


def airport_common_start_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly panel trimmed to the common start month."""
    return common_start_panel_frame(_current(spark, base_dir))


def airport_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name history of each airport code."""
    return name_history_frame(valid_rows_frame(read_feed(spark, base_dir)))


def feed_quality_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery quality of the feed per publication month."""
    return feed_quality_frame(read_feed(spark, base_dir))


def airport_recovery_vs_2019(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flights from 2020 on as a percentage of the same month of 2019."""
    return recovery_frame(_current(spark, base_dir))


def state_monthly_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly state flights from 2020 on as a percentage of the same month of 2019."""
    return state_recovery_frame(_current(spark, base_dir))


def airport_ifr_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly instrument-flight share per airport."""
    return ifr_share_frame(_current(spark, base_dir))


def state_top_airports(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five busiest airports per state and year."""
    return top_airports_frame(_current(spark, base_dir), k)


def state_airport_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting airports per state and month."""
    return airport_count_approx_frame(valid_rows_frame(read_feed(spark, base_dir)))


def state_daily_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily flights per state and year."""
    return daily_quantiles_approx_frame(_current(spark, base_dir))


def airport_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months whose totals changed between first publication and now."""
    return restatements_frame(valid_rows_frame(read_feed(spark, base_dir)))


def state_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flights per state with a printed label."""
    return state_monthly_frame(_current(spark, base_dir))


def airport_share_of_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport share of its state's monthly flights."""
    return share_of_state_frame(_current(spark, base_dir))


def airport_growth_between_years(spark: SparkSession, base_dir: str, base: int = 2019, end: int = 2021) -> DataFrame:
    """Growth of yearly flights per airport between two years."""
    return growth_between_years_frame(_current(spark, base_dir), base, end)


def airport_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date cumulative flights per airport."""
    return running_total_frame(_current(spark, base_dir))


def airport_daily_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change per airport."""
    return daily_change_frame(_current(spark, base_dir))


def flight_unusual_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which an airport's flights lie far outside its recent weeks."""
    return unusual_days_frame(_current(spark, base_dir))


def flight_level_encoding(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """The clean feed with airport codes, airport names and states as ordered levels found in the data.

    Each column's levels are stored with their texts under its name (by
    default below the session's checkpoint location), so that rows can be decoded.
    """
    root = table_root or f"{work_root(spark)}/tables/flight_levels"
    clean = clean_frame(read_feed(spark, base_dir))
    levels = {c: replace_table(infer_levels(clean, c, f"{c}_ord"), f"{root}/{c}") for c in ("apt_icao", "apt_name", "state_name")}
    return encode_levels_frame(clean, levels)
