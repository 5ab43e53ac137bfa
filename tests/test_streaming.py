"""Streaming jobs on feeds built here, with restarts between deliveries.

Airport codes, names and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelkit.plans import employment as emp
from panelkit.plans.flights import FEED_SCHEMA, clean_frame, current_rows_frame, valid_rows_frame
from panelkit.sources.csv import EMPLOYMENT_SCHEMA
from panelkit.sources.sinks import last_committed_batch, read_batches
from panelkit.streaming import feed
from panelkit.streaming.reports import append_reports_stream


def _row(icao, day_text, tot, reported, state="S1", name=None):
    day = dt.date(2019, 1, 1)
    return (day.year, day.month, "JAN", day_text, icao, name or f"Port {icao}", state, tot, tot, tot,
            None, None, None, f"{name or 'Port ' + icao} ({icao})", reported)


T0 = dt.datetime(2019, 1, 2, 6, 0)
DELIVERIES = [
    [_row("AAAA", "2019-01-01", 10, T0), _row("AAAA", "2019-01-01", 10, T0), _row("BBBB", "2019/01/01", 5, T0),
     _row("CCCC", "01.01.2019", 3, T0), _row("CCCC", None, 3, T0)],
    [_row("AAAA", "2019-01-01", 10, T0), _row("AAAA", "2019-01-01", 12, T0 + dt.timedelta(days=3)),
     _row("BBBB", "20190102", None, T0 + dt.timedelta(days=1))],
    [_row("BBBB", "2019-01-01", 99, T0 - dt.timedelta(hours=1)), _row("AAAA", "2019-02-30", 1, T0),
     _row("AAAA", "2019-01-02", 7, T0 + dt.timedelta(days=1))],
]


def _write(spark, folder, i):
    spark.createDataFrame(DELIVERIES[i], FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/delivery-{i}")


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _all(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], FEED_SCHEMA)


def test_ingest_stream_survives_restart_without_doubling(spark, scratch):
    src, work = f"{scratch}/feed", f"{scratch}/work"
    _write(spark, src, 0)
    _write(spark, src, 1)
    first = feed.ingest_stream(spark, f"{src}/*", work, max_files_per_trigger=1)
    assert first.count() == clean_frame(spark.createDataFrame(DELIVERIES[0] + DELIVERIES[1], FEED_SCHEMA)).count()
    _write(spark, src, 2)
    feed.ingest_stream(spark, f"{src}/*", work, max_files_per_trigger=1)
    final = feed.ingest_stream(spark, f"{src}/*", work, max_files_per_trigger=1)
    assert _as_set(final) == _as_set(clean_frame(_all(spark)))
    reasons = sorted(r["reason"] for r in feed.read_rejects(spark, work).collect())
    assert reasons == ["bad_date", "bad_date", "missing_date"]


def test_upsert_stream_keeps_latest_publication(spark, scratch):
    src, work = f"{scratch}/feed", f"{scratch}/work"
    for i in range(3):
        _write(spark, src, i)
    merged = feed.upsert_stream(spark, f"{src}/*", work, max_files_per_trigger=1)
    expected = current_rows_frame(valid_rows_frame(_all(spark)))
    assert _as_set(merged) == _as_set(expected)
    again = feed.upsert_stream(spark, f"{src}/*", work, max_files_per_trigger=1)
    assert _as_set(again) == _as_set(expected)
    tot = {(r["apt_icao"], r["flt_date"]): r["flt_tot_1"] for r in merged.collect()}
    assert tot[("AAAA", dt.date(2019, 1, 1))] == 12
    assert tot[("BBBB", dt.date(2019, 1, 1))] == 5


def test_any_past_state_can_be_reported_again(spark, scratch):
    """Whatever the order of deliveries, with late rows between stored versions and a delivery that comes twice."""
    rows = [_row("AAAA", "2019-01-01", tot, T0 + dt.timedelta(days=day)) for day, tot in ((0, 5), (1, 5), (2, 5), (3, None), (4, None), (5, 9), (5, 8))]
    late = [_row("AAAA", "2019-01-01", 7, T0 + dt.timedelta(hours=30)), _row("BBBB", "2019-01-01", 1, T0)]
    results = []
    for order in ((rows, late, rows), (late, rows[::-1])):
        src = f"{scratch}/feed-{len(results)}"
        for k, delivery in enumerate(order):
            spark.createDataFrame(delivery, FEED_SCHEMA).coalesce(1).write.parquet(f"{src}/{k}/flight_counts.parquet")
            history = feed.flight_version_history(spark, f"{src}/*", f"{src}-work")
        results.append(_as_set(history))
    assert results[0] == results[1] and [r[5] for r in results[0] if r[0] == "AAAA"] == [5, 7, 5, None, 9]
    everything = spark.createDataFrame(rows + late, FEED_SCHEMA)
    for hours in (0, 29, 30, 48, 80, 130):
        at = F.lit(T0 + dt.timedelta(hours=hours)).cast("timestamp_ntz")
        shown = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        current = current_rows_frame(valid_rows_frame(everything.where(F.col("reported_at") <= at)))
        columns = ["apt_icao", "flt_date", "flt_dep_1", "flt_arr_1", "flt_tot_1"]
        assert _as_set(shown.select(columns)) == _as_set(current.select(columns)), hours


def test_ingest_only_reads_the_months_of_a_batch(spark, scratch):
    src, work = f"{scratch}/feed", f"{scratch}/work"
    rows = [_row("AAAA", f"2019-{month:02}-01", month, dt.datetime(2019, 12, 1)) for month in range(1, 9)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{src}/d-0")
    feed.ingest_stream(spark, f"{src}/*", work)
    stored = read_batches(
        spark, f"{work}/clean", feed.CLEAN_STORED_SCHEMA, partition_by=["month"], only={"month": ["2019-03-01", "2031-01-01"]}
    )
    assert {r["flt_tot_1"] for r in stored.collect()} == {3} and all("month=2019-03-01" in f for f in stored.inputFiles())


def test_snapshots_change_nothing_even_if_broken_off(spark, scratch):
    src, work = f"{scratch}/feed", f"{scratch}/work"
    expected = _as_set(current_rows_frame(valid_rows_frame(_all(spark))))
    _write(spark, src, 0)
    _write(spark, src, 1)
    feed.upsert_stream(spark, f"{src}/*", work, max_files_per_trigger=1, compact_every=2)
    # A snapshot without its marker stands for one that was broken off.
    spark.createDataFrame([], feed.CURRENT_SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{work}/snapshots/batch-{9:012d}/attempt-broken"
    )
    _write(spark, src, 2)
    merged = feed.upsert_stream(spark, f"{src}/*", work, max_files_per_trigger=1, compact_every=2)
    assert _as_set(merged) == expected and last_committed_batch(spark, f"{work}/snapshots") == 1
    assert not any("/merged/batch-000000000000/" in f or "/merged/batch-000000000001/" in f for f in merged.inputFiles())


def test_monthly_stream_closes_months_and_drops_late_rows(spark, scratch):
    src, work = f"{scratch}/feed", f"{scratch}/work"
    batches = [
        [_row("AAAA", "2019-01-05", 10, dt.datetime(2019, 1, 6)), _row("AAAA", "2019-01-06", 4, dt.datetime(2019, 1, 7))],
        [_row("AAAA", "2019-01-05", 11, dt.datetime(2019, 2, 1)), _row("BBBB", "2019-01-09", 2, dt.datetime(2019, 2, 2))],
        # published after January's close (2019-03-17): too late, dropped
        [_row("AAAA", "2019-01-07", 50, dt.datetime(2019, 3, 20)), _row("AAAA", "2019-03-01", 1, dt.datetime(2019, 3, 21))],
        # far later publication that closes February and March
        [_row("CCCC", "2019-06-01", 1, dt.datetime(2019, 7, 1))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{src}/d-{i}")
    out = feed.closing_totals_stream(
        spark, f"{src}/*", work, feed.month_close(45), feed.monthly_rollup, feed.MONTHLY_SCHEMA, max_files_per_trigger=1
    )
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("AAAA", dt.date(2019, 1, 1), 15, 2),
        ("AAAA", dt.date(2019, 3, 1), 1, 1),
        ("BBBB", dt.date(2019, 1, 1), 2, 1),
        ("CCCC", dt.date(2019, 6, 1), 1, 1),  # still open
    ]
    spark.createDataFrame([_row("CCCC", "2019-06-02", 5, dt.datetime(2019, 7, 2))], FEED_SCHEMA).coalesce(1).write.parquet(f"{src}/d-9")
    again = feed.closing_totals_stream(
        spark, f"{src}/*", work, feed.month_close(45), feed.monthly_rollup, feed.MONTHLY_SCHEMA, max_files_per_trigger=1
    )
    assert sorted(tuple(r) for r in again.collect()) == [*got[:3], ("CCCC", dt.date(2019, 6, 1), 6, 2)]


def test_publications_without_a_valid_day_close_months_too(spark, scratch):
    rows = [_row("AAAA", "2019-01-05", 10, dt.datetime(2019, 1, 6)), _row("AAAA", None, 1, dt.datetime(2019, 4, 1))]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/0")
    feed.closing_totals_stream(
        spark, f"{scratch}/feed/*", f"{scratch}/work", feed.month_close(45), feed.monthly_rollup, feed.MONTHLY_SCHEMA
    )
    closed = read_batches(spark, f"{scratch}/work/closed", feed.MONTHLY_SCHEMA)
    assert _as_set(closed) == [("AAAA", dt.date(2019, 1, 1), 10, 1)]


def test_report_stream_appends_each_file_once(spark, scratch):
    # made-up report cells for two yearly files
    def cells(year, value):
        f = f"annual/{year}/r.xlsx"
        raw = [(5, 3, "G"), (6, 3, "Occ"), (7, 1, "TOTAL"), (8, 1, "Ind"), (8, 3, value),
               (9, 1, "Men"), (10, 1, "Ind"), (10, 3, value)]
        return [(f, "S", r, c, v) for r, c, v in raw]

    schema = "file string, sheet string, row_idx int, col_idx int, value string"
    history = spark.createDataFrame(
        [("Ind", "G", "Occ", "Men", 1000, 500, 2015), ("Ind", "G", "Occ", "TOTAL", 1000, 900, 2015)],
        "industry string, major_occupation string, minor_occupation string, race_gender string, "
        "industry_total bigint, employ_n bigint, year int",
    )
    src, work = f"{scratch}/cells", f"{scratch}/work"
    spark.createDataFrame(cells(2021, "4"), schema).coalesce(1).write.parquet(f"{src}/f-0")
    append_reports_stream(spark, f"{src}/*", history, work)
    spark.createDataFrame(cells(2022, "6.5"), schema).coalesce(1).write.parquet(f"{src}/f-1")
    append_reports_stream(spark, f"{src}/*", history, work)
    spark.createDataFrame(cells(2022, "6.5"), schema).coalesce(1).write.parquet(f"{src}/f-2")  # the same report again
    final = append_reports_stream(spark, f"{src}/*", history, work)
    all_cells = spark.createDataFrame(cells(2021, "4") + cells(2022, "6.5"), schema)
    expected = emp.append_frame(emp.report_long_frame(all_cells), history)
    assert _as_set(final) == _as_set(expected.select(*emp.EMPLOYMENT_COLUMNS))
    assert final.where(F.col("year") == 2022).collect()[0]["industry_total"] == 6000


def test_later_reports_of_a_year_raise_the_totals_of_earlier_rows(spark, scratch):
    """Two made-up reports of one year give the same table in either order, equal to the batch append."""
    def cells(file, value):
        raw = [(5, 3, "G"), (6, 3, "Occ"), (7, 1, "TOTAL"), (8, 1, "Ind"), (8, 3, value), (9, 1, "Men"), (10, 1, "Ind"), (10, 3, value)]
        return [(f"annual/2021/{file}.xlsx", "S", r, c, v) for r, c, v in raw]

    schema = "file string, sheet string, row_idx int, col_idx int, value string"
    history = spark.createDataFrame([("Ind", "G", "Occ", "Men", 1000, 500, 2015)], EMPLOYMENT_SCHEMA)
    parts = [cells("a", "4"), cells("b", "6")]
    expected = emp.append_frame(emp.report_long_frame(spark.createDataFrame(parts[0] + parts[1], schema)), history)
    for name, order in (("one", parts), ("other", parts[::-1])):
        for k, part in enumerate(order):
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch}/{name}/f-{k}")
            final = append_reports_stream(spark, f"{scratch}/{name}/*", history, f"{scratch}/{name}-work")
        assert _as_set(final) == _as_set(expected.select(*emp.EMPLOYMENT_COLUMNS))
        assert {r["industry_total"] for r in final.where("year = 2021").collect()} == {10_000}


def test_streams_read_a_feed_of_many_files(spark, data_root, scratch):
    """The same rows arrive from one file and from a folder of three."""
    base = str(data_root / "sf0.001")
    read = spark.read.parquet(f"{base}/flight_counts.parquet")
    read.repartition(3).write.parquet(f"{scratch}/flight_counts.parquet")
    for job in (feed.flight_stream_ingest, feed.flight_latest_upsert):
        one, many = job(spark, base), job(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_publications_a_microsecond_apart_are_no_repeats(spark, scratch):
    rows = [_row("AAAA", "2019-01-01", 10, T0 + dt.timedelta(microseconds=k)) for k in (0, 1, 1)]
    for name, order in (("one", [rows]), ("two", [rows[:1], rows])):
        for k, delivery in enumerate(order):
            spark.createDataFrame(delivery, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/{name}/{k}")
            found = feed.ingest_stream(spark, f"{scratch}/{name}/*", f"{scratch}/{name}-work")
        assert sorted(r["reported_at"].microsecond for r in found.collect()) == [0, 1]


def _out_of_order(spark, scratch, close, rollup, schema):
    """Totals of a day whose second airport is published earlier, but delivered later, than the first."""
    for k, row in enumerate([_row("AAAA", "2019-01-05", 10, dt.datetime(2019, 1, 8)), _row("BBBB", "2019-01-05", 4, dt.datetime(2019, 1, 6))]):
        spark.createDataFrame([row], FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{k}")
        out = feed.closing_totals_stream(spark, f"{scratch}/feed/*", f"{scratch}/work", close, rollup, schema)
    return sorted(tuple(r) for r in out.collect())


def test_open_days_of_states_take_rows_out_of_order(spark, scratch):
    found = _out_of_order(spark, scratch, feed.day_close(7), feed.state_daily_rollup, feed.STATE_DAILY_SCHEMA)
    assert found == [("S1", dt.date(2019, 1, 5), 14, 2)]


def test_open_months_take_rows_out_of_order(spark, scratch):
    found = _out_of_order(spark, scratch, feed.month_close(45), feed.monthly_rollup, feed.MONTHLY_SCHEMA)
    assert found == [("AAAA", dt.date(2019, 1, 1), 10, 1), ("BBBB", dt.date(2019, 1, 1), 4, 1)]
