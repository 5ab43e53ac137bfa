"""How often the feed's rows are shuffled."""

from panelkit.plans import flights
from panelkit.sources.sinks import write_version
from panelkit.streaming import feed


def test_distinct_rows_of_a_month_are_written_without_another_shuffle(spark, scratch):
    rows = [(2019, m, "M", f"2019-{m:02}-{d:02}", "AAAA", "A", "S", *[d] * 6, "A (AAAA)", None) for m in (1, 2) for d in range(1, 29)]
    clean = flights.clean_frame(spark.createDataFrame(rows * 2, flights.FEED_SCHEMA).repartition(6))
    path = write_version(clean.withColumn("month", flights.month_start(clean["flt_date"])), f"{scratch}/clean", ["month"], gathered=True)
    stored = spark.read.parquet(path)
    assert stored.count() == 56 and len(stored.inputFiles()) == 2


def test_delivery_quality_shuffles_rows_once(spark, capsys):
    flights.feed_quality_frame(spark.createDataFrame([], flights.FEED_SCHEMA)).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 2  # the rows, and their sums per month


def test_closing_months_shuffles_rows_once(spark, capsys):
    """The totals are added up where the current rows were chosen."""
    feed.monthly_rollup(feed._current_days(spark.createDataFrame([], feed._OPEN_DAY))).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1


def test_a_batch_reads_only_the_columns_of_open_days(spark, scratch, monkeypatch):
    batches = []
    monkeypatch.setattr(feed, "_closing_batch", lambda *settings: lambda batch, number: batches.append(batch.dtypes))
    spark.createDataFrame([], flights.FEED_SCHEMA).write.parquet(f"{scratch}/feed")
    feed.closing_totals_stream(
        spark, f"{scratch}/feed", f"{scratch}/work", feed.month_close(), feed.monthly_rollup, feed.MONTHLY_SCHEMA
    )
    assert batches == [[(f.name, f.dataType.simpleString()) for f in feed._OPEN_DAY]]
