"""Incremental jobs over the daily airport feed with Structured Streaming.

The feed arrives as files in a folder. Each job reads that folder as a stream
with the declared feed schema, keeps its progress in a checkpoint, and writes
each micro-batch at most once into a batch log (see
:mod:`panelkit.sources.sinks`), so stops, restarts and replays neither lose
nor double rows.

* :func:`ingest_stream` -- clean table and quarantine. Exact repeats are
  dropped across batches by anti-joining each batch's row keys with the keys
  already stored for the months the batch touches, whose folders alone are read, so the table itself is the
  deduplication state: it lives on shared storage and grows with the data,
  not in executor memory.
* :func:`upsert_stream` -- merge deliveries into the current-row table. Each
  batch appends its per-key best rows; readers reduce the latest snapshot and the
  batches after it with the same associative ``max`` as the batch job, so replays and arrival order cannot
  change the result.
* :func:`closing_totals_stream` -- rollups that close a period a fixed time
  after it ends (months 45 days after, days 7 days after). Each batch stores
  the current row of each still-open day (at most the days of the lateness window)
  for the next one, until a publication after the day's close has been seen; each closed
  period is aggregated and appended once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.dates import month_start
from panelkit.plans.flights import (
    AIRPORT_DAY,
    CLEAN_COLUMNS,
    FEED_COLUMNS,
    FEED_SCHEMA,
    PUBLICATION,
    current_rows_frame,
    distinct_by_month,
    rejects_frame,
    row_digest,
    valid_rows_frame,
    versions_frame,
    with_day,
)
from panelkit.sources.sinks import last_committed_batch, read_batches, write_batch_once

ROW_KEY = "_row_key"


def read_feed_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed folder as a stream with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- clean table


CLEAN_STORED_SCHEMA = T.StructType(
    [f for f in FEED_SCHEMA.fields if f.name in CLEAN_COLUMNS and f.name != "flt_date"]
    + [T.StructField("flt_date", T.DateType()), T.StructField(ROW_KEY, T.BinaryType()), T.StructField("month", T.DateType())]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("apt_icao", T.StringType()),
        T.StructField("flt_date_text", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _ingest_batch(clean_root: str, reject_root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_once(rejects_frame(batch), reject_root, batch_id)
        keyed = valid_rows_frame(batch.withColumn(ROW_KEY, row_digest(FEED_COLUMNS)), ROW_KEY)
        if last_committed_batch(spark, clean_root) in (None, batch_id):  # nothing to compare with
            write_batch_once(distinct_by_month(keyed), clean_root, batch_id, partition_by=["month"], gathered=True)
            return
        rows = keyed.withColumn("month", month_start(F.col("flt_date")))
        months = [str(r["month"]) for r in rows.select("month").distinct().collect()]
        stored = read_batches(
            spark, clean_root, CLEAN_STORED_SCHEMA, exclude=batch_id, partition_by=["month"], only={"month": months}
        )
        distinct = rows.repartition("month", ROW_KEY).distinct()
        fresh = distinct.join(stored.select("month", ROW_KEY), ["month", ROW_KEY], "left_anti")
        write_batch_once(fresh, clean_root, batch_id, partition_by=["month"])

    return handle


def ingest_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the streaming ingest until the folder is consumed; return the clean table.

    ``work_dir`` holds the checkpoint, the clean table (partitioned by month of
    ``flt_date``) and the quarantine. Running again with the same ``work_dir``
    resumes where the last run stopped.
    """
    clean_root, reject_root = f"{work_dir}/clean", f"{work_dir}/rejects"
    stream = read_feed_stream(spark, source_dir, glob, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(_ingest_batch(clean_root, reject_root)), f"{work_dir}/checkpoint")
    return read_clean(spark, work_dir)


def read_clean(spark: SparkSession, work_dir: str) -> DataFrame:
    """The clean table written by :func:`ingest_stream`, in the clean layout."""
    return read_batches(spark, f"{work_dir}/clean", CLEAN_STORED_SCHEMA, partition_by=["month"]).select(*CLEAN_COLUMNS)


def read_rejects(spark: SparkSession, work_dir: str) -> DataFrame:
    """The quarantine written by :func:`ingest_stream`."""
    return read_batches(spark, f"{work_dir}/rejects", REJECT_SCHEMA)


# ---------------------------------------------------------------- current rows


CURRENT_SCHEMA = T.StructType(
    [f if f.name != "flt_date" else T.StructField("flt_date", T.DateType()) for f in FEED_SCHEMA.fields if f.name in CLEAN_COLUMNS]
)


def compact_current_rows(spark: SparkSession, work_dir: str, batch_id: int, keys: Sequence[str] = AIRPORT_DAY) -> bool:
    """Reduce all merged deliveries up to ``batch_id`` to one snapshot, which readers then start from.

    A snapshot counts once it is complete. Until then, and if it is broken off, readers use
    the one before; the deliveries stay where they are.
    """
    return write_batch_once(read_current_rows(spark, work_dir, keys), f"{work_dir}/snapshots", batch_id)


def _merge_batch(work_dir: str, compact_every: int, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = with_day(batch).where(F.col("_day").isNotNull())
        rows = valid.select(*[F.col("_day").alias("flt_date") if c == "flt_date" else F.col(c) for c in CLEAN_COLUMNS])
        write_batch_once(current_rows_frame(rows, keys), f"{work_dir}/merged", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_current_rows(batch.sparkSession, work_dir, batch_id, keys)

    return handle


def upsert_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
    keys: Sequence[str] = AIRPORT_DAY,
) -> DataFrame:
    """Merge every delivery of the feed folder into the current-row table.

    Each delivery contributes its best row per airport and day; the table read
    back keeps the best of all deliveries, so merging a delivery twice or in
    another order changes nothing. Every ``compact_every`` deliveries the table is
    reduced to a snapshot, so reads do not slow down with its age. Returns the current rows,
    one per airport and day or per other ``keys``, which must stay the same for one ``work_dir``.
    """
    stream = read_feed_stream(spark, source_dir, glob, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(_merge_batch(work_dir, compact_every, keys)), f"{work_dir}/checkpoint")
    return read_current_rows(spark, work_dir, keys)


def read_current_rows(spark: SparkSession, work_dir: str, keys: Sequence[str] = AIRPORT_DAY) -> DataFrame:
    """One current row per airport and day (or other ``keys``) over all merged deliveries."""
    snapshot = last_committed_batch(spark, f"{work_dir}/snapshots")
    merged = read_batches(spark, f"{work_dir}/merged", CURRENT_SCHEMA, after=snapshot)
    if snapshot is not None:
        merged = merged.unionByName(read_batches(spark, f"{work_dir}/snapshots", CURRENT_SCHEMA, after=snapshot - 1))
    return current_rows_frame(merged.select(*CLEAN_COLUMNS), keys)


# ---------------------------------------------------------------- closing rollups

_OPEN_DAY = T.StructType(
    [
        T.StructField("apt_icao", T.StringType()),
        T.StructField("flt_date", T.DateType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("flt_tot_1", T.LongType()),
        T.StructField("flt_dep_1", T.LongType()),
        T.StructField("flt_arr_1", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)
_SEEN = T.StructType([_OPEN_DAY["reported_at"]])


def _with_month(days: DataFrame) -> DataFrame:
    return days.withColumn("month", month_start(F.col("flt_date")))


def _current_days(rows: DataFrame) -> DataFrame:
    """The current row of each airport and day, with its month: latest publication, then larger counts (NULL lowest).

    An airport's month stays together, so that totals by ``apt_icao`` and ``month`` need no further shuffle.
    """
    order = [F.col(c).desc_nulls_last() for c in ("reported_at", "flt_tot_1", "flt_dep_1", "flt_arr_1", "state_name")]
    gathered = _with_month(rows).repartition("apt_icao", "month")
    ranked = gathered.withColumn("_rank", F.row_number().over(Window.partitionBy("apt_icao", "month", "flt_date").orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def _closing_batch(
    work_dir: str, close_after: Callable[[F.Column], F.Column], rollup: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A replayed batch starts from what the one before it left, like the first attempt.
        before = {"exclude": batch_id, "after": batch_id - 2}
        seen = read_batches(spark, f"{work_dir}/seen", _SEEN, **before)
        times = [df.agg(F.max("reported_at")).first()[0] for df in (seen, batch)]
        latest = max((t for t in times if t is not None), default=None)
        write_batch_once(spark.createDataFrame([(latest,)], _SEEN), f"{work_dir}/seen", batch_id)

        def closed_by(time: dt.datetime | None) -> F.Column:
            passed = close < F.lit(None if time is None else str(time)).cast("timestamp_ntz").cast("timestamp")
            return F.coalesce(passed, F.lit(False))

        close = close_after(F.col("flt_date"))
        valid = batch.where(F.col("flt_date").isNotNull())
        counted = valid.where((F.col("reported_at").cast("timestamp") < close) & ~closed_by(times[0]))
        days = counted.unionByName(read_batches(spark, f"{work_dir}/open", _OPEN_DAY, **before))
        write_batch_once(rollup(_current_days(days.where(closed_by(latest)))), f"{work_dir}/closed", batch_id)
        write_batch_once(_current_days(days.where(~closed_by(latest))).drop("month"), f"{work_dir}/open", batch_id)

    return handle


def open_days(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current rows of the days whose periods the latest batch left open."""
    latest = last_committed_batch(spark, f"{work_dir}/open")
    return read_batches(spark, f"{work_dir}/open", _OPEN_DAY, after=None if latest is None else latest - 1)


def closing_totals_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    close_after: Callable[[F.Column], F.Column],
    rollup: Callable[[DataFrame], DataFrame],
    out_schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the feed, keep rows published before their period closes, pick the
    current row per airport and day, and append each closed period's rollup once.

    The result also has the periods still open, as they stand; those are worked out when it is read.

    ``rollup`` gets the current rows with their ``month``.
    ``close_after(flt_date)`` gives the close timestamp of a row's period;
    rows published at or after it are dropped as too late. The stream must
    arrive in publication order: a period is closed and emitted once any
    publication after its close has been seen, late ones included.
    """
    stream = read_feed_stream(spark, source_dir, glob, max_files_per_trigger)
    # A batch reads whatever the stream selects, each time that it is used: so only the needed columns, days parsed.
    # Rows without a valid day stay, since their publications count as seen.
    dated = with_day(stream).withColumn("flt_date", F.col("_day")).select(*_OPEN_DAY.names)
    _run(dated.writeStream.foreachBatch(_closing_batch(work_dir, close_after, rollup)), f"{work_dir}/checkpoint")
    return read_batches(spark, f"{work_dir}/closed", out_schema).unionByName(rollup(_with_month(open_days(spark, work_dir))))


def month_close(days_after: int = 45) -> Callable[[F.Column], F.Column]:
    """Close of a flight month: first day of the next month plus ``days_after`` days."""
    return lambda day: F.date_add(F.add_months(F.trunc(day, "month"), 1), days_after).cast("timestamp")


def day_close(days_after: int = 7) -> Callable[[F.Column], F.Column]:
    """Close of a flight day: midnight ending the ``days_after``-th day after it."""
    return lambda day: F.date_add(day, days_after + 1).cast("timestamp")


MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("apt_icao", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("flights", T.LongType()),
        T.StructField("days", T.LongType()),
    ]
)
STATE_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("flt_date", T.DateType()),
        T.StructField("flights", T.LongType()),
        T.StructField("airports", T.LongType()),
    ]
)


def monthly_rollup(closed: DataFrame) -> DataFrame:
    """Flights and reporting days per airport code and closed month."""
    return closed.groupBy("apt_icao", "month").agg(
        F.sum("flt_tot_1").alias("flights"), F.count(F.lit(1)).alias("days")
    )


def state_daily_rollup(closed: DataFrame) -> DataFrame:
    """Flights and reporting airports per state and closed day."""
    return closed.groupBy("state_name", "flt_date").agg(
        F.sum("flt_tot_1").alias("flights"), F.count(F.lit(1)).alias("airports")
    )


# ---------------------------------------------------------------- jobs

def _feed_path(base_dir: str) -> str:
    """The feed table, be it one file or a folder of them."""
    return f"{base_dir}/flight_counts.parquet*"


def _work_dir(spark: SparkSession, job: str, work_dir: str | None) -> str:
    from panelkit.session import new_run_dir

    return work_dir or new_run_dir(spark, job)


def flight_stream_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed table of ``base_dir`` into the clean table and quarantine.

    Without ``work_dir`` each call starts a fresh run under the session's
    checkpoint location; pass the same ``work_dir`` to resume a stopped run.
    """
    return ingest_stream(spark, _feed_path(base_dir), _work_dir(spark, "flight_stream_ingest", work_dir))


def flight_latest_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge the feed's deliveries into the table of current rows per airport and day."""
    return upsert_stream(spark, _feed_path(base_dir), _work_dir(spark, "flight_latest_upsert", work_dir))


def flight_version_history(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every published version of each airport day, so that any past state of the feed can be reported again.

    Each delivery is merged into the stored publications. All of them are kept, also
    those that changed nothing: a late row may come to lie before them and make them a version.
    """
    root = _work_dir(spark, "flight_version_history", work_dir)
    return versions_frame(upsert_stream(spark, _feed_path(base_dir), root, keys=PUBLICATION))


def flight_stream_monthly(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming monthly flights per airport code; a month closes 45 days after it ends."""
    return closing_totals_stream(
        spark, _feed_path(base_dir), _work_dir(spark, "flight_stream_monthly", work_dir), month_close(45),
        monthly_rollup, MONTHLY_SCHEMA,
    )


def state_daily_stream_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming daily flights per state; a day closes seven days after it ends."""
    return closing_totals_stream(
        spark, _feed_path(base_dir), _work_dir(spark, "state_daily_stream_totals", work_dir), day_close(7),
        state_daily_rollup, STATE_DAILY_SCHEMA,
    )
