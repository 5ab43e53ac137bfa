"""Counterfactual traffic forecasts for every airport series.

Monthly totals per airport name (from the current feed rows) are cut before the
pandemic, put on a regular monthly grid with gaps filled by zero, and forecast 28
months ahead by simple models: the series mean, a random walk with drift, or the
last year repeated. Held-out months choose the model of each airport. Actuals
and forecasts are then matched month by month to measure lost traffic.

A series has a few dozen months, so it is held as one array and each model is an
array expression; no Python runs per series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.numbers import percent
from panelkit.operators.timeseries import regular_series, series_gaps
from panelkit.plans.flights import current_rows_frame, monthly_by_name_frame, read_feed, valid_rows_frame
from panelkit.session import work_root
from panelkit.sources.sinks import replace_table

CUTOFF = dt.date(2020, 2, 1)
HORIZON = 28
HOLDOUT = 12
SEASON = 12
KEY = "apt_name"
#: Forecast models in order of preference when their held-out errors are equal.
MODELS = ("seasonal_naive", "drift", "mean")


def training_frame(monthly: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Regular monthly series per name before ``cutoff``: gaps are 0 and flagged."""
    before = monthly.where(F.col("flt_date") < F.lit(cutoff))
    return regular_series(before, KEY, "flt_date", "tot", fill=0, season=SEASON)


def series_frame(training: DataFrame) -> DataFrame:
    """One row per series: its ``last`` month and its ``values`` in order."""
    months = F.sort_array(F.collect_list(F.struct("t", "tot")))
    return training.groupBy(KEY).agg(F.max("flt_date").alias("last"), months.getField("tot").alias("values"))


def forecast(model: str, values: Column, horizon: int) -> Column:
    """Forecasts of the next ``horizon`` months as fractions (``over`` / ``under``), NULL if the series does not allow the model.

    The mean needs one value; the drift two months and no NULL; the repeated year twelve months.
    """
    n, steps = F.size(values).cast("bigint"), F.sequence(F.lit(1), F.lit(horizon))

    def fraction(over: Column, under: Column) -> Column:
        return F.struct(over.cast("bigint").alias("over"), under.cast("bigint").alias("under"))

    if model == "mean":
        known = F.filter(values, lambda y: y.isNotNull())
        total = F.aggregate(known, F.lit(0).cast("bigint"), lambda total, y: total + y)
        return F.when(F.size(known) > 0, F.transform(steps, lambda h: fraction(total, F.size(known))))
    if model == "drift":
        first, last = F.get(values, F.lit(0)), F.get(values, F.size(values) - 1)
        path = F.transform(steps, lambda h: fraction(last * (n - 1) + h * (last - first), n - 1))
        return F.when((n >= 2) & ~F.exists(values, lambda y: y.isNull()), path)
    path = F.transform(steps, lambda h: fraction(F.get(values, F.size(values) - SEASON + (h - 1) % SEASON), F.lit(1)))
    return F.when(n >= SEASON, path)


def held_out_error(model: str, values: Column, holdout: int = HOLDOUT) -> Column:
    """Mean absolute error of the model over the last months, fitted without them; NULL if nothing can be compared."""
    fitted = F.slice(values, F.lit(1), F.greatest(F.size(values) - holdout, F.lit(0)))
    actual = F.slice(values, F.greatest(F.size(values) - holdout + 1, F.lit(1)), F.lit(holdout))
    errors = F.zip_with(forecast(model, fitted, holdout), actual, lambda f, y: F.abs(f["over"] / f["under"] - y))
    known = F.filter(errors, lambda e: e.isNotNull())
    mean = F.aggregate(known, F.lit(0.0), lambda total, e: total + e) / F.size(known)
    return F.when((F.size(known) > 0) & forecast(model, values, 1).isNotNull(), mean)


def choose_models(series: DataFrame) -> DataFrame:
    """Add ``model``: the one with the smallest held-out error, or the mean if no error is known."""
    errors = F.array(*(
        F.struct(held_out_error(name, F.col("values")).alias("error"), F.lit(place).alias("place"), F.lit(name).alias("model"))
        for place, name in enumerate(MODELS)
    ))
    best = F.array_min(F.filter(errors, lambda e: e["error"].isNotNull()))
    return series.withColumn("model", F.coalesce(best["model"], F.lit("mean")))


def forecast_points_frame(series: DataFrame, model: str | None = None, horizon: int = HORIZON) -> DataFrame:
    """Dated forecasts of every series by ``model``, or by its own ``model`` column.

    ``prediction`` is the forecast, ``whole`` the same truncated toward zero without rounding first.
    """
    values = F.col("values")
    path = forecast(model, values, horizon) if model else F.coalesce(
        *(F.when(F.col("model") == name, forecast(name, values, horizon)) for name in MODELS)
    )
    points = series.select(KEY, "last", F.posexplode(path).alias("step", "value"))
    return points.select(
        KEY,
        F.add_months("last", F.col("step") + 1).alias("flt_date"),
        (F.col("step") + 1).alias("h"),
        (F.col("value.over") / F.col("value.under")).alias("prediction"),
        F.expr("value.over div value.under").alias("whole"),
    )


def actual_vs_forecast_frame(monthly: DataFrame, points: DataFrame, airports: Sequence[str] | None = None) -> DataFrame:
    """Monthly actuals beside the forecast, matched in full on name and month."""
    actual = monthly.select(KEY, "flt_date", F.col("tot").alias("actual"))
    predicted = points.select(KEY, "flt_date", F.col("whole").alias("prediction"))
    if airports is not None:
        names = list(airports)
        actual = actual.where(F.col(KEY).isin(names))
        predicted = predicted.where(F.col(KEY).isin(names))
    return actual.join(predicted, [KEY, "flt_date"], "full").select(KEY, "flt_date", "actual", "prediction")


def lost_flights_frame(matched: DataFrame, first: dt.date = CUTOFF, last: dt.date = dt.date(2022, 5, 1)) -> DataFrame:
    """Forecast minus actual flights per airport over the comparison window."""
    window = matched.where(
        F.col("flt_date").between(F.lit(first), F.lit(last))
        & F.col("actual").isNotNull()
        & F.col("prediction").isNotNull()
    )
    totals = window.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("months_compared"),
        F.sum(F.col("prediction").cast("bigint")).alias("forecast_total"),
        F.sum("actual").alias("actual_total"),
    )
    lost = F.col("forecast_total") - F.col("actual_total")
    return totals.select(
        KEY, "months_compared", "forecast_total", "actual_total", lost.alias("lost"),
        percent(lost, F.col("forecast_total")).alias("lost_pct"),
    )


def state_lost_flights_frame(lost: DataFrame, current: DataFrame) -> DataFrame:
    """States ranked by lost flights; an airport name belongs to the state of its latest current row."""
    latest = current.groupBy("apt_name", "state_name").agg(F.max("flt_date").alias("latest"))
    order = F.struct(-F.datediff("latest", F.lit(dt.date(1970, 1, 1))), F.col("state_name"))
    homes = latest.groupBy("apt_name").agg(F.min_by("state_name", order).alias("state_name"))
    totals = lost.join(homes, "apt_name").groupBy("state_name").agg(
        F.count(F.lit(1)).alias("airports"),
        *(F.sum(c).alias(c) for c in ("forecast_total", "actual_total", "lost")),
    )
    ranked = F.row_number().over(Window.orderBy(F.col("lost").desc(), "state_name"))  # one row per state
    return totals.select("*", percent(F.col("lost"), F.col("forecast_total")).alias("lost_pct"), ranked.alias("rank"))


def ar1_frame(series: DataFrame) -> DataFrame:
    """First-order autoregression with a mean, by exact Gaussian maximum likelihood.

    For a given coefficient the best mean and variance follow from a few sums
    over the centred series, so only the coefficient is searched, on a grid that
    is refined twice around its best point.
    """
    fitting = (F.size("values") >= 24) & ~F.exists("values", lambda y: y.isNull()) & (F.array_min("values") < F.array_max("values"))
    n = F.size("values")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, y: s + y)

    centred = series.where(fitting).withColumn("centre", total(F.col("values")) / n)
    centred = centred.withColumn("z", F.transform("values", lambda y: y - F.col("centre")))
    now, before = F.slice("z", F.lit(2), n - 1), F.slice("z", F.lit(1), n - 1)

    def product(a: Column, b: Column) -> Column:
        return total(F.zip_with(a, b, lambda x, y: x * y))

    sums = centred.select(
        KEY, "centre", n.alias("n"), F.get("z", F.lit(0)).alias("z1"), total(now).alias("a"), total(before).alias("b"),
        product(now, now).alias("aa"), product(before, before).alias("bb"), product(now, before).alias("ab"),
    )

    def fit(phi: Column) -> Column:
        """Coefficient, mean and variance, led by what the likelihood makes smallest."""
        n, z1, a, b = (F.col(c) for c in ("n", "z1", "a", "b"))
        mean = ((1 + phi) * z1 + a - phi * b) / (1 + phi + (n - 1) * (1 - phi))
        shift = (1 - phi) * mean
        squares = F.col("aa") - 2 * phi * F.col("ab") + phi * phi * F.col("bb") - 2 * shift * (a - phi * b) + (n - 1) * shift * shift
        variance = ((1 - phi * phi) * (z1 - mean) * (z1 - mean) + squares) / n
        return F.struct((n * F.log(variance) - F.log(1 - phi * phi)).alias("loss"), phi.alias("phi"), mean.alias("mean"), variance.alias("variance"))

    def refine(best: Column, width: Column) -> Column:
        grid = F.transform(F.sequence(F.lit(-50), F.lit(50)), lambda i: best["phi"] + i * width / 50)
        return F.array_min(F.transform(F.filter(grid, lambda phi: F.abs(phi) < 0.99999), fit))

    # One aggregate carries the best point on, so that each search runs once.
    start = F.struct(*(F.lit(0.0).alias(name) for name in ("loss", "phi", "mean", "variance")))
    best = sums.withColumn("best", F.aggregate(F.array(*map(F.lit, (1.0, 0.02, 0.0004))), start, refine))
    return best.select(
        KEY, F.col("best.phi").alias("ar1"), (F.col("centre") + F.col("best.mean")).alias("mean"),
        F.col("best.variance").alias("sigma2"), F.col("n").alias("n_obs"),
    )


def forecast_accuracy_frame(training: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Held-out error per series and model.

    Every model is fitted to the series less its last ``holdout`` months and
    forecasts those months. Filled months are no observations and are left out,
    and MAPE leaves out months without flights.
    """
    training = training.checkpoint(eager=True)
    sized = training.withColumn("n", F.max("t").over(Window.partitionBy(KEY)))
    series = series_frame(sized.where(F.col("t") <= F.col("n") - holdout))
    held = sized.where((F.col("t") > F.col("n") - holdout) & ~F.col("filled")).select(KEY, "flt_date", F.col("tot").alias("actual"))
    points = None
    for name in MODELS:
        dated = forecast_points_frame(series, name, holdout).select(KEY, "flt_date", F.lit(name).alias("method"), "prediction")
        points = dated if points is None else points.unionByName(dated)
    error = F.col("prediction") - F.col("actual")
    matched = points.join(held, [KEY, "flt_date"]).where(F.col("prediction").isNotNull() & F.col("actual").isNotNull())
    return matched.groupBy(KEY, "method").agg(
        F.count(F.lit(1)).cast("int").alias("months_compared"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(percent(error, F.col("actual")))).alias("mape"),
    )


# ---------------------------------------------------------------- jobs


def daily_forecast_frame(current: DataFrame, cutoff: dt.date = CUTOFF, days: int = 28, years: int = 4) -> DataFrame:
    """Daily flights expected on the ``days`` days from ``cutoff`` on, per airport code that reported in the 28 days before.

    The expectation is the mean of those 28 days, times what the weekday usually has of
    the airport's mean, times how its traffic changed at this time of earlier years.
    ``naive`` repeats the latest known count of the same weekday. Everything comes
    from one aggregate per airport over the days before the cut-off.
    """
    recent, week, year = 28, 7, 364  # whole weeks, so that weekdays weigh alike
    ahead = F.datediff("flt_date", F.lit(cutoff))
    known = current.where((ahead < 0) & F.col("flt_tot_1").isNotNull()).withColumn("ahead", ahead)

    def mean(first: int, length: int, weekday: int | None = None) -> Column:
        inside = F.col("ahead").between(first, first + length - 1)
        if weekday is not None:
            inside &= F.pmod("ahead", F.lit(week)) == weekday
        return F.avg(F.when(inside, F.col("flt_tot_1")))

    def latest(weekday: int) -> Column:
        same = (F.col("ahead") >= -recent) & (F.pmod("ahead", F.lit(week)) == weekday)
        return F.max_by("flt_tot_1", F.when(same, F.col("ahead")))

    seasons = [F.struct(mean(-year * k - recent, recent).alias("before"), mean(-year * k, days).alias("after")) for k in range(1, years + 1)]
    learned = known.groupBy("apt_icao").agg(
        mean(-recent, recent).alias("level"),
        mean(-year, year).alias("usual"),
        F.array(*(mean(-year, year, weekday) for weekday in range(week))).alias("weekdays"),
        F.array(*(latest(weekday) for weekday in range(week))).alias("latest"),
        F.array(*seasons).alias("seasons"),
    ).where(F.col("level").isNotNull())

    complete = F.filter("seasons", lambda s: s["before"].isNotNull() & s["after"].isNotNull())
    sums = [F.aggregate(complete[part], F.lit(0.0), lambda total, value: total + value) for part in ("after", "before")]
    season = F.coalesce(F.try_divide(*sums), F.lit(1.0))
    steps = learned.withColumn("season", season).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    weekday = F.col("step") % week
    share = F.coalesce(F.try_divide(F.get("weekdays", weekday), F.col("usual")), F.lit(1.0))
    expected = steps.select(
        "apt_icao", F.date_add(F.lit(cutoff), F.col("step")).alias("flt_date"), F.get("latest", weekday).alias("naive"),
        F.greatest(F.col("level") * share * F.col("season"), F.lit(0.0)).alias("prediction"),
    )
    reported = current.where(ahead.between(0, days - 1)).select("apt_icao", "flt_date", F.col("flt_tot_1").alias("actual"))
    return expected.join(reported, ["apt_icao", "flt_date"], "left").select("apt_icao", "flt_date", "actual", "naive", "prediction")


def _monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_by_name_frame(current_rows_frame(valid_rows_frame(read_feed(spark, base_dir))))


def _monthly_materialised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals checkpointed once, for jobs that read them for both forecasts and actuals.

    The rollup is small (names x months) next to the feed it comes from, so
    storing it once saves a second pass over the feed.
    """
    return _monthly(spark, base_dir).checkpoint(eager=True)


def _training(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_frame(_monthly(spark, base_dir))


def airport_training_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular monthly training series per airport name before February 2020."""
    return _training(spark, base_dir)


def airport_series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months missing inside each airport name's monthly series."""
    return series_gaps(_monthly_materialised(spark, base_dir), KEY, "flt_date")


def _selected(monthly: DataFrame) -> DataFrame:
    """Series with their chosen models."""
    return choose_models(series_frame(training_frame(monthly)))


def _counterfactual(monthly: DataFrame) -> DataFrame:
    """Forecasts of the chosen models; a series with fewer than three known months is too short for any."""
    known = F.size(F.filter("values", lambda y: y.isNotNull()))
    return forecast_points_frame(_selected(monthly).where(known >= 3))


def _fixed(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    return forecast_points_frame(series_frame(_training(spark, base_dir)), model).drop("whole")


def airport_mean_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month forecasts the series mean."""
    return _fixed(spark, base_dir, "mean")


def airport_drift_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random walk with drift: the last value plus the mean step of each month ahead."""
    return _fixed(spark, base_dir, "drift")


def airport_seasonal_naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month repeats its value of the last year."""
    return _fixed(spark, base_dir, "seasonal_naive")


def airport_ar1_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-order autoregressive model of each long enough series."""
    return ar1_frame(series_frame(_training(spark, base_dir)))


def airport_forecast_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """28 monthly forecasts per airport by its chosen model."""
    return _counterfactual(_monthly(spark, base_dir)).drop("whole")


def flights_actual_vs_forecast(
    spark: SparkSession, base_dir: str, airports: Sequence[str] | None = None, table_root: str | None = None
) -> DataFrame:
    """Actuals beside the counterfactual forecast, stored partitioned by airport name."""
    monthly = _monthly_materialised(spark, base_dir)
    matched = actual_vs_forecast_frame(monthly, _counterfactual(monthly), airports)
    matched = matched.withColumn("prediction", F.col("prediction").try_cast("int"))
    root = table_root or f"{work_root(spark)}/tables/flights_actual_vs_forecast"
    return replace_table(matched, root, partition_by=[KEY])


def flights_actual_vs_selected_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actuals beside the forecast of each airport's chosen model, with the model's name."""
    monthly = _monthly_materialised(spark, base_dir)
    series = _selected(monthly).checkpoint(eager=True)
    matched = actual_vs_forecast_frame(monthly, forecast_points_frame(series))
    usable = series.where(F.exists("values", lambda y: y.isNotNull()))
    return matched.join(usable.select(KEY, "model"), KEY, "left")


def airport_lost_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights lost against the counterfactual forecast, February 2020 to May 2022."""
    monthly = _monthly_materialised(spark, base_dir)
    return lost_flights_frame(actual_vs_forecast_frame(monthly, _counterfactual(monthly)))


def state_lost_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by the flights they lost against the forecasts of their airports."""
    current = current_rows_frame(valid_rows_frame(read_feed(spark, base_dir)))
    return state_lost_flights_frame(airport_lost_flights(spark, base_dir), current)


def airport_daily_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected flights of every active airport on each of the 28 days after the pre-pandemic cut-off."""
    return daily_forecast_frame(current_rows_frame(valid_rows_frame(read_feed(spark, base_dir))))


def airport_forecast_accuracy(spark: SparkSession, base_dir: str, holdout: int = HOLDOUT) -> DataFrame:
    """Held-out MAE, RMSE and MAPE of each forecast model per airport.

    The last ``holdout`` pre-pandemic months of every training series are kept
    back, so the comparison says how far a counterfactual forecast can be
    trusted before it is used to count lost flights.
    """
    return forecast_accuracy_frame(_training(spark, base_dir), holdout)
