"""Forecast models against hand-worked values, brute force and their own rules."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.plans import forecasting as fc
from panelkit.plans.flights import current_rows_frame, read_feed, valid_rows_frame


def monthly(spark, series):
    """Monthly totals; each series is (name, first month, values) and "gap" leaves a month out."""
    rows = []
    for name, (year, month), values in series:
        for k, value in enumerate(values):
            if value != "gap":
                at = year * 12 + month - 1 + k
                rows.append((name, dt.date(at // 12, at % 12 + 1, 1), value))
    return spark.createDataFrame(rows, "apt_name string, flt_date date, tot bigint")


@pytest.fixture()
def made_up(spark):
    year = [10 * m for m in range(1, 13)]
    return monthly(spark, [
        ("seasonal", (2017, 1), year * 3),
        ("trend", (2018, 1), [100 + 7 * k for k in range(25)]),
        ("short", (2019, 10), [5, "gap", 8]),
        ("nothing", (2019, 10), [None, None]),
        ("one null", (2018, 1), [3, None] + [4] * 20),
    ])


def test_forecasts_by_hand(spark, made_up):
    series = fc.series_frame(fc.training_frame(made_up))
    found = {m: {(r["apt_name"], r["h"]): r for r in fc.forecast_points_frame(series, m).collect()} for m in fc.MODELS}
    assert found["mean"]["short", 28]["prediction"] == pytest.approx(13 / 3) and found["mean"]["short", 28]["whole"] == 4
    assert found["mean"]["short", 1]["flt_date"] == dt.date(2020, 1, 1)
    assert found["drift"]["short", 2]["prediction"] == pytest.approx(8 + 2 * 3 / 2)
    assert found["drift"]["trend", 28]["prediction"] == pytest.approx(100 + 7 * 52)
    assert [found["seasonal_naive"]["seasonal", h]["prediction"] for h in (1, 12, 13, 28)] == [10, 120, 10, 40]
    assert {name for name, _ in found["mean"]} == {"seasonal", "trend", "short", "one null"}
    assert {name for name, _ in found["drift"]} == {"seasonal", "trend", "short"}
    assert {name for name, _ in found["seasonal_naive"]} == {"seasonal", "trend", "one null"}


def test_held_out_months_choose_the_model(spark, made_up):
    chosen = {r["apt_name"]: r["model"] for r in fc.choose_models(fc.series_frame(fc.training_frame(made_up))).collect()}
    assert chosen == {"seasonal": "seasonal_naive", "trend": "drift", "short": "mean", "nothing": "mean", "one null": "mean"}


def test_ar1_against_a_dense_search(spark):
    """The likelihood is computed from its covariance matrix, coefficient by coefficient."""
    random, series = np.random.default_rng(5), []
    for name, phi in (("low", -0.4), ("high", 0.9)):
        y = [0.0]
        for _ in range(39):
            y.append(phi * y[-1] + random.normal())
        series.append((name, (2016, 1), [int(1000 + 50 * v) for v in y]))
    found = {r["apt_name"]: r for r in fc.ar1_frame(fc.series_frame(fc.training_frame(monthly(spark, series)))).collect()}
    for name, _, values in series:
        y, best = np.array(values, float), None
        for phi in np.linspace(-0.999, 0.999, 1999):
            shape = phi ** np.abs(np.subtract.outer(range(40), range(40))) / (1 - phi**2)
            inverse = np.linalg.inv(shape)
            mean = inverse.sum(axis=0) @ y / inverse.sum()
            variance = (y - mean) @ inverse @ (y - mean) / 40
            loss = 40 * np.log(variance) + np.linalg.slogdet(shape)[1]
            best = min(best or (np.inf,), (loss, phi, mean, variance))
        row = found[name]
        assert (row["ar1"], row["n_obs"]) == (pytest.approx(best[1], abs=2e-3), 40)
        assert (row["mean"], row["sigma2"]) == (pytest.approx(best[2], rel=1e-2), pytest.approx(best[3], rel=1e-2))


def test_accuracy_by_hand(spark, made_up):
    rows = fc.forecast_accuracy_frame(fc.training_frame(made_up)).collect()
    found = {(r["apt_name"], r["method"]): r for r in rows}
    assert found["trend", "drift"]["mae"] == pytest.approx(0) and found["trend", "drift"]["months_compared"] == 12
    assert found["seasonal", "mean"]["mae"] == pytest.approx(30) and found["seasonal", "seasonal_naive"]["rmse"] == 0
    assert not [key for key in found if key[0] in ("short", "nothing")]


def test_states_share_the_lost_flights(spark, data_root):
    base = str(data_root / "sf0.001")
    lost = fc.airport_lost_flights(spark, base).agg(F.count("*"), F.sum("lost"), F.sum("actual_total")).first()
    states = fc.state_lost_flights(spark, base).collect()
    assert tuple(lost) == tuple(sum(r[c] for r in states) for c in ("airports", "lost", "actual_total"))
    assert [r["rank"] for r in sorted(states, key=lambda r: (-r["lost"], r["state_name"]))] == list(range(1, len(states) + 1))


def test_selected_forecast_covers_actuals(spark, data_root):
    base = str(data_root / "sf0.001")
    matched = fc.flights_actual_vs_selected_forecast(spark, base)
    months = fc._monthly(spark, base)
    assert matched.where("actual is not null").count() == months.where("tot is not null").count()
    assert matched.where("prediction is not null and model is null").isEmpty()


def test_daily_forecast(spark, data_root):
    """At least a fifth nearer than the last same weekday, and blind to what is reported from the cut-off on."""
    current = current_rows_frame(valid_rows_frame(read_feed(spark, str(data_root / "sf0.01")))).cache()
    found = fc.daily_forecast_frame(current)
    off = {c: F.sum(F.when(F.col("naive").isNotNull(), F.abs(F.col("actual") - F.col(c)))) for c in ("naive", "prediction")}
    sums = found.agg(*(error.alias(c) for c, error in off.items())).first()
    assert 0 < sums["prediction"] <= 0.8 * sums["naive"]
    later = F.col("flt_date") >= F.lit(fc.CUTOFF)
    blind = fc.daily_forecast_frame(current.withColumn("flt_tot_1", F.when(~later, F.col("flt_tot_1"))))
    kept = [{(r["apt_icao"], r["flt_date"]): (r["naive"], r["prediction"]) for r in rows.collect()} for rows in (found, blind)]
    assert kept[0] == kept[1] and len(kept[0]) % 28 == 0


def test_daily_forecast_of_short_and_broken_series(spark):
    """Made-up airports: new, without flights, reporting again after a gap, and gone before the last weeks."""
    days = [("NEW", "2020-01-30", 8), ("NEW", "2020-01-31", None), ("NIL", "2020-01-25", 0), ("GONE", "2020-01-03", 5), ("BACK", "2019-02-02", 4), ("BACK", "2020-01-25", 6)]
    rows = spark.createDataFrame(days, "apt_icao string, day string, flt_tot_1 long").withColumn("flt_date", F.to_date("day"))
    found = fc.daily_forecast_frame(rows).collect()
    assert {r["apt_icao"] for r in found} == {"NEW", "NIL", "BACK"} and len(found) == 3 * 28
    assert all(r["prediction"] is not None and r["prediction"] >= 0 and r["actual"] is None for r in found)
    assert {r["flt_date"].day for r in found if r["apt_icao"] == "NEW" and r["naive"] == 8} == {6, 13, 20, 27}
    assert fc.daily_forecast_frame(rows.where("false")).isEmpty()
