"""Approximate rollups against exact brute-force counts within their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelkit.functions.dates import month_start
from panelkit.plans import flights


def test_distinct_airports_within_bounds(spark, data_root):
    base = str(data_root / "sf0.01")
    approx = {(r["state_name"], r["month"]): r["airports"] for r in flights.state_airport_count_approx(spark, base).collect()}
    clean = flights.clean_frame(flights.read_feed(spark, base))
    exact = {
        (r["state_name"], r["month"]): r["n"]
        for r in clean.groupBy("state_name", month_start(F.col("flt_date")).alias("month"))
        .agg(F.countDistinct("apt_icao").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    within5 = 0
    for key, n in exact.items():
        err = abs(approx[key] - n) / n
        assert err <= 0.10
        within5 += err <= 0.05
        if n <= 10:
            assert approx[key] == n
    assert within5 >= 0.95 * len(exact)


def test_daily_quantiles_within_rank_bounds(spark, data_root):
    base = str(data_root / "sf0.01")
    approx = flights.state_daily_quantiles_approx(spark, base).collect()
    current = flights.current_rows_frame(flights.valid_rows_frame(flights.read_feed(spark, base)))
    values = {}
    for r in current.where(F.col("flt_tot_1").isNotNull()).select("state_name", F.year("flt_date").alias("y"), "flt_tot_1").collect():
        values.setdefault((r["state_name"], r["y"]), []).append(r["flt_tot_1"])
    assert {(r["state_name"], r["year"]) for r in approx} == set(values)
    for r in approx:
        group = sorted(values[(r["state_name"], r["year"])])
        n = len(group)
        assert r["n"] == n and r["p50"] <= r["p90"]
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
