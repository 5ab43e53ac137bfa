"""Every job with reference SQL against DuckDB, on the small and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from panelkit.plans import employment, employment_sql, energy, energy_sql, flights, flights_sql, forecasting
from panelkit.streaming import feed

SCALES = ["sf0.001", "odd"]

# Streaming jobs are checked on built inputs in test_streaming.py.
SKIP = {"flight_stream_monthly", "state_daily_stream_totals"}


def _cases():
    cases = []
    for sql_module, job_modules in [
        (energy_sql, [energy]),
        (employment_sql, [employment]),
        (flights_sql, [flights, forecasting, feed]),
    ]:
        for const in sorted(n for n in dir(sql_module) if n.endswith("_SQL") and not n.startswith("_")):
            name = const[:-4].lower()
            if name in SKIP:
                continue
            job = next(getattr(m, name) for m in job_modules if hasattr(m, name))
            cases.append(pytest.param(name, job, getattr(sql_module, const), id=name))
    return cases


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name, job, sql", _cases())
def test_job_matches_reference_sql(spark, data_root, scale, name, job, sql):
    base = data_root / scale
    if not base.exists():
        pytest.skip(f"{scale} not present")
    assert_same_rows(job(spark, str(base)), sql, str(base))
