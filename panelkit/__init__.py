"""panelkit: panel and time-series analytics as Spark DataFrame jobs.

The library turns raw feeds, indicator panels and report-style sheets into
long tables, derives shares, running totals, growth and period changes from
them, and fits a seasonal ARIMA model to each of many series in parallel.

Layout:

* ``functions``  -- column expressions (dates, text, numbers, labels, levels)
* ``operators``  -- DataFrame-to-DataFrame building blocks (windows, joins,
  reshaping, time series, per-series model fitting)
* ``sources``    -- table, CSV and workbook readers and the table sinks
* ``plans``      -- the end-to-end analyses, one module per subject
* ``streaming``  -- incremental versions of the ingest and rollup jobs
"""

__version__ = "0.1.0"
