"""Date expressions: tolerant parsing of day text and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ymd(text: Column) -> Column:
    """Parse year-month-day text into a DATE, NULL when it is not a real date.

    Accepted forms: a four-digit year, then month and day of one or two digits,
    separated by '-' or '/' (``2019-03-07``, ``2019/3/7``), or eight digits
    (``20190307``). Anything else -- day-first text, blanks, impossible dates
    such as ``2019-02-30`` -- gives NULL. The whole expression stays inside
    generated code: no Python runs per row. Text that is already written as
    dates are (``2019-03-07``) is told by a cast there and back, which takes a
    fraction of the time of the patterns.
    """
    day = text.try_cast("date")
    plain = (F.length(text) == 10) & (day.cast("string") == text)
    separated = text.rlike(r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$")
    compact = text.rlike(r"^[0-9]{8}$")
    return (
        F.when(plain, day)
        .when(separated, F.try_to_date(F.regexp_replace(text, "/", "-"), "yyyy-M-d"))
        .when(compact, F.try_to_date(text, "yyyyMMdd"))
    )


def month_start(day: Column) -> Column:
    """First day of the month of a DATE or timestamp."""
    return F.trunc(day, "month")


def months_after(start: Column, months: Column | int) -> Column:
    """``start`` moved by a whole number of months."""
    return F.add_months(start, months)


def month_index(day: Column, origin: Column) -> Column:
    """Whole months from ``origin`` to ``day`` (both first days of a month)."""
    return F.months_between(day, origin).cast("int")
