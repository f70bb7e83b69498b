"""Timing codes: report windows, lag days and KPI ids.

A timing code names a window ending on the report date D:

* ``aN``  – the N days D-N+1 .. D (rolling);
* ``ac1`` – D itself;
* ``ac7`` – Monday of D's week .. D;
* ``ac30`` – the first of D's month .. D;
* ``ac60`` – the first of the previous month .. D.

The same code also names one *lag day* for point retention: D-N for ``aN``,
D-1, D-7, one month and two months back (clamped to month end) for the
calendar codes.

Windows are clipped at D, so a mid-period date always gives the same answer.
All bounds are computed from parameters, never from data, and enter plans as
literals, which lets Catalyst push them into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# KPI id offsets of the timing codes; kpi_id = base + offset (10000 + 7 is 7-day actives).
TIMING_OFFSETS = {
    "a1": 1, "a3": 3, "a7": 7, "a14": 14, "a30": 30, "a60": 60, "a90": 90,
    "ac1": 11, "ac7": 17, "ac30": 31, "ac60": 61,
}

DEFAULT_TIMINGS = ("a1", "a7", "a30", "ac7", "ac30")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day (like Spark's add_months)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def _rolling_days(timing: str) -> int | None:
    if timing.startswith("a") and not timing.startswith("ac"):
        return int(timing[1:])
    return None


def window_bounds(report_date, timing: str) -> tuple[dt.date, dt.date]:
    """Inclusive (first, last) day of the timing's window ending on the report date."""
    d = as_date(report_date)
    n = _rolling_days(timing)
    if n is not None:
        if n < 1:
            raise ValueError(f"bad timing {timing}")
        return d - dt.timedelta(days=n - 1), d
    if timing == "ac1":
        return d, d
    if timing == "ac7":
        return d - dt.timedelta(days=d.weekday()), d
    if timing == "ac30":
        return d.replace(day=1), d
    if timing == "ac60":
        return add_months(d.replace(day=1), -1), d
    raise ValueError(f"unknown timing {timing}")


def lag_day(report_date, timing: str) -> dt.date:
    """The single comparison day of point retention for a timing."""
    d = as_date(report_date)
    n = _rolling_days(timing)
    if n is not None:
        return d - dt.timedelta(days=n)
    if timing == "ac1":
        return d - dt.timedelta(days=1)
    if timing == "ac7":
        return d - dt.timedelta(days=7)
    if timing == "ac30":
        return add_months(d, -1)
    if timing == "ac60":
        return add_months(d, -2)
    raise ValueError(f"unknown timing {timing}")


def kpi_id(base: int, timing: str) -> int:
    return base + TIMING_OFFSETS[timing]


def ts_literal(value) -> Column:
    """A timestamp-without-zone literal (so comparisons with log_date push down).

    Built from text, so neither the Python process's zone nor the session zone
    can shift it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def time_between_days(col: str | Column, first, last) -> Column:
    """Half-open time range covering whole days first..last, pushable to Parquet."""
    c = F.col(col) if isinstance(col, str) else col
    lo = as_date(first)
    hi = as_date(last) + dt.timedelta(days=1)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def time_before_day_end(col: str | Column, last) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c < ts_literal(as_date(last) + dt.timedelta(days=1))


def union_bounds(report_date, timings) -> tuple[dt.date, dt.date]:
    """Smallest (first, last) day range covering all the timings' windows."""
    bounds = [window_bounds(report_date, t) for t in timings]
    return min(b[0] for b in bounds), max(b[1] for b in bounds)
