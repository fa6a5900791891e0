"""Calendar helpers that stay in local wall time (``timestamp_ntz``/``date``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def lit_ntz(ts: dt.datetime | dt.date | str) -> Column:
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    elif not isinstance(ts, dt.datetime):
        ts = dt.datetime.combine(ts, dt.time())
    return F.lit(ts).cast("timestamp_ntz")


def month_start(c: Column) -> Column:
    """First day of the month of a date or local timestamp."""
    return F.trunc(c.cast("date"), "month")


def month_index(c: Column) -> Column:
    """Months since year 0, so that month differences are plain subtraction."""
    return F.year(c) * 12 + F.month(c)


def months_from(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return month_index(later) - month_index(earlier)


def hour_start(ts: Column) -> Column:
    """Clock hour of a local timestamp, still a ``timestamp_ntz``: 10:59:59
    belongs to 10:00 and 11:00:00 to 11:00. No time zone is involved."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_start(d: Column) -> Column:
    """Midnight at the start of a date, as a local timestamp."""
    return d.cast("date").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("SECOND", start, end)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first``'s month through ``last``'s month
    (a schedule, computed from run parameters rather than data)."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1) if d.day == 1 else dt.date(y, m + 1, min(d.day, 28))


def daterange(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
