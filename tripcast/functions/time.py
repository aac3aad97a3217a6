"""Wall-clock calendar expressions on ``timestamp_ntz`` columns.

Times in the trip feed are local wall-clock readings without a zone.  Spark's
``date_trunc`` turns a ``timestamp_ntz`` into a zoned timestamp, which moves
hours across a daylight-saving change in a non-UTC session.  These helpers
only use field extraction and interval arithmetic on ``timestamp_ntz``, so the
result never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts) -> Column:
    """Truncate a wall-clock time to its hour (02:30 stays in 02:00)."""
    ts = _col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def day_of(ts) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def month_start(ts_or_date) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts_or_date)), "month")


def weekday(ts) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts))


def add_hours(ts, n) -> Column:
    return F.timestamp_add("HOUR", _col(n) if not isinstance(n, int) else F.lit(n), _col(ts))


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text or a Python date/datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def in_window(ts, start, end) -> Column:
    """Half-open window ``start <= ts < end`` on a wall-clock time."""
    ts = _col(ts)
    return (ts >= ntz(start)) & (ts < ntz(end))


def next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
