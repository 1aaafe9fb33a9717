"""UTC calendar months of epoch-second times.

Months are computed from whole epoch days, so the session time zone plays no
part. Aggregations group on an integer month key (``year * 100 + month``) and
only format the label on the reduced rows, which keeps string formatting out of
the per-row hot path.

Three label forms are in use:

* ``iso``   -- ``yyyy-MM``, for example ``2017-03``; sorts by time.
* ``long``  -- ``MM yyyy``, for example ``03 2017``; the monthly count and mean reports.
* ``short`` -- ``MM yy``, for example ``03 17``; the scam reports. Months a century
  apart share a label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of times
#: that have a four-digit UTC year.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

LABEL_FORMATS = ("iso", "long", "short")


def in_epoch_range(ts: Column) -> Column:
    """True when ``ts`` (epoch seconds) falls in UTC years 1 to 9999."""
    return ts.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of epoch seconds ``ts``."""
    days = F.floor(ts / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def month_key(ts: Column) -> Column:
    """Integer ``year * 100 + month`` of the UTC month of ``ts``."""
    d = utc_date(ts)
    return F.year(d) * 100 + F.month(d)


def short_month_key(key: Column) -> Column:
    """Collapse a month key to its two-digit-year form, as the ``MM yy`` label does."""
    return key % 10000


def month_label(key: Column, fmt: str = "iso") -> Column:
    """Format an integer month key as a label of form ``iso``, ``long`` or ``short``."""
    year = (key / 100).cast("int")
    month = key % 100
    if fmt == "iso":
        return F.format_string("%04d-%02d", year, month)
    if fmt == "long":
        return F.format_string("%02d %04d", month, year)
    if fmt == "short":
        return F.format_string("%02d %02d", month, year % 100)
    raise ValueError(f"unknown month label format {fmt!r}; use one of {LABEL_FORMATS}")


def month_of(ts: Column, fmt: str = "iso") -> Column:
    """The UTC month label of ``ts`` for one row."""
    return month_label(month_key(ts), fmt)
