"""Date column expressions for the two cleaning profiles.

Each accepted layout is gated by an anchored pattern (month and day with one
or two digits, a four-digit year) and then parsed strictly with ``try_*``
functions, so impossible dates such as 2024-02-30 give null instead of an
error under ANSI mode. No layout is guessed from the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import col_of, strip

# Accepted date layouts, in the order they are tried: an anchored shape and
# the strict parse pattern.
YMD_DASH = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d")
DMY_SLASH = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy")
YMD_SLASH = (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d")
DATE_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss")

LOADER_LAYOUTS = [YMD_DASH, DMY_SLASH, YMD_SLASH]


def _try_date(text: Column, pattern: str) -> Column:
    return F.call_function("try_to_date", text, F.lit(pattern))


def _parse_layouts(text: Column, layouts, with_time: bool) -> Column:
    expr = None
    for shape, pattern in layouts:
        parsed = _try_date(text, pattern)
        expr = F.when(text.rlike(shape), parsed) if expr is None else expr.when(text.rlike(shape), parsed)
    if with_time:
        shape, pattern = DATE_TIME
        ts = F.call_function("try_to_timestamp", text, F.lit(pattern))
        expr = expr.when(text.rlike(shape), F.to_date(ts))
    return expr


def parse_report_date(c: str | Column) -> Column:
    """Report profile: strip, then y-M-d, d/M/y, y/M/d or a date-time; time dropped."""
    return _parse_layouts(strip(c), LOADER_LAYOUTS, with_time=True)


def parse_loader_date(c: str | Column) -> Column:
    """Loader profile: the untrimmed text must be y-M-d, d/M/y or y/M/d."""
    return _parse_layouts(col_of(c), LOADER_LAYOUTS, with_time=False)


def month_label(c: str | Column) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(col_of(c), "yyyy-MM")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(c), "month")


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_of(c), F.current_timezone()))


def utc_month_label(c: str | Column) -> Column:
    """UTC calendar month of an instant as 'yyyy-MM'."""
    return F.date_format(F.to_utc_timestamp(col_of(c), F.current_timezone()), "yyyy-MM")


def ntz_literal(value) -> Column:
    """A wall-clock run time as a timestamp without time zone.

    Built from text, so neither the Python process nor the session time
    zone shifts it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
