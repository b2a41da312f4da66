"""Row filters on the visit date and on allow-lists.

All are plain predicates, so Catalyst pushes them as far down as the data
allows (down to the Parquet scan for stored, typed columns).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_bound(value) -> dt.date | None:
    """A period bound as a date; missing or unparseable bounds give None."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError:
        return None


def in_period(start=None, end=None, column: str = "Data") -> Column:
    """start <= date <= end; a missing bound is ignored."""
    lo, hi = parse_bound(start), parse_bound(end)
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (F.col(column) >= F.lit(lo))
    if hi is not None:
        inside = inside & (F.col(column) <= F.lit(hi))
    return inside


def filter_period(df: DataFrame, start=None, end=None, column: str = "Data") -> DataFrame:
    """Keep rows with start <= date <= end; a missing bound is ignored."""
    return df.filter(in_period(start, end, column))


def in_allow_lists(states=None, categories=None) -> Column:
    """UF and Categoria are exactly in the lists.

    Matching is exact and case-sensitive; an empty list allows everything.
    """
    allowed = F.lit(True)
    if states:
        allowed = allowed & F.col("UF").isin(list(states))
    if categories:
        allowed = allowed & F.col("Categoria").isin(list(categories))
    return allowed


def filter_allow_lists(df: DataFrame, states=None, categories=None) -> DataFrame:
    """Keep rows whose UF and Categoria are in the lists; an empty list keeps all."""
    return df.filter(in_allow_lists(states, categories))


def filter_optional_range(df: DataFrame, start=None, end=None, column: str = "Data") -> DataFrame:
    """Stored-fact selection with nullable bounds.

    A row with a null date survives only when both bounds are null, as with
    ``(@ini IS NULL OR d >= @ini) AND (@fim IS NULL OR d <= @fim)``.
    """
    return filter_period(df, start, end, column)
