"""Row filters on readings and inputs.

Bounds are literals on bare columns so that Catalyst pushes them into the
Parquet scan (``PushedFilters``) and, for date-partitioned stores, prunes
partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import midnight, ntz


def filter_location(df: DataFrame, location: str | None, column: str = "location") -> DataFrame:
    """Exact location match; an empty or missing value means no filter."""
    if location is None or location == "":
        return df
    return df.where(F.col(column) == F.lit(location))


def date_range_condition(start_date=None, end_date=None, column: str = "timestamp",
                         whole_end_day: bool = False) -> Column | None:
    """``column >= start 00:00`` and ``column <= end 00:00``.

    The end bound is the end date's midnight, so only readings stamped exactly
    at midnight of that day are kept from it; ``whole_end_day=True`` keeps the
    whole day instead.
    """
    cond = None
    start = midnight(start_date)
    end = midnight(end_date)
    if start is not None:
        cond = F.col(column) >= ntz(start)
    if end is not None:
        if whole_end_day:
            c = F.col(column) < ntz(end + dt.timedelta(days=1))
        else:
            c = F.col(column) <= ntz(end)
        cond = c if cond is None else cond & c
    return cond


def filter_date_range(df: DataFrame, start_date=None, end_date=None,
                      column: str = "timestamp", whole_end_day: bool = False) -> DataFrame:
    cond = date_range_condition(start_date, end_date, column, whole_end_day)
    return df if cond is None else df.where(cond)


def report_window(end_date, days: int) -> tuple[dt.datetime, dt.datetime]:
    """Closed window [end 00:00 - days, end 00:00]."""
    end = midnight(end_date)
    return end - dt.timedelta(days=days), end


def filter_window(df: DataFrame, start: dt.datetime, end: dt.datetime,
                  column: str = "timestamp") -> DataFrame:
    return df.where((F.col(column) >= ntz(start)) & (F.col(column) <= ntz(end)))


def is_active(status: Column | str = "status") -> Column:
    """Device status 'active', ignoring case (padding does not match)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.lower(s) == F.lit("active")


def in_range(c: Column, lo: float, hi: float) -> Column:
    """Inclusive range check that is false for null and NaN."""
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c >= lo) & (c <= hi), F.lit(False))
