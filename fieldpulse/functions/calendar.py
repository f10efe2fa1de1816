"""Calendar and cyclical encodings, date bounds."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(month: Column | str) -> Column:
    m = _c(month)
    return (F.when(m.isin(3, 4, 5), "Spring").when(m.isin(6, 7, 8), "Summer")
            .when(m.isin(9, 10, 11), "Autumn").otherwise("Winter"))


def cyclical(x: Column | str, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*x/period."""
    angle = _c(x).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def parse_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def parse_timestamp(value: str | dt.datetime | None) -> dt.datetime | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def midnight(value: str | dt.date | None) -> dt.datetime | None:
    d = parse_date(value)
    return None if d is None else dt.datetime(d.year, d.month, d.day)


def ntz(value: dt.datetime) -> Column:
    """A timestamp_ntz literal (wall clock, no zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp_ntz, independent of the
    session time zone; null beyond the years 1 to 9999."""
    x = _c(seconds)
    s = F.when(x.between(-62_135_596_800, 253_402_300_799), x).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), s)
