"""Calendar helpers for report days, periods and time stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Every calendar day from ``first`` to ``last`` inclusive."""
    start, end = as_date(first), as_date(last)
    if end < start:
        raise ValueError(f"empty range {start}..{end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def calendar_day(col: Column | str) -> Column:
    """The calendar date of a date or wall-clock (no zone) timestamp."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def utc_day(col: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def on_day(col: Column | str, day: dt.date) -> Column:
    """True when a wall-clock timestamp falls on ``day`` (midnight to last microsecond).

    Written as a half-open range so the Parquet scan receives it as pushed
    min/max filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = dt.datetime.combine(day, dt.time())
    return (c >= F.lit(start).cast("timestamp_ntz")) & (
        c < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")
    )


def between_days(col: Column | str, first: dt.date, last: dt.date) -> Column:
    """True when a wall-clock timestamp falls on a day from ``first`` to ``last``."""
    c = F.col(col) if isinstance(col, str) else col
    start = dt.datetime.combine(first, dt.time())
    stop = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(stop).cast("timestamp_ntz"))


def period_folder(day: Column) -> Column:
    """``yyyy/MM_MonthName/yyyyMMdd`` for a date column, months in English."""
    return F.concat_ws(
        "/",
        F.date_format(day, "yyyy"),
        F.concat(F.date_format(day, "MM"), F.lit("_"), F.date_format(day, "MMMM")),
        F.date_format(day, "yyyyMMdd"),
    )


def period_folder_text(day: dt.date) -> str:
    return f"{day:%Y}/{day:%m}_{day:%B}/{day:%Y%m%d}"


def iso_timestamp(moment: dt.datetime) -> str:
    """ISO 8601 with milliseconds and a numeric offset, e.g. 2024-01-16T05:00:00.000+03:00."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.isoformat(timespec="milliseconds")
