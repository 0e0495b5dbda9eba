"""Date and time helpers. Jobs never read the system clock: the run time is always passed as an argument."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, lit, month, trunc, year


def run_timestamp(run_time: datetime | Column) -> Column:
    """Return the run time as a ``timestamp_ntz``, independent of the system and session time zones."""
    value = lit(run_time.isoformat()) if isinstance(run_time, datetime) else run_time
    return value.cast("timestamp_ntz")


def run_date(run_time: datetime | Column) -> Column:
    return run_timestamp(run_time).cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def is_sunday(day: Column) -> Column:
    return dayofweek(day) == 1


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
