"""Numeric helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def rounded_mean(value: Column, digits: int) -> Column:
    """Return the mean of integers, rounded half away from zero. Decimals avoid floating-point error on ties."""
    return F.round(avg(value.cast("decimal(24,14)")), digits).cast("double")


def total(value: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
