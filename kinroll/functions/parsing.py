"""Parsers for numbers, dates and times in string columns. Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    lit,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

_INTEGER = r"-?[0-9]{1,9}"
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DATE = r"([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR + ")"
_MINUTES_AND_SECONDS = r":[0-5][0-9]:[0-5][0-9]"
_OPTIONAL_TIME = r"(?:[ T](?:[01]?[0-9]|2[0-3])" + _MINUTES_AND_SECONDS + ")?"
_MINUTES = r"(?::[0-5][0-9]){1,2}"
_ZONE = r"(?:Z| GMT[+-][0-9]{1,2})"
_ANY_TIME = rf"(?:[ T](?:(?:[01]?[0-9]|2[0-3]){_MINUTES}|(?:0?[1-9]|1[0-2]){_MINUTES} [AP]M){_ZONE}?)?"


def _anchor_pattern(pattern: str) -> str:
    # Unlike ``$``, ``\z`` does not match before a trailing newline.
    return rf"\A{pattern}\z"


def parse_integer(text: Column) -> Column:
    """Parse an integer of at most nine digits, with no surrounding whitespace."""
    return when(text.rlike(_anchor_pattern(_INTEGER)), text).cast("int")


def parse_age(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero, so ``7.9`` becomes 7. There is no range check."""
    is_number = text.rlike(_anchor_pattern(_INTEGER + r"(?:\.[0-9]+)?"))
    return when(is_number, substring_index(text, ".", 1)).cast("int")


def parse_numeric_id(text: Column) -> Column:
    """Parse a digits-only identifier as a long, so that ``9`` sorts before ``20``."""
    return when(text.rlike(_anchor_pattern("[0-9]{1,18}")), text).cast("long")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format."""
    return when(text.rlike(_anchor_pattern(_ISO_DATE)), text).try_cast("date")


def parse_submission_date(text: Column) -> Column:
    """Parse the date from a form timestamp: M/D/YYYY or YYYY-MM-DD, with an optional 24-hour time."""
    month_first = _anchor_pattern(_MONTH_FIRST_DATE + _OPTIONAL_TIME)
    return (
        when(text.rlike(month_first), regexp_replace(text, month_first, "$3-$1-$2"))
        .when(
            text.rlike(_anchor_pattern(_ISO_DATE + _OPTIONAL_TIME)),
            substring(text, 1, 10),
        )
        .try_cast("date")
    )


def parse_common_date(text: Column) -> Column:
    """Like :func:`parse_submission_date`, but also accept formats from other locales and export tools.

    These are YYYY/MM/DD, D/M/YYYY where the day exceeds 12, times without seconds or with AM or PM, and a time
    zone suffix, which is ignored.
    """
    year_last = _anchor_pattern(_MONTH_FIRST_DATE + _ANY_TIME)
    year_first = _anchor_pattern(_YEAR + r"([/-])[0-9]{2}\1[0-9]{2}" + _ANY_TIME)
    replacement = when(
        substring_index(text, "/", 1).try_cast("int") > 12, "$3-$2-$1"
    ).otherwise("$3-$1-$2")
    return (
        when(text.rlike(year_last), regexp_replace(text, lit(year_last), replacement))
        .when(text.rlike(year_first), translate(substring(text, 1, 10), "/", "-"))
        .try_cast("date")
    )


def is_check_mark(text: Column) -> Column:
    """Return true if a sheet's check-in cell contains the number one, such as ``1``, ``01`` or ``1.0``."""
    return coalesce(text.rlike(_anchor_pattern(r"0*1(?:\.0+)?")), lit(False))


def seconds_of_day(time: Column) -> Column:
    """Convert an HH:MM:SS time to seconds since midnight."""
    hours, minutes, seconds = (
        substring(time, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    is_time = time.rlike(_anchor_pattern("(?:[01][0-9]|2[0-3])" + _MINUTES_AND_SECONDS))
    return when(is_time, hours * 3600 + minutes * 60 + seconds)


def time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as HH:MM:SS; the inverse of :func:`seconds_of_day`."""
    hours = floor(seconds / 3600)
    minutes = floor(seconds / 60) % 60
    return format_string("%02d:%02d:%02d", hours, minutes, seconds % 60)
