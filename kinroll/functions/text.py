"""Helpers for cleaning and comparing manually entered text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, length, lit, nullif, rtrim, upper, when

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that users and spreadsheet tools write for missing values.
NULL_TOKENS = ("", "N/A", "None")


def strip(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces.

    Most values start and end with visible ASCII and take a fast path that skips ``btrim``, which is several times slower.
    """
    quoted = f"`{column}`"
    last_byte = f"substring(CAST({quoted} AS BINARY), -1)"
    is_trimmed = f"{quoted} >= '!' AND {quoted} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return expr(f"IF({is_trimmed}, {quoted}, btrim({quoted}, '{WHITE_SPACE}'))")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def has_value(column: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return false if a raw cell exactly matches a null token, null if it is null, and true otherwise."""
    return ~col(column).isin(*null_tokens)


def nullify_tokens(column: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return when(has_value(column, null_tokens), col(column))


def clean_cell_text(column: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim a raw cell, returning null for null tokens and whitespace-only values."""
    return empty_to_null(when(has_value(column, null_tokens), strip(column)))


def is_empty(text: Column) -> Column:
    """Return true for null and ``''``. As in the register's constraints, whitespace counts as a value."""
    return text.isNull() | (text == "")


def has_text(column: str) -> Column:
    """Return true if the value contains any non-whitespace character."""
    return col(column).isNotNull() & (strip(column) != "")


def name_key(name: Column) -> Column:
    """Normalize a name into a match key that ignores case but preserves accents and inner spaces."""
    return upper(name)


def stored_length(text: Column) -> Column:
    """Count the code points subject to a column's length limit, excluding trailing spaces as SQL does."""
    return length(rtrim(text))


def allowed_or_default(text: Column, allowed: Sequence[str], default: str) -> Column:
    """Return ``text`` if it exactly matches one of ``allowed``, otherwise ``default``."""
    return when(text.isin(*allowed), text).otherwise(default)
