"""Table constraints as column expressions, and filters that split rows into accepted and rejected.

A rule is a condition that is true when it is violated. As with SQL CHECK constraints, a null result passes.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from kinroll.functions.text import is_empty, stored_length
from kinroll.model import ATTENDANCE, CHILDREN, CONTACT_COLUMNS, PARENTS, Table
from kinroll.operators.joins import lookup_join

Rules = Mapping[str, Column]


def any_of(conditions: Collection[Column]) -> Column:
    return reduce(operator.or_, conditions) if conditions else lit(False)


def lacks_contact(get_column: Callable[[str], Column] = col) -> Column:
    """Check whether a parent has no email or phone. A secondary phone alone counts as a contact."""
    return reduce(
        operator.and_, (is_empty(get_column(contact)) for contact in CONTACT_COLUMNS)
    )


def lacks_age(get_column: Callable[[str], Column] = col) -> Column:
    """Check whether a child has neither an age nor a birth date."""
    return get_column("age").isNull() & get_column("date_of_birth").isNull()


def leaves_before_arriving(get_column: Callable[[str], Column] = col) -> Column:
    """Check whether check-out precedes check-in. The result is null if either time is missing."""
    return get_column("check_out_time") < get_column("check_in_time")


# Each table has one rule that spans several columns.
CROSS_COLUMN_RULES = {
    PARENTS: ("no_contact", lacks_contact),
    CHILDREN: ("no_age", lacks_age),
    ATTENDANCE: ("bad_times", leaves_before_arriving),
}


def build_column_rules(table: Table, columns: Collection[str]) -> Rules:
    """Build the single-column rules (not null, allowed values, maximum length) for ``columns``."""
    enum_columns = [name for name in columns if name in table.allowed]
    max_length_columns = [
        name
        for name in columns
        if name in table.max_lengths and name not in enum_columns
    ]
    return {
        "missing_value": any_of(
            [col(name).isNull() for name in columns if name in table.required]
        ),
        "bad_value": any_of(
            [~col(name).isin(*table.allowed[name]) for name in enum_columns]
        ),
        "too_long": any_of(
            [
                stored_length(col(name)) > table.max_lengths[name]
                for name in max_length_columns
            ]
        ),
    }


def build_row_rules(table: Table, columns: Collection[str]) -> Rules:
    """Build the single-column and cross-column rules for ``columns``, treating all other columns as null."""
    reason, is_violated = CROSS_COLUMN_RULES[table]
    return {
        **build_column_rules(table, columns),
        reason: is_violated(lambda name: col(name) if name in columns else lit(None)),
    }


def rejection_reasons(rules: Rules) -> Column:
    """Return the comma-separated names of the violated rules, in the order given, or ``''`` for a valid row."""
    return concat_ws(
        ",", *(when(is_violated, reason) for reason, is_violated in rules.items())
    )


def with_rejection_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Validate rows, adding the ``reasons`` column used by :func:`filter_accepted` and :func:`refused`."""
    return df.withColumn("reasons", rejection_reasons(rules))


def with_foreign_key_check(
    df: DataFrame, rules: Rules, referenced_ids: DataFrame
) -> DataFrame:
    """Like :func:`with_rejection_reasons`, adding ``no_owner`` if a non-null foreign key is not in ``referenced_ids``."""
    (foreign_key,) = referenced_ids.columns
    joined = lookup_join(
        df, referenced_ids.withColumn("_owned", lit(True)), [foreign_key]
    )
    is_orphan = col(foreign_key).isNotNull() & isnull("_owned")
    return joined.select(
        *df.columns,
        rejection_reasons({**rules, "no_owner": is_orphan}).alias("reasons"),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reasons") == "").drop("reasons")


def refused(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reasons") != "")
