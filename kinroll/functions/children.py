"""Derived child fields, available as Column expressions and as SQL functions.

The age and age group rules are defined once, as SQL strings, so that both forms stay consistent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, when

from kinroll.functions.text import is_empty

# Age group labels, keyed by minimum age.
AGE_GROUPS = {
    0: "Nursery (0-2 years)",
    3: "Kindergarten (3-5 years)",
    6: "Primary (6-9 years)",
    10: "Juniors (10-12 years)",
    13: "Teens (13+ years)",
}
UNKNOWN_GROUP = "Unknown"


def _completed_years_sql(birth_date: str, as_of: str) -> str:
    # Encoded as YYYYMMDD integers, two dates differ by 10000 for each completed year.
    to_yyyymmdd = "(year({0}) * 10000L + month({0}) * 100 + day({0}))".format
    return f"CAST(({to_yyyymmdd(as_of)} - {to_yyyymmdd(birth_date)}) DIV 10000 AS INT)"


def _age_group_sql(age: str) -> str:
    when_clauses = (
        f"WHEN {age} >= {min_age} THEN '{name}'"
        for min_age, name in reversed(AGE_GROUPS.items())
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{UNKNOWN_GROUP}' END"


def completed_years(birth_date_column: str, as_of_column: str) -> Column:
    """Return completed years between two dates, truncated toward zero. A leap-day birthday falls on 1 March."""
    return expr(_completed_years_sql(f"`{birth_date_column}`", f"`{as_of_column}`"))


def age_group(age_column: str) -> Column:
    """Map an age to its age group; negative and null ages map to ``Unknown``."""
    return expr(_age_group_sql(f"`{age_column}`"))


def fill_relationship(relationship: Column, gender: Column) -> Column:
    """Return the relationship to the parent, inferring it from gender when it is null or empty."""
    inferred = (
        when(gender == "Male", "Son")
        .when(gender == "Female", "Daughter")
        .otherwise("Child")
    )
    return when(is_empty(relationship), inferred).otherwise(relationship)


def register_sql_functions(spark: SparkSession, as_of: date | None = None) -> None:
    """Register ``calculate_age_from_dob(date)`` and ``calculate_age_group(age)`` as temporary SQL functions.

    Ages are calculated on ``as_of``, which defaults to the current date at query time.
    """
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    definitions = {
        "calculate_age_from_dob(born DATE) RETURNS INT": _completed_years_sql(
            "born", as_of_sql
        ),
        "calculate_age_group(age INT) RETURNS STRING": _age_group_sql("age"),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
