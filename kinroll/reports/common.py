"""Filters, column expressions and joins shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from kinroll.functions.children import UNKNOWN_GROUP
from kinroll.functions.parsing import seconds_of_day
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import alias_columns
from kinroll.operators.tuning import add_pushdown_barrier


def filter_active(df: DataFrame) -> DataFrame:
    """Return active parents or children, excluding rows where ``is_active`` is false or null."""
    return df.filter(col("is_active"))


def filter_present(attendance: DataFrame) -> DataFrame:
    """Return check-ins, excluding attendance rows where ``was_present`` is false or null."""
    return attendance.filter(col("was_present"))


def age_group_or_unknown() -> Column:
    """Return the ``age_group`` column with nulls replaced by ``Unknown``."""
    return coalesce("age_group", lit(UNKNOWN_GROUP)).alias("age_group")


def join_child_details(
    attendance: DataFrame, children: DataFrame, *child_columns: str | Column
) -> DataFrame:
    """Inner join attendance to children, including inactive ones, and add ``child_columns``."""
    return lookup_join(
        attendance, children.select("child_id", *child_columns), ["child_id"], "inner"
    )


def get_valid_stays(attendance: DataFrame, children: DataFrame) -> DataFrame:
    """Return check-ins with valid, ordered times, adding the age group and ``arrived`` and ``left`` in seconds of day."""
    time_columns = alias_columns(
        arrived=seconds_of_day(col("check_in_time")),
        left=seconds_of_day(col("check_out_time")),
    )
    prefiltered = filter_present(attendance).filter(
        col("check_out_time") >= col("check_in_time")
    )
    parsed = add_pushdown_barrier(
        prefiltered.select("child_id", "attendance_date", "service_name", *time_columns)
    )
    return join_child_details(
        parsed.filter(col("left") >= col("arrived")), children, age_group_or_unknown()
    )
