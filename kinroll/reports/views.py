"""The register's three standard reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number

from kinroll.functions.numbers import rounded_mean
from kinroll.model import Tables
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import alias_columns
from kinroll.reports.common import filter_active, join_child_details


def join_families(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Join each child to its parent's details, renaming columns to avoid ambiguity."""
    parent_details = parents.selectExpr(
        "parent_id",
        "full_name AS parent_name",
        "email AS parent_email",
        "phone_number AS parent_phone",
        "secondary_phone_number AS secondary_phone",
        "role_in_church",
        "department_in_church",
    )
    child_details = children.withColumnsRenamed(
        {"full_name": "child_name", "gender": "child_gender"}
    )
    return lookup_join(child_details, parent_details, ["parent_id"], "inner")


def join_active_families(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Apply :func:`join_families` to active children and active parents only."""
    return join_families(filter_active(children), filter_active(parents))


def children_with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return active children of active parents, with the parent's contact details."""
    child_cols = [
        "child_id",
        "child_name",
        "age",
        "age_group",
        "child_gender",
        "date_of_birth",
        "special_needs",
    ]
    parent_cols = [
        "parent_id",
        "parent_name",
        "parent_email",
        "parent_phone",
        "role_in_church",
        "department_in_church",
    ]
    return join_active_families(children, parents).select(
        *child_cols, "relationship_to_parent", *parent_cols
    )


def attendance_detail(tables: Tables) -> DataFrame:
    """Return every attendance record with its child and parent details, regardless of their status flags.

    Children are joined to parents first, so that the largest table goes through only one join.
    """
    detail_cols = [
        "child_name",
        "age",
        "age_group",
        "parent_id",
        "parent_name",
        "parent_phone",
    ]
    joined_df = join_child_details(
        tables.attendance, join_families(tables.children, tables.parents), *detail_cols
    )
    return joined_df.select(
        "attendance_id", "attendance_date", "service_name", "child_id", *detail_cols
    )


def age_group_stats(children: DataFrame) -> DataFrame:
    """Return the count and age statistics of active children per stored age group, youngest group first."""
    agg_exprs = alias_columns(
        total_children=count("*"),
        avg_age=rounded_mean(col("age"), 1),
        min_age=F.min("age"),
        max_age=F.max("age"),
    )
    age_window = Window.orderBy(asc_nulls_last("min_age"), asc_nulls_last("age_group"))
    stats_df = filter_active(children).groupBy("age_group").agg(*agg_exprs)
    return stats_df.withColumn("sort_order", row_number().over(age_window)).orderBy(
        "sort_order"
    )
