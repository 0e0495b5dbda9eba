"""Dashboard datasets. The unpartitioned windows here only process one row per age group, service or week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    lower,
    row_number,
    sequence,
    when,
)

from kinroll.functions.dates import week_start
from kinroll.functions.numbers import percent
from kinroll.functions.text import has_text
from kinroll.model import Tables
from kinroll.operators.constraints import any_of
from kinroll.operators.distinct import count_rows_and_ids
from kinroll.operators.reshape import ones, aggregate_totals
from kinroll.reports.common import filter_active, age_group_or_unknown, filter_present
from kinroll.reports.views import join_active_families

_SEARCH_COLUMNS = ("child_name", "parent_name", "parent_email", "parent_phone")


def compute_scorecards(tables: Tables, as_of: date) -> DataFrame:
    """Compute active child and parent counts, plus distinct attendees and attendance rate for the week of ``as_of``."""
    monday = as_of - timedelta(days=as_of.weekday())
    this_week = filter_present(tables.attendance).filter(
        col("attendance_date").between(monday, monday + timedelta(days=6))
    )
    counts = aggregate_totals(
        [
            ones(filter_active(tables.children), "total_children"),
            ones(filter_active(tables.parents), "total_parents"),
            ones(this_week.select("child_id").distinct(), "weekly_attendance"),
        ]
    )
    return counts.withColumn(
        "attendance_rate", percent(col("weekly_attendance"), col("total_children"))
    )


def age_distribution(children: DataFrame) -> DataFrame:
    """Compute the count and percentage of active children in each age group."""
    group_counts = (
        filter_active(children)
        .groupBy(age_group_or_unknown())
        .agg(count("*").alias("total_children"))
    )
    grand_total = F.sum("total_children").over(Window.partitionBy())
    return group_counts.withColumn(
        "share_pct", percent(col("total_children"), grand_total)
    )


def service_comparison(attendance: DataFrame) -> DataFrame:
    """Count all-time check-ins and distinct children per service, ranked by check-ins in descending order."""
    service_counts = count_rows_and_ids(
        filter_present(attendance),
        ["service_name"],
        "child_id",
        "check_ins",
        "distinct_children",
    )
    return service_counts.withColumn(
        "popularity",
        row_number().over(Window.orderBy(desc("check_ins"), "service_name")),
    )


def weekly_trend(attendance: DataFrame) -> DataFrame:
    """Compute weekly (Monday to Sunday) attendance and week-over-week change, filling missing weeks with zeros."""
    check_ins = filter_present(attendance).withColumn(
        "week", week_start(col("attendance_date"))
    )
    weekly_counts = count_rows_and_ids(
        check_ins, ["week"], "child_id", "check_ins", "children_present"
    )

    week = col("week")
    range_end = coalesce(date_sub(lead("week").over(Window.orderBy("week")), 7), week)
    week_ranges = weekly_counts.withColumn(
        "weeks", sequence(week, range_end, expr("INTERVAL 7 DAYS"))
    )
    gap_filled = week_ranges.withColumn("week_start", explode("weeks")).select(
        "week_start",
        *(
            when(col("week_start") == week, col(name)).otherwise(0).alias(name)
            for name in weekly_counts.columns[1:]
        ),
    )
    previous_count = lag("children_present").over(Window.orderBy("week_start"))
    change = col("children_present") - previous_count
    return gap_filled.withColumns(
        {"children_change": change, "change_pct": percent(change, previous_count)}
    )


def build_roster(
    children: DataFrame, parents: DataFrame, search: str | None = None
) -> DataFrame:
    """List active children with parent contacts, optionally filtered by a case-insensitive name or contact ``search``."""
    roster = join_active_families(children, parents).select(
        "child_id", "child_name", "age", "age_group", *_SEARCH_COLUMNS[1:]
    )
    if not search:
        return roster
    return roster.filter(
        any_of([lower(name).contains(lower(lit(search))) for name in _SEARCH_COLUMNS])
    )


def special_needs_roster(children: DataFrame, parents: DataFrame) -> DataFrame:
    """List active children who have special needs, with their parent's phone numbers and email."""
    child_columns = [
        "child_id",
        "child_name",
        "age",
        "age_group",
        "special_needs",
        "allergies",
    ]
    roster = join_active_families(children.filter(has_text("special_needs")), parents)
    return roster.select(
        *child_columns, "parent_name", "parent_phone", "secondary_phone", "parent_email"
    )
