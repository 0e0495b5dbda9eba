"""Attendance history, lapse and retention reports for children and families.

The per-child ``collect_set`` results are bounded by the number of dates, weeks or months the data covers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    flatten,
    lit,
    map_from_entries,
    min_by,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from kinroll.functions.dates import calendar_months_between, week_start
from kinroll.functions.numbers import percent, total
from kinroll.model import Tables
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import alias_columns
from kinroll.reports.common import filter_present
from kinroll.reports.views import join_active_families


def summarize_child_history(children: DataFrame, attendance: DataFrame) -> DataFrame:
    """Summarize each child's first and last visit, weeks attended, longest weekly streak and most frequent service."""
    attendance_date = col("attendance_date")
    by_service = (
        filter_present(attendance)
        .groupBy("child_id", "service_name")
        .agg(
            *alias_columns(
                visits=count("*"),
                first=F.min(attendance_date),
                last=F.max(attendance_date),
                weeks=collect_set(week_start(attendance_date)),
            )
        )
    )
    by_child = by_service.groupBy("child_id").agg(
        *alias_columns(
            check_ins=F.sum("visits"),
            first_date=F.min("first"),
            last_date=F.max("last"),
            weeks=sort_array(array_distinct(flatten(collect_list("weeks")))),
            usual_service=min_by(
                "service_name", struct(-col("visits"), "service_name")
            ),
        )
    )
    week_metrics = alias_columns(
        weeks_attended=size("weeks").cast("long"),
        longest_streak=_longest_streak(col("weeks")),
    )
    child_stats = by_child.select(
        "child_id",
        "check_ins",
        "first_date",
        "last_date",
        *week_metrics,
        "usual_service",
    )
    all_children = children.select("child_id").join(child_stats, "child_id", "left")
    return all_children.fillna(0, ["check_ins", "weeks_attended", "longest_streak"])


def _longest_streak(week_starts: Column) -> Column:
    """Return the length of the longest run of consecutive weeks in a sorted, non-empty array of distinct Mondays."""

    def update_longest(longest: Column, index: Column) -> Column:
        # The streak ending at `index` exceeds `longest` if and only if it includes the element at `index - longest`.
        is_consecutive = (
            datediff(week_starts[index], week_starts[index - longest]) == longest * 7
        )
        return longest + is_consecutive.cast("int")

    return aggregate(
        sequence(lit(0), size(week_starts) - 1), lit(0), update_longest
    ).cast("long")


def summarize_families(tables: Tables) -> DataFrame:
    """Summarize child counts, attendance frequency and latest attendance date per parent."""
    visit_aggs = alias_columns(visits=count("*"), dates=collect_set("attendance_date"))
    by_child = filter_present(tables.attendance).groupBy("child_id").agg(*visit_aggs)
    children = tables.children.select("child_id", "parent_id", "is_active").join(
        by_child, "child_id", "left"
    )
    child_dates = children.select(
        "parent_id",
        "is_active",
        "visits",
        posexplode_outer("dates").alias("place", "day"),
    )

    is_first_child_row = coalesce("place", lit(0)) == 0
    count_aggs = {
        "total_children": count_if(is_first_child_row),
        "active_children": count_if(is_first_child_row & col("is_active")),
        "check_ins": total(when(is_first_child_row, col("visits"))),
        "children_seen": count_if(col("place") == 0),
        "days_attended": count_distinct("day"),
    }
    family_stats = child_dates.groupBy("parent_id").agg(
        *alias_columns(**count_aggs, last_date=F.max("day"))
    )
    return (
        tables.parents.select("parent_id")
        .join(family_stats, "parent_id", "left")
        .fillna(0, list(count_aggs))
    )


def find_lapsed_children(
    tables: Tables, as_of: date, min_days_attended: int = 3, min_days_absent: int = 28
) -> DataFrame:
    """Find active children who attended on at least ``min_days_attended`` dates but not in the last ``min_days_absent`` days."""
    attendance_date = col("attendance_date")
    agg_exprs = alias_columns(
        days_attended=size(collect_set(attendance_date)).cast("long"),
        last_date=F.max(attendance_date),
    )
    by_child = (
        filter_present(tables.attendance)
        .filter(attendance_date <= as_of)
        .groupBy("child_id")
        .agg(*agg_exprs)
    )
    attendees = tables.children.join(by_child, "child_id").withColumn(
        "days_absent", datediff(lit(as_of), "last_date")
    )

    is_recent = col("days_absent") < min_days_absent
    lapsed = join_active_families(
        attendees.filter(~is_recent & (col("days_attended") >= min_days_attended)),
        tables.parents,
    )
    recent_check_ins = filter_present(tables.attendance).filter(
        (attendance_date <= as_of)
        & (attendance_date > date_sub(lit(as_of), min_days_absent))
    )
    recent_attendees = tables.children.join(
        recent_check_ins.select("child_id").distinct(), "child_id", "left_semi"
    )
    flagged = lookup_join(
        lapsed,
        recent_attendees.select("parent_id", lit(True).alias("coming")).distinct(),
        ["parent_id"],
    )
    contact_columns = [
        "child_id",
        "child_name",
        "parent_id",
        "parent_name",
        "parent_phone",
        "parent_email",
    ]
    has_attending_sibling = col("coming").isNotNull().alias("sibling_still_comes")
    return flagged.select(
        *contact_columns,
        "days_attended",
        "last_date",
        "days_absent",
        has_attending_sibling,
    )


def compute_cohort_retention(attendance: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of children grouped by the month of their first check-in."""
    months = collect_set(trunc("attendance_date", "month")).alias("months")
    by_child = filter_present(attendance).groupBy("child_id").agg(months)
    monthly_counts = (
        by_child.withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = monthly_counts.groupBy("cohort_month").agg(
        *alias_columns(
            came=map_from_entries(collect_list(struct("month", "count"))),
            last_month=F.max("month"),
        )
    )
    cohort_month = col("cohort_month")
    counts_by_month = col("came")
    with_span = cohorts.withColumn(
        "span",
        calendar_months_between(
            cohort_month, F.max("last_month").over(Window.partitionBy())
        ),
    )
    cohort_grid = with_span.withColumn(
        "months_since", explode(sequence(lit(0), "span"))
    )
    retained_count = coalesce(
        counts_by_month[add_months(cohort_month, "months_since")], lit(0)
    )
    metrics = alias_columns(
        cohort_size=counts_by_month[cohort_month],
        children_present=retained_count,
        retention_pct=percent(retained_count, counts_by_month[cohort_month]),
    )
    return cohort_grid.select("cohort_month", "months_since", *metrics)
