"""Queries for the register's reporting views, dashboard and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from kinroll.functions.numbers import total
from kinroll.operators.reshape import alias_columns, union_with_label
from kinroll.plans.publishing import create_views, export_roster, publish_dashboard
from kinroll.plans.weekly import load_submissions
from kinroll.queries.common import (
    RUN_DATE,
    RUN_TIME,
    form_responses,
    create_scratch_store,
    create_scratch_register,
)
from kinroll.reports import dashboard, views
from kinroll.session import make_scratch_path
from kinroll.sources.csv_files import export_tables
from kinroll.sources.parquet import read_stored, read_table, read_tables
from kinroll.sources.register import read_register_tables


def children_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active children joined to their active parent's contact details."""
    return views.children_with_parents(
        *read_tables(spark, data_dir, "children", "parents")
    )


def attendance_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attendance record joined to its child and parent."""
    return views.attendance_detail(read_stored(spark, data_dir))


def age_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child count and age statistics for each age group, youngest first."""
    return views.age_group_stats(read_table(spark, data_dir, "children"))


def dashboard_scorecards(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return counts of registered children and parents, children present this week, and the attendance rate."""
    return dashboard.compute_scorecards(read_stored(spark, data_dir), as_of)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of registered children in each age group."""
    return dashboard.age_distribution(read_table(spark, data_dir, "children"))


def service_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance per service, ranked by check-ins in descending order."""
    return dashboard.service_comparison(read_table(spark, data_dir, "attendance"))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly attendance with the week-over-week change."""
    return dashboard.weekly_trend(read_table(spark, data_dir, "attendance"))


def special_needs_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return children with special needs and their emergency contacts."""
    return dashboard.special_needs_roster(
        *read_tables(spark, data_dir, "children", "parents")
    )


def roster_search(
    spark: SparkSession,
    data_dir: str,
    search: str | None = "ven",
    sort: Sequence[str | Column] = ("child_name",),
) -> DataFrame:
    """Search and sort the roster, and export the result as CSV."""
    children, parents = read_tables(spark, data_dir, "children", "parents")
    roster = export_roster(
        children, parents, make_scratch_path(spark, "roster"), search, sort
    )
    return roster.select("child_id", *roster.drop("child_id").columns)


def children_due_to_move(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find children whose birth date now puts them in another age group, using the SQL views and age functions."""
    create_views(read_stored(spark, data_dir), as_of)
    return spark.sql("""
        SELECT * FROM (
            SELECT child_id, child_name, parent_name, parent_phone, age_group AS stored_age_group,
                calculate_age_group(calculate_age_from_dob(date_of_birth)) AS due_age_group
            FROM vw_children_with_parents WHERE date_of_birth IS NOT NULL
        ) WHERE due_age_group IS DISTINCT FROM stored_age_group
        """)


def dashboard_refresh_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the dashboard before and after the weekly load, and return the scorecards from both snapshots."""
    register = create_scratch_register(spark, data_dir)
    dashboard_store = create_scratch_store(spark, "dashboard")
    before = publish_dashboard(register.current(), dashboard_store, run_time.date())
    load_submissions(register, form_responses(spark, data_dir), run_time)
    after = publish_dashboard(register.current(), dashboard_store, run_time.date())
    snapshots = {"before": before, "after": after}
    return union_with_label(
        "moment",
        {
            name: snapshot.read("dashboard_scorecards")
            for name, snapshot in snapshots.items()
        },
    )


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the register as CSV and read back each parent with its child and attendance row counts."""
    export = export_tables(
        read_stored(spark, data_dir), make_scratch_path(spark, "export")
    )
    parents, children, attendance = read_register_tables(export)
    aggregations = alias_columns(
        child_rows=count("*"), attendance_rows=total(col("count"))
    )
    with_visit_counts = children.join(
        attendance.groupBy("child_id").count(), "child_id", "left"
    )
    counts_by_parent = with_visit_counts.groupBy("parent_id").agg(*aggregations)
    parent_details = parents.select(
        "parent_id",
        "full_name",
        "email",
        "phone_number",
        "address",
        "created_at",
        "is_active",
    )
    return parent_details.join(counts_by_parent, "parent_id", "left").fillna(
        0, ["child_rows", "attendance_rows"]
    )
