"""Publishing of the register to downstream consumers: SQL views, dashboard datasets and the roster export."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from kinroll.functions.children import register_sql_functions
from kinroll.model import Tables
from kinroll.operators.keys import assign_ids
from kinroll.reports import dashboard, views
from kinroll.sources.csv_files import export_csv
from kinroll.sources.register import read_register_tables
from kinroll.sources.store import Snapshot, Store


def create_views(tables: Tables, as_of: date | None = None) -> None:
    """Create the register's three temp views and register the age functions for use in ``spark.sql``."""
    views_by_name = {
        "vw_children_with_parents": views.children_with_parents(
            tables.children, tables.parents
        ),
        "vw_attendance_detail": views.attendance_detail(tables),
        "vw_age_group_stats": views.age_group_stats(tables.children),
    }
    for name, df in views_by_name.items():
        df.createOrReplaceTempView(name)
    register_sql_functions(tables.parents.sparkSession, as_of)


def publish_dashboard(
    snapshot: Snapshot, dashboard_store: Store, as_of: date, **extras: DataFrame
) -> Snapshot:
    """Publish the dashboard datasets and any ``extras`` from one snapshot, and point the SQL views at it."""
    tables = read_register_tables(snapshot)
    datasets = {
        "dashboard_scorecards": dashboard.compute_scorecards(tables, as_of),
        "age_distribution": dashboard.age_distribution(tables.children),
        "service_comparison": dashboard.service_comparison(tables.attendance),
        "weekly_trend": dashboard.weekly_trend(tables.attendance),
        "roster": dashboard.build_roster(tables.children, tables.parents),
        "special_needs_roster": dashboard.special_needs_roster(
            tables.children, tables.parents
        ),
    }
    txn = dashboard_store.current().draft().mark({"register_version": snapshot.version})
    for name, df in (datasets | extras).items():
        txn.replace(name, df)
    published = txn.publish()
    create_views(tables, as_of)
    return published


def export_roster(
    children: DataFrame,
    parents: DataFrame,
    folder: str,
    search: str | None = None,
    sort: Sequence[str | Column] = ("child_name",),
) -> DataFrame:
    """Export the filtered roster as CSV, sorted within and across files, and return it with ``sort_order``."""
    roster_df = assign_ids(
        dashboard.build_roster(children, parents, search),
        "sort_order",
        [*sort, "child_id"],
    ).rows
    export_csv({"roster": roster_df}, folder)
    return roster_df
