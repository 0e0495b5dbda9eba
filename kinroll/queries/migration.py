"""Queries for the historical sheet migration, covering individual steps and end-to-end runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from kinroll.operators.joins import lookup_join
from kinroll.operators.sheets import PARENT_DETAIL_COLUMNS, find_discarded_values
from kinroll.plans.migration import Migration, migrate, migrate_workbooks
from kinroll.queries.common import SHEETS_DATE, create_scratch_store
from kinroll.session import make_scratch_path
from kinroll.sources.parquet import read_table
from kinroll.sources.workbooks import decode_workbooks, sheet_rows, unreadable_files


def build_sheet_migration(
    spark: SparkSession, data_dir: str, parent_key: str = "source_id"
) -> Migration:
    return Migration(read_table(spark, data_dir, "sheet_rows"), parent_key=parent_key)


def migrate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the parents in the sheets and assign each a sequential ID."""
    return build_sheet_migration(spark, data_dir).parents.select(
        "parent_id", "original_id", *PARENT_DETAIL_COLUMNS
    )


def migrate_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per child in the sheets' slots, with a sequential ID and the parent's new ID."""
    return build_sheet_migration(spark, data_dir).children()


def migrate_attendance(
    spark: SparkSession, data_dir: str, attendance_date: date = SHEETS_DATE
) -> DataFrame:
    """Return one attendance record per child and service with a check-in mark."""
    return build_sheet_migration(spark, data_dir).attendance(attendance_date)


def migration_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows and child slots rejected by the migration."""
    rejects = build_sheet_migration(spark, data_dir).rejects()
    return rejects.select(
        "row_id", "slot", "workbook_name", "sheet_name", "reason", "bad_value"
    )


def migration_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent details discarded when deduplication keeps only each parent's first row."""
    return find_discarded_values(
        build_sheet_migration(spark, data_dir).parent_rows, "original_id", "row_id"
    )


def migrate_parents_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parents by phone number instead of source ID, quarantining rows with no phone number."""
    migration = build_sheet_migration(spark, data_dir, parent_key="phone_number")
    create_scratch_store(spark, "quarantine").current().draft().append(
        "rejects", migration.rows_without_key()
    ).publish()
    return migration.parents.join(migration.merged_sources(), "original_id").selectExpr(
        "original_id AS phone_number",
        "parent_id",
        "row_id AS first_row_id",
        "full_name",
        "email",
        "gender",
        "source_rows",
        "source_ids",
    )


def migration_run(
    spark: SparkSession, data_dir: str, attendance_date: date = SHEETS_DATE
) -> DataFrame:
    """Migrate and export all sheets, then return the row counts and audit results for the exported files."""
    return migrate(
        build_sheet_migration(spark, data_dir),
        make_scratch_path(spark, "migration"),
        attendance_date,
    ).counts


def workbook_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sheets of all .xlsx workbooks into one wide table, recording unreadable files separately."""
    store = create_scratch_store(spark, "workbooks")
    files = read_table(spark, data_dir, "workbook_files")
    decoded = decode_workbooks(files, fill_absent=False)
    store.current().draft().append(
        "unreadable_files", unreadable_files(decoded)
    ).publish()
    return sheet_rows(decoded).drop("file_name")


def workbook_migration_run(
    spark: SparkSession, data_dir: str, attendance_date: date = SHEETS_DATE
) -> DataFrame:
    """Migrate directly from .xlsx files and return each exported child with its parent and service count."""
    files = read_table(spark, data_dir, "workbook_files")
    result = migrate_workbooks(
        files, make_scratch_path(spark, "migration"), attendance_date
    )
    parents, children, attendance = result.tables
    with_parent = lookup_join(
        children,
        parents.select("parent_id", col("full_name").alias("parent_name")),
        ["parent_id"],
    )
    service_counts = attendance.groupBy("child_id").agg(count("*").alias("services"))
    child_details = with_parent.select(
        "child_id", "parent_id", "parent_name", "full_name", "age", "gender"
    )
    return child_details.join(service_counts, "child_id", "left").fillna(
        0, ["services"]
    )
