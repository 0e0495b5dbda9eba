"""Data quality checks for the staged files and audits of the stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinroll.model import ATTENDANCE, CHILDREN, CONTACT_COLUMNS, VISIT_KEY, Table
from kinroll.operators.constraints import (
    lacks_age,
    lacks_contact,
    leaves_before_arriving,
)
from kinroll.operators.reshape import union_with_label
from kinroll.reports import quality
from kinroll.sources.parquet import read_staged, read_stored, read_table


def _check_staged_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    violations = {
        f"staged_{table.name}": check(df, table)
        for table, df in read_staged(spark, data_dir).items()
    }
    return union_with_label("table_name", violations)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of the staged tables."""
    return _check_staged_tables(spark, data_dir, quality.missing_values)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged genders and service names that are not among the allowed values."""
    return _check_staged_tables(spark, data_dir, quality.disallowed_values)


def check_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that exceed their column's maximum length."""
    return _check_staged_tables(spark, data_dir, quality.overlong_values)


def check_contact_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged parents with neither an email nor any phone number."""
    violations = read_table(spark, data_dir, "staged_parents").filter(lacks_contact())
    return violations.select("line_id", "parent_id", "full_name")


def check_age_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged and stored children with neither an age nor a birth date."""
    violations = {
        table_name: read_table(spark, data_dir, table_name)
        .filter(lacks_age())
        .select(col(id_column).alias("record_id"), "child_id", "parent_id", "full_name")
        for table_name, id_column in (
            ("staged_children", "line_id"),
            ("children", "child_id"),
        )
    }
    return union_with_label("table_name", violations)


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged visits whose check-out time precedes their check-in time."""
    violations = read_table(spark, data_dir, "staged_attendance").filter(
        leaves_before_arriving()
    )
    return violations.drop("service_name", "was_present")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a duplicate primary key or visit key."""
    staged = read_staged(spark, data_dir)
    duplicates = {
        table.id_column: quality.find_duplicate_keys(df, [table.id_column])
        for table, df in staged.items()
    }
    return union_with_label(
        "key_name",
        duplicates
        | {"visit": quality.find_duplicate_keys(staged.attendance, VISIT_KEY)},
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged children and visits whose foreign key has no match in the referenced staged table."""
    staged = read_staged(spark, data_dir)

    def find_orphans(table: Table) -> DataFrame:
        foreign_key = table.owner.id_column
        orphans = quality.find_orphan_rows(
            staged.of(table), staged.of(table.owner), foreign_key
        )
        return orphans.select("line_id", col(foreign_key).alias("missing_id"))

    return union_with_label(
        "table_name",
        {
            f"staged_{table.name}": find_orphans(table)
            for table in (CHILDREN, ATTENDANCE)
        },
    )


def audit_orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orphan IDs for both foreign keys between the staged tables."""
    parents, children, attendance = read_staged(spark, data_dir)
    audits = {
        "attendance_to_children": quality.audit_foreign_key(
            attendance, children, "child_id"
        ),
        "children_to_parents": quality.audit_foreign_key(
            children, parents, "parent_id"
        ),
    }
    return union_with_label("link", audits)


def audit_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint of each stored table."""
    return quality.audit_tables(read_stored(spark, data_dir))


def audit_missing_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored parents with neither an email nor a primary phone number."""
    violations = quality.find_parents_without_primary_contact(
        read_table(spark, data_dir, "parents")
    )
    return violations.select("parent_id", "full_name", *CONTACT_COLUMNS, "is_active")


def relationship_sample(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the children with the lowest IDs to spot-check the populated ``relationship_to_parent`` values."""
    children = read_table(spark, data_dir, "children")
    return (
        children.select("child_id", "full_name", "gender", "relationship_to_parent")
        .orderBy("child_id")
        .limit(size)
    )


def reconcile_staged_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged attendance against the register for each date."""
    staged_attendance = read_table(spark, data_dir, "staged_attendance")
    return quality.reconcile_attendance(
        staged_attendance, read_table(spark, data_dir, "attendance")
    )
