"""Queries that apply find-or-create requests, updates and deletes to an existing register."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from kinroll.functions.children import register_sql_functions
from kinroll.model import (
    ATTENDANCE,
    CHILDREN,
    CONTACT_COLUMNS,
    PARENTS,
    TABLES,
    VISIT_KEY,
    Table,
)
from kinroll.operators.find_or_create import match_by_contact
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import union_by_name, union_with_label
from kinroll.plans import maintenance, merging
from kinroll.queries.common import RUN_TIME, create_scratch_register
from kinroll.sources.parquet import read_staged, read_table, read_tables
from kinroll.sources.store import Snapshot

NEXT_AGE_REFRESH = datetime(2027, 2, 28, 18)


def _union_records(tables: Iterable[tuple[Table, DataFrame]]) -> DataFrame:
    """Union rows from several tables, identifying each by ``table_name`` and ``record_id``."""
    renamed = {
        table.name: df.withColumnRenamed(table.id_column, "record_id")
        for table, df in tables
    }
    return union_with_label("table_name", renamed)


def _read_person_records(snapshot: Snapshot) -> DataFrame:
    return _union_records(
        (table, snapshot.read(table.name)) for table in (PARENTS, CHILDREN)
    )


def _read_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_changes")


def parent_match_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to an existing parent by phone or email, without creating records."""
    matched = match_by_contact(
        *read_tables(spark, data_dir, "parent_requests", "parents")
    )
    return matched.select("request_id", "parent_id", "matched_by")


def parent_find_or_create(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find or create each request's parent by phone or email, as if the requests were processed sequentially."""
    register = create_scratch_register(spark, data_dir, PARENTS)
    requests = read_table(spark, data_dir, "parent_requests")
    return maintenance.register_parents(register, requests, run_time).select(
        "request_id", "parent_id", "outcome"
    )


def child_find_or_create(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find or create each staged child by parent, name and age, as if the rows were processed sequentially."""
    register = create_scratch_register(spark, data_dir, PARENTS, CHILDREN)
    resolved = maintenance.register_children(
        register, read_table(spark, data_dir, "staged_children"), run_time
    )
    return resolved.select("line_id", "child_id", "outcome")


def attendance_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the staged visits, inserting new ones and marking existing ones present, and return the attendance table."""
    register = create_scratch_register(spark, data_dir, CHILDREN, ATTENDANCE)
    outcomes = maintenance.upsert_visits(
        register, read_table(spark, data_dir, "staged_attendance"), run_time
    ).outcomes
    merged = lookup_join(
        register.current().read(ATTENDANCE.name),
        outcomes.select(*VISIT_KEY, "outcome"),
        VISIT_KEY,
    )
    return merged.drop("checked_in_by", "notes").fillna({"outcome": "untouched"})


def _update_and_read_table(
    spark: SparkSession, data_dir: str, table: Table, run_time: datetime
) -> DataFrame:
    """Update a table and read it back with each row's ``outcome``."""
    register = create_scratch_register(spark, data_dir, table)
    outcomes = maintenance.update_table(
        register, table, _read_record_changes(spark, data_dir), run_time
    )
    return (
        register.current()
        .read(table.name)
        .join(outcomes, table.id_column, "left")
        .fillna({"outcome": "untouched"})
    )


def parents_update(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply a batch of updates and return the parents, each marked as updated, refused or untouched."""
    updated = _update_and_read_table(spark, data_dir, PARENTS, run_time)
    detail_cols = [
        "full_name",
        "email",
        "gender",
        "phone_number",
        "secondary_phone_number",
        "address",
    ]
    return updated.select("parent_id", *detail_cols, "updated_at", "outcome")


def children_update(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply a batch of updates and return the children, with age, age group and relationship recomputed."""
    updated = _update_and_read_table(spark, data_dir, CHILDREN, run_time)
    detail_cols = [
        "full_name",
        "date_of_birth",
        "age",
        "age_group",
        "gender",
        "special_needs",
        "relationship_to_parent",
    ]
    return updated.select("child_id", *detail_cols, "updated_at", "outcome")


def children_refresh_ages(
    spark: SparkSession, data_dir: str, run_time: datetime = NEXT_AGE_REFRESH
) -> DataFrame:
    """Recompute ages and age groups, register both rules as SQL functions, and return children whose group changed."""
    register_sql_functions(spark, run_time.date())
    return maintenance.refresh_ages(
        create_scratch_register(spark, data_dir, CHILDREN), run_time
    )


def deactivate_records(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply a batch of soft deletes and return all parents and children."""
    register = create_scratch_register(spark, data_dir, PARENTS, CHILDREN)
    snapshot = maintenance.soft_delete_records(
        register, _read_record_changes(spark, data_dir), run_time
    )
    return _read_person_records(snapshot).select(
        "table_name", "record_id", "is_active", "updated_at", "age"
    )


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete parents and children, cascading to dependent rows, and return each deleted row with its cause."""
    deleted = maintenance.cascade_delete(
        create_scratch_register(spark, data_dir), _read_record_changes(spark, data_dir)
    )
    return _union_records(deleted.items()).select("table_name", "record_id", "cause")


def change_log_replay(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay the full change log in order and return the remaining parents and children."""
    register = create_scratch_register(spark, data_dir)
    key_cols = ["table_name", "record_id"]
    rejected = maintenance.replay_change_log(
        register, _read_record_changes(spark, data_dir), run_time
    )
    record_id = when(col("table_name") == PARENTS.name, col("parent_id")).otherwise(
        col("child_id")
    )
    rejected_counts = (
        rejected.withColumn("record_id", record_id)
        .groupBy(*key_cols)
        .agg(count("*").alias("refused_changes"))
    )
    detail_cols = [
        "full_name",
        "gender",
        *CONTACT_COLUMNS,
        "age",
        "age_group",
        "relationship_to_parent",
    ]
    people = _read_person_records(register.current()).select(
        *key_cols, *detail_cols, "is_active", "updated_at"
    )
    return people.join(rejected_counts, key_cols, "left").fillna(0, ["refused_changes"])


def merge_staged_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the staged rows into the existing register and return each row's outcome and resolved id."""
    return merging.merge_staged(
        create_scratch_register(spark, data_dir), read_staged(spark, data_dir), run_time
    )


def register_dedupe_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Deduplicate parents, children and visits, and map each row to its surviving record's id, foreign key and flag."""
    snapshot = merging.merge_duplicates(
        create_scratch_register(spark, data_dir), run_time
    )

    def build_survivor_mapping(table: Table) -> DataFrame:
        foreign_key = table.owner.id_column if table.owner else "CAST(NULL AS BIGINT)"
        flag_col = "was_present" if table is ATTENDANCE else "is_active"
        survivors = snapshot.read(table.name).selectExpr(
            f"{table.id_column} kept_id", f"{foreign_key} owner_id", f"{flag_col} flag"
        )
        merged_ids = snapshot.read(merging.get_merged_dataset_name(table)).select(
            table.id_column, "kept_id"
        )
        return union_by_name(
            [
                survivors.selectExpr(f"kept_id AS {table.id_column}", "*"),
                lookup_join(merged_ids, survivors, ["kept_id"]),
            ]
        )

    return _union_records((table, build_survivor_mapping(table)) for table in TABLES)
