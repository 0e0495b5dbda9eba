"""Incremental changes to the register. Each job publishes one new version, including its quarantined rows.

Jobs that modify a subset of stored rows rewrite only the affected partitions.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kinroll.functions.dates import run_timestamp
from kinroll.model import (
    ATTENDANCE,
    CHILDREN,
    PARENTS,
    TABLES,
    VISIT_KEY,
    Table,
    Tables,
)
from kinroll.operators import edits
from kinroll.operators.constraints import filter_accepted, refused
from kinroll.operators.derive import (
    prepare_inserts,
    prepare_updates,
    derive_child_fields,
)
from kinroll.operators.find_or_create import (
    FindOrCreateResult,
    find_or_create_children,
    find_or_create_parents,
)
from kinroll.operators.joins import lookup_join
from kinroll.operators.replay import replay_changes
from kinroll.operators.reshape import union_by_name, union_with_label
from kinroll.operators.tuning import BatchDates
from kinroll.operators.visits import (
    mark_visits_present,
    resolve_visits,
    validate_visits,
)
from kinroll.session import run_concurrently, materialize
from kinroll.sources.register import highest_ids, read_register_tables
from kinroll.sources.store import Transaction, Snapshot, Store

REJECTED_CHANGES = "refused_changes"
REJECTED_VISITS = "rejected_visits"

_PERSON_TABLES = (PARENTS, CHILDREN)


def register_parents(
    register: Store, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Find or create a parent for each request, matching on phone or email. Return the requests with their ids."""
    snapshot = register.current()
    max_id = highest_ids(snapshot, PARENTS)[PARENTS.id_column]
    result = find_or_create_parents(
        requests, snapshot.read(PARENTS.name), max_id, run_time
    )
    stage_created(snapshot.draft(), PARENTS, result, "request_id").publish()
    return result.requests


def register_children(
    register: Store, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Find or create a child for each request, matching on parent, name and age. Return the requests with their ids."""
    snapshot = register.current()
    tables = read_register_tables(snapshot)
    max_id = highest_ids(snapshot, CHILDREN)[CHILDREN.id_column]
    result = find_or_create_children(
        requests, tables.children, tables.parents, max_id, run_time
    )
    stage_created(snapshot.draft(), CHILDREN, result, "line_id").publish()
    return result.requests


def stage_created(
    txn: Transaction, table: Table, result: FindOrCreateResult, request_id_col: str
) -> Transaction:
    """Stage the newly created rows and quarantine the rejected requests."""
    txn.append(table.name, result.created).mark({table.id_column: result.highest_id})
    return txn.append_unseen(
        f"rejected_{table.name}_requests", result.rejected, by=request_id_col
    )


def _replace_rows(txn: Transaction, table: Table, df: DataFrame) -> Transaction:
    """Replace stored rows with the rows of ``df``, matching on id."""
    return txn.remove(table.name, select_id_and_partition_columns(df, table)).append(
        table.name, df
    )


def select_id_and_partition_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the id column and any other column needed to determine a row's partition."""
    return df.select(
        table.id_column, *(["attendance_date"] if table is ATTENDANCE else [])
    )


class VisitBatch(NamedTuple):
    """A batch's ``draft`` transaction, with the attendance id and outcome of each distinct visit and valid line."""

    draft: Transaction
    outcomes: DataFrame
    lines: DataFrame


def stage_visit_upserts(
    state: Snapshot,
    lines: DataFrame,
    run_time: datetime,
    txn: Transaction | None = None,
    *new_children: DataFrame,
) -> VisitBatch:
    """Stage an upsert of the visits in ``lines``: insert new visits and mark existing ones present.

    When extending an open ``txn``, pass any children it adds as ``new_children``.
    """
    validated_df = materialize(
        validate_visits(
            lines, union_by_name([state.read(CHILDREN.name), *new_children])
        )
    )
    valid_df = filter_accepted(validated_df).select("line_id", *VISIT_KEY)
    dates = BatchDates.of(valid_df, "attendance_date")
    existing_df = state.read_around(
        ATTENDANCE.name, dates.rows(lines.sparkSession)
    ).filter(dates.condition())
    max_id = highest_ids(state, ATTENDANCE)[ATTENDANCE.id_column]
    visits, new_max_id = resolve_visits(valid_df, existing_df, ["line_id"], max_id)

    inserts_df = prepare_inserts(
        visits.filter(col("outcome") == "inserted"), ATTENDANCE, run_time
    )
    txn = (
        _replace_rows(
            txn or state.draft(),
            ATTENDANCE,
            materialize(mark_visits_present(existing_df, visits)),
        )
        .append(ATTENDANCE.name, inserts_df)
        .mark({ATTENDANCE.id_column: new_max_id})
        .append_unseen(REJECTED_VISITS, refused(validated_df), by="line_id")
    )
    # Only the first line for each visit changes anything; duplicates are reported as confirmed.
    resolved_df = lookup_join(
        valid_df, visits.withColumnRenamed("line_id", "first_line"), VISIT_KEY
    )
    outcome = when(col("line_id") == col("first_line"), col("outcome")).otherwise(
        "confirmed"
    )
    return VisitBatch(
        txn,
        visits.drop("line_id"),
        resolved_df.withColumn("outcome", outcome).drop("first_line"),
    )


def upsert_visits(register: Store, lines: DataFrame, run_time: datetime) -> VisitBatch:
    """Run :func:`stage_visit_upserts` and publish. The per-line ids are returned but not stored in the register."""
    batch = stage_visit_upserts(register.current(), lines, run_time)
    batch.draft.publish()
    return batch


def update_table(
    register: Store, table: Table, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply a batch of updates to parents or children. Return each targeted row's id and ``outcome``."""
    snapshot = register.current()
    validated_df = materialize(
        edits.apply_and_validate_updates(snapshot.read(table.name), table, changes)
    )
    rejected_df = union_with_label(
        "table_name",
        {table.name: edits.get_rejected_updates(validated_df, table, changes)},
    )
    txn = _replace_rows(
        snapshot.draft(),
        table,
        prepare_updates(filter_accepted(validated_df), table, run_time),
    )
    txn.append_unseen(REJECTED_CHANGES, rejected_df, by="change_id").publish()
    outcome = when(col("reasons") == "", "updated").otherwise("refused")
    return validated_df.select(table.id_column, outcome.alias("outcome"))


def soft_delete_records(
    register: Store, changes: DataFrame, run_time: datetime
) -> Snapshot:
    """Soft-delete the parents and children targeted by ``changes``. Attendance is unchanged."""
    snapshot = register.current()
    txn = snapshot.draft()
    for table in _PERSON_TABLES:
        _replace_rows(
            txn,
            table,
            materialize(
                edits.apply_soft_deletes(
                    snapshot.read(table.name), table, changes, run_time
                )
            ),
        )
    return txn.publish()


def _stage_deletes(state: Snapshot, deletes: Tables) -> Transaction:
    """Stage ``deletes`` in a new transaction, saving the id high-water marks so that ids are never reused."""
    txn = state.draft().mark(highest_ids(state, *TABLES))
    for table, df in deletes.items():
        txn.remove(table.name, select_id_and_partition_columns(df, table))
    return txn


def cascade_delete(register: Store, changes: DataFrame) -> Tables:
    """Delete the targeted parents and children and all dependent rows. Return the deleted ids."""
    snapshot = register.current()
    deletes = edits.resolve_cascading_deletes(read_register_tables(snapshot), changes)
    _stage_deletes(snapshot, deletes).publish()
    return deletes


def replay_change_log(
    register: Store, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply updates, soft deletes and deletes one at a time, in log order. Return the rejected changes."""
    snapshot = register.current()
    tables = read_register_tables(snapshot)
    deletes = edits.resolve_cascading_deletes(tables, changes)
    replay_tasks = (
        partial(replay_changes, tables.of(t), deletes.of(t), t, changes, run_time)
        for t in _PERSON_TABLES
    )
    txn, parents, children = run_concurrently(
        register.spark, partial(_stage_deletes, snapshot, deletes), *replay_tasks
    )

    _replace_rows(txn, PARENTS, parents.written)
    _replace_rows(txn, CHILDREN, children.written)
    rejected_df = union_with_label(
        "table_name", {PARENTS.name: parents.refused, CHILDREN.name: children.refused}
    )
    txn.append_unseen(REJECTED_CHANGES, rejected_df, by="change_id").publish()
    return rejected_df


def refresh_ages(register: Store, run_time: datetime) -> DataFrame:
    """Recompute every child's age and age group. Return the old and new values and whether the child ``moved`` group."""
    snapshot = register.current()
    old_value_cols = {"old_age": col("age"), "old_age_group": col("age_group")}
    children = snapshot.read(CHILDREN.name).withColumns(
        {**old_value_cols, "updated_at": run_timestamp(run_time)}
    )
    refreshed_df = derive_child_fields(children)
    snapshot.draft().replace(
        CHILDREN.name, refreshed_df.drop(*old_value_cols)
    ).publish()
    group_changed = ~col("age_group").eqNullSafe(col("old_age_group"))
    return refreshed_df.select(
        "child_id",
        "old_age",
        "age",
        "old_age_group",
        "age_group",
        group_changed.alias("moved"),
    )


def compact(store: Store) -> Snapshot:
    """Compact the small files left by frequent runs into a few per partition, in a register or a streaming store."""
    snapshot = store.current()
    txn = snapshot.draft()
    for name in snapshot.datasets:
        txn.replace(name, snapshot.read(name).hint("rebalance"))
    return txn.publish()
