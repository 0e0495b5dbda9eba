"""Merging of external files into an existing register, and deduplication of the register's own records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from kinroll.functions.text import empty_to_null, name_key
from kinroll.model import (
    ATTENDANCE,
    CHILDREN,
    PARENTS,
    TABLES,
    VISIT_KEY,
    Table,
    Tables,
)
from kinroll.operators.derive import prepare_updates
from kinroll.operators.find_or_create import (
    find_or_create_children,
    find_or_create_parents,
)
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import alias_columns, union_by_name, union_with_label
from kinroll.plans.maintenance import (
    select_id_and_partition_columns,
    stage_created,
    stage_visit_upserts,
)
from kinroll.session import materialize
from kinroll.sources.csv_files import UNREADABLE_LINE, read_import_files
from kinroll.sources.register import highest_ids, read_register_tables
from kinroll.sources.store import Snapshot, Store

_VISIT_OUTCOME_MAP = {"inserted": "created", "confirmed": "found"}


def merge_files(
    register: Store, folder: str, schemas: Mapping[str, StructType], run_time: datetime
) -> DataFrame:
    """Apply :func:`merge_staged` to the CSV files in ``folder``. Lines that do not match their schema are rejected."""

    def nullify_malformed(table: Table, lines: DataFrame) -> DataFrame:
        cols_to_null = [
            name
            for name in lines.columns
            if name in table.schema.names and name != "was_present"
        ]
        return materialize(
            lines.withColumns(
                {n: when(isnull(UNREADABLE_LINE), col(n)) for n in cols_to_null}
            )
        )

    staged = read_import_files(register.spark, folder, schemas)
    return merge_staged(
        register,
        Tables(*(nullify_malformed(*item) for item in staged.items())),
        run_time,
    )


def merge_staged(register: Store, staged: Tables, run_time: datetime) -> DataFrame:
    """Find or create the staged parents, then the children, then upsert the visits, all as one version.

    The ids in ``staged`` are local to the batch: each maps to the record that its first accepted line found or
    created. Returns every line's ``table_name``, ``line_id``, ``outcome`` and ``register_id`` (the child's id
    for a visit). Visits not marked present are ``skipped``.
    """
    snapshot = register.current()
    tables = read_register_tables(snapshot)
    max_ids = highest_ids(snapshot, PARENTS, CHILDREN)

    requests = staged.parents.withColumnsRenamed(
        {"line_id": "request_id", "parent_id": "staged_id"}
    )
    parents = find_or_create_parents(
        requests, tables.parents, max_ids["parent_id"], run_time
    )
    parent_lines = parents.requests.withColumnsRenamed(
        {"request_id": "line_id", "parent_id": "register_id"}
    )

    requests = _remap_foreign_key(staged.children, "parent_id", parent_lines)
    all_parents = union_by_name([tables.parents, parents.created])
    children = find_or_create_children(
        requests, tables.children, all_parents, max_ids["child_id"], run_time
    )
    staged_ids = staged.children.selectExpr("line_id", "child_id AS staged_id")
    child_lines = children.requests.withColumnRenamed("child_id", "register_id").join(
        staged_ids, "line_id"
    )

    txn = stage_created(
        stage_created(snapshot.draft(), PARENTS, parents, "request_id"),
        CHILDREN,
        children,
        "line_id",
    )
    requests = _remap_foreign_key(
        staged.attendance.filter("was_present"), "child_id", child_lines
    )
    visits = stage_visit_upserts(snapshot, requests, run_time, txn, children.created)
    visits.draft.publish()

    upserted_df = visits.lines.withColumnRenamed("child_id", "register_id").replace(
        _VISIT_OUTCOME_MAP, subset=["outcome"]
    )
    outcome = coalesce(
        "outcome", when(col("was_present"), "rejected").otherwise("skipped")
    )
    visit_lines = staged.attendance.join(upserted_df, "line_id", "left").withColumn(
        "outcome", outcome
    )
    lines = Tables(parent_lines, child_lines, visit_lines)
    outcomes_by_table = {
        table.name: df.select("line_id", "outcome", "register_id")
        for table, df in lines.items()
    }
    return union_with_label("table_name", outcomes_by_table)


def _remap_foreign_key(
    lines: DataFrame, fk_col: str, referenced_lines: DataFrame
) -> DataFrame:
    """Replace the staged id in ``fk_col`` with its register id, or null if there is no match."""
    accepted_groups = referenced_lines.filter("outcome != 'rejected'").groupBy(
        "staged_id"
    )
    id_mapping_df = accepted_groups.agg(min_by("register_id", "line_id").alias(fk_col))
    return lookup_join(
        lines.withColumnRenamed(fk_col, "staged_id"), id_mapping_df, ["staged_id"]
    )


def get_merged_dataset_name(table: Table) -> str:
    """Return the name of the dataset holding the merged duplicates of ``table``, each with its survivor's ``kept_id``."""
    return f"merged_{table.name}"


def merge_duplicates(register: Store, run_time: datetime) -> Snapshot:
    """Deduplicate parents by phone, then children by parent, name and age, then visits by key, as one version.

    The row with the lowest id survives, and foreign keys to its duplicates are remapped to it. It becomes active
    or present if any duplicate was, but inherits no other values.
    """
    snapshot = register.current()
    txn = snapshot.draft().mark(highest_ids(snapshot, *TABLES))
    duplicates = {}
    dedup_keys = {
        PARENTS: [empty_to_null(col("phone_number"))],
        CHILDREN: [col("parent_id"), name_key(col("full_name")), col("age")],
        ATTENDANCE: [col(name) for name in VISIT_KEY],
    }
    for table, existing_df in read_register_tables(snapshot).items():
        df = existing_df.withColumn("stored", struct("*"))
        if table.owner:
            fk_col = table.owner.id_column
            joined_df = lookup_join(
                df, duplicates[table.owner].select(fk_col, "kept_id"), [fk_col]
            )
            df = joined_df.withColumn(fk_col, coalesce("kept_id", fk_col)).drop(
                "kept_id"
            )
        df = _add_survivor_id(df, table, dedup_keys[table])
        is_survivor = col("kept_id") == col(table.id_column)
        affected_df = materialize(
            df.filter(
                ~is_survivor | ~struct(*existing_df.columns).eqNullSafe(col("stored"))
            )
        )

        duplicates[table], updated_df = affected_df.filter(~is_survivor).select(
            "stored.*", "kept_id"
        ), affected_df.filter(is_survivor)
        updated_df = (
            updated_df.select(*existing_df.columns)
            if table is ATTENDANCE
            else prepare_updates(updated_df, table, run_time)
        )
        txn.remove(
            table.name, select_id_and_partition_columns(affected_df, table)
        ).append(table.name, updated_df)
        txn.append(get_merged_dataset_name(table), duplicates[table])
    return txn.publish()


def _add_survivor_id(
    df: DataFrame, table: Table, dedup_key: Sequence[Column]
) -> DataFrame:
    """Add ``kept_id``, the lowest id per non-null ``dedup_key``, and OR the active or present flag across each group."""
    flag_col = "was_present" if table is ATTENDANCE else "is_active"
    key_cols = {f"key{i}": expr for i, expr in enumerate(dedup_key)}
    keyed_df = df.withColumns(key_cols)
    agg_exprs = alias_columns(
        kept_id=F.min(table.id_column), any_flag=bool_or(flag_col), size=count("*")
    )
    duplicate_groups_df = (
        keyed_df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(*agg_exprs)
        .filter("size > 1")
    )
    survivor_id = coalesce("kept_id", table.id_column)
    merged_flag = when(col("any_flag"), True).otherwise(col(flag_col))
    return lookup_join(keyed_df, duplicate_groups_df, list(key_cols)).withColumns(
        {"kept_id": survivor_id, flag_col: merged_flag}
    )
