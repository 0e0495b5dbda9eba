"""Batch updates, soft deletes and hard deletes for stored parents and children.

A change has a ``change_id``, a ``changed_at`` and a ``change_kind``, and identifies its target row by
``parent_id`` or ``child_id``. An update sets ``field_name`` to ``new_value``, which is given as a string.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from kinroll.functions.parsing import parse_integer, parse_iso_date
from kinroll.model import ATTENDANCE, CHILDREN, CONTACT_COLUMNS, PARENTS, Table, Tables
from kinroll.operators.constraints import (
    any_of,
    refused,
    build_row_rules,
    with_rejection_reasons,
)
from kinroll.operators.derive import prepare_updates
from kinroll.operators.joins import broadcast_if_small, lookup_join
from kinroll.operators.reshape import alias_columns
from kinroll.session import materialize

CHANGE_ORDER = ("changed_at", "change_id")

EDITABLE_COLUMNS = {
    PARENTS: ("full_name", "gender", *CONTACT_COLUMNS, "address"),
    CHILDREN: (
        "full_name",
        "gender",
        "age",
        "date_of_birth",
        "special_needs",
        "relationship_to_parent",
    ),
}
_PARSERS = {"age": parse_integer, "date_of_birth": parse_iso_date}


def is_update_of(fields: Sequence[str]) -> Column:
    return (col("change_kind") == "update") & col("field_name").isin(*fields)


def latest_change(value: Column | str, condition: Column) -> Column:
    """Aggregate to the latest change matching ``condition``, as a struct of ``CHANGE_ORDER`` and ``value``."""
    return F.max(when(condition, struct(*CHANGE_ORDER, value)))


def latest_edits(fields: Sequence[str]) -> list[Column]:
    """Return one ``<field>_edit`` aggregate per field, holding its latest change or null if it has none."""
    return [
        latest_change("new_value", col("field_name") == name).alias(f"{name}_edit")
        for name in fields
    ]


def apply_and_validate_edits(
    df: DataFrame,
    table: Table,
    is_edited: Callable[[str], Column],
    new_text: Callable[[str], Column],
) -> DataFrame:
    """Apply new values to the editable fields, then validate the resulting rows and add rejection ``reasons``."""
    fields = EDITABLE_COLUMNS[table]
    new_values = {
        name: _PARSERS[name](new_text(name)) if name in _PARSERS else new_text(name)
        for name in fields
    }
    edited = df.withColumns(
        {
            name: when(is_edited(name), new_values[name]).otherwise(col(name))
            for name in fields
        }
    )
    parse_failures = [
        is_edited(name) & new_text(name).isNotNull() & col(name).isNull()
        for name in fields
        if name in _PARSERS
    ]
    return with_rejection_reasons(
        edited, {"unreadable": any_of(parse_failures), **build_row_rules(table, fields)}
    )


def apply_and_validate_updates(
    stored: DataFrame, table: Table, changes: DataFrame
) -> DataFrame:
    """Return the stored rows targeted by a batch of updates, with the edits applied and rejection ``reasons``.

    Each field takes its latest change. These changes are accepted or rejected atomically per row.
    """
    fields = EDITABLE_COLUMNS[table]
    edits_by_id = (
        changes.filter(is_update_of(fields))
        .groupBy(table.id_column)
        .agg(*latest_edits(fields))
    )
    validated = apply_and_validate_edits(
        stored.join(edits_by_id, table.id_column),
        table,
        is_edited=lambda name: col(f"{name}_edit").isNotNull(),
        new_text=lambda name: col(f"{name}_edit.new_value"),
    )
    return validated.select(*table.schema.names, "reasons")


def get_rejected_updates(
    validated: DataFrame, table: Table, changes: DataFrame
) -> DataFrame:
    """Return the distinct updates to rows rejected by :func:`apply_and_validate_updates`, with each row's reasons."""
    rejections = refused(validated).select(table.id_column, "reasons")
    return lookup_join(
        changes.filter(is_update_of(EDITABLE_COLUMNS[table])),
        rejections,
        [table.id_column],
        "inner",
    ).distinct()


def apply_soft_deletes(
    stored: DataFrame, table: Table, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the stored rows targeted by soft deletes, marked inactive. Soft deletes do not cascade."""
    ids = (
        changes.filter(col("change_kind") == "deactivate")
        .select(table.id_column)
        .distinct()
    )
    target_rows = stored.join(ids, table.id_column, "left_semi")
    return prepare_updates(
        target_rows.withColumn("is_active", lit(False)), table, run_time
    )


def resolve_cascading_deletes(stored: Tables, changes: DataFrame) -> Tables:
    """Return the id of each stored row to delete, its ``cause``, and the earliest delete that removes it.

    Deletes cascade from parents to children, and from children to attendance. The cause is ``direct`` if any
    delete targets the row itself, and otherwise ``cascade``. Attendance rows also include their date.
    """
    deletes = changes.filter(col("change_kind") == "delete")

    def find_direct_deletes(table: Table) -> DataFrame:
        earliest_deletes = deletes.groupBy(table.id_column).agg(
            F.min(struct(*CHANGE_ORDER)).alias("removed_by")
        )
        ids = stored.of(table).select(table.id_column)
        return ids.join(earliest_deletes, table.id_column).withColumn(
            "cause", lit("direct")
        )

    def find_cascaded_deletes(
        table: Table, deleted_owners: DataFrame, *extra_columns: str
    ) -> DataFrame:
        dependent_rows = lookup_join(
            stored.of(table),
            broadcast_if_small(deleted_owners),
            [table.owner.id_column],
            "inner",
        )
        return dependent_rows.select(
            table.id_column, *extra_columns, "removed_by", lit("cascade").alias("cause")
        )

    parents = materialize(find_direct_deletes(PARENTS))
    child_deletes = find_direct_deletes(CHILDREN).unionByName(
        find_cascaded_deletes(CHILDREN, parents)
    )
    cause = max_by("cause", col("cause") == "direct")
    children = materialize(
        child_deletes.groupBy("child_id").agg(
            *alias_columns(removed_by=F.min("removed_by"), cause=cause)
        )
    )
    return Tables(
        parents,
        children,
        materialize(find_cascaded_deletes(ATTENDANCE, children, "attendance_date")),
    )
