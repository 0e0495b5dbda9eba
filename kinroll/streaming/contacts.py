"""Maintain a contact list from a change feed whose events may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, when
from pyspark.sql.streaming import StreamingQuery

from kinroll.model import CONTACT_COLUMNS
from kinroll.operators.edits import is_update_of, latest_edits
from kinroll.operators.reshape import alias_columns, union_by_name
from kinroll.session import materialize
from kinroll.sources.store import (
    Transaction,
    Snapshot,
    Store,
    partition_by_id_range,
    partition_by_week,
)
from kinroll.streaming.batches import start_micro_batch_query

CONTACT_LIST = "contacts"
_APPLIED_CHANGES = "applied_changes"
_EDIT_COLUMNS = [f"{column}_edit" for column in CONTACT_COLUMNS]


def stream_contacts(
    changes: DataFrame,
    parents: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into ``contacts`` the stored parents whose email or phone numbers were edited.

    Each value is stored with the edit that set it, so an older edit never overwrites a newer one.
    A batch reads only the ``applied_changes`` partitions for its weeks and the ``contacts`` partitions for its parents.
    """

    def stage_batch(snapshot: Snapshot, batch: DataFrame) -> Transaction:
        edits = batch.filter(is_update_of(CONTACT_COLUMNS)).withColumn(
            "changed_on", col("changed_at").cast("date")
        )
        txn = snapshot.draft()
        new_edits = edits.distinct()
        existing_dfs = []
        if _APPLIED_CHANGES in snapshot:
            new_edits = new_edits.join(
                snapshot.read_around(_APPLIED_CHANGES, edits), "change_id", "left_anti"
            )
        new_edits = materialize(new_edits)
        updates = new_edits.groupBy("parent_id").agg(
            *latest_edits(CONTACT_COLUMNS), count("*").alias("changes")
        )
        if CONTACT_LIST in snapshot:
            existing_dfs = [
                snapshot.read_around(CONTACT_LIST, new_edits).join(
                    updates, "parent_id", "left_semi"
                )
            ]
            txn.remove(CONTACT_LIST, updates.select("parent_id"))

        merge_aggs = alias_columns(
            **{name: F.max(name) for name in _EDIT_COLUMNS}, changes=F.sum("changes")
        )
        merged = (
            union_by_name([*existing_dfs, updates])
            .groupBy("parent_id")
            .agg(*merge_aggs)
        )
        txn.append(
            CONTACT_LIST,
            _add_current_values(merged, parents),
            partition_by_id_range("parent_id"),
        )
        return txn.append(
            _APPLIED_CHANGES,
            new_edits.select("changed_on", "change_id"),
            partition_by_week("changed_on"),
        )

    return start_micro_batch_query(changes, store, checkpoint, stage_batch, interval)


def _add_current_values(edits: DataFrame, parents: DataFrame) -> DataFrame:
    current_values = {
        contact_col: when(isnull(edit_col), col(contact_col)).otherwise(
            col(f"{edit_col}.new_value")
        )
        for contact_col, edit_col in zip(CONTACT_COLUMNS, _EDIT_COLUMNS)
    }
    last_changed_at = greatest(
        *(f"{edit_col}.changed_at" for edit_col in _EDIT_COLUMNS)
    )
    joined = edits.join(parents.select("parent_id", *CONTACT_COLUMNS), "parent_id")
    return joined.select(
        "parent_id",
        *alias_columns(**current_values, last_changed_at=last_changed_at),
        "changes",
        *_EDIT_COLUMNS,
    )


def read_contact_list(store: Store) -> DataFrame:
    """Return each edited parent's current contact details, last change time and number of distinct edits."""
    return store.current().read(CONTACT_LIST).drop(*_EDIT_COLUMNS)
