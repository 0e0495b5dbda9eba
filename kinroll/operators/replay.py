"""Change log replay with sequential semantics, without processing a row's whole history in a single task.

Whether a change is accepted depends on earlier changes: clearing an email is valid unless both phones
have already been cleared. Only three boolean predicates of a row affect this, so its history is an
eight-state machine, which :func:`kinroll.operators.states.with_state_before` evaluates in parallel.
Once every change has been accepted or rejected, a row's final values are plain aggregates.

State 0 is the row as stored, which may violate constraints. Any other state represents a valid row,
as a bitmask with one bit set for each predicate that holds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    sequence,
    some,
    struct,
    transform,
    when,
)

from kinroll.functions.children import fill_relationship, completed_years
from kinroll.functions.dates import run_timestamp
from kinroll.functions.text import is_empty
from kinroll.model import CHILDREN, CONTACT_COLUMNS, PARENTS, Table
from kinroll.operators.constraints import (
    CROSS_COLUMN_RULES,
    filter_accepted,
    rejection_reasons,
    refused,
    build_column_rules,
)
from kinroll.operators.derive import prepare_updates
from kinroll.operators.edits import (
    CHANGE_ORDER,
    EDITABLE_COLUMNS,
    is_update_of,
    latest_change,
    apply_and_validate_edits,
)
from kinroll.operators.joins import lookup_join
from kinroll.operators.states import BLOCK_ROWS, with_state_before
from kinroll.session import materialize


@dataclass(frozen=True)
class _StatePredicates:
    """The predicates that encode a row's state as a bitmask, one for each of three fields."""

    tests: Mapping[str, Callable[[Column], Column]]
    one_needed: tuple[str, ...]
    true_after_write: tuple[str, ...] = ()

    def bits(self, *fields: str) -> int:
        return sum(
            1 << index for index, name in enumerate(self.tests) if name in fields
        )

    def holds(self, state: Column, *fields: str) -> Column:
        return state.bitwiseAND(self.bits(*fields)) != 0


_STATE_PREDICATES = {
    PARENTS: _StatePredicates(
        dict.fromkeys(CONTACT_COLUMNS, lambda contact: ~is_empty(contact)),
        one_needed=CONTACT_COLUMNS,
    ),
    CHILDREN: _StatePredicates(
        {
            "age": isnotnull,
            "date_of_birth": isnotnull,
            "gender": lambda gender: gender == "Female",
        },
        one_needed=("age", "date_of_birth"),
        true_after_write=("age",),
    ),
}


class ReplayResult(NamedTuple):
    """The final version of each updated, non-deleted row (``written``), and rejected changes with reasons (``refused``)."""

    written: DataFrame
    refused: DataFrame


def replay_changes(
    stored: DataFrame,
    deleted: DataFrame,
    table: Table,
    changes: DataFrame,
    run_time: datetime,
    block_rows: int = BLOCK_ROWS,
) -> ReplayResult:
    """Apply distinct changes in order to stored parents or children, ignoring any made after a row is ``deleted``."""
    id_column = table.id_column
    fields = EDITABLE_COLUMNS[table]
    is_write = is_update_of(fields) | (col("change_kind") == "deactivate")
    writes = changes.filter(is_write & col(id_column).isNotNull())
    max_writes_per_id = (
        writes.groupBy(id_column).count().agg(F.max("count")).first()[0] or 0
    )

    with_deletes = lookup_join(
        writes.distinct(), deleted.select(id_column, "removed_by"), [id_column]
    )
    before_delete = with_deletes.filter(
        isnull("removed_by") | (struct(*CHANGE_ORDER) < col("removed_by"))
    )
    matched = lookup_join(
        before_delete.drop("removed_by"),
        stored.select(id_column, *fields),
        [id_column],
        "inner",
    )
    with_state = with_state_before(
        _with_state_transitions(matched, table),
        id_column,
        CHANGE_ORDER,
        max_writes_per_id,
        block_rows,
    )
    reasons = when(isnull("_field"), "").otherwise(
        _rejection_reasons_in_state(col("state"), table)
    )
    validated = materialize(
        with_state.select(
            *changes.columns, *fields, "_field", "state", reasons.alias("reasons")
        )
    )

    written = _build_final_rows(
        stored, table, filter_accepted(validated), run_time
    ).join(deleted, id_column, "left_anti")
    return ReplayResult(
        materialize(written), refused(validated).select(*changes.columns, "reasons")
    )


def _sets_field(field: str) -> Column:
    """Check whether a write sets ``field``. ``_field`` is null for soft deletes, which are never rejected."""
    return col("_field").eqNullSafe(field)


def _with_state_transitions(writes: DataFrame, table: Table) -> DataFrame:
    """Apply each write to its stored row in isolation, and derive its transition table (``moves``) from the result.

    ``reasons`` covers the whole edited row, and ``_value_reasons`` only the new value.
    ``_facts`` is the edited row's predicate bitmask, and ``_edited_fact`` is the edited field's bit, if any.
    """
    predicates = _STATE_PREDICATES[table]
    writes = writes.withColumn(
        "_field", when(col("change_kind") == "update", col("field_name"))
    )
    validated = apply_and_validate_edits(
        writes, table, _sets_field, lambda _: col("new_value")
    )
    value_reasons = coalesce(
        when(col("reasons").contains("unreadable"), "unreadable"),
        *(
            when(
                _sets_field(name), rejection_reasons(build_column_rules(table, [name]))
            )
            for name in EDITABLE_COLUMNS[table]
        ),
        lit(""),
    )

    def build_bitmask(condition: Callable[[str], Column]) -> Column:
        return sum(
            when(condition(name), predicates.bits(name)).otherwise(0)
            for name in predicates.tests
        )

    def next_state(state: Column) -> Column:
        state_after_write = _predicates_after_write(state).bitwiseOR(
            predicates.bits(*predicates.true_after_write)
        )
        return when(
            _rejection_reasons_in_state(state, table) == "", state_after_write
        ).otherwise(state)

    with_bitmasks = validated.withColumns(
        {
            "_value_reasons": value_reasons,
            "_edited_fact": build_bitmask(_sets_field),
            "_facts": build_bitmask(lambda name: predicates.tests[name](col(name))),
        }
    )
    return with_bitmasks.withColumn(
        "moves",
        transform(
            sequence(lit(0), lit(predicates.bits(*predicates.tests))), next_state
        ),
    )


def _predicates_after_write(state: Column) -> Column:
    edited_bit = col("_edited_fact")
    row_bits = col("_facts")
    merged_bits = state.bitwiseAND(bitwise_not(edited_bit)).bitwiseOR(
        row_bits.bitwiseAND(edited_bit)
    )
    return when(state == 0, row_bits).otherwise(merged_bits)


def _rejection_reasons_in_state(state: Column, table: Table) -> Column:
    """Return the rejection reasons for an update applied to a row in ``state``."""
    predicates, (cross_column_reason, _) = (
        _STATE_PREDICATES[table],
        CROSS_COLUMN_RULES[table],
    )
    return (
        when(state == 0, col("reasons"))
        .when(col("_value_reasons") != "", col("_value_reasons"))
        .when(
            predicates.holds(_predicates_after_write(state), *predicates.one_needed), ""
        )
        .otherwise(cross_column_reason)
    )


def _build_final_rows(
    stored: DataFrame, table: Table, accepted_changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Update each field of a stored row to the latest value written by an accepted change."""
    aggregates = {
        name: latest_change(name, _sets_field(name)) for name in EDITABLE_COLUMNS[table]
    }
    if table is CHILDREN:
        accepted_changes = _derive_fields_per_change(accepted_changes, run_time)
        aggregates |= _final_derived_values()
    latest_by_id = accepted_changes.groupBy(table.id_column).agg(
        *(expr.alias(f"_{name}") for name, expr in aggregates.items()),
        some(isnull("_field")).alias("_deactivated"),
    )
    final_values = {
        name: when(isnull(f"_{name}"), col(name)).otherwise(col(f"_{name}.{name}"))
        for name in aggregates
    }
    is_active = when(col("_deactivated"), False).otherwise(col("is_active"))
    updated = stored.join(latest_by_id, table.id_column).withColumns(
        {**final_values, "is_active": is_active}
    )
    return prepare_updates(updated, table, run_time)


def _derive_fields_per_change(
    accepted_changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Derive age and relationship for each change to a child, using the row's state before that change."""
    state = col("state")

    def value_if_current(field: str) -> Column:
        # Each change holds the stored row plus its own edit; after the first write, other fields may be stale.
        return when((state == 0) | _sets_field(field), col(field))

    gender = coalesce(
        value_if_current("gender"),
        when(_STATE_PREDICATES[CHILDREN].holds(state, "gender"), "Female"),
        lit("Male"),
    )
    with_dates = accepted_changes.withColumns(
        {
            "date_of_birth": value_if_current("date_of_birth"),
            "updated_at": run_timestamp(run_time),
        }
    )
    return with_dates.withColumns(
        {
            "age": coalesce(completed_years("date_of_birth", "updated_at"), "age"),
            "relationship_to_parent": fill_relationship(
                col("relationship_to_parent"), gender
            ),
        }
    )


def _final_derived_values() -> dict[str, Column]:
    """Return the aggregates for a child's final age and relationship.

    A derived age persists after the birth date is cleared, and a derived relationship persists after a gender change.
    """
    state = col("state")
    relationship_column = "relationship_to_parent"
    sets_explicit_age = _sets_field("age") & ~_STATE_PREDICATES[CHILDREN].holds(
        state, "date_of_birth"
    )
    first_write = F.min(struct(*CHANGE_ORDER, relationship_column))
    return {
        "age": latest_change(
            "age", (state == 0) | col("date_of_birth").isNotNull() | sets_explicit_age
        ),
        relationship_column: coalesce(
            latest_change(relationship_column, _sets_field(relationship_column)),
            first_write,
        ),
    }
