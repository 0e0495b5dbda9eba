"""Cleaning of historical service sheets, whose wide rows each hold one parent and up to three children."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from kinroll.functions.parsing import is_check_mark, parse_age
from kinroll.functions.text import (
    NULL_TOKENS,
    clean_cell_text,
    nullify_tokens,
    has_value,
    name_key,
    strip,
)
from kinroll.operators.joins import lookup_join
from kinroll.operators.keys import first_per_key
from kinroll.operators.reshape import alias_columns, unpivot_slots
from kinroll.operators.tuning import add_pushdown_barrier
from kinroll.sources.layouts import NORMALIZED_FILE_SCHEMAS

PARENT_DETAIL_COLUMNS = tuple(NORMALIZED_FILE_SCHEMAS["parents"].names[1:])

_SLOT_COLUMN_TEMPLATES = {
    field: f"child{{n}}_{field}"
    for field in ("name", "age", "gender", "needs", "relationship", "check_in")
}


def parent_rows(
    sheets: DataFrame,
    keep_columns: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Select the parent columns of each row. Values are neither trimmed nor validated; the import validates them."""
    return sheets.select(
        *keep_columns,
        *(
            nullify_tokens(name, null_tokens).alias(name)
            for name in PARENT_DETAIL_COLUMNS
        ),
    )


def extract_child_slots(
    sheets: DataFrame,
    keep_columns: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Return one row per slot that has a child's name, with its raw cells and its trimmed ``full_name``.

    ``age`` is 0 if the cell is blank, and null if it is not numeric; ``age_cell`` holds the raw value.
    """
    slots = unpivot_slots(sheets, keep_columns, _SLOT_COLUMN_TEMPLATES).filter(
        col("name").isNotNull()
    )
    age = parse_age(coalesce(clean_cell_text("age", null_tokens), lit("0")))
    parsed = slots.withColumns(
        {
            "full_name": clean_cell_text("name", null_tokens),
            "age_cell": col("age"),
            "age": age,
        }
    )
    return add_pushdown_barrier(parsed.drop("name")).filter(
        col("full_name").isNotNull()
    )


def clean_slots(
    slots: DataFrame,
    keep_columns: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Normalize the output of :func:`extract_child_slots`, adding ``checked_in`` and any unparseable age as ``bad_age``."""
    gender, special_needs, relationship = (
        when(has_value(name, null_tokens), strip(name))
        for name in ("gender", "needs", "relationship")
    )
    child_columns = alias_columns(
        name_key=name_key(col("full_name")),
        gender=gender,
        special_needs=special_needs,
        relationship_to_parent=coalesce(relationship, lit("Child")),
        checked_in=is_check_mark(strip("check_in")),
        bad_age=when(isnull("age"), col("age_cell")),
    )
    return slots.select(*keep_columns, "slot", "full_name", "age", *child_columns)


def find_discarded_values(
    parents: DataFrame, key_column: str, order_column: str
) -> DataFrame:
    """Summarize, per key and detail column, the conflicting values discarded by deduplicating to the first row."""
    first_rows = first_per_key(parents, [key_column], [order_column]).select(
        key_column, struct(*PARENT_DETAIL_COLUMNS).alias("kept")
    )
    value_pairs = [
        struct(
            *alias_columns(
                column_name=lit(name), kept_value=col(f"kept.{name}"), value=col(name)
            )
        )
        for name in PARENT_DETAIL_COLUMNS
    ]
    conflicting_rows = lookup_join(parents, first_rows, [key_column]).filter(
        struct(*PARENT_DETAIL_COLUMNS) != col("kept")
    )
    value = col("value")
    unpivoted = conflicting_rows.select(
        key_column, order_column, inline(array(*value_pairs))
    )
    discarded = unpivoted.filter(
        value.isNotNull() & ~value.eqNullSafe(col("kept_value"))
    )

    distinct_values = discarded.groupBy(
        key_column, "column_name", "kept_value", "value"
    ).agg(F.min(order_column).alias(order_column))
    aggregates = alias_columns(
        lost_values=count("*"),
        first_lost_row_id=F.min(order_column),
        first_lost_value=min_by(value, order_column),
    )
    return distinct_values.groupBy(key_column, "column_name", "kept_value").agg(
        *aggregates
    )
