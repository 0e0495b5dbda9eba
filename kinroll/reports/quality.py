"""Read-only data quality checks that report constraint violations in the register tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from kinroll.functions.text import is_empty, stored_length
from kinroll.model import VISIT_KEY, Table, Tables
from kinroll.operators.constraints import any_of, build_row_rules
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import (
    alias_columns,
    ones,
    union_by_name,
    union_with_label,
    aggregate_totals,
)


def missing_values(rows: DataFrame, table: Table, row_id: str = "line_id") -> DataFrame:
    """Return one row per null in a required column. Empty strings do not count as missing."""
    null_checks = {name: col(name).isNull() for name in table.required}
    missing_columns = array_compact(
        array(*(when(is_null, name) for name, is_null in null_checks.items()))
    )
    return rows.filter(any_of(null_checks.values())).select(
        row_id, explode(missing_columns).alias("column_name")
    )


def disallowed_values(
    rows: DataFrame, table: Table, row_id: str = "line_id"
) -> DataFrame:
    """Return one row per value that does not exactly match one of its column's allowed values. Nulls are ignored."""
    return union_by_name(
        rows.filter(~col(name).isin(*allowed)).select(
            row_id, *alias_columns(column_name=lit(name), bad_value=col(name))
        )
        for name, allowed in table.allowed.items()
    )


def overlong_values(
    rows: DataFrame, table: Table, row_id: str = "line_id"
) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length."""
    length_structs = [
        struct(
            *alias_columns(
                column_name=lit(name),
                value_length=stored_length(col(name)),
                max_length=lit(limit),
            )
        )
        for name, limit in table.max_lengths.items()
        if name in rows.columns
    ]
    return rows.select(row_id, inline(array(*length_structs))).filter(
        col("value_length") > col("max_length")
    )


def find_duplicate_keys(staged_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return every row with a duplicate key, plus that key's first line ID and row count. Keys with nulls are ignored."""
    non_null_keys = staged_df.select("line_id", *key_columns).filter(
        ~any_of([col(name).isNull() for name in key_columns])
    )
    key_counts = non_null_keys.groupBy(*key_columns).agg(
        *alias_columns(first_line_id=F.min("line_id"), copies=count("*"))
    )
    return lookup_join(
        non_null_keys, key_counts.filter(col("copies") > 1), key_columns, "inner"
    ).drop(*key_columns)


def find_orphan_rows(
    rows: DataFrame, referenced_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the rows whose non-null ``foreign_key`` has no match in ``referenced_df``."""
    existing_ids = referenced_df.select(foreign_key).distinct()
    return lookup_join(
        rows.filter(col(foreign_key).isNotNull()),
        existing_ids,
        [foreign_key],
        "left_anti",
    )


def _flag_orphan_ids(
    rows: DataFrame, referenced_df: DataFrame, foreign_key: str
) -> DataFrame:
    used_ids = rows.select(foreign_key).filter(col(foreign_key).isNotNull()).distinct()
    existing_ids = (
        referenced_df.select(foreign_key).distinct().withColumn("_defined", lit(True))
    )
    return used_ids.join(existing_ids, foreign_key, "left").select(
        foreign_key, isnull("_defined").alias("is_orphan")
    )


def find_orphan_ids(
    rows: DataFrame, referenced_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the distinct ``foreign_key`` values in ``rows`` that are missing from ``referenced_df``."""
    return (
        _flag_orphan_ids(rows, referenced_df, foreign_key)
        .filter("is_orphan")
        .drop("is_orphan")
    )


def audit_foreign_key(
    rows: DataFrame, referenced_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Summarize referential integrity in one row: distinct IDs used, orphan count, lowest orphan ID and a pass flag."""
    agg_exprs = alias_columns(
        used_ids=count("*"),
        orphan_ids=count_if("is_orphan"),
        lowest_orphan_id=F.min(when(col("is_orphan"), col(foreign_key))),
    )
    return (
        _flag_orphan_ids(rows, referenced_df, foreign_key)
        .agg(*agg_exprs)
        .withColumn("passed", col("orphan_ids") == 0)
    )


def audit_tables(tables: Tables) -> DataFrame:
    """Count the stored rows that violate each constraint in each table.

    Parquet does not enforce constraints, so use this to validate tables written by other tools before adopting them.
    """

    def count_violations(table: Table, rows: DataFrame) -> DataFrame:
        violation_dfs = [
            rows.select(*alias_columns(**build_row_rules(table, rows.columns)))
        ]
        for key in table.unique_keys:
            violation_dfs.append(
                rows.dropna(subset=key)
                .groupBy(*key)
                .count()
                .selectExpr("count - 1 AS duplicate")
            )
        if table.owner:
            violation_dfs.append(
                ones(
                    find_orphan_rows(
                        rows, tables.of(table.owner), table.owner.id_column
                    ),
                    "no_owner",
                )
            )
        return aggregate_totals(violation_dfs).unpivot([], None, "rule", "violations")

    return union_with_label(
        "table_name",
        {table.name: count_violations(table, rows) for table, rows in tables.items()},
    )


def find_parents_without_primary_contact(parents: DataFrame) -> DataFrame:
    """Find parents with no email or primary phone. Stricter than the table constraint, which accepts a secondary phone."""
    return parents.filter(is_empty(col("email")) & is_empty(col("phone_number")))


def reconcile_attendance(staged_df: DataFrame, attendance: DataFrame) -> DataFrame:
    """Reconcile a manually maintained file with stored attendance, counting unmatched, agreeing and conflicting visits by date."""

    def deduplicate_visits(
        rows: DataFrame, order_column: str, source: str
    ) -> DataFrame:
        first_flag = min_by("was_present", order_column).alias(f"{source}_flag")
        return (
            rows.dropna(subset=VISIT_KEY)
            .groupBy(*VISIT_KEY)
            .agg(first_flag)
            .withColumn(source, lit(True))
        )

    staged_visits = deduplicate_visits(staged_df, "line_id", "staged")
    stored_visits = deduplicate_visits(attendance, "attendance_id", "stored")
    visits = staged_visits.join(stored_visits, list(VISIT_KEY), "full")
    in_both = col("staged") & col("stored")
    flags_match = col("staged_flag").eqNullSafe(col("stored_flag"))
    count_aggs = alias_columns(
        only_staged=count_if(isnull("stored")),
        only_stored=count_if(isnull("staged")),
        agreeing=count_if(in_both & flags_match),
        conflicting=count_if(in_both & ~flags_match),
    )
    return visits.groupBy("attendance_date").agg(*count_aggs)
