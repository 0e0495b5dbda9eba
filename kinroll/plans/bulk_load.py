"""Bulk import of normalized, unvalidated lines into a new register, enforcing all its constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from kinroll.model import TABLES, Table
from kinroll.operators.constraints import (
    filter_accepted,
    refused,
    build_row_rules,
    with_foreign_key_check,
    with_rejection_reasons,
)
from kinroll.operators.derive import prepare_inserts
from kinroll.operators.joins import lookup_join
from kinroll.operators.reshape import union_by_name, union_with_label, aggregate_totals
from kinroll.session import run_concurrently, materialize
from kinroll.sources.csv_files import UNREADABLE_LINE, read_import_files
from kinroll.sources.register import stage_table_reset, scan_max_ids
from kinroll.sources.store import Snapshot, Store


def get_rejected_dataset_name(table: Table) -> str:
    """Return the name of the quarantine dataset for the rejected import lines of ``table``."""
    return f"rejected_{table.name}_lines"


def _validate_lines(
    lines: DataFrame, table: Table, screened: Mapping[Table, DataFrame]
) -> DataFrame:
    rules = build_row_rules(table, lines.columns)
    if UNREADABLE_LINE in lines.columns:
        rules = {"unreadable": col(UNREADABLE_LINE).isNotNull(), **rules}
    if table.owner:
        # The referenced table's only unique key is its id, so every valid line's id survives deduplication.
        return with_foreign_key_check(
            lines,
            rules,
            filter_accepted(screened[table.owner])
            .select(table.owner.id_column)
            .distinct(),
        )
    return with_rejection_reasons(lines, rules)


def _mark_duplicates(screened: DataFrame, table: Table) -> DataFrame:
    """Reject all but the first valid line for each unique key. Only keys and line ids are aggregated."""
    for key in table.unique_keys:
        key_stats_df = (
            filter_accepted(screened)
            .groupBy(*key)
            .agg(F.min("line_id").alias("_first"), count("*").alias("_lines"))
        )
        is_duplicate = (col("reasons") == "") & (col("line_id") > col("_first"))
        marked_df = lookup_join(screened, key_stats_df.filter("_lines > 1"), key)
        marked_df = marked_df.withColumn(
            "reasons", when(is_duplicate, "duplicate").otherwise(col("reasons"))
        )
        screened = marked_df.select(*screened.columns)
    return materialize(screened)


def bulk_load_staged(
    register: Store, staged: Mapping[Table, DataFrame], run_time: datetime
) -> Snapshot:
    """Drop, recreate and load the register's tables from ``staged``, in foreign key order, as one version.

    A line is loaded if it passes validation, its foreign key references a loaded row, and it has the lowest
    ``line_id`` for each unique key in turn. All other lines are quarantined in full; those that only repeat
    an earlier key get the reason ``duplicate``.
    """
    txn = stage_table_reset(register)
    validated = {}
    accepted = {}
    for table, lines in staged.items():
        validated[table] = materialize(_validate_lines(lines, table, validated))
    marked_dfs = run_concurrently(
        register.spark,
        *(partial(_mark_duplicates, validated[table], table) for table in staged),
    )
    for table, lines in zip(staged, marked_dfs):
        accepted[table] = filter_accepted(lines)
        txn.append(table.name, prepare_inserts(accepted[table], table, run_time))
        txn.replace(get_rejected_dataset_name(table), refused(lines))
    return txn.mark(scan_max_ids(accepted)).publish()


def import_files(
    register: Store,
    folder: str,
    schemas: Mapping[str, StructType],
    run_time: datetime,
    splittable: bool = False,
) -> DataFrame:
    """Overwrite the register with the CSV files in ``folder`` and return each table's row counts and max id.

    Invalid lines are quarantined along with the lines that reference them. A wrong or missing header fails
    the run before anything changes. For ``splittable``, see :func:`read_import_files`.
    """
    staged = read_import_files(register.spark, folder, schemas, splittable)
    snapshot = bulk_load_staged(register, dict(staged.items()), run_time)

    def summarize_table(table: Table) -> DataFrame:
        metric_datasets = {
            "loaded_rows": table.name,
            "rejected_rows": get_rejected_dataset_name(table),
        }
        count_dfs = (
            snapshot.read(name).selectExpr("1 AS staged_rows", f"1 AS {metric}")
            for metric, name in metric_datasets.items()
        )
        max_id_df = register.spark.range(0, 1, 1, 1).select(
            lit(snapshot.marks[table.id_column]).alias("highest_id")
        )
        return union_by_name([*count_dfs, max_id_df])

    return aggregate_totals(
        [
            union_with_label(
                "table_name", {table.name: summarize_table(table) for table in TABLES}
            )
        ],
        ["table_name"],
    )
