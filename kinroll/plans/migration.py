"""One-time migration of wide service sheets to normalized parent, child and attendance files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from kinroll.functions.parsing import parse_numeric_id
from kinroll.functions.text import NULL_TOKENS, clean_cell_text
from kinroll.model import CONTACT_COLUMNS, Tables
from kinroll.operators import sheets
from kinroll.operators.joins import lookup_join
from kinroll.operators.keys import assign_ids, first_per_key
from kinroll.operators.reshape import (
    alias_columns,
    ones,
    union_by_name,
    aggregate_totals,
)
from kinroll.reports.quality import find_orphan_ids
from kinroll.session import run_concurrently, materialize
from kinroll.sources.csv_files import CsvExport, export_tables
from kinroll.sources.layouts import NORMALIZED_FILE_SCHEMAS, SHEET_FIELDS
from kinroll.sources.register import read_register_tables
from kinroll.sources.workbooks import decode_workbooks, sheet_rows, unreadable_files

_SHEET_CHILD_KEY = ("original_id", "name_key", "age")


@dataclass
class Migration:
    """Normalizes wide sheet ``rows``. Each step is computed on first use and cached.

    ``order`` lists the sort columns; deduplication keeps the first record in full, without combining values.
    ``parent_key`` is the column that identifies a parent: ``source_id`` or ``phone_number``.
    """

    rows: DataFrame
    order: Sequence[str] = ("row_id",)
    parent_key: str = "source_id"
    null_tokens: Sequence[str] = NULL_TOKENS

    @cached_property
    def _keyed(self) -> DataFrame:
        return self.rows.withColumn(
            "original_id", clean_cell_text(self.parent_key, self.null_tokens)
        )

    @cached_property
    def _usable(self) -> DataFrame:
        return self._keyed.filter(col("original_id").isNotNull())

    @cached_property
    def parent_rows(self) -> DataFrame:
        """One parent record per row with a parent key, before deduplication."""
        return sheets.parent_rows(
            self._usable, ["original_id", *self.order], self.null_tokens
        )

    @cached_property
    def _named_slots(self) -> DataFrame:
        keep_cols = ["original_id", *self._place]
        raw_slots = sheets.extract_child_slots(
            self._usable, keep_cols, self.null_tokens
        )
        return materialize(sheets.clean_slots(raw_slots, keep_cols, self.null_tokens))

    @cached_property
    def slots(self) -> DataFrame:
        """One child record per valid slot, before deduplication."""
        unused_cols = set(self._place) - {"sheet_name", *self.order}
        return self._named_slots.filter(col("age").isNotNull()).drop(
            "bad_age", *unused_cols
        )

    @cached_property
    def parents(self) -> DataFrame:
        """One row per ``original_id``, with ids assigned in ``original_id`` order. Missing contacts default to ``''``."""
        deduplicated_df = first_per_key(
            self.parent_rows, ["original_id"], self.order
        ).fillna("", list(CONTACT_COLUMNS))
        order_by = [
            parse_numeric_id(col("original_id")).asc_nulls_last(),
            "original_id",
        ]
        return assign_ids(deduplicated_df, "parent_id", order_by).rows

    @cached_property
    def _numbered_children(self) -> DataFrame:
        order_by = [*self.order, "slot"]
        deduplicated_df = first_per_key(
            self.slots.drop("sheet_name", "checked_in"), _SHEET_CHILD_KEY, order_by
        )
        return assign_ids(deduplicated_df, "child_id", order_by).rows

    @cached_property
    def _numbered_visits(self) -> DataFrame:
        key_cols = [*_SHEET_CHILD_KEY, "sheet_name"]
        order_by = [*self.order, "slot"]
        deduplicated_df = first_per_key(
            self.slots.filter("checked_in").select(*key_cols, *order_by),
            key_cols,
            order_by,
        )
        return assign_ids(deduplicated_df, "attendance_id", order_by).rows

    def _prepare(self, *steps: str) -> list[DataFrame]:
        """Compute the shared ``slots`` first, then run the independent id assignment steps concurrently."""
        return run_concurrently(
            self.slots.sparkSession, *(partial(getattr, self, step) for step in steps)
        )

    def children(self) -> DataFrame:
        """Return one row per parent, case-insensitive name and age, with ids in order of first appearance."""
        children, parents = self._prepare("_numbered_children", "parents")
        joined_df = lookup_join(
            children, parents.select("original_id", "parent_id"), ["original_id"]
        )
        return joined_df.select(*NORMALIZED_FILE_SCHEMAS["children"].names)

    def attendance(self, attendance_date: date) -> DataFrame:
        """Return one row per checked-in child and sheet. Sheets have no date, so the caller supplies it."""
        visits, children = self._prepare("_numbered_visits", "_numbered_children")
        null_time = lit(None).cast("string")
        attendance_cols = alias_columns(
            service_name=col("sheet_name"),
            attendance_date=lit(attendance_date),
            check_in_time=null_time,
            check_out_time=null_time,
            was_present=lit(True),
        )
        joined_df = lookup_join(
            visits, children.select(*_SHEET_CHILD_KEY, "child_id"), _SHEET_CHILD_KEY
        )
        return joined_df.select("attendance_id", "child_id", *attendance_cols)

    def tables(self, attendance_date: date) -> Tables:
        """Return the three normalized tables in their export schemas."""
        self._prepare("parents", "_numbered_children", "_numbered_visits")
        parents = self.parents.select(*NORMALIZED_FILE_SCHEMAS["parents"].names)
        return Tables(parents, self.children(), self.attendance(attendance_date))

    @property
    def _place(self) -> list[str]:
        """The lineage columns that identify a row's source location."""
        data_cols = {field.name for field in SHEET_FIELDS}
        return [name for name in self.rows.columns if name not in data_cols]

    def rows_without_key(self) -> DataFrame:
        """Return the full rows that have no parent key, with a rejection ``reason``."""
        reason = (
            "missing_id"
            if self.parent_key == "source_id"
            else f"missing_{self.parent_key}"
        )
        return (
            self._keyed.filter(col("original_id").isNull())
            .drop("original_id")
            .withColumn("reason", lit(reason))
        )

    def rejects(self) -> DataFrame:
        """Return the source location of each row without a key (as slot 0) and each slot with a non-numeric age."""
        rejected_rows = self.rows_without_key().select(
            *self._place, lit(0).alias("slot"), "reason"
        )
        rejected_slots = self._named_slots.filter(col("age").isNull())
        bad_age_cols = alias_columns(reason=lit("bad_age"), bad_value=col("bad_age"))
        return union_by_name(
            [rejected_rows, rejected_slots.select(*self._place, "slot", *bad_age_cols)]
        )

    def merged_sources(self) -> DataFrame:
        """Count the rows and distinct source ids merged under each ``original_id``."""
        source_id = clean_cell_text("source_id", self.null_tokens)
        counts = alias_columns(
            source_rows=count("*"), source_ids=count_distinct(source_id)
        )
        return self._usable.groupBy("original_id").agg(*counts)


class MigrationResult(NamedTuple):
    """The normalized ``tables``, their CSV ``export``, and one row of audit ``counts`` from the exported files."""

    tables: Tables
    export: CsvExport
    counts: DataFrame


def migrate(
    migration: Migration, folder: str, attendance_date: date, **extras: DataFrame
) -> MigrationResult:
    """Export the three tables, the rejects and any ``extras`` as CSV, then count and audit the files."""
    tables = migration.tables(attendance_date)
    export = export_tables(tables, folder, rejects=migration.rejects(), **extras)
    parents, children, attendance = read_register_tables(export)
    is_row_reject = col("slot") == 0
    counts = aggregate_totals(
        [
            ones(migration.rows, "source_rows"),
            export.read("rejects").select(
                *alias_columns(
                    rejected_rows=is_row_reject, rejected_slots=~is_row_reject
                )
            ),
            ones(migration.slots, "child_slots"),
            ones(parents, "parent_rows"),
            ones(children, "child_rows"),
            ones(attendance, "attendance_rows"),
            ones(find_orphan_ids(attendance, children, "child_id"), "orphan_child_ids"),
            ones(find_orphan_ids(children, parents, "parent_id"), "orphan_parent_ids"),
        ]
    )
    return MigrationResult(tables, export, materialize(counts))


def migrate_workbooks(
    files: DataFrame, folder: str, attendance_date: date, parent_key: str = "source_id"
) -> MigrationResult:
    """Migrate every sheet of the .xlsx ``files``, ordering the files by all columns except ``content``."""
    decoded_df = decode_workbooks(files)
    order_by = [*files.drop("content").columns, "sheet_index", "row_index"]
    migration = Migration(sheet_rows(decoded_df), order_by, parent_key)
    return migrate(
        migration,
        folder,
        attendance_date,
        unreadable_files=unreadable_files(decoded_df),
    )
