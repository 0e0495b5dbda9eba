"""Bulk load of normalized rows into a new register, standalone or chained with other jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split

from kinroll.model import ATTENDANCE, CHILDREN, PARENTS, TABLES, Table
from kinroll.operators.reshape import union_with_label
from kinroll.plans.bulk_load import (
    import_files,
    bulk_load_staged,
    get_rejected_dataset_name,
)
from kinroll.plans.migration import migrate
from kinroll.plans.weekly import load_submissions
from kinroll.queries.common import (
    RUN_TIME,
    SHEETS_DATE,
    count_rows_by_table,
    form_responses,
    make_id_reader,
    make_row_reader,
    create_scratch_store,
)
from kinroll.queries.migration import build_sheet_migration
from kinroll.session import make_scratch_path
from kinroll.sources.layouts import NORMALIZED_FILE_SCHEMAS
from kinroll.sources.parquet import read_table
from kinroll.sources.store import Snapshot


def _run_bulk_load(
    spark: SparkSession, data_dir: str, run_time: datetime, *tables: Table
) -> Snapshot:
    staged = {
        table: read_table(spark, data_dir, f"staged_{table.name}") for table in tables
    }
    return bulk_load_staged(create_scratch_store(spark, "register"), staged, run_time)


def load_parents(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the staged parents, enforcing constraints and filling defaults, and return the parents table."""
    return _run_bulk_load(spark, data_dir, run_time, PARENTS).read(PARENTS.name)


def load_children(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the staged children whose parents were loaded, and return the children table."""
    return _run_bulk_load(spark, data_dir, run_time, PARENTS, CHILDREN).read(
        CHILDREN.name
    )


def load_attendance(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the staged visits whose children were loaded, and return the attendance table."""
    return _run_bulk_load(spark, data_dir, run_time, *TABLES).read(ATTENDANCE.name)


def load_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return every rejection reason for each staged row, including a missing or rejected parent or child."""
    snapshot = _run_bulk_load(spark, data_dir, run_time, *TABLES)
    reason = explode(split("reasons", ",")).alias("reason")
    rejected_by_table = {
        table.name: snapshot.read(get_rejected_dataset_name(table)).select(
            "line_id", reason
        )
        for table in TABLES
    }
    return union_with_label("table_name", rejected_by_table)


def load_then_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Bulk load the staged rows, run the first weekly load, and return row counts per table."""
    initial_snapshot = _run_bulk_load(spark, data_dir, run_time, *TABLES)
    load = load_submissions(
        initial_snapshot.store, form_responses(spark, data_dir), run_time
    )
    final_snapshot = initial_snapshot.store.current()
    return count_rows_by_table(
        loaded_rows=make_row_reader(initial_snapshot),
        added_rows=load.new_rows,
        total_rows=make_row_reader(final_snapshot),
        distinct_ids=make_id_reader(final_snapshot),
    )


def migrate_and_load(
    spark: SparkSession,
    data_dir: str,
    attendance_date: date = SHEETS_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Migrate the sheets, import the exported files, and return exported, loaded and rejected counts per table."""
    export_dir = make_scratch_path(spark, "migration")
    migrate(build_sheet_migration(spark, data_dir), export_dir, attendance_date)
    summary = import_files(
        create_scratch_store(spark, "register"),
        export_dir,
        NORMALIZED_FILE_SCHEMAS,
        run_time,
    )
    return summary.withColumnRenamed("staged_rows", "exported_rows").drop("highest_id")
