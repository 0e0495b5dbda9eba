"""Queries for the weekly load, covering individual steps, end-to-end runs, backfill, replay and restart."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from kinroll.model import ATTENDANCE, CHILDREN, PARENTS, VISIT_KEY, Table
from kinroll.operators.constraints import filter_accepted, refused
from kinroll.operators.reshape import ones, union_with_label, aggregate_totals
from kinroll.operators.submissions import (
    extract_child_slots,
    validate_submissions,
    drop_slot_columns,
)
from kinroll.plans import weekly
from kinroll.queries.common import (
    RUN_TIME,
    count_rows_by_table,
    form_responses,
    make_id_reader,
    make_row_reader,
    create_scratch_store,
    create_scratch_register,
)
from kinroll.sources.forms import read_submissions
from kinroll.sources.parquet import read_table
from kinroll.sources.register import read_register_tables


def form_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submissions from the landed CSV exports into one table of raw strings."""
    return read_submissions(read_table(spark, data_dir, "form_files").drop("file_name"))


def form_clean_submissions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the submissions that pass validation, cleaned and assigned an attendance date."""
    return drop_slot_columns(
        filter_accepted(
            validate_submissions(
                form_responses(spark, data_dir), ["response_id"], run_time
            )
        )
    )


def form_child_slots(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return one cleaned row for each child named in an accepted submission."""
    submissions = filter_accepted(
        validate_submissions(form_responses(spark, data_dir), ["response_id"], run_time)
    )
    visit_columns = ["service_name", "attendance_date"]
    slots = extract_child_slots(
        submissions, ["response_id", "parent_phone", *visit_columns]
    )
    return slots.select(
        "response_id",
        "slot",
        "parent_phone",
        "child_name",
        "age",
        "gender",
        *visit_columns,
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine the submissions that fail validation, each with all of its rejection reasons."""
    validated = validate_submissions(
        form_responses(spark, data_dir), [struct("*").alias("raw")], run_time
    )
    draft = create_scratch_store(spark, "quarantine").current().draft()
    snapshot = draft.append(
        weekly.REJECTED_SUBMISSIONS, refused(validated).select("raw.*", "reasons")
    ).publish()
    quarantine = snapshot.read(weekly.REJECTED_SUBMISSIONS)
    return quarantine.select(
        "response_id", "reasons", "submitted", "your_name", "your_phone"
    )


def _load_and_read_table(
    spark: SparkSession, data_dir: str, run_time: datetime, *tables: Table
) -> DataFrame:
    """Run the weekly load for ``tables`` and read back the last one with an ``is_new`` flag."""
    snapshot = create_scratch_register(spark, data_dir, *tables).current()
    table = tables[-1]
    load = weekly.WeeklyLoad.against(
        snapshot, form_responses(spark, data_dir), run_time
    )
    merged = load.add_to(snapshot.draft(), tables).publish().read(table.name)
    return merged.withColumn(
        "is_new", col(table.id_column) > load.highest_ids[table.id_column]
    )


def ingest_parents(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find or create each submission's parent by phone number and return the parents table."""
    parents = _load_and_read_table(spark, data_dir, run_time, PARENTS)
    detail_columns = [
        "full_name",
        "gender",
        "phone_number",
        "email",
        "is_active",
        "created_at",
        "updated_at",
    ]
    return parents.select("parent_id", *detail_columns, "is_new")


def ingest_children(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find or create each submitted child by parent, name and age, and return the children table."""
    children = _load_and_read_table(spark, data_dir, run_time, PARENTS, CHILDREN)
    detail_columns = [
        "parent_id",
        "full_name",
        "age",
        "age_group",
        "gender",
        "relationship_to_parent",
        "is_active",
    ]
    return children.select("child_id", *detail_columns, "is_new")


def ingest_attendance(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert the submitted visits that are not already stored and return the attendance table."""
    attendance = _load_and_read_table(
        spark, data_dir, run_time, PARENTS, CHILDREN, ATTENDANCE
    )
    detail_columns = [
        "attendance_id",
        "check_in_time",
        "check_out_time",
        "was_present",
        "created_at",
    ]
    return attendance.select(*VISIT_KEY, *detail_columns, "is_new")


def weekly_ingest_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the weekly load end to end and return its seven counters."""
    register = create_scratch_register(spark, data_dir)
    responses = form_responses(spark, data_dir)
    return weekly.load_submissions(register, responses, run_time).counters()


def form_files_ingest_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the weekly load directly from the landed CSV exports and return the counters for each file."""
    register = create_scratch_register(spark, data_dir)
    files = read_table(spark, data_dir, "form_files")
    return weekly.load_form_files(register, files, run_time)


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill multiple weekly exports at once and return the counters each scheduled run would have reported."""
    return weekly.backfill(
        create_scratch_register(spark, data_dir),
        form_responses(spark, data_dir),
        RUN_TIME.time(),
    )


def ingest_replay(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the same export twice and return each run's counters and row counts to show the load is idempotent."""
    register = create_scratch_register(spark, data_dir)
    responses = form_responses(spark, data_dir)

    def run_load() -> DataFrame:
        counters = weekly.load_submissions(register, responses, run_time).counters()
        row_counts = map(
            ones,
            read_register_tables(register.current()),
            ("parent_rows", "child_rows", "attendance_rows"),
        )
        return aggregate_totals([counters, *row_counts])

    return union_with_label("run_number", {1: run_load(), 2: run_load()})


class _SimulatedFailure(Exception):
    """Raised to abort a load partway through in ``ingest_restart``."""


def _simulate_failure(dataset: str) -> None:
    raise _SimulatedFailure(f"stopped after writing {dataset}")


def ingest_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Abort the weekly load between writes, restart it, and return the counts visible to readers after each attempt."""
    register = create_scratch_register(spark, data_dir)
    responses = form_responses(spark, data_dir)

    def count_published_rows() -> DataFrame:
        snapshot = register.current()
        return count_rows_by_table(
            row_count=make_row_reader(snapshot), distinct_ids=make_id_reader(snapshot)
        )

    with suppress(_SimulatedFailure):
        weekly.load_submissions(
            register, responses, run_time, on_written=_simulate_failure
        )
    after_failure = count_published_rows()
    weekly.load_submissions(register, responses, run_time)
    return union_with_label(
        "moment", {"after_stop": after_failure, "after_restart": count_published_rows()}
    )
