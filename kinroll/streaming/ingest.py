"""Streaming ingestion into the register."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from kinroll.operators.submissions import FormOptions
from kinroll.operators.tuning import repartition_small_scan
from kinroll.plans.maintenance import stage_visit_upserts
from kinroll.plans.weekly import REJECTED_SUBMISSIONS, WeeklyLoad
from kinroll.session import materialize
from kinroll.sources.forms import read_submissions, submission_order
from kinroll.sources.headers import undecodable_files
from kinroll.sources.store import Transaction, Snapshot, Store
from kinroll.streaming.batches import Clock, start_micro_batch_query

UNREADABLE_FILES = "unreadable_files"


def stream_submissions(
    submissions: DataFrame,
    register: Store,
    checkpoint: str,
    clock: Clock,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the weekly load on each micro-batch of raw submissions.

    If submissions arrive in ``response_id`` order, the resulting tables match a single batch load of all of them.
    """

    def stage_batch(snapshot: Snapshot, batch: DataFrame) -> Transaction:
        return WeeklyLoad.against(
            snapshot, repartition_small_scan(batch, "response_id"), clock()
        ).add_to(snapshot.draft())

    return start_micro_batch_query(
        submissions, register, checkpoint, stage_batch, interval
    )


def stream_form_files(
    files: DataFrame,
    register: Store,
    checkpoint: str,
    clock: Clock,
    interval: str | None = None,
    options: FormOptions = FormOptions(),
    on_published: Callable[[Snapshot], object] | None = None,
) -> StreamingQuery:
    """Run the weekly load on each micro-batch of new CSV exports.

    Files that are not valid UTF-8 are recorded in ``unreadable_files`` and do not block the others. Each file is
    delivered only once, so its rejected rows are appended without deduplicating against the quarantine table.
    """

    def stage_batch(snapshot: Snapshot, batch: DataFrame) -> Transaction:
        unreadable = materialize(undecodable_files(batch))
        unreadable_keys = unreadable.select(struct("*").alias("_garbled"))
        readable = materialize(
            batch.join(
                unreadable_keys,
                struct(*unreadable.columns) == col("_garbled"),
                "left_anti",
            )
        )
        raw = read_submissions(readable)
        order = submission_order(readable)
        load = WeeklyLoad.against(snapshot, raw, clock(), order=order, options=options)
        txn = load.add_rows_to(snapshot.draft()).append(
            REJECTED_SUBMISSIONS, load.rejected
        )
        return txn.append(
            UNREADABLE_FILES, unreadable.withColumn("problem", lit("not UTF-8 text"))
        )

    return start_micro_batch_query(
        files, register, checkpoint, stage_batch, interval, on_published
    )


def stream_visits(
    check_ins: DataFrame,
    register: Store,
    checkpoint: str,
    clock: Clock,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert check-ins, which may arrive in any order: insert new visits and mark existing ones as present."""

    def stage_batch(snapshot: Snapshot, batch: DataFrame) -> Transaction:
        return stage_visit_upserts(snapshot, batch, clock()).draft

    return start_micro_batch_query(
        check_ins, register, checkpoint, stage_batch, interval
    )
