"""Streaming attendance aggregates. A late row updates the aggregate for its event date, with no lateness limit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from kinroll.functions.dates import week_start
from kinroll.functions.numbers import percent
from kinroll.functions.text import name_key
from kinroll.operators.constraints import filter_accepted
from kinroll.operators.reshape import alias_columns, aggregate_totals
from kinroll.operators.submissions import extract_child_slots, validate_submissions
from kinroll.operators.tuning import repartition_small_scan
from kinroll.reports.common import (
    filter_active,
    age_group_or_unknown,
    filter_present,
    join_child_details,
)
from kinroll.session import materialize
from kinroll.sources.store import Transaction, Snapshot, Store, partition_by_week
from kinroll.streaming.batches import Clock, start_micro_batch_query

HEADCOUNTS = "headcounts"
WEEKLY_ATTENDANCE = "weekly_attendance"
_COUNTED_KEYS = "counted"


def _count_new_keys(
    snapshot: Snapshot,
    df: DataFrame,
    group_cols: Sequence[str],
    counter_keys: Mapping[str, Sequence[str]],
) -> tuple[Transaction, DataFrame]:
    """Find the keys that no earlier batch has counted; ``counter_keys`` maps each counter to its key columns.

    Returns a transaction that records the new keys, and per-counter flags to sum with :func:`aggregate_totals`.
    The first of ``group_cols`` must be a date; only the stored key partitions for the batch's weeks are read.
    """
    key_cols = list(
        dict.fromkeys(name for columns in counter_keys.values() for name in columns)
    )

    def build_key_struct(counter: str) -> Column:
        key_fields = {
            name: when(lit(name in counter_keys[counter]), col(name))
            for name in key_cols
        }
        return struct(*alias_columns(counter=lit(counter), **key_fields))

    new_keys = df.select(
        *group_cols, inline(array(*map(build_key_struct, counter_keys)))
    ).distinct()
    if _COUNTED_KEYS in snapshot:
        new_keys = new_keys.subtract(snapshot.read_around(_COUNTED_KEYS, df))
    new_keys = materialize(new_keys)
    flags = new_keys.select(
        *group_cols,
        *((col("counter") == counter).alias(counter) for counter in counter_keys),
    )
    return (
        snapshot.draft().append(
            _COUNTED_KEYS, new_keys, partition_by_week(group_cols[0])
        ),
        flags,
    )


def stream_headcounts(
    submissions: DataFrame,
    store: Store,
    checkpoint: str,
    clock: Clock,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``headcounts``: distinct counts of submissions, families and children per date and service."""
    group_cols = ["attendance_date", "service_name"]
    counter_keys = {
        "submissions": ["response_id"],
        "families": ["parent_phone"],
        "children_present": ["parent_phone", "child_name", "age"],
    }

    def stage_batch(snapshot: Snapshot, batch: DataFrame) -> Transaction:
        validated = validate_submissions(
            repartition_small_scan(batch, "response_id"), ["response_id"], clock()
        )
        slots = extract_child_slots(
            filter_accepted(validated), [*group_cols, "response_id", "parent_phone"]
        )
        normalized = materialize(
            slots.drop("slot", "gender").withColumn(
                "child_name", name_key(col("child_name"))
            )
        )
        txn, increments = _count_new_keys(
            snapshot, normalized, group_cols, counter_keys
        )
        existing_dfs = [snapshot.read(HEADCOUNTS)] if HEADCOUNTS in snapshot else []
        return txn.replace(
            HEADCOUNTS, aggregate_totals([*existing_dfs, increments], group_cols)
        )

    return start_micro_batch_query(
        submissions, store, checkpoint, stage_batch, interval
    )


def stream_weekly_attendance(
    attendance: DataFrame,
    children: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``weekly_attendance``: check-ins, distinct children and attendance rate per week and age group."""
    group_cols = ["week_start", "age_group"]
    registered = materialize(
        filter_active(children)
        .groupBy(age_group_or_unknown())
        .agg(count("*").alias("registered"))
    )

    def stage_batch(snapshot: Snapshot, batch: DataFrame) -> Transaction:
        grouped = filter_present(batch).groupBy(
            week_start(col("attendance_date")).alias("week_start"), "child_id"
        )
        visits = materialize(
            join_child_details(
                grouped.agg(count("*").alias("check_ins")),
                children,
                age_group_or_unknown(),
            )
        )
        txn, increments = _count_new_keys(
            snapshot, visits, group_cols, {"children_present": ["child_id"]}
        )
        existing_dfs = (
            [snapshot.read(WEEKLY_ATTENDANCE).drop("attendance_rate")]
            if WEEKLY_ATTENDANCE in snapshot
            else []
        )
        counts = aggregate_totals(
            [*existing_dfs, visits.select(*group_cols, "check_ins"), increments],
            group_cols,
        )
        rate = percent(col("children_present"), col("registered")).alias(
            "attendance_rate"
        )
        counts_with_rate = counts.join(registered, "age_group", "left").select(
            *counts.columns, rate
        )
        return txn.replace(WEEKLY_ATTENDANCE, counts_with_rate)

    return start_micro_batch_query(attendance, store, checkpoint, stage_batch, interval)
