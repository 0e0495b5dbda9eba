"""Refresh the dashboard as weekly exports arrive, and record the scorecard metrics as of each export."""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from kinroll.functions.dates import week_start
from kinroll.functions.numbers import percent, total
from kinroll.model import ATTENDANCE, CHILDREN, PARENTS
from kinroll.operators.reshape import (
    alias_columns,
    ones,
    union_by_name,
    aggregate_totals,
)
from kinroll.operators.tuning import BatchDates, repartition_small_scan
from kinroll.plans.publishing import publish_dashboard
from kinroll.plans.weekly import EXPORT_ORDER, WeeklyLoad, get_export_run_time
from kinroll.reports.common import filter_active, filter_present
from kinroll.session import materialize
from kinroll.sources.store import Transaction, Snapshot, Store
from kinroll.streaming.batches import start_micro_batch_query

SCORECARD_HISTORY = "scorecard_history"


def stream_exports(
    submissions: DataFrame,
    register: Store,
    dashboard: Store,
    checkpoint: str,
    time_of_day: time,
    interval: str | None = None,
) -> StreamingQuery:
    """Load whole exports in ``export_date`` order, each as of its own date, and publish ``dashboard`` after each batch.

    An export's ``scorecard_history`` row is committed with the tables it describes and is immutable. The dashboard
    is built from one committed snapshot, so a failure between the two commits only delays the refresh.
    """

    def stage_batch(snapshot: Snapshot, batch: DataFrame) -> Transaction:
        raw = repartition_small_scan(batch, "response_id")
        load = WeeklyLoad.against(
            snapshot, raw, get_export_run_time(time_of_day), order=EXPORT_ORDER
        )
        txn = load.add_to(snapshot.draft())
        history = _compute_scorecards_by_export(snapshot, load)
        if SCORECARD_HISTORY in snapshot:
            existing = snapshot.read(SCORECARD_HISTORY)
            history = union_by_name(
                [existing, history.join(existing, "export_date", "left_anti")]
            )
        return txn.replace(SCORECARD_HISTORY, history)

    def publish(snapshot: Snapshot) -> None:
        history = snapshot.read(SCORECARD_HISTORY)
        # Fall back to the epoch: before the first export there is no week to report on.
        as_of = history.agg(F.max("export_date")).first()[0] or date(1970, 1, 1)
        publish_dashboard(snapshot, dashboard, as_of, **{SCORECARD_HISTORY: history})

    return start_micro_batch_query(
        submissions, register, checkpoint, stage_batch, interval, publish
    )


def _compute_scorecards_by_export(snapshot: Snapshot, load: WeeklyLoad) -> DataFrame:
    """Compute the scorecards as of each export in ``load``. The window and final join process one row per export."""
    exports = materialize(
        load.counters(by=["export_date"]).withColumn(
            "week", week_start(col("export_date"))
        )
    )
    baseline = aggregate_totals(
        ones(filter_active(snapshot.read(table.name)), table.name)
        for table in (PARENTS, CHILDREN)
    ).first()
    window = Window.orderBy("export_date")
    running_totals = {
        f"total_{name}": baseline[name] + F.sum(f"new_{name}").over(window)
        for name in ("children", "parents")
    }

    # An existing visit counts from the start of its week, and a new one from the date of its export.
    week = week_start(col("attendance_date"))
    dates = BatchDates.of(
        exports.selectExpr("explode(sequence(week, week + 6)) AS attendance_date"),
        "attendance_date",
    )
    existing = filter_present(
        snapshot.read_around(ATTENDANCE.name, dates.rows(exports.sparkSession))
    )
    visits = union_by_name(
        [existing.withColumn("export_date", week), load.created(ATTENDANCE)]
    ).filter(dates.condition())
    first_seen = visits.groupBy(week.alias("week"), "child_id").agg(
        F.min("export_date").alias("since")
    )
    attendance_to_date = total(
        when(col("since") <= col("export_date"), col("count"))
    ).alias("weekly_attendance")

    metrics = exports.withColumns(running_totals).join(
        first_seen.groupBy("week", "since").count(), "week", "left"
    )
    metrics = metrics.groupBy("export_date", *running_totals).agg(attendance_to_date)
    return metrics.select(
        "*",
        *alias_columns(
            attendance_rate=percent(col("weekly_attendance"), col("total_children"))
        ),
    )
