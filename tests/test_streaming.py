"""Streaming tests that process input batches with restarts in between, then replay the last batch."""

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinroll.plans import maintenance, weekly
from kinroll.queries.common import create_scratch_register
from kinroll.sources.layouts import SCHEMAS
from kinroll.sources.parquet import read_table
from kinroll.sources.store import Store
from kinroll.streaming import contacts, counts, dashboard, ingest
from kinroll.streaming.batches import start_micro_batch_query, read_landing_stream
from tests.building import (
    NOW,
    make_arrow_table,
    child,
    make_table_df,
    collect_sorted,
    parent,
    make_register,
    make_submission,
    visit,
    write_tables,
)
from tests.comparing import read_table_rows


def clock() -> datetime:
    return NOW


def feed(
    spark,
    base_dir: Path,
    table_name: str,
    batches: list[list[dict]],
    start_query: Callable,
) -> None:
    landing_dir = base_dir / "landing"
    checkpoint_dir = base_dir / "progress"
    landing_dir.mkdir(parents=True)

    def run_query():
        start_query(
            read_landing_stream(spark, str(landing_dir), table_name),
            str(checkpoint_dir),
        ).awaitTermination()

    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            landing_dir / f"{batch_id}.parquet",
        )
        run_query()
    # Simulate a crash between publishing the last batch and writing its checkpoint commit.
    for commit_file in (checkpoint_dir / "commits").glob(f"*{len(batches) - 1}*"):
        commit_file.unlink()
    run_query()


def test_streamed_submissions_match_batch_load(spark, odd_dir, tmp_path):
    stream_register = create_scratch_register(spark, odd_dir)
    batch_register = create_scratch_register(spark, odd_dir)
    rows = read_table_rows(odd_dir, "form_responses")
    overlapping_batches = [rows[:250], rows[200:]]
    feed(
        spark,
        tmp_path,
        "form_responses",
        overlapping_batches,
        lambda stream_df, checkpoint_dir: ingest.stream_submissions(
            stream_df, stream_register, checkpoint_dir, clock
        ),
    )
    weekly.load_submissions(
        batch_register, read_table(spark, odd_dir, "form_responses"), NOW
    )

    assert stream_register.current().version == 3
    for name in batch_register.current().datasets:
        assert collect_sorted(stream_register.current().read(name)) == collect_sorted(
            batch_register.current().read(name)
        )


def test_micro_batch_does_not_read_state_for_other_weeks(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    children_df = make_table_df(spark, "children", [child(1, 1)])

    def start_query(stream_df, checkpoint_dir):
        # Corrupt the existing state files so that any attempt to read them fails.
        for file in (tmp_path / "store").glob("*/counted/*/*.parquet"):
            file.write_text("damaged")
        return counts.stream_weekly_attendance(
            stream_df, children_df, store, checkpoint_dir
        )

    feed(
        spark,
        tmp_path,
        "attendance",
        [[visit(1, 1, date(2025, 1, 6))], [visit(2, 1)]],
        start_query,
    )
    assert collect_sorted(
        store.current().read(counts.WEEKLY_ATTENDANCE), "children_present"
    ) == [(1,), (1,)]


def test_dashboard_recovers_from_failure_between_load_and_publish(
    spark, tmp_path, monkeypatch
):
    register = make_register(spark, tmp_path)
    dashboard_store = Store(spark, str(tmp_path / "board"))
    first_date = date(2026, 1, 25)
    second_date = date(2026, 2, 1)
    # The second submission arrives a week late, so it does not affect either export's weekly attendance.
    rows = [
        make_submission(n, f"00{n}", ("Tom", "5"), export_date=day)
        for n, day in enumerate((first_date, second_date))
    ]
    write_tables(tmp_path / "landing", form_responses=rows)

    def run_query():
        stream_df = read_landing_stream(
            spark, str(tmp_path / "landing"), "form_responses"
        )
        dashboard.stream_exports(
            stream_df, register, dashboard_store, str(tmp_path / "progress"), NOW.time()
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(dashboard, "publish_dashboard", None)
        run_query()
    run_query()
    assert (register.current().version, dashboard_store.current().marks) == (
        2,
        {"register_version": 2},
    )
    assert collect_sorted(
        dashboard_store.current().read(dashboard.SCORECARD_HISTORY)
    ) == [(first_date, 1, 1, 1, 100), (second_date, 2, 2, 0, 0)]


def test_streamed_check_ins_are_recorded_exactly_once(spark, tmp_path):
    register = make_register(
        spark,
        tmp_path,
        children=[child(1, 1), child(2, 1)],
        attendance=[visit(5, 1, was_present=None)],
    )
    staged_rows = [
        dict(line_id=n, **visit(0, child_id))
        for n, child_id in enumerate([2, 404, 2, 1])
    ]
    feed(
        spark,
        tmp_path,
        "staged_attendance",
        [staged_rows[:2], staged_rows[1:]],
        lambda stream_df, checkpoint_dir: ingest.stream_visits(
            stream_df, register, checkpoint_dir, clock
        ),
    )
    snapshot = register.current()
    assert collect_sorted(
        snapshot.read("attendance"), "attendance_id", "child_id", "was_present"
    ) == [(5, 1, True), (6, 2, True)]
    assert collect_sorted(
        snapshot.read(maintenance.REJECTED_VISITS), "line_id", "reasons"
    ) == [(1, "no_owner")]


def test_headcounts_deduplicate_late_resubmissions(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    old_timestamp_kwargs = dict(submitted="1/5/2020")
    first_batch = [
        make_submission(1, "001", ("Tom", "5"), ("Amy", "3"), **old_timestamp_kwargs),
        make_submission(2, "002", ("Tom", "5")),
    ]
    second_batch = [
        make_submission(3, "001", ("TOM", "5.5"), ("Tom", "6"), **old_timestamp_kwargs),
        make_submission(4, None, ("Jo", "1")),
        first_batch[1],
    ]
    feed(
        spark,
        tmp_path,
        "form_responses",
        [first_batch, second_batch],
        lambda stream_df, checkpoint_dir: counts.stream_headcounts(
            stream_df, store, checkpoint_dir, clock
        ),
    )
    assert collect_sorted(store.current().read(counts.HEADCOUNTS)) == [
        (date(2020, 1, 5), "First Service", 2, 1, 3),
        (date(2026, 1, 25), "First Service", 1, 1, 1),
    ]


def test_late_arriving_attendance_updates_its_event_week(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    monday = date(2025, 1, 6)
    children_df = make_table_df(
        spark,
        "children",
        [
            child(1, 1, age_group="A"),
            child(2, 1, age_group="A"),
            child(3, 1, is_active=None),
        ],
    )
    first_batch = [
        visit(1, 1, monday),
        visit(2, 3),
        visit(3, 2, monday, was_present=False),
    ]
    second_batch = [visit(4, 1, date(2025, 1, 12)), visit(5, 404, monday)]
    feed(
        spark,
        tmp_path,
        "attendance",
        [first_batch, second_batch],
        lambda stream_df, checkpoint_dir: counts.stream_weekly_attendance(
            stream_df, children_df, store, checkpoint_dir
        ),
    )
    weekly_metrics = collect_sorted(store.current().read(counts.WEEKLY_ATTENDANCE))
    assert weekly_metrics == [
        (monday, "A", 2, 1, 50.0),
        (date(2026, 2, 23), "Unknown", 1, 1, None),
    ]


def test_out_of_order_update_does_not_overwrite_newer_value(spark, tmp_path):
    def make_update(
        change_id: int, day: int, parent_id: int, email: str | None
    ) -> dict:
        fields = dict(
            change_kind="update",
            parent_id=parent_id,
            field_name="email",
            new_value=email,
        )
        return dict(change_id=change_id, changed_at=datetime(2026, 2, day), **fields)

    store = Store(spark, str(tmp_path / "store"))
    parents_df = make_table_df(
        spark, "parents", [parent(n, email="stored@example.org") for n in (1, 2, 3, 4)]
    )
    first_batch = [
        make_update(1, 9, 1, None),
        make_update(2, 5, 2, "two@example.org"),
        make_update(3, 5, 404, "nobody@example.org"),
    ]
    second_batch = [
        make_update(4, 1, 1, "old@example.org"),
        make_update(1, 9, 1, None),
        make_update(5, 2, 3, "three@example.org"),
    ]
    feed(
        spark,
        tmp_path,
        "record_changes",
        [first_batch, second_batch],
        lambda stream_df, checkpoint_dir: contacts.stream_contacts(
            stream_df, parents_df, store, checkpoint_dir
        ),
    )
    assert collect_sorted(contacts.read_contact_list(store)) == [
        (1, None, "001", None, datetime(2026, 2, 9), 2),
        (2, "two@example.org", "002", None, datetime(2026, 2, 5), 1),
        (3, "three@example.org", "003", None, datetime(2026, 2, 2), 1),
    ]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))

    def start_query(stream_df, checkpoint_dir):
        return start_micro_batch_query(
            stream_df,
            store,
            checkpoint_dir,
            lambda snapshot, batch_df: snapshot.draft().append("rows", batch_df),
        )

    for parent_id in (1, 2):
        feed(
            spark,
            tmp_path / str(parent_id),
            "parents",
            [[parent(parent_id)]],
            start_query,
        )
    assert collect_sorted(store.current().read("rows"), "parent_id") == [(1,), (2,)]
