from datetime import date, timedelta
from pathlib import Path

import pytest

from kinroll.model import ATTENDANCE, CHILDREN, PARENTS
from kinroll.operators.edits import resolve_cascading_deletes
from kinroll.operators.replay import replay_changes
from kinroll.plans import maintenance
from kinroll.plans.bulk_load import bulk_load_staged
from kinroll.plans.weekly import load_submissions
from kinroll.queries import maintenance as queries
from kinroll.queries.common import create_scratch_register
from kinroll.sources.parquet import read_stored, read_table
from kinroll.sources.register import create_register_from_parquet, read_register_tables
from tests import one_by_one
from tests.building import (
    NOW,
    child,
    make_table_df,
    collect_sorted,
    parent,
    make_register,
    make_submission,
    visit,
    write_tables,
)
from tests.comparing import assert_same_rows, read_table_rows
from tests.odd_rows import generate_edge_case_tables


def build_change_log(spark, *changes: dict):
    defaults = (
        dict(change_id=n, changed_at=NOW + timedelta(seconds=n), change_kind="update")
        for n in range(len(changes))
    )
    return make_table_df(spark, "record_changes", map(dict.__or__, defaults, changes))


def run_reference_replay(data_dir: str):
    return one_by_one.replay(
        *(
            read_table_rows(data_dir, name)
            for name in ("record_changes", "parents", "children")
        ),
        NOW,
    )


@pytest.fixture
def family(spark, tmp_path):
    tables = dict(
        parents=[parent(1), parent(2)],
        children=[child(1, 1), child(2, 2)],
        attendance=[visit(1, 1), visit(2, 2)],
    )
    return make_register(spark, tmp_path, **tables)


def test_find_or_create_parents_matches_sequential_reference(spark, data_dir):
    expected = one_by_one.find_or_create_parents(
        read_table_rows(data_dir, "parent_requests"),
        read_table_rows(data_dir, "parents"),
    )
    assert_same_rows(queries.parent_find_or_create(spark, data_dir), expected)


def test_matching_parents_by_contact_is_not_transitive(spark, tmp_path):
    register = make_register(spark, tmp_path)
    requests = [
        (None, "B", None),
        ("Ada", "A", "x"),
        ("Ben", "B", "x"),
        ("Cy", "B", "y"),
        (None, "A", "y"),
        ("Di", "", ""),
    ]
    rows = [
        dict(zip(("full_name", "phone_number", "email"), values), request_id=n)
        for n, values in enumerate(requests)
    ]
    resolved_df = maintenance.register_parents(
        register, make_table_df(spark, "parent_requests", rows), NOW
    )

    assert [
        parent_id
        for _, parent_id in collect_sorted(resolved_df, "request_id", "parent_id")
    ] == [None, 1, 1, 2, 1, None]
    snapshot = register.current()
    created = collect_sorted(
        snapshot.read("parents"),
        "parent_id",
        "full_name",
        "phone_number",
        "email",
        "gender",
    )
    assert created == [(1, "Ada", "A", "x", "Male"), (2, "Cy", "B", "y", "Male")]
    assert collect_sorted(
        snapshot.read("rejected_parents_requests"), "request_id", "reasons"
    ) == [
        (0, "missing_value"),
        (5, "no_contact"),
    ]


def test_new_children_are_written_with_derived_fields(spark, family):
    staged_rows = [
        dict(line_id=1, **child(0, 1, full_name="Eve", age=10, gender="Female")),
        dict(line_id=2, **child(0, 404)),
    ]
    maintenance.register_children(
        family, make_table_df(spark, "staged_children", staged_rows), NOW
    )
    snapshot = family.current()
    created = collect_sorted(
        snapshot.read("children").filter("child_id > 2"),
        "child_id",
        "age_group",
        "relationship_to_parent",
    )
    assert created == [(3, "Juniors (10-12 years)", "Daughter")]
    assert collect_sorted(
        snapshot.read("rejected_children_requests"), "line_id", "reasons"
    ) == [(2, "no_owner")]


def test_upsert_marks_existing_visits_present_and_rewrites_only_their_partitions(
    spark, tmp_path
):
    existing_date = date(2026, 1, 4)
    new_date = date(2026, 1, 11)
    tables = dict(
        children=[child(1, 1)],
        attendance=[visit(7, 1, existing_date, was_present=False, notes="kept")],
    )
    register = make_register(spark, tmp_path / "a folder with 100% odd name", **tables)

    def upsert(*days):
        staged_rows = [
            dict(line_id=n, **visit(0, 1, day)) for n, day in enumerate(days)
        ]
        batch = maintenance.upsert_visits(
            register, make_table_df(spark, "staged_attendance", staged_rows), NOW
        )
        return collect_sorted(
            batch.outcomes, "attendance_id", "outcome"
        ), collect_sorted(batch.lines, "line_id", "attendance_id")

    assert upsert(new_date, new_date, None) == ([(8, "inserted")], [(0, 8), (1, 8)])
    appended_files = {
        file
        for file in register.current().read("attendance").inputFiles()
        if "/register/" in file
    }
    assert upsert(existing_date, new_date) == (
        [(7, "marked"), (8, "confirmed")],
        [(0, 7), (1, 8)],
    )

    snapshot = register.current()
    assert appended_files < set(snapshot.read("attendance").inputFiles())
    assert collect_sorted(
        snapshot.read("attendance"), "attendance_id", "was_present", "notes"
    ) == [
        (7, True, "kept"),
        (8, True, None),
    ]
    assert collect_sorted(
        snapshot.read(maintenance.REJECTED_VISITS), "line_id", "reasons"
    ) == [(2, "missing_value")]


def test_batches_are_idempotent_and_deleted_child_is_removed_from_all_datasets(
    spark, family
):
    def collect_datasets() -> dict[str, list]:
        snapshot = family.current()
        return {name: collect_sorted(snapshot.read(name)) for name in snapshot.datasets}

    def apply_batches() -> dict[str, list]:
        staged_rows = [
            dict(line_id=n, **visit(0, child_id, date(2026, 1, 4)))
            for n, child_id in enumerate([1, 2, 404])
        ]
        maintenance.upsert_visits(
            family, make_table_df(spark, "staged_attendance", staged_rows), NOW
        )
        maintenance.update_table(
            family,
            PARENTS,
            build_change_log(spark, dict(parent_id=1, field_name="gender")),
            NOW,
        )
        return collect_datasets()

    assert apply_batches() == apply_batches()
    maintenance.cascade_delete(
        family, build_change_log(spark, dict(change_kind="delete", child_id=2))
    )
    snapshot = family.current()
    datasets_with_child_id = [
        name for name in snapshot.datasets if "child_id" in snapshot.schema(name).names
    ]
    assert all(
        snapshot.read(name).filter("child_id = 2").isEmpty()
        for name in datasets_with_child_id
    )


def test_single_date_batch_after_import_reads_and_rewrites_only_its_partition(
    spark, tmp_path
):
    days = [date(2026, 1, 4) + timedelta(weeks=n) for n in range(6)]
    visits = [visit(n, 1, day, was_present=False) for n, day in enumerate(days)]
    rows = {PARENTS: [parent(1)], CHILDREN: [child(1, 1)], ATTENDANCE: visits}
    staged_dfs = {
        table: make_table_df(
            spark,
            f"staged_{table.name}",
            (row | {"line_id": n} for n, row in enumerate(rows[table])),
        )
        for table in rows
    }
    register = make_register(spark, tmp_path)
    imported_files = set(
        bulk_load_staged(register, staged_dfs, NOW).read("attendance").inputFiles()
    )
    partition_files = (
        register.current()
        .read_around("attendance", make_table_df(spark, "attendance", visits[3:4]))
        .inputFiles()
    )
    assert (len(imported_files), len(partition_files)) == (6, 1)
    # Corrupt the other weekly partitions so that reading any of them fails the test.
    for file in imported_files - set(partition_files):
        Path(file.removeprefix("file://")).write_text("damaged")

    load_submissions(
        register,
        make_table_df(
            spark, "form_responses", [make_submission(1, "001", ("Eve", "4"))]
        ),
        NOW,
    )
    maintenance.upsert_visits(
        register,
        make_table_df(spark, "staged_attendance", [dict(line_id=1, **visits[3])]),
        NOW,
    )
    snapshot = register.current()
    assert imported_files - set(snapshot.read("attendance").inputFiles()) == set(
        partition_files
    )
    partition_df = snapshot.read_around(
        "attendance", make_table_df(spark, "attendance", visits[3:4])
    )
    assert (
        collect_sorted(partition_df, "child_id", "was_present")
        == [(1, True), (2, True)]
        and len(partition_df.inputFiles()) == 1
    )


def test_update_rewrites_only_its_id_range_partition(spark, tmp_path):
    register = make_register(spark, tmp_path, parents=[parent(1), parent(10**9)])
    before = set(maintenance.compact(register).folders("parents"))
    maintenance.soft_delete_records(
        register,
        build_change_log(spark, dict(change_kind="deactivate", parent_id=1)),
        NOW,
    )
    after = set(register.current().folders("parents"))
    assert (len(before), len(after), len(before & after)) == (2, 2, 1)


def test_upserts_visits_into_table_without_data_files(spark, tmp_path):
    register = make_register(spark, tmp_path, children=[child(1, 1)])
    maintenance.upsert_visits(
        register,
        make_table_df(spark, "staged_attendance", [dict(line_id=1, **visit(0, 1))]),
        NOW,
    )
    assert collect_sorted(
        register.current().read("attendance"), "attendance_id", "child_id"
    ) == [(1, 1)]


def test_registers_date_partitioned_table_without_modifying_source(spark, tmp_path):
    days = [date(2026, 1, day) for day in (4, 11, 18)]
    source_df = make_table_df(
        spark,
        "attendance",
        [visit(1, 1, days[0], was_present=False), visit(2, 1, days[1])],
    )
    source_df.write.partitionBy("attendance_date", "service_name").parquet(
        str(tmp_path / "attendance")
    )
    write_tables(tmp_path, children=[child(1, 1)])
    paths = {
        CHILDREN: str(tmp_path / "children.parquet"),
        ATTENDANCE: str(tmp_path / "attendance"),
    }
    register = create_register_from_parquet(spark, str(tmp_path / "register"), paths)

    staged_rows = [dict(line_id=n, **visit(0, 1, day)) for n, day in enumerate(days)]
    maintenance.upsert_visits(
        register, make_table_df(spark, "staged_attendance", staged_rows), NOW
    )
    attendance_df = register.current().read("attendance")
    assert attendance_df.schema == ATTENDANCE.schema
    assert collect_sorted(
        attendance_df, "attendance_id", "attendance_date", "service_name", "was_present"
    ) == [(n, day, "First Service", True) for n, day in enumerate(days, start=1)]
    assert collect_sorted(
        spark.read.parquet(paths[ATTENDANCE]), "attendance_id", "was_present"
    ) == [(1, False), (2, True)]


def test_rejected_update_is_quarantined_and_not_applied(spark, family):
    changes_df = build_change_log(
        spark,
        dict(parent_id=1, field_name="phone_number", new_value=None),
        dict(parent_id=1, field_name="full_name", new_value="Renamed"),
        dict(parent_id=2, field_name="full_name", new_value="Parent 2"),
    )
    maintenance.update_table(family, PARENTS, changes_df, NOW)
    snapshot = family.current()
    assert snapshot.read("parents").columns == PARENTS.schema.names
    assert collect_sorted(snapshot.read("parents"), "full_name", "updated_at") == [
        ("Parent 1", None),
        ("Parent 2", NOW),
    ]
    assert collect_sorted(
        snapshot.read(maintenance.REJECTED_CHANGES), "change_id", "reasons"
    ) == [
        (0, "no_contact"),
        (1, "no_contact"),
    ]


def test_delete_cascades_and_ids_are_not_reused(spark, family):
    def collect_ids():
        return [
            collect_sorted(df, table.id_column)
            for table, df in read_register_tables(family.current()).items()
        ]

    maintenance.cascade_delete(
        family, build_change_log(spark, dict(change_kind="delete", parent_id=2))
    )
    assert collect_ids() == [[(1,)]] * 3
    load_submissions(
        family,
        make_table_df(
            spark, "form_responses", [make_submission(1, "009", ("Eve", "4", "Female"))]
        ),
        NOW,
    )
    assert collect_ids() == [[(1,), (3,)]] * 3


def test_soft_delete_does_not_cascade(spark, family):
    before = family.current()
    after = maintenance.soft_delete_records(
        family,
        build_change_log(spark, dict(change_kind="deactivate", parent_id=2)),
        NOW,
    )
    assert collect_sorted(after.read("parents"), "parent_id", "is_active") == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted(after.read("children")) == collect_sorted(
        before.read("children")
    )
    assert after.datasets["attendance"] == before.datasets["attendance"]


def test_change_log_replay_matches_sequential_reference(spark, data_dir):
    assert_same_rows(
        queries.change_log_replay(spark, data_dir), run_reference_replay(data_dir)[0]
    )


def test_replay_commits_tables_and_rejected_changes_atomically(spark, odd_dir):
    register = create_scratch_register(spark, odd_dir)
    maintenance.replay_change_log(
        register, read_table(spark, odd_dir, "record_changes"), NOW
    )
    snapshot, (expected_rows, rejected_ids) = register.current(), run_reference_replay(
        odd_dir
    )

    assert snapshot.version == 2
    expected_children = [
        row for row in expected_rows if row["table_name"] == "children"
    ]
    assert_same_rows(snapshot.read("children"), expected_children)
    deleted_ids = {row["child_id"] for row in read_table_rows(odd_dir, "children")} - {
        row["child_id"] for row in expected_children
    }
    expected_visits = [
        row
        for row in read_table_rows(odd_dir, "attendance")
        if row["child_id"] not in deleted_ids
    ]
    assert_same_rows(snapshot.read("attendance"), expected_visits)
    assert {
        row.change_id for row in snapshot.read(maintenance.REJECTED_CHANGES).collect()
    } == rejected_ids


@pytest.mark.parametrize("table", [PARENTS, CHILDREN], ids=lambda table: table.name)
@pytest.mark.parametrize(("seed", "changes"), [(2, 1500), (3, 500)])
def test_replays_long_histories_of_invalid_rows_in_small_blocks(
    spark, tmp_path, table, seed, changes
):
    tables = generate_edge_case_tables(seed)
    for row in tables[table.name][::3]:
        row["gender"] = "Unknown"
    data_dir = write_tables(
        tmp_path, **tables | {"record_changes": tables["record_changes"][:changes]}
    )
    stored_tables = read_stored(spark, data_dir)
    changes_df = read_table(spark, data_dir, "record_changes")
    result = replay_changes(
        stored_tables.of(table),
        resolve_cascading_deletes(stored_tables, changes_df).of(table),
        table,
        changes_df,
        NOW,
        block_rows=8,
    )
    expected_updates = [
        row for row in run_reference_replay(data_dir)[0] if row["updated_at"] == NOW
    ]
    assert_same_rows(
        result.written,
        [row for row in expected_updates if row["table_name"] == table.name],
    )


def test_compaction_preserves_rows_and_writes_one_file_per_partition(spark, family):
    responses_df = make_table_df(
        spark,
        "form_responses",
        [make_submission(1, "009", ("Eve", "4")), make_submission(2, None)],
    )
    load_submissions(family, responses_df, NOW)
    before = family.current()
    after = maintenance.compact(family)
    for name in before.datasets:
        assert collect_sorted(after.read(name)) == collect_sorted(before.read(name))
        assert len(after.read(name).inputFiles()) == (2 if name == "attendance" else 1)
