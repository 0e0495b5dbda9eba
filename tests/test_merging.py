from datetime import date

from kinroll.cli import main
from kinroll.model import TABLES
from kinroll.plans.merging import merge_duplicates
from kinroll.queries import maintenance
from kinroll.sources.layouts import NORMALIZED_FILE_SCHEMAS
from tests import one_by_one
from tests.building import NOW, child, collect_sorted, parent, make_register, visit
from tests.comparing import read_table_rows


def test_staged_merge_matches_sequential_reference(spark, data_dir):
    table_names = [
        prefix + table.name for prefix in ("", "staged_") for table in TABLES
    ]
    expected = one_by_one.merge_staged_rows(
        {name: read_table_rows(data_dir, name) for name in table_names}
    )
    assert collect_sorted(maintenance.merge_staged_run(spark, data_dir)) == sorted(
        expected
    )


def test_merges_files_in_one_commit_and_remaps_to_register_ids(spark, tmp_path):
    register = make_register(
        spark, tmp_path, parents=[parent(1)], children=[child(1, 1)]
    )
    csv_lines = dict(
        parents=[
            "70,Ada,,Female,,,001,,",
            "71,Ben,,Male,,,002,,",
            "typo,Cy,,Male,,,003,,",
        ],
        children=["1,71,Amy,3,Female,,", "2,99,Orphan,4,Male,,"],
        attendance=[
            "5,1,First Service,2026-03-01,,,true",
            "6,2,First Service,2026-03-01,,,true",
        ],
    )
    for name, rows in csv_lines.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join(NORMALIZED_FILE_SCHEMAS[name].names), *rows])
        )
    main(["merge", register.root, str(tmp_path)])

    snapshot = register.current()
    assert snapshot.version == 2 and collect_sorted(
        snapshot.read("parents"), "full_name"
    ) == [("Ben",), ("Parent 1",)]
    assert collect_sorted(
        snapshot.read("children"), "child_id", "parent_id", "relationship_to_parent"
    )[1] == (2, 2, "Daughter")
    assert collect_sorted(snapshot.read("attendance"), "attendance_id", "child_id") == [
        (1, 2)
    ]
    assert [
        snapshot.read(name).count()
        for name in snapshot.datasets
        if name.startswith("rejected")
    ] == [1, 1, 1]


def test_merge_archives_full_duplicate_rows_and_updates_only_changed_rows(
    spark, tmp_path
):
    tables = dict(
        parents=[
            parent(1),
            parent(2, phone_number="001", address="Lost Lane"),
            parent(3),
        ],
        children=[
            child(1, 2, is_active=False, date_of_birth=date(2020, 1, 1)),
            child(2, 1, full_name="CHILD 1"),
        ],
        attendance=[
            visit(1, 1, was_present=False),
            visit(2, 2),
            visit(3, 2, date(2026, 1, 4)),
        ],
    )
    snapshot = merge_duplicates(make_register(spark, tmp_path, **tables), NOW)
    assert collect_sorted(
        snapshot.read("parents"), "parent_id", "address", "updated_at"
    ) == [(1, None, None), (3, None, None)]
    deduplicated_children = collect_sorted(
        snapshot.read("children"),
        "child_id",
        "parent_id",
        "age",
        "is_active",
        "updated_at",
    )
    assert deduplicated_children == [(1, 1, 6, True, NOW)]
    assert collect_sorted(
        snapshot.read("attendance"), "attendance_id", "child_id", "was_present"
    ) == [(1, 1, True), (3, 1, True)]
    assert collect_sorted(
        snapshot.read("merged_parents"), "parent_id", "address", "kept_id"
    ) == [(2, "Lost Lane", 1)]
    assert collect_sorted(
        snapshot.read("merged_attendance"), "attendance_id", "child_id", "kept_id"
    ) == [(2, 2, 1)]
    assert snapshot.marks == {"parent_id": 3, "child_id": 2, "attendance_id": 3}
