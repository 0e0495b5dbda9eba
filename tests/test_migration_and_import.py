from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from kinroll.model import CHILDREN, PARENTS
from kinroll.plans.bulk_load import import_files, get_rejected_dataset_name
from kinroll.plans.migration import Migration, migrate, migrate_workbooks
from kinroll.queries import migration as queries
from kinroll.queries.migration_sql import MIGRATION_CTES
from kinroll.sources.layouts import NORMALIZED_FILE_SCHEMAS
from kinroll.sources.register import read_register_tables
from kinroll.sources.workbooks import read_sheet_csvs, workbook_files
from tests import one_by_one
from tests.building import (
    NOW,
    make_table_df,
    collect_sorted,
    parent,
    make_register,
    make_sheet_row,
    make_sheet_xml,
    make_workbook,
    write_tables,
)
from tests.comparing import assert_matches_sql, read_table_rows

DAY = date(2026, 1, 26)
SHEET_ROWS = [
    make_sheet_row(
        1,
        "First",
        "20",
        (" Tom Eze ", "5", "Male", None, "1"),
        None,
        ("Amy Eze", None, "Female", "Ward", "0"),
    ),
    make_sheet_row(
        2, "First", "9", ("Joy Obi", "12", "Female", " ", "1"), email="ada@example.org"
    ),
    make_sheet_row(
        3,
        "Second",
        "20",
        ("TOM EZE", "5", "Male", "Son", "1"),
        ("Tom Eze", "6", "Male", "Son"),
        email="b@example.org",
    ),
    make_sheet_row(4, "Second", "30", ("Cy Udo", "five")),
    make_sheet_row(5, "Second", "20", ("Tom Eze", "5", "Male", "Son", "1")),
    make_sheet_row(6, "Second", " ", ("Lost", "5")),
]
PARENT_HEADER, CHILD_HEADER = (
    ",".join(NORMALIZED_FILE_SCHEMAS[name].names) for name in ("parents", "children")
)


def test_migrates_and_imports_sheet_rows_end_to_end(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    _, export, counts_df = migrate(
        Migration(make_table_df(spark, "sheet_rows", SHEET_ROWS)), export_dir, DAY
    )
    parents_df, children_df, attendance_df = read_register_tables(export)

    assert collect_sorted(counts_df) == [(6, 1, 1, 6, 3, 4, 3, 0, 0)]
    assert collect_sorted(parents_df, "parent_id", "phone_number", "email") == [
        (1, "009", "ada@example.org"),
        (2, "0020", None),
        (3, "0030", None),
    ]
    assert collect_sorted(
        children_df,
        "child_id",
        "parent_id",
        "full_name",
        "age",
        "relationship_to_parent",
    ) == [
        (1, 2, "Tom Eze", 5, "Child"),
        (2, 2, "Amy Eze", 0, "Ward"),
        (3, 1, "Joy Obi", 12, None),
        (4, 2, "Tom Eze", 6, "Son"),
    ]
    visits = collect_sorted(attendance_df, "attendance_id", "child_id", "service_name")
    assert visits == [
        (1, 1, "First Service"),
        (2, 3, "First Service"),
        (3, 1, "Second Service"),
    ]
    assert collect_sorted(export.read("rejects"), "row_id", "slot", "reason") == [
        (4, 1, "bad_age"),
        (6, 0, "missing_id"),
    ]

    register = make_register(spark, tmp_path, parents=[parent(99)])
    summary_df = import_files(register, export_dir, NORMALIZED_FILE_SCHEMAS, NOW)
    assert collect_sorted(summary_df) == [
        ("attendance", 3, 3, 0, 3),
        ("children", 4, 4, 0, 4),
        ("parents", 3, 3, 0, 3),
    ]
    assert collect_sorted(
        register.current().read("children"), "child_id", "relationship_to_parent"
    )[2] == (3, "Daughter")


def test_second_export_replaces_previous_csv_output(spark, tmp_path):
    migrate(
        Migration(make_table_df(spark, "sheet_rows", SHEET_ROWS)), str(tmp_path), DAY
    )
    migrate(
        Migration(make_table_df(spark, "sheet_rows", SHEET_ROWS[3:4])),
        str(tmp_path),
        DAY,
    )
    assert [
        spark.read.csv(str(tmp_path / name), header=True).count()
        for name in ("parents", "children")
    ] == [1, 0]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_runs",
        "children",
        "parents",
        "rejects",
    ]
    assert list(tmp_path.glob("_runs/*/replaced/attendance/*.csv"))


def test_workbook_migration_matches_sql_on_parsed_rows(spark, data_dir, tmp_path):
    parsed_rows = one_by_one.parse_workbook_rows(
        read_table_rows(data_dir, "workbook_files"), fill_absent=True
    )
    reference_dir = write_tables(
        tmp_path, sheet_rows=[row | {"row_id": n} for n, row in enumerate(parsed_rows)]
    )
    reference_sql = f"""
        WITH {MIGRATION_CTES}
        SELECT child_id, parent_id, p.full_name AS parent_name, c.full_name, age, c.gender,
            count(attendance_id) AS services
        FROM migrated_children c JOIN migrated_parents p USING (parent_id)
            LEFT JOIN migrated_attendance USING (child_id)
        GROUP BY ALL"""
    assert_matches_sql(
        queries.workbook_migration_run(spark, data_dir), reference_dir, reference_sql
    )


def test_migration_skips_and_reports_corrupt_workbooks(spark, tmp_path):
    content = make_workbook(
        {
            "First Service": make_sheet_xml(
                [["ID", "Full Name of Child 1"], ["7", "Tom"]]
            )
        }
    )
    (tmp_path / "good.xlsx").write_bytes(content)
    # Truncate the workbook to simulate a corrupt file.
    (tmp_path / "damaged.xlsx").write_bytes(content[:200])
    (tmp_path / "empty.xlsx").touch()
    export = migrate_workbooks(
        workbook_files(spark, str(tmp_path)), str(tmp_path / "export"), DAY
    ).export
    assert collect_sorted(export.read("children"), "full_name", "age", "gender") == [
        ("Tom", 0, "Unknown")
    ]
    assert collect_sorted(export.read("unreadable_files"), "file_name") == [
        ("damaged.xlsx",),
        ("empty.xlsx",),
    ]


def test_sheet_csv_columns_are_aligned_by_header(spark, tmp_path):
    (tmp_path / "First Service.csv").write_text(
        "ID,Full Name of Child 1,Child 1 (check-in)\n7,Tom,1\n"
    )
    (tmp_path / "Second Service.csv").write_text(
        "Child 2 (check-in),Other,Full Name of Child 2,ID\n1,x,TOM,7\n"
    )
    migration = Migration(
        read_sheet_csvs(spark, str(tmp_path)), ["file_name", "record_index"]
    )
    assert collect_sorted(migration.attendance(DAY), "child_id", "service_name") == [
        (1, "First Service"),
        (1, "Second Service"),
    ]


def write_files(directory: Path, **contents: str) -> str:
    directory.mkdir()
    for name, text in contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize("splittable", [False, True])
def test_import_loads_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path, splittable
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
    parent_lines = [
        PARENT_HEADER,
        '5,"",,Male,,,001,,',
        "5,Second,,Male,,,002,,",
        "six,Typo,,Male,,,003,,",
        "7,,,Male,,,004,,",
    ]
    child_lines = [CHILD_HEADER, "1,5,Tom,4,Male,,", "2,7,Orphan,4,Male,,", "3,5,Short"]
    input_dir = write_files(
        tmp_path / "files",
        parents="\r\n".join(parent_lines),
        children="\n".join(child_lines),
    )
    register = make_register(spark, tmp_path)

    summary_df = import_files(
        register, input_dir, NORMALIZED_FILE_SCHEMAS, NOW, splittable
    )
    assert collect_sorted(summary_df) == [
        ("attendance", 0, 0, 0, 0),
        ("children", 3, 1, 2, 1),
        ("parents", 4, 1, 3, 5),
    ]
    snapshot = register.current()
    assert collect_sorted(
        snapshot.read("parents"), "full_name", "email", "phone_number"
    ) == [("", None, "001")]
    rejected_parents = collect_sorted(
        snapshot.read(get_rejected_dataset_name(PARENTS)), "line_id", "reasons"
    )
    assert rejected_parents == [
        (2, "duplicate"),
        (3, "unreadable,missing_value"),
        (4, "missing_value"),
    ]
    assert collect_sorted(
        snapshot.read(get_rejected_dataset_name(CHILDREN)), "line_id", "reasons"
    )[0] == (2, "no_owner")


def test_header_mismatch_fails_import_and_leaves_register_unchanged(spark, tmp_path):
    swapped_header = PARENT_HEADER.replace("full_name,email", "email,full_name")
    input_dir = write_files(
        tmp_path / "files",
        parents=f"{swapped_header}\n1,a,b,Male,,,,,\n",
        children=CHILD_HEADER,
    )
    register = make_register(spark, tmp_path, parents=[parent(1)])
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        import_files(register, input_dir, NORMALIZED_FILE_SCHEMAS, NOW)
    assert register.current().version == 1


@pytest.mark.parametrize("content", ["", "\r\n"])
def test_missing_header_fails_import_and_leaves_register_unchanged(
    spark, tmp_path, content
):
    input_dir = write_files(tmp_path / "files", parents=content, children=CHILD_HEADER)
    register = make_register(spark, tmp_path, parents=[parent(1)])
    with pytest.raises(ValueError, match="parents.csv has no header"):
        import_files(register, input_dir, NORMALIZED_FILE_SCHEMAS, NOW)
    assert register.current().read("parents").count() == 1


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_import_preserves_line_endings_in_quoted_fields(spark, tmp_path, end):
    lines = [
        PARENT_HEADER,
        '1,A,,Male,,,001,,"l1\r\nl2\nl3\rl4"',
        "2,B,,Male,,,002,,plain",
        "3,C,,Male,,,003,,",
        "",
    ]
    input_dir = write_files(
        tmp_path / "files", parents=end.join(lines), children=CHILD_HEADER
    )
    register = make_register(spark, tmp_path)
    import_files(register, input_dir, NORMALIZED_FILE_SCHEMAS, NOW)
    stored_rows = collect_sorted(
        register.current().read("parents"), "parent_id", "address"
    )
    assert stored_rows == [(1, "l1\r\nl2\nl3\rl4"), (2, "plain"), (3, None)]


def test_missing_parents_file_fails_import(spark, tmp_path):
    input_dir = write_files(tmp_path / "files", children=CHILD_HEADER)
    with pytest.raises(FileNotFoundError, match="parents"):
        import_files(
            make_register(spark, tmp_path), input_dir, NORMALIZED_FILE_SCHEMAS, NOW
        )
