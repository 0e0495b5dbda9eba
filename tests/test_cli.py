import pytest

from kinroll.cli import main
from kinroll.sources.store import Store
from tests.building import (
    NOW,
    child,
    collect_sorted,
    make_sheet_xml,
    visit,
    make_workbook,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI job on paths under ``tmp_path`` and returns its stdout without spaces."""

    def run_job(job: str, *paths: str, options: tuple[str, ...] = ()) -> str:
        main(
            [
                job,
                *(str(tmp_path / path) for path in paths),
                *options,
                "--run-time",
                NOW.isoformat(),
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_job


def test_end_to_end_from_workbook_and_form_export_to_dashboard(run, tmp_path):
    header = [
        "ID",
        "Full Name",
        "Gender",
        "Phone Number",
        "Full Name of Child 1",
        "Age of Child 1",
        "Gender of Child 1",
    ]
    sheet = make_sheet_xml(
        [header, ["7", "Ada Obi", "Female", "001", "Tom Obi", "5", "Male"]]
    )
    name_change = dict(
        change_id=1,
        changed_at=NOW,
        change_kind="update",
        child_id=2,
        field_name="full_name",
        new_value="Amy",
    )
    write_tables(tmp_path / "inbox", record_changes=[name_change])
    (tmp_path / "inbox" / "history.xlsx").write_bytes(
        make_workbook({"First Service": sheet})
    )
    (tmp_path / "inbox" / "week.csv").write_text(
        "Your Name,Your Phone,Child 1 Name,Child 1 Age\nBen Eze,002,Any,3\n"
    )

    assert "attendance:norows" in run(
        "migrate", "inbox", "migrated", options=("--date", "2026-01-26")
    )
    assert "|children|1|1|0|1|" in run("import", "register", "migrated")
    assert "|week.csv|1|1|0|1|0|1|0|" in run("load", "register", "inbox")
    run("replay", "register", "inbox/record_changes.parquet")
    assert "|2|2|1|50.0|" in run("dashboard", "register", "board")
    query = "SELECT child_name, calculate_age_group(age + 3) FROM vw_attendance_detail"
    assert "|Amy|Primary(6-9years)|" in run("sql", "register", options=(query,))
    assert "|children|no_owner|0|" in run("audit", "register")
    run("roster", "register", "roster", options=("--search", "OBI"))
    assert [
        file.read_text().count("\n") for file in tmp_path.glob("roster/roster/*.csv")
    ] == [2]


def test_large_sql_result_is_printed_or_written_without_truncation(
    spark, run, tmp_path
):
    run("init", "register")
    query = "SELECT id FROM range(1000)"
    assert run("sql", "register", options=(query,)).count("\n") == 1001
    run("sql", "register", options=(query, "--output", str(tmp_path / "answer")))
    assert (
        spark.read.csv(str(tmp_path / "answer" / "result"), header=True)
        .distinct()
        .count()
        == 1000
    )


def test_finds_or_creates_parents_children_and_visits(run, tmp_path):
    write_tables(
        tmp_path,
        parent_requests=[
            dict(request_id=n, full_name="Ada", phone_number="001") for n in (1, 2)
        ],
        staged_children=[dict(line_id=5, **child(0, 1))],
        staged_attendance=[dict(line_id=6, **visit(0, 1))],
    )
    run("init", "register")
    assert {"|1|1|created|", "|2|1|found|"} < set(
        run("add-parents", "register", "parent_requests.parquet").split()
    )
    assert "|5|1|created|" in run("add-children", "register", "staged_children.parquet")
    assert "|6|1|inserted|" in run(
        "record-visits", "register", "staged_attendance.parquet"
    )


@pytest.mark.parametrize(
    "job", [("load",), ("follow", "progress")], ids=lambda job: job[0]
)
def test_load_accepts_common_timestamp_formats_and_refreshes_dashboard(
    spark, run, tmp_path, job
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "week.csv").write_text(
        "Timestamp,Your Name,Your Phone,Child 1 Name\n3/1/2026 9:15,A,001,B\n"
    )
    run("init", "register")
    run(
        job[0],
        "register",
        "inbox",
        *job[1:],
        options=("--common-timestamps", "--dashboard", str(tmp_path / "board"))
    )
    dashboard = Store(spark, str(tmp_path / "board")).current()
    assert collect_sorted(dashboard.read("dashboard_scorecards")) == [(1, 1, 1, 100.0)]
