import csv
from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col, desc

from kinroll.model import TABLES
from kinroll.plans.publishing import export_roster, publish_dashboard
from kinroll.queries import migration, reporting_sql, weekly
from kinroll.queries.common import create_scratch_register
from kinroll.session import make_scratch_path
from kinroll.sources.csv_files import export_csv, export_tables
from kinroll.sources.parquet import read_stored
from kinroll.sources.register import (
    create_register_from_parquet,
    create_register,
    read_register_tables,
)
from kinroll.sources.store import Store
from kinroll.sources.workbooks import decode_workbooks, sheet_rows, unreadable_files
from tests import one_by_one
from tests.building import (
    make_table_df,
    collect_sorted,
    parent,
    make_register,
    make_sheet_xml,
    make_df,
    make_workbook,
)
from tests.comparing import assert_matches_sql, assert_same_rows, read_table_rows

EDGE_CASE_TEXT = st.text(st.sampled_from(list('a ,"\\\n\r\t#é🙂\0')), max_size=6)


def test_form_file_reader_matches_python_csv_module(spark, data_dir):
    assert_same_rows(
        weekly.form_files_read(spark, data_dir),
        one_by_one.parse_form_records(read_table_rows(data_dir, "form_files")),
    )


def test_workbook_reader_matches_reference_xml_parser(spark, data_dir):
    expected = one_by_one.parse_workbook_rows(
        read_table_rows(data_dir, "workbook_files"), fill_absent=False
    )
    assert_same_rows(migration.workbook_read(spark, data_dir), expected)


def test_decodes_all_workbook_cell_types(spark):
    shared_strings = "<si><t> 007 </t></si>"
    shared_strings += "<si><r><t>A</t></r><r><rPr><b/></rPr><t>da_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    sheet_xml = make_sheet_xml([["ID", "Full Name", "Email", "Gender", "Unused"]]) + (
        '<row r="3"><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D3" t="b"><v>1</v></c></row>'
        '<row><c><f>1+1</f><v>2.50</v></c><c t="str"><f>A1</f><v>ID</v></c><c t="s"/></row>'
        '<row r="6"><c r="A6" t="inlineStr"><is><t/></is></c></row><row r="7"><c r="E7"><v>0</v></c></row>'
    )
    # The second workbook deliberately has a malformed sheet after a valid one.
    contents = [
        make_workbook({"Empty": "", "Used": sheet_xml}, shared_strings),
        make_workbook({"Good": sheet_xml, "Bad": "<row>"}, shared_strings),
    ]
    files_df = make_table_df(
        spark,
        "workbook_files",
        (dict(file_id=n, content=content) for n, content in enumerate(contents)),
    )
    decoded_df = decode_workbooks(files_df)
    position_columns = ["file_id", "sheet_index", "row_index"]
    assert collect_sorted(
        sheet_rows(decoded_df),
        *position_columns,
        "source_id",
        "full_name",
        "email",
        "gender"
    ) == [
        (0, 2, 3, " 007 ", "Ada\r", None, "1"),
        (0, 2, 4, "2.50", "ID", None, None),
        (0, 2, 7, None, None, None, None),
    ]
    assert collect_sorted(unreadable_files(decoded_df), "file_id") == [(1,)]


@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=200, max_size=300))
@example([('""', '"'), ("\\", '\\"'), ("\r\n", "\r"), ("\0", "null")])
def test_csv_round_trip_preserves_special_characters(spark, pairs):
    df = make_df(
        spark, "n int, a string, b string", ((n, *pair) for n, pair in enumerate(pairs))
    )
    export = export_csv({"rows": df}, make_scratch_path(spark, "csv"))
    assert collect_sorted(export.read("rows")) == [
        (n, a or None, b or None) for n, (a, b) in enumerate(pairs)
    ]


def test_export_includes_all_tables_and_columns(spark, odd_dir, tmp_path):
    for table, df in read_register_tables(
        export_tables(read_stored(spark, odd_dir), str(tmp_path))
    ).items():
        stored_rows = read_table_rows(odd_dir, table.name)
        assert_same_rows(
            df,
            [
                {name: None if value == "" else value for name, value in row.items()}
                for row in stored_rows
            ],
        )


def test_exported_roster_is_globally_sorted_across_files(
    uncoalesced, sample_dir, tmp_path
):
    tables = read_stored(uncoalesced, sample_dir)
    roster_df = export_roster(
        tables.children, tables.parents, str(tmp_path), sort=[desc("parent_name")]
    )

    files = sorted(tmp_path.glob("roster/*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]
    assert len(files) > 1
    assert [int(row["sort_order"]) for row in rows] == list(
        range(1, roster_df.count() + 1)
    )
    assert [row["parent_name"] for row in rows] == sorted(
        (row["parent_name"] for row in rows), reverse=True
    )


def test_publish_dashboard_creates_datasets_and_sql_views(spark, odd_dir, tmp_path):
    dashboard = publish_dashboard(
        create_scratch_register(spark, odd_dir).current(),
        Store(spark, str(tmp_path)),
        date(2026, 3, 1),
    )
    df_by_reference_sql = {
        reporting_sql.AGE_DISTRIBUTION: dashboard.read("age_distribution"),
        reporting_sql.SERVICE_COMPARISON: dashboard.read("service_comparison"),
        reporting_sql.WEEKLY_TREND: dashboard.read("weekly_trend"),
        reporting_sql.SPECIAL_NEEDS_ROSTER: dashboard.read("special_needs_roster"),
        reporting_sql.CHILDREN_WITH_PARENTS: spark.sql(
            "SELECT * FROM vw_children_with_parents"
        ),
        reporting_sql.ATTENDANCE_DETAIL: spark.sql(
            "SELECT * FROM vw_attendance_detail"
        ),
        reporting_sql.AGE_GROUP_STATS: spark.sql("SELECT * FROM vw_age_group_stats"),
    }
    for sql, df in df_by_reference_sql.items():
        assert_matches_sql(df, odd_dir, sql)
    assert (
        dashboard.read("roster").count()
        == spark.table("vw_children_with_parents").count()
    )


def test_failed_write_publishes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = (
        store.current()
        .draft()
        .append("a", spark.range(2))
        .append("b", spark.range(2))
        .publish()
    )
    failing_df = spark.range(1).filter(
        assert_true(col("id") > 0, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        first.draft().append("a", spark.range(5)).append("b", failing_df).publish()
    assert store.current() == first

    second = (
        store.current()
        .draft()
        .append("a", spark.range(5))
        .replace("b", spark.range(1))
        .publish()
    )
    assert [
        snapshot.read(name).count() for snapshot in (first, second) for name in "ab"
    ] == [2, 2, 7, 1]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export = export_csv({"a": spark.range(2), "b": spark.range(2)}, str(tmp_path))
    failing_df = spark.range(1).filter(
        assert_true(col("id") > 0, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        export_csv({"a": spark.range(5), "b": failing_df}, str(tmp_path))
    assert [export.read(name).count() for name in "ab"] == [2, 2]


def test_latest_version_is_found_without_listing_manifests(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    snapshot = store.current()
    monkeypatch.setattr(store.manifests, "names", None)
    for version in range(1, 20):
        snapshot = snapshot.draft().publish()
        assert store.current().version == version
    (tmp_path / "_versions" / "0000000001.json").unlink()
    assert Store(spark, str(tmp_path)).current().version == 19


def test_publish_from_stale_snapshot_fails(spark, tmp_path):
    base_snapshot = Store(spark, str(tmp_path)).current()
    published_snapshot = base_snapshot.draft().mark({"runs": 1}).publish()
    with pytest.raises(FileExistsError):
        base_snapshot.draft().mark({"runs": 2}).publish()
    assert base_snapshot.store.current() == published_snapshot


def test_recreating_register_empties_tables_and_keeps_previous_version(spark, tmp_path):
    previous_snapshot = make_register(spark, tmp_path, parents=[parent(1)]).current()
    empty_tables = read_register_tables(
        create_register(spark, previous_snapshot.store.root).current()
    )
    assert [(df.schema, df.count()) for df in empty_tables] == [
        (table.schema, 0) for table in TABLES
    ]
    assert previous_snapshot.read("parents").count() == 1
    with pytest.raises(FileExistsError):
        create_register_from_parquet(spark, previous_snapshot.store.root, {})
