"""Test data quality checks and reports on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from kinroll.queries import insights, migration, quality, reporting
from kinroll.sources.layouts import SCHEMAS
from tests.building import (
    child,
    collect_sorted,
    parent,
    make_sheet_row,
    visit,
    write_tables,
)

FIRST = "First Service"
SECOND = "Second Service"
THIRD = "Third Service"
JAN_4, JAN_11, JAN_18, JAN_25, FEB_1, MAR_1 = (
    date(2026, month, day)
    for month, day in [(1, 4), (1, 11), (1, 18), (1, 25), (2, 1), (3, 1)]
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query and collects the selected columns as sorted rows. Omitted tables are empty."""

    def run_query(query, columns: str, **tables):
        data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []) | tables)
        return collect_sorted(query(spark, data_dir), *columns.split())

    return run_query


def lines(*rows: dict) -> list[dict]:
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows, start=1)]


def build_attendance_rows(*rows: tuple) -> list[dict]:
    """Build attendance records from (child_id, attendance_date[, service_name[, was_present]]) tuples."""
    optional_columns = "service_name", "was_present"
    return [
        visit(row_id, *row[:2], **dict(zip(optional_columns, row[2:])))
        for row_id, row in enumerate(rows, start=1)
    ]


def test_required_values_check_flags_only_nulls(answer):
    staged = dict(
        staged_parents=lines(parent(1, full_name=""), parent(None, gender=None)),
        staged_children=lines(child(1, None, full_name=" ")),
        staged_attendance=lines(visit(1, 1, None, was_present=None)),
    )
    assert answer(
        quality.check_required_values, "table_name line_id column_name", **staged
    ) == [
        ("staged_attendance", 1, "attendance_date"),
        ("staged_children", 1, "parent_id"),
        ("staged_parents", 2, "gender"),
        ("staged_parents", 2, "parent_id"),
    ]


def test_allowed_values_check_requires_exact_match_and_ignores_nulls(answer):
    staged = dict(
        staged_parents=lines(
            parent(1, gender="female"), parent(2, gender=None), parent(3)
        ),
        staged_children=lines(child(1, 1, gender="Male ")),
        staged_attendance=lines(visit(1, 1), visit(2, 1, service_name="")),
    )
    assert answer(
        quality.check_allowed_values,
        "table_name line_id column_name bad_value",
        **staged,
    ) == [
        ("staged_attendance", 2, "service_name", ""),
        ("staged_children", 1, "gender", "Male "),
        ("staged_parents", 1, "gender", "female"),
    ]


def test_length_check_accepts_values_at_max_length(answer):
    phones = ["🙂" * 20, "0" * 21, "0" * 20 + "   ", "0" * 20 + "\t "]
    staged = lines(*(parent(1, phone_number=phone) for phone in phones))
    actual = answer(
        quality.check_value_lengths,
        "line_id column_name value_length max_length",
        staged_parents=staged,
    )
    assert actual == [(2, "phone_number", 21, 20), (4, "phone_number", 21, 20)]


def test_contact_check_accepts_whitespace_or_secondary_phone(answer):
    staged = lines(
        parent(1, phone_number=" "),
        parent(2, phone_number=None, secondary_phone_number="002"),
        parent(3, phone_number="", email=""),
    )
    actual = answer(
        quality.check_contact_present,
        "line_id parent_id full_name",
        staged_parents=staged,
    )
    assert actual == [(3, 3, "Parent 3")]


def test_age_check_accepts_any_non_null_age_or_birth_date(answer):
    staged = lines(
        child(7, 1, age=-1),
        child(8, 1, age=None, date_of_birth=date(2099, 1, 1)),
        child(9, 1, age=None),
    )
    tables = dict(
        staged_children=staged,
        children=[child(4, 1, age=0), child(5, 1, age=None, is_active=False)],
    )
    actual = answer(
        quality.check_age_present, "table_name record_id child_id", **tables
    )
    assert actual == [("children", 5, 5), ("staged_children", 3, 9)]


def test_time_order_check_accepts_equal_or_null_times(answer):
    times = [("09:00:00", "09:00:00"), (None, "08:00:00"), ("09:00:00", "08:59:59")]
    staged = lines(
        *(visit(1, 1, check_in_time=start, check_out_time=end) for start, end in times)
    )
    actual = answer(
        quality.check_time_order,
        "line_id check_in_time check_out_time",
        staged_attendance=staged,
    )
    assert actual == [(3, "09:00:00", "08:59:59")]


def test_unique_key_check_reports_all_duplicate_rows_and_ignores_null_keys(answer):
    staged = dict(
        staged_parents=lines(
            parent(None), parent(None), parent(1), parent(2), parent(1)
        ),
        staged_attendance=lines(
            visit(1, 1), visit(2, 1), visit(2, 1, service_name=THIRD)
        ),
    )
    assert answer(
        quality.check_unique_keys, "key_name line_id first_line_id copies", **staged
    ) == [
        ("attendance_id", 2, 2, 2),
        ("attendance_id", 3, 2, 2),
        ("parent_id", 3, 3, 2),
        ("parent_id", 5, 3, 2),
        ("visit", 1, 1, 2),
        ("visit", 2, 1, 2),
    ]


def test_foreign_key_check_accepts_references_to_invalid_rows(answer):
    staged = dict(
        staged_parents=lines(parent(None), parent(1, gender=None)),
        staged_children=lines(child(1, 1), child(2, 9), child(3, None)),
        staged_attendance=lines(visit(1, 2), visit(2, 8), visit(3, 8)),
    )
    assert answer(
        quality.check_foreign_keys, "table_name line_id missing_id", **staged
    ) == [
        ("staged_attendance", 2, 8),
        ("staged_attendance", 3, 8),
        ("staged_children", 2, 9),
    ]


def test_weekly_trend_includes_weeks_with_zero_attendance(answer):
    attendance = build_attendance_rows(
        (1, JAN_4),
        (1, JAN_4, THIRD),
        (2, JAN_4),
        (1, JAN_11),
        (1, JAN_18, FIRST, False),
        (2, JAN_25),
    )
    columns = "week_start check_ins children_present children_change change_pct"
    assert answer(reporting.weekly_trend, columns, attendance=attendance) == [
        (date(2025, 12, 29), 3, 2, None, None),
        (date(2026, 1, 5), 1, 1, -1, -50.0),
        (date(2026, 1, 12), 0, 0, -1, -100.0),
        (date(2026, 1, 19), 1, 1, 1, None),
    ]


def test_service_ranking_breaks_ties_by_name(answer):
    attendance = build_attendance_rows(
        (1, JAN_4, THIRD),
        (1, JAN_11, THIRD),
        (1, JAN_4, SECOND),
        (2, JAN_4),
        (3, JAN_4, SECOND, None),
    )
    columns = "popularity service_name check_ins distinct_children"
    actual = answer(reporting.service_comparison, columns, attendance=attendance)
    assert actual == [(1, THIRD, 2, 1), (2, FIRST, 1, 1), (3, SECOND, 1, 1)]


def test_class_sizes_count_first_timer_in_each_service_on_first_date(answer):
    children = [
        child(1, 1, special_needs="\u00a0", allergies="nuts"),
        child(2, 1, special_needs="ramp"),
    ]
    attendance = build_attendance_rows(
        (1, JAN_4),
        (2, JAN_4, FIRST, False),
        (1, JAN_11),
        (2, JAN_11),
        (2, JAN_11, THIRD),
        (9, JAN_11),
    )
    columns = "attendance_date service_name age_group children_present with_needs with_allergies first_timers"
    assert answer(
        insights.class_sizes, columns, children=children, attendance=attendance
    ) == [
        (JAN_4, FIRST, "Unknown", 1, 0, 1, 1),
        (JAN_11, FIRST, "Unknown", 2, 1, 1, 1),
        (JAN_11, THIRD, "Unknown", 1, 1, 0, 1),
    ]


def test_peak_occupancy_treats_adjacent_intervals_as_non_overlapping(answer):
    intervals = [
        ("09", "10"),
        ("10", "12"),
        ("11", "13"),
        ("12", "14"),
        ("11", "11"),
        ("11", "24"),
    ]
    attendance = [
        visit(n, n, check_in_time=f"{start}:00:00", check_out_time=f"{end}:00:00")
        for n, (start, end) in enumerate(intervals)
    ]
    tables = dict(children=[child(n, 1) for n in range(6)], attendance=attendance)
    assert answer(
        insights.class_peak_occupancy, "stays peak_children peak_time", **tables
    ) == [(4, 2, "11:00:00")]


def test_multi_service_attendance_deduplicates_visits(answer):
    attendance = build_attendance_rows(
        (1, JAN_4, THIRD),
        (1, JAN_4),
        (2, JAN_4),
        (2, JAN_4),
        (3, JAN_4),
        (3, JAN_4, SECOND, False),
    )
    actual = answer(
        insights.multi_service_attendance,
        "services service_count children_present",
        attendance=attendance,
    )
    assert actual == [(FIRST, 1, 2), ("First Service+Third Service", 2, 1)]


def test_attendance_streak_spans_year_boundary(answer):
    december_dates = date(2025, 12, 21), date(2025, 12, 22)
    attendance = build_attendance_rows(
        (1, december_dates[0], THIRD),
        (1, december_dates[1], THIRD),
        (1, JAN_4, SECOND),
        (1, JAN_18, SECOND),
    )
    columns = "child_id check_ins first_date last_date weeks_attended longest_streak usual_service"
    tables = dict(children=[child(1, 1), child(2, 1)], attendance=attendance)
    assert answer(insights.child_attendance_history, columns, **tables) == [
        (1, 4, december_dates[0], JAN_18, 4, 3, SECOND),
        (2, 0, None, None, 0, 0, None),
    ]


def test_family_summary_counts_distinct_dates_across_siblings(answer):
    tables = dict(
        parents=[parent(1), parent(2)],
        children=[
            child(1, 1),
            child(2, 1, is_active=False),
            child(3, 1, is_active=None),
        ],
        attendance=build_attendance_rows(
            (1, JAN_4),
            (1, JAN_4, THIRD),
            (2, JAN_4),
            (2, JAN_11),
            (3, JAN_18, FIRST, False),
        ),
    )
    columns = "parent_id total_children active_children check_ins children_seen days_attended last_date"
    actual = answer(insights.family_attendance_summary, columns, **tables)
    assert actual == [(1, 3, 1, 4, 2, 2, JAN_11), (2, 0, 0, 0, 0, 0, None)]


def test_child_is_lapsed_after_exactly_28_days(answer):
    last_date_by_child = {1: FEB_1, 2: date(2026, 2, 2), 3: JAN_25, 4: JAN_11}
    visits = [
        (child_id, day)
        for child_id, last_date in last_date_by_child.items()
        for day in (JAN_4, JAN_11, last_date)
    ]
    tables = dict(
        parents=[parent(1), parent(2)],
        children=[child(1, 1), child(2, 1), child(3, 2), child(4, 2)],
        attendance=build_attendance_rows(
            *visits, (3, date(2026, 3, 2)), (4, MAR_1, FIRST, False)
        ),
    )
    columns = "child_id days_attended last_date days_absent sibling_still_comes"
    assert answer(insights.lapsed_children, columns, **tables) == [
        (1, 3, FEB_1, 28, True),
        (3, 3, JAN_25, 35, False),
    ]


def test_cohort_retention_zero_fills_months_without_attendance(answer):
    attendance = build_attendance_rows(
        (1, date(2026, 1, 31)),
        (2, JAN_4),
        (1, MAR_1),
        (3, JAN_4, FIRST, False),
        (3, MAR_1),
    )
    columns = "cohort_month months_since cohort_size children_present retention_pct"
    assert answer(insights.cohort_retention, columns, attendance=attendance) == [
        (date(2026, 1, 1), 0, 2, 2, 100.0),
        (date(2026, 1, 1), 1, 2, 0, 0.0),
        (date(2026, 1, 1), 2, 2, 1, 50.0),
        (MAR_1, 0, 1, 1, 100.0),
    ]


def test_reconciliation_uses_first_row_per_visit_and_null_safe_equality(answer):
    stored = build_attendance_rows(
        (1, JAN_4), (2, JAN_4, FIRST, None), (3, JAN_4, FIRST, None), (4, JAN_11)
    )
    staged_visits = (
        (1, JAN_4),
        (1, JAN_4, FIRST, False),
        (2, JAN_4, FIRST, None),
        (3, JAN_4),
        (4, JAN_4),
        (5, None),
    )
    staged = lines(*build_attendance_rows(*staged_visits))
    columns = "attendance_date only_staged only_stored agreeing conflicting"
    actual = answer(
        quality.reconcile_staged_attendance,
        columns,
        attendance=stored,
        staged_attendance=staged,
    )
    assert actual == [(JAN_4, 1, 0, 2, 1), (JAN_11, 0, 1, 0, 0)]


def test_migration_reports_discarded_values_that_differ_from_first_row(answer):
    emails = ["N/A", "a@example.org", "A@example.org", "a@example.org", "None"]
    rows = [
        make_sheet_row(n, "First", "7" + " " * n, email=email, phone_number="007")
        for n, email in enumerate(emails)
    ]
    columns = "original_id column_name kept_value lost_values first_lost_row_id first_lost_value"
    actual = answer(migration.migration_lost_values, columns, sheet_rows=rows)
    assert actual == [("7", "email", None, 2, 1, "a@example.org")]


def test_deduplication_by_phone_merges_source_ids_and_preserves_leading_zeros(answer):
    id_phone_pairs = [
        ("7", " 001"),
        ("8", "001 "),
        (None, "001"),
        ("9", "01"),
        ("10", "N/A"),
    ]
    rows = [
        make_sheet_row(n, "First", source_id, phone_number=phone)
        for n, (source_id, phone) in enumerate(id_phone_pairs)
    ]
    columns = "phone_number first_row_id email source_rows source_ids"
    actual = answer(migration.migrate_parents_by_phone, columns, sheet_rows=rows)
    assert actual == [("001", 0, "", 3, 2), ("01", 3, "", 1, 1)]
