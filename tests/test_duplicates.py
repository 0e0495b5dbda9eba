"""Tests for the duplicate reports on groups that are too large for pairwise comparison."""

from kinroll.reports.duplicates import (
    find_consecutive_age_duplicates,
    cluster_parents_by_contact,
    find_similar_names,
)
from tests.building import child, make_table_df, collect_sorted, parent, visit


def test_finds_name_typo_among_thousands_of_siblings(spark):
    distinct_rows = [child(n, 1, full_name=f"{n} {n}") for n in range(10, 20_000)]
    exact_duplicates = [child(n, 1, full_name="Copy") for n in range(20_000, 40_000)]
    typos = [
        child(1, 1, full_name="Zoë"),
        child(2, 1, full_name=" zoe"),
        child(3, 1, full_name="Zëo"),
    ]
    assert collect_sorted(
        find_similar_names(
            make_table_df(spark, "children", distinct_rows + exact_duplicates + typos)
        )
    ) == [(1, 2, 1, 5, "Zoë", " zoe")]


def test_long_names_with_repeated_letters_produce_one_pair(spark):
    children_df = make_table_df(
        spark,
        "children",
        [child(1, 1, full_name="a" * 3000), child(2, 1, full_name="A" * 3001)],
    )
    assert collect_sorted(
        find_similar_names(children_df), "child_id", "other_child_id"
    ) == [(1, 2)]


def test_groups_duplicates_only_across_consecutive_ages(spark):
    children_df = make_table_df(
        spark,
        "children",
        (
            child(n, 1, full_name="Tom", age=age)
            for n, age in enumerate([7, 5, 6, 5, 9])
        ),
    )
    attendance_df = make_table_df(
        spark,
        "attendance",
        [visit(1, 0), visit(2, 3), visit(3, 4, service_name="Third Service")],
    )
    assert collect_sorted(
        find_consecutive_age_duplicates(children_df, attendance_df)
    ) == [(n, 1, 0, 4, 7, 1) for n in range(4)]


def test_thousands_of_parents_sharing_placeholder_email_form_one_cluster(spark):
    shared_email_rows = [
        parent(n, email="office@example.org") for n in range(1, 20_000)
    ]
    parents_df = make_table_df(
        spark,
        "parents",
        [*shared_email_rows, parent(0, secondary_phone_number="007"), parent(-1)],
    )
    assert collect_sorted(
        cluster_parents_by_contact(parents_df).drop("parent_id").distinct()
    ) == [(-1, 1), (0, 20_000)]
