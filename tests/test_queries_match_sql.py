"""Check that every query expressible in SQL returns the same rows and column types as its reference SQL."""

import pytest

from kinroll.queries import (
    insights,
    insights_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    migration,
    migration_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    weekly,
    weekly_sql,
)
from tests.comparing import assert_query_matches_sql

REFERENCE_SQL_BY_QUERY = {
    reporting.age_group_stats: reporting_sql.AGE_GROUP_STATS,
    reporting.children_with_parents: reporting_sql.CHILDREN_WITH_PARENTS,
    reporting.attendance_detail: reporting_sql.ATTENDANCE_DETAIL,
    reporting.dashboard_scorecards: reporting_sql.SCORECARDS,
    reporting.age_distribution: reporting_sql.AGE_DISTRIBUTION,
    reporting.service_comparison: reporting_sql.SERVICE_COMPARISON,
    reporting.weekly_trend: reporting_sql.WEEKLY_TREND,
    reporting.special_needs_roster: reporting_sql.SPECIAL_NEEDS_ROSTER,
    reporting.roster_search: reporting_sql.SEARCHED_ROSTER,
    reporting.children_due_to_move: reporting_sql.CHILDREN_DUE_TO_MOVE,
    reporting.export_tables_csv: reporting_sql.EXPORTED_PARENTS,
    reporting.dashboard_refresh_run: reporting_sql.SCORECARDS_BEFORE_AND_AFTER_LOAD,
    quality.check_required_values: quality_sql.MISSING_VALUES,
    quality.check_allowed_values: quality_sql.DISALLOWED_VALUES,
    quality.check_value_lengths: quality_sql.OVERLONG_VALUES,
    quality.check_contact_present: quality_sql.PARENTS_WITHOUT_CONTACT,
    quality.check_age_present: quality_sql.CHILDREN_WITHOUT_AGE,
    quality.check_time_order: quality_sql.TIMES_OUT_OF_ORDER,
    quality.check_unique_keys: quality_sql.DUPLICATE_KEYS,
    quality.check_foreign_keys: quality_sql.ORPHAN_LINES,
    quality.audit_orphan_ids: quality_sql.ORPHAN_ID_AUDIT,
    quality.audit_register: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.audit_missing_contact: quality_sql.PARENTS_WITHOUT_PRIMARY_CONTACT,
    quality.relationship_sample: quality_sql.RELATIONSHIP_SAMPLE,
    quality.reconcile_staged_attendance: quality_sql.ATTENDANCE_RECONCILIATION,
    insights.class_sizes: insights_sql.CLASS_SIZES,
    insights.class_peak_occupancy: insights_sql.PEAK_OCCUPANCY,
    insights.multi_service_attendance: insights_sql.SERVICE_COMBINATIONS,
    insights.child_attendance_history: insights_sql.CHILD_HISTORY,
    insights.family_attendance_summary: insights_sql.FAMILY_SUMMARY,
    insights.lapsed_children: insights_sql.LAPSED_CHILDREN,
    insights.cohort_retention: insights_sql.COHORT_RETENTION,
    insights.birthday_duplicates: insights_sql.BIRTHDAY_DUPLICATES,
    insights.similar_child_names: insights_sql.SIMILAR_NAMES,
    insights.linked_parent_groups: insights_sql.LINKED_PARENTS,
    weekly.form_clean_submissions: weekly_sql.CLEAN_SUBMISSIONS,
    weekly.form_child_slots: weekly_sql.CHILD_SLOTS,
    weekly.ingest_rejects: weekly_sql.REJECTED_SUBMISSIONS,
    weekly.ingest_parents: weekly_sql.MERGED_PARENTS,
    weekly.ingest_children: weekly_sql.MERGED_CHILDREN,
    weekly.ingest_attendance: weekly_sql.MERGED_ATTENDANCE,
    weekly.weekly_ingest_run: weekly_sql.RUN_COUNTERS,
    weekly.ingest_backfill: weekly_sql.COUNTERS_BY_EXPORT,
    weekly.ingest_replay: weekly_sql.COUNTERS_OF_TWO_RUNS,
    weekly.ingest_restart: weekly_sql.ROW_COUNTS_BEFORE_AND_AFTER_RESTART,
    migration.migrate_parents: migration_sql.MIGRATED_PARENTS,
    migration.migrate_children: migration_sql.MIGRATED_CHILDREN,
    migration.migrate_attendance: migration_sql.MIGRATED_ATTENDANCE,
    migration.migration_rejects: migration_sql.MIGRATION_REJECTS,
    migration.migration_lost_values: migration_sql.LOST_VALUES,
    migration.migrate_parents_by_phone: migration_sql.PARENTS_BY_PHONE,
    migration.migration_run: migration_sql.MIGRATION_COUNTS,
    loading.load_parents: loading_sql.LOADED_PARENTS,
    loading.load_children: loading_sql.LOADED_CHILDREN,
    loading.load_attendance: loading_sql.LOADED_ATTENDANCE,
    loading.load_quarantine: loading_sql.REJECTED_LINES,
    loading.load_then_ingest: loading_sql.ROW_COUNTS_AFTER_FIRST_LOAD,
    loading.migrate_and_load: loading_sql.ROWS_LOST_IN_IMPORT,
    maintenance.parent_match_by_contact: maintenance_sql.PARENTS_MATCHED_BY_CONTACT,
    maintenance.child_find_or_create: maintenance_sql.CHILDREN_FOUND_OR_CREATED,
    maintenance.attendance_upsert: maintenance_sql.UPSERTED_ATTENDANCE,
    maintenance.parents_update: maintenance_sql.UPDATED_PARENTS,
    maintenance.children_update: maintenance_sql.UPDATED_CHILDREN,
    maintenance.children_refresh_ages: maintenance_sql.REFRESHED_AGES,
    maintenance.deactivate_records: maintenance_sql.DEACTIVATED_RECORDS,
    maintenance.delete_cascade: maintenance_sql.DELETED_RECORDS,
    maintenance.register_dedupe_run: maintenance_sql.MERGED_DUPLICATES,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_sql(spark, data_dirs, query):
    assert_query_matches_sql(spark, query, data_dirs, REFERENCE_SQL_BY_QUERY[query])
