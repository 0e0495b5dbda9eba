"""DuckDB SQL equivalents of the ``quality`` queries."""

from kinroll.queries.common_sql import (
    GENDERS,
    NO_CONTACT_CONDITION,
    SERVICES,
    VISIT_KEY,
    exceeds_max_length,
    union_all,
)

MISSING_VALUES = union_all(
    f"SELECT '{table}' AS table_name, line_id, '{column}' AS column_name FROM {table} WHERE {column} IS NULL"
    for table, required_columns in {
        "staged_parents": ("parent_id", "full_name", "gender"),
        "staged_children": ("child_id", "parent_id", "full_name", "gender"),
        "staged_attendance": (
            "attendance_id",
            "child_id",
            "service_name",
            "attendance_date",
        ),
    }.items()
    for column in required_columns
)

DISALLOWED_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, line_id, '{column}' AS column_name, {column} AS bad_value
    FROM {table} WHERE {column} NOT IN {allowed_values}"""
    for table, column, allowed_values in (
        ("staged_parents", "gender", GENDERS),
        ("staged_children", "gender", GENDERS),
        ("staged_attendance", "service_name", SERVICES),
    )
)

OVERLONG_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, line_id, '{column}' AS column_name,
        length(rtrim({column}, ' '))::INT AS value_length, {max_length} AS max_length
    FROM {table} WHERE value_length > max_length"""
    for table, max_lengths in {
        "staged_parents": {
            "full_name": 200,
            "email": 255,
            "gender": 10,
            "phone_number": 20,
            "secondary_phone_number": 20,
            "role_in_church": 100,
            "department_in_church": 100,
        },
        "staged_children": {
            "full_name": 200,
            "gender": 10,
            "relationship_to_parent": 50,
        },
        "staged_attendance": {"service_name": 50},
    }.items()
    for column, max_length in max_lengths.items()
)

PARENTS_WITHOUT_CONTACT = f"SELECT line_id, parent_id, full_name FROM staged_parents WHERE {NO_CONTACT_CONDITION}"

CHILDREN_WITHOUT_AGE = union_all(
    f"""SELECT '{table}' AS table_name, {id_column} AS record_id, child_id, parent_id, full_name
    FROM {table} WHERE age IS NULL AND date_of_birth IS NULL"""
    for table, id_column in (("staged_children", "line_id"), ("children", "child_id"))
)

TIMES_OUT_OF_ORDER = """
SELECT line_id, attendance_id, child_id, attendance_date, check_in_time, check_out_time
FROM staged_attendance WHERE check_out_time < check_in_time
"""

DUPLICATE_KEYS = union_all(
    f"""(SELECT '{key_name}' AS key_name, line_id, min(line_id) OVER same AS first_line_id, count(*) OVER same AS copies
    FROM {table} WHERE {key_columns.replace(",", " IS NOT NULL AND")} IS NOT NULL
    WINDOW same AS (PARTITION BY {key_columns}) QUALIFY copies > 1)"""
    for key_name, table, key_columns in (
        ("parent_id", "staged_parents", "parent_id"),
        ("child_id", "staged_children", "child_id"),
        ("attendance_id", "staged_attendance", "attendance_id"),
        ("visit", "staged_attendance", VISIT_KEY),
    )
)

_FOREIGN_KEYS = (
    ("attendance", "children", "child_id"),
    ("children", "parents", "parent_id"),
)

ORPHAN_LINES = union_all(
    f"""SELECT 'staged_{table}' AS table_name, line_id, {key} AS missing_id
    FROM staged_{table} ANTI JOIN staged_{referenced_table} USING ({key}) WHERE {key} IS NOT NULL"""
    for table, referenced_table, key in _FOREIGN_KEYS
)

ORPHAN_ID_AUDIT = union_all(
    f"""SELECT '{table}_to_{referenced_table}' AS link, (SELECT count(DISTINCT {key}) FROM staged_{table}) AS used_ids,
        count({key}) AS orphan_ids, min({key}) AS lowest_orphan_id, count({key}) = 0 AS passed
    FROM (SELECT {key} FROM staged_{table} EXCEPT SELECT {key} FROM staged_{referenced_table})"""
    for table, referenced_table, key in _FOREIGN_KEYS
)

_VIOLATION_CONDITIONS = {
    "parents": {
        "missing_value": "parent_id IS NULL OR full_name IS NULL OR gender IS NULL",
        "bad_value": f"gender NOT IN {GENDERS}",
        "too_long": exceeds_max_length(
            full_name=200,
            email=255,
            phone_number=20,
            secondary_phone_number=20,
            role_in_church=100,
            department_in_church=100,
            means_of_identification=100,
        ),
        "no_contact": NO_CONTACT_CONDITION,
        "duplicate": "row_number() OVER (PARTITION BY parent_id) > 1",
    },
    "children": {
        "missing_value": "child_id IS NULL OR parent_id IS NULL OR full_name IS NULL OR gender IS NULL",
        "bad_value": f"gender NOT IN {GENDERS}",
        "too_long": exceeds_max_length(
            full_name=200, age_group=50, relationship_to_parent=50
        ),
        "no_age": "age IS NULL AND date_of_birth IS NULL",
        "duplicate": "row_number() OVER (PARTITION BY child_id) > 1",
        "no_owner": "parent_id NOT IN (SELECT parent_id FROM parents)",
    },
    "attendance": {
        "missing_value": "attendance_id IS NULL OR child_id IS NULL OR service_name IS NULL OR attendance_date IS NULL",
        "bad_value": f"service_name NOT IN {SERVICES}",
        "too_long": exceeds_max_length(checked_in_by=200),
        "bad_times": "check_out_time < check_in_time",
        "duplicate": f"row_number() OVER (PARTITION BY {VISIT_KEY}) > 1",
        "no_owner": "child_id NOT IN (SELECT child_id FROM children)",
    },
}

CONSTRAINT_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (broken) AS violations
    FROM (SELECT {condition} AS broken FROM {table})"""
    for table, rules in _VIOLATION_CONDITIONS.items()
    for rule, condition in rules.items()
)

PARENTS_WITHOUT_PRIMARY_CONTACT = """
SELECT parent_id, full_name, email, phone_number, secondary_phone_number, is_active
FROM parents WHERE concat(email, phone_number) = ''
"""

RELATIONSHIP_SAMPLE = """
SELECT child_id, full_name, gender, relationship_to_parent FROM children ORDER BY child_id LIMIT 10
"""

ATTENDANCE_RECONCILIATION = f"""
WITH lines AS (
    SELECT DISTINCT ON ({VISIT_KEY}) * FROM staged_attendance
    WHERE child_id IS NOT NULL AND service_name IS NOT NULL AND attendance_date IS NOT NULL
    ORDER BY line_id
), sides AS (
    SELECT attendance_date, CASE WHEN a.attendance_id IS NULL THEN 'staged' WHEN line_id IS NULL THEN 'stored'
        WHEN l.was_present IS NOT DISTINCT FROM a.was_present THEN 'same' ELSE 'other' END AS side
    FROM lines l FULL JOIN attendance a USING ({VISIT_KEY})
)
SELECT attendance_date, count(*) FILTER (side = 'staged') AS only_staged,
    count(*) FILTER (side = 'stored') AS only_stored, count(*) FILTER (side = 'same') AS agreeing,
    count(*) FILTER (side = 'other') AS conflicting
FROM sides GROUP BY ALL
"""
