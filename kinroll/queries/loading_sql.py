"""DuckDB reference queries for ``loading``."""

from kinroll.queries.common_sql import (
    GENDERS,
    ID_COLUMNS,
    NO_CONTACT_CONDITION,
    RUN_DATE,
    RUN_TIME,
    SERVICES,
    VISIT_KEY,
    age_group,
    age_on,
    exceeds_max_length,
    relationship,
    union_all,
)
from kinroll.queries.migration_sql import MIGRATION_CTES
from kinroll.queries.weekly_sql import build_load_ctes

_PARENT_TOO_LONG = exceeds_max_length(
    full_name=200,
    email=255,
    phone_number=20,
    secondary_phone_number=20,
    role_in_church=100,
    department_in_church=100,
)
_AUDIT_COLUMNS = (
    f"{RUN_TIME} AS created_at, {RUN_TIME} AS updated_at, true AS is_active"
)


def _build_import_ctes(source_prefix: str) -> str:
    """Build the CTEs that validate, deduplicate and load the tables whose names start with ``source_prefix``."""
    return f"""
    judged_parents AS (
        SELECT *, concat_ws(',',
            if(parent_id IS NULL OR full_name IS NULL OR gender IS NULL, 'missing_value', NULL),
            if(gender NOT IN {GENDERS}, 'bad_value', NULL),
            if({_PARENT_TOO_LONG}, 'too_long', NULL),
            if({NO_CONTACT_CONDITION}, 'no_contact', NULL)) AS reasons
        FROM {source_prefix}parents
    ),
    kept_parents AS MATERIALIZED (SELECT DISTINCT ON (parent_id) * FROM judged_parents WHERE reasons = ''
        ORDER BY line_id),
    judged_children AS (
        SELECT *, {age_on(RUN_DATE)} AS years, concat_ws(',',
            if(child_id IS NULL OR parent_id IS NULL OR full_name IS NULL OR gender IS NULL, 'missing_value', NULL),
            if(gender NOT IN {GENDERS}, 'bad_value', NULL),
            if({exceeds_max_length(full_name=200, relationship_to_parent=50)}, 'too_long', NULL),
            if(age IS NULL AND date_of_birth IS NULL, 'no_age', NULL),
            if(parent_id IS NOT NULL AND parent_id NOT IN (SELECT parent_id FROM kept_parents), 'no_owner', NULL)
        ) AS reasons
        FROM {source_prefix}children
    ),
    kept_children AS MATERIALIZED (SELECT DISTINCT ON (child_id) * FROM judged_children WHERE reasons = ''
        ORDER BY line_id),
    judged_attendance AS (
        SELECT *, concat_ws(',',
            if(attendance_id IS NULL OR child_id IS NULL OR service_name IS NULL OR attendance_date IS NULL,
                'missing_value', NULL),
            if(service_name NOT IN {SERVICES}, 'bad_value', NULL),
            if(check_out_time < check_in_time, 'bad_times', NULL),
            if(child_id IS NOT NULL AND child_id NOT IN (SELECT child_id FROM kept_children), 'no_owner', NULL)
        ) AS reasons
        FROM {source_prefix}attendance
    ),
    kept_attendance AS MATERIALIZED (
        SELECT DISTINCT ON ({VISIT_KEY}) *
        FROM (SELECT DISTINCT ON (attendance_id) * FROM judged_attendance WHERE reasons = '' ORDER BY line_id)
        ORDER BY line_id
    ),
    loaded_parents AS (
        SELECT parent_id, full_name, email, gender, phone_number, secondary_phone_number, role_in_church,
            department_in_church, NULL::VARCHAR AS means_of_identification, address, {_AUDIT_COLUMNS}
        FROM kept_parents
    ),
    loaded_children AS (
        SELECT child_id, parent_id, full_name, date_of_birth, years AS age, {age_group("years")} AS age_group, gender,
            special_needs, NULL::VARCHAR AS allergies, {relationship()} AS relationship_to_parent, {_AUDIT_COLUMNS}
        FROM kept_children
    ),
    loaded_attendance AS (
        SELECT attendance_id, {VISIT_KEY}, check_in_time, check_out_time, was_present, NULL::VARCHAR AS checked_in_by,
            NULL::VARCHAR AS notes, {RUN_TIME} AS created_at
        FROM kept_attendance
    )"""


IMPORT_CTES = _build_import_ctes("staged_")

LOADED_PARENTS = f"WITH {IMPORT_CTES} SELECT * FROM loaded_parents"
LOADED_CHILDREN = f"WITH {IMPORT_CTES} SELECT * FROM loaded_children"
LOADED_ATTENDANCE = f"WITH {IMPORT_CTES} SELECT * FROM loaded_attendance"

REJECTED_LINES = f"WITH {IMPORT_CTES} " + union_all(
    f"""SELECT '{table}' AS table_name, line_id,
        unnest(split(coalesce(nullif(reasons, ''), 'duplicate'), ',')) AS reason
    FROM judged_{table} ANTI JOIN kept_{table} USING (line_id)"""
    for table in ID_COLUMNS
)

ROW_COUNTS_AFTER_FIRST_LOAD = f"WITH {IMPORT_CTES}, {build_load_ctes(stored='loaded_')} " + union_all(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (NOT is_new) AS loaded_rows,
        count(*) FILTER (is_new) AS added_rows,
        count(*) AS total_rows, count(DISTINCT {id_column}) AS distinct_ids
    FROM merged_{table}""" for table, id_column in ID_COLUMNS.items()
)

ROWS_LOST_IN_IMPORT = f"""
WITH {MIGRATION_CTES},
exported_parents AS (SELECT parent_id AS line_id, * FROM migrated_parents),
exported_children AS (
    SELECT child_id AS line_id, NULL::DATE AS date_of_birth, * REPLACE (nullif(gender, '') AS gender)
        FROM migrated_children
),
exported_attendance AS (SELECT attendance_id AS line_id, * FROM migrated_attendance),
{_build_import_ctes("exported_")}
""" + union_all(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM exported_{table}) AS exported_rows,
        count(*) AS loaded_rows,
        (SELECT count(*) FROM exported_{table}) - count(*) AS rejected_rows
    FROM loaded_{table}"""
    for table in ID_COLUMNS
)
