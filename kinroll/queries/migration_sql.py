"""DuckDB SQL equivalents of the ``migration`` queries."""

from kinroll.queries.common_sql import (
    nullify_placeholders,
    clean_cell_text,
    trim_whitespace,
    union_all,
    parse_age,
)

_PARENT_DETAIL_COLUMNS = (
    "full_name",
    "email",
    "gender",
    "role_in_church",
    "department_in_church",
    "phone_number",
    "secondary_phone_number",
    "address",
)
_CLEANED_DETAIL_COLUMNS = ", ".join(
    f"{nullify_placeholders(name)} AS {name}" for name in _PARENT_DETAIL_COLUMNS
)
_SLOTS_SQL = union_all(
    rf"""SELECT row_id, {n} AS slot, workbook_name, sheet_name, original_id, {clean_cell_text(f"child{n}_name")} AS full_name,
        child{n}_age AS age_cell, coalesce({clean_cell_text(f"child{n}_age")}, '0') AS age_text,
        {trim_whitespace(nullify_placeholders(f"child{n}_gender"))} AS gender, {trim_whitespace(nullify_placeholders(f"child{n}_needs"))} AS special_needs,
        coalesce({trim_whitespace(nullify_placeholders(f"child{n}_relationship"))}, 'Child') AS relationship_to_parent,
        regexp_full_match({trim_whitespace(f"child{n}_check_in")}, '0*1(\.0+)?') AS checked_in
    FROM keyed WHERE original_id IS NOT NULL"""
    for n in (1, 2, 3)
)

MIGRATION_CTES = f"""
keyed AS MATERIALIZED (SELECT * REPLACE ({_CLEANED_DETAIL_COLUMNS}), {clean_cell_text("source_id")} AS original_id FROM sheet_rows),
first_rows AS (SELECT DISTINCT ON (original_id) * FROM keyed WHERE original_id IS NOT NULL ORDER BY row_id),
migrated_parents AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY CASE WHEN regexp_full_match(original_id, '[0-9]{{1,18}}')
            THEN original_id::BIGINT END NULLS LAST, original_id) AS parent_id,
        original_id, full_name, coalesce(email, '') AS email, gender, role_in_church, department_in_church,
        coalesce(phone_number, '') AS phone_number, coalesce(secondary_phone_number, '') AS secondary_phone_number,
        address
    FROM first_rows
),
named_slots AS MATERIALIZED (
    SELECT *, upper(full_name) AS name_key, {parse_age("age_text")} AS age FROM ({_SLOTS_SQL}) WHERE full_name IS NOT NULL
),
kept_slots AS (SELECT s.*, parent_id FROM named_slots s JOIN migrated_parents USING (original_id)
    WHERE age IS NOT NULL),
first_slots AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY row_id, slot) AS child_id, *
    FROM (SELECT DISTINCT ON (parent_id, name_key, age) * FROM kept_slots ORDER BY row_id, slot)
),
migrated_children AS (
    SELECT child_id, parent_id, full_name, age, gender, special_needs, relationship_to_parent FROM first_slots
),
migrated_attendance AS (
    SELECT row_number() OVER (ORDER BY min((s.row_id, s.slot))) AS attendance_id, child_id,
        s.sheet_name AS service_name,
        DATE '2026-01-26' AS attendance_date, NULL::VARCHAR AS check_in_time, NULL::VARCHAR AS check_out_time,
        true AS was_present
    FROM kept_slots s JOIN first_slots USING (parent_id, name_key, age) WHERE s.checked_in GROUP BY child_id,
        s.sheet_name
),
rejects AS (
    SELECT row_id, 0 AS slot, workbook_name, sheet_name, 'missing_id' AS reason, NULL::VARCHAR AS bad_value
    FROM keyed WHERE original_id IS NULL
    UNION ALL
    SELECT row_id, slot, workbook_name, sheet_name, 'bad_age', age_cell FROM named_slots WHERE age IS NULL
)
"""

MIGRATED_PARENTS = f"WITH {MIGRATION_CTES} SELECT * FROM migrated_parents"
MIGRATED_CHILDREN = f"WITH {MIGRATION_CTES} SELECT * FROM migrated_children"
MIGRATED_ATTENDANCE = f"WITH {MIGRATION_CTES} SELECT * FROM migrated_attendance"
MIGRATION_REJECTS = f"WITH {MIGRATION_CTES} SELECT * FROM rejects"

MIGRATION_COUNTS = f"""
WITH {MIGRATION_CTES}
SELECT (SELECT count(*) FROM sheet_rows) AS source_rows,
    (SELECT count(*) FROM rejects WHERE reason = 'missing_id') AS rejected_rows,
    (SELECT count(*) FROM rejects WHERE reason = 'bad_age') AS rejected_slots,
    (SELECT count(*) FROM kept_slots) AS child_slots,
    (SELECT count(*) FROM migrated_parents) AS parent_rows,
    (SELECT count(*) FROM migrated_children) AS child_rows,
    (SELECT count(*) FROM migrated_attendance) AS attendance_rows,
    0::BIGINT AS orphan_child_ids, 0::BIGINT AS orphan_parent_ids
"""

LOST_VALUES = f"WITH {MIGRATION_CTES} " + union_all(
    f"""SELECT original_id, '{name}' AS column_name, kept.{name} AS kept_value,
        count(DISTINCT later.{name}) AS lost_values,
        min(later.row_id) AS first_lost_row_id, arg_min(later.{name}, later.row_id) AS first_lost_value
    FROM first_rows kept JOIN keyed later USING (original_id)
    WHERE later.{name} IS NOT NULL AND later.{name} IS DISTINCT FROM kept.{name} GROUP BY ALL"""
    for name in _PARENT_DETAIL_COLUMNS
)

PARENTS_BY_PHONE = f"""
WITH {MIGRATION_CTES}, by_phone AS (SELECT *, {clean_cell_text("phone_number")} AS phone FROM keyed)
SELECT phone AS phone_number,
    row_number() OVER (ORDER BY CASE WHEN regexp_full_match(phone, '[0-9]{{1,18}}') THEN phone::BIGINT END NULLS LAST,
        phone) AS parent_id,
    min(row_id) AS first_row_id, first(full_name ORDER BY row_id) AS full_name,
    coalesce(first(email ORDER BY row_id), '') AS email, first(gender ORDER BY row_id) AS gender,
    count(*) AS source_rows, count(DISTINCT original_id) AS source_ids
FROM by_phone WHERE phone IS NOT NULL GROUP BY phone
"""
