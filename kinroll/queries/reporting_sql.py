"""DuckDB SQL equivalents of the ``reporting`` queries."""

from kinroll.queries.common_sql import RUN_DATE, age_group, age_on, trim_whitespace
from kinroll.queries.weekly_sql import LOAD_CTES

_ACTIVE_FAMILIES_JOIN = "(FROM children WHERE is_active) child JOIN (FROM parents WHERE is_active) parent USING (parent_id)"

CHILDREN_WITH_PARENTS = f"""
SELECT child_id, child.full_name AS child_name, age, age_group, child.gender AS child_gender, date_of_birth,
    special_needs, relationship_to_parent, parent_id, parent.full_name AS parent_name, email AS parent_email,
    phone_number AS parent_phone, role_in_church, department_in_church
FROM {_ACTIVE_FAMILIES_JOIN}
"""

ATTENDANCE_DETAIL = """
SELECT attendance_id, attendance_date, service_name, child_id, children.full_name AS child_name, age, age_group,
    parent_id, parents.full_name AS parent_name, phone_number AS parent_phone
FROM attendance JOIN children USING (child_id) JOIN parents USING (parent_id)
"""

AGE_GROUP_STATS = """
SELECT age_group, count(*) AS total_children,
    sign(sum(age)) * ((abs(sum(age)) * 20 + count(age)) // (2 * count(age))) / 10 AS avg_age,
    min(age) AS min_age, max(age) AS max_age,
    (row_number() OVER (ORDER BY min(age) NULLS LAST, age_group NULLS LAST))::INT AS sort_order
FROM children WHERE is_active GROUP BY age_group
"""


def _build_scorecards_query(prefix: str = "") -> str:
    return f"""
    SELECT *, 100 * weekly_attendance / nullif(total_children, 0) AS attendance_rate FROM (
        SELECT (SELECT count(*) FROM {prefix}children WHERE is_active) AS total_children,
            (SELECT count(*) FROM {prefix}parents WHERE is_active) AS total_parents,
            (SELECT count(DISTINCT child_id) FROM {prefix}attendance
                WHERE was_present AND yearweek(attendance_date) = yearweek({RUN_DATE})) AS weekly_attendance)"""


SCORECARDS = _build_scorecards_query()

SCORECARDS_BEFORE_AND_AFTER_LOAD = f"""
WITH {LOAD_CTES}
SELECT 'before' AS moment, * FROM ({SCORECARDS}) UNION ALL SELECT 'after', * FROM ({_build_scorecards_query("merged_")})
"""

AGE_DISTRIBUTION = """
SELECT coalesce(age_group, 'Unknown') AS age_group, count(*) AS total_children,
    100 * count(*) / (SELECT count(*) FROM children WHERE is_active) AS share_pct
FROM children WHERE is_active GROUP BY 1
"""

SERVICE_COMPARISON = """
SELECT service_name, count(*) AS check_ins, count(DISTINCT child_id) AS distinct_children,
    (row_number() OVER (ORDER BY count(*) DESC, service_name))::INT AS popularity
FROM attendance WHERE was_present GROUP BY service_name
"""

WEEKLY_TREND = """
WITH seen AS (SELECT date_trunc('week', attendance_date)::DATE AS week_start, child_id FROM attendance
    WHERE was_present),
weeks AS (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM seen),
counted AS (
    SELECT week_start, count(child_id) AS check_ins, count(DISTINCT child_id) AS children_present,
        lag(count(DISTINCT child_id)) OVER (ORDER BY week_start) AS previous
    FROM weeks LEFT JOIN seen USING (week_start) GROUP BY week_start
)
SELECT * EXCLUDE (previous), children_present - previous AS children_change,
    100 * (children_present - previous) / nullif(previous, 0) AS change_pct
FROM counted
"""

SPECIAL_NEEDS_ROSTER = f"""
SELECT child_id, child.full_name AS child_name, age, age_group, special_needs, allergies,
    parent.full_name AS parent_name, phone_number AS parent_phone, secondary_phone_number AS secondary_phone,
    email AS parent_email
FROM {_ACTIVE_FAMILIES_JOIN} WHERE {trim_whitespace("special_needs")} <> ''
"""

SEARCHED_ROSTER = f"""
SELECT child_id, row_number() OVER (ORDER BY child.full_name, child_id) AS sort_order, child.full_name AS child_name,
    age, age_group, parent.full_name AS parent_name, email AS parent_email, phone_number AS parent_phone
FROM {_ACTIVE_FAMILIES_JOIN}
WHERE contains(lower(concat_ws('|', child.full_name, parent.full_name, email, phone_number)), 'ven')
"""

CHILDREN_DUE_TO_MOVE = f"""
SELECT child_id, child.full_name AS child_name, parent.full_name AS parent_name, phone_number AS parent_phone,
    age_group AS stored_age_group, {age_group(age_on(RUN_DATE))} AS due_age_group
FROM {_ACTIVE_FAMILIES_JOIN} WHERE date_of_birth IS NOT NULL AND due_age_group IS DISTINCT FROM age_group
"""

EXPORTED_PARENTS = """
SELECT parent_id, nullif(p.full_name, '') AS full_name, nullif(email, '') AS email,
    nullif(phone_number, '') AS phone_number, nullif(address, '') AS address, p.created_at, p.is_active,
    count(DISTINCT child_id) AS child_rows, count(attendance_id) AS attendance_rows
FROM parents p LEFT JOIN children USING (parent_id) LEFT JOIN attendance USING (child_id) GROUP BY ALL
"""
