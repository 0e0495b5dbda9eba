"""DuckDB reference queries for the ``insights`` reports that have exact results."""

from kinroll.queries.common_sql import RUN_DATE, trim_whitespace

_CHECK_INS_CTE = """check_ins AS (
    SELECT a.*, parent_id, coalesce(age_group, 'Unknown') AS age_group, special_needs, allergies
    FROM attendance a JOIN children USING (child_id) WHERE was_present)"""
_NORMALIZED_NAMES_CTE = f"named AS (SELECT *, upper({trim_whitespace('full_name')}) AS name FROM children WHERE age IS NOT NULL)"
_TIME_PATTERN = r"'([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"

CLASS_SIZES = f"""
WITH {_CHECK_INS_CTE}
SELECT attendance_date, service_name, age_group, count(*) AS children_present,
    count(*) FILTER ({trim_whitespace("special_needs")} <> '') AS with_needs,
    count(*) FILTER ({trim_whitespace("allergies")} <> '') AS with_allergies,
    count(*) FILTER (attendance_date = first_date) AS first_timers
FROM (SELECT *, min(attendance_date) OVER (PARTITION BY child_id) AS first_date FROM check_ins) GROUP BY ALL
"""

PEAK_OCCUPANCY = f"""
WITH {_CHECK_INS_CTE}, timed AS (
    SELECT * FROM check_ins WHERE check_out_time > check_in_time
        AND regexp_full_match(check_in_time, {_TIME_PATTERN}) AND regexp_full_match(check_out_time, {_TIME_PATTERN})
), on_arrival AS (
    SELECT attendance_date, service_name, age_group, mine.attendance_id, mine.check_in_time, count(*) AS in_room
    FROM timed mine JOIN timed theirs USING (attendance_date, service_name, age_group)
    WHERE theirs.check_in_time <= mine.check_in_time AND mine.check_in_time < theirs.check_out_time GROUP BY ALL
)
SELECT attendance_date, service_name, age_group, count(*) AS stays, max(in_room) AS peak_children,
    first(check_in_time ORDER BY in_room DESC, check_in_time) AS peak_time
FROM on_arrival GROUP BY ALL
"""

SERVICE_COMBINATIONS = """
SELECT attendance_date, services, service_count, count(*) AS children_present FROM (
    SELECT attendance_date, string_agg(DISTINCT service_name, '+' ORDER BY service_name) AS services,
        count(DISTINCT service_name)::INT AS service_count
    FROM attendance WHERE was_present GROUP BY child_id, attendance_date
) GROUP BY ALL
"""

CHILD_HISTORY = """
WITH seen AS (SELECT *, (attendance_date - DATE '0001-01-01') // 7 AS week FROM attendance WHERE was_present),
streaks AS (
    SELECT child_id, count(DISTINCT week) AS weeks
    FROM (SELECT *, week - dense_rank() OVER (PARTITION BY child_id ORDER BY week) AS run FROM seen)
    GROUP BY child_id, run
), usual AS (
    SELECT DISTINCT ON (child_id) child_id, service_name AS usual_service
    FROM seen GROUP BY child_id, service_name ORDER BY count(*) DESC, service_name
)
SELECT child_id, count(week) AS check_ins, min(attendance_date) AS first_date, max(attendance_date) AS last_date,
    count(DISTINCT week) AS weeks_attended, coalesce(max(longest), 0) AS longest_streak,
    max(usual_service) AS usual_service
FROM children LEFT JOIN seen USING (child_id) LEFT JOIN usual USING (child_id)
LEFT JOIN (SELECT child_id, max(weeks) AS longest FROM streaks GROUP BY ALL) USING (child_id)
GROUP BY child_id
"""

FAMILY_SUMMARY = """
SELECT parent_id, count(DISTINCT c.child_id) AS total_children,
    count(DISTINCT c.child_id) FILTER (c.is_active) AS active_children, count(attendance_id) AS check_ins,
    count(DISTINCT a.child_id) AS children_seen, count(DISTINCT attendance_date) AS days_attended,
    max(attendance_date) AS last_date
FROM parents LEFT JOIN children c USING (parent_id) LEFT JOIN attendance a ON a.child_id = c.child_id AND was_present
GROUP BY parent_id
"""

LAPSED_CHILDREN = f"""
WITH {_CHECK_INS_CTE}, records AS (
    SELECT child_id, count(DISTINCT attendance_date) AS days_attended, max(attendance_date) AS last_date,
        ({RUN_DATE} - max(attendance_date))::INT AS days_absent,
        max(max(attendance_date)) OVER (PARTITION BY parent_id) > {RUN_DATE} - 28 AS sibling_still_comes
    FROM check_ins WHERE attendance_date <= {RUN_DATE} GROUP BY child_id, parent_id
)
SELECT child_id, c.full_name AS child_name, parent_id, p.full_name AS parent_name, phone_number AS parent_phone,
    email AS parent_email, days_attended, last_date, days_absent, sibling_still_comes
FROM records JOIN children c USING (child_id) JOIN parents p USING (parent_id)
WHERE c.is_active AND p.is_active AND days_attended >= 3 AND days_absent >= 28
"""

COHORT_RETENTION = """
WITH months AS (
    SELECT *, min(month) OVER (PARTITION BY child_id) AS cohort_month
    FROM (SELECT DISTINCT child_id, date_trunc('month', attendance_date)::DATE AS month FROM attendance
        WHERE was_present)
), grid AS (
    SELECT cohort_month, count(DISTINCT child_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month,
            (SELECT max(month) FROM months))))::INT AS months_since
    FROM months GROUP BY cohort_month
)
SELECT g.cohort_month, months_since, cohort_size, count(child_id) AS children_present,
    100 * count(child_id) / cohort_size AS retention_pct
FROM grid g LEFT JOIN months m
    ON m.cohort_month = g.cohort_month AND date_diff('month', m.cohort_month, month) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
"""

BIRTHDAY_DUPLICATES = f"""
WITH {_NORMALIZED_NAMES_CTE}, runs AS (SELECT *, age - dense_rank() OVER (PARTITION BY parent_id, name ORDER BY age) AS run
    FROM named),
members AS (
    SELECT child_id, parent_id, min(child_id) OVER same AS kept_child_id, count(*) OVER same AS records,
        max(age) OVER same AS latest_age
    FROM runs WINDOW same AS (PARTITION BY parent_id, name, run) QUALIFY records > 1
)
SELECT *, (
    SELECT count(DISTINCT (service_name, attendance_date)) FROM attendance JOIN members other USING (child_id)
    WHERE was_present AND other.kept_child_id = members.kept_child_id) AS merged_visits
FROM members
"""

SIMILAR_NAMES = f"""
WITH {_NORMALIZED_NAMES_CTE}
SELECT a.child_id, b.child_id AS other_child_id, parent_id, age, a.full_name, b.full_name AS other_full_name
FROM named a JOIN named b USING (parent_id, age)
WHERE a.child_id < b.child_id AND a.name <> b.name AND abs(length(a.name) - length(b.name)) <= 1
    AND list_bool_or([
        left(a.name, n) = left(b.name, n) AND (substr(a.name, n + 2) IN (substr(b.name, n + 1), substr(b.name, n + 2))
            OR substr(a.name, n + 1) = substr(b.name, n + 2))
        FOR n IN generate_series(0, length(a.name))])
"""

LINKED_PARENTS = f"""
WITH RECURSIVE held AS (
    SELECT parent_id, unnest([
        'phone ' || nullif({trim_whitespace("phone_number")}, ''),
            'phone ' || nullif({trim_whitespace("secondary_phone_number")}, ''),
        'email ' || nullif(lower({trim_whitespace("email")}), '')]) AS contact
    FROM parents
), links AS (SELECT DISTINCT a.parent_id AS member, b.parent_id AS neighbour FROM held a JOIN held b USING (contact)),
reached(parent_id, member) AS (
    SELECT parent_id, parent_id FROM parents UNION SELECT parent_id, neighbour FROM reached JOIN links USING (member)
)
SELECT parent_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY parent_id
"""
