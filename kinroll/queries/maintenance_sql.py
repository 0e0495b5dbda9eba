"""DuckDB SQL equivalents of the ``maintenance`` queries, for jobs whose steps are independent of each other."""

from kinroll.queries.common_sql import (
    GENDERS,
    NO_CONTACT_CONDITION,
    RUN_DATE,
    RUN_TIME,
    SERVICES,
    VISIT_KEY,
    age_group,
    age_on,
    exceeds_max_length,
    relationship,
)

PARENTS_MATCHED_BY_CONTACT = """
WITH matches AS (
    SELECT request_id, parent_id, 'phone' AS contact
    FROM parent_requests JOIN parents USING (phone_number) WHERE phone_number <> ''
    UNION ALL
    SELECT request_id, parent_id, 'email' FROM parent_requests JOIN parents USING (email) WHERE email <> ''
), lowest AS (
    SELECT DISTINCT ON (request_id) request_id, parent_id, if(count(*) = 2, 'both', min(contact)) AS contact
    FROM matches GROUP BY request_id, parent_id ORDER BY parent_id
)
SELECT request_id, parent_id, coalesce(contact, 'none') AS matched_by
FROM parent_requests LEFT JOIN lowest USING (request_id)
"""

CHILDREN_FOUND_OR_CREATED = f"""
WITH requests AS (SELECT line_id, parent_id, full_name, upper(full_name) AS name, age, gender FROM staged_children),
known AS (SELECT parent_id, upper(full_name) AS name, age, min(child_id) AS stored_id FROM children GROUP BY ALL),
created AS (
    SELECT parent_id, name, age, min(line_id) AS creator,
        (SELECT coalesce(max(child_id), 0) FROM children) + row_number() OVER (ORDER BY min(line_id)) AS new_id
    FROM requests ANTI JOIN known USING (parent_id, name, age) SEMI JOIN parents USING (parent_id)
    WHERE age IS NOT NULL AND name IS NOT NULL AND gender IN {GENDERS} AND NOT {exceeds_max_length(full_name=200)}
    GROUP BY parent_id, name, age
)
SELECT line_id, coalesce(stored_id, if(creator <= line_id, new_id, NULL)) AS child_id,
    CASE WHEN creator = line_id THEN 'created' WHEN child_id IS NULL THEN 'rejected' ELSE 'found' END AS outcome
FROM requests LEFT JOIN known USING (parent_id, name, age) LEFT JOIN created USING (parent_id, name, age)
"""

UPSERTED_ATTENDANCE = f"""
WITH visits AS (
    SELECT {VISIT_KEY}, min(line_id) AS line_id FROM staged_attendance SEMI JOIN children USING (child_id)
    WHERE service_name IN {SERVICES} AND attendance_date IS NOT NULL GROUP BY ALL
)
SELECT {VISIT_KEY}, attendance_id, check_in_time, check_out_time, if(line_id IS NULL, a.was_present, true) AS was_present,
    created_at, CASE WHEN line_id IS NULL THEN 'untouched' WHEN a.was_present THEN 'confirmed'
        ELSE 'marked' END AS outcome
FROM attendance a LEFT JOIN visits USING ({VISIT_KEY})
UNION ALL
SELECT {VISIT_KEY}, (SELECT coalesce(max(attendance_id), 0) FROM attendance) + row_number() OVER (ORDER BY line_id),
    NULL, NULL, true, {RUN_TIME}, 'inserted'
FROM visits ANTI JOIN attendance USING ({VISIT_KEY})
"""


def _build_latest_edits_cte(key: str, *fields: str) -> str:
    return f"""edits AS (
        SELECT {key}, map(list(field_name), list(new_value)) AS edit FROM (
            SELECT DISTINCT ON ({key}, field_name) * FROM record_changes
            WHERE change_kind = 'update' AND field_name IN {fields} ORDER BY changed_at DESC, change_id DESC
        ) GROUP BY {key})"""


def _build_edited_columns(*fields: str) -> str:
    return ", ".join(
        f"if(map_contains(edit, '{name}'), edit['{name}'], {name}::VARCHAR) AS {name}"
        for name in fields
    )


_PARENT_FIELDS = (
    "full_name",
    "email",
    "gender",
    "phone_number",
    "secondary_phone_number",
    "address",
)
_CHILD_FIELDS = (
    "full_name",
    "date_of_birth",
    "age",
    "gender",
    "special_needs",
    "relationship_to_parent",
)

UPDATED_PARENTS = f"""
WITH {_build_latest_edits_cte("parent_id", *_PARENT_FIELDS)},
updated AS (
    SELECT * FROM (SELECT parent_id, {_build_edited_columns(*_PARENT_FIELDS)} FROM parents JOIN edits USING (parent_id))
    WHERE full_name IS NOT NULL AND gender IN {GENDERS} AND NOT {NO_CONTACT_CONDITION}
        AND NOT {exceeds_max_length(full_name=200, email=255, phone_number=20, secondary_phone_number=20)}
)
SELECT *, {RUN_TIME} AS updated_at, 'updated' AS outcome FROM updated
UNION ALL
SELECT parent_id, {", ".join(_PARENT_FIELDS)}, updated_at, if(edit IS NULL, 'untouched', 'refused')
FROM parents ANTI JOIN updated USING (parent_id) LEFT JOIN edits USING (parent_id)
"""

UPDATED_CHILDREN = rf"""
WITH {_build_latest_edits_cte("child_id", *_CHILD_FIELDS)},
typed AS (
    SELECT *, if(regexp_full_match(age, '-?\d{{1,9}}'), try_cast(age AS INT), NULL) AS stated,
        if(regexp_full_match(date_of_birth, '\d{{4}}-\d\d-\d\d') AND date_of_birth > '0001',
            try_cast(date_of_birth AS DATE), NULL) AS born
    FROM (SELECT child_id, {_build_edited_columns(*_CHILD_FIELDS)} FROM children JOIN edits USING (child_id))
), updated AS (
    SELECT *, {age_on(RUN_DATE, "born", "stated")} AS years FROM typed
    WHERE (age IS NULL) = (stated IS NULL) AND (date_of_birth IS NULL) = (born IS NULL) AND years IS NOT NULL
        AND full_name IS NOT NULL AND gender IN {GENDERS}
            AND NOT {exceeds_max_length(full_name=200, relationship_to_parent=50)}
)
SELECT child_id, full_name, born AS date_of_birth, years AS age, {age_group("years")} AS age_group, gender,
    special_needs, {relationship()} AS relationship_to_parent, {RUN_TIME} AS updated_at, 'updated' AS outcome
FROM updated
UNION ALL
SELECT child_id, full_name, date_of_birth, age, age_group, gender, special_needs, relationship_to_parent, updated_at,
    if(edit IS NULL, 'untouched', 'refused')
FROM children ANTI JOIN updated USING (child_id) LEFT JOIN edits USING (child_id)
"""

REFRESHED_AGES = f"""
SELECT child_id, c.age AS old_age, years AS age, c.age_group AS old_age_group, new_group AS age_group,
    new_group IS DISTINCT FROM c.age_group AS moved
FROM (
    SELECT *, {age_on("DATE '2027-02-28'")} AS years, coalesce({age_group("years")}, age_group) AS new_group
    FROM children
) c
"""


def _is_change_target(change_kind: str, key: str) -> str:
    return f"coalesce({key} IN (SELECT {key} FROM record_changes WHERE change_kind = '{change_kind}'), false)"


DEACTIVATED_RECORDS = f"""
WITH people AS (
    SELECT 'parents' AS table_name, parent_id AS record_id, is_active, updated_at, NULL::INT AS age, NULL::INT AS years,
        {_is_change_target("deactivate", "parent_id")} AS named
    FROM parents
    UNION ALL
    SELECT 'children', child_id, is_active, updated_at, age, {age_on(RUN_DATE)}, {_is_change_target("deactivate", "child_id")}
    FROM children
)
SELECT table_name, record_id, if(named, false, is_active) AS is_active,
    if(named, {RUN_TIME}, updated_at) AS updated_at, if(named, years, age) AS age
FROM people
"""

DELETED_RECORDS = f"""
WITH gone_parents AS (SELECT parent_id FROM parents WHERE {_is_change_target("delete", "parent_id")}),
gone_children AS (
    SELECT * FROM (SELECT child_id, parent_id, {_is_change_target("delete", "child_id")} AS named FROM children)
    WHERE named OR parent_id IN (SELECT parent_id FROM gone_parents)
)
SELECT 'parents' AS table_name, parent_id AS record_id, 'direct' AS cause FROM gone_parents
UNION ALL SELECT 'children', child_id, if(named, 'direct', 'cascade') FROM gone_children
UNION ALL SELECT 'attendance', attendance_id, 'cascade' FROM attendance SEMI JOIN gone_children USING (child_id)
"""


def _build_survivor_query(
    table: str, key: str, partition_by: str, flag_column: str
) -> str:
    """Build a query that adds the lowest ``key`` and merged flag of each ``partition_by`` group to its rows."""
    return f"""
    SELECT *, min({key}) OVER alike AS kept_id, bool_or({flag_column}) OVER alike IS TRUE OR first({flag_column}) OVER alike AS flag
    FROM {table}
    WINDOW alike AS (PARTITION BY {partition_by} ORDER BY {key} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


MERGED_DUPLICATES = f"""
WITH p AS ({_build_survivor_query("parents", "parent_id", "phone_number, if(phone_number <> '', NULL, parent_id)", "is_active")}),
owned AS (SELECT c.*, coalesce(p.kept_id, parent_id) AS owner_id FROM children c LEFT JOIN p USING (parent_id)),
c AS ({_build_survivor_query("owned", "child_id", "owner_id, upper(full_name), age, if(age IS NULL, child_id, NULL)", "is_active")}),
made AS (SELECT a.*, coalesce(c.kept_id, child_id) AS owner_id FROM attendance a LEFT JOIN c USING (child_id)),
a AS ({_build_survivor_query("made", "attendance_id", "owner_id, service_name, attendance_date", "was_present")})
SELECT 'parents' AS table_name, parent_id AS record_id, kept_id, NULL::BIGINT AS owner_id, flag FROM p
UNION ALL SELECT 'children', child_id, kept_id, owner_id, flag FROM c
UNION ALL SELECT 'attendance', attendance_id, kept_id, owner_id, flag FROM a
"""
