"""DuckDB SQL equivalents of the ``weekly`` queries."""

from kinroll.queries.common_sql import (
    ID_COLUMNS,
    RUN_DATE,
    RUN_TIME,
    SERVICES,
    VISIT_KEY,
    age_group,
    clean_cell_text,
    relationship,
    union_all,
    parse_age,
)

_FORM_COLUMNS = [
    *("submitted", "your_name", "your_phone", "your_gender", "which_service"),
    *(
        f"child{slot}_{field}"
        for slot in (1, 2, 3)
        for field in ("name", "age", "gender")
    ),
]
_TIMESTAMP_PATTERN = (
    r"(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)([ T]([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?"
)
_TRIMMED_COLUMNS = ", ".join(
    f"{clean_cell_text(name)} AS {name}" for name in _FORM_COLUMNS
)
_SLOTS_SQL = union_all(
    f"""SELECT response_id, export_date, {slot} AS slot, parent_phone, child{slot}_name AS child_name,
        coalesce({parse_age(f"child{slot}_age")}, 0) AS age,
        if(child{slot}_gender = 'Female', 'Female', 'Male') AS gender, service_name, attendance_date
    FROM submissions WHERE child{slot}_name IS NOT NULL"""
    for slot in (1, 2, 3)
)


def build_load_ctes(
    stored: str = "",
    order: str = "response_id",
    run_date: str = RUN_DATE,
    source_table: str = "form_responses",
) -> str:
    """Build the CTEs that load ``source_table`` into the target tables, whose names are prefixed with ``stored``."""

    def next_id_sql(table: str, order_by: str) -> str:
        id_column = ID_COLUMNS[table]
        return f"(SELECT coalesce(max({id_column}), 0) FROM {stored}{table}) + row_number() OVER (ORDER BY {order_by}) AS {id_column}"

    def build_merged_cte(table: str) -> str:
        return f"""merged_{table} AS (
            SELECT *, false AS is_new FROM {stored}{table} UNION ALL BY NAME SELECT *, true AS is_new
                FROM new_{table})"""

    return f"""
    trimmed AS MATERIALIZED (SELECT response_id, export_date, {_TRIMMED_COLUMNS} FROM {source_table}),
    dated AS (
        SELECT *, your_name AS parent_name, your_phone AS parent_phone, which_service AS service_name,
            if(your_gender = 'Female', 'Female', 'Male') AS parent_gender,
            list_count([child1_name, child2_name, child3_name])::INT AS child_count,
            CASE WHEN submitted IS NULL THEN {run_date}
                WHEN regexp_full_match(submitted, '{_TIMESTAMP_PATTERN}') AND NOT contains(submitted, '0000')
                THEN try_strptime(regexp_extract(submitted, '^[^ T]+'), ['%m/%d/%Y', '%Y-%m-%d'])::DATE
            END AS attendance_date
        FROM trimmed
    ),
    screened AS MATERIALIZED (
        SELECT *, concat_ws(',',
            if(parent_name IS NULL, 'missing_name', NULL),
            if(parent_phone IS NULL, 'missing_phone', NULL),
            if(attendance_date IS NULL, 'bad_timestamp', NULL),
            if(child_count > 0 AND coalesce(service_name, '') NOT IN {SERVICES}, 'bad_service', NULL),
            if(greatest(length(parent_name), length(child1_name), length(child2_name), length(child3_name)) > 200
                OR length(parent_phone) > 20, 'too_long', NULL)) AS reasons
        FROM dated
    ),
    submissions AS (SELECT * FROM screened WHERE reasons = ''),
    slots AS MATERIALIZED ({_SLOTS_SQL}),
    new_parents AS MATERIALIZED (
        SELECT {next_id_sql("parents", order)}, parent_name AS full_name, parent_gender AS gender,
            parent_phone AS phone_number, true AS is_active, {RUN_TIME} AS created_at, {RUN_TIME} AS updated_at,
            export_date
        FROM (SELECT DISTINCT ON (parent_phone) * FROM submissions ORDER BY {order})
        ANTI JOIN {stored}parents p ON p.phone_number = parent_phone
    ),
    {build_merged_cte("parents")},
    owned_slots AS MATERIALIZED (
        SELECT *, upper(child_name) AS name_key FROM slots
        JOIN (SELECT phone_number AS parent_phone, min(parent_id) AS parent_id FROM merged_parents GROUP BY ALL)
        USING (parent_phone)
    ),
    new_children AS MATERIALIZED (
        SELECT {next_id_sql("children", f"{order}, slot")}, s.parent_id, child_name AS full_name, s.age,
            {age_group("s.age")} AS age_group, s.gender, {relationship("''", "s.gender")} AS relationship_to_parent,
            true AS is_active, export_date
        FROM (SELECT DISTINCT ON (parent_id, name_key, age) * FROM owned_slots ORDER BY {order}, slot) s
        ANTI JOIN {stored}children c ON c.parent_id = s.parent_id AND upper(c.full_name) = name_key AND c.age = s.age
    ),
    {build_merged_cte("children")},
    visits AS (
        SELECT * FROM owned_slots
        JOIN (SELECT parent_id, upper(full_name) AS name_key, age, min(child_id) AS child_id
            FROM merged_children GROUP BY ALL) USING (parent_id, name_key, age)
    ),
    new_attendance AS MATERIALIZED (
        SELECT {next_id_sql("attendance", f"{order}, slot")}, {VISIT_KEY}, true AS was_present, {RUN_TIME} AS created_at,
            export_date
        FROM (SELECT DISTINCT ON ({VISIT_KEY}) * FROM visits ORDER BY {order}, slot)
        ANTI JOIN {stored}attendance USING ({VISIT_KEY})
    ),
    {build_merged_cte("attendance")}
    """


def counters(predicate: str = "true") -> str:
    def count_sql(cte_name: str) -> str:
        return f"(SELECT count(*) FROM {cte_name} WHERE {predicate})"

    return f"""{count_sql("screened")} AS total_submissions,
        {count_sql("new_parents")} AS new_parents, {count_sql("submissions")} - {count_sql("new_parents")} AS existing_parents,
        {count_sql("new_children")} AS new_children, {count_sql("slots")} - {count_sql("new_children")} AS existing_children,
        {count_sql("new_attendance")} AS attendance_recorded, {count_sql("screened")} - {count_sql("submissions")} AS errors"""


def build_export_counters_query(run_date: str) -> str:
    return f"""
    WITH {build_load_ctes(order="export_date, response_id", run_date=run_date)}
    SELECT exported AS export_date, {counters("export_date = exported")}
    FROM (SELECT DISTINCT export_date AS exported FROM form_responses)"""


LOAD_CTES = build_load_ctes()

CLEAN_SUBMISSIONS = f"""
WITH {LOAD_CTES}
SELECT response_id, attendance_date, parent_name, parent_phone, parent_gender, service_name, child_count
FROM submissions
"""

CHILD_SLOTS = f"WITH {LOAD_CTES} SELECT * EXCLUDE (export_date) FROM slots"

REJECTED_SUBMISSIONS = f"""
WITH {LOAD_CTES}
SELECT response_id, reasons, raw.submitted, raw.your_name, raw.your_phone
FROM screened JOIN form_responses raw USING (response_id) WHERE reasons <> ''
"""

MERGED_PARENTS = f"""
WITH {LOAD_CTES}
SELECT parent_id, full_name, gender, phone_number, email, is_active, created_at, updated_at, is_new
FROM merged_parents
"""

MERGED_CHILDREN = f"""
WITH {LOAD_CTES}
SELECT child_id, parent_id, full_name, age, age_group, gender, relationship_to_parent, is_active, is_new
FROM merged_children
"""

MERGED_ATTENDANCE = f"""
WITH {LOAD_CTES}
SELECT {VISIT_KEY}, attendance_id, check_in_time, check_out_time, was_present, created_at, is_new
FROM merged_attendance
"""

RUN_COUNTERS = f"WITH {LOAD_CTES} SELECT {counters()}"

COUNTERS_BY_EXPORT = build_export_counters_query(run_date="export_date")

COUNTERS_OF_TWO_RUNS = f"""
WITH {LOAD_CTES}, first_run AS (
    SELECT {counters()}, (SELECT count(*) FROM merged_parents) AS parent_rows,
        (SELECT count(*) FROM merged_children) AS child_rows,
            (SELECT count(*) FROM merged_attendance) AS attendance_rows
)
SELECT 1 AS run_number, * FROM first_run
UNION ALL
SELECT 2, total_submissions, 0, new_parents + existing_parents, 0, new_children + existing_children, 0, errors,
    parent_rows, child_rows, attendance_rows
FROM first_run
"""

ROW_COUNTS_BEFORE_AND_AFTER_RESTART = f"WITH {LOAD_CTES} " + union_all(
    f"""SELECT '{phase}' AS moment, '{table}' AS table_name, count(*) AS row_count,
        count(DISTINCT {id_column}) AS distinct_ids FROM {prefix}{table}"""
    for phase, prefix in (("after_stop", ""), ("after_restart", "merged_"))
    for table, id_column in ID_COLUMNS.items()
)
