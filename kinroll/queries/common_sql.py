"""DuckDB SQL fragments shared by the reference queries in this package."""

RUN_TIME = "TIMESTAMP '2026-03-01 18:00:00'"
RUN_DATE = "DATE '2026-03-01'"
GENDERS = "('Male', 'Female')"
SERVICES = "('First Service', 'Second Service', 'Third Service')"
VISIT_KEY = "child_id, service_name, attendance_date"
ID_COLUMNS = {
    "parents": "parent_id",
    "children": "child_id",
    "attendance": "attendance_id",
}
NO_CONTACT_CONDITION = "concat(email, phone_number, secondary_phone_number) = ''"


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def trim_whitespace(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"
    )


def nullify_placeholders(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ('', 'N/A', 'None') THEN {expr} END"


def clean_cell_text(expr: str) -> str:
    return f"nullif({trim_whitespace(nullify_placeholders(expr))}, '')"


def parse_age(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, '-?[0-9]{{1,9}}(\.[0-9]+)?')"
    return f"CASE WHEN {is_numeric} THEN split_part({expr}, '.', 1)::INT END"


def exceeds_max_length(**max_lengths: int) -> str:
    condition = " OR ".join(
        f"length(rtrim({column}, ' ')) > {max_length}"
        for column, max_length in max_lengths.items()
    )
    return f"coalesce({condition}, false)"


def age_on(
    as_of: str, birth_date: str = "date_of_birth", stated_age: str = "age"
) -> str:
    """Return SQL for the years from ``birth_date`` to ``as_of``, truncated toward zero, or ``stated_age`` if null."""
    birth_mmdd = f"strftime({birth_date}, '%m%d')"
    as_of_mmdd = f"strftime({as_of}, '%m%d')"
    partial_year = f"CASE WHEN {birth_date} <= {as_of} THEN ({as_of_mmdd} < {birth_mmdd})::INT ELSE -({as_of_mmdd} > {birth_mmdd})::INT END"
    return f"coalesce((year({as_of}) - year({birth_date}) - {partial_year})::INT, {stated_age})"


def age_group(age: str) -> str:
    return f"""CASE WHEN {age} < 0 THEN 'Unknown' WHEN {age} <= 2 THEN 'Nursery (0-2 years)'
        WHEN {age} <= 5 THEN 'Kindergarten (3-5 years)' WHEN {age} <= 9 THEN 'Primary (6-9 years)'
        WHEN {age} <= 12 THEN 'Juniors (10-12 years)' WHEN {age} > 12 THEN 'Teens (13+ years)' END"""


def relationship(
    stated_relationship: str = "relationship_to_parent", gender: str = "gender"
) -> str:
    return f"coalesce(nullif({stated_relationship}, ''), if({gender} = 'Male', 'Son', 'Daughter'))"
