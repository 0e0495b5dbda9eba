"""Input layouts: header mappings for forms and sheets, and schemas for typed feeds."""

from __future__ import annotations

from typing import NamedTuple

from kinroll.model import (
    BINARY,
    DATE,
    BOOLEAN,
    INT,
    LONG,
    SLOTS,
    TABLES,
    TEXT,
    TIMESTAMP,
    columns,
)


class Field(NamedTuple):
    """A column matched against ``headers`` in priority order. If none is present, it defaults to ``if_absent``."""

    name: str
    headers: tuple[str, ...]
    if_absent: str | None = None


def _expand_slot_fields(*templates: Field) -> list[Field]:
    return [
        Field(
            name.format(n=slot),
            tuple(header.format(n=slot) for header in headers),
            if_absent,
        )
        for slot in SLOTS
        for name, headers, if_absent in templates
    ]


# Fields of the weekly form.
FORM_FIELDS = (
    Field("submitted", ("Timestamp",)),
    Field("your_name", ("Your Name", "Parent Full Name")),
    Field("your_phone", ("Your Phone", "Parent Phone Number")),
    Field("your_gender", ("Your Gender", "Parent Gender"), "Male"),
    Field("which_service", ("Which Service",), "First Service"),
    *_expand_slot_fields(
        Field("child{n}_name", ("Child {n} Name",)),
        Field("child{n}_age", ("Child {n} Age",), "0"),
        Field("child{n}_gender", ("Child {n} Gender",), "Male"),
    ),
)

# Columns that the migration reads from a historical service sheet.
SHEET_FIELDS = (
    Field("source_id", ("ID",)),
    Field("full_name", ("Full Name",)),
    Field("email", ("Email",)),
    Field("gender", ("Gender",)),
    Field("role_in_church", ("Role In Church",)),
    Field("department_in_church", ("Department In Church",)),
    Field("phone_number", ("Phone Number",)),
    Field("secondary_phone_number", ("Secondary Phone Number",)),
    Field("address", ("Address",)),
    *_expand_slot_fields(
        Field("child{n}_name", ("Full Name of Child {n}",)),
        Field("child{n}_age", ("Age of Child {n}",)),
        Field("child{n}_gender", ("Gender of Child {n}",), "Unknown"),
        Field("child{n}_needs", ("Special Needs of Child {n}",)),
        Field("child{n}_relationship", ("Relationship With Child {n}",)),
        Field("child{n}_check_in", ("Child {n} (check-in)",)),
    ),
)

# Schemas of the normalized files that the migration exports and the import reads.
NORMALIZED_FILE_SCHEMAS = {
    "parents": columns(
        parent_id=LONG,
        full_name=TEXT,
        email=TEXT,
        gender=TEXT,
        role_in_church=TEXT,
        department_in_church=TEXT,
        phone_number=TEXT,
        secondary_phone_number=TEXT,
        address=TEXT,
    ),
    "children": columns(
        child_id=LONG,
        parent_id=LONG,
        full_name=TEXT,
        age=INT,
        gender=TEXT,
        special_needs=TEXT,
        relationship_to_parent=TEXT,
    ),
    "attendance": columns(
        attendance_id=LONG,
        child_id=LONG,
        service_name=TEXT,
        attendance_date=DATE,
        check_in_time=TEXT,
        check_out_time=TEXT,
        was_present=BOOLEAN,
    ),
}

# Manually maintained files add a line id and an optional date of birth for children.
STAGED_FILE_SCHEMAS = {
    "parents": columns(
        line_id=LONG, **{c.name: c.dataType for c in NORMALIZED_FILE_SCHEMAS["parents"]}
    ),
    "children": columns(
        line_id=LONG,
        child_id=LONG,
        parent_id=LONG,
        full_name=TEXT,
        date_of_birth=DATE,
        age=INT,
        gender=TEXT,
        special_needs=TEXT,
        relationship_to_parent=TEXT,
    ),
    "attendance": columns(
        line_id=LONG,
        **{c.name: c.dataType for c in NORMALIZED_FILE_SCHEMAS["attendance"]},
    ),
}

# Schemas of all tables in a data directory, keyed by table name.
SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{f"staged_{name}": schema for name, schema in STAGED_FILE_SCHEMAS.items()},
    "form_responses": columns(
        response_id=LONG, export_date=DATE, **{f.name: TEXT for f in FORM_FIELDS}
    ),
    "form_files": columns(file_id=LONG, file_name=TEXT, content=TEXT),
    "sheet_rows": columns(
        row_id=LONG,
        workbook_name=TEXT,
        sheet_name=TEXT,
        **{f.name: TEXT for f in SHEET_FIELDS},
    ),
    "workbook_files": columns(file_id=LONG, file_name=TEXT, content=BINARY),
    "parent_requests": columns(
        request_id=LONG,
        requested_at=TIMESTAMP,
        full_name=TEXT,
        phone_number=TEXT,
        email=TEXT,
        gender=TEXT,
    ),
    "record_changes": columns(
        change_id=LONG,
        changed_at=TIMESTAMP,
        change_kind=TEXT,
        parent_id=LONG,
        child_id=LONG,
        field_name=TEXT,
        new_value=TEXT,
    ),
}
