"""Sequential, row-by-row reference implementations of the order-dependent jobs, used as test oracles."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import Counter
from datetime import date, datetime
from xml.etree import ElementTree

from kinroll.sources.layouts import FORM_FIELDS, SHEET_FIELDS

CONTACT_FIELDS = ("email", "phone_number", "secondary_phone_number")
MAX_FIELD_LENGTHS = dict(
    full_name=200,
    email=255,
    phone_number=20,
    secondary_phone_number=20,
    relationship_to_parent=50,
)
EDITABLE_FIELDS = {
    "parents": {"full_name", "gender", "address", *CONTACT_FIELDS},
    "children": {
        "full_name",
        "gender",
        "age",
        "date_of_birth",
        "special_needs",
        "relationship_to_parent",
    },
}
AGE_GROUPS = [
    (-1, "Unknown"),
    (2, "Nursery (0-2 years)"),
    (5, "Kindergarten (3-5 years)"),
    (9, "Primary (6-9 years)"),
    (12, "Juniors (10-12 years)"),
]


def _is_valid_parent(row: dict) -> bool:
    lengths_valid = all(
        len((row.get(name) or "").rstrip(" ")) <= limit
        for name, limit in MAX_FIELD_LENGTHS.items()
    )
    has_age_or_contact = (
        row["age"] is not None or row["date_of_birth"]
        if "age" in row
        else any(map(row.get, CONTACT_FIELDS))
    )
    return bool(
        lengths_valid
        and has_age_or_contact
        and row["full_name"] is not None
        and row["gender"] in ("Male", "Female")
    )


def find_or_create_parents(requests: list[dict], parents: list[dict]) -> list[dict]:
    parents, results = list(parents), []
    for request in sorted(requests, key=lambda request: request["request_id"]):
        match_fields = [name for name in ("phone_number", "email") if request[name]]
        matches = [
            parent["parent_id"]
            for parent in parents
            if any(parent[name] == request[name] for name in match_fields)
        ]
        parent_id = min(matches, default=None)
        outcome = "found" if matches else "rejected"
        if not matches and _is_valid_parent(
            request
            | {"gender": "Male" if request["gender"] is None else request["gender"]}
        ):
            parent_id = max((parent["parent_id"] for parent in parents), default=0) + 1
            outcome = "created"
            parents.append(request | {"parent_id": parent_id})
        results.append(
            dict(request_id=request["request_id"], parent_id=parent_id, outcome=outcome)
        )
    return results


def merge_staged_rows(tables: dict[str, list[dict]]) -> list[tuple]:
    """Return (table, line ID, outcome, register ID) for each staged row. Input tables must be sorted by ID."""
    requests = [
        row | dict(request_id=row["line_id"], secondary_phone_number=None)
        for row in tables["staged_parents"]
    ]
    results = []
    parent_id_map = {None: None}
    child_id_map = {None: None}
    for staged_row, result in zip(
        requests, find_or_create_parents(requests, tables["parents"])
    ):
        results.append(
            ("parents", staged_row["line_id"], result["outcome"], result["parent_id"])
        )
        if result["outcome"] != "rejected":
            parent_id_map.setdefault(staged_row["parent_id"], result["parent_id"])

    child_id_by_key = {
        (c["parent_id"], c["full_name"].upper(), c["age"]): c["child_id"]
        for c in reversed(tables["children"])
    }
    max_child_id = max((c["child_id"] for c in tables["children"]), default=0)
    for staged_row in tables["staged_children"]:
        key = (
            parent_id_map.get(staged_row["parent_id"]),
            staged_row["full_name"] and staged_row["full_name"].upper(),
            staged_row["age"],
        )
        outcome = "found" if None not in key and key in child_id_by_key else "rejected"
        if (
            None not in key
            and key not in child_id_by_key
            and _is_valid_parent(staged_row | {"relationship_to_parent": None})
        ):
            outcome = "created"
            max_child_id = max_child_id + 1
            child_id_by_key[key] = max_child_id
        if outcome != "rejected":
            child_id_map.setdefault(staged_row["child_id"], child_id_by_key[key])
        results.append(
            (
                "children",
                staged_row["line_id"],
                outcome,
                None if outcome == "rejected" else child_id_by_key[key],
            )
        )

    present_by_key = {}
    for row in tables["attendance"]:
        key = row["child_id"], row["service_name"], row["attendance_date"]
        present_by_key[key] = present_by_key.get(key, True) and row["was_present"]
    for staged_row in tables["staged_attendance"]:
        key = (
            child_id_map.get(staged_row["child_id"]),
            staged_row["service_name"],
            staged_row["attendance_date"],
        )
        if (
            not staged_row["was_present"]
            or None in key
            or key[1] not in ("First Service", "Second Service", "Third Service")
        ):
            results.append(
                (
                    "attendance",
                    staged_row["line_id"],
                    "rejected" if staged_row["was_present"] else "skipped",
                    None,
                )
            )
        else:
            outcome = (
                "created"
                if key not in present_by_key
                else "found" if present_by_key[key] else "marked"
            )
            results.append(("attendance", staged_row["line_id"], outcome, key[0]))
            present_by_key[key] = True
    return results


def _parse_field_value(field: str, text: str | None):
    parsers = {
        "age": (r"-?[0-9]{1,9}", int),
        "date_of_birth": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    }
    if text is None or field not in parsers:
        return text
    pattern, parse = parsers[field]
    if not re.fullmatch(pattern, text):
        raise ValueError(text)
    return parse(text)


def _apply_write_defaults(row: dict, now: datetime) -> dict:
    row = row | {"updated_at": now}
    if "age" not in row:
        return row
    if birth_date := row["date_of_birth"]:
        start, end = sorted([birth_date, now.date()])
        years = (
            end.year - start.year - ((end.month, end.day) < (start.month, start.day))
        )
        row["age"] = years if birth_date == start else -years
    if row["age"] is not None:
        row["age_group"] = next(
            (name for max_age, name in AGE_GROUPS if row["age"] <= max_age),
            "Teens (13+ years)",
        )
    default_relationship = {"Male": "Son", "Female": "Daughter"}.get(
        row["gender"], "Child"
    )
    return row | {
        "relationship_to_parent": row["relationship_to_parent"] or default_relationship
    }


def replay(
    changes: list[dict], parents: list[dict], children: list[dict], now: datetime
) -> tuple[list[dict], set[int]]:
    """Replay the change log. Return the remaining parents and children, and the IDs of changes rejected for any row."""
    rows = {("parents", row["parent_id"]): row for row in parents}
    rows |= {("children", row["child_id"]): row for row in children}
    rejection_counts, rejected_ids = Counter(), set()
    for _, change in sorted(
        {
            (change["changed_at"], change["change_id"]): change for change in changes
        }.items()
    ):
        kind = change["change_kind"]
        field = change["field_name"]
        for key in (("parents", change["parent_id"]), ("children", change["child_id"])):
            if key not in rows:
                continue
            if kind == "delete":
                deleted_parent_id = key[1] if key[0] == "parents" else None
                rows = {
                    row_key: row
                    for row_key, row in rows.items()
                    if row_key != key and row["parent_id"] != deleted_parent_id
                }
            elif kind == "deactivate":
                rows[key] = _apply_write_defaults(rows[key] | {"is_active": False}, now)
            elif kind == "update" and field in EDITABLE_FIELDS[key[0]]:
                try:
                    updated_row = rows[key] | {
                        field: _parse_field_value(field, change["new_value"])
                    }
                except ValueError:
                    updated_row = None
                if updated_row and _is_valid_parent(updated_row):
                    rows[key] = _apply_write_defaults(updated_row, now)
                else:
                    rejection_counts[key] += 1
                    rejected_ids.add(change["change_id"])
    null_defaults = dict.fromkeys(
        [*CONTACT_FIELDS, "age", "age_group", "relationship_to_parent"]
    )
    row_metadata = (
        dict(table_name=key[0], record_id=key[1], refused_changes=rejection_counts[key])
        for key in rows
    )
    return [
        null_defaults | row | metadata
        for row, metadata in zip(rows.values(), row_metadata)
    ], rejected_ids


def parse_form_records(files: list[dict]) -> list[dict]:
    records = []
    for file in files:
        buffer = io.StringIO(file["content"].removeprefix("\N{BOM}"), newline="")
        header, *rows = [row for row in csv.reader(buffer) if row] or [[]]
        for index, row in enumerate(rows, start=1):
            cells = dict(reversed(list(zip(header, row + [""] * len(header)))))
            values = {
                f.name: next((cells[h] for h in f.headers if h in cells), f.if_absent)
                or None
                for f in FORM_FIELDS
            }
            records.append(dict(file_id=file["file_id"], record_index=index, **values))
    return records


def _read_sheets(content: bytes) -> dict[str, dict[int, dict[str, str]]]:
    """Return the text of each cell, keyed by sheet name, row number and column letters."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): ElementTree.fromstring(archive.read(name))
        for name in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext())
        for part in parts.values()
        for item in part.findall("{*}si")
    ]
    targets = {
        rel.get("Id"): rel.get("Target").removeprefix("/xl/")
        for rel in parts["_rels/workbook.xml.rels"]
    }

    def get_cell_text(cell: ElementTree.Element) -> str:
        value = cell.findtext("{*}v") or "".join(
            node.text or "" for node in cell.findall(".//{*}t")
        )
        return shared_strings[int(value)] if cell.get("t") == "s" else value

    def read_rows(sheet: ElementTree.Element) -> dict[int, dict[str, str]]:
        part = parts[
            targets[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
        ]
        return {
            int(row.get("r")): {
                re.sub(r"\d", "", c.get("r")): get_cell_text(c) for c in row
            }
            for row in part.findall(".//{*}row")
        }

    return {
        sheet.get("name"): read_rows(sheet)
        for sheet in parts["workbook.xml"].findall(".//{*}sheet")
    }


def parse_workbook_rows(files: list[dict], fill_absent: bool) -> list[dict]:
    records = []
    for file in (
        file for file in files if zipfile.is_zipfile(io.BytesIO(file["content"]))
    ):
        for sheet_index, (name, rows) in enumerate(
            _read_sheets(file["content"]).items(), start=1
        ):
            columns = {
                header: letters for letters, header in reversed(rows.pop(1, {}).items())
            }
            for row_index, cells in rows.items():
                row = dict(
                    file_id=file["file_id"],
                    sheet_index=sheet_index,
                    row_index=row_index,
                    sheet_name=name,
                )
                for field, (header,), if_absent in SHEET_FIELDS:
                    default = if_absent if fill_absent else None
                    row[field] = (
                        (cells.get(columns[header]) or None)
                        if header in columns
                        else default
                    )
                records += [row] if any(cells.values()) else []
    return records


def find_connected_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    components: set[frozenset[int]] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
