"""Generate synthetic tables covering the edge cases their schemas allow.

Values come from small pools, so key collisions and ties are common. Stored rows include constraint violations
and orphaned foreign keys, IDs have large gaps, and one hot key of each kind holds about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

from kinroll.model import SERVICES, SLOTS
from kinroll.sources.layouts import FORM_FIELDS, SHEET_FIELDS, Field
from tests.building import make_sheet_xml, make_workbook

BLANKS = [None, "", " ", "\t", "\xa0\u3000", "N/A", "None", " N/A "]
NAMES = [
    "Ven",
    "VEN",
    "ven ",
    "Vén",
    "Veen",
    "Even",
    "Ve",
    "Vne",
    "Олена",
    "ОЛЕНА",
    "V🙂n",
    "Ana  Bo",
    "Ana Bo",
]
EDGE_CASE_TEXT = [
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "\rstray",
    '"',
    "x" * 200 + "  ",
    "é" * 201,
]
PHONES = [
    "001",
    "002",
    "003",
    "0003",
    " 003",
    "004",
    "005",
    "006",
    "007",
    "9" * 20 + " ",
    "9" * 21,
]
EMAILS = [
    "a@example.org",
    "A@example.org",
    " a@example.org",
    "b@example.org",
    "ven@example.org",
    "001",
    "e" * 256,
]
AGE_CELLS = [
    "0",
    "2",
    "3",
    "3.9",
    " 4 ",
    "04",
    "13",
    "-1",
    "-0.5",
    "five",
    "1e1",
    "4.",
    "+4",
    "٣",
    "1234567890",
]
TIMESTAMPS = [
    *(
        "2/22/2026 9:05:03",
        "02/22/2026",
        "2026-03-01T23:59:59",
        " 2025-12-28 7:00:00\n",
        "2/29/2024",
        "1/1/1500",
    ),
    *(
        "2/29/2025",
        "13/1/2026",
        "2026-3-1",
        "2026-03-01 24:00:00",
        "3/1/2026 9:5:00",
        "3/1/26",
        "0000-01-01",
        "soon",
    ),
]
TIMES = [
    "09:00:00",
    "09:00:00",
    "09:30:00",
    "10:00:00",
    "23:59:59",
    "00:00:00",
    "9:00:00",
    "24:00:00",
    "10:00:00\n",
    "",
]
BIRTH_DATES = [
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2020, 3, 2),
    date(2013, 2, 28),
    date(2026, 9, 9),
    date(2029, 1, 1),
]
EDITS = {
    "full_name": ["Edited", "", None, "é" * 201],
    "gender": ["Male", "Female", "female", None],
    "email": ["new@example.org", "", None, None, "e" * 256],
    "phone_number": ["009", " ", "", None, None, "9" * 21],
    "secondary_phone_number": ["008", "", None, None],
    "address": ["1 Made-up Road", None],
    "age": ["4", "11", "-2", None, None, "4.5", " 4", "7\n"],
    "date_of_birth": [
        "2020-02-29",
        "2012-03-02",
        "2030-01-01",
        None,
        None,
        "2019-02-30",
        "2020-1-1",
        "",
    ],
    "special_needs": ["Asthma", None],
    "relationship_to_parent": ["Ward", "", None, " ", "w" * 51],
    "Email": ["ignored"],
    None: ["ignored"],
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.parent_ids = [*range(1, 40), 2**40]
        self.child_ids = [*range(1, 150), 2**41]

    def any(self, *pools: list):
        """Sample from the first pool 85% of the time; otherwise sample from another pool or return None."""
        pool = (
            pools[0]
            if self.random.random() < 0.85
            else self.random.choice([*pools[1:], [None]])
        )
        return self.random.choice(pool)

    def filled(self, *pools: list):
        value = self.any(*pools)
        return pools[0][0] if value is None else value

    def hot(self, pool: list):
        return pool[0] if self.random.random() < 1 / 3 else self.random.choice(pool)

    def gender(self):
        return self.any(
            ["Male", "Female"], ["female", " Female", "Prefer not to say"], BLANKS
        )

    def service(self):
        return self.any(
            list(SERVICES), ["first service", "First Service ", "s" * 51], BLANKS
        )

    def day(self) -> date:
        weeks = self.random.choice([-1, 0, 1, 3, 4, 5, 6, 8, 9, 10, 11, 25, 26, 40])
        return date(2026, 3, 1) - timedelta(
            weeks=weeks, days=self.random.choice([0, 0, 0, 0, 1, 6])
        )

    def moment(self) -> datetime:
        return datetime(2026, 2, self.random.randint(1, 9), 8, 0, 0, 123456)

    def parent(self) -> dict:
        return dict(
            full_name=self.any(NAMES, EDGE_CASE_TEXT, BLANKS),
            gender=self.gender(),
            email=self.any(
                [None, "", f"{self.random.randint(0, 60)}@example.org"], EMAILS
            ),
            phone_number=self.any(
                [None, self.hot(PHONES), f"0{self.random.randint(10, 60)}"], BLANKS
            ),
            secondary_phone_number=self.any([None, ""], PHONES),
            role_in_church=self.any(["Member"], ["r" * 101], BLANKS),
            address=self.any(EDGE_CASE_TEXT, BLANKS),
        )

    def child(self) -> dict:
        return dict(
            full_name=self.any(NAMES, EDGE_CASE_TEXT, BLANKS),
            date_of_birth=self.any([None] * 8 + BIRTH_DATES),
            age=self.any([0, 2, 3, 3, 4, 4, 6, 13], [None], [-1, 999_999_999]),
            age_group=self.any(
                ["Nursery (0-2 years)", "Primary (6-9 years)"], ["Unknown", "", "Other"]
            ),
            gender=self.gender(),
            special_needs=self.any(BLANKS, EDGE_CASE_TEXT),
            allergies=self.any(BLANKS, ["Nuts"]),
            relationship_to_parent=self.any(["Son", "Ward", "", None], [" ", "w" * 51]),
        )

    def visit(self) -> dict:
        times = dict(
            check_in_time=self.any(TIMES[:4], TIMES),
            check_out_time=self.any(TIMES[2:5], TIMES),
        )
        return dict(was_present=self.any([True], [False]), **times)

    def stored(self, row: dict) -> dict:
        required_fields = dict(
            full_name=row["full_name"] or "",
            gender=self.random.choice(["Male", "Female"]),
        )
        timestamps = dict(
            created_at=self.any([self.moment()]), updated_at=self.any([self.moment()])
        )
        return (
            row
            | required_fields
            | timestamps
            | dict(is_active=self.any([True], [False]))
        )

    def answers(self) -> dict:
        row = dict(
            submitted=self.any(TIMESTAMPS[:6], TIMESTAMPS, BLANKS),
            your_name=self.any(NAMES, EDGE_CASE_TEXT, BLANKS),
            your_phone=self.any([self.hot(PHONES)], BLANKS),
            your_gender=self.gender(),
            which_service=self.service(),
        )
        return row | self.slots(gender=self.gender)

    def slots(self, **factories: Callable) -> dict:
        factories |= dict(
            name=lambda: self.any(NAMES + [None] * 6, EDGE_CASE_TEXT, BLANKS),
            age=lambda: self.any(AGE_CELLS, BLANKS),
        )
        return {
            f"child{slot}_{suffix}": factory()
            for slot in SLOTS
            for suffix, factory in factories.items()
        }

    def sheet_cells(self) -> dict:
        source_ids = [
            "0",
            "7",
            "007",
            " 7 ",
            "9",
            "20",
            "V-12",
            "v-12",
            "٣",
            "1" * 18,
            "1" * 19,
            *map(str, range(30, 50)),
        ]
        child_fields = self.slots(
            gender=self.gender,
            needs=lambda: self.any(BLANKS, EDGE_CASE_TEXT),
            relationship=lambda: self.any([" Ward", "SOn"], BLANKS, ["w" * 51]),
            check_in=lambda: self.any(
                ["1", "01", " 1.00 ", "0"], ["yes", "1.", "1.5", "11"], BLANKS
            ),
        )
        return (
            dict(source_id=self.any([self.hot(source_ids)], BLANKS))
            | self.parent()
            | child_fields
        )

    def change(self, change_id: int) -> dict:
        field = self.random.choice(list(EDITS))
        key_columns = (
            self.any([("parent_id",), ("child_id",)], [("parent_id", "child_id")]) or ()
        )
        ids = dict(
            parent_id=self.hot([*self.parent_ids, 404]),
            child_id=self.hot([*self.child_ids[:60], 404]),
        )
        kind = self.random.choices(
            ["update", "deactivate", "delete", "Update"], [88, 7, 2, 3]
        )[0]
        if kind == "delete":
            ids = {name: value + 1 for name, value in ids.items()}
        edit = dict(field_name=field, new_value=self.random.choice(EDITS[field]))
        return dict(
            change_id=change_id, changed_at=self.moment(), change_kind=kind, **edit
        ) | {column: ids[column] for column in key_columns}

    def grid(
        self, fields: tuple[Field, ...], row_factory: Callable[[], dict]
    ) -> list[list]:
        """Return a header row and data rows with shuffled, missing, duplicate and unknown columns."""
        columns = [
            (header, field.name)
            for field in fields
            for header in field.headers
            if self.random.random() < 0.85
        ]
        columns += [("Remarks, if any", "child1_name"), (columns[0][0], "child2_name")]
        self.random.shuffle(columns)
        rows = [row_factory() for _ in range(self.random.choice([0, 5, 25]))]
        return [
            [header for header, _ in columns],
            *([row.get(name) for _, name in columns] for row in rows),
        ]

    def form_file(self) -> str:
        header, *rows = self.grid(FORM_FIELDS, self.answers)
        buffer = io.StringIO()
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.random.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows(
            [
                header,
                *(
                    self.any([row], [row[:4], [*row, "surplus"], [], [None] * 3]) or []
                    for row in rows
                ),
            ]
        )
        suffix_to_strip = self.random.choice(["", writer.dialect.lineterminator])
        return self.random.choice(["", "\N{BOM}"]) + buffer.getvalue().removesuffix(
            suffix_to_strip
        )

    def workbook_file(self) -> bytes:
        sheets = {
            name: make_sheet_xml(self.grid(SHEET_FIELDS, self.sheet_cells))
            for name in (*SERVICES[::-1], "Notes & more")
        }
        return make_workbook({"Empty": "", **sheets})


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    attendance_keys = sorted(
        {
            (gen.hot([*gen.child_ids, 404]), gen.filled(list(SERVICES)), gen.day())
            for _ in range(900)
        }
    )

    def sample_parent_id():
        return gen.hot([*gen.parent_ids, 404])

    def make_staged_attendance() -> dict:
        key = dict(
            child_id=gen.any(gen.child_ids[:30], [404]), service_name=gen.service()
        )
        return dict(
            attendance_id=gen.any(list(range(200))),
            attendance_date=gen.any([gen.day()]),
            **key,
            **gen.visit(),
        )

    tables = dict(
        parents=[gen.stored(gen.parent()) | dict(parent_id=n) for n in gen.parent_ids],
        children=[
            gen.stored(gen.child()) | dict(child_id=n, parent_id=sample_parent_id())
            for n in gen.child_ids
        ],
        attendance=[
            dict(
                attendance_id=n**4,
                child_id=child_id,
                service_name=service,
                attendance_date=day,
                **gen.visit(),
            )
            for n, (child_id, service, day) in enumerate(attendance_keys)
        ],
        staged_parents=[
            dict(line_id=n, parent_id=gen.any([sample_parent_id()]), **gen.parent())
            for n in range(120)
        ],
        staged_children=[
            dict(
                line_id=n,
                child_id=gen.any(gen.child_ids[:40]),
                parent_id=gen.any([sample_parent_id()], [405]),
                **gen.child(),
            )
            for n in range(300)
        ],
        staged_attendance=[
            dict(line_id=n, **make_staged_attendance()) for n in range(600)
        ],
        form_responses=[
            dict(response_id=n**3 - 50, export_date=gen.day(), **gen.answers())
            for n in range(400)
        ],
        form_files=[
            dict(
                file_id=n,
                file_name=f"export {20 - n}.csv",
                content=gen.form_file() if n else "",
            )
            for n in range(16)
        ],
        sheet_rows=[
            dict(
                row_id=n,
                workbook_name="book.xlsx",
                sheet_name=gen.filled(list(SERVICES), ["Notes"]),
                **gen.sheet_cells(),
            )
            for n in range(200)
        ],
        workbook_files=[
            dict(
                file_id=n,
                file_name=f"book {9 - n}.xlsx",
                content=gen.workbook_file()[: 900 if n == 2 else None],
            )
            for n in range(5)
        ],
        parent_requests=[
            dict(request_id=n, requested_at=gen.moment(), **gen.parent())
            for n in range(400)
        ],
        record_changes=[gen.change(n) for n in range(1500)],
    )
    tables["record_changes"] += gen.random.sample(tables["record_changes"], 100)
    return {name: gen.random.sample(rows, len(rows)) for name, rows in tables.items()}
