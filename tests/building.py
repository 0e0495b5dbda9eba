"""Builders for test rows, data directories, registers and workbooks. All people and contact details are fictional."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinroll.model import TABLES
from kinroll.sources.layouts import SCHEMAS
from kinroll.sources.parquet import table_path
from kinroll.sources.register import create_register_from_parquet
from kinroll.sources.store import Store

NOW = datetime(2026, 3, 1, 18)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the named table's schema; omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS[table_name], rows), SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), table_path(str(directory), name)
        )
    return str(directory)


def make_register(
    spark: SparkSession, directory: Path, **tables: Iterable[dict]
) -> Store:
    source_dir = write_tables(directory / "stored", **tables)
    paths = {
        table: table_path(source_dir, table.name)
        for table in TABLES
        if table.name in tables
    }
    return create_register_from_parquet(spark, str(directory / "register"), paths)


def parent(parent_id: int, **values) -> dict:
    defaults = dict(
        full_name=f"Parent {parent_id}",
        gender="Female",
        phone_number=f"00{parent_id}",
        is_active=True,
    )
    return {"parent_id": parent_id, **defaults, **values}


def child(child_id: int, parent_id: int, **values) -> dict:
    defaults = dict(full_name=f"Child {child_id}", age=5, gender="Male", is_active=True)
    return {"child_id": child_id, "parent_id": parent_id, **defaults, **values}


def visit(attendance_id: int, child_id: int, day: date = NOW.date(), **values) -> dict:
    defaults = dict(service_name="First Service", attendance_date=day, was_present=True)
    return {"attendance_id": attendance_id, "child_id": child_id, **defaults, **values}


def make_submission(
    response_id: int, phone: str | None, *children: tuple | None, **values
) -> dict:
    """Build a form submission; each child is (name, age, gender), or None for an empty slot."""
    defaults = dict(
        submitted="1/25/2026 9:00:00",
        your_name="A Parent",
        your_gender="Female",
        which_service="First Service",
    )
    return {
        "response_id": response_id,
        "your_phone": phone,
        **defaults,
        **_slots(children, "name age gender"),
        **values,
    }


def make_sheet_row(
    row_id: int, sheet: str, source_id: str | None, *children: tuple | None, **values
) -> dict:
    """Build a sheet row; each child is (name, age, gender, relationship, check-in), or None for an empty slot."""
    defaults = dict(
        workbook_name="book.xlsx",
        full_name="A Parent",
        gender="Female",
        phone_number=f"00{source_id}",
    )
    slots = _slots(children, "name age gender relationship check_in")
    return {
        "row_id": row_id,
        "sheet_name": f"{sheet} Service",
        "source_id": source_id,
        **defaults,
        **slots,
        **values,
    }


def _slots(children: Sequence[tuple | None], fields: str) -> dict:
    return {
        f"child{slot}_{field}": value
        for slot, cells in enumerate(children, start=1)
        for field, value in zip(fields.split(), cells or ())
    }


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_sheet_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Render rows as worksheet XML with inline strings; None omits the cell."""

    def render_cell(column: int, row: int, text: str) -> str:
        letters = (chr(ord("A") + column // 26 - 1) if column >= 26 else "") + chr(
            ord("A") + column % 26
        )
        return f'<c r="{letters}{row}" t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'

    return "".join(
        f'<row r="{row_number}">{"".join(render_cell(i, row_number, text) for i, text in enumerate(row) if text is not None)}</row>'
        for row_number, row in enumerate(rows, start=1)
    )


def make_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an .xlsx file from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""

    def render_relationships(targets: Mapping[str, str]) -> str:
        elements = (
            f'<Relationship Id="{target}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for target, rel_type in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    parts = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part}"/>' for name, part in parts.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr(
            "_rels/.rels", render_relationships({"xl/workbook.xml": "officeDocument"})
        )
        package.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{tabs}</sheets></workbook>',
        )
        targets = dict.fromkeys(parts.values(), "worksheet") | {
            "/xl/strings.xml": "sharedStrings"
        }
        package.writestr("xl/_rels/workbook.xml.rels", render_relationships(targets))
        package.writestr(
            "xl/strings.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for name, rows in sheets.items():
            package.writestr(
                f"xl/{parts[name]}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
    return buffer.getvalue()
