"""Cell text parser for .xlsx files (ECMA-376). It runs on executors, so it must not import from kinroll."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt workbook.
WORKBOOK_READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPE_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def iter_data_rows(
    content: bytes, headers: Sequence[Sequence[str]]
) -> Iterator[tuple[int, int, str, list]]:
    """Yield ``(sheet_index, row_index, sheet_name, cells)`` for every non-empty row below a sheet's header row.

    There is one cell per list of aliases in ``headers``; it is None if the sheet has none of those aliases.
    """
    with ZipFile(io.BytesIO(content)) as package:
        workbook = _read_relationships(package, "", "Type")["officeDocument"]
        parts = _read_relationships(package, workbook, "Id")
        strings_part = _read_relationships(package, workbook, "Type").get(
            "sharedStrings"
        )
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(package, strings_part, "si")
            ]
            if strings_part
            else []
        )
        for sheet_index, sheet in enumerate(
            _iter_elements(package, workbook, "sheet"), start=1
        ):
            sheet_part = parts[
                {_local_name(name): value for name, value in sheet.items()}["id"]
            ]
            column_indices: list[int | None] = [None] * len(headers)
            for row_index, cells in _rows(package, sheet_part, shared_strings):
                if row_index == 1:
                    header_index = {
                        text: column
                        for column, text in sorted(cells.items(), reverse=True)
                    }
                    column_indices = [
                        next(
                            (header_index[h] for h in aliases if h in header_index),
                            None,
                        )
                        for aliases in headers
                    ]
                elif any(cells.values()):
                    aligned_cells = [
                        None if column is None else cells.get(column, "")
                        for column in column_indices
                    ]
                    yield sheet_index, row_index, sheet.attrib["name"], aligned_cells


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(
    package: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of an XML part, clearing each one after use to limit memory usage."""
    suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(package: ZipFile, owner: str, by: str) -> dict[str, str]:
    """Return the relationship targets of the part ``owner``, keyed by ``Id`` or by the last segment of ``Type``."""
    directory, name = posixpath.split(owner)
    targets = {}
    for rel in _iter_elements(
        package, posixpath.join(directory, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(posixpath.join(directory, rel.attrib["Target"]))
        targets[
            posixpath.basename(rel.attrib[by]) if by == "Type" else rel.attrib[by]
        ] = target.lstrip("/")
    return targets


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _rows(
    package: ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    row_index = 0
    for row in _iter_elements(package, part, "row"):
        row_index = int(row.get("r", row_index + 1))
        column = 0
        cells = {}
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            for value in cell:
                if value.tag.endswith("}is"):
                    cells[column] = _extract_text(value)
                elif value.tag.endswith("}v") and value.text:
                    cells[column] = (
                        shared_strings[int(value.text)]
                        if cell.get("t") == "s"
                        else value.text
                    )
        yield row_index, cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
