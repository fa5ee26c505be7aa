"""Extract raw cell values from a zipped workbook. Casting and validation are done in Spark."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Maximum number of columns per sheet in the XLSX format.
MAX_COLUMNS = 16_384


class SheetRow(NamedTuple):
    """A non-empty row. Empty cells are None, and numbers are plain decimal strings."""

    row_no: int
    cells: list[str | None]
    is_number: list[bool]


def read_sheets(archive: bytes) -> Iterator[tuple[str, Iterator[SheetRow]]]:
    """Yield the name and rows of each sheet in the archive's first workbook."""
    outer_zip = zipfile.ZipFile(io.BytesIO(archive))
    members = [
        member for member in outer_zip.infolist() if member.filename.endswith(".xlsx")
    ]
    if not members:
        raise ValueError("the archive holds no workbook")
    workbook = zipfile.ZipFile(io.BytesIO(outer_zip.read(members[0])))

    shared_strings, parts = [], {}
    for rel in _iter_elements(workbook, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(workbook, part, "si")
            ]

    for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        attributes = {_local_name(name): value for name, value in sheet.items()}
        yield attributes["name"], _iter_rows(
            workbook, parts[attributes["id"]], shared_strings
        )


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[Element]:
    """Stream a part's matching elements, clearing each to avoid holding a full sheet in memory."""
    suffix = "}" + tag_name
    with workbook.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _iter_rows(
    workbook: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_no = 0
    for row in _iter_elements(workbook, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, is_number = [], []
        for cell in row:
            num_skipped = _column_index(cell.get("r", "")) - len(cells)
            cell_type = cell.get("t", "n")
            cells += [None] * num_skipped + [
                _cell_value(cell, cell_type, shared_strings) or None
            ]
            is_number += [False] * num_skipped + [cell_type == "n"]
        if any(cells):
            yield SheetRow(row_no, cells, is_number)


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as ``AB12``."""
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if column_no > MAX_COLUMNS:
        raise ValueError(f"no sheet has a cell {cell_ref}")
    return column_no - 1


def _cell_value(cell: Element, cell_type: str, shared_strings: list[str]) -> str | None:
    if cell_type == "inlineStr":
        return _extract_text(cell)
    raw_value = cell.findtext(cell.tag.removesuffix("c") + "v")
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE"
    if raw_value and cell_type == "n" and not raw_value.isdigit():
        return format(Decimal(repr(float(raw_value))).normalize(), "f")
    return raw_value


def _extract_text(element: Element) -> str:
    """Extract plain text or concatenated rich text runs, excluding phonetic guides."""
    name = _local_name(element.tag)
    if name == "t":
        return element.text or ""
    return "" if name == "rPh" else "".join(map(_extract_text, element))
