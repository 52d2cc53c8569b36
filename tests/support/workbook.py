"""Helpers for building minimal XLSX workbooks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with the given ``<row>`` elements in its first tab, stored as sheet2.xml."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="first" r:id="b"/><sheet name="second" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": _build_sheet_xml(_rows([["date"], [1]])),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def from_rows(rows: Sequence[Sequence]) -> bytes:
    """Build a workbook from rows of strings and numbers, omitting cells whose value is None."""
    return from_xml(_rows(rows))


def _build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _rows(rows: Sequence[Sequence]) -> str:
    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_cells(row_no: int, row: Sequence) -> str:
        return "".join(
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip("ABCDEFGH", row)
        )

    return "".join(
        f'<row r="{n}">{render_cells(n, row)}</row>'
        for n, row in enumerate(rows, start=1)
    )
