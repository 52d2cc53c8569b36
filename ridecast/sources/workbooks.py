"""Parse XLSX workbooks from a binary column on the executors.

Only the cell values of the first sheet are read: no styles, formulas or legacy ``.xls``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Cell = str | float | None

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "reason": pa.string(),
        "row_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.float64()),
    }
)
_ROWS_PER_BATCH = 10_000


def parse_sheet_rows(files_df: DataFrame) -> DataFrame:
    """Return one row per sheet row below the header, keeping all input columns except ``content``.

    ``header``, ``texts`` and ``numbers`` are arrays indexed by sheet column. A workbook with no
    data rows yields one row with a null ``row_no``; its ``reason`` is ``unreadable`` if the
    workbook is corrupt.
    """
    metadata_schema = files_df.drop("content").schema
    metadata_cols = metadata_schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = (
                (file_index, row)
                for file_index, content in enumerate(batch["content"])
                for row in _decode_workbook(content.as_py())
            )
            while chunk := list(islice(decoded, _ROWS_PER_BATCH)):
                file_indices, rows = zip(*chunk)
                metadata = batch.select(metadata_cols).take(pa.array(file_indices))
                parsed = pa.RecordBatch.from_pylist(rows, _SHEET_ROW_SCHEMA)
                yield pa.record_batch(
                    metadata.columns + parsed.columns,
                    metadata_cols + _SHEET_ROW_SCHEMA.names,
                )

    return files_df.mapInArrow(
        decode_batches,
        StructType([*metadata_schema, *from_arrow_schema(_SHEET_ROW_SCHEMA)]),
    )


def explode_sheet_cells(df: DataFrame) -> DataFrame:
    """Explode ``parse_sheet_rows`` output to one row per non-empty cell, with its column header."""
    cells = df.select(
        "*", F.posexplode(F.arrays_zip("texts", "numbers")).alias("place", "cell")
    )
    return cells.where("cell.texts IS NOT NULL OR cell.numbers IS NOT NULL").selectExpr(
        "file_id",
        "row_no",
        "place + 1 AS column_no",
        "get(header, place) AS header",
        "cell.texts AS text_value",
        "cell.numbers AS number_value",
    )


def _decode_workbook(content: bytes) -> list[dict]:
    try:
        sheet = _read_first_sheet(content)
    except _CORRUPT_WORKBOOK_ERRORS:
        return [{"reason": "unreadable"}]
    header = _get_cells_of_type(sheet.pop(1, {}), str)
    rows = []
    for row_no, cells in sheet.items():
        texts = _get_cells_of_type(cells, str)
        numbers = _get_cells_of_type(cells, float)
        rows.append(
            {"row_no": row_no, "header": header, "texts": texts, "numbers": numbers}
        )
    return rows or [{"header": header}]


def _get_cells_of_type(row: dict[int, Cell], cell_type: type) -> list[Cell]:
    cells = (row.get(column) for column in range(1, max(row, default=0) + 1))
    return [cell if isinstance(cell, cell_type) else None for cell in cells]


def _read_first_sheet(content: bytes) -> dict[int, dict[int, Cell]]:
    """Return the non-empty cells of the first sheet, keyed by row and column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(target: str) -> ElementTree.Element:
            name = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
            return ElementTree.fromstring(archive.read(name))

        relationships = {
            rel.get("Id"): rel.attrib for rel in read_part("_rels/workbook.xml.rels")
        }
        first_sheet = read_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = (
            value for name, value in first_sheet.attrib.items() if name.endswith("}id")
        )
        rows = read_part(relationships[rel_id]["Target"]).iterfind(
            "{*}sheetData/{*}row"
        )
        shared_strings = [
            _extract_text(item)
            for rel in relationships.values()
            if rel["Type"].endswith("/sharedStrings")
            for item in read_part(rel["Target"]).iterfind("{*}si")
        ]

    sheet: dict[int, dict[int, Cell]] = {}
    row_no = 0
    for row in rows:
        row_no = _parse_row_number(row, row_no)
        column_no = 0
        for cell in row.iterfind("{*}c"):
            column_no = _parse_column_number(cell, column_no)
            value = _parse_cell_value(cell, shared_strings)
            if value not in (None, ""):
                sheet.setdefault(row_no, {})[column_no] = value
    return sheet


def _parse_row_number(row: ElementTree.Element, previous: int) -> int:
    number = int(row.get("r", previous + 1))
    if not 0 < number < 2**31:
        raise ValueError(f"Row {number} is outside the sheet")
    return number


def _parse_column_number(cell: ElementTree.Element, previous: int) -> int:
    """Parse the column number from a reference such as ``AB12``, defaulting to ``previous + 1``."""
    if "r" not in cell.attrib:
        return previous + 1
    (letters,) = re.findall(r"\A([A-Z]{1,3})\d", cell.attrib["r"])
    return sum(
        (ord(letter) - ord("A") + 1) * 26**n
        for n, letter in enumerate(reversed(letters))
    )


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    """Return a cell's string or numeric value, or None for boolean and error cells."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.iterfind("{*}is"))
    if not raw_value or cell_type in ("b", "e"):
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return float(raw_value) if cell_type == "n" else raw_value


def _extract_text(item: ElementTree.Element) -> str:
    """Return plain text or concatenated rich-text runs, excluding phonetic guides."""
    return "".join(
        run.text or "" for run in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )
