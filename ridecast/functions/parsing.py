"""Strict parsers for string columns. Each returns null for invalid input."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and dataframe tools use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

ISO_DATE = "yyyy-MM-dd"
ISO_FORMATS = (ISO_DATE, "yyyy-MM-dd HH:mm:ss")
KNOWN_FORMATS = (*ISO_FORMATS, "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")

_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def null_if_marker(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def null_if_non_finite(number: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above all numbers."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_date(text: Column, formats: Sequence[str] = ISO_FORMATS) -> Column:
    """Parse a valid date from a string that fully matches one of the fixed-width ``formats``.

    Any time component is validated and then dropped. Unlike ``to_date``, this is independent of
    the session time zone and parser policy.
    """
    return F.coalesce(
        *(_parse_one_format(text, date_format) for date_format in formats)
    )


def _parse_one_format(text: Column, date_format: str) -> Column:
    pattern = re.sub(
        "|".join(_DATE_FIELD_PATTERNS),
        lambda m: _DATE_FIELD_PATTERNS[m[0]],
        re.escape(date_format),
    )
    fields = (ISO_DATE,) if ISO_DATE in date_format else ("yyyy", "MM", "dd")
    parts = (
        F.substring(text, date_format.index(field) + 1, len(field)) for field in fields
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.concat_ws("-", *parts).try_cast("date")
    )


def parse_count(text: Column) -> Column:
    """Parse an integer of up to 18 digits, allowing a trailing ``.0`` from float exports."""
    return F.when(
        text.rlike(r"\A-?\d{1,18}(?:\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    pattern = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
    return F.when(text.rlike(pattern), null_if_non_finite(text.try_cast("double")))


def spreadsheet_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, or null if outside years 1 to 9999."""
    in_range = (serial > -693_594) & (serial < 2_958_466)
    return F.when(
        in_range, F.date_add(F.expr("DATE '1899-12-30'"), serial.try_cast("int"))
    )
