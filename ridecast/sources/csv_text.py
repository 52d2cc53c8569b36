"""Parse CSV files stored in a string column, resolving fields by header name.

Spark's CSV reader applies a schema by position, cannot number records and does not read from a
column. Exports with varying column orders are therefore parsed with these expressions,
which need no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.parsing import null_if_marker

# A field is an optional quoted part (quotes escaped by doubling), then text up to the delimiter.
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith("\N{BOM}"), F.substr(text, F.lit(2))).otherwise(text)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    # Strip the opening quote, unescape doubled quotes and drop unpaired ones.
    unquoted = F.regexp_replace(field, r'\A"|"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def find_header_positions(
    header: Column | str, header_names: Mapping[str, Column]
) -> Column:
    """Return each name's first 1-based position in the header: 0 if absent, null if not needed."""
    return F.array(*(F.array_position(header, name) for name in header_names.values()))


def value_at(array_column: str, index: int) -> Column:
    """Return the element of ``array_column`` at the 1-based position in ``positions[index]``."""
    return F.expr(f"get({array_column}, CAST(positions[{index}] AS INT) - 1)")


def parse_csv_records(
    files: DataFrame, header_names: Mapping[str, Column]
) -> DataFrame:
    """Parse each file's ``content`` (null if undecodable) into one row per record.

    ``header_names`` maps each output column to its name in the CSV header; a null name means the
    column is not required for that file. Missing-value markers become null. The other columns of
    ``files`` are kept, and ``record_no``, the ``raw`` record and a rejection ``reason`` are added.
    The reason is ``unreadable``, ``empty``, ``missing_column``, ``extra_fields`` or null.
    """
    source_columns = [name for name in files.columns if name != "content"]
    lines = F.regexp_extract_all(
        strip_byte_order_mark(F.col("content")), F.lit(_RECORD_PATTERN), 0
    )
    files_with_header = (
        files.select(*source_columns, lines.alias("lines"))
        .withColumn("header", split_fields(F.get("lines", 0)))
        .withColumn("positions", find_header_positions("header", header_names))
        .selectExpr(
            *source_columns, "lines", "positions", "array_size(header) AS width"
        )
        .withColumn(
            "reason",
            F.expr("""CASE WHEN lines IS NULL THEN 'unreadable'
                        WHEN width IS NULL THEN 'empty'
                        WHEN array_contains(positions, 0) THEN 'missing_column' END"""),
        )
    )
    records = files_with_header.selectExpr(
        *source_columns,
        "positions",
        "width",
        "reason",
        "posexplode_outer(slice(lines, 2, array_size(lines))) AS (place, raw)",
    ).withColumn("fields", split_fields(F.col("raw")))
    return records.select(
        *source_columns,
        F.expr("place + 1L AS record_no"),
        "raw",
        F.expr(
            "coalesce(reason, IF(array_size(fields) > width, 'extra_fields', NULL)) AS reason"
        ),
        *(
            null_if_marker(value_at("fields", i)).alias(name)
            for i, name in enumerate(header_names)
        ),
    )
