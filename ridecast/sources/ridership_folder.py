"""Read ridership CSV files of any size from a folder using Spark's built-in CSV reader."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.parsing import ISO_FORMATS, null_if_marker
from ridecast.schemas import InputError
from ridecast.sources.csv_text import split_fields, strip_byte_order_mark
from ridecast.sources.parsed import ParsedRecords
from ridecast.sources.ridership_files import COLUMNS, cast_records
from ridecast.storage.outputs import CSV_DIALECT

# Matches a line that ends inside a quoted field. Quotes in unquoted text are literal characters.
_QUOTED_TEXT_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A\uFEFF?+(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)


class _CsvLayout(NamedTuple):
    """Properties that files must share to be read in a single scan."""

    header: tuple[str, ...]
    has_quoted_line_breaks: bool

    @property
    def is_complete(self) -> bool:
        return set(COLUMNS) <= set(self.header)


def read_export_folder(
    spark: SparkSession, path: str, date_formats: Sequence[str] = ISO_FORMATS
) -> ParsedRecords:
    """Read typed records from a CSV file, folder or glob. Column order may differ between files.

    Large files are split across tasks, unless quoted line breaks make record boundaries ambiguous.
    Spark's reader does not number records, so ``record_id`` is a unique ID, not a row number.
    """
    paths_by_layout = _group_files_by_layout(spark, path)
    if not any(layout.is_complete for layout in paths_by_layout):
        raise InputError(f"No file in {path} has the columns {', '.join(COLUMNS)}")
    scans = (
        _read_files(spark, layout, paths) for layout, paths in paths_by_layout.items()
    )
    records = cast_records(reduce(DataFrame.unionByName, scans), date_formats)
    records_with_id = records.withColumn("record_id", F.monotonically_increasing_id())
    return ParsedRecords(
        records_with_id, COLUMNS, origin=("path",), position="record_id"
    )


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[_CsvLayout, list[str]]:
    """Scan the files as plain text and group their paths by CSV layout.

    One path per file is collected to the driver, as for any Spark scan.
    """
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:
        raise InputError(f"Input transport cannot be loaded from {path}") from error
    # A valid header must contain the date column name, so the text of other lines is discarded.
    layouts = (
        lines.where("value != ''")
        .withColumn(
            "left_open",
            F.col("value").contains('"')
            & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN),
        )
        .selectExpr(
            "_metadata.file_path AS uri",
            f"IF(contains(value, '{COLUMNS[0]}'), value, '') AS heading",
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS line",
            "left_open",
        )
        .groupBy("uri", "heading")
        .agg(F.min("line").alias("line"), F.max("left_open").alias("left_open"))
        .groupBy("uri")
        .agg(
            F.min_by("heading", "line").alias("heading"),
            F.max("left_open").alias("left_open"),
        )
        .select(
            "uri", split_fields(strip_byte_order_mark(F.col("heading"))), "left_open"
        )
    )
    paths_by_layout = defaultdict(list)
    for uri, header, is_multiline in layouts.collect():
        paths_by_layout[_CsvLayout(tuple(header), is_multiline)].append(
            _escape_glob(unquote(uri))
        )
    return paths_by_layout


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _read_files(spark: SparkSession, layout: _CsvLayout, paths: list[str]) -> DataFrame:
    """Read files that share a layout as string columns, in the format of ``parse_csv_records``."""
    header = layout.header
    fields = [f"field_{index}" for index in range(len(header))]
    records = (
        spark.read.schema(", ".join(f"{name} string" for name in (*fields, "uneven")))
        .options(columnNameOfCorruptRecord="uneven", **CSV_DIALECT)
        .csv(paths, multiLine=layout.has_quoted_line_breaks)
    )
    if layout.is_complete:
        reason = F.when(
            F.array_size(split_fields(F.col("uneven"))) > len(header), "extra_fields"
        )
        values = {
            name: null_if_marker(F.col(fields[header.index(name)])) for name in COLUMNS
        }
    else:
        reason = F.lit("missing_column")
        values = dict.fromkeys(COLUMNS, F.lit(None).cast("string"))
    return records.select(
        F.col("_metadata.file_path").alias("path"),
        F.coalesce("uneven", F.array_join(F.array(*fields), ",", "")).alias("raw"),
        reason.alias("reason"),
        *(value.alias(name) for name, value in values.items()),
    )
