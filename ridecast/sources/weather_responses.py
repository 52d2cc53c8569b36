"""Parse saved weather API responses into daily entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.columns import MEASURES
from ridecast.functions.parsing import ISO_DATE, parse_date
from ridecast.sources.parsed import ParsedRecords

# Entries are read as VARIANT so that a malformed entry or field does not invalidate the others.
_WRAPPED_BODY_SCHEMA = "ARRAY<STRUCT<data: ARRAY<VARIANT>, end_of_body: BOOLEAN>>"
_SOURCE_COLUMNS = ("response_id", "range_id", "station", "fetched_at", "status")


def _parse_wrapped_body(body_column: str) -> Column:
    """Parse the body as the JSON array ``[body, sentinel]`` to detect trailing content.

    ``from_json`` stops after the first value and ignores anything that follows. The sentinel
    is the second and last element only if the body is exactly one complete JSON value.
    """
    wrapped_json = F.concat(F.lit("["), body_column, F.lit(',{"end_of_body":true}]'))
    return F.from_json(
        wrapped_json, _WRAPPED_BODY_SCHEMA, {"allowSingleQuotes": "false"}
    )


def _field_json(name: str) -> str:
    """Return a SQL expression that extracts a field of ``entry`` as JSON text.

    Strings, NaN and infinities are quoted, so only finite numbers can be cast to a numeric type.
    """
    return f"to_json(try_variant_get(entry, '$.{name}'))"


def parse_responses(responses: DataFrame) -> ParsedRecords:
    """Explode each response's ``data`` array into one row per entry, numbered by ``entry_no``.

    A whole response is rejected as ``failed_call`` (a status other than 200) or
    ``unreadable_body``, and a single entry as ``bad_date``. A measure that is not a finite number
    becomes null. Responses are not deduplicated.
    """
    bodies = responses.select(
        *_SOURCE_COLUMNS,
        "body",
        F.when(F.col("status") == 200, _parse_wrapped_body("body")).alias("wrapped"),
    ).selectExpr(
        *_SOURCE_COLUMNS,
        "IF(array_size(wrapped) = 2 AND wrapped[1].end_of_body, wrapped[0].data, NULL) AS data",
        "IF(data IS NULL, IF(status = 200, 'unreadable_body', 'failed_call'), NULL) AS failure",
        "IF(data IS NULL, body, NULL) AS failed_body",
    )
    entries = bodies.select(
        *_SOURCE_COLUMNS,
        "failure",
        "failed_body",
        F.posexplode_outer("data").alias("place", "entry"),
    ).withColumn(
        "datetime", parse_date(F.expr(_field_json("datetime")), [f'"{ISO_DATE}"'])
    )
    rows = entries.selectExpr(
        *_SOURCE_COLUMNS,
        "place + 1 AS entry_no",
        "datetime",
        *(f"try_cast({_field_json(name)} AS DOUBLE) AS {name}" for name in MEASURES),
        "coalesce(failure, IF(place >= 0 AND datetime IS NULL, 'bad_date', NULL)) AS reason",
        "IF(datetime IS NULL, coalesce(failed_body, to_json(entry)), NULL) AS raw",
    )
    return ParsedRecords(
        rows, ("datetime", *MEASURES), _SOURCE_COLUMNS, position="entry_no"
    )


def as_responses(files: DataFrame) -> DataFrame:
    """Convert a ``binaryFile`` scan of saved bodies into successful, network-wide responses."""
    return files.selectExpr(
        "xxhash64(path) AS response_id",
        "0L AS range_id",
        "'' AS station",
        "modificationTime AS fetched_at",
        "200 AS status",
        "CAST(content AS STRING) AS body",
    )
