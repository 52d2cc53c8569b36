"""Read the six input datasets, each with its own location and format."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators.weather import newest_entries
from ridecast.session import run_concurrently
from ridecast.sources.parsed import ParsedRecords
from ridecast.sources.ridership_folder import read_export_folder
from ridecast.sources.support_files import (
    as_support_files,
    parse_calendar_files,
    parse_weather_files,
    read_binary_files,
    split_calendars,
)
from ridecast.sources.tables import INPUT_NAMES, Calendars, Inputs, read_parquet_input
from ridecast.sources.weather_responses import as_responses, parse_responses


def open_inputs(
    spark: SparkSession, locations: Mapping[str, str], folder: str
) -> Inputs:
    """Read each input from its location, quarantining rejected records in ``folder``.

    Paths ending in ``.parquet`` are read as tables, and a weather path ending in ``.json`` as saved
    API responses. Any other path is a file, folder or glob of CSV files or, for calendars,
    workbooks. All sources are opened before anything is written.
    """
    sources = {name: _read_source(spark, name, locations[name]) for name in INPUT_NAMES}
    transport, weather, *calendars = run_concurrently(
        spark,
        *(
            partial(_get_valid_records, name, source, folder)
            for name, source in sources.items()
        ),
    )
    return Inputs(transport, weather, Calendars(*calendars))


def _read_source(
    spark: SparkSession, name: str, path: str
) -> DataFrame | ParsedRecords:
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet_input(spark, path, name)
    if name == "transport":
        return read_export_folder(spark, path)
    files = read_binary_files(spark, path, name)
    if name != "weather":
        return parse_calendar_files(as_support_files(files, name))
    if path.endswith(".json"):
        return parse_responses(as_responses(files))
    return parse_weather_files(as_support_files(files, name))


def _get_valid_records(
    name: str, source: DataFrame | ParsedRecords, folder: str
) -> DataFrame:
    if not isinstance(source, ParsedRecords):
        return source
    records = source.quarantine(f"{folder}/quarantine/{name}")
    if name in Calendars._fields:
        return getattr(split_calendars(records), name)
    return newest_entries(records) if "fetched_at" in records.columns else records
