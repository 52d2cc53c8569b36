"""Read Parquet input tables, stored as one ``<name>.parquet`` per input in a data folder."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ridecast.schemas import InputError, conform_to_schema
from ridecast.session import run_concurrently


class Calendars(NamedTuple):
    """The four event calendars."""

    holidays: DataFrame
    football: DataFrame
    school: DataFrame
    ramadan: DataFrame


class Inputs(NamedTuple):
    """The input tables used to build the feature table."""

    transport: DataFrame
    weather: DataFrame
    calendars: Calendars


INPUT_NAMES = ("transport", "weather", *Calendars._fields)


def read_parquet_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read input ``name`` from a Parquet file or folder and validate its schema."""
    try:
        df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"Input {name} cannot be loaded from {path}") from error
    return conform_to_schema(df, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_input(spark, f"{data_dir}/{name}.parquet", name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Open several inputs up front, so an invalid one fails the job before anything is written."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_calendars(spark: SparkSession, data_dir: str) -> Calendars:
    return Calendars(*read_tables(spark, data_dir, *Calendars._fields))


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    transport, weather, *calendars = read_tables(spark, data_dir, *INPUT_NAMES)
    return Inputs(transport, weather, Calendars(*calendars))
