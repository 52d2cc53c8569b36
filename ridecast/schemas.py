"""Schema definitions for inputs and stored tables, and input schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ridecast.columns import (
    DATE_PARTS,
    ENTRANCE,
    FARE,
    FLAGS,
    MEASURES,
    PASSAGES,
    WEATHER,
)

Schema = Mapping[str, str]

_FARE_SCHEMA = dict.fromkeys(FARE, "string")
_RIDERSHIP_SCHEMA = {
    "transition_date": "date",
    **_FARE_SCHEMA,
    ENTRANCE: "string",
    PASSAGES: "bigint",
}

INPUT_SCHEMAS: dict[str, Schema] = {
    "transport": _RIDERSHIP_SCHEMA,
    "transport_hourly": {
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        **_RIDERSHIP_SCHEMA,
    },
    "transport_files": {"file_id": "bigint", "path": "string", "content": "string"},
    "support_files": {
        "file_id": "bigint",
        "path": "string",
        "kind": "string",
        "content": "binary",
    },
    "weather": {"datetime": "date", **dict.fromkeys(MEASURES, "double")},
    "holidays": {"date": "date"},
    "football": {"date": "date", "home": "string", "away": "string"},
    "school": {"start_date": "date", "end_date": "date"},
    "ramadan": {"date": "date"},
    "weather_ranges": {
        "range_id": "bigint",
        "station": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "weather_responses": {
        "response_id": "bigint",
        "range_id": "bigint",
        "station": "string",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    "model_settings": {
        "run_id": "bigint",
        "stations": "array<string>",
        "models": "array<string>",
        "test_size": "int",
        "random_state": "int",
    },
}

PANEL_SCHEMA: Schema = {
    "date": "date",
    **_FARE_SCHEMA,
    "station": "string",
    PASSAGES: "bigint",
}
FEATURES_SCHEMA: Schema = {
    **PANEL_SCHEMA,
    **dict.fromkeys(WEATHER, "double"),
    **dict.fromkeys((*FLAGS, *DATE_PARTS), "int"),
}

# Declared type -> other source types that are cast to it instead of being rejected.
_CASTABLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}


class InputError(ValueError):
    """Raised when an input cannot be loaded or fails schema validation."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of input ``name``, or raise with all schema errors."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, dtype in INPUT_SCHEMAS[name].items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column] != dtype and actual_types[
            column
        ] not in _CASTABLE_TYPES.get(dtype, ()):
            errors.append(f"column {column} is {actual_types[column]}, not {dtype}")
    if errors:
        raise InputError(f"Input {name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in INPUT_SCHEMAS[name].items()
        )
    )
