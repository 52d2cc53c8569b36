"""Storage for the latest weather record per station and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.columns import MEASURES
from ridecast.operators.weather import newest_entries
from ridecast.session import run_concurrently
from ridecast.sources.weather_responses import parse_responses
from ridecast.storage.change_log import ChangeLog
from ridecast.storage.outputs import write_table

_SCHEMA = {
    "station": "string",
    "datetime": "date",
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
    "entry_no": "int",
    **dict.fromkeys(MEASURES, "double"),
}


class WeatherStore:
    """A weather table that uses fetch metadata to tolerate out-of-order and duplicate batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._table = ChangeLog(
            spark, f"{folder}/station_weather", _SCHEMA, newest_entries
        )

    def merge(self, responses: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw responses and quarantine the invalid ones."""
        parsed = parse_responses(responses).materialized(self._spark)
        latest_df = newest_entries(parsed.accepted)
        quarantine_path = f"{self._folder}/quarantine/responses/batch={batch_id}"
        run_concurrently(
            self._spark,
            lambda: write_table(parsed.rejected.distinct(), quarantine_path),
            lambda: self._table.append(latest_df, self._table.next_batch()),
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "station", "datetime", "response_id", *MEASURES
        )
