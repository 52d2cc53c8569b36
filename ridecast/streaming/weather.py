"""Streaming ingestion of weather service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridecast.session import spread
from ridecast.storage.weather_store import WeatherStore
from ridecast.streaming.runner import StreamJob, start


def maintain_weather(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain the latest weather record per station and day from a stream of responses."""
    weather_store = WeatherStore(responses.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        weather_store.merge(spread(batch_df), batch_id)

    return StreamJob(start(responses, folder, write_batch, every), weather_store.read)
