"""Check that streaming jobs match batch results when restarted between input files."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridecast.columns import PASSAGES
from ridecast.plans.ingest import scan_transport
from ridecast.plans.sql import load_query, inline_dependencies
from ridecast.schemas import INPUT_SCHEMAS
from ridecast.sources.tables import read_inputs, read_table
from ridecast.storage.change_log import ChangeLog
from ridecast.streaming import hourly, ridership, weather
from ridecast.streaming.runner import read_landing_stream
from tests.support import brute_force, network
from tests.support.compare import as_tuples, assert_same_rows, run_sql

FEED_FEATURES_SQL = inline_dependencies("""
-- uses: feed_panel, described_dates
SELECT * FROM feed_panel JOIN described_dates USING (date)""")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the landing directory and runs a job until caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, table_name: str, rows: list[tuple]):
        network.write_rows(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            table_name,
            rows,
        )
        return job(
            read_landing_stream(spark, str(landing_dir), table_name),
            str(tmp_path / "out"),
        ).finish()

    return write_and_run


def read_input_rows(data_dir: str, table_name: str) -> list[tuple]:
    return as_tuples(
        pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(INPUT_SCHEMAS[table_name])
        )
    )


def test_each_export_is_loaded_once(spark, deliver, data_dir):
    files = read_input_rows(data_dir, "transport_files")
    deliver(ridership.load_exports, "transport_files", files[::2])
    records_df = deliver(ridership.load_exports, "transport_files", files)
    accepted_df = scan_transport(spark, data_dir)
    assert_same_rows(records_df.drop("path"), accepted_df)
    expected = [
        (day, group.file_id.nunique(), len(group), int(group[PASSAGES].sum()))
        for day, group in accepted_df.toPandas().groupby("transition_date")
    ]
    assert_same_rows(ridership.summarize_records(records_df), expected)


def test_streaming_weather_upsert_matches_reference_sql(deliver, data_dir):
    rows = read_input_rows(data_dir, "weather_responses")
    deliver(weather.maintain_weather, "weather_responses", rows[1::2])
    actual_df = deliver(weather.maintain_weather, "weather_responses", rows[::2])
    assert_same_rows(actual_df, run_sql(data_dir, load_query("weather_upsert")))


def test_streaming_features_match_reference_sql(spark, deliver, data_dir):
    rows = sorted(read_input_rows(data_dir, "transport_hourly"), key=lambda row: row[1])
    inputs = read_inputs(spark, data_dir)

    def job(stream_df, output_dir):
        return hourly.maintain_features(
            stream_df, inputs.weather, inputs.calendars, output_dir
        )

    deliver(job, "transport_hourly", rows[:-4])
    actual_df = deliver(job, "transport_hourly", rows[-9:])
    assert_same_rows(actual_df, run_sql(data_dir, FEED_FEATURES_SQL))


def test_corrections_move_records_and_clear_alerts(spark, deliver, network_dir):
    history_df = read_table(spark, network_dir, "transport")
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)

    def job(stream_df, output_dir):
        return hourly.watch_low_days(stream_df, history_df, output_dir)

    def ingest_and_get_alerts(*versions):
        rows = [
            (
                record_id,
                datetime(2024, 3, 6, hour),
                day,
                *network.FARES[0],
                "ALFA",
                count,
            )
            for record_id, hour, day, count in versions
        ]
        alerts_df = deliver(job, "transport_hourly", rows)
        return sorted(as_tuples(alerts_df.select("date", "passages", "is_low")))

    assert ingest_and_get_alerts((1, 1, monday, 5000), (2, 5, tuesday, 10)) == [
        (monday, 5000, False),
        (tuesday, 10, True),
    ]
    assert ingest_and_get_alerts((1, 2, tuesday, 5000), (2, 4, monday, 99)) == [
        (tuesday, 5010, False)
    ]


def test_replayed_correction_is_applied_exactly_once(
    spark, deliver, network_dir, monkeypatch
):
    history_df = read_table(spark, network_dir, "transport")
    original_append = ChangeLog.append

    def ingest_and_get_passages(record_id: int, hour: int, count: int):
        received_at = datetime(2024, 3, 6, hour)
        row = (
            record_id,
            received_at,
            date(2024, 3, 4),
            *network.FARES[0],
            "ALFA",
            count,
        )
        job = partial(hourly.watch_low_days, history=history_df)
        alerts_df = deliver(
            lambda stream_df, output_dir: job(stream_df, folder=output_dir),
            "transport_hourly",
            [row],
        )
        return alerts_df.first().passages

    def append_and_fail(*args):
        original_append(*args)
        raise RuntimeError("stopped before the batch was acknowledged")

    assert ingest_and_get_passages(record_id=1, hour=1, count=100) == 100
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeLog, "append", append_and_fail)
        ingest_and_get_passages(record_id=1, hour=2, count=30)
    assert ingest_and_get_passages(record_id=2, hour=1, count=5) == 35


@pytest.mark.parametrize("history", [2, 3000])
def test_correction_writes_two_rows_regardless_of_table_size(
    spark, deliver, network_dir, tmp_path, history
):
    inputs = read_inputs(spark, network_dir)
    day = date(2024, 1, 3)

    def ingest_and_count_rows_per_file(*versions) -> dict:
        fare = network.FARES[0]
        rows = [
            (record_id, datetime(2024, 1, 4, hour), day, *fare, station, 7)
            for record_id, hour, station in versions
        ]
        job = partial(
            hourly.maintain_features, weather=inputs.weather, calendars=inputs.calendars
        )
        deliver(
            lambda stream_df, output_dir: job(stream_df, folder=output_dir),
            "transport_hourly",
            rows,
        )
        return {
            path: pq.read_metadata(path).num_rows
            for path in (tmp_path / "out").rglob("*.parquet")
        }

    counts_before = ingest_and_count_rows_per_file(
        *((i, 1, f"{i} STREET") for i in range(history))
    )
    counts_after = ingest_and_count_rows_per_file((0, 2, "1 STREET"))
    assert (
        counts_before.items() <= counts_after.items()
        and sum(counts_after.values()) == history + 2
    )


def test_forecasts_reuse_initial_models_after_restart(
    spark, deliver, data_dir, split_rows
):
    rows = read_input_rows(data_dir, "transport_hourly")
    inputs = read_inputs(spark, data_dir)

    def make_job(history):
        return lambda stream_df, output_dir: hourly.track_forecasts(
            stream_df, history, output_dir
        )

    deliver(make_job(inputs), "transport_hourly", rows[::2])
    inputs_without_history = inputs._replace(transport=inputs.transport.limit(0))
    actual_df = deliver(
        make_job(inputs_without_history), "transport_hourly", rows[1::2]
    )

    feed_features = run_sql(data_dir, FEED_FEATURES_SQL).to_pandas()
    assert_same_rows(
        actual_df, brute_force.expected_tracked_forecasts(split_rows, feed_features)
    )
