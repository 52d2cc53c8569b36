"""Service responses. All bodies, the broken ones included, are made up for the tests."""

from datetime import date, datetime

from ridecast.plans.sql import load_query
from ridecast.schemas import INPUT_SCHEMAS, to_ddl
from ridecast.sources.weather_responses import parse_responses
from ridecast.storage.weather_store import WeatherStore
from tests.support import network
from tests.support.compare import assert_same_rows, run_sql

SCHEMA = to_ddl(INPUT_SCHEMAS["weather_responses"])


def parse_response_bodies(spark, *bodies):
    rows = [
        (i, 1, "ALFA", datetime(2024, 1, 1), 200, body) for i, body in enumerate(bodies)
    ]
    return parse_responses(spark.createDataFrame(rows, SCHEMA))


def test_body_must_be_single_json_object_with_data_array(spark):
    valid_body = '{"data": [{"datetime": "2024-01-01"}]}'
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + " x",
        valid_body + "]",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body.replace("data", "Data"),
        '{"data": {}}',
        '{"data": "[]"}',
        '{"data": null}',
    ]
    actual_df = parse_response_bodies(spark, *invalid_bodies).rows.select(
        "response_id", "reason", "raw"
    )
    assert_same_rows(
        actual_df,
        [(i, "unreadable_body", body) for i, body in enumerate(invalid_bodies)],
    )


def test_malformed_entry_or_field_does_not_affect_valid_data(spark):
    body = r"""
        {"note": {"data": 1}, "data": [
            null, 5, [], "{\"datetime\": \"2024-01-01\"}",
            {"datetime": "2024-01-01 00:00:00"}, {"datetime": 20240101}, {"Datetime": "2024-01-01"},
            {"snow": -1e-1, "clouds": [1], "rh": true, "temp": "7", "wind_spd": 1e999,
             "precip": 3, "datetime": "2024-01-02", "extra": {}}
        ]} """
    parsed = parse_response_bodies(spark, body)
    accepted_df = parsed.accepted.select("entry_no", *INPUT_SCHEMAS["weather"])
    assert_same_rows(
        accepted_df, [(8, date(2024, 1, 2), 3.0, None, None, None, None, -0.1)]
    )
    assert_same_rows(parsed.rejected.select("entry_no"), [(i,) for i in range(1, 8)])


def test_merge_handles_out_of_order_and_duplicate_batches(spark, network_dir, tmp_path):
    responses = network.make_tables()["weather_responses"]
    store = WeatherStore(spark, str(tmp_path))
    for batch_id, batch in enumerate([responses[2:3], responses[:2], [], responses]):
        store.merge(spark.createDataFrame(batch, SCHEMA), batch_id)
    assert_same_rows(store.read(), run_sql(network_dir, load_query("weather_upsert")))
