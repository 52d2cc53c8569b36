import json
import os

from ridecast.cli import main
from ridecast.plans.catalog import JOBS
from ridecast.plans.locations import open_inputs
from ridecast.plans.sql import load_query
from ridecast.sources.tables import INPUT_NAMES
from tests.support import network
from tests.support.compare import assert_same_rows, run_sql


def test_forecast_from_csv_files_and_workbooks(spark, network_dir, tmp_path):
    tables = network.make_tables()
    output_dir = tmp_path / "out"
    (tmp_path / "exports").mkdir()
    for _, name, content in tables["transport_files"]:
        (tmp_path / "exports" / name).write_bytes(content.encode())
    args = ["--data", network_dir, "--transport", str(tmp_path / "exports")]
    for _, name, kind, content in tables["support_files"][:4]:
        (tmp_path / name).write_bytes(content)
        args += [f"--{kind}", str(tmp_path / name)]
    args += "--stations ALFA NOWHERE --models linear --test-size 7 --archive".split()
    args += "--numeric temperature --categorical day_of_week product_kind".split()

    assert main(["forecast", "--output", str(output_dir), *args]) == 0
    status_df = spark.read.parquet(f"{output_dir}/pairs").select("station", "status")
    assert_same_rows(status_df, [("ALFA", "ok"), ("NOWHERE", "no_data")])
    assert len(list(output_dir.glob("metrics/run_id=1/*.csv"))) == 1
    assert spark.read.parquet(f"{output_dir}/archive/daily").count() == 7
    assert not spark.read.parquet(f"{output_dir}/quarantine/transport").isEmpty()


def test_weather_uses_latest_saved_response(spark, network_dir, tmp_path):
    responses = [
        {"data": [{"datetime": "2023-05-01", "temp": temp}]} for temp in (1, 2)
    ]
    for age, response in enumerate([*responses, {"error": "quota"}]):
        (tmp_path / f"{age}.json").write_text(json.dumps(response, indent=1))
        os.utime(tmp_path / f"{age}.json", (0, 1000 - age))
    locations = {name: f"{network_dir}/{name}.parquet" for name in INPUT_NAMES}
    inputs = open_inputs(
        spark, locations | {"weather": f"{tmp_path}/*.json"}, str(tmp_path)
    )
    assert_same_rows(
        inputs.weather.select("datetime", "temp"), [(network.DAYS[0], 1.0)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/weather")
    assert_same_rows(rejected_df.select("reason"), [("unreadable_body",)])


def test_missing_input_fails_without_writing_output(
    spark, network_dir, tmp_path, capsys
):
    args = ["--data", network_dir, "--school", f"{tmp_path}/absent.xlsx"]
    assert main(["forecast", "--output", f"{tmp_path}/out", *args]) == 1
    assert "school" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_run_writes_job_output(spark, network_dir, tmp_path):
    (tmp_path / "usual.args").write_text(f"# Shared settings\n--data '{network_dir}'\n")
    assert (
        main(
            ["run", "iqr_fences", f"@{tmp_path}/usual.args", "--output", str(tmp_path)]
        )
        == 0
    )
    expected = run_sql(network_dir, load_query("iqr_fences"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/iqr_fences"), expected)


def test_run_passes_options_to_job(spark, network_dir, tmp_path):
    command = [
        "run",
        "forecast_next_days",
        "--data",
        network_dir,
        "--output",
        str(tmp_path),
    ]
    assert main([*command, "--set", "days=2"]) == 1
    assert main([*command, "--set", "horizon=2", "model=decision_tree"]) == 0
    alfa_rows = (
        spark.read.parquet(f"{tmp_path}/forecasts").where("station = 'ALFA'").collect()
    )
    assert sorted((row.date - network.DAYS[-1]).days for row in alfa_rows) == [1, 2]
    assert all(2500 < row.forecast < 4000 for row in alfa_rows)


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
