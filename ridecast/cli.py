"""Transit demand analytics and forecasting on Apache Spark."""

from __future__ import annotations

import inspect
import json
import logging
import shlex
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridecast.columns import ALL_FEATURES
from ridecast.functions.parsing import ISO_FORMATS, KNOWN_FORMATS
from ridecast.models.catalog import MODELS, DEFAULT_MODELS
from ridecast.models.fits import SEED
from ridecast.operators.split import TEST_SIZE
from ridecast.plans.catalog import JOBS
from ridecast.plans.ingest import load_export_folder
from ridecast.plans.locations import open_inputs
from ridecast.plans.options import DEFAULT_OPTIONS, RunOptions
from ridecast.plans.runs import archive_runs, backtest_runs, save_metrics
from ridecast.plans.stored_models import score_feed, train_models
from ridecast.schemas import INPUT_SCHEMAS, InputError, to_ddl
from ridecast.session import build_session
from ridecast.sources.tables import (
    INPUT_NAMES,
    read_calendars,
    read_inputs,
    read_parquet_input,
    read_table,
)
from ridecast.storage.outputs import write_table
from ridecast.streaming import hourly, ridership, weather
from ridecast.streaming.runner import StreamJob, read_landing_stream

# Stream name -> input dataset read from its landing directory.
_STREAM_INPUTS = {
    "panel": "transport",
    "exports": "transport_files",
    "weather": "weather_responses",
    "features": "transport_hourly",
    "alerts": "transport_hourly",
    "forecasts": "transport_hourly",
}
_DATA_HELP = "folder with one <name>.parquet table per input"
_OUTPUT_HELP = "folder to write to"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if an input cannot be loaded."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridecast").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ridecast",
        description=__doc__,
        epilog="@FILE stands for the arguments that are written in FILE.",
        fromfile_prefix_chars="@",
    )
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_forecast_arguments(add_command("forecast", _run_forecast))
    _add_model_arguments(add_command("train", _run_training))
    _add_model_arguments(add_command("score", _score))
    add_command("jobs", _list_jobs)
    _add_job_arguments(add_command("run", _run_job))
    _add_load_arguments(add_command("load", _run_load))
    _add_stream_arguments(add_command("stream", _run_stream))
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _add_forecast_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    parser.add_argument("--data", help=_DATA_HELP)
    for name in INPUT_NAMES:
        parser.add_argument(
            f"--{name}", metavar="PATH", help="this input's own location"
        )
    parser.add_argument(
        "--model-settings", metavar="PATH", help="Parquet table of runs"
    )
    feature_group = parser.add_argument_group(
        "the feature table, and what the models learn from"
    )
    feature_group.add_argument(
        "--entrance-words", nargs="*", help="words to drop from station labels"
    )
    feature_group.add_argument(
        "--products", nargs="+", help="the fare products that count"
    )
    feature_group.add_argument(
        "--iqr-factor", type=float, help="how far below the quartile a low day lies"
    )
    feature_group.add_argument(
        "--teams", nargs="*", help="home teams to flag, in plain lower-case letters"
    )
    for kind, names in vars(ALL_FEATURES).items():
        feature_group.add_argument(
            f"--{kind}", nargs="+", metavar="NAME", help=f"usually {', '.join(names)}"
        )
    parser.add_argument(
        "--archive", action="store_true", help="also keep the daily forecasts"
    )
    run_group = parser.add_argument_group("a single run, instead of the table of runs")
    run_group.add_argument("--stations", nargs="+")
    run_group.add_argument(
        "--models", nargs="+", default=DEFAULT_MODELS, choices=MODELS
    )
    run_group.add_argument(
        "--test-size", type=int, default=TEST_SIZE, help="dates to hold out"
    )
    run_group.add_argument("--seed", type=int, default=SEED, dest="random_state")
    run_group.add_argument("--run-id", type=int, default=1)


def _run_forecast(arguments: Namespace) -> None:
    """Backtest stations with models, and save the metrics."""
    input_paths = {name: _table_path(arguments, name) for name in INPUT_NAMES}
    overrides = {name: getattr(arguments, name) for name in vars(DEFAULT_OPTIONS)}
    options = RunOptions(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    spark = _get_spark_session()
    output_dir = arguments.output
    settings_df = _build_settings_df(spark, arguments)
    results = backtest_runs(
        open_inputs(spark, input_paths, output_dir), settings_df, output_dir, options
    )
    metrics_df = save_metrics(results, settings_df, output_dir)
    metrics_df.orderBy("run_id", "station", "model").show(100, truncate=False)
    if arguments.archive:
        archive_runs(results, settings_df, output_dir)


def _table_path(arguments: Namespace, name: str) -> str:
    if explicit_path := getattr(arguments, name):
        return explicit_path
    if not arguments.data:
        raise InputError(f"Give --data or --{name.replace('_', '-')}")
    return f"{arguments.data}/{name}.parquet"


def _build_settings_df(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if not arguments.stations:
        return read_parquet_input(
            spark, _table_path(arguments, "model_settings"), "model_settings"
        )
    schema = INPUT_SCHEMAS["model_settings"]
    return spark.createDataFrame(
        [[getattr(arguments, name) for name in schema]], to_ddl(schema)
    )


def _add_model_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--output", required=True, help="folder of the models and predictions"
    )
    parser.add_argument("--models", nargs="+", default=tuple(MODELS), choices=MODELS)


def _run_training(arguments: Namespace) -> None:
    """Tune, fit and store models for every station."""
    results_df = train_models(
        _get_spark_session(), arguments.data, arguments.output, arguments.models
    )
    results_df.groupBy("model", "status").count().orderBy("model", "status").show(100)


def _score(arguments: Namespace) -> None:
    """Predict the days of the hourly feed with the stored models."""
    score_feed(
        _get_spark_session(), arguments.data, arguments.output, arguments.models
    ).show()


def _list_jobs(_: Namespace) -> None:
    """List the jobs that can be run, and what each does."""
    width = max(map(len, JOBS))
    lines = (
        f"{name:{width}}  {job.__doc__.splitlines()[0]}\n" for name, job in JOBS.items()
    )
    sys.stdout.write("".join(lines))


def _add_job_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command 'jobs'"
    )
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        type=_parse_job_option,
        metavar="NAME=VALUE",
        help="the job's own options, such as horizon=28 model=random_forest",
    )


def _parse_job_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_job(arguments: Namespace) -> None:
    """Run one job, and store what it returns as a Parquet table named after it."""
    job = JOBS[arguments.job]
    options = dict(arguments.set)
    job_params = inspect.signature(job).parameters
    if unknown_options := options.keys() - job_params.keys():
        raise InputError(
            f"{arguments.job} has no option {', '.join(sorted(unknown_options))}"
        )
    if "output_dir" in job_params:
        options["output_dir"] = arguments.output
    if "options" in options:
        options["options"] = RunOptions(**options["options"])
    result_df = job(_get_spark_session(), arguments.data, **options)
    write_table(result_df, f"{arguments.output}/{arguments.job}").show()


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("csv", help="ridership CSV file or folder")
    parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    parser.add_argument(
        "--date-formats",
        nargs="+",
        default=ISO_FORMATS,
        choices=KNOWN_FORMATS,
        metavar="FORMAT",
    )


def _run_load(arguments: Namespace) -> None:
    """Load ridership CSV files into the table transport.parquet, replacing their months."""
    months_df = load_export_folder(
        _get_spark_session(), arguments.csv, arguments.output, arguments.date_formats
    )
    months_df.orderBy("month").show(100)


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=_STREAM_INPUTS, help="what to keep current")
    parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    parser.add_argument(
        "--data", help=f"{_DATA_HELP}, for the streams of the hourly feed"
    )
    parser.add_argument(
        "--every", help="keep running and poll at this interval, e.g. '1 minute'"
    )
    parser.add_argument("--files-per-batch", type=int)


def _run_stream(arguments: Namespace) -> None:
    """Keep a stored table current from the files that land in a folder."""
    _start_stream(_get_spark_session(), arguments).finish().show()


def _start_stream(spark: SparkSession, arguments: Namespace) -> StreamJob:
    input_name = _STREAM_INPUTS[arguments.table]
    data_dir = arguments.data
    if input_name == "transport_hourly" and not data_dir:
        raise InputError("The streams of the hourly feed need --data")
    stream_df = read_landing_stream(
        spark, arguments.landing, input_name, arguments.files_per_batch
    )
    sink_options = {"folder": arguments.output, "every": arguments.every}
    match arguments.table:
        case "panel":
            return ridership.maintain_panel(stream_df, **sink_options)
        case "exports":
            return ridership.load_exports(stream_df, **sink_options)
        case "weather":
            return weather.maintain_weather(stream_df, **sink_options)
        case "features":
            weather_df = read_table(spark, data_dir, "weather")
            calendars = read_calendars(spark, data_dir)
            return hourly.maintain_features(
                stream_df, weather_df, calendars, **sink_options
            )
        case "alerts":
            return hourly.watch_low_days(
                stream_df, read_table(spark, data_dir, "transport"), **sink_options
            )
        case _:
            return hourly.track_forecasts(
                stream_df, read_inputs(spark, data_dir), **sink_options
            )
