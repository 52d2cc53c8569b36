"""Tests for CSV ingestion, using Python's csv module as the reference parser."""

import csv
import io
import math
import random
import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridecast.functions.parsing import NULL_MARKERS
from ridecast.plans import ingest
from ridecast.schemas import INPUT_SCHEMAS, InputError, to_ddl
from ridecast.session import settings
from ridecast.sources.csv_text import parse_csv_records
from ridecast.sources.ridership_files import COLUMNS
from ridecast.sources.ridership_folder import read_export_folder
from ridecast.storage.outputs import write_csv
from tests.support import network
from tests.support.compare import as_tuples, assert_same_rows

STRPTIME_FORMATS = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "yyyy/MM/dd": "%Y/%m/%d",
    "MM/dd/yyyy": "%m/%d/%Y",
    "dd.MM.yyyy": "%d.%m.%Y",
}


def split(text: str) -> tuple[list, list]:
    lines = io.StringIO(text.removeprefix("\N{BOM}"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, records


def field(header: list, record: list, name: str) -> str | None:
    (text,) = record[header.index(name) :][:1] or [""]
    return None if text in NULL_MARKERS else text


def parse_date(text: str | None, *formats: str) -> date | None:
    for fmt in formats or list(STRPTIME_FORMATS)[:2]:
        try:
            parsed = datetime.strptime(text or "", STRPTIME_FORMATS[fmt])
        except ValueError:
            continue
        if parsed.strftime(STRPTIME_FORMATS[fmt]) == text:
            return parsed.date()
    return None


def classify_export_records(text: str) -> list[tuple[str, tuple]]:
    """Return the validation status and parsed values of each record."""
    header, records = split(text)
    if not set(COLUMNS) <= set(header):
        return [("missing_column", ())] * len(records)
    classified = []
    for record in records:
        raw_date, *text_fields, count = (
            field(header, record, name) for name in COLUMNS
        )
        if len(record) > len(header):
            classified.append(("extra_fields", ()))
        elif raw_date and not parse_date(raw_date):
            classified.append(("bad_date", ()))
        elif count and not re.fullmatch(r"-?[0-9]{1,18}(\.0)?", count):
            classified.append(("bad_count", ()))
        else:
            classified.append(
                (
                    "ok",
                    (
                        parse_date(raw_date),
                        *text_fields,
                        count and int(count.split(".")[0]),
                    ),
                )
            )
    return classified


@pytest.fixture(scope="module")
def exports(data_dir) -> dict[int, str]:
    table = pq.read_table(
        f"{data_dir}/transport_files.parquet", columns=["file_id", "content"]
    )
    return dict(as_tuples(table))


def test_exports_are_accepted_or_quarantined(spark, data_dir, exports, tmp_path):
    classified = [
        (file_id, record_no, status, values)
        for file_id, text in exports.items()
        for record_no, (status, values) in enumerate(
            classify_export_records(text), start=1
        )
    ]
    accepted_df = ingest.scan_transport(spark, data_dir, str(tmp_path))
    assert_same_rows(
        accepted_df, [(*row[:2], *row[3]) for row in classified if row[2] == "ok"]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/transport").where(
        "raw IS NOT NULL"
    )
    expected = [row[:3] for row in classified if row[2] != "ok"]
    assert_same_rows(rejected_df.select("file_id", "record_no", "reason"), expected)


def test_audit_reports_status_and_counts_per_file(spark, data_dir, exports):
    expected = []
    for file_id, text in exports.items():
        header, classified = split(text)[0], classify_export_records(text)
        file_status = (
            "ok"
            if set(COLUMNS) <= set(header)
            else "missing_column" if header else "empty"
        )
        status_counts = Counter(status for status, _ in classified)
        counts = (
            status_counts[name]
            for name in ("extra_fields", "bad_date", "bad_count", "ok")
        )
        passages = sum(values[-1] or 0 for _, values in classified if values)
        expected.append((file_id, file_status, len(classified), *counts, passages))
    assert_same_rows(ingest.transport_file_audit(spark, data_dir), expected)


def test_duplicate_exports_reference_first_occurrence(spark, tmp_path):
    files = network.make_tables()["transport_files"]
    duplicates = [
        (10 + n, "again.csv", files[index][2]) for n, index in enumerate([2, 2, 4, 6])
    ]
    near_duplicate = (20, "longer.csv", files[2][2] + "\n")
    input_dir = network.write(
        tmp_path, transport_files=[*duplicates, near_duplicate, *files]
    )
    expected = [(10, 2, 2, 12), (11, 2, 2, 12), (12, 4, 0, 0), (13, 6, 0, 0)]
    assert_same_rows(ingest.duplicate_exports(spark, input_dir), expected)


def test_date_format_is_inferred_from_first_date_per_file(spark, data_dir, exports):
    expected = []
    for file_id, text in exports.items():
        header, records = split(text)
        if "transition_date" not in header:
            continue
        if raw_dates := [
            text for row in records if (text := field(header, row, "transition_date"))
        ]:
            fmt = next(
                (fmt for fmt in STRPTIME_FORMATS if parse_date(raw_dates[0], fmt)), None
            )
            dates = [
                day for text in raw_dates if fmt and (day := parse_date(text, fmt))
            ]
            date_range = min(dates, default=None), max(dates, default=None)
            expected.append(
                (file_id, fmt, len(dates), len(raw_dates) - len(dates), *date_range)
            )
    assert_same_rows(ingest.parse_dates(spark, data_dir), expected)


def test_scan_weather_returns_valid_records(spark, data_dir):
    def parse_float(text: str | None) -> float | None:
        try:
            return text and float(text)
        except ValueError:
            return math.nan

    expected = []
    for file in pq.read_table(f"{data_dir}/support_files.parquet").to_pylist():
        header, records = split(
            file["content"].decode() if file["kind"] == "weather" else ""
        )
        if not set(INPUT_SCHEMAS["weather"]) <= set(header):
            continue
        for record_no, record in enumerate(records, start=1):
            raw_date, *raw_values = (
                field(header, record, name) for name in INPUT_SCHEMAS["weather"]
            )
            values = [parse_float(text) for text in raw_values]
            values_valid = all(math.isfinite(value or 0) for value in values)
            if (
                len(record) <= len(header)
                and values_valid
                and (not raw_date or parse_date(raw_date))
            ):
                expected.append(
                    (file["file_id"], record_no, parse_date(raw_date), *values)
                )
    assert_same_rows(ingest.scan_weather(spark, data_dir), expected)


def generate_fuzz_texts(count: int) -> list[str]:
    """Scrambled text, made up for the test."""
    rng = random.Random(3)
    tokens = ["a", "Ş", " ", "\t", ",", '"', "\n", "\r", "\r\n", "\\", "#", "'", "NA"]
    return ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(count)]


def test_csv_parsing_preserves_arbitrary_text(spark):
    texts = [*generate_fuzz_texts(599), 'long "note",\n' * 50_000]
    rows = list(zip(texts[::2], texts[1::2]))
    files_df = spark.createDataFrame(
        [(network.as_csv(["a", "b", "a"], rows),)], "content string"
    )
    records_df = parse_csv_records(files_df, {"a": F.lit("a"), "b": F.lit("b")})
    expected = [
        (record_no, None, *(None if text in NULL_MARKERS else text for text in row))
        for record_no, row in enumerate(rows, start=1)
    ]
    assert_same_rows(records_df.select("record_no", "reason", "a", "b"), expected)


@pytest.mark.parametrize(
    "left_out", ["", "[\r\n]"], ids=["line_breaks", "single_lines"]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, left_out):
    texts = [re.sub(left_out, "", text) for text in generate_fuzz_texts(600)]
    rows = [(date(2024, 1, 1), text, "KART", "TAM", text, 1) for text in texts]
    rows.append((None,) * 6)
    write_csv(
        spark.createDataFrame(rows, to_ddl(INPUT_SCHEMAS["transport"])), str(tmp_path)
    )
    loaded_df = (
        read_export_folder(spark, str(tmp_path))
        .materialized()
        .accepted.select(*COLUMNS)
    )
    expected = [
        [None if value in NULL_MARKERS else value for value in row] for row in rows
    ]
    assert_same_rows(loaded_df, expected)


def test_folder_load_matches_table_load(spark, tmp_path):
    contents = [content for _, _, content in network.make_tables()["transport_files"]]
    for i, content in enumerate(contents):
        (tmp_path / f"export [{i}] 100%.csv").write_bytes(content.encode())
    classified = [
        record for content in contents for record in classify_export_records(content)
    ]
    parsed = read_export_folder(spark, str(tmp_path)).materialized()
    assert_same_rows(
        parsed.accepted.select(*COLUMNS), [values for _, values in classified if values]
    )
    assert_same_rows(
        parsed.rejected.select("reason"),
        [[status] for status, _ in classified if status != "ok"],
    )


@pytest.mark.parametrize(
    ("label", "splits"), [('ALFA, "ESKI"', True), ("ALFA\nESKI", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, label, splits
):
    rows = [(day, *network.FARES[0], label, 1) for day in network.DAYS]
    (tmp_path / "large.csv").write_text(network.as_csv(list(COLUMNS), rows), newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        accepted_df = read_export_folder(spark, str(tmp_path)).accepted.select(*COLUMNS)
        assert (accepted_df.rdd.getNumPartitions() > 1) == splits
        assert_same_rows(accepted_df, rows)


def test_unescaped_quote_does_not_prevent_file_splitting(spark, tmp_path):
    rows = [(day, *network.FARES[0], 'GATE 5"', 1) for day in network.DAYS]
    (tmp_path / "large.csv").write_text(
        "\n".join(",".join(map(str, x)) for x in [COLUMNS, *rows])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        accepted_df = read_export_folder(spark, str(tmp_path)).accepted.select(*COLUMNS)
        assert accepted_df.rdd.getNumPartitions() > 1
        assert_same_rows(accepted_df, rows)


def test_reload_overwrites_only_affected_month_partitions(spark, tmp_path):
    def load_export(name: str, *daily_counts):
        rows = [(day, *network.FARES[0], "ALFA", count) for day, count in daily_counts]
        (tmp_path / name).write_text(network.as_csv(list(COLUMNS), rows), newline="")
        return ingest.load_export_folder(
            spark, str(tmp_path / name), str(tmp_path / "out")
        )

    load_export("first.csv", ("2024-01-05", 1), ("2024-02-05", 2), (None, None))
    summary_df = load_export("second.csv", ("2024-02-06", 4), ("2024-02-06", 4))
    expected = [
        ("2024-01", 1, 1, 1, 1),
        ("2024-02", 2, 2, 1, 8),
        ("undated", 1, 0, 1, 0),
    ]
    assert_same_rows(summary_df, expected)


def test_load_writes_output_without_repartitioning(spark, tmp_path):
    dates = [date(2024, 1 + i % 3, 5) for i in range(120)]
    rows = [(day, *network.FARES[0], ' two\nlines, "quoted" ', 2) for day in dates]
    export_df = spark.createDataFrame(
        rows, to_ddl(INPUT_SCHEMAS["transport"])
    ).repartition(4)
    write_csv(export_df, str(tmp_path / "export"), compression="lz4")
    summary_df = ingest.load_export_folder(
        spark, str(tmp_path / "export"), str(tmp_path)
    )
    assert_same_rows(
        summary_df, [(f"2024-0{month}", 40, 40, 1, 80) for month in (1, 2, 3)]
    )
    assert (
        len(list(tmp_path.glob("transport.parquet/year_month=2024-01/*.parquet"))) > 1
    )


def test_folder_without_ridership_files_raises_input_error(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(InputError):
            read_export_folder(spark, str(path))
