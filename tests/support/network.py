"""A small metro network, made up for the tests, with every kind of odd row."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridecast.schemas import INPUT_SCHEMAS
from tests.support import workbook

DAYS = [date(2023, 5, 1) + timedelta(i) for i in range(265)]
OUTAGES = {DAYS[40]: 0.05, DAYS[41]: 0.1, DAYS[120]: 0.2, DAYS[250]: 0.1}
FARES = [
    ("DIREKT", "KART", "TAM"),
    ("DIREKT", "ABONMAN", "INDIRIMLI1"),
    ("AKTARMA", "KART", "INDIRIMLI2"),
    ("", "ÜCRETSİZ", "UCRETSIZ"),
]
HOLIDAYS = DAYS[10::37]
CLUBS = ["Fenerbahçe", "BEŞİKTAŞ", "Beşiktaş ", "galatasaray", "Mercan F.K.", "Snow"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write(data_dir: Path, **overrides: list[tuple]) -> str:
    """Write all input tables to ``data_dir``, replacing the rows of tables named in ``overrides``."""
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in {**make_tables(), **overrides}.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_SCHEMAS[table_name].items()
        }
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    weather = _make_weather_rows(rng)
    transport = _make_transport_rows(rng)
    football = [(day, CLUBS[i % 6], "Konuk") for i, day in enumerate(DAYS[3::5])]
    return {
        "transport": transport,
        "transport_hourly": _make_feed_rows(rng, transport),
        "transport_files": _make_export_files(transport),
        "support_files": _build_support_file_rows(weather, football),
        "weather": weather,
        "holidays": [(day,) for day in (*HOLIDAYS, HOLIDAYS[0], None)],
        "ramadan": [(day,) for day in (*DAYS[60:90], DAYS[60], None)],
        "football": [
            *football,
            football[0],
            (None, "Tarihsiz", None),
            (DAYS[4], None, CLUBS[0]),
        ],
        "school": [
            (DAYS[0], DAYS[45]),
            (DAYS[30], DAYS[50]),
            (DAYS[100], DAYS[90]),
            (None, DAYS[110]),
            (DAYS[135], DAYS[200]),
            (DAYS[240], date(9999, 12, 31)),
        ],
        "weather_ranges": [
            (1, "ALFA", DAYS[0], DAYS[211]),
            (2, "BETA, SAHIL", DAYS[5], DAYS[5]),
            (3, None, DAYS[9], DAYS[3]),
            (4, "FLAT", None, DAYS[3]),
        ],
        "weather_responses": _build_weather_response_rows(),
        "model_settings": [
            (
                1,
                ["ALFA", "ALFA", None, "THREE", "SHORT", "alfa"],
                ["linear", "knn", "x"],
                90,
                None,
            ),
            (2, ["ALFA", "BETA, SAHIL", ""], ["linear", None, "linear"], 14, -7),
            (3, ["ALFA"], ["linear", "x"], 0, 1),
            (4, ["ALFA"], ["linear"], None, 1),
            (5, [], ["linear"], 90, 1),
            (6, None, None, 90, 1),
        ],
    }


def _temperature(day: date) -> float:
    return round(15 + 10 * math.sin(day.toordinal() / 9), 1)


def _make_weather_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            day,
            rng.choice([0.0, 0.0, rng.randrange(90) / 10]),
            rng.choice([None, math.nan, math.inf]) if day.day == 9 else rng.random(),
            _temperature(day),
            float(rng.randrange(40, 99)),
            float(rng.randrange(101)),
            2.0 if day.month == 1 else 0.0,
        )
        for day in (*DAYS[8:], *(DAYS[-1] + timedelta(i) for i in range(1, 11)))
        if day.day != 15
    ]
    return [*rows, rows[0], rows[5], (rows[20][0], *rows[21][1:]), (None, *rows[3][1:])]


def _make_transport_rows(rng: random.Random) -> list[tuple]:
    def make_station_rows(
        station: str, base_count: int, days: list[date], fares: list[tuple]
    ) -> list[tuple]:
        rows = []
        for day in days:
            demand_factor = 1 - 0.2 * (day.weekday() > 4) - 0.15 * (day in HOLIDAYS)
            demand_factor += _temperature(day) / 99
            for fare_rank, fare in enumerate(fares, start=1):
                count = (
                    base_count
                    / fare_rank
                    * demand_factor
                    * OUTAGES.get(day, 1)
                    * rng.gauss(1, 0.02)
                )
                rows.append((day, *fare, station, round(count)))
        return rows

    non_outage_days = [day for day in DAYS if day not in OUTAGES]
    rows = [
        *make_station_rows("ALFA KUZEY", 900, DAYS, FARES),
        *make_station_rows("\tALFA 2 GUNEY\N{NO-BREAK SPACE}", 500, DAYS, FARES),
        *make_station_rows("ALFA1", 9, DAYS[-15:], [("DIREKT", "qr", "TAM")]),
        *make_station_rows("BETA, SAHIL", 100, DAYS[:70] + DAYS[85:], FARES[:2]),
        *make_station_rows("BATI", 20, DAYS[100:], FARES[:1]),
        *make_station_rows("ONE", 20, non_outage_days[-91:], FARES[:1]),
        *make_station_rows("THREE", 20, non_outage_days[-93:], FARES[:1]),
        *make_station_rows(
            "NO WEATHER", 20, non_outage_days[:6] + non_outage_days[100:190], FARES[:1]
        ),
        *make_station_rows("SHORT", 20, non_outage_days[-30:], FARES[:2]),
        *((day, *FARES[0], "FLAT", 7) for day in DAYS[:150]),
    ]
    base_row = rows[0]
    rows += [(*base_row[:i], None, *base_row[i + 1 :]) for i in range(6)]
    rows += [
        (*base_row[:3], product, *base_row[4:]) for product in ("PERSONEL", "tam", "")
    ]
    duplicates = [rows[-20]] * 2
    rows += [
        (*base_row[:4], "BROKEN", 5_000_000_000),
        (*base_row[:4], "BLANK", None),
        *duplicates,
    ]
    rows += [
        (DAYS[3], *FARES[1], "ALFA", -30),
        (DAYS[3], *FARES[1], 'ÇOK "UZUN"\nAD', 1),
    ]
    rng.shuffle(rows)
    return rows


def _make_feed_rows(rng: random.Random, transport: list[tuple]) -> list[tuple]:
    recent_rows = [row for row in transport if row[0] in DAYS[-4:]]
    shifted_rows = [(row[0] + timedelta(2), *row[1:]) for row in recent_rows]
    initial_ts = datetime(2024, 1, 25)
    update_ts = datetime(2024, 1, 26)
    rows = [(record_id, initial_ts, *row) for record_id, row in enumerate(shifted_rows)]
    rows += [
        *rows[:5],
        (0, update_ts, *shifted_rows[0][:5], None),
        (1, update_ts, None, *shifted_rows[1][1:]),
        (2, update_ts, *shifted_rows[2][:3], "PERSONEL", *shifted_rows[2][4:]),
        (900, initial_ts, date(2024, 2, 3), *FARES[0], "ALFA", 5),
        (900, update_ts, date(2024, 1, 24), *FARES[0], "NEW", 6),
    ]
    rng.shuffle(rows)
    return rows


def as_csv(header: list[str], rows: list[tuple], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def _make_export_files(transport: list[tuple]) -> list[tuple]:
    header = list(INPUT_SCHEMAS["transport"])
    mixed_date_rows = [
        (raw_date, *FARES[0], "ALFA", 1)
        for raw_date in ("NA", "03.05.2023", "31.04.2023", DAYS[0])
    ]
    malformed_rows = [
        ("2023-05-02 07:30:00", *FARES[0], "ALFA", "12.0"),
        ("2023-02-30", *FARES[0], "ALFA", "yok"),
        (DAYS[1], *FARES[0], "ALFA", "1.5"),
        (DAYS[1], *FARES[0], "ALFA", 1, ""),
        (DAYS[1], "NA"),
        (),
        tuple(header),
    ]
    contents = [
        as_csv(header, transport[::2], lineterminator="\n"),
        "\N{BOM}"
        + as_csv(["", *header[::-1]], [(0, *row[::-1]) for row in transport[1::2]]),
        as_csv(header, malformed_rows, quoting=csv.QUOTE_ALL),
        as_csv(header, mixed_date_rows),
        as_csv([*header[:5], "NUMBER_OF_PASSAGE"], malformed_rows[1:]),
        as_csv(header, []),
        "\r\n",
    ]
    return [
        (file_id, f"export_{file_id}.csv", text)
        for file_id, text in enumerate(contents)
    ]


def _build_support_file_rows(
    weather: list[tuple], football: list[tuple]
) -> list[tuple]:
    def to_excel_serial(day: date) -> int:
        return (day - date(1899, 12, 30)).days

    matches = [(home, away, to_excel_serial(day) + 0.8) for day, home, away in football]
    files = [
        ("w.csv", "weather", as_csv(list(INPUT_SCHEMAS["weather"]), weather).encode()),
        (
            "h.xlsx",
            "holidays",
            workbook.from_rows([["date"], *([str(day)] for day in HOLIDAYS)]),
        ),
        (
            "f.xlsx",
            "football",
            workbook.from_rows([["home", "away", "date"], *matches]),
        ),
        (
            "s.csv",
            "school",
            as_csv(["start_date", "end_date"], [(DAYS[0], DAYS[50])]).encode(),
        ),
        ("r.CSV", "ramadan", b"date\n2023-06-30\n"),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _build_weather_response_rows() -> list[tuple]:
    def make_body(days: list, temp) -> str:
        return json.dumps(
            {"data": [{"datetime": str(day), "temp": temp, "rh": 60} for day in days]}
        )

    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 1, 2)
    rows = [
        (5, 1, "ALFA", earlier_ts, 200, make_body(DAYS[:20], 1.5)),
        (2, 1, "ALFA", later_ts, 200, make_body(DAYS[10:30], None)),
        (
            3,
            1,
            "ALFA",
            later_ts,
            200,
            make_body([DAYS[29], DAYS[29], "2023-02-30", DAYS[260]], "n/a"),
        ),
        (4, 1, "ALFA", later_ts, 429, make_body(DAYS, 9)),
        (1, 2, "BETA, SAHIL", later_ts, 200, make_body(DAYS[:9], 3)[:-5]),
        (6, 2, "BETA, SAHIL", later_ts, 200, make_body([], 3)),
        (7, 3, None, later_ts, 200, make_body(DAYS[3:9], 3)),
        (8, 99, "FLAT", later_ts, None, None),
    ]
    return [*rows, rows[0], rows[3]]
