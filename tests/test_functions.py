import random
import re
from datetime import date

from pyspark.sql import functions as F

from ridecast.functions import aggregates, names, parsing
from tests.support.compare import assert_same_rows


def assert_column_mapping(spark, transform, cases: dict, data_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
    assert dict(df.select("given", transform(F.col("given"))).collect()) == cases


def test_station_name(spark):
    unchanged = [
        "BATIKENT",
        "x kuzey",
        "DOGUŞ",
        "X GÜNEY",
        "X_BATI",
        "2BATI X",
        "",
        None,
    ]
    changed = {
        "X 2 GUNEY": "X",
        "X1": "X",
        "4 X 1 2": "4 X 1",
        "X-2": "X-",
        "A KUZEY B": "A  B",
        "BATI KUZEY X": "X",
        "X 3 STAD GIRISI": "X",
        "KUZEY": "",
        " 12 ": "",
        "\tX 2\N{NO-BREAK SPACE}\n": "X",
        "X \N{FULLWIDTH DIGIT TWO}": "X",
        "X 1\nY": "X 1\nY",
    }
    assert_column_mapping(
        spark, names.station_name, changed | {text: text for text in unchanged}
    )


def test_station_name_matches_reference_on_random_labels(spark):
    def reference_station_name(label: str) -> str:
        entrance_pattern = "|".join(names.ENTRANCE_WORDS)
        name = re.sub(rf"(?<!\w)(?:{entrance_pattern})(?!\w)", "", label).strip()
        while name[-1:].isdecimal():
            name = name[:-1]
        return name.rstrip()

    rng = random.Random(7)
    tokens = [
        *names.ENTRANCE_WORDS,
        "STAD",
        *"   XŞ_-17\t\n\N{NBSP}\N{FULLWIDTH DIGIT TWO}",
    ]
    labels = ("".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(3000))
    assert_column_mapping(
        spark,
        names.station_name,
        {label: reference_station_name(label) for label in labels},
    )


def test_station_name_accepts_custom_entrance_words(spark):
    cases = {"X EXIT A. 2": "X", "X EXIT AB": "X EXIT AB", "X KUZEY": "X KUZEY"}
    assert_column_mapping(
        spark, lambda label: names.station_name(label, ["EXIT A."]), cases
    )


def test_team_name(spark):
    cases = {
        "Beşiktaş": "besiktas",
        "BEŞİKTAŞ": "besiktas",
        "Beşiktaş ": "besiktas ",
        "IŞIKGÖLÜ": "isikgolu",
        "Çağdere É": "cagdere é",
        None: None,
    }
    assert_column_mapping(spark, names.team_name, cases)


def test_parse_date_is_strict(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T10:00:00",
        "2024-02-09 24:00:00",
        "0000-01-01",
        "2024-02-0\N{FULLWIDTH DIGIT TWO}",
    ]
    valid = dict.fromkeys(["2024-02-29", "2024-02-29 23:59:59"], date(2024, 2, 29))
    assert_column_mapping(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_date_supports_alternative_formats(spark):
    cases = dict.fromkeys(["2024/03/01", "03/01/2024", "01.03.2024"], date(2024, 3, 1))
    cases |= dict.fromkeys(["13/01/2024", "01x03x2024"])
    assert_column_mapping(
        spark, lambda text: parsing.parse_date(text, parsing.KNOWN_FORMATS), cases
    )


def test_parse_count(spark):
    valid = {"12": 12, "-3.0": -3, "007": 7, "9" * 18: 10**18 - 1}
    invalid = ["+1", "1.00", "1.", " 1", "1e3", "9" * 19, "yok"]
    assert_column_mapping(spark, parsing.parse_count, valid | dict.fromkeys(invalid))


def test_parse_decimal(spark):
    valid = {"7": 7.0, "+.5": 0.5, "-2.": -2.0, "1E-2": 0.01}
    invalid = ["7,5", "inf", "1e999", "1d", "0x1p3", " 1", "."]
    assert_column_mapping(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_spreadsheet_dates(spark):
    cases = {44197.99: date(2021, 1, 1), 2958465.0: date(9999, 12, 31), 1e12: None}
    assert_column_mapping(spark, parsing.spreadsheet_date, cases, "double")


def test_forecast_is_summed_then_clipped_then_rounded_to_even(spark):
    cases = {
        (-5.0, 7.5): 2,
        (-5.0, 1.0): 0,
        (1.5, 2.0): 4,
        (2.5, 1e-9): 2,
        (None, None): None,
    }
    rows = [
        (day, value) for day, predictions in enumerate(cases) for value in predictions
    ]
    by_day = spark.createDataFrame(rows, "day int, predicted double").groupBy("day")
    assert_same_rows(by_day.agg(aggregates.forecast_total()), enumerate(cases.values()))


def test_error_metrics(spark):
    cases = {
        "shifted": ([(1, 11.0), (2, 12.0), (3, 13.0)], (10.0, 100.0, -149.0)),
        "flat and exact": ([(1, 1.0), (1, 1.0)], (0.0, 0.0, 1.0)),
        "flat and off": ([(1, 1.0), (1, 2.0)], (0.5, 0.5, 0.0)),
        "single": ([(1, 3.0)], (2.0, 4.0, None)),
    }
    rows = [
        (name, *row) for name, (input_rows, _) in cases.items() for row in input_rows
    ]
    df = spark.createDataFrame(rows, "name string, actual bigint, predicted double")
    expected = [(name, *metrics) for name, (_, metrics) in cases.items()]
    assert_same_rows(df.groupBy("name").agg(*aggregates.error_metrics()), expected)
