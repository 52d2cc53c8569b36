"""Workbooks and calendars. The damaged files are made up for the tests."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ridecast.plans import ingest
from ridecast.plans.sql import load_query
from tests.support import network, workbook
from tests.support.compare import as_tuples, assert_same_rows


def create_dir_with_files(tmp_path, *files) -> str:
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    network.write_rows(tmp_path / "support_files.parquet", "support_files", rows)
    return str(tmp_path)


def test_scan_workbooks_reads_cells_from_first_sheet(spark, tmp_path):
    content = workbook.from_xml(
        """<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>7</v></c></row>
           <row r="3">
             <c r="A3" t="s"><v>1</v></c><c r="B3"><v>44197.5</v></c><c r="C3" t="s"><v>2</v></c>
             <c r="AB3" t="inlineStr"><is><t>NA</t></is></c>
           </row>
           <row><c t="str"><f>A3</f><v>x</v></c><c><v>0</v></c><c t="b"><v>1</v></c><c/></row>""",
        "<si><t>name</t></si><si><r><t> Be</t></r><r><t>ş </t></r><rPh><t>?</t></rPh></si>"
        "<si><t/></si>",
    )
    data_dir = create_dir_with_files(
        tmp_path,
        ("a.xlsx", "other", content),
        ("cut.xlsx", "school", content[:200]),
        ("text.CSV", "school", b"date\n"),
        ("skipped.csv", "school", content),
        ("empty.xlsx", "school", workbook.from_rows([])),
    )
    expected = [
        (0, 3, 1, "name", " Beş ", None),
        (0, 3, 2, None, None, 44197.5),
        (0, 3, 28, None, "NA", None),
        (0, 4, 1, "name", "x", None),
        (0, 4, 2, None, None, 0.0),
    ]
    assert_same_rows(ingest.scan_workbooks(spark, data_dir, data_dir), expected)
    quarantined_df = spark.read.parquet(f"{data_dir}/quarantine/workbooks")
    assert_same_rows(
        quarantined_df, [(1, "cut.xlsx", "unreadable"), (2, "text.CSV", "unreadable")]
    )


def test_scan_calendars_reads_xlsx_and_csv(spark, tmp_path):
    matches = [
        ["away", "date", "home", "date"],
        ["İzmir", 44197.8, "BEŞİKTAŞ", "ignored"],
        ["NA", "2021-01-02 19:00:00", 1907],
        ["x", "soon", "y"],
        ["x", 1e9, "y"],
        [None, None, None, "only a note"],
    ]
    data_dir = create_dir_with_files(
        tmp_path,
        ("f.xlsx", "football", workbook.from_rows(matches)),
        (
            "s.csv",
            "school",
            b"end_date,start_date\n2021-01-01,2021-01-02\n2021-01-01\n,,\n",
        ),
        ("h.csv", "holidays", b"date\n2021-01-01\n2021-01-01\nNA\n"),
        ("r.xlsx", "ramadan", workbook.from_rows([["Date"]])),
        ("latin.csv", "ramadan", b"date,note\n2021-01-01,\xfe\n"),
        ("o.csv", "other", b"date\n2021-01-01\n"),
    )
    jan_1, jan_2 = date(2021, 1, 1), date(2021, 1, 2)
    expected = [
        (0, "football", jan_1, None, "besiktas", "izmir"),
        (0, "football", jan_2, None, None, None),
        (1, "school", jan_2, jan_1, None, None),
        (1, "school", None, jan_1, None, None),
        *[(2, "holidays", jan_1, None, None, None)] * 2,
    ]
    assert_same_rows(ingest.scan_calendars(spark, data_dir, data_dir), expected)
    quarantined_df = spark.read.parquet(f"{data_dir}/quarantine/calendars")
    expected_reasons = [
        (0, 3, "bad_date"),
        (0, 4, "bad_date"),
        (0, 5, "blank"),
        (1, 3, "extra_fields"),
        (2, 3, "blank"),
        (3, None, "missing_column"),
        (4, None, "unreadable"),
    ]
    assert_same_rows(
        quarantined_df.select("file_id", "record_no", "reason"), expected_reasons
    )


@pytest.fixture(scope="module")
def accepted_dir(spark, data_dir, tmp_path_factory) -> str:
    """Create a data directory whose tables contain the records accepted by the file loaders."""
    calendars = as_tuples(ingest.scan_calendars(spark, data_dir))
    return network.write(
        tmp_path_factory.mktemp("accepted"),
        model_settings=as_tuples(pq.read_table(f"{data_dir}/model_settings.parquet")),
        transport=[
            row[2:] for row in as_tuples(ingest.scan_transport(spark, data_dir))
        ],
        weather=[row[2:] for row in as_tuples(ingest.scan_weather(spark, data_dir))],
        holidays=[row[2:3] for row in calendars if row[1] == "holidays"],
        ramadan=[row[2:3] for row in calendars if row[1] == "ramadan"],
        school=[row[2:4] for row in calendars if row[1] == "school"],
        football=[(row[2], *row[4:]) for row in calendars if row[1] == "football"],
    )
