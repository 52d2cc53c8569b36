"""The pages and the deliberately damaged archives here are made up for the tests."""

import struct
from collections import Counter
from hashlib import sha256

import pytest
import zstandard

from ridecast.llm.queries import archived_pages
from ridecast.llm.warc import index_records, read_archives, write_archives
from ridecast.llm.warc_format import compress_records, format_record, read_records
from tests.llm.corpus import row_multiset, make_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01",
}


def make_edge_case_pages():
    base_html = f"<html>\r\n\r\nWARC/1.1\r\n{generate_text(1, 80)}</html>"
    contents = [
        base_html,
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        generate_text(2, 200_000),
        base_html,
    ]
    contents += [f"<p>{generate_text(seed, 60)}</p>" for seed in range(3, 60)]
    pages = [
        (100 - i, f"http://example.org/{i}", html) for i, html in enumerate(contents)
    ]
    return [
        *pages,
        pages[0],
        pages[8],
        (None, None, base_html),
        (200, "http://ü/\r\nPage-ID: 7", base_html),
    ]


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    pages = make_edge_case_pages()
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id not in (canonical_id, None)
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected[
            page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref, None
        ] += 1
    make_df(spark, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    index_df = archived_pages(spark, str(tmp_path), f"{tmp_path}/my archives")
    assert row_multiset(index_df.drop("archive", "offset", "length")) == expected
    with pytest.raises(FileExistsError):
        archived_pages(spark, str(tmp_path), f"{tmp_path}/my archives")


def test_archive_starts_with_dictionary_and_has_one_frame_per_record():
    records = [
        format_record(HEADERS, generate_text(seed, 100).encode()) for seed in range(50)
    ]
    archive = b"".join(compress_records(records))
    magic, dict_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + dict_size])
    )
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frames = [archive[r.offset : r.offset + r.length] for r in read_records(archive)]
    assert list(map(decompressor.decompress, frames)) == records
    assert all(record.error for record in read_records(archive[8 + dict_size :]))
    raw_dict_archive = (
        struct.pack("<II", magic, len(dictionary))
        + dictionary.as_bytes()
        + archive[8 + dict_size :]
    )
    assert [record.error for record in read_records(raw_dict_archive)] == [None] * 50


@pytest.mark.parametrize(
    ("damage", "error"),
    [
        (lambda record: record.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (lambda record: record.replace(b"WARC-Date", b"Date"), "warc-date"),
        (lambda record: record.replace(b"WARC-Type:", b"WARC-Type"), "no name"),
        (lambda record: record.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (lambda record: record + record, "Content-Length"),
        (lambda record: record.replace(b"hello", b"jello"), "digest"),
    ],
)
def test_reader_reports_corrupt_record_and_continues(damage, error):
    digest_header = {"WARC-Block-Digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"}
    record = format_record(HEADERS | digest_header, b"hello")
    corrupt, valid = read_records(
        zstandard.compress(damage(record)) + zstandard.compress(record)
    )
    assert error in corrupt.error and (valid.payload, valid.error) == (b"hello", None)


def test_reader_recovers_from_invalid_bytes_and_reports_truncated_frame():
    valid_frame = zstandard.compress(format_record(HEADERS, b"hello"))
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"xy"
    records = read_records(
        valid_frame + skippable_frame + b"not a frame" + valid_frame + valid_frame[:-5]
    )
    assert [record.payload for record in records] == [b"hello", None, b"hello", None]


def test_empty_input_round_trip_returns_no_rows(spark, tmp_path):
    assert (
        write_archives(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none").collect()
        == []
    )
    assert index_records(read_archives(spark, f"{tmp_path}/none")).collect() == []
