"""Read and write web pages as Zstandard-compressed WARC archives."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridecast.llm.staging import stage
from ridecast.llm.warc_format import compress_records, format_record, read_records
from ridecast.storage.folder import Folder
from ridecast.storage.workspace import discard_materialized

T = TypeVar("T")

# Roll over to a new archive once the uncompressed records reach this size.
ARCHIVE_BYTES = 2**25
MIN_REVISIT_BYTES = 100

_SUFFIX = ".warc.zst"
_BATCH_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_FRAMES_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _batch_by_size(
    sized_items: Iterable[tuple[T, int]], target_size: int
) -> Iterator[list[T]]:
    """Batch items, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _build_page_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
    http_head = _HTTP_HEAD.format(len(page["payload"])).encode()
    return format_record(
        headers, http_head if original else http_head + page["payload"]
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``page`` with a duplicate payload to its ``original`` without shuffling payloads."""
    is_eligible = F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    digests = stage(pages.where(is_eligible).select("page", "page_id", "url", "digest"))
    originals = stage(
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    duplicates = digests.join(originals, "digest").where("page_id > original.page_id")
    revisits = stage(duplicates.select("page", "original").distinct())
    discard_materialized(digests, originals)
    return revisits


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisit records without a payload. Rows that tie for
    the smallest id, and rows without an id, are all responses. Null html becomes an empty payload
    and a null url becomes ``about:blank``. Other columns are ignored, and empty input writes no
    archive.

    Each archive is written to a temporary file and renamed when complete, and task retries are
    idempotent. Returns one row per ``archive`` with its ``n_records`` and ``n_bytes``.
    """
    target = Folder(pages.sparkSession, output_dir)
    if any(name.endswith(_SUFFIX) for name in target.names()):
        raise FileExistsError(f"{output_dir} already holds archives")
    target.create()
    uri = target.uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(n, 256) for batch in batches for n in range(0, len(batch), 256)
        )
        records = (
            _build_page_record(page, date)
            for part in slices
            for page in part.to_pylist()
        )
        for n, chunk in enumerate(
            _batch_by_size(((r, len(r)) for r in records), archive_bytes)
        ):
            fs, root = FileSystem.from_uri(uri)
            name = f"pages-{TaskContext.get().partitionId():06d}-{n:04d}{_SUFFIX}"
            temp_path = f"{root}/.{uuid.uuid4().hex}.open"
            with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
                size = sum(map(stream.write, compress_records(chunk)))
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {"archive": [name], "n_records": [len(chunk)], "n_bytes": [size]}
            )

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    prepared = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("page", F.concat_ws(" ", "page_id", "digest", F.xxhash64("url")))
    revisits = _find_revisits(prepared, min_revisit_bytes)
    manifest = stage(
        prepared.repartition("page")
        .join(revisits, "page", "left")
        .sortWithinPartitions("page")
        .drop("page")
        .mapInArrow(write_partition, "archive string, n_records long, n_bytes long")
    )
    discard_materialized(revisits)
    return manifest


def _get_header(name: str) -> Column:
    return F.try_element_at("headers", F.lit(name))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path``, with one row per record and a few files per task.

    Each file's dictionary comes from its leading skippable frame, and each remaining frame is one
    record. Frame checksums, the version, the required headers, the length and the digests are
    validated. A corrupt frame does not fail the job: it produces a row with only ``error``,
    ``archive``, ``offset`` and ``length`` set. An empty file or folder produces no rows. A task
    loads one compressed file at a time, which Spark limits to 2 GB.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sized_rows = (
            ({"archive": name.as_py(), **r._asdict()}, r.length + len(r.payload or b""))
            for batch in batches
            for name, content in zip(batch["path"], batch["content"], strict=True)
            for r in read_records(content.as_py())
        )
        for chunk in _batch_by_size(sized_rows, _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, _FRAMES_SCHEMA)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    frames = files.select("path", "content").mapInArrow(
        decode_partition, from_arrow_schema(_FRAMES_SCHEMA)
    )
    return frames.withColumns(
        {
            "record_id": _get_header("warc-record-id"),
            "record_type": _get_header("warc-type"),
            "url": _get_header("warc-target-uri"),
            "page_id": _get_header("page-id").try_cast("long"),
            "refers_to_record": _get_header("warc-refers-to"),
        }
    )


def index_records(records: DataFrame) -> DataFrame:
    """Build an index of the location and payload metadata of each row from ``read_archives``.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the bytes that were read.
    A revisit inherits them from the referenced record, whose page id is ``refers_to``. If that
    record is missing, the revisit gets an ``error``.
    """
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    metadata = stage(records.withColumns(payload_cols).drop("payload", "headers"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = stage(
        metadata.where(~is_revisit & F.col("error").isNull())
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.min(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
                "original"
            )
        )
        .select("refers_to_record", "original.*")
    )
    orphan_error = F.when(
        F.col("payload_digest").isNull(), "the revisited record is missing"
    )
    revisits = (
        metadata.where(is_revisit)
        .drop(*payload_cols)
        .join(originals, "refers_to_record", "left")
    )
    return (
        metadata.where(~is_revisit)
        .unionByName(
            revisits.withColumn("error", orphan_error), allowMissingColumns=True
        )
        .select(
            "page_id",
            *payload_cols,
            "record_type",
            "refers_to",
            "archive",
            "offset",
            "length",
            "error",
        )
    )
