"""Encode and decode Zstandard-compressed WARC files: a dictionary, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for Zstandard frames, skippable frames and the skippable dictionary frame.
_ZSTD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DOUBLE_CRLF = b"\r\n\r\n"

_DICTIONARY_BYTES = 2**16
_DICTIONARY_SAMPLES = 500
_READ_BYTES = 2**12
_MAX_RECORD_BYTES = 2**30


class Record(NamedTuple):
    """The record parsed from the frame at ``offset``, or an ``error`` if the frame is invalid."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items()),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def compress_records(records: Sequence[bytes]) -> Iterator[bytes]:
    """Yield an archive's compressed frames, starting with a dictionary trained on its records."""
    samples = [record[:_DICTIONARY_BYTES] for record in records[:_DICTIONARY_SAMPLES]]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        # Too few samples to train a dictionary. It is optional in the format, so omit it.
        dictionary = None
    else:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, records)


def _check_digest(digest_header: str | None, content: bytes, content_name: str) -> None:
    algorithm, _, value = (digest_header or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content)
        if value != digest.hexdigest():
            if value.rstrip("=") != base64.b32encode(
                digest.digest()
            ).decode().lower().rstrip("="):
                raise ValueError(f"the {content_name} does not match its digest")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers (names lowercased) and payload. Raise ``ValueError`` if invalid."""
    head, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = (
        head.decode().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if version not in _SUPPORTED_VERSIONS:
        raise ValueError("the frame does not start with a WARC version")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise ValueError("a header line has no name")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"headers are missing: {', '.join(missing)}")
    block = body[: -len(_DOUBLE_CRLF)]
    length = headers["content-length"]
    if not (
        body.endswith(_DOUBLE_CRLF) and length.isdecimal() and int(length) == len(block)
    ):
        raise ValueError("the record's length is not its Content-Length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
    _check_digest(headers.get("warc-block-digest"), block, "block")
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return headers, payload


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, archive: bytes, start: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``start`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    end = start
    while not stream.eof:
        if end == len(archive):
            raise ValueError("the archive ends inside a frame")
        if len(content) > _MAX_RECORD_BYTES:
            raise ValueError("the record is too large for a table cell")
        content += stream.decompress(archive[end : end + _READ_BYTES])
        end = min(end + _READ_BYTES, len(archive))
    return bytes(content), end - len(stream.unused_data)


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_ZSTD_FRAME_MAGIC):
        dictionary, _ = _decompress_frame(zstandard.ZstdDecompressor(), dictionary, 0)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def read_records(archive: bytes) -> Iterator[Record]:
    """Yield an archive's records. Report a corrupt frame as an error and resume at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        end = None
        try:
            magic, size = struct.unpack_from("<II", archive, start)
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                content, end = _decompress_frame(decompressor, archive, start)
                yield Record(start, end - start, *parse_record(content))
            elif start + 8 + size > len(archive):
                raise ValueError("the archive ends inside a skippable frame")
            else:
                end = start + 8 + size
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _build_decompressor(archive[start + 8 : end])
        except (ValueError, struct.error, zstandard.ZstdError) as error:
            if end is None and (end := archive.find(_ZSTD_FRAME_MAGIC, start + 1)) < 0:
                end = len(archive)
            yield Record(start, end - start, error=str(error))
        start = end
