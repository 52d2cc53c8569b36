"""Columnar encoding for shuffling billions of small records: one Spark row per block and bucket.

A row per n-gram or suffix would be several times larger than the record it holds. Instead, a task
sorts a text block's records by bucket and serializes each column of each bucket as one binary cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ridecast.llm.arrays import lengths_to_offsets, find_run_starts

# Target number of records per bucket; the number of buckets grows with the data.
RECORDS_PER_BUCKET = 2**20


def to_binary_cells(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` into binary cells."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_cells(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a column of binary cells into one flat array, in row order."""
    combined = column.cast(pa.large_binary()).combine_chunks()
    if not len(combined):
        return np.empty(0, dtype)
    _, offsets_buffer, data_buffer = combined.buffers()
    start, end = np.frombuffer(offsets_buffer, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data_buffer[start:end], dtype)


def get_cell_offsets(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Return each cell's offset into the array returned by ``from_binary_cells``."""
    return lengths_to_offsets(
        pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    )


def build_bucket_rows(
    block: int, buckets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per bucket from a block's records, which must be sorted by ``buckets``."""
    bucket_starts = find_run_starts(buckets)
    offsets = np.append(bucket_starts, len(buckets))
    return pa.record_batch(
        {
            "block": np.full(len(bucket_starts), block),
            "bucket": buckets[bucket_starts].astype(np.int64),
            **{
                name: to_binary_cells(values, offsets)
                for name, values in columns.items()
            },
        }
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress non-negative integers for storage with their block."""
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(
    compressed: pa.BinaryScalar, dtype: np.dtype = np.int64
) -> np.ndarray:
    buffer = compressed.as_buffer()
    itemsize = buffer[0]
    byte_planes = np.frombuffer(zstandard.decompress(buffer[1:]), np.uint8).reshape(
        itemsize, -1
    )
    return (
        np.stack(list(byte_planes), axis=1)
        .view(f"<u{itemsize}")
        .ravel()
        .astype(dtype, copy=False)
    )
