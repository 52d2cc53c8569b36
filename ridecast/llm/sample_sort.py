"""Distributed sample sort of fixed-width records that returns per-record results to each block.

Sampled splitters range-partition the records into buckets. Spark shuffles the records to their
buckets and the results back. Each block deduplicates its records first, so frequent records do not
skew the buckets. Large sorts run in multiple passes (sweeps) over ranges of the first column, so
only part of the shuffle is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridecast.llm.arrays import (
    SortOrder,
    bit_length,
    stable_argsort,
    lengths_to_segment_ids,
)
from ridecast.llm.columnar import (
    build_bucket_rows,
    to_binary_cells,
    get_cell_offsets,
    compress_ints,
    decompress_ints,
    from_binary_cells,
)
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

Records = dict[str, np.ndarray]

_SAMPLES_PER_BUCKET = 32
# Caps the size of the sample, which is the only data collected to the driver.
_MAX_BUCKETS = 2**16
_FEWEST_BUCKETS_PER_SWEEP, _MOST_SWEEPS = 32, 8
# Lower slots are reserved: 0 marks a position with no record, 1 a duplicate of an earlier record.
_FIRST_SLOT = 2


class SortSpec(NamedTuple):
    """Sort inputs: ``records`` decodes a row of ``blocks``, and ``order`` sorts records in memory.

    The first column is the primary sort key. Records with a 0 in any column are excluded and get a
    result of 0.
    """

    blocks: DataFrame
    records: Callable[[pa.StructScalar], Records]
    order: Callable[[Records], SortOrder]
    dtypes: dict[str, np.dtype]
    n_records: int
    bucket_records: int

    @property
    def n_buckets(self) -> int:
        return min(self.n_records // self.bucket_records + 1, _MAX_BUCKETS)

    @property
    def sweeps(self) -> int:
        return min(self.n_buckets // _FEWEST_BUCKETS_PER_SWEEP + 1, _MOST_SWEEPS)


def sort_key(*columns: np.ndarray) -> np.ndarray:
    """Pack unsigned columns into one 64-bit key per row, preserving lexicographic order."""
    key = columns[0].astype(np.uint64)
    for column in columns[1:]:
        if bit_length(key) + bit_length(column) > 64:
            key = stable_argsort(key).ranks().view(np.uint64)
        if bit_length(key) + bit_length(column) > 64:
            column = stable_argsort(column).ranks().view(np.uint64)
        key <<= bit_length(column)
        key |= column
    return key


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def complete_record_mask(records: Records) -> np.ndarray:
    """Return a boolean mask of the records that are nonzero in every column."""
    return reduce(np.logical_and, records.values(), True)


def _decode_columns(rows: pa.Table, dtypes: dict[str, np.dtype]) -> Records:
    return {
        name: from_binary_cells(rows[name], dtype) for name, dtype in dtypes.items()
    }


def _binary_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _sample_splitters(spec: SortSpec) -> Records:
    if spec.n_buckets == 1:
        return {name: np.empty(0, dtype) for name, dtype in spec.dtypes.items()}
    get_records = spec.records
    fraction = min(_SAMPLES_PER_BUCKET * spec.n_buckets / spec.n_records, 1)

    def sample_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            records, rng = get_records(row), np.random.default_rng(row["block"].as_py())
            positions = np.flatnonzero(complete_record_mask(records))
            sampled = rng.choice(positions, rng.binomial(len(positions), fraction))
            yield pa.record_batch(
                {name: [c[sampled].tobytes()] for name, c in records.items()}
            )

    sample_df = spec.blocks.mapInArrow(sample_records, _binary_schema(spec.dtypes))
    sample = _decode_columns(sample_df.toArrow(), spec.dtypes)
    splitter_indices = spec.order(sample).permutation[
        _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
    ]
    return {name: column[splitter_indices] for name, column in sample.items()}


def _shuffle_and_evaluate(
    spec: SortSpec,
    splitters: Records,
    evaluate_fn: Callable[[pa.Table, SortOrder], np.ndarray],
    result_dtype: np.dtype,
    origin_fn: Callable[[pa.StructScalar, np.ndarray], Records] | None = None,
    origin_names: Iterable[str] = (),
) -> DataFrame:
    """Apply ``evaluate_fn`` to each sorted bucket and return compressed ``verdicts`` per block.

    If ``origin_fn`` is set, only a record's first occurrence in a block is evaluated, and its
    duplicates get a result of 1.
    """
    get_records = spec.records
    get_order = spec.order
    dtypes = spec.dtypes
    leading_col = next(iter(dtypes))
    column_names = [*dtypes, *origin_names]

    def partition_block(
        row: pa.StructScalar, sweep: int, low: int, high: int
    ) -> pa.RecordBatch:
        records = get_records(row)
        in_sweep = (records[leading_col] >= low) & (records[leading_col] < high)
        positions = np.flatnonzero(complete_record_mask(records) & in_sweep)
        order = get_order(
            {n: np.append(c[positions], splitters[n]) for n, c in records.items()}
        )
        first_indices = np.minimum.reduceat(order.permutation, order.firsts)
        has_splitter = np.maximum.reduceat(order.permutation, order.firsts) >= len(
            positions
        )
        has_record = first_indices < len(positions)
        unique_positions = positions[first_indices[has_record]]
        slots = np.zeros(len(records[leading_col]), np.uint32)
        columns = {name: column[unique_positions] for name, column in records.items()}
        if origin_fn:
            columns |= origin_fn(row, unique_positions)
            slots[positions] = 1
            slots[unique_positions] = np.arange(len(unique_positions)) + _FIRST_SLOT
        else:
            slots[positions] = order.spread(np.cumsum(has_record) - 1 + _FIRST_SLOT)[
                : len(positions)
            ]
        # Offset by the sweep index so a bucket spanning two sweeps gets a distinct id in each.
        buckets = np.cumsum(has_splitter)[has_record] + sweep
        rows = build_bucket_rows(row["block"].as_py(), buckets, **columns)
        # Attach the slots to a single row so results can be mapped back to their positions.
        slots_row = row["block"].as_py() % 1_000_003 % max(len(rows), 1)
        slot_cells = [
            compress_ints(slots) if i == slots_row else None for i in range(len(rows))
        ]
        return rows.append_column("slots", pa.array(slot_cells, pa.binary()))

    def evaluate_bucket(bucket: pa.Table) -> pa.Table:
        results = evaluate_fn(
            bucket, get_order(_decode_columns(bucket, dtypes))
        ).astype(result_dtype)
        results = to_binary_cells(
            results, get_cell_offsets(bucket[leading_col], dtypes[leading_col])
        )
        return bucket.select(["block", "bucket", "slots"]).append_column(
            "verdicts", results
        )

    def evaluate_sweep(sweep: int, low: int, high: int) -> DataFrame:
        bucketed = spec.blocks.mapInArrow(
            lambda batches: (
                partition_block(row, sweep, low, high) for row in _rows(batches)
            ),
            f"block long, bucket long, {_binary_schema([*column_names, 'slots'])}",
        )
        schema = "block long, bucket long, slots binary, verdicts binary"
        return (
            bucketed.groupBy("bucket")
            .applyInArrow(evaluate_bucket, schema)
            .selectExpr("*", f"{sweep} sweep")
        )

    def merge_results(block_results: pa.Table) -> pa.Table:
        results = 0
        for sweep in block_results["sweep"].unique():
            rows = block_results.filter(pc.field("sweep") == sweep).sort_by("bucket")
            reserved = np.arange(_FIRST_SLOT, dtype=result_dtype)
            results_by_slot = np.append(
                reserved, from_binary_cells(rows["verdicts"], result_dtype)
            )
            results = (
                results + results_by_slot[decompress_ints(rows["slots"].drop_null()[0])]
            )
        return pa.table(
            {"block": block_results["block"][:1], "verdicts": [compress_ints(results)]}
        )

    splitter_groups = np.array_split(splitters[leading_col], spec.sweeps)[1:]
    boundaries = sorted(
        {0, *(int(group[0]) for group in splitter_groups if len(group)), 2**64}
    )
    sweep_dfs = [
        evaluate_sweep(sweep, *bounds)
        for sweep, bounds in enumerate(pairwise(boundaries))
    ]
    if len(sweep_dfs) > 1:
        sweep_dfs = [stage(df) for df in sweep_dfs]
    by_block = reduce(DataFrame.union, sweep_dfs).groupBy("block")
    results = stage(by_block.applyInArrow(merge_results, "block long, verdicts binary"))
    discard_materialized(*sweep_dfs)
    return results


def rank_records(spec: SortSpec) -> tuple[DataFrame, int]:
    """Return each record's rank in ``verdicts``, along with an upper bound on the ranks.

    Ranks are positive, follow the sort order and may have gaps. Equal records share a rank.
    """
    splitters = _sample_splitters(spec)
    stride = 8 * (spec.n_records // spec.n_buckets + _SAMPLES_PER_BUCKET)
    max_rank = stride * (len(next(iter(splitters.values()))) + spec.sweeps)

    def rank_bucket(bucket: pa.Table, order: SortOrder) -> np.ndarray:
        if len(order.firsts) > stride:
            raise RuntimeError(
                "A bucket is eight times larger than the sample promised"
            )
        return order.ranks() + (bucket["bucket"][0].as_py() * stride + 1)

    return (
        _shuffle_and_evaluate(
            spec, splitters, rank_bucket, np.min_scalar_type(max_rank)
        ),
        max_rank,
    )


def flag_duplicates(
    spec: SortSpec,
    origin_fn: Callable[[pa.StructScalar, np.ndarray], Records],
    origin_dtypes: dict[str, np.dtype],
) -> DataFrame:
    """Flag each record with 1 if it duplicates a record with a smaller origin, otherwise 0.

    The origins returned by ``origin_fn`` must increase with position within a block.
    """

    def flag_bucket(bucket: pa.Table, order: SortOrder) -> np.ndarray:
        run_ids = lengths_to_segment_ids(order.run_lengths())
        is_duplicate = np.zeros(len(run_ids), bool)
        for column in _decode_columns(bucket, origin_dtypes).values():
            values = np.where(
                is_duplicate, np.iinfo(column.dtype).max, column[order.permutation]
            )
            is_duplicate |= values > np.minimum.reduceat(values, order.firsts)[run_ids]
        flags = np.empty_like(is_duplicate)
        flags[order.permutation] = is_duplicate
        return flags

    return _shuffle_and_evaluate(
        spec, _sample_splitters(spec), flag_bucket, np.uint8, origin_fn, origin_dtypes
    )
