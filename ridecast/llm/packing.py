"""Pack tokenized documents into training sequences, splitting documents only when necessary.

Spark tokenizes and splits the documents, then hash-partitions the pieces into bounded-size shards.
Each shard therefore has the corpus's length distribution and is packed independently using bin
completion.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecast.llm.arrays import (
    split_batches,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from ridecast.llm.bin_completion import pack_by_bin_completion
from ridecast.llm.documents import select_id_and_text
from ridecast.llm.staging import stage
from ridecast.llm.token_lookup import broadcast_tokenizer

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 20_000
STEPS_PER_PIECE = 50

_MAX_TASKS = 50_000
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int, with_ids: bool
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split every ``capacity`` tokens."""
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            ids, offsets = get_tokenizer().token_ids(chunk["text"])
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                np.diff(offsets) + 1,
            )
            n_pieces = -(-doc_lengths // capacity)
            rows = lengths_to_segment_ids(n_pieces)
            piece_indices = expand_ranges(np.zeros_like(doc_lengths), n_pieces)
            lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(piece_offsets)
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    piece_offsets, ids.astype(np.int32)
                )
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        split_documents,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``."""
    # Materialize row ids so task retries assign the same shards. They also salt duplicate rows.
    staged = stage(pieces.withColumn("row", F.monotonically_increasing_id()))
    n_shards = max(1, -(-staged.count() // shard_pieces))
    shard_id = F.pmod(F.xxhash64("row"), n_shards).cast("int")
    sharded = staged.select(*pieces.columns, shard_id.alias("shard"))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        lengths = shard["length"].to_pylist()
        bins = pack_by_bin_completion(lengths, capacity, steps_per_piece * len(lengths))
        packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        pieces_per_bin = np.fromiter(map(len, bins), np.int64)
        bin_ids = lengths_to_segment_ids(pieces_per_bin)
        shard_offsets = lengths_to_offsets(packed_lengths)[:-1]
        offsets = (
            shard_offsets - shard_offsets[lengths_to_offsets(pieces_per_bin)[bin_ids]]
        )
        length_order = np.argsort(packed_lengths, kind="stable")
        sequence_ids = bin_ids[length_order] * n_shards + shard["shard"][0].as_py()
        packed = shard.drop_columns("shard").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets[length_order]))

    schema = StructType(list(sharded.drop("shard").schema))
    schema = schema.add("sequence_id", "long").add("offset", "long")
    # Shards are small but CPU-intensive, so prevent Spark from coalescing them into one task.
    by_shard = sharded.repartitionById(min(n_shards, _MAX_TASKS), "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(pack_shard, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    with_ids: bool = False,
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, minimizing the sequence count.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. Returns one row per piece with
    ``doc_id``, the ``piece`` index, its ``start`` in the document, ``length``, ``ids_crc32`` (over
    little-endian 32-bit ids), ``ids`` if ``with_ids`` is set, ``sequence_id``, and its ``offset``
    in that sequence. Pieces within a sequence are contiguous.

    Null or empty text yields only the EOS token. Every row is packed, including duplicates and rows
    with a null id. Pieces of equal length are assigned in id order. Each shard has a search budget
    of ``steps_per_piece`` steps per piece, after which the best complete packing so far is used.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    pieces = tokenize_and_split(docs, tokenizer_path, capacity, eos_id, with_ids)
    return pack_pieces(pieces, capacity, shard_pieces, steps_per_piece)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces packed ``with_ids`` into one row per sequence of ``ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
