"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Tasks tokenize and split the documents. The bin-packing plan is computed globally from a histogram of piece lengths, so
no capacity is wasted at partition boundaries. Each piece is then assigned a slot based on its rank by length.
Token ids are written once and are excluded from the ranking step.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillstar.llm.arrays import Batches, lengths_to_offsets, expand_row_indices
from tillstar.llm.bin_plan import BinPattern, plan_bins
from tillstar.llm.steps import CachedBroadcast, broadcast_if_small, working_space
from tillstar.llm.tokenizer import Tokenizer
from tillstar.operators.numbering import with_running_total
from tillstar.sources.workspace import save

PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
PLACEMENTS_SCHEMA = "key long, sequence_id long, offset long, fixed boolean"

# The slots for one pattern and length: ``each`` consecutive slots per sequence, from ``offset``, in ``bins`` sequences.
RUN_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("length", "first_sequence", "bins", "each", "offset", "fixed")
    ]
)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    *,
    end_id: int = 0,
    with_ids: bool = True
) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` (contiguous from 0) and its ``offset`` in that sequence.

    Each document is tokenized (null text yields no tokens) and terminated with ``end_id``. Documents longer than
    ``capacity`` are split into a first piece holding the remainder, followed by full-length pieces. Each piece has its
    ``doc_id``, its index ``piece``, its ``start`` in the document, its ``length``, the CRC-32 of its little-endian
    32-bit token ids and, if ``with_ids`` is set, the ``ids``. ``fixed`` indicates whether its sequence was proven to be
    part of an optimal packing.

    Every row is treated as a separate document, so duplicate rows are packed again and null ids are passed through.
    Pieces of equal length are placed in id order, so results are deterministic.
    """
    spark = documents.sparkSession
    split_fn = partial(
        _split_documents, CachedBroadcast(spark, tokenizer), capacity, end_id, with_ids
    )
    texts = documents.select(col("doc_id").cast("long"), "text")
    sort_keys = [
        col(name) for name in ("length", "doc_id", "piece", "start", "ids_crc32", "key")
    ]
    with working_space(spark) as materialize:
        pieces = save(
            texts.mapInArrow(split_fn, PIECES_SCHEMA).withColumn(
                "key", monotonically_increasing_id()
            )
        ).rows
        runs = _patterns_to_runs(
            plan_bins(dict(pieces.groupBy("length").count().collect()), capacity)
        )
        ranks = with_running_total(
            pieces.select(sort_keys), sort_keys, "length", materialize
        ).select("key", "position")
        placements = save(
            ranks.mapInArrow(partial(_assign_to_sequences, runs), PLACEMENTS_SCHEMA)
        )
    packed = pieces.join(broadcast_if_small(placements), "key").drop("key")
    return packed if with_ids else packed.drop("ids")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_documents(
    tokenizer: CachedBroadcast,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids, doc_offsets in tokenizer.value.documents(batches, end_id):
        full_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
        row_indices, piece_indices = expand_row_indices(full_pieces + 1)
        lengths = np.where(piece_indices == 0, remainder[row_indices] + 1, capacity)
        piece_offsets = lengths_to_offsets(lengths)
        token_lists = pa.ListArray.from_arrays(
            piece_offsets.astype(np.int32), token_ids.view(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[row_indices],
                "length": lengths,
                "ids_crc32": pa.array(
                    [crc32(token_ids[a:b]) for a, b in pairwise(piece_offsets)],
                    pa.int64(),
                ),
                "ids": (
                    token_lists
                    if with_ids
                    else pa.nulls(len(token_lists), token_lists.type)
                ),
            }
        )


def _patterns_to_runs(patterns: list[BinPattern]) -> np.ndarray:
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, slots_per_bin in pattern.items.items():
            runs.append(
                (
                    length,
                    first_sequence,
                    pattern.bins,
                    slots_per_bin,
                    offset,
                    pattern.fixed,
                )
            )
            offset += length * slots_per_bin
        first_sequence += pattern.bins
    return np.array(sorted(runs), RUN_DTYPE)


def _assign_to_sequences(
    runs: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Assign pieces to sequences round-robin by rank, which spreads the copies of a document across sequences."""
    first_ranks = lengths_to_offsets(runs["bins"] * runs["each"])
    for batch in batches:
        ranks = batch["position"].to_numpy() - 1
        run_indices = np.searchsorted(first_ranks, ranks, side="right") - 1
        run = runs[run_indices]
        slot, sequence = np.divmod(ranks - first_ranks[run_indices], run["bins"])
        placement = [
            run["first_sequence"] + sequence,
            run["offset"] + slot * run["length"],
            run["fixed"] > 0,
        ]
        yield pa.record_batch(
            [batch["key"], *placement], ["key", "sequence_id", "offset", "fixed"]
        )
