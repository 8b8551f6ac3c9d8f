"""Word splitting and hashing shared by all operators. Words are delimited by ASCII whitespace (0x20, 0x09-0x0D)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    lengths_to_offsets,
    expand_row_indices,
    mix64,
    unpack_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time. This bounds array sizes regardless of Spark's batch size.
SLICE_BYTES = 2**21


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_slices(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about :data:`SLICE_BYTES` of ``column`` each. Rows are never split."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(row_offsets // SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint64 hash of each ASCII-lowercased word, and the offsets of each text into those hashes."""
    data, text_offsets = unpack_binary(texts)
    starts, lengths = word_spans(data, text_offsets)
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
        np.uint8
    ) * np.uint8(0x20)
    return hash_spans(lowercased, starts, lengths), np.searchsorted(
        starts, text_offsets
    )


def word_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each word in a buffer of concatenated UTF-8 texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def hash_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive uint64 hash of each row of a ragged numeric array."""
    _, positions = expand_row_indices(np.diff(offsets))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(
            values.astype(np.uint64) + GOLDEN_GAMMA * (positions + 1).view(np.uint64)
        ),
        out=prefix_sums[1:],
    )
    return mix64(np.diff(prefix_sums[offsets]))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a uint64 hash of each byte span. Spans are read in 8-byte blocks, so most words need only one read."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def read_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_windows[offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).view(np.uint64)

    hashes = read_blocks(starts, lengths) + GOLDEN_GAMMA * lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = expand_row_indices(tail_block_counts)
    tail_offsets = 8 * (block_idx + 1)
    tail_blocks = read_blocks(
        starts[long_spans][span_idx] + tail_offsets,
        lengths[long_spans][span_idx] - tail_offsets,
    )
    hashes[long_spans] += hash_rows(tail_blocks, lengths_to_offsets(tail_block_counts))
    return mix64(hashes)
