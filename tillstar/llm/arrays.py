"""Small NumPy and Arrow helpers for work inside tasks.

Ragged data is kept as one flat array with ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def generate_random_uint64(seed: int, count: int) -> np.ndarray:
    """Random 64-bit numbers that depend on the seed alone, not on a library's version."""
    start = mix64(np.array([seed % 2**64], np.uint64))
    return mix64(start + GOLDEN_GAMMA * np.arange(1, count + 1, dtype=np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_row_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of rows with these lengths, its row and its place in the row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts


def find_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The place of each value in ``table``, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(table))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def unpack_binary(
    column: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column as flat numbers with their bounds. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`unpack`: a binary column with one value for each row."""
    offsets = bounds.astype(np.int64) * flat.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
