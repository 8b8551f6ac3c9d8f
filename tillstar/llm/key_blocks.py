"""Exact counts and joins for rows that each hold many 64-bit keys, such as one for every word of a text.

A shuffled row for each key would cost many times the text. So neighbouring rows form a ``block``, whose distinct
``keys`` travel packed with their ``counts``, in one row for each ``bucket``. One more row, without a bucket, holds the
block's ``rows`` and the ``slots`` of all their keys among the distinct ones, and meets the answers of the buckets.
A key comes once from each block however common it is there, and the number of buckets follows the number of keys, so a
larger input makes more groups rather than larger ones.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    lengths_to_offsets,
    find_indices,
    pack_binary,
    run_starts,
    unpack_binary,
)
from tillstar.sources.workspace import Materializer

BUCKET_KEYS = 2**19
# Starting a Python task costs more than a bucket does, so a task takes several, one after another.
TASK_BUCKETS = 16
# Every wave shuffles the packed table again, so there are few of them, and none for less than about so many keys.
WAVE_KEYS, MAX_WAVES = 2**25, 3
BLOCK_COLUMNS = "block long, bucket long, keys binary, counts binary, n_slots long, slots binary, rows binary"
ANSWER_COLUMNS = "block long, bucket long, hits binary, found binary"
NUMPY_TYPES = {"bigint": "<i8", "double": "<f8", "boolean": "?"}

# Keys travel multiplied by GOLDEN, which spreads them over the buckets. This factor undoes that.
_UNDO_GOLDEN = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

BlockUpdateFn = Callable[[int, bytes, np.ndarray, np.ndarray], pa.Table]


class PackedTable(NamedTuple):
    """Rows that each hold many records of one type, from one of so many ``buckets``."""

    rows: DataFrame
    record: np.dtype
    buckets: int


def estimate_bucket_count(n_keys: int) -> int:
    """The number of buckets for about so many keys."""
    return n_keys // BUCKET_KEYS + 1


def build_key_block(
    block: int,
    rows: bytes,
    keys: np.ndarray,
    buckets: int,
    present: np.ndarray | None = None,
) -> pa.Table:
    """The :data:`BLOCK_COLUMNS` of one whole block. Places that are not ``present`` are neither counted nor joined."""
    places = slice(None) if present is None else np.flatnonzero(present)
    ordered, order = _sort_with_indices(keys[places].view(np.uint64) * GOLDEN_GAMMA)
    is_first = run_starts(ordered)
    starts = np.flatnonzero(is_first)
    slots = np.zeros(len(keys), np.int32)
    slots[order if present is None else places[order]] = np.cumsum(
        is_first, dtype=np.int32
    )
    dealt = _split_by_bucket(
        ordered[starts],
        buckets,
        counts=np.diff(starts, append=len(ordered)).astype(np.int32),
    )
    home = pa.table(
        {"n_slots": [len(slots)], "slots": [_compress_slots(slots)], "rows": [rows]}
    )
    both = pa.concat_tables([dealt, home], promote_options="default")
    return both.add_column(0, "block", pa.array(np.full(len(both), block)))


def count_keys(
    blocks: DataFrame,
    buckets: int,
    min_count: int,
    keep: Materializer,
    *,
    with_rare: bool = False,
) -> tuple[DataFrame, PackedTable]:
    """The ``count`` of each ``key`` that occurs ``min_count`` times, and a small unique ``number`` for it.

    ``with_rare`` adds the other keys, with the number -1. The same shuffle gives the answers for :func:`receive`, which
    tell every block the ``key`` and ``number`` of those that it holds.
    """
    record = np.dtype([("key", "<i8"), ("number", "<i8")])

    def add_up(bucket: pa.Table) -> pa.Table:
        keys, bounds = _unpack_chunked(bucket["keys"], np.uint64)
        ordered, order = _sort_with_indices(keys)
        starts = np.flatnonzero(run_starts(ordered))
        counts = np.diff(
            lengths_to_offsets(_unpack_chunked(bucket["counts"], np.int32)[0][order])[
                np.append(starts, len(keys))
            ]
        )
        is_listed = with_rare | (counts >= min_count)
        listed = (ordered[starts[is_listed]] * _UNDO_GOLDEN).view(np.int64)
        counts = counts[is_listed]
        is_frequent = counts >= min_count
        numbers = np.where(
            is_frequent,
            (np.cumsum(is_frequent) - 1) * buckets + bucket["bucket"][0].as_py(),
            -1,
        )
        at = np.empty(len(keys), np.int64)
        at[order] = np.repeat(
            _mask_to_positions(is_listed), np.diff(starts, append=len(keys))
        )
        answers = _build_lookup_results(
            bucket,
            np.asarray(np.rec.fromarrays([listed, numbers], dtype=record)),
            at,
            bounds,
        )
        totals = pa.table({"key": listed, "count": counts, "number": numbers})
        return pa.concat_tables([totals, answers], promote_options="default")

    dealt = _repartition_and_group(
        blocks.filter("bucket IS NOT NULL").select("block", "bucket", "keys", "counts"),
        "bucket",
        buckets,
    )
    both = keep(
        dealt.applyInArrow(
            add_up, f"key long, count long, number long, {ANSWER_COLUMNS}"
        )
    ).rows
    answers = both.filter("block IS NOT NULL").select(
        "block", "bucket", "hits", "found"
    )
    return both.filter("block IS NULL").select("key", "count", "number"), PackedTable(
        answers, record, buckets
    )


def build_packed_table(
    table: DataFrame, buckets: int, keep: Materializer
) -> PackedTable:
    """A table with a unique ``key``, written once in the form in which :func:`look_up` shuffles it."""
    record = np.dtype(
        [(name, NUMPY_TYPES[kind]) for name, kind in table.dtypes if name != "key"]
    )

    def part(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        keys, order = _sort_with_indices(
            rows["key"].to_numpy().view(np.uint64) * GOLDEN_GAMMA
        )
        records = np.rec.fromarrays(
            [rows[name].to_numpy()[order] for name in record.names], dtype=record
        )
        return _split_by_bucket(keys, buckets, records=np.asarray(records)).to_batches()

    def place(batches: Batches) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BUCKET_KEYS:
                yield from part(held)
                held, size = [], 0
        if size:
            yield from part(held)

    return PackedTable(
        keep(table.mapInArrow(place, "bucket long, keys binary, records binary")).rows,
        record,
        buckets,
    )


def look_up_keys(blocks: DataFrame, table: PackedTable) -> PackedTable:
    """The answers for :func:`receive` from a :func:`packed_table` that has the same buckets as the blocks."""
    record, buckets = table.record, table.buckets

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        keys, bounds = _unpack_chunked(asked["keys"], np.int64)
        at = find_indices(keys, _unpack_chunked(held["keys"], np.int64)[0])
        return _build_lookup_results(
            asked, _unpack_chunked(held["records"], record)[0], at, bounds
        )

    dealt = _repartition_and_group(
        blocks.filter("bucket IS NOT NULL").select("block", "bucket", "keys"),
        "bucket",
        buckets,
    )
    answers = dealt.cogroup(
        _repartition_and_group(table.rows, "bucket", buckets)
    ).applyInArrow(answer, ANSWER_COLUMNS)
    return PackedTable(answers, record, buckets)


def apply_lookup_results(
    blocks: DataFrame,
    n_slots: int,
    answers: PackedTable,
    update: BlockUpdateFn,
    schema: str = BLOCK_COLUMNS,
) -> DataFrame:
    """What ``update`` makes of each written block and its answers. The blocks hold ``n_slots`` slots at most.

    It is given the block's number and ``rows``, the records that were found, and the place of each key's record or -1.
    """
    record = answers.record
    buckets = estimate_bucket_count(n_slots)

    def meet(home: pa.Table, received: pa.Table) -> pa.Table:
        (block,), received = home.to_pylist(), received.sort_by("bucket")
        at = _mask_to_positions(
            np.append(False, _unpack_chunked(received["hits"], bool)[0])
        )
        slots = _decompress_slots(block["slots"], block["n_slots"])
        return update(
            block["block"],
            block["rows"],
            _unpack_chunked(received["found"], record)[0],
            at.take(slots),
        )

    homes = _repartition_and_group(
        blocks.filter("bucket IS NULL").select("block", "n_slots", "slots", "rows"),
        "block",
        buckets,
    )
    return homes.cogroup(
        _repartition_and_group(answers.rows, "block", buckets)
    ).applyInArrow(meet, schema)


def waves(rows: DataFrame, n_keys: int) -> list[DataFrame]:
    """All blocks, in parts to join one after another, so that only one part's shuffle files are on disk at a time."""
    count = min(n_keys // WAVE_KEYS + 1, MAX_WAVES)
    return [rows.filter(f"block % {count} = {wave}") for wave in range(count)]


def _repartition_and_group(rows: DataFrame, by: str, buckets: int) -> GroupedData:
    """Groups, in enough tasks for the keys of so many buckets, and for every core if there is work for it."""
    tasks = max(
        buckets // TASK_BUCKETS,
        min(buckets, rows.sparkSession.sparkContext.defaultParallelism),
    )
    return rows.repartition(tasks, by).groupBy(by)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Well-spread unsigned keys in rising order, and the place that each had.

    Sorting numbers is much quicker than sorting places by them, so each place rides in its key's lowest bits. The few
    keys that differ only there are put right afterwards.
    """
    low_bits = np.uint64(2 ** len(keys).bit_length() - 1)
    tagged = keys & ~low_bits
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    tagged &= low_bits
    order = tagged.view(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        return ordered[mended], order[mended]
    return ordered, order


def _split_by_bucket(keys: np.ndarray, buckets: int, **lists: np.ndarray) -> pa.Table:
    """Sorted keys and their lists, cut by ``bucket``.

    Buckets rise along the keys, so answers in the order of their buckets need not repeat the keys.
    """
    least_keys = np.arange(buckets, dtype=np.uint64) * np.uint64((2**64 - 1) // buckets)
    starts = np.searchsorted(keys, least_keys)
    filled = np.flatnonzero(np.diff(starts, append=len(keys)))
    bounds = np.append(starts[filled], len(keys))
    return pa.table(
        {
            "bucket": filled,
            **{
                name: pack_binary(flat, bounds)
                for name, flat in {"keys": keys, **lists}.items()
            },
        }
    )


def _build_lookup_results(
    asked: pa.Table, records: np.ndarray, at: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    """For each row of keys, which of them have a record, and these records."""
    is_hit = at >= 0
    hits = np.flatnonzero(is_hit)
    found = pack_binary(records.take(at[hits]), np.searchsorted(hits, bounds))
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "hits": pack_binary(is_hit, bounds),
            "found": found,
        }
    )


def _mask_to_positions(is_chosen: np.ndarray) -> np.ndarray:
    """The place of each value among the chosen ones, or -1."""
    return np.cumsum(is_chosen) * is_chosen - 1


def _unpack_chunked(
    column: pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    return unpack_binary(column.combine_chunks(), dtype)


def _compress_slots(slots: np.ndarray) -> bytes:
    """The same byte of all slots is put side by side, where small numbers compress well."""
    return pa.compress(
        slots.view(np.uint8).reshape(-1, 4).T.copy(), "zstd", asbytes=True
    )


def _decompress_slots(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, "zstd"), np.uint8).reshape(
        4, count
    )
    return (
        np.stack(planes, axis=1, out=np.empty((count, 4), np.uint8))
        .view(np.int32)
        .ravel()
    )
