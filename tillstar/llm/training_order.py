"""Write token ids to binary shards, pre-shuffled into training order.

Documents are sorted by id and concatenated into one token stream, which is split into fixed-length sequences. A keyed
permutation, computed independently by each task, assigns every sequence a *slot*: its index in the shuffled order. Each
shard stores a contiguous range of slots with no header, so a trainer can read sequentially and resume from any slot
with a single seek. The output bytes depend only on the documents and the settings, never on partitioning or retries.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillstar.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack_binary,
    run_starts,
    unpack_binary,
)
from tillstar.llm.feistel import FeistelPermutation
from tillstar.llm.steps import CachedBroadcast, resolve_file_system, working_space
from tillstar.llm.tokenizer import Tokenizer
from tillstar.sources.files import HadoopFileSystem

MANIFEST = "manifest.json"
READ_BYTES = 2**22


@dataclass(frozen=True)
class ShardSettings:
    """Settings for writing shards.

    Attributes:
        key: Shuffle seed; use a different one for each epoch.
        end_id: Token id appended to every document and used to pad the last sequence of the stream.
        waves: Number of passes used to write the shards. Each pass reads all tokens but shuffles only those of its own
            shards, so more waves need less executor disk space.
    """

    sequence_length: int = 2048
    sequences_per_shard: int = 16384
    key: int = 0
    end_id: int = 0
    waves: int = 2


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. ``tokens`` excludes padding, and ``dtype`` is a NumPy dtype string."""

    tokenizer: str
    dtype: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    key: int
    end_id: int

    @classmethod
    def read(cls, folder: str) -> "Manifest":
        fs, path = resolve_file_system(folder)
        with fs.open_input_stream(f"{path}/{MANIFEST}") as stream:
            return cls(**json.loads(stream.read()))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose ``forward`` maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots_of(self, shard: int) -> range:
        return range(self.sequences)[
            shard * self.sequences_per_shard : (shard + 1) * self.sequences_per_shard
        ]


def write_shards(
    documents_df: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    settings: ShardSettings = ShardSettings(),
) -> Manifest:
    """Tokenize the documents and write the shards, followed by the manifest.

    ``folder`` must be accessible from every executor and must not already contain a manifest.

    Each row is one document, and rows are not deduplicated. Null or empty text produces only ``end_id``. Null ids sort
    first, and ties are broken by a hash of the text. Empty input produces a manifest with no shards.
    """
    spark = documents_df.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.exists(f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds shards")
    dtype = "<u2" if max(tokenizer.size, settings.end_id + 1) <= 2**16 else "<u4"
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        documents_df.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenize_fn = partial(
        _tokenise, CachedBroadcast(spark, tokenizer), settings.end_id, dtype
    )

    with working_space(spark) as materialize:
        tokens_df = materialize(
            sorted_df.mapInArrow(
                tokenize_fn, "part long, start long, length long, ids binary"
            )
        ).rows
        part_sizes = dict(tokens_df.groupBy("part").sum("length").collect())
        part_starts = lengths_to_offsets(
            [part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)]
        )
        layout = (
            settings.sequence_length,
            settings.sequences_per_shard,
            settings.key,
            settings.end_id,
        )
        manifest = Manifest(tokenizer.version, dtype, int(part_starts[-1]), *layout)
        fs.make_folder(folder)
        for wave in range(min(settings.waves, manifest.shards)):
            shards = range(wave, manifest.shards, settings.waves)
            split_fn = partial(_sequence_fragments, manifest, part_starts, shards)
            fragments_df = tokens_df.mapInArrow(
                split_fn, "task int, slot long, position long, ids binary"
            )
            partitioned_df = fragments_df.repartitionById(
                len(shards), "task"
            ).sortWithinPartitions("slot", "position")
            write_fn = partial(_write_shard, manifest, fs.absolute(folder), shards)
            partitioned_df.select("ids").mapInArrow(
                write_fn, "shard long"
            ).write.format("noop").mode("append").save()
    fs.create_text(f"{folder}/{MANIFEST}", json.dumps(asdict(manifest)))
    return manifest


def read_slots(
    folder: str, manifest: Manifest, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the slots in ``[start, stop)`` as 2D arrays with one sequence per row. Does not require Spark."""
    fs, path = resolve_file_system(folder)
    stop = manifest.sequences if stop is None else min(stop, manifest.sequences)
    while start < stop:
        shard, slot_offset = divmod(start, manifest.sequences_per_shard)
        shard_stop = min(stop, manifest.slots_of(shard).stop)
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as stream:
            stream.seek(slot_offset * manifest.stride)
            while start < shard_stop:
                batch_size = min(
                    shard_stop - start, max(1, READ_BYTES // manifest.stride)
                )
                ids = np.frombuffer(
                    stream.read(batch_size * manifest.stride), manifest.dtype
                )
                yield ids.reshape(batch_size, manifest.sequence_length)
                start += batch_size


def read_shards(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Read each ``slot`` from ``start`` on, with its ``shard``, ``sequence`` index in the stream and raw ``ids``."""
    folder = HadoopFileSystem(spark, folder).absolute(folder)
    manifest = Manifest.read(folder)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slot = max(start, manifest.slots_of(shard).start)
            for ids in read_slots(
                folder, manifest, slot, manifest.slots_of(shard).stop
            ):
                slots = np.arange(slot, slot + len(ids))
                slot += len(ids)
                packed_ids = pack_binary(
                    ids.ravel(), np.arange(len(ids) + 1) * manifest.sequence_length
                )
                columns = [
                    slots,
                    np.full(len(ids), shard),
                    manifest.order.backward(slots),
                    packed_ids,
                ]
                yield pa.record_batch(columns, ["slot", "shard", "sequence", "ids"])

    shards = range(manifest.shards)[start // manifest.sequences_per_shard :]
    shard_ids_df = spark.range(
        shards.start, shards.stop, numPartitions=max(1, len(shards))
    )
    return shard_ids_df.mapInArrow(
        read_partition, "slot long, shard long, sequence long, ids binary"
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _tokenise(
    tokenizer: CachedBroadcast, end_id: int, dtype: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids with its partition id (``part``) and offset in that partition (``start``)."""
    partition_id = TaskContext.get().partitionId()
    token_count = 0
    for batch, ids, offsets in tokenizer.value.documents(batches, end_id):
        columns = [
            np.full(len(batch), partition_id),
            token_count + offsets[:-1],
            np.diff(offsets),
            pack_binary(ids.astype(dtype), offsets),
        ]
        yield pa.record_batch(columns, ["part", "start", "length", "ids"])
        token_count += len(ids)


def _contiguous_segments(
    manifest: Manifest, part_starts: np.ndarray, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the position and token ids of each contiguous segment, padding the one that ends the stream."""
    for batch in batches:
        ids, offsets = unpack_binary(batch["ids"], manifest.dtype)
        positions = part_starts[batch["part"].to_numpy()] + batch["start"].to_numpy()
        segment_starts = np.flatnonzero(run_starts(positions - offsets[:-1]))
        for start, stop in pairwise([*segment_starts, len(batch)]):
            position = int(positions[start])
            segment = ids[offsets[start] : offsets[stop]]
            padding = (
                -manifest.tokens % manifest.sequence_length
                if position + len(segment) == manifest.tokens
                else 0
            )
            yield position, np.pad(
                segment, (0, padding), constant_values=manifest.end_id
            )


def _sequence_fragments(
    manifest: Manifest, part_starts: np.ndarray, shards: range, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the sequences of the given shards, split into fragments where they cross a segment boundary."""
    seq_len = manifest.sequence_length
    for position, ids in _contiguous_segments(manifest, part_starts, batches):
        sequence_indices = np.arange(
            position // seq_len, (position + len(ids) - 1) // seq_len + 1
        )
        starts = np.maximum(sequence_indices * seq_len, position)
        slots = manifest.order.forward(sequence_indices)
        task, wave = np.divmod(slots // manifest.sequences_per_shard, shards.step)
        columns = [
            task.astype(np.int32),
            slots,
            starts,
            pack_binary(ids, np.append(starts - position, len(ids))),
        ]
        yield pa.record_batch(columns, ["task", "slot", "position", "ids"]).filter(
            wave == shards.start
        )


def _write_shard(
    manifest: Manifest, folder: str, shards: range, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Write a shard to a temporary file and rename it once complete, so failed or repeated attempts are safe."""
    shard = shards[TaskContext.get().partitionId()]
    fs, path = resolve_file_system(folder)
    temp_path = f"{path}/.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        bytes_written = sum(
            stream.write(unpack_binary(batch["ids"])[0]) for batch in batches
        )
    if bytes_written != len(manifest.slots_of(shard)) * manifest.stride:
        raise OSError(f"shard {shard} is incomplete: {bytes_written} bytes")
    fs.move(temp_path, f"{path}/{_shard_name(shard)}")
    yield pa.record_batch({"shard": [shard]})
