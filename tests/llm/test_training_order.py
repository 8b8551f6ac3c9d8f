from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.feistel import FeistelPermutation
from tillstar.llm.training_order import (
    Manifest,
    ShardSettings,
    read_shards,
    read_slots,
    write_shards,
)

SETTINGS = ShardSettings(
    sequence_length=64, sequences_per_shard=50, key=11, end_id=50256
)
ROWS = [
    (None, "no id"),
    *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 5 * n) for n in range(30))]),
    (99, "twice"),
    (99, "twice"),
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    indices = np.arange(size)
    permutation = FeistelPermutation(size, key=3)
    assert (
        sorted(permutation.forward(indices))
        == list(indices)
        == list(permutation.backward(permutation.forward(indices)))
    )


def test_permutation_decorrelates_neighbours_and_depends_on_key():
    indices = np.arange(20_000)
    slots, other_slots = (
        FeistelPermutation(len(indices), key).forward(indices) for key in (0, 1)
    )
    for x, y in [(indices, slots), (slots[1:], slots[:-1]), (slots, other_slots)]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03
    large_permutation = FeistelPermutation(10**13 + 7, key=0)
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, key=0).forward(np.array([5]))


def test_shards_contain_all_tokens_and_reads_resume_from_slot(
    spark, tmp_path, tokenizer, plain_ids
):
    output_dir = str(tmp_path)
    manifest = write_shards(
        with_conflicting_columns(create_corpus_df(spark, ROWS), "ids", "slot"),
        output_dir,
        tokenizer,
        SETTINGS,
    )
    token_stream = [token for _, text in ROWS for token in [*plain_ids(text), 50256]]
    assert manifest == Manifest.read(output_dir) and manifest.tokens == len(
        token_stream
    )

    shard_files = sorted(tmp_path.glob("shard-*.bin"))
    assert len(shard_files) > 4 and {
        file.stat().st_size for file in shard_files[:-1]
    } == {50 * 64 * 2}
    sequences_by_slot = np.concatenate(
        [np.fromfile(file, "<u2") for file in shard_files]
    ).reshape(-1, 64)
    unshuffled_sequences = sequences_by_slot[
        manifest.order.forward(np.arange(len(sequences_by_slot)))
    ]
    assert unshuffled_sequences.ravel().tolist() == token_stream + [50256] * (
        -len(token_stream) % 64
    )

    assert np.array_equal(
        np.concatenate(list(read_slots(output_dir, manifest, 73))),
        sequences_by_slot[73:],
    )
    resumed_rows = read_shards(spark, output_dir, 73).orderBy("slot").collect()
    assert [(row.slot, row.shard) for row in resumed_rows] == [
        (slot, slot // 50) for slot in range(73, len(sequences_by_slot))
    ]
    assert all(
        row.ids == unshuffled_sequences[row.sequence].tobytes() for row in resumed_rows
    )
    with pytest.raises(FileExistsError):
        write_shards(create_corpus_df(spark, ROWS), output_dir, tokenizer, SETTINGS)


def test_output_bytes_are_independent_of_partitioning_batch_size_and_waves(
    spark, tmp_path, tokenizer, session_settings
):
    write_shards(
        create_corpus_df(spark, ROWS, 1),
        str(tmp_path / "a"),
        tokenizer,
        replace(SETTINGS, waves=1),
    )
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    write_shards(
        create_corpus_df(spark, ROWS[::-1], 5),
        str(tmp_path / "b"),
        tokenizer,
        replace(SETTINGS, waves=3),
    )
    output_a, output_b = (
        {file.name: file.read_bytes() for file in (tmp_path / name).glob("[!.]*")}
        for name in "ab"
    )
    assert output_a == output_b


def test_empty_corpus_writes_no_shards(spark, tmp_path, tokenizer):
    assert (
        write_shards(create_corpus_df(spark, []), str(tmp_path), tokenizer).shards == 0
    )
    assert read_shards(spark, str(tmp_path)).count() == 0
