import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_multiset
from tillstar.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from tillstar.llm.jobs import packed_pieces, read_corpus_table
from tillstar.llm.packing import assemble_sequences, pack_documents


@cache
def fewest_bins(items, capacity):
    if not items:
        return 0
    first, *others = items
    subsets = {
        subset for size in range(len(items)) for subset in combinations(others, size)
    }
    remainders = (
        Counter(others) - Counter(subset)
        for subset in subsets
        if first + sum(subset) <= capacity
    )
    return 1 + min(
        fewest_bins(tuple(sorted(remaining.elements())), capacity)
        for remaining in remainders
    )


def expand_bins(patterns):
    return [
        sorted(pattern.items.elements())
        for pattern in patterns
        for _ in range(pattern.bins)
    ]


def compute_reference_pieces(doc_id, ids, capacity):
    ends = list(range(len(ids), 0, -capacity))[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, crc32(
            struct.pack(f"<{end - start}I", *ids[start:end])
        )


def validate_sequences(pieces, rows, encode, capacity):
    expected = (
        piece
        for doc_id, text in rows
        for piece in compute_reference_pieces(doc_id, [*encode(text), 0], capacity)
    )
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 40) | st.integers(9, 20), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = reduce_by_dominance(Counter(items), 40)
    assert all(sum(bin_items) <= 40 for bin_items in expand_bins(fixed))
    assert sum(map(Counter, expand_bins(fixed)), remaining) == Counter(items)
    total_bins = len(expand_bins(fixed)) + fewest_bins(
        tuple(sorted(remaining.elements())), 40
    )
    assert total_bins == fewest_bins(tuple(sorted(items)), 40)


def test_dominance_reduction_fixes_bins_of_one_to_three_items():
    fixed, remaining = reduce_by_dominance(Counter([99, 70, 30, 45, 28, 26]), 100)
    assert (expand_bins(fixed), remaining) == ([[99], [30, 70], [26, 28, 45]], {})


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(Counter(items), 20)))
    ) == sorted(loads)


def test_plan_for_billions_of_pieces_has_few_patterns_and_low_padding():
    histogram = {length: 10**10 // (length + 200) for length in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    assert len(patterns) < 4 * 2048
    assert sum(pattern.bins for pattern in patterns) * 2048 < 1.001 * sum(
        n * size for size, n in histogram.items()
    )


def test_packs_edge_case_documents_without_losing_tokens(spark, tokenizer, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (30, 31, 32, 63)),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    packed_df = pack_documents(
        with_conflicting_columns(
            create_corpus_df(spark, rows), "length", "position", "range"
        ),
        tokenizer,
        32,
    )
    sequences = validate_sequences(packed_df.collect(), rows, plain_ids, 32)
    expected = {
        seq_id: [token for piece in pieces for token in piece.ids]
        for seq_id, pieces in sequences.items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )
    assert pack_documents(create_corpus_df(spark, []), tokenizer).count() == 0


def test_packs_sample_documents_with_under_one_percent_padding(
    spark, sample_dir, plain_ids
):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = packed_pieces(spark, sample_dir).collect()
    assert len(validate_sequences(pieces, rows, plain_ids, 2048)) * 2048 < 1.01 * sum(
        row.length for row in pieces
    )
