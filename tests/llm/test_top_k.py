from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_partitioned_df, with_conflicting_columns
from tests.support.compare import to_multiset, rows_of
from tillstar.llm.jobs import nearest_vectors, read_corpus_table
from tillstar.llm.top_k import SearchBlocks, SortedLists, quantise, top_k

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def brute_force_top_k(rows, query_stride, k):
    vectors = [(vec_id, [floor(256 * x) for x in vector]) for vec_id, vector in rows]
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    "blocks", [SearchBlocks(), SearchBlocks(candidates=70, queries=30)]
)
def test_top_k_matches_brute_force_on_ties_and_edge_cases(spark, blocks):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(150, 6)),
        *rng.integers(-1, 2, (100, 6)),
        *np.ones((60, 6)),
        np.zeros(6),
    ]
    rows = [(i - 20, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [
        (500, []),
        (505, [-0.001]),
        (510, [0] * 8 + [9e6]),
        (511, [0] * 8 + [9e6]),
        rows[1],
    ]
    invalid_rows = [
        (600, None),
        (605, [1.0, None]),
        (610, [nan]),
        (615, [-inf]),
        (620, [1e300]),
        (None, [5.0]),
    ]
    valid_df = quantise(
        with_conflicting_columns(
            create_partitioned_df(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA),
            "vector",
            "score",
        )
    )
    assert rows_of(
        top_k(valid_df.filter("vec_id % 5 = 0"), valid_df, 4, blocks)
    ) == to_multiset(brute_force_top_k(rows, 5, 4))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    rows = [(i, [i - 1.0]) for i in range(size)]
    vectors_df = quantise(create_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA))
    assert rows_of(top_k(vectors_df, vectors_df, 5)) == to_multiset(
        brute_force_top_k(rows, 1, 5)
    )


def test_search_stops_early_when_no_unseen_candidate_can_qualify():
    vectors = np.random.default_rng(2).integers(-5, 6, (10_000, 3))
    vectors[:2, 0] = -1000
    ((_, candidates, unread_count),) = SortedLists(vectors).finalists(
        np.array([[-9, 1, 0]]), np.ones((1, 10_000), bool), 2
    )
    assert candidates.tolist() == [0, 1] and unread_count >= 5000


def test_nearest_vectors_matches_brute_force_on_sample_data(spark, large_sample_dir):
    rows = (
        read_corpus_table(spark, large_sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert rows_of(nearest_vectors(spark, large_sample_dir)) == to_multiset(
        brute_force_top_k(rows, 50, 5)
    )
