import random
from itertools import combinations, pairwise

import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    split_lowercase_words,
    generate_text,
    create_partitioned_df,
    with_conflicting_columns,
)
from tests.support.compare import to_multiset, rows_of
from tillstar.llm import steps
from tillstar.llm.components import find_connected_components
from tillstar.llm.crowds import find_remaining_edges
from tillstar.llm.jobs import near_duplicates, read_corpus_table
from tillstar.llm.lsh_forest import (
    ForestSettings,
    generate_candidate_pairs,
    find_leaf_neighbours,
    compute_sketches,
)
from tillstar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillstar.llm.shingles import Similarity, shingle_sets

PAIRS_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})
HIGH_SIMILARITY = Similarity(words=3, percent=85)


def find_min_reachable_ids(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_groups(rows, similarity):
    def compute_shingles(text):
        tokens = split_lowercase_words(text)
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        return {" ".join(tokens[start : start + similarity.words]) for start in starts}

    def meets_jaccard_threshold(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    doc_shingles = [
        (doc_id, compute_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(doc_shingles, 2)
        if meets_jaccard_threshold(a, b)
    ]
    min_ids = find_min_reachable_ids(dict(doc_shingles), edges)
    return [
        (doc_id, len(shingles), min_ids[doc_id], min_ids[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def apply_random_edits(text, num_edits, rng):
    tokens = text.split()
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def generate_near_duplicates(size):
    """Generate texts by lightly editing earlier ones, so many pairs fall on each side of the similarity threshold."""
    rng = random.Random(7)
    texts = [generate_text(0, 100)]
    while len(texts) < size:
        texts.append(apply_random_edits(rng.choice(texts[:20]), rng.randint(1, 4), rng))
    return list(zip(rng.sample(range(1000, 9000), size), texts))


def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, session_settings
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    chain_tokens = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nwords",
        "äö ÄÖ",
        generate_text(5, 30_000),
        generate_text(5, 29_000),
    ]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        generate_text(6, 102),
        generate_text(6, 87),
        generate_text(8, 102),
        generate_text(8, 86),
    ]
    texts += [f"{generate_text(9, 80)} {generate_text(100 + n, 20)}" for n in range(40)]
    rows = [
        *enumerate(texts),
        *generate_near_duplicates(300),
        (3, "one"),
        (None, "one"),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            create_corpus_df(spark, rows), "component_id", "shingles"
        ),
        HIGH_SIMILARITY,
    )
    assert rows_of(groups_df) == to_multiset(brute_force_groups(rows, HIGH_SIMILARITY))


def test_keeps_one_row_per_group_with_broadcast_disabled(
    spark, monkeypatch, session_settings
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (5, generate_text(1, 100)),
        (2, generate_text(1, 90)),
        (3, generate_text(1, 60)),
        (4, None),
        (6, None),
        (None, generate_text(1, 100)),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows), "kept")
    assert rows_of(drop_near_duplicates(docs_df)) == rows_of(
        docs_df.filter("NOT doc_id <=> 5")
    )


def test_empty_corpus_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).count() == 0


def test_dense_cluster_produces_few_candidate_pairs_per_document(spark):
    with steps.working_space(spark) as materialize:
        signatures_df = materialize(
            compute_sketches(
                create_corpus_df(spark, generate_near_duplicates(1500)),
                HIGH_SIMILARITY,
                ForestSettings(),
            )
        ).rows
        neighbours_df = materialize(
            find_leaf_neighbours(signatures_df, HIGH_SIMILARITY, ForestSettings())
        ).rows
        assert (
            generate_candidate_pairs(
                neighbours_df, ForestSettings(), materialize
            ).count()
            < 6 * 1500
        )


def test_block_comparison_finds_all_missing_edges_in_region(spark):
    rows = generate_near_duplicates(120)
    expected = {
        doc_id: min_id
        for doc_id, _, min_id, _ in brute_force_groups(rows, HIGH_SIMILARITY)
    }
    known_edges = [
        (doc_id, expected[doc_id] if doc_id % 2 else doc_id) for doc_id in expected
    ]
    members_df = create_partitioned_df(spark, known_edges, PAIRS_SCHEMA).selectExpr(
        "0 AS region", "one AS doc_id", "other AS component_id"
    )
    with steps.working_space(spark) as materialize:
        edges_df = find_remaining_edges(
            members_df,
            shingle_sets(create_corpus_df(spark, rows), HIGH_SIMILARITY),
            HIGH_SIMILARITY,
            materialize,
            block_size=8000,
        )
        assert (
            find_min_reachable_ids(expected, known_edges + edges_df.collect())
            == expected
        )


def test_finds_connected_components_spanning_many_tasks(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-500, 500), 300)
    edges = [*pairwise(ids[:60]), *((max(ids[60:200]), n) for n in ids[60:200])]
    edges += [tuple(rng.sample(ids[200:], 2)) for _ in range(50)]
    expected = {
        doc_id: min_id
        for doc_id, min_id in find_min_reachable_ids(ids, edges).items()
        if min_id != doc_id
    }
    with steps.working_space(spark) as materialize:
        assert rows_of(
            find_connected_components(
                create_partitioned_df(spark, edges, PAIRS_SCHEMA),
                materialize,
                links_per_task=40,
            )
        ) == to_multiset(expected.items())


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert rows_of(near_duplicates(spark, sample_dir)) == to_multiset(
        brute_force_groups(rows, HIGH_SIMILARITY)
    )
