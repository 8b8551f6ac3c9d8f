import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_partitioned_df,
    with_conflicting_columns,
    words,
)
from tests.support.compare import to_multiset, rows_of
from tillstar.llm.jobs import source_mix
from tillstar.llm.mixing import (
    MixSettings,
    apply_mix,
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)

SIZES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source": pa.string(), "size": pa.int64()}
)
WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sizes_df = create_partitioned_df(
        spark,
        [(0, source, 1) for source in (None, "😀", "￮", "a", "B", "")],
        SIZES_SCHEMA,
    )
    expected = {"": 1, "B": 2, "a": 3, "￮": 1, "😀": 2, None: 3}
    assert dict(assign_round_robin_weights(sizes_df, (1, 2, 3)).collect()) == expected


def test_iteratively_redistributes_shortfall_from_small_sources(spark):
    sizes_df = create_partitioned_df(
        spark,
        [
            (0, "a", 10),
            (1, "b", 70),
            (2, "c", 500),
            (3, None, 400),
            (4, "unlisted", 20),
        ],
        SIZES_SCHEMA,
    )
    weights_df = create_partitioned_df(
        spark,
        [("a", 1), ("b", 1), ("c", 1), ("c", 1), (None, 1), ("absent", 9)],
        WEIGHTS_SCHEMA,
    )
    targets = dict(plan_mix(sizes_df, weights_df).select("source", "target").collect())
    assert targets == pytest.approx(
        {"a": 30, "b": 210, "c": 1520 / 3, None: 760 / 3, "unlisted": 0}
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (n, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(40))
        for n in range(600)
    ]
    weights_df = create_partitioned_df(
        spark, [("hot", 1), ("a", 1), ("b", 0.3), (None, 0.7)], WEIGHTS_SCHEMA
    )
    plan_df, repartitioned_plan_df = (
        plan_mix(
            create_partitioned_df(spark, rows, SIZES_SCHEMA, partitions),
            weights_df,
            MixSettings(fan_in=6),
        )
        for partitions in (1, 5)
    )
    assert rows_of(plan_df) == rows_of(repartitioned_plan_df)
    assert rows_of(plan_df, *SIZES_SCHEMA.names) == to_multiset(rows)
    sampled_sizes = Counter()
    for row in plan_df.collect():
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        sampled_sizes[row.source, row.target] += row.copies * row.size
    assert all(
        abs(total - target) <= 20 for (_, target), total in sampled_sizes.items()
    )


def test_sampling_probability_is_independent_of_document_size(spark):
    sizes_df = create_partitioned_df(
        spark, [(n, "a", (1, 10, 100)[n % 3]) for n in range(12_000)], SIZES_SCHEMA
    )
    plan_df = plan_mix(
        sizes_df,
        create_partitioned_df(spark, [("a", 1)], WEIGHTS_SCHEMA),
        MixSettings(budget=0.3, fan_in=32),
    )
    assert [
        rate for _, rate in plan_df.groupBy("size").avg("copies").collect()
    ] == pytest.approx([0.3] * 3, abs=0.03)


def test_upsampling_preserves_all_columns_of_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "another text"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "size", "copies", "target"
    )
    sizes_df = compute_document_sizes(docs_df)
    plan_df = plan_mix(
        sizes_df, assign_round_robin_weights(sizes_df, [1]), MixSettings(budget=5)
    )
    assert rows_of(apply_mix(docs_df, plan_df)) == to_multiset(
        [row for row in docs_df.collect() if words(row.text)] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    sizes_df = compute_document_sizes(create_corpus_df(spark, rows))
    assert rows_of(
        plan_mix(sizes_df, assign_round_robin_weights(sizes_df, [1])),
        "target",
        "copies",
    ) == to_multiset([(0.0, 0)] * len(rows))


def test_sample_mix_preserves_total_corpus_size(spark, sample_dir):
    per_source = source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    sources = per_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in sources)
