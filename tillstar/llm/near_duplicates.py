"""Group near-duplicate documents by generating candidates with an LSH forest and verifying them on full shingle sets.

Documents with identical shingle sets are deduplicated first, so each set is indexed once. Sets are materialized only
for documents that have a candidate. Two documents that share a region in any tree and meet the similarity threshold
always end up in the same group, however dense the region. Pairs below the threshold are never linked directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    size,
    struct,
)

from tillstar.llm.components import find_connected_components
from tillstar.llm.crowds import find_remaining_edges
from tillstar.llm.lsh_forest import (
    ForestSettings,
    generate_candidate_pairs,
    get_dense_region_members,
    find_leaf_neighbours,
    compute_sketches,
)
from tillstar.llm.shingles import Similarity, shingle_sets
from tillstar.llm.steps import broadcast_if_small, working_space, wrap_in_struct
from tillstar.sources.workspace import Materializer, save


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` for each row.

    A document is kept if its id equals its ``component_id``. Texts that are null or have no words never match. Rows
    that share an id form one document, which can match through any of their texts. Rows with a null id are excluded.
    """
    with working_space(documents.sparkSession) as materialize:
        return save(_build_groups(documents, similarity, forest, materialize)).rows


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups` and those with a null id, preserving all columns."""
    with working_space(documents.sparkSession) as materialize:
        duplicates = save(
            _build_groups(documents, similarity, forest, materialize)
            .filter(~col("kept"))
            .select("doc_id")
        )
    is_duplicate = col("row.doc_id") == col("doc_id")
    return (
        wrap_in_struct(documents)
        .join(broadcast_if_small(duplicates), is_duplicate, "left_anti")
        .select("row.*")
    )


def _build_groups(
    documents: DataFrame,
    similarity: Similarity,
    forest: ForestSettings,
    materialize: Materializer,
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        isnotnull("doc_id")
    )
    sketches = materialize(compute_sketches(texts, similarity, forest)).rows
    non_empty = sketches.filter(col("n_shingles") > 0)
    distinct = materialize(
        non_empty.groupBy("fingerprint", "signature").agg(
            F.min("doc_id").alias("doc_id")
        )
    ).rows
    originals = distinct.select("fingerprint", col("doc_id").alias("original"))
    exact_matches = non_empty.join(originals, "fingerprint").select(
        "doc_id", "original"
    )

    neighbours = materialize(find_leaf_neighbours(distinct, similarity, forest)).rows
    candidate_ids = materialize(
        neighbours.select(
            explode(array("doc_id", "neighbour")).alias("doc_id")
        ).distinct()
    )
    sets = materialize(
        shingle_sets(
            texts.join(
                broadcast_if_small(candidate_ids), "doc_id", "left_semi"
            ).distinct(),
            similarity,
        )
    ).rows
    pairs = materialize(generate_candidate_pairs(neighbours, forest, materialize)).rows
    initial_components = find_connected_components(
        verify_candidate_pairs(pairs, sets, similarity), materialize
    )

    members = materialize(
        _with_component_id(get_dense_region_members(neighbours), initial_components)
    ).rows
    edges = initial_components.union(
        materialize(find_remaining_edges(members, sets, similarity, materialize)).rows
    ).union(exact_matches)
    grouped = _with_component_id(
        sketches.select("doc_id", "n_shingles"),
        find_connected_components(edges, materialize),
    )
    return grouped.withColumn("kept", col("doc_id") == col("component_id"))


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard similarity threshold.

    The neighbour's shingle set is joined last, so a hot key's set is not shuffled once per pair.
    """
    joined = pairs.join(sets, "doc_id").join(
        sets.toDF("neighbour", "its_shingles"), "neighbour"
    )
    intersection_size = (
        size(array_intersect("shingles", "its_shingles")).cast("long").alias("common")
    )
    total_size = (size("shingles").cast("long") + size("its_shingles")).alias("sizes")
    # Use a generator so the intersection is computed once, even though the filter references it twice.
    overlaps = joined.select(
        "doc_id", "neighbour", inline(array(struct(intersection_size, total_size)))
    )
    return overlaps.filter(similarity.links(col("common"), col("sizes"))).select(
        "doc_id", "neighbour"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
