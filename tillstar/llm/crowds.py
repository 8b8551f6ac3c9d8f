"""Exact search for the edges missed in a forest's dense regions, where each document saw only a few neighbours.

Regions with a single connected component are skipped. The others are grouped by their largest component, the *anchor*.
An edge between two components can only use shingles that occur in more than one, and counting these prunes most
documents in linear time, such as those that only share boilerplate. The remaining candidates outside the anchor are
compared with the rest in blocks of bounded size. Only this last step is quadratic, and it emits no candidate pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.arrays import expand_row_indices, find_indices
from tillstar.llm.components import EDGES_SCHEMA, contract_edges
from tillstar.llm.shingles import Similarity
from tillstar.sources.workspace import Materializer

SHINGLES_PER_BLOCK = 2**19
# Each document counts as at least this many shingles, which bounds the number of documents per block.
MIN_WEIGHT = 512
# Number of shingles per matrix multiplication when computing intersection sizes.
COLUMNS_PER_MATMUL = 4096


def find_remaining_edges(
    members_df: DataFrame,
    shingles_df: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return edges that connect all components with similar documents in a common region.

    ``members_df`` has ``region``, ``doc_id`` and the current ``component_id``. ``shingles_df`` has the ``shingles``
    of each document.
    """
    component_sizes_df = members_df.groupBy("region", "component_id").count()
    largest_component = F.min(struct(-col("count"), "component_id")).component_id
    regions_df = component_sizes_df.groupBy("region").agg(
        largest_component.alias("anchor"), count("*").alias("groups")
    )
    multi_component_df = materialize(regions_df.filter(col("groups") > 1)).rows
    unresolved_df = (
        members_df.join(multi_component_df, "region")
        .select("anchor", "doc_id", "component_id")
        .distinct()
    )
    candidates_df = materialize(
        _filter_candidates(
            materialize(unresolved_df.join(shingles_df, "doc_id")).rows,
            similarity,
            materialize,
        )
    ).rows
    tiles_df = _assign_tiles(candidates_df, similarity, block_size, materialize)
    return tiles_df.groupBy("anchor", "left", "right").applyInArrow(
        lambda tile: _compare_tile(similarity, tile), EDGES_SCHEMA
    )


def _filter_candidates(
    unresolved_df: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    """Keep documents that share enough shingles with other components to match, adding that count as ``shared``."""
    exploded_df = unresolved_df.select(
        "anchor", "doc_id", "component_id", explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component_id") != F.max("component_id")).alias("is_shared")
    shared_shingles_df = materialize(
        exploded_df.groupBy("anchor", "shingle").agg(is_shared).filter("is_shared")
    ).rows
    shared_counts_df = (
        exploded_df.join(shared_shingles_df, ["anchor", "shingle"], "left_semi")
        .groupBy("anchor", "doc_id")
        .count()
    )
    with_counts_df = unresolved_df.join(
        shared_counts_df.withColumnRenamed("count", "shared"), ["anchor", "doc_id"]
    )
    with_sizes_df = with_counts_df.withColumn("size", size("shingles").cast("long"))
    return with_sizes_df.filter(
        similarity.links(col("shared"), col("size") + col("shared"))
    )


def _assign_tiles(
    candidates_df: DataFrame,
    similarity: Similarity,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Replicate each document to every tile (a ``left`` and ``right`` block pair) in which it is compared."""
    is_outside_anchor = col("component_id") != col("anchor")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, greatest("size", lit(MIN_WEIGHT))).otherwise(0))
            / block_size
        )

    anchor_stats_df = candidates_df.groupBy("anchor").agg(
        count_blocks(is_outside_anchor).alias("outer"),
        count_blocks(~is_outside_anchor).alias("inner"),
        F.min("size").alias("least_size"),
    )
    best_match_size = greatest("shared", "least_size")
    docs_df = candidates_df.join(
        materialize(anchor_stats_df.filter(col("outer") > 0)).rows, "anchor"
    )
    docs_df = docs_df.filter(
        similarity.links(col("shared"), col("size") + best_match_size)
    )

    doc_hash = xxhash64("doc_id")
    num_outer = col("outer")
    num_inner = col("inner")
    block_id = when(is_outside_anchor, pmod(doc_hash, num_outer)).otherwise(
        num_outer + pmod(doc_hash, num_inner)
    )
    other_block_ids = sequence(
        lit(0), when(is_outside_anchor, num_outer + num_inner).otherwise(num_outer) - 1
    )
    replicated_df = docs_df.select(
        "anchor",
        "component_id",
        "shingles",
        block_id.alias("block"),
        explode(other_block_ids).alias("other"),
    )
    return replicated_df.withColumns(
        {"left": least("block", "other"), "right": greatest("block", "other")}
    )


def _compare_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    )
    left_sets = left["shingles"].combine_chunks()
    right_sets = right["shingles"].combine_chunks()
    size_sums = np.add.outer(
        left_sets.value_lengths().to_numpy(), right_sets.value_lengths().to_numpy()
    )
    left_idx, right_idx = np.nonzero(
        similarity.links(_compute_intersection_sizes(left_sets, right_sets), size_sums)
    )
    return pa.table(
        contract_edges(
            left["component_id"].to_numpy()[left_idx],
            right["component_id"].to_numpy()[right_idx],
        )
    )


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    left_shingles = pc.unique(left.flatten())
    common_shingles = left_shingles.filter(
        pc.is_in(left_shingles, right.flatten())
    ).to_numpy()

    def iter_incidence_matrices(sets: pa.ListArray) -> Iterator[np.ndarray]:
        rows, _ = expand_row_indices(sets.value_lengths().to_numpy())
        columns = find_indices(sets.flatten().to_numpy(), common_shingles)
        for start in range(0, len(common_shingles), COLUMNS_PER_MATMUL):
            matrix = np.zeros(
                (len(sets), min(COLUMNS_PER_MATMUL, len(common_shingles) - start)),
                np.float32,
            )
            in_chunk = (columns >= start) & (columns < start + COLUMNS_PER_MATMUL)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    partial_counts = (
        (a @ b.T).astype(np.int64)
        for a, b in zip(iter_incidence_matrices(left), iter_incidence_matrices(right))
    )
    return sum(partial_counts, np.zeros((len(left), len(right)), np.int64))
