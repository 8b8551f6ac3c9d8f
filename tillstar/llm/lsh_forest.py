"""Generate near-duplicate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each document has one path of MinHash labels per tree, and a tree is represented as its paths in sorted order. Documents
that share the first ``min_depth`` labels form a *region*. A region is split on further labels only until its leaves are
small enough, and the neighbours within a leaf become candidates.

A region that had to be split is *dense*, flagged by the ``crowded`` column. A document in a dense region is compared
only with the neighbours that share its longest prefixes and with the most representative document in its regions, so a
million near duplicates need only a few million comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    desc,
    explode,
    greatest,
    least,
    row_number,
    struct,
    substring,
)

from tillstar.llm.arrays import (
    Batches,
    mix64,
    pack_binary,
    generate_random_uint64,
    unpack_binary,
)
from tillstar.llm.shingles import Similarity
from tillstar.llm.words import hash_rows, text_slices
from tillstar.sources.workspace import Materializer

LABEL_DTYPE = np.dtype("<u2")
# Number of shingles hashed at a time, chosen so that the hash matrix fits in the CPU cache.
SHINGLES_PER_STEP = 512

SKETCHES_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"
NEIGHBOURS_SCHEMA = (
    "doc_id long, neighbour long, prefix long, region long, crowded boolean"
)


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the LSH forest.

    Attributes:
        miss_probability: Probability that two texts exactly at the similarity threshold share no region in any tree.
            Determines the number of trees. The probability is far lower for more similar texts.
        leaf_size: Nodes with more documents than this are split, down to ``max_depth``.
        crowd_neighbours: Number of neighbours, across all trees, initially compared with a document in dense regions.
    """

    miss_probability: float = 1e-6
    min_depth: int = 4
    max_depth: int = 10
    leaf_size: int = 4
    crowd_neighbours: int = 2
    seed: int = 0

    def trees(self, similarity: Similarity) -> int:
        collision_probability = (similarity.percent / 100) ** self.min_depth
        return (
            1
            if collision_probability == 1
            else ceil(log(self.miss_probability) / log1p(-collision_probability))
        )


def compute_sketches(
    texts: DataFrame, similarity: Similarity, forest: ForestSettings
) -> DataFrame:
    """Compute each row's ``n_shingles``, 128-bit shingle set ``fingerprint`` and ``signature`` (concatenated paths)."""
    return texts.mapInArrow(
        partial(_sketch_batches, similarity, forest), SKETCHES_SCHEMA
    )


def find_leaf_neighbours(
    signatures: DataFrame, similarity: Similarity, forest: ForestSettings
) -> DataFrame:
    """Return each ``doc_id`` and ``neighbour`` that share a leaf, with their common ``prefix`` length and ``region``.

    A document in a dense (``crowded``) region is also paired with itself, with its leaf depth as the prefix length.
    """
    path_bytes = LABEL_DTYPE.itemsize * (1 + forest.max_depth)
    paths = [
        substring("signature", 1 + tree * path_bytes, path_bytes)
        for tree in range(forest.trees(similarity))
    ]
    doc_paths = signatures.select("doc_id", explode(array(paths)).alias("path"))
    sorted_paths = doc_paths.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )
    return sorted_paths.mapInArrow(
        partial(_find_neighbours_in_batches, forest), NEIGHBOURS_SCHEMA
    )


def get_dense_region_members(neighbours: DataFrame) -> DataFrame:
    """Return the ``region``, ``doc_id`` and leaf ``depth`` of the documents in dense regions."""
    self_pairs = neighbours.filter(col("crowded") & (col("doc_id") == col("neighbour")))
    return self_pairs.select("region", "doc_id", col("prefix").alias("depth"))


def generate_candidate_pairs(
    neighbours: DataFrame, forest: ForestSettings, materialize: Materializer
) -> DataFrame:
    """Return the distinct (``doc_id``, ``neighbour``) pairs to compare first. Only ``neighbour`` can be skewed."""
    pair_cols = [
        greatest("doc_id", "neighbour").alias("doc_id"),
        least("doc_id", "neighbour").alias("neighbour"),
    ]
    non_self_pairs = neighbours.filter(col("doc_id") != col("neighbour"))
    pairs = non_self_pairs.groupBy(pair_cols).agg(
        F.max("prefix").alias("prefix"), bool_and("crowded").alias("crowded")
    )
    neighbour_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("prefix"), "neighbour")
    )
    is_candidate = ~col("crowded") | (col("closeness") <= forest.crowd_neighbours)
    candidate_pairs = (
        pairs.withColumn("closeness", neighbour_rank)
        .filter(is_candidate)
        .select("doc_id", "neighbour")
    )
    return candidate_pairs.union(
        _find_representative_neighbours(
            get_dense_region_members(neighbours), materialize
        )
    ).distinct()


def _find_representative_neighbours(
    members: DataFrame, materialize: Materializer
) -> DataFrame:
    """Pair each document with the member of its dense regions that has the greatest total leaf depth.

    The original of many edited copies follows the majority branch at every split, so it lies deepest in the trees.
    """
    total_depth = F.sum("depth").over(Window.partitionBy("doc_id"))
    scored_members = materialize(
        members.select(
            "region",
            "doc_id",
            struct(total_depth.alias("depth"), "doc_id").alias("rating"),
        )
    )
    representatives = materialize(
        scored_members.rows.groupBy("region").agg(F.max("rating").alias("best"))
    ).rows
    pairs = (
        scored_members.rows.join(representatives, "region")
        .groupBy("doc_id")
        .agg(F.max("best").doc_id.alias("neighbour"))
    )
    return pairs.filter(col("doc_id") != col("neighbour"))


def _sketch_batches(
    similarity: Similarity, forest: ForestSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash sketches for each batch, prefixing every path with its tree index.

    The multipliers are odd so that each one defines a permutation of the 32-bit integers.
    """
    n_trees = forest.trees(similarity)
    multipliers = (
        generate_random_uint64(forest.seed, n_trees * forest.max_depth).astype(
            np.uint32
        )
        | 1
    )
    for batch in text_slices(batches):
        minhashes = np.full((len(batch), len(multipliers)), 2**32 - 1, np.uint32)
        shingle_counts, fingerprints = [], []
        for doc_minhashes, shingles in zip(
            minhashes, similarity.sets_of(batch["text"])
        ):
            shingle_counts.append(len(shingles))
            fingerprints.append(blake2b(shingles, digest_size=16).digest())
            shingle_hashes = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(shingle_hashes), SHINGLES_PER_STEP):
                np.minimum(
                    doc_minhashes,
                    (
                        shingle_hashes[start : start + SHINGLES_PER_STEP] * multipliers
                    ).min(axis=0),
                    out=doc_minhashes,
                )
        paths = np.empty((len(batch), n_trees, 1 + forest.max_depth), LABEL_DTYPE)
        paths[:, :, 0] = np.arange(n_trees)
        paths[:, :, 1:] = (
            mix64(minhashes.astype(np.uint64))
            .astype(LABEL_DTYPE)
            .reshape(len(batch), n_trees, -1)
        )
        signatures = pack_binary(
            paths.ravel(), np.arange(len(batch) + 1) * paths[0].size
        )
        columns = [batch["doc_id"], shingle_counts, fingerprints, signatures]
        yield pa.record_batch(
            columns, ["doc_id", "n_shingles", "fingerprint", "signature"]
        )


def _find_neighbours_in_batches(
    forest: ForestSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Find the leaf neighbours in each batch of sorted paths.

    The first and last regions of a batch may continue in another batch, so they are treated as dense.
    """
    leaf_size = forest.leaf_size
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        paths = unpack_binary(batch["path"], LABEL_DTYPE)[0].reshape(len(doc_ids), -1)
        adjacent_lcp = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        # Column g holds the longest common prefix (LCP) length between each row and the row g + 1 positions later.
        lookahead_lcp = np.minimum.accumulate(
            sliding_window_view(np.pad(adjacent_lcp, (0, leaf_size)), leaf_size), axis=1
        )
        overflow_depth = sliding_window_view(
            np.pad(lookahead_lcp[:, -1], (leaf_size, 0)), leaf_size + 1
        ).max(axis=1)
        leaf_depth = np.clip(overflow_depth + 1, forest.min_depth, forest.max_depth)

        region_prefixes = paths[:, : 1 + forest.min_depth]
        region_ids = hash_rows(
            region_prefixes.ravel(),
            np.arange(len(doc_ids) + 1) * region_prefixes.shape[1],
        ).view(np.int64)
        is_dense = (
            (overflow_depth >= forest.min_depth)
            | (region_ids == region_ids[0])
            | (region_ids == region_ids[-1])
        )
        prefix_lengths = np.column_stack([leaf_depth * is_dense, lookahead_lcp[:, :-1]])
        row_indices, offsets = np.nonzero(prefix_lengths >= leaf_depth[:, None])
        columns = [
            doc_ids[row_indices],
            doc_ids[row_indices + offsets],
            prefix_lengths[row_indices, offsets],
            region_ids[row_indices],
            is_dense[row_indices],
        ]
        yield pa.record_batch(
            columns, ["doc_id", "neighbour", "prefix", "region", "crowded"]
        )
