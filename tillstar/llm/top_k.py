"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates and queries are hash-partitioned into blocks, and each task handles one block of each. The task sorts the
candidates once per dimension and scans these lists from both ends, since query weights can be positive or negative.
Any unread value lies between the two cursors, which gives every score a lower and an upper bound. A query terminates
once no candidate outside its top k has an upper bound that reaches the k-th best lower bound. Exact scores are computed
only for the remaining candidates, and the per-block results are merged into a global top k.

Queries whose weight is concentrated in a few dimensions terminate sooner. With many evenly weighted dimensions, most of
each list is scanned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillstar.llm.arrays import Batches, expand_row_indices

# Number of queries that share one scan of the sorted lists.
QUERIES_PER_SCAN = 32
# Below this squared norm, the inner product of any two vectors fits in a signed 64-bit integer.
MAX_SQUARED_LENGTH = 9.2e18


@dataclass(frozen=True)
class SearchBlocks:
    """Approximate number of vectors per task. Each side is shuffled once per block of the other side."""

    candidates: int = 16384
    queries: int = 16384


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding floor(``scale`` * x) for each x in ``embedding``.

    A row is dropped if its id or vector is null, if a component is null or non-finite, or if its norm is so large that
    its scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_length = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        isnotnull("vec_id") & (squared_length < MAX_SQUARED_LENGTH)
    )
    return valid_embeddings.select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_sizes: SearchBlocks = SearchBlocks(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs must be in the format produced by :func:`quantise`. A query never matches its own id, and ties go to the
    smaller id. Shorter vectors are zero-padded. A duplicated candidate can take multiple ranks, and queries with the
    same id are ranked together.
    """
    n_query_blocks = max(1, ceil(queries.count() / block_sizes.queries))
    n_candidate_blocks = max(1, ceil(candidates.count() / block_sizes.candidates))

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    columns = [col("vec_id").cast("long"), "vector"]
    query_rows = queries.select(
        *columns,
        hash_to_block(n_query_blocks).alias("row"),
        explode_blocks(n_candidate_blocks).alias("column")
    )
    candidate_rows = candidates.select(
        *columns,
        explode_blocks(n_query_blocks).alias("row"),
        hash_to_block(n_candidate_blocks).alias("column")
    )
    tiles = query_rows.withColumn("is_query", lit(True)).union(
        candidate_rows.withColumn("is_query", lit(False))
    )
    tile_id = (col("row") * n_candidate_blocks + col("column")).alias("tile")
    partitioned = tiles.select("vec_id", "vector", "is_query", tile_id).repartitionById(
        n_query_blocks * n_candidate_blocks, "tile"
    )
    matches = partitioned.mapInArrow(
        partial(_search_tile, k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """Per-dimension lists of candidate indices (``owners``) and their ``values``, sorted by ascending value."""

    def __init__(self, vectors: np.ndarray):
        self.owners = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.owners, axis=0).astype(float)

    def finalists(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, the indices of its possible top-k candidates, and the unread count per list.

        ``eligible`` is a query-by-candidate boolean mask. More than ``k`` candidates are yielded only in a tie.
        """
        weights = queries.astype(float)
        active_queries = np.arange(len(queries))
        active_candidates = np.arange(len(self.values))
        # Upper limit on the floating-point rounding error of any score bound.
        tolerance = (
            1e-9 * (np.abs(weights) @ np.abs(self.values[[0, -1]]).max(axis=0))[:, None]
        )
        for seen, low, high, n_unread in self._readings():
            active_values = seen[active_candidates]
            is_unseen = np.isnan(active_values)
            midpoint = np.where(
                eligible,
                weights @ np.where(is_unseen, (low + high) / 2, active_values).T,
                -np.inf,
            )
            margin = np.abs(weights) @ (is_unseen * ((high - low) / 2)).T + tolerance
            if len(active_candidates) > k:
                eligible = eligible & (
                    midpoint + margin
                    >= np.partition(midpoint - margin, -k, axis=1)[:, [-k]]
                )
            is_pending = (eligible.sum(axis=1) > k) & (n_unread > 0)
            for query_index, candidate_mask in zip(
                active_queries[~is_pending], eligible[~is_pending]
            ):
                yield query_index, active_candidates[candidate_mask], n_unread
            if not is_pending.any():
                return
            active_queries = active_queries[is_pending]
            weights = weights[is_pending]
            tolerance = tolerance[is_pending]
            eligible = eligible[is_pending]
            keep_mask = eligible.any(axis=0)
            active_candidates = active_candidates[keep_mask]
            eligible = eligible[:, keep_mask]

    def _readings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Scan the lists from both ends, reading half of the remaining entries per step.

        Yields the values seen so far, the values at the low and high cursors, and the number of unread entries.
        """
        n_candidates, n_dimensions = self.values.shape
        seen = np.full((n_candidates, n_dimensions), np.nan)
        left, right = 0, n_candidates
        while left < right:
            step = ceil((right - left) / 4)
            for chunk in (slice(left, left + step), slice(right - step, right)):
                np.put_along_axis(seen, self.owners[chunk], self.values[chunk], axis=0)
            left, right = left + step, right - step
            yield seen, self.values[left - 1], self.values[right], max(0, right - left)


def _search_tile(k: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    rows = pa.concat_batches(batches)
    is_query = rows["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all():
        return
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]
    sorted_lists = SortedLists(candidates)
    for batch_indices in batched(np.flatnonzero(is_query), QUERIES_PER_SCAN):
        query_ids = ids[list(batch_indices)]
        queries = vectors[list(batch_indices)]
        matches = []
        for query_index, shortlist, _ in sorted_lists.finalists(
            queries, query_ids[:, None] != candidate_ids, k
        ):
            shortlist_ids = candidate_ids[shortlist]
            scores = candidates[shortlist] @ queries[query_index]
            top_indices = np.lexsort((shortlist_ids, -scores))[:k]
            matches.append(
                [
                    np.full(len(top_indices), query_ids[query_index]),
                    shortlist_ids[top_indices],
                    scores[top_indices],
                ]
            )
        yield pa.record_batch(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[expand_row_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix
