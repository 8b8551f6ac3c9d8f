"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This shrinks
any graph, including long chains, by a constant factor on average. The number of iterations is therefore logarithmic,
and their total cost is a small multiple of the first iteration's.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from tillstar.sources.workspace import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    Every iteration is materialized to shared storage, so losing an executor costs at most part of one iteration.
    """
    mappings = []
    while True:
        mappings.append(materialize(_merge_targets(edges, seed=len(mappings))).rows)
        remaining = materialize(_contract_edges(edges, mappings[-1]))
        if remaining.row_count == 0:
            return materialize(_compose_merges(mappings)).rows
        edges = remaining.rows


def _compose_merges(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final component. Composing the mappings in reverse keeps the early joins small."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    candidates = symmetric_edges.select(
        "node", explode(array("node", "neighbour")).alias("choice")
    )
    return candidates.groupBy("node").agg(
        min_by("choice", xxhash64(lit(seed), "choice")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    endpoints = (
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    )
    return relabelled.filter(col("new_a") != col("new_b")).select(*endpoints).distinct()
