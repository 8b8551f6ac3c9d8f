"""Connected components of the document graph, each labelled with its minimum id.

Each task contracts a bounded number of edges into stars rooted at their minimum id, and a join then attaches every star
to its root's parent. This is the alternating star algorithm (Kiveris et al., 2014) with union-find inside the tasks.
After the first contraction a document has at most one edge per task, so even millions of neighbours cause no task skew.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from tillstar.llm.arrays import Batches
from tillstar.sources.workspace import Materializer

EDGES_SCHEMA = "doc_id long, component_id long"
EDGES_PER_TASK = 1_000_000


def find_connected_components(
    links: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` connected to a smaller id in the edge list ``links``."""
    edges = materialize(
        links.toDF("doc_id", "component_id").mapInArrow(_contract_batches, EDGES_SCHEMA)
    )
    while edges.row_count:
        bucket = pmod(xxhash64("doc_id"), lit(ceil(edges.row_count / links_per_task)))
        stars = materialize(
            edges.rows.groupBy(bucket).applyInArrow(_contract_bucket, EDGES_SCHEMA)
        )
        min_parent_id = F.min("component_id").alias("next_id")
        parents = materialize(
            stars.rows.groupBy(col("doc_id").alias("component_id")).agg(min_parent_id)
        )
        joined_df = stars.rows.join(parents.rows, "component_id", "left")
        grouped_edges = joined_df.groupBy(
            "doc_id", coalesce("next_id", "component_id").alias("component_id")
        )
        edges = materialize(
            grouped_edges.agg(count("next_id").alias("moves")), moves=F.sum("moves")
        )
        if not edges.metrics["moves"] and parents.row_count == stars.row_count:
            return stars.rows
    return edges.rows


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract the ``src``-``dst`` edges into one edge from each non-root id to its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(ids))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"doc_id": ids, "component_id": ids[root]}).filter(
        ids != ids[root]
    )


def _contract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        contract_edges(links["doc_id"].to_numpy(), links["component_id"].to_numpy())
        for links in batches
    )


def _contract_bucket(links: pa.Table) -> pa.Table:
    return pa.table(
        contract_edges(links["doc_id"].to_numpy(), links["component_id"].to_numpy())
    )
