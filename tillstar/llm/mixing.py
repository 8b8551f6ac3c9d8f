"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

If a source's target is 1.3 times its size, every document gets one copy and a second with probability 0.3. Independent
Bernoulli draws would accumulate rounding error. Instead, pivotal sampling pairs two undecided documents and randomly
transfers mass (expected word count) between them until one is decided. This preserves both each document's inclusion
probability and the source's total. Each node of a reduction tree processes its documents and passes the remaining
undecided one to its parent. The last one per source is rounded to the nearest whole number of copies, so a source
deviates from its target by at most half a document.

Node assignments and random draws are hashes of the seed and document keys, so results are deterministic regardless of
input partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstar.llm.steps import broadcast_if_small, working_space, wrap_in_struct
from tillstar.llm.words import split_words
from tillstar.operators.numbering import with_running_total
from tillstar.sources.workspace import Materializer, MaterializedResult, save

# Mass is stored in fixed-point units so that transfers introduce no floating-point error.
MASS_UNITS_PER_WORD = 2**24
RANDOM_RESOLUTION = 2**53


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    Attributes:
        budget: Output size, as a multiple of the total input size.
        max_copies: Maximum copies per document. Also caps a source's target at this multiple of its size.
        fan_in: Approximate number of documents per node of the reduction tree.
    """

    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a node must take at least two documents")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Compute and materialize the word count (``size``) per ``doc_id`` and ``source``. Null text counts as zero.

    Rows with the same key, including null keys, form one document: their sizes are summed and they share a copy count.
    """
    word_count = F.sum(F.size(split_words(col("text")))).alias("size")
    return save(documents.groupBy("doc_id", "source").agg(word_count)).rows


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = sizes.groupBy("source").count()
    numbered = with_running_total(sources, [col("source").asc_nulls_last()], "count")
    index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit([float(weight) for weight in weights]), index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and ``copies`` to the output of :func:`compute_document_sizes`.

    The budget is allocated in proportion to ``weight``. Duplicate entries for a source are summed, and sources without
    a positive weight get nothing. Budget that a source cannot fill is redistributed to the others by weight. Documents
    without words get no copies.
    """
    with working_space(sizes.sparkSession) as materialize:
        sources = sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            ceil(F.count("*") / settings.fan_in).alias("leaves"),
        )
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = _join_on_source(sources, source_weights).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        source_stats = materialize(
            weighted, words=F.sum("source_size"), leaves=F.max("leaves")
        )
        targets = source_stats.rows.withColumn(
            "target", _compute_target_size(source_stats, settings)
        )

        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        allocations = _join_on_source(sizes, targets).select(
            *sizes.columns,
            "source_size",
            "target",
            floor(rate).alias("copies"),
            F.round((rate - floor(rate)) * _capacity()).cast("long").alias("mass"),
            pmod(_hash(settings.seed, "leaf"), "leaves").alias("node"),
        )
        rounded = _tree_reduce(
            allocations, source_stats.metrics["leaves"] or 1, settings, materialize
        )
        copies = col("copies") + (2 * col("mass") > _capacity()).cast("long")
        return save(rounded.withColumn("copies", copies).drop("mass", "node")).rows


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    counts = save(
        plan.filter(col("copies") > 0).select(
            "doc_id", xxhash64("source").alias("source_hash"), "copies"
        )
    )
    condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64("row.source") == col("source_hash")
    )
    selected = wrap_in_struct(documents).join(broadcast_if_small(counts), condition)
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    renamed = per_source.withColumnRenamed("source", "its_source")
    return df.join(renamed, col("source").eqNullSafe(col("its_source")), "left").drop(
        "its_source"
    )


def _compute_target_size(sources: MaterializedResult, settings: MixSettings) -> Column:
    """Allocate the budget by water-filling: raise the words per unit weight until no more sources reach their cap."""
    budget = settings.budget * (sources.metrics["words"] or 0)
    cap = col("source_size") * float(settings.max_copies)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = cap <= rate * weight
        filled, free_weight = sources.rows.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_rate = (budget - (filled or 0)) / free_weight if free_weight else rate
        if next_rate <= rate:
            return least(cap, rate * weight)
        rate = next_rate


def _tree_reduce(
    allocations: DataFrame,
    n_leaves: int,
    settings: MixSettings,
    materialize: Materializer,
) -> DataFrame:
    """Run pivotal sampling up the tree, leaving at most one undecided row (``0 < mass < capacity``) per source."""
    is_undecided = col("mass").between(1, _capacity() - 1)
    decided = []
    for height in count():
        draw = pmod(_hash(settings.seed, f"coin {height}"), lit(RANDOM_RESOLUTION))
        with_draws = allocations.withColumns(
            {"coin": draw, "turn": _hash(settings.seed, "turn")}
        )
        sampled = materialize(
            with_draws.groupBy("source", "node").applyInArrow(
                _pivotal_sample, allocations.schema.toNullable()
            )
        ).rows
        if n_leaves <= settings.fan_in**height:
            return reduce(DataFrame.union, decided, sampled)
        decided.append(sampled.filter(~is_undecided))
        allocations = sampled.filter(is_undecided).withColumn(
            "node", floor(col("node") / settings.fan_in)
        )


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one node, largest documents first so that the one left undecided tends to be small."""
    node = node.sort_by([("size", "descending"), ("turn", "ascending")])
    masses = node["mass"].to_pylist()
    draws = node["coin"].to_pylist()
    capacities = [size * MASS_UNITS_PER_WORD for size in node["size"].to_pylist()]
    pivot = None
    for current, draw in enumerate(draws):
        if not 0 < masses[current] < capacities[current]:
            continue
        if pivot is None:
            pivot = current
            continue
        gain = min(capacities[pivot] - masses[pivot], masses[current])
        loss = min(masses[pivot], capacities[current] - masses[current])
        delta = gain if draw * (gain + loss) < loss * RANDOM_RESOLUTION else -loss
        masses[pivot] += delta
        masses[current] -= delta
        pivot = next(
            (i for i in (pivot, current) if 0 < masses[i] < capacities[i]), None
        )
    node = node.drop_columns(["coin", "turn"])
    return node.set_column(
        node.column_names.index("mass"), "mass", pa.array(masses, pa.int64())
    )


def _capacity() -> Column:
    return col("size") * MASS_UNITS_PER_WORD


def _hash(seed: int, salt: str) -> Column:
    return xxhash64(lit(seed), lit(salt), "doc_id", "source")
