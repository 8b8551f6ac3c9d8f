"""Exact detection of frequently co-purchased products, using one algorithm for orders of every size.

Orders are considered in descending size, so each product pair reaches the link threshold at exactly one order size and
is counted there. At each size, products with identical order sets so far form an *equivalence class*, as on an FP-tree
path (Han, Pei and Yin, SIGMOD 2000). All members gain the same links, so only the one with the lowest id, the *leader*,
is paired. Large orders with the same products therefore cost one line each, however many links they produce.

As in prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006), a product that needs t shared orders skips up to t / 2
of its largest orders, where the threshold cannot be reached yet. Skipped orders are only checked for pairs that
co-occur elsewhere and could still qualify. The remaining lines are paired in blocks, so one order can span many tasks.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstar.functions.times import DEFAULT_FLOOR, sold_after
from tillstar.operators.components import connected_components
from tillstar.sources.workspace import Materializer, save, scratch_space

LINES_PER_BLOCK = 512


@dataclass(frozen=True)
class LinkRule:
    """Two products are linked if they share at least ``min_shared`` orders and 1 / ``one_in`` of each one's orders."""

    min_shared: int = 2
    one_in: int = 10


class Links(NamedTuple):
    """Product links grouped by equivalence class. Each link is represented exactly once.

    Attributes:
        members: Maps each ``product_id`` to the ``leader`` of its class at an order ``size``.
        classes: Linked class pairs per ``size``. All ``a_products`` in the class led by ``a`` are linked to all
            ``b_products`` in the class led by ``b``. If ``a`` equals ``b``, the members are linked to each other.
    """

    members: DataFrame
    classes: DataFrame


def purchase_groups(
    landed: DataFrame, rule: LinkRule, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Return each linked product with its link count and the minimum id and size of its connected component."""
    with scratch_space(landed.sparkSession) as materialize:
        links = product_links(landed, rule, materialize, floor)
        inter_class = links.classes.filter("a != b")
        intra_class = links.classes.filter("a = b")
        endpoints = inter_class.selectExpr(
            "size", "stack(2, a, b_products, b, a_products) AS (leader, links)"
        )
        per_class = endpoints.union(
            intra_class.selectExpr("size", "a", "a_products - 1")
        ).groupBy("size", "leader")
        degrees = links.members.join(
            materialize(per_class.agg(F.sum("links").alias("links"))).rows,
            ["size", "leader"],
        )

        edges = inter_class.select("a", "b").union(
            degrees.select("leader", "product_id")
        )
        nodes = connected_components(edges, materialize)
        groups = nodes.groupBy("component").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        )
        link_counts = degrees.groupBy("product_id").agg(
            F.sum("links").alias("link_count")
        )
        products = nodes.join(link_counts, col("node") == col("product_id")).join(
            materialize(groups).rows, "component"
        )
        return save(
            products.select("product_id", "link_count", "group_id", "group_size")
        ).rows


def product_links(
    landed: DataFrame,
    rule: LinkRule,
    materialize: Materializer,
    floor: str = DEFAULT_FLOOR,
    block_lines: int = LINES_PER_BLOCK,
) -> Links:
    """Find the product links that satisfy ``rule`` in orders after ``floor``. A product counts once per order."""
    sales = landed.filter(
        sold_after(floor) & isnotnull("order_id") & isnotnull("product_id")
    )
    lines = materialize(sales.select("order_id", "product_id").distinct()).rows
    order_sizes = materialize(
        lines.groupBy("order_id").agg(count("*").alias("size")).filter("size > 1")
    ).rows
    lines = materialize(
        lines.join(order_sizes, "order_id", "left").fillna(1, "size")
    ).rows

    steps = materialize(_product_size_steps(lines, rule)).rows
    leader_stats = min_by(
        struct("product_id", "needed", "shareable", "depth", "above"), "product_id"
    ).alias("of")
    by_class = steps.groupBy("size", "path").agg(
        leader_stats, count("*").alias("products")
    )
    classes = materialize(
        _with_start_size(by_class.select("size", "path", "products", "of.*"))
    ).rows
    members = steps.join(
        classes.select("size", "path", col("product_id").alias("leader")),
        ["size", "path"],
    )

    leader_lines = materialize(
        lines.join(classes.drop("path", "depth", "above"), ["product_id", "size"])
    ).rows
    candidates = materialize(
        _filter_candidate_pairs(
            _count_co_occurrences(leader_lines, block_lines, materialize)
        )
    ).rows
    intra_class = classes.filter("products > 1 AND above < needed AND depth >= needed")
    self_links = intra_class.select(
        "size", "product_id", "product_id", "products", "products"
    )
    class_links = materialize(
        _find_threshold_crossings(candidates, lines, materialize).union(self_links)
    ).rows
    return Links(members.select("product_id", "size", "leader"), class_links)


def _product_size_steps(lines: DataFrame, rule: LinkRule) -> DataFrame:
    """Return cumulative order statistics for each product and order size that passes the prefix filter.

    ``needed`` is the shared-order threshold and ``shareable`` counts multi-product orders. ``above`` counts larger
    orders, and ``depth`` also includes this size. ``path`` holds the threshold and a 128-bit digest of those orders.
    The windows process one row per size rather than per order, and n lines yield at most sqrt(2n) distinct sizes.
    """
    digests = [
        bit_xor(xxhash64(lit(half), "order_id")).alias(half)
        for half in ("first_half", "second_half")
    ]
    product_window = Window.partitionBy("product_id")
    running_window = product_window.orderBy(desc("size"))
    threshold = greatest(
        lit(rule.min_shared), ceil(F.sum("orders").over(product_window) / rule.one_in)
    ).alias("needed")
    path = struct(
        threshold,
        *(
            bit_xor(half).over(running_window).alias(half)
            for half in ("first_half", "second_half")
        )
    )
    steps = (
        lines.groupBy("product_id", "size")
        .agg(count("*").alias("orders"), *digests)
        .select(
            "product_id",
            "size",
            threshold,
            path.alias("path"),
            F.sum(when(col("size") > 1, col("orders")))
            .over(product_window)
            .alias("shareable"),
            F.sum("orders").over(running_window).alias("depth"),
            (F.sum("orders").over(running_window) - col("orders")).alias("above"),
        )
    )
    return steps.filter("size > 1 AND shareable >= needed AND 2 * depth > needed")


def _with_start_size(classes: DataFrame) -> DataFrame:
    """Add each leader's starting size (``starts``) and ``skipped`` order count. It also leads at its smaller sizes."""
    window = Window.partitionBy("product_id")
    return classes.withColumns(
        {"starts": F.max("size").over(window), "skipped": F.min("above").over(window)}
    )


def _count_co_occurrences(
    leader_lines: DataFrame, block_lines: int, materialize: Materializer
) -> DataFrame:
    """Count the ``shared`` orders for each pair of leaders and order ``size``, using a blocked self-join.

    ``a`` is the leader that starts later, so any uncounted shared orders are among its ``skipped`` orders.
    """
    blocks = (
        leader_lines.groupBy("order_id")
        .agg(ceil(count("*") / block_lines).alias("blocks"))
        .filter("blocks > 1")
    )
    blocked = leader_lines.join(materialize(blocks).rows, "order_id", "left").fillna(
        1, "blocks"
    )
    block = pmod(xxhash64("product_id"), "blocks")
    other_block = explode(sequence(lit(0), col("blocks") - 1))
    replicated = blocked.select(
        "*", block.alias("block"), other_block.alias("other_block")
    )
    join_condition = expr(
        "a.order_id = b.order_id AND a.block = b.other_block AND a.other_block = b.block"
        " AND a.shareable >= b.needed AND b.shareable >= a.needed"
        " AND (a.starts, a.product_id) < (b.starts, b.product_id)"
    )
    # The join output is far larger than its input, so prevent size-based partition coalescing and broadcast joins.
    num_partitions = int(
        leader_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = replicated.repartition(
        num_partitions, "order_id", "block", "other_block"
    ).alias("a")
    right = replicated.repartition(
        num_partitions, "order_id", "other_block", "block"
    ).alias("b")
    pairs = left.join(right.hint("merge"), join_condition).selectExpr(
        "a.size",
        "a.product_id AS a",
        "b.product_id AS b",
        "a.products AS a_products",
        "b.products AS b_products",
        "greatest(a.needed, b.needed) AS needed",
        "a.starts",
        "a.skipped",
    )
    return pairs.groupBy(pairs.columns).agg(count("*").alias("shared"))


def _filter_candidate_pairs(co_occurrences: DataFrame) -> DataFrame:
    upper_bound = F.sum("shared").over(Window.partitionBy("a", "b")) + col("skipped")
    return co_occurrences.withColumn("at_most", upper_bound).filter("at_most >= needed")


def _find_threshold_crossings(
    candidates: DataFrame, lines: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find the order size at which each pair reaches the ``needed`` threshold, including matches in skipped orders."""
    lines_a, lines_b = (lines.withColumnRenamed("product_id", side) for side in "ab")
    unverified = candidates.filter("skipped > 0")
    skipped = lines_a.join(
        materialize(unverified.select("a", "starts").distinct()).rows, "a"
    ).filter("size > starts")
    probes = materialize(unverified.select("a", "b").distinct()).rows.join(
        materialize(skipped.select("a", "order_id")).rows, "a"
    )
    matches = (
        probes.join(lines_b, ["b", "order_id"], "semi")
        .groupBy("a", "b")
        .agg(count("*").alias("found"))
    )

    running_total = F.sum("shared").over(
        Window.partitionBy("a", "b").orderBy(desc("size"))
    ) + col("found")
    pair_counts = (
        candidates.join(matches, ["a", "b"], "left")
        .fillna(0, "found")
        .withColumn("so_far", running_total)
    )
    crossings = pair_counts.filter("so_far >= needed AND so_far - shared < needed")
    return crossings.select("size", "a", "b", "a_products", "b_products")
