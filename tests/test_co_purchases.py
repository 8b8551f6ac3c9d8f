"""Tests for co-purchased products, checked against brute-force pair counts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from tests.support.compare import to_multiset, rows_of
from tests.support.tables import create_df, make_landed_row
from tillstar.operators.co_purchases import LinkRule, product_links, purchase_groups
from tillstar.operators.components import connected_components
from tillstar.schemas import BIGINT, schema_of
from tillstar.sources.literals import create_literal_df
from tillstar.sources.workspace import save


def create_order_lines(spark, orders):
    lines = [
        (order_id, product)
        for order_id, products in enumerate(orders)
        for product in products
    ]
    return create_df(
        spark,
        [
            make_landed_row(0, order_id=order_id, product_id=product)
            for order_id, product in lines
        ],
    )


def create_catalog_order_lines(spark, num_products, *order_id_exprs):
    """Create one order line per product for each SQL expression, using its value as the order ID."""
    lines_df = spark.range(num_products).selectExpr(
        "id AS product_id", f"explode(array({', '.join(order_id_exprs)})) AS order_id"
    )
    return lines_df.withColumn("event_time", lit("2021-01-01").cast("timestamp_ntz"))


def brute_force_edges(orders, rule):
    order_counts = Counter(product for order in orders for product in set(order))
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(set(order)), 2)
    )
    return [
        (a, b)
        for (a, b), count in pair_counts.items()
        if count >= rule.min_shared
        and count * rule.one_in >= max(order_counts[a], order_counts[b])
    ]


def components_by_node(edges):
    node_to_component = {}
    for a, b in edges:
        larger, smaller = sorted(
            (node_to_component.setdefault(node, {node}) for node in (a, b)),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            node_to_component.update(dict.fromkeys(smaller, larger))
    return node_to_component


def expand_product_pairs(links):
    """Expand links between product classes into individual product pairs."""
    members = defaultdict(list)
    for row in links.members.toArrow().to_pylist():
        members[row["size"], row["leader"]].append(row["product_id"])
    for size, a, b, a_products, b_products in links.classes.collect():
        assert (len(members[size, a]), len(members[size, b])) == (
            a_products,
            b_products,
        )
        cross_pairs = (
            (left, right) for left in members[size, a] for right in members[size, b]
        )
        yield from map(
            sorted, combinations(members[size, a], 2) if a == b else cross_pairs
        )


@pytest.mark.parametrize(
    ("min_shared", "one_in", "block_lines"),
    [(2, 10, 7), (2, 10, 16), (2, 10, 1000), (1, 4, 30), (3, 5, 30)],
)
def test_product_links_match_brute_force(spark, min_shared, one_in, block_lines):
    rng = random.Random(3)
    order_sizes = [rng.choice([1, 1, 2, 2, 3, 5]) for _ in range(900)] + [
        40,
        60,
        60,
        300,
    ]
    orders = [
        rng.choices(range(150), [1 / (rank + 4) for rank in range(150)], k=size)
        for size in order_sizes
    ]
    orders += [range(100, 400), range(150, 450)]
    rule = LinkRule(min_shared, one_in)
    links = product_links(
        create_order_lines(spark, orders), rule, save, block_lines=block_lines
    )
    assert to_multiset(expand_product_pairs(links)) == to_multiset(
        brute_force_edges(orders, rule)
    )


@pytest.mark.parametrize(
    "rule", [LinkRule(2, 10), LinkRule(1, 2), LinkRule(3, 4)], ids=str
)
def test_purchase_groups_match_brute_force(spark, rule):
    rng = random.Random(4)
    orders = [
        rng.sample(range(start, start + 90), 25 + start // 8)
        for start in range(0, 280, 20)
    ]
    orders += [
        rng.sample(range(start, start + 6), 3)
        for start in rng.choices(range(400), k=300)
    ]
    links = brute_force_edges(orders, rule)
    link_counts = Counter(product for pair in links for product in pair)
    expected = [
        (node, link_counts[node], min(group), len(group))
        for node, group in components_by_node(links).items()
    ]
    assert rows_of(
        purchase_groups(create_order_lines(spark, orders), rule)
    ) == to_multiset(expected)


def test_skewed_order_is_counted_without_pair_explosion(spark):
    landed_df = create_catalog_order_lines(
        spark, 200_000, "-1", "id div 2", "id + 1000000"
    )
    assert to_multiset(
        expand_product_pairs(product_links(landed_df, LinkRule(), save))
    ) == to_multiset((a, a + 1) for a in range(0, 200_000, 2))


@pytest.mark.parametrize(
    ("products", "orders", "classes"),
    [
        pytest.param(
            20_000,
            [str(order) for order in range(20)],
            [20_000],
            id="twenty orders of 20,000",
        ),
        pytest.param(
            99_900,
            ["id div 999", "id div 999 + 100"],
            [999] * 100,
            id="two hundred orders of 999",
        ),
    ],
)
def test_large_orders_with_identical_products_avoid_pair_explosion(
    spark, products, orders, classes
):
    saved_results = []

    def save_and_record(df):
        saved_results.append(save(df))
        return saved_results[-1]

    links = product_links(
        create_catalog_order_lines(spark, products, *orders),
        LinkRule(),
        save_and_record,
    )
    assert [row.a_products for row in links.classes.collect()] == classes
    assert max(saved.row_count for saved in saved_results) == products * len(orders)


def test_counts_billions_of_links_without_materializing_them(spark):
    landed_df = create_catalog_order_lines(
        spark, 200_000, "-1", "if(id < 100000, -2, NULL)", "id div 2"
    )
    groups_df = purchase_groups(landed_df, LinkRule())
    assert rows_of(
        groups_df.groupBy("link_count", "group_size").agg(
            F.count("*"), count_distinct("group_id")
        )
    ) == to_multiset([(99_999, 100_000, 100_000, 1), (1, 2, 100_000, 50_000)])


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(3000)] + [
        (-1, -leaf) for leaf in range(2, 2000)
    ]
    edges += [tuple(rng.sample(range(10_000, 13_000), 2)) for _ in range(1500)]

    nodes_by_component = defaultdict(list)
    for row in connected_components(
        create_literal_df(spark, edges, schema_of(a=BIGINT, b=BIGINT)), save
    ).collect():
        nodes_by_component[row.component].append(row.node)
    expected = {tuple(sorted(nodes)) for nodes in components_by_node(edges).values()}
    assert {tuple(sorted(nodes)) for nodes in nodes_by_component.values()} == expected
