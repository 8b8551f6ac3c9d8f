"""Repairs for a star schema migrated from another system. Each repair is a single idempotent write."""

import logging
from functools import partial

from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.operators.merge import merge
from tillstar.operators.products import dimension_rows, product_summaries
from tillstar.operators.repairs import (
    deduplicate_facts,
    missing_product_rows,
    expected_calendar_rows,
)
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workspace import MaterializedResult

log = logging.getLogger(__name__)


def repair_star(warehouse: Warehouse, floor: str = DEFAULT_FLOOR) -> None:
    """Ensure every fact has its dimension rows, and deduplicate facts by product and hour."""
    _, products = run_concurrently(
        warehouse.spark,
        partial(repair_calendar, warehouse),
        partial(complete_products, warehouse, floor),
    )
    facts = merge_duplicate_facts(warehouse)
    log.info(
        "%d products were added, and %d facts remain",
        products.row_count,
        facts.row_count,
    )


def repair_calendar(warehouse: Warehouse) -> MaterializedResult:
    """Correct stored hours and insert those that facts need. Returns the calendar with each row's merge ``outcome``."""
    expected_rows = expected_calendar_rows(
        warehouse.calendar.read(), warehouse.facts.read()
    )
    return warehouse.calendar.replace(
        merge(warehouse.calendar.read(), expected_rows, ["date_key"])
    )


def complete_products(
    warehouse: Warehouse, floor: str = DEFAULT_FLOOR
) -> MaterializedResult:
    """Append and return the products that are referenced by facts but missing from the dimension."""
    sold_products = dimension_rows(product_summaries(warehouse.landing.read(), floor))
    missing_products = missing_product_rows(
        warehouse.products.read(), warehouse.facts.read(), sold_products
    )
    return warehouse.products.append(missing_products)


def merge_duplicate_facts(warehouse: Warehouse) -> MaterializedResult:
    """Merge facts that share a product and hour. Returns all facts, each with its ``merged_rows`` count."""
    return warehouse.facts.replace(
        deduplicate_facts(warehouse.facts.read()).repartitionByRange("date_key", "id")
    )
