"""Keep the calendar and product dimensions in sync with the landed rows. Every step is idempotent."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.functions.times import date_of_day_key
from tillstar.operators.calendar import fixed_span, missing_hours
from tillstar.operators.products import (
    attribute_sets,
    conflicting_products,
    dimension_rows,
    find_unmergeable_products,
    merge_products,
    summarise_attribute_sets,
)
from tillstar.plans.settings import LoadSettings
from tillstar.session import run_concurrently
from tillstar.sources.table import Table
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workspace import MaterializedResult

log = logging.getLogger(__name__)


class ProductMergeError(ValueError):
    """Raised when a product fails validation during a strict merge."""


def extend_calendar(calendar: Table, first_day: int, last_day: int) -> None:
    """Append every missing hour from ``first_day`` through ``last_day`` (both yyyymmdd)."""
    date_range = fixed_span(
        calendar.spark, date_of_day_key(first_day), date_of_day_key(last_day)
    )
    calendar.append(missing_hours(calendar.read(), date_range))


def refresh_products(
    warehouse: Warehouse, settings: LoadSettings, only: DataFrame | None = None
) -> None:
    """Upsert sold products based on all landed rows, optionally limited to the ``product_id`` values in ``only``.

    The warehouse stores row counts per product and attribute set, along with the last landing id they cover. Only
    newer rows need to be read, and conflicts between rows from different runs are still detected.
    """
    table = warehouse.attribute_sets
    landing = warehouse.landing
    if table.is_empty() or table.notes["floor"] != settings.floor:
        attribute_counts = attribute_sets(landing.read(), settings.floor)
    else:
        new_rows = landing.read().filter(col("id") > table.notes["landed_through"])
        attribute_counts = attribute_sets(
            new_rows, settings.floor, counted=table.read()
        )
    written = table.replace(
        attribute_counts, {"floor": settings.floor, "landed_through": landing.max_id}
    )
    upsert_products(
        summarise_attribute_sets(written.rows),
        warehouse.products.read(),
        warehouse,
        settings,
        only,
    )


def upsert_products(
    summaries: DataFrame,
    stored: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings,
    only: DataFrame | None = None,
) -> MaterializedResult:
    """Merge product summaries into the ``stored`` dimension, write it, and report attribute conflicts.

    Returns the written dimension, with the merge ``outcome`` of each row.
    """
    updates = (
        summaries
        if only is None
        else summaries.join(only.select("product_id").distinct(), "product_id", "semi")
    )
    if settings.strict_products:
        fail_on_unmergeable_product(find_unmergeable_products(updates))
    conflicts_table = warehouse.product_conflicts
    merged, conflicts = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.products.replace, merge_products(stored, dimension_rows(updates))
        ),
        partial(conflicts_table.replace, conflicting_products(summaries)),
    )
    if conflicts.row_count:
        log.info(
            "%d products have conflicting attributes; see %s",
            conflicts.row_count,
            conflicts_table.folder,
        )
    return merged


def fail_on_unmergeable_product(unmergeable: DataFrame) -> None:
    """Raise :class:`ProductMergeError` for the first product that fails strict merge validation, if any."""
    first = unmergeable.orderBy("product_id").first()
    if first:
        reasons = ", ".join(
            reason for reason in ("no_key", "conflicting", "too_long") if first[reason]
        )
        raise ProductMergeError(
            f"product {first.product_id} cannot be merged: {reasons}"
        )
