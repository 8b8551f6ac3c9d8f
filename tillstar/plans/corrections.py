"""Correct a loaded warehouse for document edits or a changed date floor without re-ingesting the source.

A correction first records the facts it will invalidate in the ``stale_facts`` table, and truncates that table once
they are recomputed. If it is interrupted in between, the next load completes it.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from tillstar.functions.product_key import product_key
from tillstar.functions.times import (
    hour_key_to_day_key,
    hour_key,
    sold_after,
    timestamp_literal,
)
from tillstar.operators.calendar import calendar_rows_for_keys
from tillstar.operators.documents import is_valid, rejected_documents
from tillstar.operators.edits import current_versions, outdated_rows, count_moved_rows
from tillstar.operators.facts import FACT_KEY, recompute_facts, with_stored_row_count
from tillstar.operators.merge import find_new_rows, overlaid
from tillstar.operators.sieve import split_by_candidate_keys
from tillstar.operators.staging import collect_days, fact_groups
from tillstar.plans.dimensions import extend_calendar, refresh_products
from tillstar.plans.facts import Progress, delete_rows, upsert_facts
from tillstar.plans.landing import set_aside
from tillstar.plans.settings import DEFAULTS, LoadSettings, Step
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workspace import Materializer, save, scratch_space

log = logging.getLogger(__name__)


def reland_edits(
    documents: DataFrame,
    edits: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = DEFAULTS,
) -> DataFrame:
    """Overwrite landed rows that differ from the current version of their document, and correct the star schema.

    A document's current body comes from ``documents``, falling back to its latest entry in ``edits``. Invalid bodies
    are quarantined and change no rows. Rows keep their ids, and no rows are inserted.

    Returns each fact that an overwritten row moved out of or into, with its ``old_rows`` and ``new_rows`` counts, its
    ``stored_rows`` count in the fact table, and its current measures. Facts with no remaining sales are deleted.
    """
    apply_date_floor(warehouse, settings)
    landing = warehouse.landing
    with scratch_space(warehouse.spark) as materialize:
        was_landed = col("mongo_id") <= lit(
            landing.read().agg(F.max("mongo_id")).first()[0]
        )
        current = materialize(
            current_versions(documents.filter(was_landed), edits.filter(was_landed))
        )
        landed, _ = split_by_candidate_keys(
            landing.read_with_file(),
            ["mongo_id"],
            current.rows.select("mongo_id"),
            current.row_count,
        )
        affected_files = collect_set(when(is_valid(), col("file")))
        outdated = materialize(
            outdated_rows(landed, current.rows), files=affected_files
        )
        invalid_ids = outdated.rows.filter(~is_valid()).select("mongo_id").distinct()
        rejected = rejected_documents(current.rows).join(
            invalid_ids, "mongo_id", "semi"
        )
        edited = outdated.rows.filter(is_valid())
        moved_counts, _ = run_concurrently(
            warehouse.spark,
            partial(
                warehouse.stale_facts.append, count_moved_rows(edited, settings.floor)
            ),
            partial(set_aside, rejected, warehouse.quarantine),
        )

        if files := outdated.metrics["files"]:
            _overwrite_landed(warehouse, edited, outdated.row_count, files)
        settings.reached(Step.ROWS_LANDED)
        if not warehouse.stale_facts.is_empty():
            refresh_products(warehouse, settings, only=warehouse.stale_facts.read())
        settings.reached(Step.DIMENSIONS_WRITTEN)

        facts = recompute_stale_facts(warehouse, settings, materialize)
        log.info("%d facts were corrected for edited documents", moved_counts.row_count)
        counts_by_fact = moved_counts.rows.select(
            "date_key", product_key().alias("product_hash"), "old_rows", "new_rows"
        )
        return save(
            counts_by_fact.join(
                facts.select(*FACT_KEY, "stored_rows", "sales_count", "price"), FACT_KEY
            )
        ).rows


def apply_date_floor(warehouse: Warehouse, settings: LoadSettings) -> None:
    """Apply the configured date floor to the star schema if it changed. Landed rows and the watermark are unaffected.

    Only facts between the old and new floors are recomputed or deleted. Their calendar days and products are added as
    needed, and removed when no remaining fact needs them.
    """
    progress = Progress.of(warehouse.facts)
    floor = settings.floor
    if not progress.has_other_floor(floor):
        return
    floors = sorted(
        {*progress.earlier_floors, progress.floor, floor}, key=datetime.fromisoformat
    )
    warehouse.facts.note(
        progress._replace(floor=floor, earlier_floors=floors).as_notes()
    )

    landed = warehouse.landing.read()
    hour = col("date_key")
    min_hour, floor_hour, max_hour = (
        hour_key(timestamp_literal(timestamp))
        for timestamp in (floors[0], floor, floors[-1])
    )
    between_floors = landed.filter(
        hour.between(min_hour, max_hour)
        & sold_after(floors[0])
        & ~sold_after(floors[-1])
    )
    _, day_range, _ = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.stale_facts.append,
            fact_groups(between_floors.filter(hour >= floor_hour)),
        ),
        landed.filter(sold_after(floor))
        .agg(F.min(hour_key_to_day_key()), F.max(hour_key_to_day_key()))
        .first,
        partial(refresh_products, warehouse, settings),
    )
    sale_days = [day for day in day_range if day]
    if sale_days:
        extend_calendar(warehouse.calendar, *sale_days)
    settings.reached(Step.DIMENSIONS_WRITTEN)

    if not warehouse.stale_facts.is_empty():
        with scratch_space(warehouse.spark) as materialize:
            recompute_stale_facts(warehouse, settings, materialize)
    if floor != floors[0]:
        delete_rows(warehouse.facts, hour < floor_hour)
        run_concurrently(
            warehouse.spark,
            partial(_trim_calendar, warehouse),
            partial(_trim_products, warehouse, between_floors),
        )
    warehouse.facts.note(Progress(floor, progress.landed_through, sale_days).as_notes())
    log.info("the star now holds the sales after %s", floor)


def recompute_stale_facts(
    warehouse: Warehouse, settings: LoadSettings, materialize: Materializer
) -> DataFrame:
    """Recompute stale facts from the landed rows and upsert them, inserting any missing calendar hours first.

    Their products must already be in the dimension. Returns these facts, each with its previous ``stored_rows`` count.
    """
    calendar = warehouse.calendar
    stale = materialize(warehouse.stale_facts.read().distinct(), days=collect_days())
    facts = materialize(
        recompute_facts(warehouse.landing.read(), stale, settings.floor),
        days=collect_days(),
    )
    hours = calendar_rows_for_keys(facts.rows.filter(col("sales_count") > 0))
    calendar.append(find_new_rows(hours, calendar.read(), ["date_key"]))
    matched_keys = upsert_facts(warehouse.facts, facts, materialize)
    warehouse.stale_facts.truncate()
    return with_stored_row_count(facts.rows, matched_keys)


def _overwrite_landed(
    warehouse: Warehouse, edited: DataFrame, edited_count: int, files: list[str]
) -> None:
    """Rewrite the files that contain edited rows, first clearing the stale attribute set counts.

    Even a few edits can touch every file, so rows are always pre-filtered by key and most are copied without a shuffle.
    """
    warehouse.attribute_sets.truncate()
    stored = warehouse.landing.read(files).drop("date_key")
    candidates, unaffected = split_by_candidate_keys(
        stored, ["id"], edited.select("id"), edited_count, always=True
    )
    corrected = overlaid(candidates, edited.select(stored.columns), ["id"]).drop(
        "is_changed"
    )
    warehouse.landing.replace(corrected.unionByName(unaffected), files=files)


def _trim_calendar(warehouse: Warehouse) -> None:
    """Delete calendar days before the earliest fact, or all days if no facts remain."""
    first_day = warehouse.facts.read().agg(F.min(hour_key_to_day_key())).first()[0]
    delete_rows(
        warehouse.calendar,
        lit(True) if first_day is None else col("date_key") < first_day * 100,
    )


def _trim_products(warehouse: Warehouse, landed: DataFrame) -> None:
    """Delete products that appear in ``landed`` but are not referenced by any fact."""
    product_keys = (
        landed.select("product_id").distinct().select(product_key().alias("id"))
    )
    unreferenced = find_new_rows(
        product_keys,
        warehouse.facts.read().select(col("product_hash").alias("id")),
        ["id"],
    )
    warehouse.products.replace(
        warehouse.products.read().join(unreferenced, "id", "left_anti")
    )
