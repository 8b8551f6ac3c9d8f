"""Load landed rows into the star schema: staging, the calendar and product dimensions, and then the facts.

The fact table commits its landing table checkpoint atomically with its rows. Anything landed after that checkpoint
is pending, regardless of which run landed it. All earlier steps are idempotent.
"""

from functools import partial

from tillstar.operators.facts import FACT_KEY, hourly_facts
from tillstar.operators.staging import (
    collect_days,
    affected_history,
    stage_run,
    stage_sales,
)
from tillstar.plans.corrections import apply_date_floor, recompute_stale_facts
from tillstar.plans.dimensions import extend_calendar, refresh_products
from tillstar.plans.facts import Progress, upsert_facts
from tillstar.plans.settings import DEFAULTS, LoadSettings, Step
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import COPY_WATERMARK_KEY, Warehouse
from tillstar.sources.workspace import Materializer, MaterializedResult, scratch_space


def needs_refresh(warehouse: Warehouse, settings: LoadSettings = DEFAULTS) -> bool:
    """Return whether landed rows, a correction or a date floor change are pending. Copied rows are ignored."""
    landing = warehouse.landing
    progress = Progress.of(warehouse.facts)
    has_pending = landing.max_id > max(
        progress.landed_through or 0, landing.notes.get(COPY_WATERMARK_KEY, 0)
    )
    return (
        has_pending
        or progress.has_other_floor(settings.floor)
        or not warehouse.stale_facts.is_empty()
    )


def refresh_star(warehouse: Warehouse, settings: LoadSettings = DEFAULTS) -> None:
    """Refresh the star schema by recomputing only the affected facts. The result matches a full recompute."""
    apply_date_floor(warehouse, settings)
    fact_table = warehouse.facts
    progress = Progress.of(warehouse.facts)
    has_stale_facts = not warehouse.stale_facts.is_empty()
    if progress.landed_through == warehouse.landing.max_id and not has_stale_facts:
        return
    with scratch_space(warehouse.spark) as materialize:
        stage = partial(
            _stage_and_extend_calendar, warehouse, progress, settings, materialize
        )
        (staged, sale_days), _ = run_concurrently(
            warehouse.spark, stage, partial(refresh_products, warehouse, settings)
        )
        settings.reached(Step.DIMENSIONS_WRITTEN)
        if has_stale_facts:
            recompute_stale_facts(warehouse, settings, materialize)

        metadata = Progress(
            settings.floor, warehouse.landing.max_id, sale_days
        ).as_notes()
        if fact_table.is_empty():
            fact_table.append(
                hourly_facts(staged.rows).repartitionByRange(*FACT_KEY), metadata
            )
        else:
            upsert_facts(
                fact_table,
                materialize(hourly_facts(staged.rows), days=collect_days()),
                materialize,
                metadata,
            )
    settings.reached(Step.FACTS_WRITTEN)


def stage_above_bound(
    warehouse: Warehouse, bound: int, floor: str
) -> MaterializedResult:
    """Overwrite the staging table with the sales landed above id ``bound``. Returns them with ``seen_before``."""
    with scratch_space(warehouse.spark) as materialize:
        return warehouse.staging.replace(
            stage_run(warehouse.landing.read(), bound, materialize, floor),
            days=collect_days(),
        )


def _stage_and_extend_calendar(
    warehouse: Warehouse, done: Progress, settings: LoadSettings, keep: Materializer
) -> tuple[MaterializedResult, list[int]]:
    """Stage all sales, old and new, for facts affected by pending rows, and extend the calendar to cover their days."""
    rows = warehouse.landing.read()
    if done.landed_through is not None:
        rows = affected_history(rows, done.landed_through, keep, settings.floor)
    staged = warehouse.staging.replace(
        stage_sales(rows, settings.floor), days=collect_days()
    )
    settings.reached(Step.STAGED)

    days = [*staged.metrics["days"], *done.sale_days]
    if not days:
        return staged, []
    extend_calendar(warehouse.calendar, min(days), max(days))
    return staged, [min(days), max(days)]
