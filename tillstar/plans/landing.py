"""Append valid documents and flat extract rows to the landing table, and quarantine the rest."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillstar.functions.times import event_date
from tillstar.operators import run_state
from tillstar.operators.documents import (
    BAD_VALUE,
    filter_above_watermark,
    validate_documents,
    rejected_documents,
    valid_sales,
    validation_counts,
)
from tillstar.operators.numbering import with_increasing_id
from tillstar.plans.settings import DEFAULTS, LoadSettings, Step
from tillstar.schemas import PRICE
from tillstar.session import run_concurrently
from tillstar.sources.exports import export_table
from tillstar.sources.table import CommitMetadata, Table
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workspace import MaterializedResult, saved_briefly

log = logging.getLogger(__name__)

# Run state metadata key for the highest watermark reached before a rewind.
HIGHEST_WATERMARK = "highest_mark"


class BadDocumentError(ValueError):
    """Raised when a strict load encounters a document with a bad value."""


@dataclass(frozen=True)
class LandingReport:
    """Metrics for one landing run. Documents already landed by an interrupted run count as valid but not as landed.

    ``bound`` is the maximum landing id before the run, or 0. The rows above it are exactly those this run landed.
    """

    documents_read: int
    valid_documents: int
    documents_landed: int
    last_valid_id: str | None
    bound: int

    def __str__(self) -> str:
        return (
            f"{self.valid_documents} of {self.documents_read} documents are valid and {self.documents_landed} "
            f"were landed above id {self.bound}; the last valid id is {self.last_valid_id}"
        )


class IdRange(NamedTuple):
    first: str
    last: str


def get_start_watermark(warehouse: Warehouse) -> str | None:
    """Return the id above which the next load reads, or None for an initial load (no watermark or no landed rows)."""
    return (
        None
        if warehouse.landing.is_empty()
        else run_state.read_watermark(warehouse.run_state.read())
    )


def set_watermark(warehouse: Warehouse, watermark: str) -> None:
    """Set the watermark manually. Rewinding is safe: the next load backfills missing documents as out of order."""
    state = warehouse.run_state
    highest_watermark = max(
        run_state.read_watermark(state.read()) or "",
        state.notes.get(HIGHEST_WATERMARK, ""),
    )
    _store_watermark(warehouse, watermark, {HIGHEST_WATERMARK: highest_watermark})


def land_documents(
    documents: DataFrame, warehouse: Warehouse, settings: LoadSettings = DEFAULTS
) -> LandingReport:
    """Land the documents above the watermark, and advance it to the last valid document.

    An initial load truncates the landing table and reads every document. The watermark is committed after its rows,
    and already landed documents are skipped, so an interruption at any point neither loses nor duplicates a document.
    """
    landing = warehouse.landing
    watermark = get_start_watermark(warehouse)
    if watermark is None and not landing.is_empty():
        log.warning(
            "there is no mark, so this is a first load and replaces the rows of %s",
            landing.folder,
        )

    def assign_landing_ids(sales: DataFrame) -> DataFrame:
        is_out_of_order = col("mongo_id") < warehouse.run_state.notes.get(
            HIGHEST_WATERMARK, ""
        )
        numbered = with_increasing_id(
            sales, ["mongo_id", "position"], above=landing.max_id
        )
        return numbered.withColumn("out_of_turn", is_out_of_order)

    def land(batch: MaterializedResult) -> int:
        ranges = _id_ranges(batch, settings.landing_slices)
        if watermark is None:
            if (
                ranges
                and run_state.read_watermark(warehouse.run_state.read()) is not None
            ):
                # Clear the old watermark, or a restart after the first rows are landed would skip documents.
                _store_watermark(warehouse, None)
            warehouse.empty_landing()
        landed_count = 0
        for id_range in ranges:
            landed_count += _append_unlanded(
                batch, id_range, landing, assign_landing_ids
            )
            settings.reached(Step.ROWS_LANDED)
            _store_watermark(warehouse, id_range.last)
            settings.reached(Step.MARK_STORED)
        return landed_count

    return _land_batch(
        filter_above_watermark(validate_documents(documents), watermark),
        warehouse,
        settings,
        land,
    )


def land_out_of_order(
    documents: DataFrame, warehouse: Warehouse, settings: LoadSettings = DEFAULTS
) -> LandingReport:
    """Land any documents not yet landed and flag them as out of order. The watermark is neither read nor updated."""

    def flag_out_of_order(sales: DataFrame) -> DataFrame:
        return sales.withColumn("out_of_turn", lit(True))

    def land(batch: MaterializedResult) -> int:
        ranges = _id_ranges(batch, slices=1)
        landed_count = sum(
            _append_unlanded(batch, id_range, warehouse.landing, flag_out_of_order)
            for id_range in ranges
        )
        settings.reached(Step.ROWS_LANDED)
        return landed_count

    return _land_batch(validate_documents(documents), warehouse, settings, land)


def land_by_date(documents: DataFrame, folder: str) -> DataFrame:
    """Write all valid documents to ``landed``, an unversioned table partitioned by ``event_date``, and read it back.

    Invalid documents go to a sibling ``quarantine`` table. Both tables are overwritten.
    """
    with saved_briefly(documents.sparkSession, validate_documents(documents)) as batch:
        sales_with_date = valid_sales(batch.rows).select("*", event_date())
        landed, _ = run_concurrently(
            documents.sparkSession,
            partial(
                export_table,
                sales_with_date,
                f"{folder}/landed",
                divided_by="event_date",
            ),
            partial(
                export_table, rejected_documents(batch.rows), f"{folder}/quarantine"
            ),
        )
    return landed


def set_aside(
    rejected: DataFrame, quarantine: Table, overlap: Column | str = "true"
) -> None:
    """Quarantine rejected documents, skipping existing ones. Only stored rows that match ``overlap`` are compared."""
    with _exclude_existing(
        quarantine, rejected, ["mongo_id", "body"], overlap
    ) as new_rows:
        quarantine.append(new_rows)


def fail_on_bad_value(validated: DataFrame) -> None:
    """Raise :class:`BadDocumentError` for the first document with a bad value, if any."""
    bad_document = (
        validated.filter(col("reason") == BAD_VALUE)
        .select("mongo_id", "field")
        .orderBy("mongo_id")
        .first()
    )
    if bad_document:
        raise BadDocumentError(
            f"document {bad_document.mongo_id} has a bad value for {bad_document.field}"
        )


def append_extract(extract: DataFrame, warehouse: Warehouse) -> None:
    """Land flat extract rows without deduplicating. Rows whose price cannot be cast to ``PRICE`` are quarantined."""
    decimal_price = col("price").try_cast(PRICE)
    is_usable = isnull("price") | decimal_price.isNotNull()
    rejected = warehouse.unusable_extract_rows.append(extract.filter(~is_usable))
    landed = warehouse.landing.append(
        extract.filter(is_usable).withColumns(
            {"price": decimal_price, "mongo_id": lit(None)}
        )
    )
    log.info(
        "%d rows were landed and %d set aside", landed.row_count, rejected.row_count
    )


def _store_watermark(
    warehouse: Warehouse, watermark: str | None, metadata: CommitMetadata = None
) -> None:
    warehouse.run_state.replace(
        run_state.with_values(
            warehouse.run_state.read(), {run_state.WATERMARK: watermark}
        ),
        metadata,
    )


def _land_batch(
    validated: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings,
    land: Callable[[MaterializedResult], int],
) -> LandingReport:
    """Quarantine the invalid documents while ``land`` writes the valid ones concurrently.

    The validated documents are materialized first, so they are parsed and counted in a single pass and every step
    sees the same snapshot even if the source grows in the meantime.
    """
    previous_max_id = warehouse.landing.max_id
    numbered = validated.withColumn("position", monotonically_increasing_id())
    with saved_briefly(
        warehouse.spark, numbered, first_id=F.min("mongo_id"), **validation_counts()
    ) as batch:
        if settings.strict_documents:
            fail_on_bad_value(batch.rows)
        # Invalid documents above the watermark are re-read on every run.
        may_be_in_batch = (col("mongo_id") >= batch.metrics["first_id"]) | isnull(
            "mongo_id"
        )
        quarantine_rejected = partial(
            set_aside,
            rejected_documents(batch.rows),
            warehouse.quarantine,
            may_be_in_batch,
        )
        landed_count, _ = run_concurrently(
            warehouse.spark, partial(land, batch), quarantine_rejected
        )
    report = LandingReport(
        batch.row_count,
        batch.metrics["valid_count"],
        landed_count,
        batch.metrics["last_valid_id"],
        previous_max_id,
    )
    log.info("%s", report)
    return report


def _append_unlanded(
    batch: MaterializedResult,
    id_range: IdRange,
    landing: Table,
    prepare: Callable[[DataFrame], DataFrame],
) -> int:
    # Ids increase over time, so Parquet statistics let this range filter skip nearly all of the landing table.
    in_range = col("mongo_id").between(*id_range)
    with _exclude_existing(
        landing, valid_sales(batch.rows).filter(in_range), ["mongo_id"], in_range
    ) as sales:
        return landing.append(prepare(sales).drop("position")).row_count


@contextmanager
def _exclude_existing(
    table: Table, rows: DataFrame, key: Sequence[str], overlap: Column | str
) -> Iterator[DataFrame]:
    """Yield the null-safe anti-join on ``key`` of ``rows`` against the table rows that match ``overlap``.

    Only the keys present on both sides are materialized. There are usually few, and once Spark knows their size it
    can broadcast them instead of shuffling ``rows``.
    """
    if table.is_empty():
        yield rows
        return
    key_struct = struct(*key).alias("stored_key")
    stored_keys = table.read().filter(overlap).select(key_struct)
    common_keys = stored_keys.join(
        rows.select(key_struct).distinct(), "stored_key", "semi"
    )
    with saved_briefly(table.spark, common_keys.distinct()) as existing_keys:
        yield rows.join(
            existing_keys.rows, struct(*key) == col("stored_key"), "left_anti"
        )


def _id_ranges(batch: MaterializedResult, slices: int) -> list[IdRange]:
    """Split valid documents into at most ``slices`` ascending id ranges of similar size, each ending on a valid id."""
    if batch.metrics["valid_count"] == 0:
        return []
    if slices == 1:
        return [IdRange(batch.metrics["first_id"], batch.metrics["last_valid_id"])]
    num_partitions = slices * batch.rows.sparkSession.sparkContext.defaultParallelism
    ids = (
        valid_sales(batch.rows)
        .select("mongo_id")
        .repartitionByRange(num_partitions, "mongo_id")
    )
    partition_bounds = ids.groupBy(spark_partition_id()).agg(
        F.min("mongo_id"), F.max("mongo_id")
    )
    ranges = sorted(
        IdRange(first, last) for _, first, last in partition_bounds.collect()
    )
    return [
        IdRange(group[0].first, group[-1].last)
        for group in batched(ranges, ceil(len(ranges) / slices))
    ]
