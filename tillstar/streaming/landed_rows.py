"""Streaming queries over landed rows, which may be duplicated or arrive out of order.

Lateness is unbounded, so a state store would have to retain every sale. The output tables hold all state instead,
and deduplication reads only the days that each batch covers.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillstar.functions.measures import sum_counts, total
from tillstar.functions.times import DEFAULT_FLOOR, hour_start
from tillstar.operators.products import (
    dimension_rows,
    merge_products,
    product_summaries,
)
from tillstar.operators.staging import filter_by_day_ranges, collect_days, stage_sales
from tillstar.schemas import (
    AMOUNT,
    BIGINT,
    LANDING_SCHEMA,
    SALE_FIELDS,
    STAGING_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    schema_of,
)
from tillstar.sources.table import CommitMetadata, Table
from tillstar.sources.workspace import scratch_space
from tillstar.streaming.inbox import Inbox
from tillstar.streaming.sinks import LAST_BATCH_KEY, make_idempotent_batch_writer

HOURLY_SALES_SCHEMA = schema_of(
    hour_start=TIMESTAMP_NTZ, category_code=TEXT, sales_count=BIGINT, revenue=AMOUNT
)
# The staging schema plus the id of the batch in which each sale first appeared.
SEEN_SALES_SCHEMA = schema_of(
    **{column.name: column.dataType for column in STAGING_SCHEMA}, batch_no=BIGINT
)


def stream_to_staging(
    source: Inbox, staging_table: Table, floor: str = DEFAULT_FLOOR
) -> int:
    """Deduplicate incoming sales and append the new ones to the staging table. Returns the number of batches."""
    return source.drain(
        source.read(LANDING_SCHEMA),
        make_idempotent_batch_writer(
            staging_table, partial(_append_new_sales, staging_table, floor)
        ),
    )


def stream_to_hourly_sales(
    source: Inbox, seen: Table, totals_table: Table, floor: str = DEFAULT_FLOOR
) -> int:
    """Deduplicate sales against ``seen`` and update the totals by hour and category. Returns the number of batches.

    Totals are updated from the rows the batch committed to ``seen``, so a failure between the two writes loses no data.
    """

    def update_totals(_batch: DataFrame, notes: CommitMetadata) -> None:
        new_sales_df = seen.read().filter(col("batch_no") == notes[LAST_BATCH_KEY])
        increments_df = new_sales_df.select(
            hour_start(), "category_code", lit(1), "price"
        )
        measures = (
            sum_counts("sales_count").alias("sales_count"),
            total("revenue").alias("revenue"),
        )
        totals_table.replace(
            totals_table.read()
            .union(increments_df)
            .groupBy("hour_start", "category_code")
            .agg(*measures),
            notes,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        make_idempotent_batch_writer(seen, partial(_append_new_sales, seen, floor))(
            batch, batch_id
        )
        make_idempotent_batch_writer(totals_table, update_totals)(batch, batch_id)

    return source.drain(source.read(LANDING_SCHEMA), write_batch)


def stream_to_products(
    source: Inbox, products_table: Table, floor: str = DEFAULT_FLOOR
) -> int:
    """Upsert each product's latest landed row into the product dimension. Returns the number of batches.

    The table's ``source_id`` column prevents a late-arriving row from overwriting a newer one.
    """

    def upsert_products(batch: DataFrame, notes: CommitMetadata) -> None:
        products_table.replace(
            merge_products(
                products_table.read(), dimension_rows(product_summaries(batch, floor))
            ),
            notes,
        )

    return source.drain(
        source.read(LANDING_SCHEMA),
        make_idempotent_batch_writer(products_table, upsert_products),
    )


def _append_new_sales(
    seen: Table, floor: str, batch: DataFrame, notes: CommitMetadata
) -> None:
    """Append sales not yet in ``seen``. Semi-joining first avoids shuffling ``seen`` if the batch can be broadcast."""
    sales_df = stage_sales(batch, floor)
    with scratch_space(seen.spark) as materialize:
        if not seen.is_empty():
            materialized = materialize(sales_df, days=collect_days())
            join_key = struct(SALE_FIELDS).alias("sale")
            existing_keys_df = filter_by_day_ranges(
                seen.read(), materialized.metrics["days"]
            ).select(join_key)
            duplicate_keys_df = existing_keys_df.join(
                materialized.rows.select(join_key), "sale", "semi"
            )
            sales_df = materialized.rows.join(
                duplicate_keys_df, struct(SALE_FIELDS) == col("sale"), "anti"
            )
        output_df = sales_df.withColumn("batch_no", lit(notes[LAST_BATCH_KEY]))
        seen.append(
            output_df.select(seen.schema.names).sortWithinPartitions("date_key"), notes
        )
