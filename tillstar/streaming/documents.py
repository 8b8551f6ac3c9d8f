"""Streaming queries over source documents, which may arrive out of order."""

from pyspark.sql import DataFrame

from tillstar.operators.document_reports import merge_validity_counts, validity_by_hour
from tillstar.plans.corrections import apply_date_floor
from tillstar.plans.landing import land_out_of_order
from tillstar.plans.settings import DEFAULTS, LoadSettings
from tillstar.plans.star import needs_refresh, refresh_star
from tillstar.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, schema_of
from tillstar.sources.table import CommitMetadata, Table
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.inbox import Inbox
from tillstar.streaming.sinks import make_idempotent_batch_writer

INGEST_COUNTS_SCHEMA = schema_of(
    received_hour=TIMESTAMP_NTZ,
    document_count=BIGINT,
    valid_count=BIGINT,
    malformed_count=BIGINT,
    missing_key_count=BIGINT,
    bad_value_count=BIGINT,
    last_valid_id=TEXT,
)


def stream_to_warehouse(
    source: Inbox, warehouse_dir: str, settings: LoadSettings = DEFAULTS
) -> int:
    """Load each micro-batch into the landing table and refresh the star schema. Returns the number of batches.

    Progress is tracked by the checkpoint instead of the load watermark. A retried batch skips documents that have
    already landed and only completes the remaining work.
    """
    warehouse = Warehouse(source.spark, warehouse_dir)
    warehouse.create_missing_tables()
    apply_date_floor(warehouse, settings)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        land_out_of_order(batch_df, warehouse, settings)
        if needs_refresh(warehouse, settings):
            refresh_star(warehouse, settings)

    return source.drain(source.read_documents(), load_batch)


def stream_to_ingest_counts(source: Inbox, counts_table: Table) -> int:
    """Maintain valid and invalid document counts by hour received. Returns the number of batches.

    The table holds all aggregation state: each batch's counts are merged into it exactly once.
    """

    def update_counts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        counts_table.replace(
            merge_validity_counts(counts_table.read(), validity_by_hour(batch_df)),
            metadata,
        )

    return source.drain(
        source.read_documents(),
        make_idempotent_batch_writer(counts_table, update_counts),
    )
