"""Jobs that backfill a stream from a stored table.

The table is replayed into the stream's source directory in ``deliveries`` batches, each drawn from the full range of
ids and dates. The streaming query starts after each batch and stops once it has processed all available data, so every
restart recovers from only the checkpoint and the output tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar import schemas
from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs import shared_sql as sql
from tillstar.jobs.loads import WAREHOUSE_FIRST_LOAD_SQL
from tillstar.plans.settings import LoadSettings
from tillstar.plans.summaries import star_rows
from tillstar.sources.stored import read_documents, read_table
from tillstar.sources.table import Table
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workspace import new_work_path
from tillstar.streaming.documents import (
    INGEST_COUNTS_SCHEMA,
    stream_to_ingest_counts,
    stream_to_warehouse,
)
from tillstar.streaming.inbox import Inbox
from tillstar.streaming.landed_rows import (
    HOURLY_SALES_SCHEMA,
    SEEN_SALES_SCHEMA,
    stream_to_hourly_sales,
    stream_to_products,
    stream_to_staging,
)


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Stream documents into the landing table and star schema, and return the facts joined to their dimensions."""
    folder, source = _prepare_stream_folder(spark, target)
    for _ in source.replay(read_documents(spark, data_dir), "mongo_id", deliveries):
        stream_to_warehouse(source, folder, LoadSettings(floor))
    return star_rows(Warehouse(spark, folder))


STREAM_WAREHOUSE_LOAD_SQL = WAREHOUSE_FIRST_LOAD_SQL


def stream_ingest_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    target: str | None = None,
) -> DataFrame:
    """Count the valid and invalid documents in a stream by the hour they were received."""
    folder, source = _prepare_stream_folder(spark, target)
    counts_path = f"{folder}/ingest_counts"
    for _ in source.replay(read_documents(spark, data_dir), "mongo_id", deliveries):
        stream_to_ingest_counts(source, Table(spark, counts_path, INGEST_COUNTS_SCHEMA))
    return Table(spark, counts_path, INGEST_COUNTS_SCHEMA).read()


STREAM_INGEST_MONITOR_SQL = f"""
SELECT date_trunc('hour', {sql.RECEIVED_AT}) AS received_hour, count(*) AS document_count,
    count(*) FILTER (reason IS NULL) AS valid_count, count(*) FILTER (reason = 'malformed') AS malformed_count,
    count(*) FILTER (reason = 'missing_key') AS missing_key_count,
    count(*) FILTER (reason = 'bad_value') AS bad_value_count, max(mongo_id) FILTER (reason IS NULL) AS last_valid_id
FROM {sql.validated_documents_sql()} GROUP BY ALL"""


def stream_distinct_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Deduplicate a stream of landed rows into the staging table, writing each sale exactly once."""
    folder, source = _prepare_stream_folder(spark, target)
    staging_path = f"{folder}/non_duplicate_sales"
    for _ in source.replay(read_table(spark, data_dir, "raw_sales"), "id", deliveries):
        stream_to_staging(
            source, Table(spark, staging_path, schemas.STAGING_SCHEMA), floor
        )
    return Table(spark, staging_path, schemas.STAGING_SCHEMA).read()


STREAM_DISTINCT_SALES_SQL = f"SELECT * FROM {sql.staged_sales_sql()}"


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Aggregate sales and revenue per hour and category from a stream, updating past hours for late-arriving sales."""
    folder, source = _prepare_stream_folder(spark, target)
    seen_path = f"{folder}/seen_sales"
    totals_path = f"{folder}/hourly_sales"
    for _ in source.replay(read_table(spark, data_dir, "raw_sales"), "id", deliveries):
        stream_to_hourly_sales(
            source,
            Table(spark, seen_path, SEEN_SALES_SCHEMA),
            Table(spark, totals_path, HOURLY_SALES_SCHEMA),
            floor,
        )
    return Table(spark, totals_path, HOURLY_SALES_SCHEMA).read()


STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, category_code, count(*) AS sales_count,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM {sql.staged_sales_sql()} GROUP BY ALL"""


def stream_product_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Upsert a stream of out-of-order landed rows into a copy of the product dimension."""
    folder, source = _prepare_stream_folder(spark, target)
    products_path = f"{folder}/dim_products"
    existing_df = read_table(spark, data_dir, "dim_products").withColumn(
        "source_id", lit(None)
    )
    Table(spark, products_path, schemas.PRODUCTS_WITH_SOURCE_ID_SCHEMA).replace(
        existing_df
    )
    for _ in source.replay(read_table(spark, data_dir, "raw_sales"), "id", deliveries):
        stream_to_products(source, Table(spark, products_path), floor)
    return Table(spark, products_path).read().drop("source_id")


STREAM_PRODUCT_DIMENSION_SQL = (
    f"SELECT * EXCLUDE (outcome) FROM {sql.merged_products_sql()}"
)


def _prepare_stream_folder(
    spark: SparkSession, target: str | None
) -> tuple[str, Inbox]:
    folder = target or new_work_path(spark, "stream")
    return folder, Inbox(spark, f"{folder}/inbox", f"{folder}/checkpoint")
