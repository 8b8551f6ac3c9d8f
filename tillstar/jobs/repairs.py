"""Jobs that repair issues found by the audits. Each runs on a copy of the affected tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import DEFAULT_FLOOR, PLACEHOLDER_TIME
from tillstar.jobs import shared_sql as sql
from tillstar.operators.repairs import recover_placeholder_times
from tillstar.plans import repair
from tillstar.plans.corrections import reland_edits
from tillstar.plans.settings import LoadSettings
from tillstar.schemas import DIM_DATE_SCHEMA, SALE_FIELDS
from tillstar.sources.exports import export_table
from tillstar.sources.stored import read_all_columns, read_documents, read_table
from tillstar.sources.warehouse import trial_warehouse
from tillstar.sources.workspace import scratch_space, new_work_path


def repair_hourly_calendar(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite incorrect date dimension rows, insert missing hours referenced by facts, and return the dimension."""
    warehouse = trial_warehouse(spark, data_dir, target, "dim_date", "fact_sales")
    return repair.repair_calendar(warehouse).rows


_ATTRIBUTES = DIM_DATE_SCHEMA.names[1:]
REPAIR_HOURLY_CALENDAR_SQL = f"""
WITH hours AS (
    SELECT try_strptime(date_key::VARCHAR, '%Y%m%d%H') AS hour_start
    FROM (SELECT date_key FROM dim_date UNION SELECT date_key FROM fact_sales)
    WHERE strftime(hour_start, '%Y%m%d%H') = date_key::VARCHAR)
SELECT date_key, {", ".join(f"if(new.date_key IS NULL, old.{name}, new.{name}) AS {name}" for name in _ATTRIBUTES)},
    CASE WHEN old.date_key IS NULL THEN 'inserted' WHEN new.date_key IS NULL THEN 'unchanged'
        WHEN {" OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in _ATTRIBUTES)} THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM dim_date AS old FULL JOIN (SELECT {sql.CALENDAR_COLUMNS} FROM hours) AS new USING (date_key)"""


def add_missing_products(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Append and return products that are referenced by facts but missing from the dimension.

    Attributes come from each product's latest landed row, if there is one.
    """
    warehouse = trial_warehouse(
        spark, data_dir, target, "dim_products", "fact_sales", "raw_sales"
    )
    return repair.complete_products(warehouse, floor).rows


ADD_MISSING_PRODUCTS_SQL = f"""
SELECT id, category_code, brand
FROM (SELECT product_hash AS id FROM fact_sales WHERE product_hash IS NOT NULL EXCEPT SELECT id FROM dim_products)
LEFT JOIN {sql.products()} USING (id)"""


def collapse_repeated_facts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge duplicate facts into one row per product and hour, so reports and upserts cannot double-count sales.

    Duplicates with identical measures are counted once. Those with different measures are summed.
    """
    warehouse = trial_warehouse(spark, data_dir, target, "fact_sales")
    return repair.merge_duplicate_facts(warehouse).rows


COLLAPSE_REPEATED_FACTS_SQL = """
SELECT min(id) AS id, date_key, product_hash, sum(sales_count)::BIGINT AS sales_count,
    sum(price)::DECIMAL(20, 2) AS price, sum(copies)::BIGINT AS merged_rows
FROM (SELECT min(id) AS id, date_key, product_hash, sales_count, price, count(*) AS copies FROM fact_sales GROUP BY ALL)
WHERE date_key IS NOT NULL AND product_hash IS NOT NULL GROUP BY date_key, product_hash
UNION ALL SELECT *, 1 FROM fact_sales WHERE date_key IS NULL OR product_hash IS NULL"""


def reland_edited_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the landed rows of documents edited after ingestion and correct the facts at their old and new keys."""
    warehouse = trial_warehouse(
        spark, data_dir, target, "raw_sales", "fact_sales", "dim_date", "dim_products"
    )
    edits_df = read_table(spark, data_dir, "document_edits")
    return reland_edits(
        read_documents(spark, data_dir), edits_df, warehouse, LoadSettings(floor)
    )


RELAND_EDITED_DOCUMENTS_SQL = f"""
WITH bodies AS (
    SELECT mongo_id, body FROM sale_documents
    UNION ALL
    SELECT mongo_id, arg_max(body, edit_id) FROM document_edits ANTI JOIN sale_documents USING (mongo_id) GROUP BY ALL),
overwritten AS MATERIALIZED (
    SELECT id, document.*
    FROM raw_sales JOIN {sql.valid_documents_sql("bodies")} AS document ON document.mongo_id = raw_sales.mongo_id
    WHERE {" OR ".join(f"document.{name} IS DISTINCT FROM raw_sales.{name}" for name in SALE_FIELDS)}),
moves AS (
    SELECT {sql.HOUR_KEY} AS date_key, product_id, count(*) FILTER (is_old) AS old_rows,
        count(*) FILTER (NOT is_old) AS new_rows
    FROM (SELECT *, true AS is_old FROM raw_sales SEMI JOIN overwritten USING (id)
        UNION ALL BY NAME SELECT *, false AS is_old FROM overwritten)
    WHERE {sql.AFTER_FLOOR} AND product_id >= 0 GROUP BY ALL),
corrected AS (FROM raw_sales ANTI JOIN overwritten USING (id) UNION ALL BY NAME FROM overwritten)
SELECT date_key, product_hash, old_rows, new_rows, coalesce(stored_rows, 0) AS stored_rows,
    coalesce(sales_count, 0) AS sales_count, price
FROM (SELECT *, {sql.PRODUCT_KEY} AS product_hash FROM moves)
LEFT JOIN (SELECT date_key, product_hash, count(*) AS stored_rows FROM fact_sales GROUP BY ALL)
    USING (date_key, product_hash)
LEFT JOIN {sql.facts("corrected")} USING (date_key, product_hash)"""


def recover_placeholder_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    placeholder: str = PLACEHOLDER_TIME,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Export sales with a placeholder timestamp, imputing their time from when the order reached the source."""
    with scratch_space(spark) as materialize:
        recovered_df = recover_placeholder_times(
            read_all_columns(spark, data_dir, "raw_sales"),
            placeholder,
            floor,
            materialize,
        )
        return export_table(
            recovered_df,
            f"{target or new_work_path(spark, 'recovered')}/recovered_sales",
        )


RECOVER_PLACEHOLDER_SALES_SQL = f"""
WITH received AS (
    SELECT *, if(({sql.RECEIVED_AT}) > TIMESTAMP '{DEFAULT_FLOOR}', {sql.RECEIVED_AT}, NULL) AS receipt FROM raw_sales),
sales AS (
    SELECT {", ".join(SALE_FIELDS[:-1])}, count(*) AS copies, min(coalesce(order_receipt, receipt)) AS recovered_time
    FROM received LEFT JOIN (SELECT order_id, min(receipt) AS order_receipt FROM received GROUP BY ALL) USING (order_id)
    WHERE event_time = TIMESTAMP '{PLACEHOLDER_TIME}' GROUP BY ALL)
SELECT *, strftime(recovered_time, '%Y%m%d%H')::BIGINT AS date_key FROM sales"""
