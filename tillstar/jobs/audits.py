"""Data quality jobs that validate the data model's assumptions and reconcile its tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs import shared_sql as sql
from tillstar.operators import constraints, reconciliation
from tillstar.operators.calendar import validate_calendar
from tillstar.operators.facts import hourly_facts
from tillstar.operators.products import find_unmergeable_products, product_summaries
from tillstar.operators.profiling import union_all
from tillstar.operators.run_state import read_watermark
from tillstar.operators.staging import distinct_sales
from tillstar.plans.dimensions import fail_on_unmergeable_product
from tillstar.schemas import DIM_DATE_SCHEMA, SALE_FIELDS
from tillstar.sources.stored import read_documents, read_table, read_tables

# All declared or assumed unique keys in the warehouse, as (table, columns) pairs.
WAREHOUSE_KEYS = [
    ("raw_sales", ["id"]),
    ("raw_sales", ["mongo_id"]),
    ("dim_products", ["id"]),
    ("dim_date", ["date_key"]),
    ("fact_sales", ["id"]),
    ("fact_sales", ["product_hash", "date_key"]),
    ("meta_table", ["table_name", "key_name"]),
]


def _multiple_values_sql(column: str, count: str) -> str:
    return f"""
SELECT product_id, count(*) AS {count} FROM (SELECT DISTINCT product_id, {column} FROM raw_sales)
GROUP BY ALL HAVING count(*) > 1"""


def products_with_several_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that violate the assumption of one category per product."""
    raw_sales_df = read_table(spark, data_dir, "raw_sales")
    return constraints.dependency_violations(
        raw_sales_df, "product_id", "category_id", "category_count"
    )


PRODUCTS_WITH_SEVERAL_CATEGORIES_SQL = _multiple_values_sql(
    "category_id", "category_count"
)


def products_with_several_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that violate the assumption of one brand per product."""
    raw_sales_df = read_table(spark, data_dir, "raw_sales")
    return constraints.dependency_violations(
        raw_sales_df, "product_id", "brand", "brand_count"
    )


PRODUCTS_WITH_SEVERAL_BRANDS_SQL = _multiple_values_sql("brand", "brand_count")


def products_with_several_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that were sold at more than one price."""
    raw_sales_df = read_table(spark, data_dir, "raw_sales")
    return constraints.dependency_violations(
        raw_sales_df, "product_id", "price", "price_count"
    )


PRODUCTS_WITH_SEVERAL_PRICES_SQL = _multiple_values_sql("price", "price_count")


def product_merge_precheck(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    strict: bool = False,
) -> DataFrame:
    """Find products that would fail a strict merge due to a missing key, conflicting attributes or oversized strings.

    With ``strict``, any violation fails the job, just as it would fail a load with ``strict_products``.
    """
    unmergeable_df = find_unmergeable_products(
        product_summaries(read_table(spark, data_dir, "raw_sales"), floor)
    )
    if strict:
        fail_on_unmergeable_product(unmergeable_df)
    return unmergeable_df


PRODUCT_MERGE_PRECHECK_SQL = f"""
SELECT product_id, count(*) AS row_count, count(DISTINCT [brand, category_code]) AS attribute_sets,
    coalesce(product_id < 0, true) AS no_key, attribute_sets > 1 AS conflicting,
    coalesce(bool_or(length(brand) > 255 OR length(category_code) > 255), false) AS too_long
FROM raw_sales WHERE {sql.AFTER_FLOOR} GROUP BY product_id HAVING no_key OR conflicting OR too_long"""


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact rows that reference a missing date or product dimension row."""
    orphans_df = constraints.orphans(
        *read_tables(spark, data_dir, "fact_sales", "dim_date", "dim_products")
    )
    return orphans_df.drop("sales_count", "price")


ORPHAN_FACTS_SQL = """
SELECT * FROM (
    SELECT id, date_key, product_hash,
        date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date) AS missing_date,
        product_hash IS NOT NULL AND product_hash NOT IN (SELECT id FROM dim_products) AS missing_product
    FROM fact_sales)
WHERE missing_date OR missing_product"""


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every warehouse key for nulls and duplicates."""
    return union_all(
        constraints.key_audit(
            read_table(spark, data_dir, table_name), table_name, key_cols
        )
        for table_name, key_cols in WAREHOUSE_KEYS
    )


DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{table_name}.{"+".join(key_cols)}' AS check_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (filled AND n > 1) AS repeated_keys, coalesce(sum(n - 1) FILTER (filled), 0)::BIGINT AS surplus_rows
FROM (SELECT {" AND ".join(f"{column} IS NOT NULL" for column in key_cols)} AS filled, count(*) AS n
    FROM {table_name} GROUP BY {", ".join(key_cols)})"""
    for table_name, key_cols in WAREHOUSE_KEYS
)


def calendar_audit(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Find missing or incorrect hours in the date dimension and count the landing rows affected by each."""
    return validate_calendar(
        *read_tables(spark, data_dir, "raw_sales", "dim_date"), floor
    )


CALENDAR_AUDIT_SQL = f"""
SELECT date_key, hour_start, if(stored.date_key IS NULL, 'missing', 'wrong') AS problem,
    coalesce(landed.row_count, 0) AS landed_rows
FROM {sql.calendar()} AS expected
LEFT JOIN dim_date AS stored USING (date_key)
LEFT JOIN (SELECT {sql.HOUR_KEY} AS date_key, count(*) AS row_count FROM raw_sales WHERE {sql.AFTER_FLOOR}
    GROUP BY ALL) AS landed USING (date_key)
WHERE {" OR ".join(f"stored.{name} IS DISTINCT FROM expected.{name}" for name in DIM_DATE_SCHEMA.names)}"""


def reconcile_source_with_landing(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Find missed, modified or duplicated documents at or below the watermark, which incremental loads will not fix."""
    raw_sales_df, run_state_df = read_tables(spark, data_dir, "raw_sales", "meta_table")
    return reconciliation.reconcile_landing(
        read_documents(spark, data_dir, source),
        raw_sales_df,
        read_watermark(run_state_df),
    )


RECONCILE_SOURCE_WITH_LANDING_SQL = f"""
SELECT mongo_id,
    CASE WHEN count(id) = 0 THEN 'not_landed'
        WHEN bool_or({" OR ".join(f"sent.{name} IS DISTINCT FROM raw_sales.{name}" for name in SALE_FIELDS)})
            THEN 'differs'
        WHEN count(id) > 1 THEN 'landed_repeatedly' END AS problem,
    count(id) AS landed_rows
FROM {sql.valid_documents_sql()} AS sent LEFT JOIN raw_sales USING (mongo_id)
WHERE mongo_id <= {sql.WATERMARK} GROUP BY mongo_id HAVING problem IS NOT NULL"""


def reconcile_facts_with_landing(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Compare stored facts with facts recomputed from the landing table, by day."""
    raw_sales_df, stored_facts_df = read_tables(
        spark, data_dir, "raw_sales", "fact_sales"
    )
    return reconciliation.reconcile_facts(
        stored_facts_df, hourly_facts(distinct_sales(raw_sales_df, floor))
    )


RECONCILE_FACTS_WITH_LANDING_SQL = f"""
WITH stored AS (
    SELECT date_key, product_hash, sum(sales_count) AS sales_count, sum(price) AS price FROM fact_sales
    WHERE date_key IS NOT NULL AND product_hash IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT date_key // 100 AS day_key, stored.price AS stored_price, expected.price AS expected_price,
        CASE WHEN stored.date_key IS NULL THEN 'missing' WHEN expected.date_key IS NULL THEN 'extra'
            WHEN stored.sales_count = expected.sales_count AND stored.price IS NOT DISTINCT FROM expected.price
            THEN 'equal' ELSE 'different' END AS verdict
    FROM stored FULL JOIN {sql.facts()} AS expected USING (date_key, product_hash))
SELECT day_key, count(*) FILTER (verdict = 'equal') AS equal_pairs,
    count(*) FILTER (verdict = 'different') AS different_pairs, count(*) FILTER (verdict = 'missing') AS missing_pairs,
    count(*) FILTER (verdict = 'extra') AS extra_pairs,
    coalesce(sum(stored_price), 0)::DECIMAL(20, 2) AS stored_revenue,
    coalesce(sum(expected_price), 0)::DECIMAL(20, 2) AS expected_revenue
FROM pairs GROUP BY ALL"""
