"""Jobs that encode, decode and profile product keys and analyze category paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillstar.functions.product_key import ALPHABET, decode_product_key, product_key
from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs import shared_sql as sql
from tillstar.operators import category_tree, profiling
from tillstar.sources.stored import read_table


def product_key_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product key for each distinct non-null product id in the landing table."""
    ids_df = (
        read_table(spark, data_dir, "raw_sales")
        .select("product_id")
        .filter(isnotnull("product_id"))
        .distinct()
    )
    return ids_df.withColumn("product_hash", product_key())


PRODUCT_KEY_ENCODE_SQL = f"""
SELECT product_id, {sql.PRODUCT_KEY} AS product_hash
FROM (SELECT DISTINCT product_id FROM raw_sales WHERE product_id IS NOT NULL)"""


def product_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each key in the product dimension to its product id."""
    products_df = read_table(spark, data_dir, "dim_products")
    return products_df.select(
        col("id").alias("product_hash"), decode_product_key("id").alias("product_id")
    )


PRODUCT_KEY_DECODE_SQL = f"""
SELECT id AS product_hash, CASE WHEN {sql.PRODUCT_KEY} = id THEN product_id END AS product_id
FROM (
    SELECT id, try_cast(array_to_string(list_transform(regexp_extract_all(id, '.'),
        lambda symbol: lpad((instr('{ALPHABET}', symbol) - 1)::VARCHAR, 2, '0')), '') AS BIGINT) AS product_id
    FROM dim_products)"""


def product_id_lengths(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Profile staged sales by product id length, which determines the product key length."""
    return profiling.id_lengths(read_table(spark, data_dir, "raw_sales"), floor)


PRODUCT_ID_LENGTHS_SQL = f"""
SELECT length(product_id::VARCHAR)::INT AS id_length, count(*) AS sales_count,
    count(DISTINCT product_id) AS product_count
FROM {sql.staged_sales_sql()} GROUP BY ALL"""


def category_leaf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category path to the leaf stored in the warehouse, and count the paths that share that leaf."""
    return category_tree.leaf_map(read_table(spark, data_dir, "sales_extract"))


CATEGORY_LEAF_MAP_SQL = """
SELECT *, count(*) OVER (PARTITION BY leaf) AS paths_with_leaf
FROM (SELECT category_code, string_split(category_code, '.')[-1] AS leaf, count(*) AS row_count
    FROM sales_extract WHERE category_code IS NOT NULL GROUP BY ALL)"""


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's order lines, orders and products at every level of the category tree."""
    return category_tree.tree_totals(read_table(spark, data_dir, "sales_extract"))


CATEGORY_TREE_SALES_SQL = """
SELECT array_to_string(pieces[:depth], '.') AS node, depth::INT AS depth, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count
FROM (SELECT *, string_split(category_code, '.') AS pieces, unnest(generate_series(1, len(pieces))) AS depth
    FROM sales_extract)
GROUP BY ALL"""
