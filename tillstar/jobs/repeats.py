"""Jobs that find duplicate rows and check candidate keys of the landing table. Nulls compare as equal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillstar.jobs import shared_sql as sql
from tillstar.operators.constraints import repeated_groups, with_times_of_copies
from tillstar.operators.staging import deduplicate_sales
from tillstar.schemas import SALE_FIELDS
from tillstar.sources.exports import export_table
from tillstar.sources.stored import read_table
from tillstar.sources.workspace import new_work_path


def _duplicates_sql(key_columns: str, more_than: int, count: str = "row_count") -> str:
    return f"SELECT {key_columns}, count(*) AS {count} FROM raw_sales GROUP BY ALL HAVING count(*) > {more_than}"


def distinct_sale_contents(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export deduplicated landed sales with no date floor, for profiling before a floor is chosen."""
    sales_df = deduplicate_sales(read_table(spark, data_dir, "raw_sales"))
    return export_table(
        sales_df, f"{target or new_work_path(spark, 'distinct')}/distinct_sales"
    )


DISTINCT_SALE_CONTENTS_SQL = f"SELECT DISTINCT {sql.SALE_COLUMNS} FROM raw_sales"


def duplicate_sales_report(
    spark: SparkSession, data_dir: str, *, more_than: int = 2
) -> DataFrame:
    """List sales that occur more than ``more_than`` times with identical sale fields."""
    return repeated_groups(
        read_table(spark, data_dir, "raw_sales"), SALE_FIELDS, more_than, "copies"
    )


DUPLICATE_SALES_REPORT_SQL = _duplicates_sql(sql.SALE_COLUMNS, 2, "copies")


def duplicate_sales_with_times(
    spark: SparkSession, data_dir: str, *, more_than: int = 1
) -> DataFrame:
    """List duplicate sales with the event times of all occurrences as a comma-separated string."""
    return with_times_of_copies(
        duplicate_sales_report(spark, data_dir, more_than=more_than)
    )


DUPLICATE_SALES_WITH_TIMES_SQL = f"""
SELECT {sql.SALE_COLUMNS}, count(*) AS copies,
    coalesce(string_agg(strftime(event_time, '%Y-%m-%d %H:%M:%S'), ','), '') AS event_times
FROM raw_sales GROUP BY {sql.SALE_COLUMNS} HAVING count(*) > 1"""


def repeats_by_order_product_category_user(
    spark: SparkSession, data_dir: str, *, more_than: int = 2
) -> DataFrame:
    """List (order, product, category, user) keys whose row count exceeds ``more_than``."""
    key_columns = ["order_id", "product_id", "category_id", "user_id"]
    return repeated_groups(
        read_table(spark, data_dir, "raw_sales"), key_columns, more_than
    )


REPEATS_BY_ORDER_PRODUCT_CATEGORY_USER_SQL = _duplicates_sql(
    "order_id, product_id, category_id, user_id", 2
)


def repeats_by_order_product_user(
    spark: SparkSession, data_dir: str, *, more_than: int = 2
) -> DataFrame:
    """List (order, product, user) keys whose row count exceeds ``more_than``."""
    return repeated_groups(
        read_table(spark, data_dir, "raw_sales"),
        ["order_id", "product_id", "user_id"],
        more_than,
    )


REPEATS_BY_ORDER_PRODUCT_USER_SQL = _duplicates_sql("order_id, product_id, user_id", 2)


def repeats_by_order_product(
    spark: SparkSession, data_dir: str, *, more_than: int = 2
) -> DataFrame:
    """List (order, product) keys whose row count exceeds ``more_than``."""
    return repeated_groups(
        read_table(spark, data_dir, "raw_sales"), ["order_id", "product_id"], more_than
    )


REPEATS_BY_ORDER_PRODUCT_SQL = _duplicates_sql("order_id, product_id", 2)


def repeats_by_product_category(
    spark: SparkSession, data_dir: str, *, more_than: int = 2
) -> DataFrame:
    """List (product, category) keys whose row count exceeds ``more_than``."""
    return repeated_groups(
        read_table(spark, data_dir, "raw_sales"),
        ["product_id", "category_id"],
        more_than,
    )


REPEATS_BY_PRODUCT_CATEGORY_SQL = _duplicates_sql("product_id, category_id", 2)


def large_orders(
    spark: SparkSession, data_dir: str, *, more_than: int = 4
) -> DataFrame:
    """List orders whose landed line count exceeds ``more_than``."""
    return repeated_groups(
        read_table(spark, data_dir, "raw_sales"), ["order_id"], more_than, "line_count"
    )


LARGE_ORDERS_SQL = _duplicates_sql("order_id", 4, "line_count")


def repeated_order_lines_preview(
    spark: SparkSession, data_dir: str, *, count: int = 50
) -> DataFrame:
    """Return the first ``count`` duplicate (order, product) keys, sorted by key with nulls last."""
    duplicates_df = repeats_by_order_product(spark, data_dir, more_than=1)
    return duplicates_df.orderBy(
        asc_nulls_last("order_id"), asc_nulls_last("product_id")
    ).limit(count)


REPEATED_ORDER_LINES_PREVIEW_SQL = f"""
{_duplicates_sql("order_id, product_id", 1)} ORDER BY order_id NULLS LAST, product_id NULLS LAST LIMIT 50"""
