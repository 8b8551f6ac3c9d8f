"""Basket analysis: profile the values shared by all lines of an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull

from tillstar.functions.measures import all_equal, total
from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.operators.staging import distinct_sales

# Maps each output order count to the column that must be equal across all of an order's lines.
SHARED_COLUMNS = {
    "one_product_orders": "product_id",
    "one_category_orders": "category_id",
    "one_brand_orders": "brand",
    "one_price_orders": "price",
    "one_time_orders": "event_time",
}


def basket_profile(landed_df: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Return the order count, number of single-valued orders per shared column, and revenue for each basket size."""
    orders_df = (
        distinct_sales(landed_df.filter(isnotnull("order_id")), floor)
        .groupBy("order_id")
        .agg(
            count("*").alias("basket_size"),
            F.sum("price").alias("revenue"),
            *(all_equal(column).alias(name) for name, column in SHARED_COLUMNS.items()),
        )
    )
    return orders_df.groupBy("basket_size").agg(
        count("*").alias("order_count"),
        *(count_if(name).alias(name) for name in SHARED_COLUMNS),
        total("revenue").alias("revenue"),
    )
