"""Sales analytics jobs: basket analysis, price history, forecasting and department prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs import shared_sql as sql
from tillstar.operators import baskets, departments
from tillstar.operators.co_purchases import LinkRule, purchase_groups
from tillstar.operators.forecast import forecast_daily_sales
from tillstar.operators.price_history import price_periods
from tillstar.operators.reports import category_daily_sales
from tillstar.sources.stored import read_table, read_tables


def order_basket_profile(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Count, by basket size, the orders whose lines share a product, category, brand, price or timestamp."""
    return baskets.basket_profile(read_table(spark, data_dir, "raw_sales"), floor)


ORDER_BASKET_PROFILE_SQL = f"""
SELECT basket_size, count(*) AS order_count,
    {", ".join(f"count(*) FILTER ({column} = 1) AS {name}" for name, column in baskets.SHARED_COLUMNS.items())},
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT count(*) AS basket_size, sum(price) AS revenue,
        {", ".join(f"count(DISTINCT [{column}]) AS {column}" for column in baskets.SHARED_COLUMNS.values())}
    FROM {sql.staged_sales_sql()} WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY ALL"""


def co_purchase_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    min_shared: int = 2,
    one_in: int = 10,
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products are linked if they share at least ``min_shared`` orders and ``1 / one_in`` of each product's orders.
    """
    return purchase_groups(
        read_table(spark, data_dir, "raw_sales"), LinkRule(min_shared, one_in), floor
    )


CO_PURCHASE_GROUPS_SQL = f"""
WITH RECURSIVE lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_sales
        WHERE {sql.AFTER_FLOOR} AND order_id IS NOT NULL AND product_id IS NOT NULL)),
links AS (
    SELECT a.product_id, b.product_id AS partner FROM lines AS a JOIN lines AS b USING (order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2 AND count(*) * 10 >= max(greatest(a.orders, b.orders))),
reach AS (
    SELECT product_id, product_id AS origin FROM links GROUP BY ALL HAVING product_id < min(partner)
    UNION SELECT partner, origin FROM reach JOIN links USING (product_id))
SELECT product_id, link_count, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, count(*) AS link_count FROM links GROUP BY ALL)
JOIN (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY ALL) USING (product_id)"""


def product_price_history(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Build each product's price history, which cannot be derived from the star schema's hourly aggregates."""
    return price_periods(read_table(spark, data_dir, "raw_sales"), floor)


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH seen AS (
    SELECT product_id, event_time, max(price) AS price FROM raw_sales
    WHERE {sql.AFTER_FLOOR} AND product_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS changed
    FROM seen),
periods AS (
    SELECT product_id, period_no, price, min(event_time) AS first_seen, max(event_time) AS last_seen,
        count(*) AS observations
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY event_time) AS period_no
        FROM changes)
    GROUP BY ALL)
SELECT *, lead(first_seen) OVER (PARTITION BY product_id ORDER BY period_no) AS replaced_at FROM periods"""


def forecast_category_daily_sales(
    spark: SparkSession, data_dir: str, *, first_day: str = "2020-09-17", days: int = 14
) -> DataFrame:
    """Forecast daily sales per category from the history before ``first_day``, including a baseline and actuals."""
    daily_sales_df = category_daily_sales(
        *read_tables(spark, data_dir, "fact_sales", "dim_date", "dim_products")
    )
    return forecast_daily_sales(daily_sales_df, date.fromisoformat(first_day), days)


# Reference query for all columns except the forecast.
ACTUAL_AND_BASELINE_SALES_SQL = """
WITH daily AS (
    SELECT category_code, full_date, sum(sales_count)::BIGINT AS sales
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_products ON dim_products.id = product_hash
    WHERE category_code IS NOT NULL GROUP BY ALL),
horizon AS (
    SELECT category_code, unnest(range(14))::INT AS ahead
    FROM (SELECT DISTINCT category_code FROM daily WHERE full_date < DATE '2020-09-17'))
SELECT horizon.category_code, DATE '2020-09-17' + ahead AS full_date, coalesce(actual.sales, 0) AS actual_sales,
    coalesce(baseline.sales, 0) AS baseline_sales
FROM horizon
LEFT JOIN daily AS actual
    ON actual.category_code = horizon.category_code AND actual.full_date = DATE '2020-09-17' + ahead
LEFT JOIN daily AS baseline
    ON baseline.category_code = horizon.category_code AND baseline.full_date = DATE '2020-09-10' + ahead % 7"""


def predict_missing_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top-level category of each product in the extract from its brand and price.

    A fifth of the labelled products is held out as a test set, so accuracy can be measured from the result.
    """
    features_df = departments.product_features(
        read_table(spark, data_dir, "sales_extract")
    )
    predictions_df = departments.predict_departments(features_df)
    return predictions_df.select(
        "product_id", "known_department", "data_split", "predicted_department"
    )


# Reference query for all columns except the prediction.
KNOWN_DEPARTMENTS_SQL = """
SELECT product_id, string_split(min(nullif(category_code, '')), '.')[1] AS known_department,
    CASE WHEN known_department IS NULL THEN 'unlabelled' WHEN product_id % 5 = 0 THEN 'test'
        ELSE 'train' END AS data_split
FROM sales_extract WHERE product_id IS NOT NULL GROUP BY product_id"""
