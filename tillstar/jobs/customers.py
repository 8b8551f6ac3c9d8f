"""Customer analytics jobs. The star schema itself does not store customer data."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs import shared_sql as sql
from tillstar.operators.customers import buyer_totals, cohort_retention, with_rfm_scores
from tillstar.operators.staging import distinct_sales
from tillstar.sources.exports import export_table
from tillstar.sources.stored import read_table
from tillstar.sources.workspace import scratch_space, new_work_path


def build_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Write a customer dimension with recency, frequency and monetary (RFM) scores from 1 to 5."""
    with scratch_space(spark) as materialize:
        customers_df = materialize(
            buyer_totals(
                distinct_sales(read_table(spark, data_dir, "raw_sales"), floor)
            )
        )
        return export_table(
            with_rfm_scores(customers_df, materialize),
            f"{target or new_work_path(spark, 'customers')}/dim_customers",
        )


def _score_sql(measure: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {measure}) - 1) // count(*) OVER ())::INT"


BUILD_CUSTOMER_DIMENSION_SQL = f"""
SELECT *, {_score_sql("last_sale")} AS recency_score, {_score_sql("order_count")} AS frequency_score,
    {_score_sql("revenue")} AS revenue_score
FROM (
    SELECT user_id, min(event_time) AS first_sale, max(event_time) AS last_sale, count(*) AS sales_count,
        count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM {sql.staged_sales_sql()} WHERE user_id IS NOT NULL GROUP BY ALL)"""


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts grouped by first purchase month."""
    return cohort_retention(
        distinct_sales(read_table(spark, data_dir, "raw_sales"), floor)
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH sales AS (
    SELECT user_id, price, date_trunc('month', event_time)::DATE AS month,
        min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM {sql.staged_sales_sql()} WHERE user_id IS NOT NULL),
grid AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM sales)) + 1))::INT AS months_since
    FROM (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM sales GROUP BY ALL))
SELECT grid.cohort_month, months_since, cohort_size, count(DISTINCT user_id) AS active_buyers,
    count(DISTINCT user_id) / cohort_size AS retention, count(user_id) AS sales_count,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM grid LEFT JOIN sales
    ON sales.cohort_month = grid.cohort_month AND date_diff('month', sales.cohort_month, month) = months_since
GROUP BY grid.cohort_month, months_since, cohort_size"""
