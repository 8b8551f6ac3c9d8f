"""Jobs that profile the stored tables: lookups, previews, counts and estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.functions.times import DEFAULT_FLOOR, PLACEHOLDER_TIME
from tillstar.jobs import shared_sql as sql
from tillstar.operators import calendar, profiling, sketches
from tillstar.operators.staging import distinct_sales, filter_by_iso_day
from tillstar.sources.stored import read_all_columns, read_table
from tillstar.sources.warehouse import STORED_TABLES

# Default arguments for the drill-down jobs.
EXAMPLE_ORDER = 3399417260583190247
EXAMPLE_PRODUCT = 3106517793054471928
EXAMPLE_DAY = "2020-10-10"


def order_lookup(
    spark: SparkSession, data_dir: str, *, order_id: int = EXAMPLE_ORDER
) -> DataFrame:
    """Return all landed rows for the given order."""
    return profiling.lookup(
        read_table(spark, data_dir, "raw_sales"), "order_id", order_id
    )


ORDER_LOOKUP_SQL = f"SELECT * FROM raw_sales WHERE order_id = {EXAMPLE_ORDER}"


def product_lookup(
    spark: SparkSession, data_dir: str, *, product_id: int = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return all landed rows for the given product."""
    return profiling.lookup(
        read_table(spark, data_dir, "raw_sales"), "product_id", product_id
    )


PRODUCT_LOOKUP_SQL = f"SELECT * FROM raw_sales WHERE product_id = {EXAMPLE_PRODUCT}"


def latest_landed_rows(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the most recently landed rows."""
    return profiling.last_landed(read_table(spark, data_dir, "raw_sales"), count)


LATEST_LANDED_ROWS_SQL = "SELECT * FROM raw_sales ORDER BY id DESC LIMIT 5"


def preview_tables(
    spark: SparkSession, data_dir: str, *, count: int = 5, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Preview up to ``count`` rows from each dimension and from the staged sales, as JSON."""
    tables = {
        "dim_date": read_table(spark, data_dir, "dim_date"),
        "dim_products": read_table(spark, data_dir, "dim_products"),
        "non_duplicate_sales": profiling.preview_staged_sales(
            read_table(spark, data_dir, "raw_sales"), count, floor
        ),
    }
    return profiling.union_all(
        profiling.preview(df, count).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def warehouse_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, maximum id and hour key range of each warehouse table."""
    return profiling.table_status(
        {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    )


WAREHOUSE_TABLE_STATUS_SQL = """
SELECT 'raw_sales' AS table_name, count(*) AS row_count, coalesce(max(id), 0) AS max_id,
    NULL::BIGINT AS min_date_key, NULL::BIGINT AS max_date_key FROM raw_sales
UNION ALL SELECT 'dim_products', count(*), NULL, NULL, NULL FROM dim_products
UNION ALL SELECT 'dim_date', count(*), NULL, min(date_key), max(date_key) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*), coalesce(max(id), 0), min(date_key), max(date_key) FROM fact_sales
UNION ALL SELECT 'meta_table', count(*), NULL, NULL, NULL FROM meta_table"""


def event_time_profile(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Report row count, distinct timestamps and time range before and after removing invalid times and duplicates."""
    return profiling.time_profile(read_table(spark, data_dir, "raw_sales"), floor)


_TIMES = """count(*) AS row_count, count(DISTINCT event_time) AS distinct_times,
    min(event_time) AS first_time, max(event_time) AS last_time"""
EVENT_TIME_PROFILE_SQL = f"""
SELECT 'all' AS scope, {_TIMES} FROM raw_sales
UNION ALL SELECT 'after_placeholder', {_TIMES} FROM raw_sales WHERE event_time > TIMESTAMP '{PLACEHOLDER_TIME}'
UNION ALL SELECT 'staged', {_TIMES} FROM {sql.staged_sales_sql()}"""


def placeholder_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and revenue for sales with the placeholder timestamp, which the date floor filters out."""
    landed_df = filter_by_iso_day(
        read_all_columns(spark, data_dir, "raw_sales"), PLACEHOLDER_TIME
    )
    return profiling.distinct_profile(profiling.filter_placeholder_time(landed_df))


PLACEHOLDER_TIME_PROFILE_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
    count(DISTINCT category_id) AS category_id_count, count(DISTINCT category_code) AS category_code_count,
    count(DISTINCT brand) AS brand_count, count(DISTINCT user_id) AS user_count,
    sum(price)::DECIMAL(20, 2) AS total_sales
FROM raw_sales WHERE event_time = TIMESTAMP '{PLACEHOLDER_TIME}'"""


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows by event date."""
    return profiling.daily_counts(read_table(spark, data_dir, "raw_sales"))


DAILY_ROW_COUNTS_SQL = "SELECT event_time::DATE AS event_date, count(*) AS row_count FROM raw_sales GROUP BY ALL"


def hourly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows by event date and hour."""
    return profiling.hourly_counts(read_table(spark, data_dir, "raw_sales"))


HOURLY_ROW_COUNTS_SQL = """
SELECT event_time::DATE AS event_date, hour(event_time)::INT AS event_hour, count(*) AS row_count
FROM raw_sales GROUP BY ALL"""


def hourly_row_counts_one_day(
    spark: SparkSession, data_dir: str, *, day: str = EXAMPLE_DAY
) -> DataFrame:
    """Count landed rows by hour for the given day."""
    landed_df = filter_by_iso_day(read_all_columns(spark, data_dir, "raw_sales"), day)
    return profiling.hourly_counts(profiling.filter_by_day(landed_df, day))


HOURLY_ROW_COUNTS_ONE_DAY_SQL = (
    f"SELECT * FROM ({HOURLY_ROW_COUNTS_SQL}) WHERE event_date = DATE '{EXAMPLE_DAY}'"
)


def hourly_sales_series(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Return the key and sales totals for every hour in the sales date range, including hours with no sales."""
    return calendar.sales_per_calendar_hour(
        distinct_sales(read_table(spark, data_dir, "raw_sales"), floor)
    )


HOURLY_SALES_SERIES_SQL = f"""
SELECT hour_start, date_key, strftime(hour_start, '%Y%m%d') || strftime(hour_start, '%H') AS key_text,
    count(event_time) AS sales_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM {sql.calendar()} LEFT JOIN {sql.staged_sales_sql()} USING (date_key) GROUP BY ALL"""


def late_arrival_profile(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Profile the days between a sale and its first arrival at the source, to size the lookback for corrections."""
    return profiling.arrival_delays(read_table(spark, data_dir, "raw_sales"), floor)


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT date_diff('day', event_time::DATE, received::DATE)::INT AS days_late, count(*) AS sales_count,
    coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT {sql.SALE_COLUMNS}, min({sql.RECEIVED_AT}) AS received FROM raw_sales WHERE {sql.AFTER_FLOOR} GROUP BY ALL)
GROUP BY ALL"""


def approx_monthly_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of orders, products, categories, brands and users per month and overall."""
    return sketches.monthly_distinct_estimates(read_table(spark, data_dir, "raw_sales"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price per category to help detect outliers."""
    return sketches.price_quantiles(read_table(spark, data_dir, "raw_sales"))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find products that account for at least ``share`` of the landed rows, with estimated counts."""
    return sketches.frequent_products(read_table(spark, data_dir, "raw_sales"), share)
