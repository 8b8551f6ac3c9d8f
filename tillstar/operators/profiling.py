"""Table profiling: lookups, previews, counts over time and distinct counts."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    hour,
    inline,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    to_json,
    when,
)

from tillstar.functions.measures import sum_counts, total, sum_or_null
from tillstar.functions.times import (
    DEFAULT_FLOOR,
    PLACEHOLDER_TIME,
    event_date,
    received_at,
    sold_after,
    timestamp_literal,
)
from tillstar.operators.staging import distinct_sales, stage_sales
from tillstar.schemas import BIGINT, SALE_FIELDS
from tillstar.sources.workspace import save

PREVIEW_OVERSAMPLE_FACTOR = 10

# Maps each distinct-count metric to the column it counts.
PROFILED_COLUMNS = {
    "order_count": "order_id",
    "product_count": "product_id",
    "category_id_count": "category_id",
    "category_code_count": "category_code",
    "brand_count": "brand",
    "user_count": "user_id",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(df: DataFrame, column: str, value: int | str) -> DataFrame:
    """Return rows where ``column`` equals ``value``. The predicate is pushed down to the Parquet reader."""
    return df.filter(col(column) == value)


def last_landed(landed: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the highest ids.

    Only the id column is scanned in full. Filtering on the lowest of those ids lets Parquet skip most other data.
    """
    min_id = (
        landed.select("id").orderBy(desc("id")).limit(limit).agg(F.min("id")).first()[0]
    )
    return landed.filter(col("id") >= lit(min_id)).orderBy(desc("id")).limit(limit)


def preview(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary rows as ``row_no`` and ``row_json``, including null fields."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    json_rows = df.limit(limit).agg(
        sort_array(collect_list(to_json(struct("*"), options))).alias("texts")
    )
    numbered = json_rows.select(posexplode("texts").alias("position", "row_json"))
    return numbered.select((col("position") + 1).alias("row_no"), "row_json")


def preview_staged_sales(
    landed: DataFrame, limit: int, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Return ``limit`` arbitrary staged sales, or all of them if there are fewer.

    Deduplicating the whole table requires a full shuffle, so it is only done if the sample is mostly duplicates.
    """
    sample = landed.filter(sold_after(floor)).limit(limit * PREVIEW_OVERSAMPLE_FACTOR)
    staged_sample = save(stage_sales(sample, floor).limit(limit))
    return (
        staged_sample.rows
        if staged_sample.row_count == limit
        else stage_sales(landed, floor).limit(limit)
    )


def table_status(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, where the columns exist, max numeric id (0 if empty) and hour key range."""
    null_bigint = lit(None).cast(BIGINT)

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        max_id = (
            coalesce(F.max("id"), lit(0))
            if ("id", "bigint") in df.dtypes
            else null_bigint
        )
        date_key = col("date_key") if "date_key" in df.columns else null_bigint
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            max_id.alias("max_id"),
            F.min(date_key).alias("min_date_key"),
            F.max(date_key).alias("max_date_key"),
        )

    return union_all(summarise_table(name, df) for name, df in tables.items())


def filter_by_day(df: DataFrame, day: str) -> DataFrame:
    """Return rows from the start of ``day`` (inclusive) to the start of the next day (exclusive)."""
    start = timestamp_literal(day)
    return df.filter(
        (col("event_time") >= start)
        & (col("event_time") < start + expr("INTERVAL 1 DAY"))
    )


def daily_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(event_date()).agg(count("*").alias("row_count"))


def hourly_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(event_date(), hour("event_time").alias("event_hour")).agg(
        count("*").alias("row_count")
    )


def time_profile(landed: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Compute row count, distinct times and time range for 'all', 'after_placeholder' and 'staged' in one scan."""
    sales = landed.groupBy(SALE_FIELDS).agg(count("*").alias("copies"))
    counts_by_time = sales.groupBy("event_time").agg(
        F.sum("copies").alias("rows"), count("*").alias("sales")
    )

    def summarise_scope(name: str, condition: Column, count_column: str) -> Column:
        event_time = when(condition, col("event_time"))
        return struct(
            lit(name).alias("scope"),
            sum_counts(when(condition, col(count_column))).alias("row_count"),
            count(event_time).alias("distinct_times"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )

    scopes = array(
        summarise_scope("all", lit(True), "rows"),
        summarise_scope("after_placeholder", sold_after(PLACEHOLDER_TIME), "rows"),
        summarise_scope("staged", sold_after(floor), "sales"),
    )
    return counts_by_time.agg(scopes.alias("scopes")).select(inline("scopes"))


def arrival_delays(landed: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Aggregate distinct sales and revenue by ``days_late``: days from sale to first arrival, or null if unknown."""
    sales = (
        landed.filter(sold_after(floor))
        .groupBy(SALE_FIELDS)
        .agg(F.min(received_at()).alias("received"))
    )
    days_late = datediff(to_date("received"), to_date("event_time")).alias("days_late")
    return sales.groupBy(days_late).agg(
        count("*").alias("sales_count"), total("price").alias("revenue")
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, exact distinct counts of the profiled columns and the total price."""
    distinct_counts = (
        count_distinct(column).alias(name) for name, column in PROFILED_COLUMNS.items()
    )
    return df.agg(
        count("*").alias("row_count"),
        *distinct_counts,
        sum_or_null("price").alias("total_sales")
    )


def filter_placeholder_time(df: DataFrame) -> DataFrame:
    return df.filter(col("event_time") == timestamp_literal(PLACEHOLDER_TIME))


def id_lengths(landed: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Count sales and products by the string length of the product id."""
    per_product = (
        distinct_sales(landed, floor)
        .groupBy("product_id")
        .agg(count("*").alias("sales"))
    )
    return per_product.groupBy(
        length(col("product_id").cast("string")).alias("id_length")
    ).agg(
        F.sum("sales").alias("sales_count"), count("product_id").alias("product_count")
    )
